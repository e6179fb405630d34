"""Customers over time: one row per customer, monthly cohorts and credit of traffic sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import OTHERS_LABEL, minutes_between, money, money_sum, others_label, page_of, pct
from shoplens.operators.joins import left_join_nulls_apart
from shoplens.operators.rollups import CART_PAGE, distinct_orders, distinct_sessions
from shoplens.plans.features import with_views
from shoplens.session import ensure_checkpoint_dir
from shoplens.sources.tables import ShopTables


def customer360(t: ShopTables) -> DataFrame:
    """One row per known customer: visits, first traffic source, orders, revenue and refunds.

    Sessions and orders are each reduced to one row per customer before they meet.
    """
    visits = (distinct_sessions(t.sessions, "user_id", "created_at", "utm_source", "utm_campaign", "device_type")
              .where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
                  F.count(F.lit(1)).alias("total_sessions"),
                  F.min("created_at").alias("first_session_at"), F.max("created_at").alias("last_session_at"),
                  F.min_by(F.struct("utm_source", "utm_campaign", "device_type"),
                           F.struct("created_at", "website_session_id")).alias("first")))
    bought = (t.orders360(traffic=False, product=False).where(F.col("user_id").isNotNull())
              .groupBy("user_id").agg(
                  F.count(F.lit(1)).alias("total_orders"),
                  F.coalesce(F.sum("items_purchased"), F.lit(0)).alias("total_items_purchased"),
                  money_sum("price_usd").alias("gross_revenue"), money_sum("cogs_usd").alias("total_cogs"),
                  money_sum("refund_amount_usd").alias("total_refund_amount"),
                  F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date")))

    def count(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)

    def amount(name: str) -> Column:
        return money(F.coalesce(F.col(name), F.lit(0)))

    return visits.join(bought, "user_id", "full").select(
        "user_id", count("total_sessions"), "first_session_at", "last_session_at",
        F.col("first.utm_source").alias("first_utm_source"),
        F.col("first.utm_campaign").alias("first_utm_campaign"),
        F.col("first.device_type").alias("first_device_type"),
        count("total_orders"), count("total_items_purchased"),
        *[amount(c).alias(c) for c in ("gross_revenue", "total_cogs", "total_refund_amount")],
        money(amount("gross_revenue") - amount("total_refund_amount")).alias("net_revenue"),
        "first_order_date", "last_order_date")


CUSTOMER360_SQL = with_views("""
, s AS (SELECT DISTINCT website_session_id, user_id, created_at, utm_source, utm_campaign, device_type
        FROM website_sessions WHERE user_id IS NOT NULL),
f AS (SELECT * FROM s QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id
                                                 ORDER BY created_at, website_session_id) = 1),
v AS (SELECT user_id, COUNT(*) AS n, MIN(created_at) AS a, MAX(created_at) AS z FROM s GROUP BY 1),
o AS (SELECT user_id, COUNT(*) AS n, SUM(items_purchased) AS items, SUM(price_usd) AS gross, SUM(cogs_usd) AS cogs,
             SUM(refund_amount_usd) AS refunds, MIN(order_date) AS a, MAX(order_date) AS z
      FROM orders360 WHERE user_id IS NOT NULL GROUP BY 1),
u AS (SELECT user_id FROM v UNION SELECT user_id FROM o)
SELECT u.user_id, COALESCE(v.n, 0) AS total_sessions, v.a AS first_session_at, v.z AS last_session_at,
       f.utm_source AS first_utm_source, f.utm_campaign AS first_utm_campaign, f.device_type AS first_device_type,
       COALESCE(o.n, 0) AS total_orders, COALESCE(o.items, 0) AS total_items_purchased,
       COALESCE(o.gross, 0) AS gross_revenue, COALESCE(o.cogs, 0) AS total_cogs,
       COALESCE(o.refunds, 0) AS total_refund_amount, COALESCE(o.gross - o.refunds, 0) AS net_revenue,
       o.a AS first_order_date, o.z AS last_order_date
FROM u LEFT JOIN v USING (user_id) LEFT JOIN f USING (user_id) LEFT JOIN o USING (user_id)
""", "orders360")


def visitor_cohorts(t: ShopTables) -> DataFrame:
    """Visitors by the month they first appeared: how many return, buy and spend in each later month."""
    month = (F.year("created_at") * 12 + F.month("created_at") - 1).alias("month")
    known = F.col("user_id").isNotNull() & F.col("created_at").isNotNull()
    visits = t.sessions.where(known).select("user_id", month).distinct().select(
        "*", F.lit(0).alias("orders"), money(F.lit(0)).alias("revenue"))
    orders = distinct_orders(t.orders, "user_id", "created_at", "price_usd").where(known).select(
        "user_id", month, F.lit(1).alias("orders"), money("price_usd").alias("revenue"))
    active = visits.unionByName(orders).groupBy("user_id", "month").agg(
        F.sum("orders").alias("orders"), money_sum("revenue").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("user_id"))  # a visitor has one row a month at most
    cohorts = (active.withColumn("first", first).groupBy("first", (F.col("month") - F.col("first")).alias("month_number"))
               .agg(F.count(F.lit(1)).alias("active_visitors"), F.count_if(F.col("orders") > 0).alias("buyers"),
                    F.sum("orders").alias("orders"), money_sum("revenue").alias("gross_revenue")))
    # All visitors of a cohort are active in its month 0, and no later month has more.
    size = F.max("active_visitors").over(Window.partitionBy("first"))
    return cohorts.select(
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort_month"),
        F.col("month_number").cast("int").alias("month_number"), "active_visitors",
        pct("active_visitors", size).alias("retention_pct"), "buyers", "orders", "gross_revenue")


VISITOR_COHORTS_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, created_at, price_usd FROM shop_orders WHERE user_id IS NOT NULL),
a AS (SELECT user_id, date_trunc('month', created_at) AS m FROM website_sessions WHERE user_id IS NOT NULL
      UNION SELECT user_id, date_trunc('month', created_at) FROM o),
c AS (SELECT user_id, MIN(m) AS c FROM a GROUP BY 1),
p AS (SELECT user_id, date_trunc('month', created_at) AS m, COUNT(*) AS n, SUM(price_usd) AS usd FROM o GROUP BY 1, 2),
n AS (SELECT c, COUNT(*) AS visitors FROM c GROUP BY 1)
SELECT strftime(c.c, '%Y-%m') AS cohort_month, CAST(date_diff('month', c.c, a.m) AS INTEGER) AS month_number,
       COUNT(*) AS active_visitors, 100.0::DOUBLE * COUNT(*) / MAX(n.visitors) AS retention_pct,
       COUNT(p.n) AS buyers, COALESCE(SUM(p.n), 0) AS orders, COALESCE(SUM(p.usd), 0) AS gross_revenue
FROM a JOIN c USING (user_id) JOIN n ON n.c = c.c LEFT JOIN p ON p.user_id = a.user_id AND p.m = a.m
GROUP BY 1, 2
"""


_SPAN = ["user_id", "month"]


def _from_other_months(events: DataFrame, later: bool, **totals: Column) -> DataFrame:
    """Add what a buyer's earlier (or ``later``) months hold in all: each of ``totals``, aggregated again over months."""
    order = F.desc("month") if later else F.asc("month")
    before = Window.partitionBy("user_id").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    months = events.groupBy(*_SPAN).agg(*[total.alias(name) for name, total in totals.items()])
    again = {"first": F.min, "last": F.max}
    carried = months.select(*_SPAN, *[again.get(name, F.sum)(name).over(before).alias(f"other_{name}") for name in totals])
    return events.join(carried, _SPAN)


def multi_touch_attribution(t: ShopTables) -> DataFrame:
    """Credit of every order to the traffic sources of the buyer's visits up to it.

    An order's touches are the buyer's sessions until then, and the session that
    placed it. Orders and sessions are never paired: a buyer's events are sorted
    by time, running aggregates tell each order its touches, and running from the
    end they tell each session how much the later orders credit it. Events are
    sorted within a month, and months pass on their totals, so that no task sorts
    all events of one buyer.
    """
    touch = F.struct("created_at", "website_session_id", "label").alias("touch")
    sessions = distinct_sessions(t.sessions, "user_id", "created_at", "utm_source").select(
        "website_session_id", "user_id", "created_at", others_label("utm_source").alias("label"))
    placing = sessions.select("website_session_id", touch, F.col("user_id").alias("visitor"))
    orders = left_join_nulls_apart(
        distinct_orders(t.orders, "user_id", "website_session_id", "created_at", "price_usd"),
        placing, "website_session_id")
    in_history = (F.col("visitor") == F.col("user_id")) & (F.col("touch.created_at") <= F.col("created_at"))
    # The placing session counts apart where the buyer's history does not hold it.
    orders = orders.select("order_id", "user_id", "created_at", "price_usd",
                           F.when(~F.coalesce(in_history, F.lit(False)), F.col("touch")).alias("extra"))
    # Many steps read the orders and the buyers' events, which are few beside all sessions. They are worked out once.
    ensure_checkpoint_dir(t.spark)
    orders = orders.checkpoint()
    known = F.col("user_id").isNotNull()
    month = (F.year("created_at") * 12 + F.month("created_at")).alias("month")
    # Most visitors never buy, and no order credits their visits. They are left out by month, as a buyer can have very many.
    buyers = t.orders.where(known).select("user_id").distinct()
    visited = t.sessions.where(known).select("user_id", month).distinct().join(buyers, "user_id", "left_semi")
    history = (sessions.where(known).select("user_id", "created_at", F.col("website_session_id").alias("id"), touch, month)
               .join(visited, _SPAN, "left_semi"))
    events = (history.unionByName(orders.where(known).select("*", month).withColumnRenamed("order_id", "id"),
                                  allowMissingColumns=True)
              .withColumn("is_order", F.col("touch").isNull().cast("int"))).checkpoint()
    by_time = Window.partitionBy(*_SPAN).orderBy("created_at", "is_order", "id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    from_end = Window.partitionBy(*_SPAN).orderBy(F.desc("created_at"), F.desc("is_order"), F.desc("id")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    events = _from_other_months(events, False, visits=F.count("touch"), first=F.min("touch"), last=F.max("touch"))
    events = events.select(
        *_SPAN, "created_at", "id", "touch", "price_usd", "extra", "is_order",
        (F.count("touch").over(by_time) + F.coalesce("other_visits", F.lit(0))).alias("visits"),
        F.coalesce("other_first", F.min("touch").over(by_time)).alias("first"),
        F.coalesce(F.max("touch").over(by_time), "other_last").alias("last"))
    nobody = orders.where(~known).select("*", F.lit(1).alias("is_order"), F.lit(0).cast("bigint").alias("visits"),
                                         F.lit(None).cast(events.schema["first"].dataType).alias("first"),
                                         F.lit(None).cast(events.schema["last"].dataType).alias("last"))

    touches = F.col("visits") + F.col("extra").isNotNull().cast("int")
    share = F.col("price_usd").cast("double") / F.greatest(touches, F.lit(1))
    credited = _from_other_months(events.withColumn("share", F.when(F.col("is_order") == 1, share)), True,
                                  share=F.sum("share"), orders=F.sum("is_order"))
    credited = credited.select(
        "user_id", "touch", "is_order",
        (F.coalesce(F.sum("share").over(from_end), F.lit(0.0)) + F.coalesce("other_share", F.lit(0.0))).alias("credit"),
        (F.sum("is_order").over(from_end) + F.coalesce("other_orders", F.lit(0))).alias("later_orders"))
    visits = (credited.where("is_order = 0").groupBy("user_id", F.col("touch.label").alias("source_label"))
              .agg(F.max("later_orders").alias("touched_orders"), F.sum("credit").alias("linear_revenue"),
                   F.min("touch.created_at").alias("since"))
              .where("touched_orders > 0"))

    bought = events.where("is_order = 1").drop("touch", "id", "month").unionByName(nobody.drop("order_id"))

    def source(of: Column) -> Column:
        return F.coalesce(of["label"], F.lit(OTHERS_LABEL)).alias("source_label")

    def ends(of: Column, name: str) -> DataFrame:
        return bought.groupBy(source(of)).agg(F.count(F.lit(1)).alias(f"{name}_touch_orders"),
                                              F.sum("price_usd").alias(f"{name}_touch_revenue"))

    apart = bought.where(F.col("extra").isNotNull() | (F.col("visits") == 0)).select(
        "user_id", "created_at", source(F.col("extra")), F.col("extra").isNotNull().alias("touched"),
        share.alias("linear_revenue"))
    seen = visits.select(F.col("user_id").alias("visitor"), F.col("source_label").alias("label"), "since")
    again = apart.where(known).join(seen, (F.col("user_id") == F.col("visitor")) & (F.col("source_label") == F.col("label"))
                                    & (F.col("since") <= F.col("created_at")), "left_semi")
    parts = [visits.select("source_label", "touched_orders", "linear_revenue"),
             apart.select("source_label", F.col("touched").cast("int").alias("touched_orders"), "linear_revenue"),
             again.select("source_label", (-F.col("touched").cast("int")).alias("touched_orders")),
             ends(F.least("first", "extra"), "first"), ends(F.greatest("last", "extra"), "last")]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part, allowMissingColumns=True)
    counts = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
              for c in ("touched_orders", "first_touch_orders", "last_touch_orders")]
    return every.groupBy("source_label").agg(
        *counts, money_sum("first_touch_revenue").alias("first_touch_revenue"),
        money_sum("last_touch_revenue").alias("last_touch_revenue"),
        F.coalesce(F.sum("linear_revenue"), F.lit(0.0)).alias("linear_revenue"))


MULTI_TOUCH_ATTRIBUTION_SQL = """
WITH s AS (SELECT DISTINCT website_session_id AS sid, user_id, created_at AS seen,
                  CASE WHEN utm_source IS NULL OR utm_source IN ('NULL', '') THEN 'Others' ELSE utm_source END AS label
           FROM website_sessions),
o AS (SELECT DISTINCT order_id, website_session_id, user_id, created_at, price_usd FROM shop_orders),
m AS (SELECT order_id, sid, seen, label FROM o JOIN s ON s.user_id = o.user_id AND s.seen <= o.created_at
      UNION SELECT order_id, sid, seen, label FROM o JOIN s ON s.sid = o.website_session_id),
r AS (SELECT o.order_id, o.price_usd, m.sid, COALESCE(m.label, 'Others') AS label,
             COUNT(*) OVER (PARTITION BY o.order_id) AS n,
             ROW_NUMBER() OVER (PARTITION BY o.order_id ORDER BY m.seen, m.sid) AS a,
             ROW_NUMBER() OVER (PARTITION BY o.order_id ORDER BY m.seen DESC, m.sid DESC) AS z
      FROM o LEFT JOIN m USING (order_id))
SELECT label AS source_label, COUNT(DISTINCT CASE WHEN sid IS NOT NULL THEN order_id END) AS touched_orders,
       COUNT(*) FILTER (WHERE a = 1) AS first_touch_orders, COUNT(*) FILTER (WHERE z = 1) AS last_touch_orders,
       COALESCE(SUM(price_usd) FILTER (WHERE a = 1), 0) AS first_touch_revenue,
       COALESCE(SUM(price_usd) FILTER (WHERE z = 1), 0) AS last_touch_revenue,
       SUM(price_usd::DOUBLE / n) AS linear_revenue
FROM r GROUP BY 1
"""


def abandoned_carts(t: ShopTables) -> DataFrame:
    """Sessions that saw the cart but ordered nothing, the products they viewed, and the visitor's next order.

    Carts and orders of a visitor are never paired: sorted by time, each cart
    looks ahead to the first order after it, within its month and then in the
    first later month that has one.
    """
    views = t.pageviews.where(F.col("created_at").isNotNull() & F.col("pageview_url").isNotNull()).select(
        "website_session_id", "created_at", page_of("pageview_url").alias("page"))
    shown = t.product_pages.select(page_of("pageview_url").alias("page"), "product_id").distinct()
    carts = (views.join(shown, "page", "left").groupBy("website_session_id").agg(
                F.max(F.when(F.col("page") == CART_PAGE, F.col("created_at"))).alias("last_cart_at"),
                F.array_sort(F.collect_set("product_id")).alias("viewed_product_ids"))  # no more than there are products
             .where(F.col("last_cart_at").isNotNull())
             .join(t.orders.select("website_session_id").where("website_session_id is not null").distinct(),
                   "website_session_id", "left_anti")
             .join(distinct_sessions(t.sessions, "user_id"), "website_session_id", "left"))
    known = F.col("user_id").isNotNull()
    orders = distinct_orders(t.orders, "user_id", "created_at").where(known).select(
        "user_id", F.col("created_at").alias("at"), F.struct("created_at", "order_id").alias("order"))
    events = (carts.where(known).withColumn("at", F.col("last_cart_at")).unionByName(orders, allowMissingColumns=True)
              .withColumn("month", F.year("at") * 12 + F.month("at")))
    ahead = Window.partitionBy(*_SPAN).orderBy("at", F.col("order").isNull()).rowsBetween(1, Window.unboundedFollowing)
    events = _from_other_months(events, True, first=F.min("order")).withColumn(
        "next", F.coalesce(F.min("order").over(ahead), "other_first"))
    every = events.where(F.col("order").isNull()).select(*carts.columns, "next").unionByName(
        carts.where(~known), allowMissingColumns=True)
    return every.select(
        "website_session_id", "user_id", "last_cart_at", "viewed_product_ids", F.col("next.order_id").alias("next_order_id"),
        (minutes_between("last_cart_at", F.col("next.created_at")) / 60).alias("hours_to_next_order"))


ABANDONED_CARTS_SQL = r"""
WITH v AS (SELECT website_session_id AS sid, created_at, regexp_replace(lower(split_part(pageview_url, '?', 1)), '(.)/$', '\1') AS page
           FROM website_pageviews WHERE created_at IS NOT NULL AND pageview_url IS NOT NULL),
c AS (SELECT sid, MAX(created_at) AS cart FROM v WHERE page = '/cart'
      AND sid NOT IN (SELECT website_session_id FROM shop_orders WHERE website_session_id IS NOT NULL) GROUP BY 1),
p AS (SELECT sid, list_sort(list(DISTINCT product_id)) AS ids
      FROM v JOIN product_pages q ON page = regexp_replace(lower(split_part(q.pageview_url, '?', 1)), '(.)/$', '\1') GROUP BY 1),
u AS (SELECT DISTINCT website_session_id AS sid, user_id FROM website_sessions),
o AS (SELECT DISTINCT order_id, user_id, created_at FROM shop_orders),
n AS (SELECT sid, MIN((created_at, order_id)) AS o FROM c JOIN u USING (sid) JOIN o USING (user_id) WHERE created_at > cart GROUP BY 1)
SELECT c.sid AS website_session_id, user_id, cart AS last_cart_at, COALESCE(ids, []) AS viewed_product_ids,
       n.o[2] AS next_order_id, (epoch_us(n.o[1]) - epoch_us(cart)) / 3.6e9 AS hours_to_next_order
FROM c LEFT JOIN u USING (sid) LEFT JOIN p USING (sid) LEFT JOIN n USING (sid)
"""


def _score(customers: DataFrame, value: str, span: Column) -> Column:
    """1 to 5 for each customer: 1 + the whole fifths of all customers that have a strictly lower ``value``.

    Equal values are counted first. Each is then ranked within its ``span``, a
    coarser value in the same order, so no task sorts more than the values of one
    span, or the list of spans. Customers then only meet the least value of each score.
    """
    counts = customers.groupBy(F.col(value).alias("value"), span.alias("span")).agg(F.count(F.lit(1)).alias("n"))
    before = (Window.unboundedPreceding, -1)
    spans = counts.groupBy("span").agg(F.sum("n").alias("n"))
    spans = spans.select("span", F.coalesce(F.sum("n").over(Window.orderBy("span").rowsBetween(*before)), F.lit(0)).alias("below"),
                         F.sum("n").over(Window.partitionBy()).alias("everyone"))
    within = F.coalesce(F.sum("n").over(Window.partitionBy("span").orderBy("value").rowsBetween(*before)), F.lit(0))
    ranked = counts.withColumn("within", within).join(spans, "span").select(
        "value", F.expr("1 + 5 * (below + within) div everyone").cast("int").alias("score"))
    higher = range(2, 6)
    least = ranked.agg(F.struct(*[F.min(F.when(F.col("score") >= s, F.col("value"))).alias(f"of_{s}") for s in higher])).scalar()
    return sum((F.when(F.col(value) >= least[f"of_{s}"], 1).otherwise(0) for s in higher), F.lit(1))


def customer_rfm_scores(t: ShopTables) -> DataFrame:
    """Every customer scored from 1 to 5 on how recently, how often and for how much they bought; equal values score alike."""
    customers = (distinct_orders(t.orders, "user_id", "created_at", "price_usd").where(F.col("user_id").isNotNull())
                 .groupBy("user_id").agg(F.max("created_at").alias("last_order_at"), F.count(F.lit(1)).alias("orders"),
                                         money_sum("price_usd").alias("gross_revenue")))
    scores = {"recency_score": _score(customers, "last_order_at", F.to_date("last_order_at")),
              "frequency_score": _score(customers, "orders", F.floor(F.col("orders") / 1000)),
              "monetary_score": _score(customers, "gross_revenue", F.floor(F.col("gross_revenue") / 100))}
    return customers.withColumns(scores).withColumn("rfm_score", F.concat(*[F.col(c).cast("string") for c in scores]))


CUSTOMER_RFM_SCORES_SQL = """
WITH c AS (SELECT user_id, MAX(created_at) AS last_order_at, COUNT(*) AS orders, SUM(price_usd) AS gross_revenue
           FROM (SELECT DISTINCT order_id, user_id, created_at, price_usd FROM shop_orders WHERE user_id IS NOT NULL) GROUP BY 1),
r AS (SELECT *, 1 + 5 * (RANK() OVER (ORDER BY last_order_at) - 1) // COUNT(*) OVER () AS r,
             1 + 5 * (RANK() OVER (ORDER BY orders) - 1) // COUNT(*) OVER () AS f,
             1 + 5 * (RANK() OVER (ORDER BY gross_revenue) - 1) // COUNT(*) OVER () AS m FROM c)
SELECT user_id, last_order_at, orders, gross_revenue, r AS recency_score, f AS frequency_score, m AS monetary_score,
       concat(r, f, m) AS rfm_score
FROM r
"""
