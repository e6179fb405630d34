"""Per-entity feature tables built from the raw shop tables.

* ``orders360``: one row per order with its refund total, primary product name
  and the traffic attributes of the session that placed it.
* ``session360``: one row per stored session with pageview count, duration,
  bounce flag, order count and funnel stage.
* ``product360``: one row per product with sales, refunds, margin and buyers.

Each is aggregated per key before it is joined, so no join fans out and every
join meets at most one row per key on its right side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import minutes_between, money_sum, pct
from shoplens.operators.partitions import spread
from shoplens.operators.rollups import (distinct_orders, distinct_sessions, orders_per_session,
                                        pageview_rollup)

SESSION_ATTRIBUTES = ("user_id", "is_repeat_session", "utm_source", "utm_campaign",
                      "utm_content", "device_type")
ORDER_TRAFFIC_ATTRIBUTES = ("utm_source", "utm_campaign", "utm_content", "device_type",
                            "is_repeat_session")

# Funnel stages, in the order the reports rank them. They are exit buckets, not
# cumulative steps: each session lands in exactly one.
FUNNEL_STAGES = ("Landing Bounce", "Dropped at Product", "Dropped at Checkout",
                 "Dropped at Cart", "Converted Session")

ORDERS360_COLUMNS = ("order_id", "user_id", "website_session_id", "order_date", "price_usd",
                     "cogs_usd", "items_purchased", "refund_amount_usd", "product_name",
                     "utm_source", "utm_campaign", "utm_content", "device_type",
                     "is_repeat_session")


def refund_totals(refunds: DataFrame) -> DataFrame:
    """Per order id: sum of non-null refund amounts over distinct refund ids.

    Refunds are hash-partitioned by order once; the de-duplication (keyed by
    order and refund id) and the sum (keyed by order) both run on that one
    partitioning. An order has a handful of refunds, so no key is hot.
    """
    return (refunds.select("order_item_refund_id", "order_id", "refund_amount_usd")
            .repartition("order_id")
            .groupBy("order_id", "order_item_refund_id")
            .agg(F.first("refund_amount_usd").alias("refund_amount_usd"))
            .groupBy("order_id")
            .agg(F.sum("refund_amount_usd").alias("refund_amount_usd")))


def orders360(orders: DataFrame, refunds: DataFrame, products: DataFrame,
              sessions: DataFrame, with_traffic: bool = True, with_refunds: bool = True,
              with_product: bool = True) -> DataFrame:
    """One row per distinct order id, with the columns of ``ORDERS360_COLUMNS``.

    The switches leave out joins whose columns a caller does not read (those
    columns are then null): ``with_traffic`` the session attributes,
    ``with_refunds`` the refund total, ``with_product`` the product name.
    Catalyst cannot drop an unused left join by itself.

    Orders without a session id can be very many (a tracker outage), and a null
    join key would put them all in one task. They are split off from the raw
    rows and never enter the session join; copies of an order share their
    session id, so each part is de-duplicated on its own and every order row is
    shuffled once.
    """
    base = orders.select("order_id", "user_id", "website_session_id", "created_at", "price_usd",
                         "cogs_usd", "items_purchased", "primary_product_id")
    totals = refund_totals(refunds) if with_refunds else None
    names = products.select("product_id", "product_name").dropDuplicates(["product_id"])
    traffic = distinct_sessions(sessions, *ORDER_TRAFFIC_ATTRIBUTES)

    def build(part: DataFrame, join_traffic: bool) -> DataFrame:
        o = part.dropDuplicates(["order_id"])
        if with_refunds:
            o = o.join(totals, "order_id", "left")
        else:
            o = o.withColumn("refund_amount_usd", F.lit(None).cast("decimal(28,2)"))
        if with_product:
            o = o.join(names, o["primary_product_id"] == names["product_id"], "left")
        else:
            o = o.withColumn("product_name", F.lit(None).cast("string"))
        if join_traffic:
            o = o.join(traffic, "website_session_id", "left")
        else:
            o = o.select("*", *[F.lit(None).cast(traffic.schema[c].dataType).alias(c)
                                for c in ORDER_TRAFFIC_ATTRIBUTES])
        refund = F.col("refund_amount_usd")
        if with_refunds:
            refund = F.coalesce(refund, F.lit(0))
        return o.select(
            "order_id", "user_id", "website_session_id", F.col("created_at").alias("order_date"),
            "price_usd", "cogs_usd", "items_purchased",
            refund.cast("decimal(18,2)").alias("refund_amount_usd"),
            "product_name", *ORDER_TRAFFIC_ATTRIBUTES[:4], "is_repeat_session")

    if not with_traffic:
        return build(base, False)
    sid = F.col("website_session_id")
    return build(base.where(sid.isNotNull()), True).unionByName(build(base.where(sid.isNull()), False))


def funnel_stage(one_view, orders_in_session, saw_checkout, saw_cart):
    return (F.when(orders_in_session >= 1, F.lit("Converted Session"))
            .when(one_view, F.lit("Landing Bounce"))
            .when(saw_checkout == 1, F.lit("Dropped at Checkout"))
            .when(saw_cart == 1, F.lit("Dropped at Cart"))
            .otherwise(F.lit("Dropped at Product")))


def session360(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame,
               rollup: DataFrame | None = None) -> DataFrame:
    """``rollup`` is the per-session pageview rollup when the caller already has it."""
    s = distinct_sessions(spread(sessions, "website_session_id"), "created_at", *SESSION_ATTRIBUTES)
    views = rollup if rollup is not None else pageview_rollup(pageviews)
    joined = (s.join(views, "website_session_id", "left")
              .join(orders_per_session(orders), "website_session_id", "left"))
    views = F.coalesce(F.col("total_pageviews"), F.lit(0)).cast("bigint")
    n_orders = F.coalesce(F.col("orders_in_session"), F.lit(0)).cast("bigint")
    return joined.select(
        "website_session_id", "user_id", F.col("created_at").alias("session_created_at"),
        "is_repeat_session", "utm_source", "utm_campaign", "utm_content", "device_type",
        minutes_between("first_view_at", "last_view_at").alias("session_duration_min"),
        views.alias("total_pageviews"),
        n_orders.alias("orders_in_session"),
        F.when(F.col("one_view"), 1).otherwise(0).alias("is_bounce"),
        funnel_stage(F.col("one_view"), n_orders, F.col("saw_checkout"), F.col("saw_cart")).alias("funnel_stage"))


def product360(products: DataFrame, items: DataFrame, refunds: DataFrame,
               orders: DataFrame) -> DataFrame:
    it = items.select("order_item_id", "order_id", "product_id", "created_at", "price_usd",
                      "cogs_usd").dropDuplicates(["order_item_id"])
    sales = it.groupBy("product_id").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("total_items_sold"),
        money_sum("price_usd").alias("gross_revenue"),
        money_sum("cogs_usd").alias("total_cogs"),
        F.min("created_at").alias("first_order_date"),
        F.max("created_at").alias("last_order_date"))
    refunded = (refunds.select("order_item_refund_id", "order_item_id", "refund_amount_usd")
                .dropDuplicates(["order_item_refund_id"])
                .join(it.select("order_item_id", "product_id"), "order_item_id")
                .groupBy("product_id").agg(
                    F.count(F.lit(1)).alias("refund_count"),
                    money_sum("refund_amount_usd").alias("total_refund_amount")))
    o = distinct_orders(orders, "user_id", "primary_product_id")
    buyers = (it.select("product_id", "order_id").distinct()
              .join(o.select("order_id", "user_id"), "order_id")
              .groupBy("product_id").agg(F.countDistinct("user_id").alias("unique_user_count")))
    primary = (o.where(F.col("primary_product_id").isNotNull())
               .groupBy(F.col("primary_product_id").alias("product_id"))
               .agg(F.count(F.lit(1)).alias("primary_product_orders")))
    p = products.select("product_id", "product_name",
                        F.col("created_at").alias("product_launch_date")).dropDuplicates(["product_id"])
    j = (p.join(sales, "product_id", "left").join(refunded, "product_id", "left")
         .join(buyers, "product_id", "left").join(primary, "product_id", "left"))
    zero_money = F.lit(0).cast("decimal(18,2)")
    gross = F.coalesce(F.col("gross_revenue"), zero_money)
    cogs = F.coalesce(F.col("total_cogs"), zero_money)
    refund_amt = F.coalesce(F.col("total_refund_amount"), zero_money)
    net = (gross - refund_amt).cast("decimal(18,2)")
    profit = (net - cogs).cast("decimal(18,2)")
    n_orders = F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint")
    return j.select(
        "product_id", "product_name", "product_launch_date",
        n_orders.alias("total_orders"),
        F.coalesce(F.col("total_items_sold"), F.lit(0)).cast("bigint").alias("total_items_sold"),
        gross.alias("gross_revenue"), cogs.alias("total_cogs"),
        F.coalesce(F.col("refund_count"), F.lit(0)).cast("bigint").alias("refund_count"),
        refund_amt.alias("total_refund_amount"),
        net.alias("net_revenue"), profit.alias("gross_profit"),
        pct(profit, net).alias("margin_percent"),
        pct(F.coalesce(F.col("refund_count"), F.lit(0)), n_orders).alias("refund_rate_pct"),
        "first_order_date", "last_order_date",
        F.coalesce(F.col("unique_user_count"), F.lit(0)).cast("bigint").alias("unique_user_count"),
        F.coalesce(F.col("primary_product_orders"), F.lit(0)).cast("bigint").alias(
            "primary_product_orders"))


# --- the same tables in DuckDB SQL, over the raw tables ------------------------


def with_views(sql: str, *views: str) -> str:
    """Prefix ``sql`` with the feature tables it reads, as common table expressions."""
    bodies = {"orders360": ORDERS360_SQL, "session360": SESSION360_SQL,
              "product360": PRODUCT360_SQL}
    if not views:
        return sql
    return "WITH " + ",\n".join(f"{v} AS ({bodies[v]})" for v in views) + "\n" + sql


ORDERS360_SQL = """
SELECT o.order_id, o.user_id, o.website_session_id, o.created_at AS order_date,
       o.price_usd, o.cogs_usd, o.items_purchased,
       CAST(COALESCE(r.refund_amount_usd, 0) AS DECIMAL(18,2)) AS refund_amount_usd,
       p.product_name, s.utm_source, s.utm_campaign, s.utm_content, s.device_type,
       s.is_repeat_session
FROM (SELECT DISTINCT * FROM shop_orders) o
LEFT JOIN (SELECT order_id, SUM(refund_amount_usd) AS refund_amount_usd
           FROM (SELECT DISTINCT * FROM order_item_refunds) GROUP BY order_id) r
       ON r.order_id = o.order_id
LEFT JOIN products p ON p.product_id = o.primary_product_id
LEFT JOIN (SELECT DISTINCT * FROM website_sessions) s
       ON s.website_session_id = o.website_session_id
"""

SESSION360_SQL = """
SELECT s.website_session_id, s.user_id, s.created_at AS session_created_at,
       s.is_repeat_session, s.utm_source, s.utm_campaign, s.utm_content, s.device_type,
       date_diff('microsecond', pv.first_view_at, pv.last_view_at) / 6e7 AS session_duration_min,
       COALESCE(pv.total_pageviews, 0) AS total_pageviews,
       COALESCE(oc.orders_in_session, 0) AS orders_in_session,
       CASE WHEN COALESCE(pv.total_pageviews, 0) = 1 THEN 1 ELSE 0 END AS is_bounce,
       CASE WHEN COALESCE(oc.orders_in_session, 0) >= 1 THEN 'Converted Session'
            WHEN COALESCE(pv.total_pageviews, 0) = 1 THEN 'Landing Bounce'
            WHEN pv.saw_checkout = 1 THEN 'Dropped at Checkout'
            WHEN pv.saw_cart = 1 THEN 'Dropped at Cart'
            ELSE 'Dropped at Product' END AS funnel_stage
FROM (SELECT DISTINCT * FROM website_sessions) s
LEFT JOIN (
    SELECT website_session_id, COUNT(DISTINCT website_pageview_id) AS total_pageviews,
           MIN(created_at) AS first_view_at, MAX(created_at) AS last_view_at,
           MAX(CASE WHEN lower(regexp_replace(pageview_url, '/$', '')) IN ('/shipping', '/billing')
                    THEN 1 ELSE 0 END) AS saw_checkout,
           MAX(CASE WHEN lower(regexp_replace(pageview_url, '/$', '')) = '/cart'
                    THEN 1 ELSE 0 END) AS saw_cart
    FROM website_pageviews GROUP BY website_session_id) pv
  ON pv.website_session_id = s.website_session_id
LEFT JOIN (
    SELECT website_session_id, COUNT(DISTINCT order_id) AS orders_in_session
    FROM shop_orders WHERE website_session_id IS NOT NULL GROUP BY website_session_id) oc
  ON oc.website_session_id = s.website_session_id
"""

PRODUCT360_SQL = """
WITH it AS (SELECT DISTINCT order_item_id, order_id, product_id, created_at, price_usd, cogs_usd
            FROM order_items),
sales AS (SELECT product_id, COUNT(DISTINCT order_id) AS total_orders, COUNT(*) AS total_items_sold,
                 COALESCE(SUM(price_usd), 0) AS gross_revenue, COALESCE(SUM(cogs_usd), 0) AS total_cogs,
                 MIN(created_at) AS first_order_date, MAX(created_at) AS last_order_date
          FROM it GROUP BY product_id),
ref AS (SELECT it.product_id, COUNT(*) AS refund_count,
               COALESCE(SUM(r.refund_amount_usd), 0) AS total_refund_amount
        FROM (SELECT DISTINCT order_item_refund_id, order_item_id, refund_amount_usd
              FROM order_item_refunds) r JOIN it USING (order_item_id) GROUP BY it.product_id),
o AS (SELECT DISTINCT order_id, user_id, primary_product_id FROM shop_orders),
buyers AS (SELECT x.product_id, COUNT(DISTINCT o.user_id) AS unique_user_count
           FROM (SELECT DISTINCT product_id, order_id FROM it) x JOIN o USING (order_id)
           GROUP BY x.product_id),
prim AS (SELECT primary_product_id AS product_id, COUNT(*) AS primary_product_orders
         FROM o WHERE primary_product_id IS NOT NULL GROUP BY 1),
j AS (SELECT p.product_id, p.product_name, p.created_at AS product_launch_date,
             COALESCE(s.total_orders, 0) AS total_orders,
             COALESCE(s.total_items_sold, 0) AS total_items_sold,
             CAST(COALESCE(s.gross_revenue, 0) AS DECIMAL(18,2)) AS gross_revenue,
             CAST(COALESCE(s.total_cogs, 0) AS DECIMAL(18,2)) AS total_cogs,
             COALESCE(r.refund_count, 0) AS refund_count,
             CAST(COALESCE(r.total_refund_amount, 0) AS DECIMAL(18,2)) AS total_refund_amount,
             s.first_order_date, s.last_order_date,
             COALESCE(b.unique_user_count, 0) AS unique_user_count,
             COALESCE(pr.primary_product_orders, 0) AS primary_product_orders
      FROM products p LEFT JOIN sales s USING (product_id) LEFT JOIN ref r USING (product_id)
      LEFT JOIN buyers b USING (product_id) LEFT JOIN prim pr USING (product_id))
SELECT product_id, product_name, product_launch_date, total_orders, total_items_sold,
       gross_revenue, total_cogs, refund_count, total_refund_amount,
       CAST(gross_revenue - total_refund_amount AS DECIMAL(18,2)) AS net_revenue,
       CAST(gross_revenue - total_refund_amount - total_cogs AS DECIMAL(18,2)) AS gross_profit,
       CASE WHEN gross_revenue - total_refund_amount = 0 THEN NULL
            ELSE 100.0::DOUBLE * CAST(gross_revenue - total_refund_amount - total_cogs AS DOUBLE)
                 / CAST(gross_revenue - total_refund_amount AS DOUBLE) END AS margin_percent,
       CASE WHEN total_orders = 0 THEN NULL
            ELSE 100.0::DOUBLE * refund_count / total_orders END AS refund_rate_pct,
       first_order_date, last_order_date, unique_user_count, primary_product_orders
FROM j
"""
