"""KPI packs: one-row summaries of traffic, money, conversion, duration and bounce.

Each pack is a set of global aggregates. Spark computes them with partial
aggregation in every task and a tiny final merge, so the packs scale with the
input without any large shuffle. Packs that read several tables aggregate each
table on its own and put the one-row results side by side.

Where one business label has several formulas (net revenue, gross
profit, conversion, order value), each variant has its own column name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import (flag_if, minutes_between, money_sum, or_zero, pct, ratio,
                                        year_month)
from shoplens.operators.combine import side_by_side
from shoplens.operators.partitions import spread
from shoplens.operators.rollups import distinct_orders, distinct_sessions
from shoplens.plans.features import with_views
from shoplens.sources.tables import ShopTables

DEFAULT_SEARCH_SOURCES = ("gsearch", "bsearch")


def kpi_traffic(t: ShopTables) -> DataFrame:
    sessions = distinct_sessions(t.sessions, "user_id", "is_repeat_session").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.countDistinct("user_id").alias("total_users"),
        F.sum(flag_if(F.col("is_repeat_session") == 1)).alias("repeat_sessions"))
    buyers = t.orders.agg(F.countDistinct("user_id").alias("total_buyers"))
    pack = side_by_side(sessions, buyers)
    return pack.select(
        "total_sessions", "total_users", "total_buyers",
        or_zero(ratio("total_sessions", "total_users")).alias("sessions_per_user"),
        or_zero(ratio("total_sessions", "total_buyers")).alias("sessions_per_buyer"),
        or_zero(pct("repeat_sessions", "total_sessions")).alias("repeat_session_rate_pct"))


KPI_TRAFFIC_SQL = """
WITH s AS (SELECT DISTINCT website_session_id, user_id, is_repeat_session FROM website_sessions),
a AS (SELECT COUNT(*) AS total_sessions, COUNT(DISTINCT user_id) AS total_users,
             SUM(CASE WHEN is_repeat_session = 1 THEN 1 ELSE 0 END) AS rep FROM s),
b AS (SELECT COUNT(DISTINCT user_id) AS total_buyers FROM shop_orders)
SELECT total_sessions, total_users, total_buyers,
       COALESCE(total_sessions::DOUBLE / NULLIF(total_users, 0), 0) AS sessions_per_user,
       COALESCE(total_sessions::DOUBLE / NULLIF(total_buyers, 0), 0) AS sessions_per_buyer,
       COALESCE(100.0::DOUBLE * rep / NULLIF(total_sessions, 0), 0) AS repeat_session_rate_pct
FROM a, b
"""


def kpi_financial(t: ShopTables) -> DataFrame:
    o = t.orders360(traffic=False, product=False)
    pack = o.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(F.sum("items_purchased"), F.lit(0)).cast("bigint").alias("total_units_sold"),
        F.count_if(F.col("refund_amount_usd") != 0).alias("total_refunds"),
        money_sum("price_usd").alias("gross_revenue"),
        money_sum("cogs_usd").alias("total_cogs"),
        money_sum("refund_amount_usd").alias("total_refund_amt"))
    net = (F.col("gross_revenue") - F.col("total_refund_amt")).cast("decimal(18,2)")
    profit = (net - F.col("total_cogs")).cast("decimal(18,2)")
    return pack.select(
        "total_orders", "total_units_sold", "total_refunds", "gross_revenue", "total_cogs",
        "total_refund_amt", net.alias("net_revenue"), profit.alias("gross_profit"),
        or_zero(pct(profit, net)).alias("gross_profit_pct"),
        or_zero(pct("total_refunds", "total_orders")).alias("refund_rate_pct"),
        or_zero(pct("total_refunds", "gross_revenue")).alias("refunds_per_100_usd"))


KPI_FINANCIAL_SQL = with_views("""
, a AS (SELECT COUNT(*) AS total_orders, COALESCE(SUM(items_purchased), 0) AS total_units_sold,
              COUNT(*) FILTER (WHERE refund_amount_usd <> 0) AS total_refunds,
              CAST(COALESCE(SUM(price_usd), 0) AS DECIMAL(18,2)) AS gross_revenue,
              CAST(COALESCE(SUM(cogs_usd), 0) AS DECIMAL(18,2)) AS total_cogs,
              CAST(COALESCE(SUM(refund_amount_usd), 0) AS DECIMAL(18,2)) AS total_refund_amt
       FROM orders360)
SELECT total_orders, total_units_sold, total_refunds, gross_revenue, total_cogs, total_refund_amt,
       CAST(gross_revenue - total_refund_amt AS DECIMAL(18,2)) AS net_revenue,
       CAST(gross_revenue - total_refund_amt - total_cogs AS DECIMAL(18,2)) AS gross_profit,
       COALESCE(100.0::DOUBLE * (gross_revenue - total_refund_amt - total_cogs)::DOUBLE
                / NULLIF((gross_revenue - total_refund_amt)::DOUBLE, 0), 0) AS gross_profit_pct,
       COALESCE(100.0::DOUBLE * total_refunds / NULLIF(total_orders, 0), 0) AS refund_rate_pct,
       COALESCE(100.0::DOUBLE * total_refunds / NULLIF(gross_revenue::DOUBLE, 0), 0)
           AS refunds_per_100_usd
FROM a
""", "orders360")


def kpi_conversion(t: ShopTables) -> DataFrame:
    converted = t.orders.agg(F.countDistinct("website_session_id").alias("converted_sessions"))
    sessions = t.sessions.agg(F.countDistinct("website_session_id").alias("total_sessions"))
    return side_by_side(converted, sessions).select(
        "converted_sessions", "total_sessions",
        or_zero(pct("converted_sessions", "total_sessions")).alias("conversion_rate_pct"))


KPI_CONVERSION_SQL = """
WITH a AS (SELECT COUNT(DISTINCT website_session_id) AS converted_sessions FROM shop_orders),
b AS (SELECT COUNT(DISTINCT website_session_id) AS total_sessions FROM website_sessions)
SELECT converted_sessions, total_sessions,
       COALESCE(100.0::DOUBLE * converted_sessions / NULLIF(total_sessions, 0), 0)
           AS conversion_rate_pct
FROM a, b
"""


def revenue_per_channel(t: ShopTables) -> DataFrame:
    """Gross revenue per attributed source, largest first (null and any-case 'NULL' dropped)."""
    o = t.orders_traffic()
    src = F.col("utm_source")
    return (o.where(src.isNotNull() & (F.upper(src) != "NULL"))
            .groupBy("utm_source").agg(money_sum("price_usd").alias("gross_revenue"))
            .orderBy(F.desc("gross_revenue"), "utm_source"))


REVENUE_PER_CHANNEL_SQL = with_views("""
SELECT utm_source, CAST(SUM(price_usd) AS DECIMAL(18,2)) AS gross_revenue
FROM orders360 WHERE utm_source IS NOT NULL AND upper(utm_source) <> 'NULL'
GROUP BY utm_source
""", "orders360")


def kpi_session_duration(t: ShopTables) -> DataFrame:
    timed = (t.pageview_rollup().where(F.col("first_view_at").isNotNull())
             .select("website_session_id", F.col("first_view_at").alias("s"),
                     F.col("last_view_at").alias("e")))
    buyer_sessions = (t.orders.where(F.col("website_session_id").isNotNull())
                      .select("website_session_id").distinct()
                      .withColumn("has_order", F.lit(1)))
    dur = minutes_between("s", "e")
    return (timed.join(buyer_sessions, "website_session_id", "left")
            .agg(F.avg(dur).alias("avg_session_duration_min"),
                 F.avg(F.when(F.col("has_order") == 1, dur)).alias("avg_buyer_session_duration_min")))


KPI_SESSION_DURATION_SQL = """
WITH d AS (SELECT website_session_id,
                  date_diff('microsecond', MIN(created_at), MAX(created_at)) / 6e7 AS dur
           FROM website_pageviews WHERE created_at IS NOT NULL GROUP BY website_session_id),
b AS (SELECT DISTINCT website_session_id FROM shop_orders WHERE website_session_id IS NOT NULL)
SELECT AVG(dur) AS avg_session_duration_min,
       AVG(CASE WHEN b.website_session_id IS NOT NULL THEN dur END) AS avg_buyer_session_duration_min
FROM d LEFT JOIN b USING (website_session_id)
"""


def kpi_bounce(t: ShopTables) -> DataFrame:
    bounced = t.bounced_sessions().agg(F.count(F.lit(1)).alias("bounce_sessions"))
    sessions = t.sessions.agg(F.countDistinct("website_session_id").alias("total_sessions"))
    return side_by_side(bounced, sessions).select(
        "bounce_sessions", "total_sessions",
        or_zero(pct("bounce_sessions", "total_sessions")).alias("bounce_rate_pct"))


BOUNCED_SQL = """
SELECT website_session_id FROM website_pageviews GROUP BY website_session_id
HAVING COUNT(DISTINCT website_pageview_id) = 1
"""

KPI_BOUNCE_SQL = f"""
WITH a AS (SELECT COUNT(*) AS bounce_sessions FROM ({BOUNCED_SQL})),
b AS (SELECT COUNT(DISTINCT website_session_id) AS total_sessions FROM website_sessions)
SELECT bounce_sessions, total_sessions,
       COALESCE(100.0::DOUBLE * bounce_sessions / NULLIF(total_sessions, 0), 0) AS bounce_rate_pct
FROM a, b
"""


def ceo_financial_kpis(t: ShopTables) -> DataFrame:
    orders = distinct_orders(t.orders, "user_id", "price_usd", "cogs_usd").agg(
        money_sum("price_usd").alias("gross_revenue"),
        money_sum("cogs_usd").alias("total_cogs"),
        F.count(F.lit(1)).alias("total_orders"),
        F.countDistinct("user_id").alias("total_customers"))
    refunds = (t.refunds.select("order_item_refund_id", "refund_amount_usd")
               .dropDuplicates(["order_item_refund_id"])
               .agg(money_sum("refund_amount_usd").alias("refund_amount"),
                    F.count(F.lit(1)).alias("refund_count")))
    pack = side_by_side(orders, refunds)
    gross_profit = (F.col("gross_revenue") - F.col("total_cogs")).cast("decimal(18,2)")
    return pack.select(
        "gross_revenue", "total_cogs", "refund_amount", "refund_count",
        (F.col("gross_revenue") - F.col("refund_amount")).cast("decimal(18,2)").alias("net_revenue"),
        gross_profit.alias("gross_profit"),
        (gross_profit - F.col("refund_amount")).cast("decimal(18,2)").alias("net_profit"),
        "total_orders", "total_customers",
        or_zero(ratio("gross_revenue", "total_orders")).alias("avg_order_value"))


CEO_FINANCIAL_KPIS_SQL = """
WITH o AS (SELECT CAST(COALESCE(SUM(price_usd), 0) AS DECIMAL(18,2)) AS gross_revenue,
                  CAST(COALESCE(SUM(cogs_usd), 0) AS DECIMAL(18,2)) AS total_cogs,
                  COUNT(*) AS total_orders, COUNT(DISTINCT user_id) AS total_customers
           FROM (SELECT DISTINCT order_id, user_id, price_usd, cogs_usd FROM shop_orders)),
r AS (SELECT CAST(COALESCE(SUM(refund_amount_usd), 0) AS DECIMAL(18,2)) AS refund_amount,
             COUNT(*) AS refund_count
      FROM (SELECT DISTINCT order_item_refund_id, refund_amount_usd FROM order_item_refunds))
SELECT gross_revenue, total_cogs, refund_amount, refund_count,
       CAST(gross_revenue - refund_amount AS DECIMAL(18,2)) AS net_revenue,
       CAST(gross_revenue - total_cogs AS DECIMAL(18,2)) AS gross_profit,
       CAST(gross_revenue - total_cogs - refund_amount AS DECIMAL(18,2)) AS net_profit,
       total_orders, total_customers,
       COALESCE(gross_revenue::DOUBLE / NULLIF(total_orders, 0), 0) AS avg_order_value
FROM o, r
"""


def ceo_engagement_kpis(t: ShopTables) -> DataFrame:
    if t.session360_override is not None:
        sessions = t.session360_override.agg(F.count(F.lit(1)).alias("total_sessions"),
                                             F.sum("is_bounce").alias("bounced"))
    else:
        # The session table's bounce flag without building the rest of the table.
        stored = t.sessions.select("website_session_id")
        sessions = side_by_side(
            stored.agg(F.countDistinct("website_session_id").alias("total_sessions")),
            t.bounced_sessions().join(stored, "website_session_id", "left_semi")
            .agg(F.count(F.lit(1)).alias("bounced")))
    orders = t.orders_traffic().agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct(F.when(F.col("is_repeat_session") == 1, F.col("website_session_id"))
                        ).alias("repeat_order_sessions"))
    pack = side_by_side(sessions, orders)
    return pack.select(
        "total_sessions",
        or_zero(pct("bounced", "total_sessions")).alias("bounce_rate_pct"),
        or_zero(pct("orders", "total_sessions")).alias("conversion_rate_pct"),
        or_zero(pct("repeat_order_sessions", "total_sessions")).alias("repeat_session_rate_pct"))


CEO_ENGAGEMENT_KPIS_SQL = with_views("""
, a AS (SELECT COUNT(*) AS total_sessions, SUM(is_bounce) AS bounced FROM session360),
b AS (SELECT COUNT(*) AS orders,
             COUNT(DISTINCT CASE WHEN is_repeat_session = 1 THEN website_session_id END) AS rep
      FROM orders360)
SELECT total_sessions,
       COALESCE(100.0::DOUBLE * bounced / NULLIF(total_sessions, 0), 0) AS bounce_rate_pct,
       COALESCE(100.0::DOUBLE * orders / NULLIF(total_sessions, 0), 0) AS conversion_rate_pct,
       COALESCE(100.0::DOUBLE * rep / NULLIF(total_sessions, 0), 0) AS repeat_session_rate_pct
FROM a, b
""", "orders360", "session360")


def investor_growth_kpis(t: ShopTables) -> DataFrame:
    o = distinct_orders(t.orders, "user_id", "created_at")
    return o.agg(F.count(F.lit(1)).alias("total_orders"),
                 F.countDistinct("user_id").alias("total_customers"),
                 F.countDistinct(year_month("created_at")).alias("active_months"))


INVESTOR_GROWTH_KPIS_SQL = """
SELECT COUNT(DISTINCT order_id) AS total_orders, COUNT(DISTINCT user_id) AS total_customers,
       COUNT(DISTINCT strftime(created_at, '%Y-%m')) AS active_months
FROM shop_orders
"""


def investor_revenue_kpis(t: ShopTables) -> DataFrame:
    o = distinct_orders(t.orders, "user_id", "price_usd", "cogs_usd")
    totals = o.agg(money_sum("price_usd").alias("gross_revenue"),
                   money_sum("cogs_usd").alias("total_cogs"),
                   money_sum(F.col("price_usd") - F.col("cogs_usd")).alias("revenue_after_cogs"))
    per_user = (o.where(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.avg(F.col("price_usd").cast("double")).alias("m"))
                .agg(F.avg("m").alias("avg_order_value_per_user")))
    return side_by_side(totals, per_user)


INVESTOR_REVENUE_KPIS_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, price_usd, cogs_usd FROM shop_orders),
a AS (SELECT CAST(COALESCE(SUM(price_usd), 0) AS DECIMAL(18,2)) AS gross_revenue,
             CAST(COALESCE(SUM(cogs_usd), 0) AS DECIMAL(18,2)) AS total_cogs,
             CAST(COALESCE(SUM(price_usd - cogs_usd), 0) AS DECIMAL(18,2)) AS revenue_after_cogs
      FROM o),
b AS (SELECT AVG(m) AS avg_order_value_per_user
      FROM (SELECT user_id, AVG(price_usd::DOUBLE) AS m FROM o WHERE user_id IS NOT NULL
            GROUP BY user_id))
SELECT * FROM a, b
"""


def investor_traffic_kpis(t: ShopTables) -> DataFrame:
    sessions = t.sessions.agg(F.countDistinct("website_session_id").alias("total_sessions"))
    single = t.bounced_sessions().agg(F.count(F.lit(1)).alias("single_pageview_sessions"))
    buyers = t.orders.agg(F.countDistinct("user_id").alias("buyers"))
    users = t.sessions.agg(F.countDistinct("user_id").alias("users"))
    return side_by_side(sessions, single, buyers, users).select(
        "total_sessions", "single_pageview_sessions",
        pct("buyers", "users").alias("user_conversion_pct"))


INVESTOR_TRAFFIC_KPIS_SQL = f"""
SELECT (SELECT COUNT(DISTINCT website_session_id) FROM website_sessions) AS total_sessions,
       (SELECT COUNT(*) FROM ({BOUNCED_SQL})) AS single_pageview_sessions,
       100.0::DOUBLE * (SELECT COUNT(DISTINCT user_id) FROM shop_orders)
         / NULLIF((SELECT COUNT(DISTINCT user_id) FROM website_sessions), 0) AS user_conversion_pct
"""


def site_performance_kpis(t: ShopTables) -> DataFrame:
    s = t.session360(counts=True)
    pack = s.agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.countDistinct("user_id").alias("total_users"),
        F.avg("session_duration_min").alias("avg_session_duration_min"),
        F.avg(F.col("total_pageviews").cast("double")).alias("avg_pageviews"),
        F.count_if(F.col("total_pageviews") == 1).alias("single"),
        F.count_if(F.col("orders_in_session") >= 1).alias("converting"))
    return pack.select(
        "total_sessions", "total_users", "avg_session_duration_min", "avg_pageviews",
        pct("single", "total_sessions").alias("single_page_pct"),
        pct("converting", "total_sessions").alias("converting_session_pct"))


SITE_PERFORMANCE_KPIS_SQL = with_views("""
SELECT COUNT(*) AS total_sessions, COUNT(DISTINCT user_id) AS total_users,
       AVG(session_duration_min) AS avg_session_duration_min,
       AVG(total_pageviews::DOUBLE) AS avg_pageviews,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE total_pageviews = 1) / NULLIF(COUNT(*), 0)
           AS single_page_pct,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE orders_in_session >= 1) / NULLIF(COUNT(*), 0)
           AS converting_session_pct
FROM session360
""", "session360")


def visitor_loyalty(t: ShopTables) -> DataFrame:
    per_user = (t.sessions.where(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.countDistinct("website_session_id").alias("n")))
    return per_user.agg(F.count_if(F.col("n") == 1).alias("one_session_users"),
                        F.count_if(F.col("n") > 1).alias("returning_users"))


VISITOR_LOYALTY_SQL = """
SELECT COUNT(*) FILTER (WHERE n = 1) AS one_session_users,
       COUNT(*) FILTER (WHERE n > 1) AS returning_users
FROM (SELECT user_id, COUNT(DISTINCT website_session_id) AS n FROM website_sessions
      WHERE user_id IS NOT NULL GROUP BY user_id)
"""


def pageview_kpis(t: ShopTables) -> DataFrame:
    stored = spread(t.sessions.select("website_session_id"), "website_session_id")
    per_session = t.pageview_rollup(counts=True).join(stored, "website_session_id", "left_semi")
    return per_session.agg(
        F.coalesce(F.sum("total_pageviews"), F.lit(0)).cast("bigint").alias("total_pageviews"),
        F.count(F.lit(1)).alias("unique_page_views"))


PAGEVIEW_KPIS_SQL = """
SELECT COUNT(DISTINCT website_pageview_id) AS total_pageviews,
       COUNT(DISTINCT website_session_id) AS unique_page_views
FROM website_pageviews
WHERE website_session_id IN (SELECT website_session_id FROM website_sessions)
"""


def search_channel_kpis(t: ShopTables, sources: Sequence[str] = DEFAULT_SEARCH_SOURCES
                        ) -> DataFrame:
    """Sessions and orders for each listed source (exact text), beside all sessions."""
    spark = t.spark
    listed = spark.createDataFrame([(s,) for s in sources], "utm_source string")
    src = F.col("utm_source")
    keyed = distinct_sessions(t.sessions, "utm_source").select(
        F.when(src.isin(*sources), src).alias("utm_source"), F.lit(1).alias("w"))
    counts = (keyed.unionByName(listed.select("utm_source", F.lit(0).alias("w")))
              .groupBy("utm_source").agg(F.sum("w").cast("bigint").alias("sessions")))
    counts = counts.withColumn("total_sessions",
                               F.sum("sessions").over(Window.partitionBy()).cast("bigint"))
    orders = (t.orders_traffic().where(src.isin(*sources)).groupBy("utm_source")
              .agg(F.count(F.lit(1)).alias("orders")))
    return (counts.where(src.isNotNull()).join(orders, "utm_source", "left")
            .select("utm_source", "sessions",
                    F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
                    "total_sessions"))


SEARCH_CHANNEL_KPIS_SQL = with_views("""
, listed AS (SELECT * FROM (VALUES ('gsearch'), ('bsearch')) v(utm_source)),
s AS (SELECT DISTINCT website_session_id, utm_source FROM website_sessions)
SELECT l.utm_source,
       (SELECT COUNT(*) FROM s WHERE s.utm_source = l.utm_source) AS sessions,
       (SELECT COUNT(*) FROM orders360 o WHERE o.utm_source = l.utm_source) AS orders,
       (SELECT COUNT(*) FROM s) AS total_sessions
FROM listed l
""", "orders360")


def kpi_cube(t: ShopTables) -> DataFrame:
    """Sessions, visitors, orders and revenue for every combination of source, device and campaign, subtotals included.

    Rows are aggregated to one per visitor and set of values before Spark expands
    them to the eight combinations. Orders have the values of their session.
    """
    by = ["utm_source", "device_type", "utm_campaign"]
    sessions = distinct_sessions(t.sessions, "user_id", *by).groupBy("user_id", *by).agg(F.count(F.lit(1)).alias("sessions"))
    orders = t.orders_traffic().groupBy(*by).agg(F.count(F.lit(1)).alias("orders"), money_sum("price_usd").alias("gross_revenue"))
    both = sessions.unionByName(orders, allowMissingColumns=True)

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)

    flags = {c: F.grouping(c) == 0 for c in by}
    return both.cube(*by).agg(
        *[flag.alias(f"by_{c.split('_')[1]}") for c, flag in flags.items()], total("sessions"),
        F.countDistinct("user_id").alias("visitors"), total("orders"), money_sum("gross_revenue").alias("gross_revenue")).select(
        "by_source", F.col("by_type").alias("by_device"), "by_campaign", *by, "sessions", "visitors", "orders", "gross_revenue")


KPI_CUBE_SQL = """
WITH s AS (SELECT DISTINCT website_session_id, user_id, utm_source, device_type, utm_campaign FROM website_sessions),
o AS (SELECT DISTINCT order_id, website_session_id, price_usd FROM shop_orders),
r AS (SELECT utm_source, device_type, utm_campaign, website_session_id, user_id, NULL AS order_id, NULL AS price_usd FROM s
      UNION ALL SELECT utm_source, device_type, utm_campaign, NULL, NULL, order_id, price_usd
      FROM o LEFT JOIN s USING (website_session_id))
SELECT GROUPING(utm_source) = 0 AS by_source, GROUPING(device_type) = 0 AS by_device,
       GROUPING(utm_campaign) = 0 AS by_campaign, utm_source, device_type, utm_campaign,
       COUNT(website_session_id) AS sessions, COUNT(DISTINCT user_id) AS visitors, COUNT(order_id) AS orders,
       COALESCE(SUM(price_usd), 0) AS gross_revenue
FROM r GROUP BY CUBE (utm_source, device_type, utm_campaign)
"""
