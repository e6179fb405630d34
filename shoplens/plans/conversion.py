"""Conversion and channel attribution: orders set against the sessions that could convert.

Numerators and denominators are aggregated on their own tables and joined on
the (small) group key afterwards, which is both the cheap plan and the one that
cannot fan out. Labels of unattributed traffic are cleaned the same way on both
sides before they are compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import money_sum, others_label, pct, ratio, year_month
from shoplens.operators.reshape import to_wide
from shoplens.operators.rollups import distinct_sessions
from shoplens.operators.standardize import zscores
from shoplens.plans.features import with_views
from shoplens.sources.tables import ShopTables

# Products compared in the monthly product conversion chart by default.
DEFAULT_CONVERSION_PRODUCTS = ("Plush Otter Classic", "Sleepy Sloth Mini")

# Channel measures standardized across sources.
ZSCORE_KPIS = ("total_sessions", "bounce_rate_pct", "aov", "conversion_rate_pct",
               "gross_profit_pct", "sessions_per_user")


def conversion_by_month(t: ShopTables) -> DataFrame:
    sessions = t.sessions.groupBy(year_month("created_at").alias("year_month")).agg(
        F.countDistinct("website_session_id").alias("sessions"))
    converted = (t.orders.groupBy(year_month("created_at").alias("year_month"))
                 .agg(F.countDistinct("website_session_id").alias("converted_sessions")))
    joined = sessions.join(converted, "year_month", "left")
    conv = F.coalesce(F.col("converted_sessions"), F.lit(0)).cast("bigint")
    return joined.select("year_month", "sessions", conv.alias("converted_sessions"),
                         pct(conv, "sessions").alias("conversion_rate_pct"))


CONVERSION_BY_MONTH_SQL = """
WITH s AS (SELECT strftime(created_at, '%Y-%m') AS year_month,
                  COUNT(DISTINCT website_session_id) AS sessions
           FROM website_sessions GROUP BY 1),
o AS (SELECT strftime(created_at, '%Y-%m') AS year_month,
             COUNT(DISTINCT website_session_id) AS converted_sessions
      FROM shop_orders GROUP BY 1)
SELECT s.year_month, s.sessions, COALESCE(o.converted_sessions, 0) AS converted_sessions,
       100.0::DOUBLE * COALESCE(o.converted_sessions, 0) / s.sessions AS conversion_rate_pct
FROM s LEFT JOIN o USING (year_month)
"""


def conversion_by_month_product(t: ShopTables,
                                products: Sequence[str] = DEFAULT_CONVERSION_PRODUCTS
                                ) -> DataFrame:
    o = t.orders360(traffic=False, refunds=False)
    if not products:
        o = o.where(F.lit(False))
    converted = (o.where(F.col("product_name").isin(*products))
                 .groupBy(year_month("order_date").alias("year_month"), "product_name")
                 .agg(F.countDistinct("website_session_id").alias("converted_sessions")))
    sessions = t.sessions.groupBy(year_month("created_at").alias("year_month")).agg(
        F.countDistinct("website_session_id").alias("sessions"))
    return (converted.join(sessions, "year_month", "left")
            .select("year_month", "product_name", "converted_sessions", "sessions",
                    pct("converted_sessions", "sessions").alias("conversion_rate_pct")))


CONVERSION_BY_MONTH_PRODUCT_SQL = with_views("""
, c AS (SELECT strftime(order_date, '%Y-%m') AS year_month, product_name,
               COUNT(DISTINCT website_session_id) AS converted_sessions
        FROM orders360 WHERE product_name IN ('Plush Otter Classic', 'Sleepy Sloth Mini')
        GROUP BY 1, 2),
s AS (SELECT strftime(created_at, '%Y-%m') AS year_month,
             COUNT(DISTINCT website_session_id) AS sessions FROM website_sessions GROUP BY 1)
SELECT c.year_month, c.product_name, c.converted_sessions, s.sessions,
       100.0::DOUBLE * c.converted_sessions / s.sessions AS conversion_rate_pct
FROM c LEFT JOIN s USING (year_month)
""", "orders360")


def _sessions_and_orders_by_label(t: ShopTables) -> DataFrame:
    sessions = (t.sessions.groupBy(others_label("utm_source").alias("source_label"))
                .agg(F.countDistinct("website_session_id").alias("sessions")))
    orders = (t.orders_traffic().groupBy(others_label("utm_source").alias("source_label"))
              .agg(F.count(F.lit(1)).alias("orders")))
    return sessions.join(orders, "source_label", "full")


def conversion_by_source(t: ShopTables) -> DataFrame:
    return _sessions_and_orders_by_label(t).select(
        "source_label", "sessions", "orders", ratio("orders", "sessions").alias("conversion"))


_LABEL_SQL = "CASE WHEN utm_source IS NULL OR utm_source IN ('NULL', '') THEN 'Others' " \
             "ELSE utm_source END"

CONVERSION_BY_SOURCE_SQL = with_views(f"""
, s AS (SELECT {_LABEL_SQL} AS source_label, COUNT(DISTINCT website_session_id) AS sessions
        FROM website_sessions GROUP BY 1),
o AS (SELECT {_LABEL_SQL} AS source_label, COUNT(DISTINCT order_id) AS orders
      FROM orders360 GROUP BY 1)
SELECT COALESCE(s.source_label, o.source_label) AS source_label, s.sessions, o.orders,
       o.orders::DOUBLE / s.sessions AS conversion
FROM s FULL JOIN o ON s.source_label = o.source_label
""", "orders360")


def sessions_vs_orders_by_source(t: ShopTables) -> DataFrame:
    return (_sessions_and_orders_by_label(t).select("source_label", "sessions", "orders")
            .orderBy(F.desc_nulls_last("sessions"), "source_label"))


SESSIONS_VS_ORDERS_BY_SOURCE_SQL = with_views(f"""
, s AS (SELECT {_LABEL_SQL} AS source_label, COUNT(DISTINCT website_session_id) AS sessions
        FROM website_sessions GROUP BY 1),
o AS (SELECT {_LABEL_SQL} AS source_label, COUNT(DISTINCT order_id) AS orders
      FROM orders360 GROUP BY 1)
SELECT COALESCE(s.source_label, o.source_label) AS source_label, s.sessions, o.orders
FROM s FULL JOIN o ON s.source_label = o.source_label
""", "orders360")


def _conversion_by_pair(t: ShopTables, second: str) -> DataFrame:
    sessions = (t.sessions.where(F.col("utm_source").isNotNull() & F.col(second).isNotNull())
                .groupBy("utm_source", second)
                .agg(F.countDistinct("website_session_id").alias("sessions")))
    orders = (t.orders_traffic().where(F.col("utm_source").isNotNull() & F.col(second).isNotNull())
              .groupBy("utm_source", second).agg(F.count(F.lit(1)).alias("orders")))
    n_orders = F.coalesce(F.col("orders"), F.lit(0)).cast("bigint")
    return (sessions.join(orders, ["utm_source", second], "left")
            .select("utm_source", second, "sessions", n_orders.alias("orders"),
                    pct(n_orders, "sessions").alias("conversion_rate_pct")))


def conversion_by_source_campaign(t: ShopTables) -> DataFrame:
    return _conversion_by_pair(t, "utm_campaign")


def conversion_by_source_content(t: ShopTables) -> DataFrame:
    return _conversion_by_pair(t, "utm_content")


_PAIR_SQL = """
, s AS (SELECT utm_source, {c}, COUNT(DISTINCT website_session_id) AS sessions
        FROM website_sessions WHERE utm_source IS NOT NULL AND {c} IS NOT NULL GROUP BY 1, 2),
o AS (SELECT utm_source, {c}, COUNT(DISTINCT order_id) AS orders FROM orders360
      WHERE utm_source IS NOT NULL AND {c} IS NOT NULL GROUP BY 1, 2)
SELECT s.utm_source, s.{c}, s.sessions, COALESCE(o.orders, 0) AS orders,
       100.0::DOUBLE * COALESCE(o.orders, 0) / s.sessions AS conversion_rate_pct
FROM s LEFT JOIN o USING (utm_source, {c})
"""
CONVERSION_BY_SOURCE_CAMPAIGN_SQL = with_views(_PAIR_SQL.format(c="utm_campaign"), "orders360")
CONVERSION_BY_SOURCE_CONTENT_SQL = with_views(_PAIR_SQL.format(c="utm_content"), "orders360")


def channel_kpi_matrix(t: ShopTables, item_revenue: bool = False) -> DataFrame:
    """Per stored source: traffic, bounce, orders, money and conversion.

    ``item_revenue=True`` takes revenue and COGS from order items instead of
    order totals.
    """
    sessions = distinct_sessions(t.sessions, "utm_source", "user_id").where(
        F.col("utm_source").isNotNull())
    bounced = t.bounced_sessions().withColumn("bounced", F.lit(1))
    traffic = (sessions.join(bounced, "website_session_id", "left")
               .groupBy("utm_source").agg(
                   F.count(F.lit(1)).alias("total_sessions"),
                   F.countDistinct("user_id").alias("total_users"),
                   F.count("bounced").alias("bounce_sessions")))
    orders = t.orders_traffic().where(F.col("utm_source").isNotNull())
    if item_revenue:
        # Item amounts are totalled per order first, so the orders meet one row
        # per order and a single aggregation by source gives every order column.
        per_order = (t.items.select("order_item_id", "order_id", "price_usd", "cogs_usd")
                     .dropDuplicates(["order_item_id"]).groupBy("order_id")
                     .agg(F.sum("price_usd").alias("item_price"),
                          F.sum("cogs_usd").alias("item_cogs")))
        orders = (orders.drop("price_usd", "cogs_usd").join(per_order, "order_id", "left")
                  .withColumnRenamed("item_price", "price_usd")
                  .withColumnRenamed("item_cogs", "cogs_usd"))
    order_side = orders.groupBy("utm_source").agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("price_usd").alias("revenue"),
        money_sum("cogs_usd").alias("cogs"),
        F.countDistinct("user_id").alias("buyers"))
    j = traffic.join(order_side, "utm_source", "left")
    return j.select(
        "utm_source", "total_sessions", "total_users", "bounce_sessions",
        pct("bounce_sessions", "total_sessions").alias("bounce_rate_pct"),
        ratio("total_sessions", "total_users").alias("sessions_per_user"),
        "orders", "revenue", "cogs", "buyers",
        ratio("revenue", "orders").alias("aov"),
        pct(F.col("revenue") - F.col("cogs"), "revenue").alias("gross_profit_pct"),
        pct("orders", "total_sessions").alias("conversion_rate_pct"))


def channel_kpi_matrix_items(t: ShopTables) -> DataFrame:
    return channel_kpi_matrix(t, item_revenue=True)


def channel_kpi_zscores(t: ShopTables) -> DataFrame:
    return zscores(channel_kpi_matrix(t), "utm_source", list(ZSCORE_KPIS))


_MATRIX_SQL = """
, s AS (SELECT DISTINCT website_session_id, utm_source, user_id FROM website_sessions
        WHERE utm_source IS NOT NULL),
b AS ({bounced}),
tr AS (SELECT utm_source, COUNT(*) AS total_sessions, COUNT(DISTINCT user_id) AS total_users,
              COUNT(b.website_session_id) AS bounce_sessions
       FROM s LEFT JOIN b USING (website_session_id) GROUP BY 1),
od AS (SELECT * FROM orders360 WHERE utm_source IS NOT NULL),
os AS (SELECT utm_source, COUNT(*) AS orders, {revenue}, COUNT(DISTINCT user_id) AS buyers
       FROM od {items_join} GROUP BY 1),
j AS (SELECT * FROM tr LEFT JOIN os USING (utm_source))
SELECT utm_source, total_sessions, total_users, bounce_sessions,
       100.0::DOUBLE * bounce_sessions / total_sessions AS bounce_rate_pct,
       total_sessions::DOUBLE / NULLIF(total_users, 0) AS sessions_per_user,
       orders, revenue, cogs, buyers,
       revenue::DOUBLE / orders AS aov,
       100.0::DOUBLE * (revenue - cogs)::DOUBLE / NULLIF(revenue::DOUBLE, 0) AS gross_profit_pct,
       100.0::DOUBLE * orders / total_sessions AS conversion_rate_pct
FROM j
"""
_BOUNCED_SQL = """SELECT website_session_id FROM website_pageviews GROUP BY website_session_id
HAVING COUNT(DISTINCT website_pageview_id) = 1"""

CHANNEL_KPI_MATRIX_SQL = with_views(_MATRIX_SQL.format(
    bounced=_BOUNCED_SQL, items_join="",
    revenue="CAST(SUM(price_usd) AS DECIMAL(18,2)) AS revenue, "
            "CAST(SUM(cogs_usd) AS DECIMAL(18,2)) AS cogs"), "orders360")

CHANNEL_KPI_MATRIX_ITEMS_SQL = with_views(_MATRIX_SQL.format(
    bounced=_BOUNCED_SQL,
    items_join="LEFT JOIN (SELECT order_id, SUM(price_usd) AS ip, SUM(cogs_usd) AS ic FROM "
               "(SELECT DISTINCT order_item_id, order_id, price_usd, cogs_usd FROM order_items) "
               "GROUP BY order_id) it USING (order_id)",
    revenue="CAST(COALESCE(SUM(it.ip), 0) AS DECIMAL(18,2)) AS revenue, "
            "CAST(COALESCE(SUM(it.ic), 0) AS DECIMAL(18,2)) AS cogs"), "orders360")

CHANNEL_KPI_ZSCORES_SQL = CHANNEL_KPI_MATRIX_SQL.replace(
    "\nSELECT utm_source, total_sessions, total_users, bounce_sessions,",
    "\n, m AS (SELECT utm_source, total_sessions, total_users, bounce_sessions,", 1).rstrip() + """)
, l AS (UNPIVOT (SELECT utm_source, total_sessions::DOUBLE AS total_sessions,
                        bounce_rate_pct::DOUBLE AS bounce_rate_pct, aov::DOUBLE AS aov,
                        conversion_rate_pct::DOUBLE AS conversion_rate_pct,
                        gross_profit_pct::DOUBLE AS gross_profit_pct,
                        sessions_per_user::DOUBLE AS sessions_per_user FROM m)
        ON total_sessions, bounce_rate_pct, aov, conversion_rate_pct, gross_profit_pct,
           sessions_per_user INTO NAME kpi VALUE v),
st AS (SELECT kpi, AVG(v) AS mu, STDDEV_POP(v) AS sd FROM l GROUP BY kpi)
SELECT l.utm_source, l.kpi,
       CASE WHEN l.v IS NULL THEN NULL WHEN st.sd = 0 THEN 0.0 ELSE (l.v - st.mu) / st.sd END
           AS z_score
FROM l JOIN st USING (kpi)
"""


# Sources that the standing heatmap shows as columns.
HEATMAP_SOURCES = ("bsearch", "gsearch", "socialbook")


def channel_kpi_heatmap(t: ShopTables, sources: tuple[str, ...] | None = HEATMAP_SOURCES) -> DataFrame:
    """The z-scores of all sources with one row per KPI and a column for each of ``sources``.

    Without ``sources``, every source found becomes a column. Sources match exactly.
    """
    return to_wide(channel_kpi_zscores(t), "kpi", "utm_source", "z_score", sources, fill=None)


CHANNEL_KPI_HEATMAP_SQL = f"""
SELECT kpi, MAX(z_score) FILTER (WHERE utm_source = 'bsearch') AS bsearch,
       MAX(z_score) FILTER (WHERE utm_source = 'gsearch') AS gsearch,
       MAX(z_score) FILTER (WHERE utm_source = 'socialbook') AS socialbook
FROM ({CHANNEL_KPI_ZSCORES_SQL}) GROUP BY kpi
"""
