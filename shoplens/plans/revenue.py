"""Orders and revenue over time, by source and by primary product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import days_between, money_sum, pct, year_month, year_quarter
from shoplens.operators.combine import with_share
from shoplens.operators.rollups import distinct_orders
from shoplens.plans.features import with_views
from shoplens.sources.tables import ShopTables


def orders_by_month(t: ShopTables) -> DataFrame:
    return (t.orders.groupBy(year_month("created_at").alias("year_month"))
            .agg(F.countDistinct("order_id").alias("orders")))


ORDERS_BY_MONTH_SQL = """
SELECT strftime(created_at, '%Y-%m') AS year_month, COUNT(DISTINCT order_id) AS orders
FROM shop_orders GROUP BY 1
"""


def first_vs_repeat_orders(t: ShopTables) -> DataFrame:
    """Orders at a buyer's earliest order time are first orders; the rest are repeat orders.

    No window over users: orders are counted per (user, time), then each user
    keeps the count at its earliest time. Both steps aggregate before they
    shuffle, so a buyer with a huge share of orders costs no more than others.
    """
    o = distinct_orders(t.orders, "user_id", "created_at")
    totals = o.agg(F.count(F.lit(1)).alias("all_orders"))
    per_time = (o.where(F.col("user_id").isNotNull()).groupBy("user_id", "created_at")
                .agg(F.count(F.lit(1)).alias("n")))
    first = (per_time.groupBy("user_id").agg(F.min_by("n", "created_at").alias("n"))
             .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("first_orders")))
    both = totals.unionByName(first, allowMissingColumns=True).agg(
        F.max("all_orders").alias("all_orders"), F.max("first_orders").alias("first_orders"))
    rows = F.array(
        F.struct(F.lit("First Order").alias("order_type"), F.col("first_orders").alias("orders")),
        F.struct(F.lit("Repeat Order").alias("order_type"),
                 (F.col("all_orders") - F.col("first_orders")).alias("orders")))
    return (both.select(F.explode(rows).alias("r")).select("r.order_type", "r.orders")
            .where(F.col("orders") > 0))


FIRST_VS_REPEAT_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, created_at FROM shop_orders),
m AS (SELECT user_id, MIN(created_at) AS first_at FROM o WHERE user_id IS NOT NULL GROUP BY 1)
SELECT CASE WHEN o.created_at = m.first_at THEN 'First Order' ELSE 'Repeat Order' END AS order_type,
       COUNT(*) AS orders
FROM o LEFT JOIN m USING (user_id) GROUP BY 1
"""


def revenue_by_source(t: ShopTables) -> DataFrame:
    return (t.orders_traffic().where(F.col("utm_source").isNotNull()).groupBy("utm_source")
            .agg(money_sum("price_usd").alias("gross_revenue")))


REVENUE_BY_SOURCE_SQL = with_views("""
SELECT utm_source, CAST(SUM(price_usd) AS DECIMAL(18,2)) AS gross_revenue FROM orders360
WHERE utm_source IS NOT NULL GROUP BY 1
""", "orders360")


def revenue_by_month(t: ShopTables) -> DataFrame:
    return (distinct_orders(t.orders, "created_at", "price_usd")
            .groupBy(year_month("created_at").alias("year_month"))
            .agg(money_sum("price_usd").alias("gross_revenue")))


REVENUE_BY_MONTH_SQL = """
SELECT strftime(created_at, '%Y-%m') AS year_month, CAST(SUM(price_usd) AS DECIMAL(18,2))
    AS gross_revenue
FROM (SELECT DISTINCT order_id, created_at, price_usd FROM shop_orders) GROUP BY 1
"""


def revenue_vs_cogs_by_month(t: ShopTables) -> DataFrame:
    monthly = (distinct_orders(t.orders, "created_at", "price_usd", "cogs_usd")
               .groupBy(year_month("created_at").alias("year_month"))
               .agg(money_sum("price_usd").alias("price_usd"),
                    money_sum("cogs_usd").alias("cogs_usd")))
    return monthly.unpivot("year_month", ["price_usd", "cogs_usd"], "metric", "amount")


REVENUE_VS_COGS_BY_MONTH_SQL = """
WITH m AS (SELECT strftime(created_at, '%Y-%m') AS year_month,
                  CAST(SUM(price_usd) AS DECIMAL(18,2)) AS price_usd,
                  CAST(SUM(cogs_usd) AS DECIMAL(18,2)) AS cogs_usd
           FROM (SELECT DISTINCT order_id, created_at, price_usd, cogs_usd FROM shop_orders)
           GROUP BY 1)
SELECT year_month, 'price_usd' AS metric, price_usd AS amount FROM m
UNION ALL SELECT year_month, 'cogs_usd', cogs_usd FROM m
"""


def revenue_by_quarter(t: ShopTables) -> DataFrame:
    return (distinct_orders(t.orders, "created_at", "price_usd")
            .groupBy(year_quarter("created_at").alias("year_quarter"))
            .agg(money_sum("price_usd").alias("gross_revenue")))


REVENUE_BY_QUARTER_SQL = """
SELECT CAST(year(created_at) AS VARCHAR) || 'Q' || CAST(quarter(created_at) AS VARCHAR)
           AS year_quarter,
       CAST(SUM(price_usd) AS DECIMAL(18,2)) AS gross_revenue
FROM (SELECT DISTINCT order_id, created_at, price_usd FROM shop_orders) GROUP BY 1
"""


def product_revenue_by_month(t: ShopTables) -> DataFrame:
    return (t.orders360(traffic=False, refunds=False).where(F.col("product_name").isNotNull())
            .groupBy(year_month("order_date").alias("year_month"), "product_name")
            .agg(money_sum("price_usd").alias("gross_revenue"),
                 F.count(F.lit(1)).alias("total_orders")))


PRODUCT_REVENUE_BY_MONTH_SQL = with_views("""
SELECT strftime(order_date, '%Y-%m') AS year_month, product_name,
       CAST(SUM(price_usd) AS DECIMAL(18,2)) AS gross_revenue, COUNT(DISTINCT order_id) AS total_orders
FROM orders360 WHERE product_name IS NOT NULL GROUP BY 1, 2
""", "orders360")


def units_by_product(t: ShopTables) -> DataFrame:
    units = (t.orders360(traffic=False, refunds=False).where(F.col("product_name").isNotNull())
             .groupBy("product_name")
             .agg(F.coalesce(F.sum("items_purchased"), F.lit(0)).cast("bigint").alias("units_sold")))
    return with_share(units, "units_sold")


UNITS_BY_PRODUCT_SQL = with_views("""
, u AS (SELECT product_name, SUM(items_purchased) AS units_sold FROM orders360
        WHERE product_name IS NOT NULL GROUP BY 1)
SELECT product_name, units_sold, 100.0::DOUBLE * units_sold / SUM(units_sold) OVER () AS share_pct
FROM u
""", "orders360")


def refund_amount_by_product(t: ShopTables) -> DataFrame:
    return (t.orders360(traffic=False).where(F.col("product_name").isNotNull())
            .groupBy("product_name").agg(money_sum("refund_amount_usd").alias("refund_amount")))


REFUND_AMOUNT_BY_PRODUCT_SQL = with_views("""
SELECT product_name, CAST(SUM(refund_amount_usd) AS DECIMAL(18,2)) AS refund_amount FROM orders360
WHERE product_name IS NOT NULL GROUP BY 1
""", "orders360")


def repeat_purchase_interval(t: ShopTables) -> DataFrame:
    """Per primary product of buyers' first orders: buyers, repeat buyers and days between orders.

    A buyer's mean gap between consecutive orders is (last - first) / (orders - 1),
    so it is an aggregate per buyer: no window over a buyer's orders, and a buyer
    with a very large share of orders is merged map-side like any other.
    The first order is the earliest, ties broken by the smallest order id.
    """
    o = distinct_orders(t.orders, "user_id", "created_at", "primary_product_id").where(
        F.col("user_id").isNotNull())
    per_buyer = o.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"),
        F.min_by("primary_product_id", F.struct("created_at", "order_id")).alias("product_id"))
    gap = F.when(F.col("n") > 1, days_between("first_at", "last_at") / (F.col("n") - 1))
    names = t.products.select("product_id", "product_name").dropDuplicates(["product_id"])
    return (per_buyer.groupBy("product_id").agg(
                F.count(F.lit(1)).alias("buyers"),
                F.count_if(F.col("n") > 1).alias("repeat_buyers"),
                F.avg(gap).alias("avg_days_between_orders"))
            .withColumn("repeat_buyer_pct", pct("repeat_buyers", "buyers"))
            .join(names, "product_id", "left")
            .select("product_id", "product_name", "buyers", "repeat_buyers", "repeat_buyer_pct",
                    "avg_days_between_orders"))


REPEAT_PURCHASE_INTERVAL_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, created_at, primary_product_id FROM shop_orders
           WHERE user_id IS NOT NULL),
b AS (SELECT user_id, COUNT(*) AS n, MIN(created_at) AS first_at, MAX(created_at) AS last_at,
             arg_min(primary_product_id, (created_at, order_id)) AS product_id
      FROM o GROUP BY 1),
g AS (SELECT product_id, COUNT(*) AS buyers, COUNT(*) FILTER (WHERE n > 1) AS repeat_buyers,
             AVG(CASE WHEN n > 1 THEN date_diff('microsecond', first_at, last_at) / 8.64e10
                      / (n - 1) END) AS avg_days_between_orders
      FROM b GROUP BY 1)
SELECT g.product_id, p.product_name, g.buyers, g.repeat_buyers,
       100.0::DOUBLE * g.repeat_buyers / g.buyers AS repeat_buyer_pct, g.avg_days_between_orders
FROM g LEFT JOIN products p USING (product_id)
"""
