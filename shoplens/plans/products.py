"""Product measures from order items and refunds: refunds, delays, pairs and channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import days_between, page_of, pct, ratio, year_month
from shoplens.operators.pairs import basket_pair_counts
from shoplens.operators.rollups import CART_PAGE, distinct_orders
from shoplens.plans.features import product360, with_views
from shoplens.sources.tables import ShopTables


def _distinct_items(t: ShopTables, *columns: str) -> DataFrame:
    return t.items.select("order_item_id", *columns).dropDuplicates(["order_item_id"])


def _distinct_refunds(t: ShopTables, *columns: str) -> DataFrame:
    return t.refunds.select("order_item_refund_id", *columns).dropDuplicates(
        ["order_item_refund_id"])


def _names(t: ShopTables) -> DataFrame:
    return t.products.select("product_id", "product_name").dropDuplicates(["product_id"])


def refund_count_by_product(t: ShopTables) -> DataFrame:
    refunds = _distinct_refunds(t, "order_item_id")
    items = _distinct_items(t, "product_id")
    return (refunds.join(items, "order_item_id").join(_names(t), "product_id")
            .groupBy("product_name").agg(F.count(F.lit(1)).alias("refund_count"))
            .orderBy(F.desc("refund_count"), "product_name"))


REFUND_COUNT_BY_PRODUCT_SQL = """
SELECT p.product_name, COUNT(*) AS refund_count
FROM (SELECT DISTINCT order_item_refund_id, order_item_id FROM order_item_refunds) r
JOIN (SELECT DISTINCT order_item_id, product_id FROM order_items) i USING (order_item_id)
JOIN products p USING (product_id)
GROUP BY 1
"""


def refund_delay_by_product(t: ShopTables) -> DataFrame:
    refunds = _distinct_refunds(t, "order_item_id", F.col("created_at").alias("refunded_at"))
    items = _distinct_items(t, "product_id", F.col("created_at").alias("ordered_at"))
    per_product = (refunds.join(items, "order_item_id").groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("refund_count"),
                        F.avg(days_between("ordered_at", "refunded_at")).alias("avg_refund_days")))
    return (per_product.join(_names(t), "product_id", "left")
            .select("product_id", "product_name", "refund_count", "avg_refund_days"))


REFUND_DELAY_BY_PRODUCT_SQL = """
SELECT i.product_id, p.product_name, COUNT(*) AS refund_count,
       AVG(date_diff('microsecond', i.created_at, r.created_at) / 8.64e10) AS avg_refund_days
FROM (SELECT DISTINCT order_item_refund_id, order_item_id, created_at FROM order_item_refunds) r
JOIN (SELECT DISTINCT order_item_id, product_id, created_at FROM order_items) i USING (order_item_id)
LEFT JOIN products p ON p.product_id = i.product_id
GROUP BY 1, 2
"""


def cross_sell_pairs(t: ShopTables) -> DataFrame:
    pairs = basket_pair_counts(t.items.select("order_id", "product_id"))
    n1 = _names(t).select(F.col("product_id").alias("product_id_1"),
                          F.col("product_name").alias("product_name_1"))
    n2 = _names(t).select(F.col("product_id").alias("product_id_2"),
                          F.col("product_name").alias("product_name_2"))
    return (pairs.join(n1, "product_id_1", "left").join(n2, "product_id_2", "left")
            .select("product_id_1", "product_id_2", "product_name_1", "product_name_2", "orders"))


CROSS_SELL_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL)
SELECT a.product_id AS product_id_1, c.product_id AS product_id_2,
       p1.product_name AS product_name_1, p2.product_name AS product_name_2,
       COUNT(*) AS orders
FROM b a JOIN b c ON a.order_id = c.order_id AND a.product_id < c.product_id
LEFT JOIN products p1 ON p1.product_id = a.product_id
LEFT JOIN products p2 ON p2.product_id = c.product_id
GROUP BY 1, 2, 3, 4
"""


def product_top_channels(t: ShopTables) -> DataFrame:
    """Per product: sessions and buyers reached through its orders, and their top source and device.

    One aggregation over (product, order) rows: distinct counts for the reach,
    and ``mode`` for the most frequent source and device (nulls ignored, ties to
    the smallest value), which keeps one small value count per product.
    """
    product_orders = (t.items.select("product_id", "order_id").where(F.col("product_id").isNotNull())
                      .distinct())
    orders = t.orders_traffic().select("order_id", "website_session_id", "user_id", "utm_source",
                                       "device_type")
    return (product_orders.join(orders, "order_id").groupBy("product_id").agg(
        F.countDistinct("website_session_id").alias("total_sessions"),
        F.countDistinct("user_id").alias("unique_buyers"),
        F.mode("utm_source", deterministic=True).alias("top_utm_source"),
        F.mode("device_type", deterministic=True).alias("top_device_type")))


PRODUCT_TOP_CHANNELS_SQL = with_views("""
, base AS (SELECT x.product_id, o.order_id, o.website_session_id, o.user_id, o.utm_source,
                  o.device_type
           FROM (SELECT DISTINCT product_id, order_id FROM order_items WHERE product_id IS NOT NULL) x
           JOIN orders360 o USING (order_id)),
src AS (SELECT product_id, utm_source, COUNT(*) AS n FROM base WHERE utm_source IS NOT NULL
        GROUP BY 1, 2),
dev AS (SELECT product_id, device_type, COUNT(*) AS n FROM base WHERE device_type IS NOT NULL
        GROUP BY 1, 2),
ts AS (SELECT product_id, arg_min(utm_source, (-n, utm_source)) AS top_utm_source FROM src
       GROUP BY 1),
td AS (SELECT product_id, arg_min(device_type, (-n, device_type)) AS top_device_type FROM dev
       GROUP BY 1),
r AS (SELECT product_id, COUNT(DISTINCT website_session_id) AS total_sessions,
             COUNT(DISTINCT user_id) AS unique_buyers FROM base GROUP BY 1)
SELECT r.product_id, r.total_sessions, r.unique_buyers, ts.top_utm_source, td.top_device_type
FROM r LEFT JOIN ts USING (product_id) LEFT JOIN td USING (product_id)
""", "orders360")


def build_product360(t: ShopTables) -> DataFrame:
    return product360(t.products, t.items, t.refunds, t.orders)


def launch_sales_curve(t: ShopTables) -> DataFrame:
    """Per product and whole weeks since its launch: items, orders and item revenue.

    Weeks are counted from the product's launch time to the item's order time
    (floor of days / 7); items ordered before the launch fall in negative weeks.
    The product table is a small dimension joined to the items.
    """
    items = _distinct_items(t, "order_id", "product_id", "created_at", "price_usd")
    launches = t.products.select("product_id", "product_name",
                                 F.col("created_at").alias("launched_at")).dropDuplicates(
        ["product_id"])
    week = F.floor(days_between("launched_at", "created_at") / 7).cast("int")
    return (items.join(launches, "product_id")
            .groupBy("product_id", "product_name", week.alias("weeks_since_launch"))
            .agg(F.count(F.lit(1)).alias("items"), F.countDistinct("order_id").alias("orders"),
                 F.sum("price_usd").cast("decimal(18,2)").alias("revenue")))


LAUNCH_SALES_CURVE_SQL = """
WITH i AS (SELECT DISTINCT order_item_id, order_id, product_id, created_at, price_usd
           FROM order_items)
SELECT i.product_id, p.product_name,
       CAST(floor(date_diff('microsecond', p.created_at, i.created_at) / 8.64e10 / 7) AS INTEGER)
           AS weeks_since_launch,
       COUNT(*) AS items, COUNT(DISTINCT i.order_id) AS orders,
       CAST(SUM(i.price_usd) AS DECIMAL(18,2)) AS revenue
FROM i JOIN products p USING (product_id)
GROUP BY 1, 2, 3
"""


def refund_rate_by_month(t: ShopTables) -> DataFrame:
    """Per product and month of order: items sold, items refunded and the refund rate in percent.

    Items are distinct item ids; an item counts as refunded once however many
    refunds it got. Refunds are reduced to distinct refunded item ids before
    they meet the items, so the join sees one row per item on each side.
    """
    items = _distinct_items(t, "product_id", "created_at")
    refunded = (t.refunds.select("order_item_id").distinct().withColumn("refunded", F.lit(1)))
    return (items.join(refunded, "order_item_id", "left")
            .groupBy("product_id", year_month("created_at").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("items"), F.count("refunded").alias("refunded_items"))
            .withColumn("refund_rate_pct", pct("refunded_items", "items"))
            .join(_names(t), "product_id", "left")
            .select("product_id", "product_name", "year_month", "items", "refunded_items",
                    "refund_rate_pct"))


REFUND_RATE_BY_MONTH_SQL = """
WITH i AS (SELECT DISTINCT order_item_id, product_id, created_at FROM order_items),
r AS (SELECT DISTINCT order_item_id FROM order_item_refunds),
g AS (SELECT i.product_id, strftime(i.created_at, '%Y-%m') AS year_month, COUNT(*) AS items,
             COUNT(r.order_item_id) AS refunded_items
      FROM i LEFT JOIN r USING (order_item_id) GROUP BY 1, 2)
SELECT g.product_id, p.product_name, g.year_month, g.items, g.refunded_items,
       100.0::DOUBLE * g.refunded_items / g.items AS refund_rate_pct
FROM g LEFT JOIN products p USING (product_id)
"""


def product_page_funnel(t: ShopTables) -> DataFrame:
    """Per product: sessions that viewed its page, reached the cart and ordered it, with step rates.

    Pageviews are reduced to one row per session, and per session and product,
    before anything is joined to them; only the small page list meets single views.
    """
    page_products = t.product_pages.groupBy(page_of("pageview_url").alias("page")).agg(
        F.collect_set("product_id").alias("shown"))
    views = t.pageviews.select("website_session_id", "website_pageview_id", page_of("pageview_url").alias("page")
                               ).dropDuplicates(["website_session_id", "website_pageview_id"])
    sessions = views.groupBy("website_session_id").agg(
        F.count(F.lit(1)).alias("pages"), F.max((F.coalesce("page", F.lit("")) == CART_PAGE).cast("int")).alias("cart"))
    seen = (views.join(page_products, "page").select("website_session_id", F.explode("shown").alias("product_id"))
            .groupBy("website_session_id", "product_id").agg(F.count(F.lit(1)).alias("views")))
    placed = distinct_orders(t.orders, "website_session_id").where(F.col("website_session_id").isNotNull())
    bought = (t.items.select("order_id", "product_id").distinct().join(placed, "order_id")
              .select("website_session_id", "product_id").distinct().withColumn("bought", F.lit(1)))
    ordered = F.when((F.col("cart") == 1) & (F.col("bought") == 1), 1)
    per_product = (seen.join(sessions, "website_session_id").join(bought, ["website_session_id", "product_id"], "left")
                   .groupBy("product_id").agg(
                       F.sum("views").alias("product_pageviews"), F.count(F.lit(1)).alias("page_sessions"),
                       F.sum("cart").alias("cart_sessions"), F.count(ordered).alias("order_sessions"),
                       F.sum(ordered * F.col("pages")).alias("pages")))
    counts = ("product_pageviews", "page_sessions", "cart_sessions", "order_sessions")
    return (t.products.select("product_id", "product_name").dropDuplicates(["product_id"])
            .join(per_product, "product_id", "left")
            .select("product_id", "product_name", "pages",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
            .select("product_id", "product_name", *counts, pct("cart_sessions", "page_sessions").alias("cart_rate_pct"),
                    pct("order_sessions", "cart_sessions").alias("order_rate_pct"),
                    ratio("pages", "order_sessions").alias("avg_pages_per_session")))


PRODUCT_PAGE_FUNNEL_SQL = r"""
WITH v AS (SELECT DISTINCT website_pageview_id, website_session_id AS sid,
                  regexp_replace(split_part(lower(pageview_url), '?', 1), '/$', '') AS page FROM website_pageviews),
g AS (SELECT DISTINCT product_id, regexp_replace(split_part(lower(pageview_url), '?', 1), '/$', '') AS page
      FROM product_pages),
s AS (SELECT sid, COUNT(*) AS pages, COALESCE(BOOL_OR(page = '/cart'), FALSE) AS cart FROM v GROUP BY 1),
p AS (SELECT product_id, sid, COUNT(*) AS views FROM v JOIN g USING (page) GROUP BY 1, 2),
b AS (SELECT DISTINCT i.product_id, o.website_session_id AS sid, 1 AS bought FROM shop_orders o JOIN order_items i USING (order_id)),
f AS (SELECT p.*, s.pages, s.cart, s.cart AND b.bought IS NOT NULL AS ordered
      FROM p JOIN s USING (sid) LEFT JOIN b ON b.sid = p.sid AND b.product_id = p.product_id),
c AS (SELECT d.product_id, d.product_name, COALESCE(SUM(views), 0) AS product_pageviews, COUNT(sid) AS page_sessions,
             COUNT(*) FILTER (WHERE cart) AS cart_sessions, COUNT(*) FILTER (WHERE ordered) AS order_sessions,
             SUM(pages) FILTER (WHERE ordered) AS pages
      FROM products d LEFT JOIN f USING (product_id) GROUP BY 1, 2)
SELECT * EXCLUDE (pages), 100.0::DOUBLE * cart_sessions / NULLIF(page_sessions, 0) AS cart_rate_pct,
       100.0::DOUBLE * order_sessions / NULLIF(cart_sessions, 0) AS order_rate_pct,
       pages::DOUBLE / NULLIF(order_sessions, 0) AS avg_pages_per_session
FROM c
"""


def refund_survival_curve(t: ShopTables) -> DataFrame:
    """Per product and age in days, the chance that an item is still not refunded (a product-limit estimate).

    Items without a refund count as long as they were observed. They are reduced
    to one row per product and age first, so running products see few rows.
    """
    items = _distinct_items(t, "product_id", "created_at")
    refunds = t.refunds.groupBy("order_item_id").agg(F.min("created_at").alias("refunded_at"))
    end = t.items.select("created_at").union(t.refunds.select("created_at")).agg(F.max("created_at").alias("end"))
    last = F.greatest("created_at", F.coalesce("refunded_at", "end"))
    ages = (items.join(refunds, "order_item_id", "left").crossJoin(end)  # one row
            .groupBy("product_id", F.floor(days_between("created_at", last)).cast("int").alias("age_days"))
            .agg(F.count(F.lit(1)).alias("items"), F.count("refunded_at").alias("refunded")))
    by_age = Window.partitionBy("product_id").orderBy("age_days")
    at_risk = F.sum("items").over(by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    left = ages.withColumn("at_risk", at_risk).withColumn(
        "not_refunded_share", F.product(1 - F.col("refunded") / F.col("at_risk")).over(by_age))
    return left.where("refunded > 0").select("product_id", "age_days", "at_risk", "refunded", "not_refunded_share")


REFUND_SURVIVAL_CURVE_SQL = """
WITH i AS (SELECT DISTINCT order_item_id, product_id, created_at FROM order_items),
r AS (SELECT order_item_id, MIN(created_at) AS ts FROM order_item_refunds GROUP BY 1),
e AS (SELECT MAX(created_at) AS z FROM (SELECT created_at FROM order_items UNION ALL
                                        SELECT created_at FROM order_item_refunds)),
a AS (SELECT product_id, ts IS NOT NULL AS back,
             (epoch_us(GREATEST(i.created_at, COALESCE(ts, z))) - epoch_us(i.created_at)) // 86400000000 AS age
      FROM i LEFT JOIN r USING (order_item_id), e),
g AS (SELECT product_id, age, COUNT(*) AS n, COUNT(*) FILTER (WHERE back) AS refunded FROM a GROUP BY 1, 2),
w AS (SELECT *, SUM(n) OVER (PARTITION BY product_id ORDER BY age DESC) AS at_risk FROM g)
SELECT product_id, age::INT AS age_days, at_risk, refunded,
       PRODUCT(1 - refunded / at_risk) OVER (PARTITION BY product_id ORDER BY age) AS not_refunded_share
FROM w QUALIFY refunded > 0
"""
