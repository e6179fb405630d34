"""Results stay exact when one key holds a third of the rows.

The smallest tables are extended with made-up rows: one session receives as
many extra pageviews as half of all pageviews (a third of the result), one
buyer as many extra orders as half of all orders, and a third of all orders
have no session id. The skew-sensitive queries are then compared with DuckDB.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, data_root
from shoplens import jobs
from shoplens.plans import activity, customers, engagement, features, journeys, kpis, pages, products, revenue
from shoplens.sources import quality
from shoplens.sources.tables import read_table

HOT_SESSION = 990_000_000_001
HOT_USER = 990_000_000_002


@pytest.fixture(scope="module")
def skewed_root(spark):
    base = data_root("sf0.001")
    root = tempfile.mkdtemp(prefix="shoplens-skew-")
    pv = read_table(spark, base, "website_pageviews")
    n_pv = pv.count()
    # Made-up crawler views: one session, times spread over three years, a few repeats.
    extra_pv = (spark.range(n_pv // 2)
                .select((F.col("id") + 980_000_000_000).alias("website_pageview_id"),
                        (F.lit("2021-01-01 00:00:00").cast("timestamp_ntz")
                         + F.make_dt_interval(F.lit(0), F.lit(0), F.col("id") % 26000 * 60))
                        .alias("created_at"),
                        F.lit(HOT_SESSION).alias("website_session_id"),
                        F.when(F.col("id") % 3 == 0, "/home").when(F.col("id") % 3 == 1, "/cart")
                        .otherwise("/products").alias("pageview_url")))
    pv.unionByName(extra_pv).unionByName(extra_pv.limit(5)).write.parquet(
        os.path.join(root, "website_pageviews.parquet"))

    sessions = read_table(spark, base, "website_sessions")
    hot = spark.createDataFrame(
        [(HOT_SESSION, "2021-01-01 00:00:00", HOT_USER, 0, "gsearch", "nonbrand", "g_ad_1",
          "desktop", None)], sessions.schema.simpleString().replace("timestamp_ntz", "string")
    ).withColumn("created_at", F.col("created_at").cast("timestamp_ntz"))
    sessions.unionByName(hot).write.parquet(os.path.join(root, "website_sessions.parquet"))

    orders = read_table(spark, base, "shop_orders")
    n_orders = orders.count()
    # Made-up orders of one buyer; every third of them has no session.
    extra_orders = (spark.range(n_orders // 2)
                    .select((F.col("id") + 970_000_000_000).alias("order_id"),
                            (F.lit("2022-06-01 00:00:00").cast("timestamp_ntz")
                             + F.make_dt_interval(F.col("id") % 400, F.lit(0), F.lit(0)))
                            .alias("created_at"),
                            F.when(F.col("id") % 3 == 0, F.lit(None))
                            .otherwise(F.lit(HOT_SESSION)).alias("website_session_id"),
                            F.lit(HOT_USER).alias("user_id"), F.lit(1).cast("bigint")
                            .alias("primary_product_id"), F.lit(1).cast("bigint")
                            .alias("items_purchased"),
                            F.lit(10).cast("decimal(18,2)").alias("price_usd"),
                            F.lit(4).cast("decimal(18,2)").alias("cogs_usd")))
    null_session = orders.withColumn("website_session_id", F.lit(None).cast("bigint")).withColumn(
        "order_id", F.col("order_id") + 960_000_000_000)
    orders.unionByName(extra_orders.select(*orders.columns)).unionByName(null_session).write.parquet(
        os.path.join(root, "shop_orders.parquet"))
    for name in ("order_items", "order_item_refunds", "products", "product_pages", "csv_export_lines"):
        read_table(spark, base, name).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


CASES = {
    "build_orders360": (jobs.build_orders360, features.ORDERS360_SQL),
    "build_session360": (jobs.build_session360, features.SESSION360_SQL),
    "session_paths": (jobs.session_paths, pages.SESSION_PATHS_SQL),
    "orders_by_path": (jobs.orders_by_path, pages.ORDERS_BY_PATH_SQL),
    "first_vs_repeat_orders": (jobs.first_vs_repeat_orders, revenue.FIRST_VS_REPEAT_ORDERS_SQL),
    "repeat_purchase_interval": (jobs.repeat_purchase_interval,
                                 revenue.REPEAT_PURCHASE_INTERVAL_SQL),
    "visitor_loyalty": (jobs.visitor_loyalty, kpis.VISITOR_LOYALTY_SQL),
    "bounce_by_page": (jobs.bounce_by_page, engagement.BOUNCE_BY_PAGE_SQL),
    "landing_pages": (jobs.landing_pages, pages.LANDING_PAGES_SQL),
    "product_top_channels": (jobs.product_top_channels, products.PRODUCT_TOP_CHANNELS_SQL),
    "multi_touch_attribution": (jobs.multi_touch_attribution, customers.MULTI_TOUCH_ATTRIBUTION_SQL),
    "customer_rfm_scores": (jobs.customer_rfm_scores, customers.CUSTOMER_RFM_SCORES_SQL),
    "abandoned_carts": (jobs.abandoned_carts, customers.ABANDONED_CARTS_SQL),
    "rebuilt_sessions": (jobs.rebuilt_sessions, journeys.REBUILT_SESSIONS_SQL),
    "peak_concurrent_sessions": (jobs.peak_concurrent_sessions, activity.PEAK_CONCURRENT_SESSIONS_SQL),
    "kpi_cube": (jobs.kpi_cube, kpis.KPI_CUBE_SQL),
    "source_quality_report": (jobs.source_quality_report, quality.QUALITY_REPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_skewed_tables_match_sql(spark, skewed_root, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, skewed_root), skewed_root, sql)
