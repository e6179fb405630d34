"""Report filters with other parameters than their defaults, checked with DuckDB."""

import datetime as dt

from compare import assert_same_rows, data_root
from shoplens.plans import features, filters, kpis
from shoplens.sources.tables import load_tables


def test_order_segment_with_empty_lists_keeps_all_orders(spark):
    root = data_root("odd")
    t = load_tables(spark, root)
    df = filters.order_segment_filter(t, filters.OrderSegment())
    assert_same_rows(df, root, features.with_views(
        "SELECT order_id, utm_source, device_type, product_name, utm_campaign FROM orders360",
        "orders360"))


def test_order_segment_by_product_matches_exact_names(spark):
    root = data_root("odd")
    t = load_tables(spark, root)
    seg = filters.OrderSegment(products=("Velvet Fox, Duo Pack", "Crème Koala Deluxe"),
                               devices=("Mobile", "desktop"))
    assert_same_rows(filters.order_segment_filter(t, seg), root, features.with_views("""
        SELECT order_id, utm_source, device_type, product_name, utm_campaign FROM orders360
        WHERE product_name IN ('Velvet Fox, Duo Pack', 'Crème Koala Deluxe')
          AND device_type IN ('Mobile', 'desktop')""", "orders360"))


def test_date_filter_defaults_to_the_order_history(spark):
    root = data_root("sf0.01")
    t = load_tables(spark, root)
    df = filters.date_segment_filter(t, filters.DateSegment(devices=("mobile",)))
    assert_same_rows(df, root, features.with_views("""
        , b AS (SELECT CAST(MIN(order_date) AS DATE) AS lo, CAST(MAX(order_date) AS DATE) AS hi
                FROM orders360),
        pv AS (SELECT DISTINCT website_pageview_id, website_session_id FROM website_pageviews, b
               WHERE CAST(created_at AS DATE) BETWEEN b.lo AND b.hi)
        SELECT 'order' AS entity, order_id AS entity_id FROM orders360, b
        WHERE CAST(order_date AS DATE) BETWEEN b.lo AND b.hi AND device_type IN ('mobile')
        UNION ALL SELECT 'pageview', website_pageview_id FROM pv
        UNION ALL SELECT DISTINCT 'session', website_session_id FROM website_sessions
        WHERE website_session_id IN (SELECT website_session_id FROM pv)""", "orders360"))


def test_slice_with_all_keeps_every_session(spark):
    root = data_root("sf0.01")
    t = load_tables(spark, root)
    counts = {r.entity: r.n for r in filters.session_slice(t, filters.SessionSlice())
              .groupBy("entity").count().withColumnRenamed("count", "n").collect()}
    assert counts["session"] == t.sessions.select("website_session_id").distinct().count()
    stored = t.sessions.select("website_session_id")
    assert counts["pageview"] == (t.pageviews.join(stored, "website_session_id", "left_semi")
                                  .select("website_pageview_id").distinct().count())


def test_filtered_bundle_feeds_kpi_packs(spark):
    root = data_root("sf0.01")
    t = load_tables(spark, root)
    cut = filters.filter_dates_and_segments(
        t, filters.DateSegment(dt.date(2022, 1, 1), dt.date(2022, 12, 31)))
    got = kpis.kpi_conversion(cut).first()
    assert_same_rows(kpis.kpi_conversion(cut), root, """
        WITH pv AS (SELECT website_session_id FROM website_pageviews
                    WHERE CAST(created_at AS DATE) BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'),
        s AS (SELECT DISTINCT website_session_id FROM website_sessions
              WHERE website_session_id IN (SELECT website_session_id FROM pv)),
        o AS (SELECT DISTINCT website_session_id FROM shop_orders
              WHERE CAST(created_at AS DATE) BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
                AND website_session_id IS NOT NULL)
        SELECT (SELECT COUNT(*) FROM o) AS converted_sessions, (SELECT COUNT(*) FROM s) AS total_sessions,
               100.0::DOUBLE * (SELECT COUNT(*) FROM o) / (SELECT COUNT(*) FROM s) AS conversion_rate_pct""")
    assert got.total_sessions > 0
