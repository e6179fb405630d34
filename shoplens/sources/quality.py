"""Loading the raw shop tables cleanly, and checking them.

``load_source_tables`` writes one de-duplicated copy per table (identical rows
kept once, nothing else touched) and reports rows read and written.
``quality_report`` counts repeated keys, missing required values and references
that point nowhere. Every count is an aggregate by key or an anti join on
pre-aggregated keys, so the checks scale with the tables.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.partitions import spread
from shoplens.sources.schemas import RAW_TABLES
from shoplens.sources.sinks import write_table
from shoplens.sources.tables import ShopTables, read_table


def load_source_tables(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write each raw table de-duplicated under ``out_dir``; one report row per table.

    Each table is written as a new version of ``out_dir/<table>`` (see
    ``sinks.write_table``), so a rerun replaces the clean copies. It has up to as
    many files as the session has shuffle partitions.
    """
    rows = []
    for name in RAW_TABLES:
        df = read_table(spark, root, name)
        written = write_table(spread(df, *df.columns).distinct(), os.path.join(out_dir, name))
        rows.append((name, df.count(), written.count()))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint")


def _key_checks(table: str, df: DataFrame, key: str, missing: tuple[str, ...]) -> DataFrame:
    """Repeated keys, and keys with a null in each column of ``missing``, from one aggregation by key."""
    keys = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"),
                               *[F.max(F.col(c).isNull()).alias(f"no_{c}") for c in missing])
    known = F.col(key).isNotNull()
    failing = keys.agg((F.sum("n") - F.count(key)).alias("duplicate_key"),
                       *[F.count_if(known & F.col(f"no_{c}")).alias(f"null_{c}") for c in missing])
    rows = [F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("check_name"),
                     F.coalesce(name, F.lit(0)).cast("bigint").alias("failing_rows")) for name in failing.columns]
    return failing.select(F.inline(F.array(*rows)))


def _orphan_check(table: str, check: str, df: DataFrame, key: str, parent: DataFrame, ref: str) -> DataFrame:
    """Distinct ``key`` values whose non-null ``ref`` has no row in ``parent``.

    Keys are first counted per reference (each key carries one reference, as
    rows equal in the key are copies), so a very common reference is a single
    row when it meets the anti join; the distinct count itself spreads that
    reference's rows over (reference, key).
    """
    per_ref = df.where(F.col(ref).isNotNull()).groupBy(ref).agg(F.countDistinct(key).alias("keys"))
    return (per_ref.join(parent.select(ref).distinct(), ref, "left_anti")
            .agg(F.coalesce(F.sum("keys"), F.lit(0)).cast("bigint").alias("failing_rows"))
            .select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), "failing_rows"))


def quality_report(t: ShopTables) -> DataFrame:
    """Failing keys per table and check: one pass per table for its own columns, one per reference."""
    checks = [
        _key_checks("website_sessions", t.sessions, "website_session_id", ("user_id",)),
        _key_checks("website_pageviews", t.pageviews, "website_pageview_id", ("created_at", "pageview_url")),
        _key_checks("shop_orders", t.orders, "order_id", ("user_id", "website_session_id")),
        _key_checks("order_items", t.items, "order_item_id", ("price_usd",)),
        _key_checks("order_item_refunds", t.refunds, "order_item_refund_id", ("refund_amount_usd",)),
        _orphan_check("website_pageviews", "orphan_session", t.pageviews, "website_pageview_id", t.sessions,
                      "website_session_id"),
        _orphan_check("shop_orders", "orphan_session", t.orders, "order_id", t.sessions, "website_session_id"),
        _orphan_check("order_items", "orphan_order", t.items, "order_item_id", t.orders, "order_id"),
        _orphan_check("order_items", "orphan_product", t.items, "order_item_id", t.products, "product_id"),
        _orphan_check("order_item_refunds", "orphan_item", t.refunds, "order_item_refund_id", t.items,
                      "order_item_id"),
    ]
    return reduce(DataFrame.unionByName, checks)


QUALITY_REPORT_SQL = """
SELECT 'website_sessions' AS table_name, 'duplicate_key' AS check_name,
       COUNT(*) - COUNT(DISTINCT website_session_id) AS failing_rows FROM website_sessions
UNION ALL SELECT 'website_sessions', 'null_user_id',
       COUNT(DISTINCT website_session_id) FILTER (WHERE user_id IS NULL) FROM website_sessions
UNION ALL SELECT 'website_pageviews', 'duplicate_key',
       COUNT(*) - COUNT(DISTINCT website_pageview_id) FROM website_pageviews
UNION ALL SELECT 'website_pageviews', 'null_created_at',
       COUNT(DISTINCT website_pageview_id) FILTER (WHERE created_at IS NULL) FROM website_pageviews
UNION ALL SELECT 'website_pageviews', 'null_pageview_url',
       COUNT(DISTINCT website_pageview_id) FILTER (WHERE pageview_url IS NULL) FROM website_pageviews
UNION ALL SELECT 'website_pageviews', 'orphan_session', COUNT(DISTINCT website_pageview_id)
       FROM website_pageviews WHERE website_session_id NOT IN (SELECT website_session_id
                                                              FROM website_sessions)
UNION ALL SELECT 'shop_orders', 'duplicate_key', COUNT(*) - COUNT(DISTINCT order_id) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'null_user_id',
       COUNT(DISTINCT order_id) FILTER (WHERE user_id IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'null_website_session_id',
       COUNT(DISTINCT order_id) FILTER (WHERE website_session_id IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'orphan_session', COUNT(DISTINCT order_id) FROM shop_orders
       WHERE website_session_id IS NOT NULL
         AND website_session_id NOT IN (SELECT website_session_id FROM website_sessions)
UNION ALL SELECT 'order_items', 'duplicate_key', COUNT(*) - COUNT(DISTINCT order_item_id)
       FROM order_items
UNION ALL SELECT 'order_items', 'null_price_usd',
       COUNT(DISTINCT order_item_id) FILTER (WHERE price_usd IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'orphan_order', COUNT(DISTINCT order_item_id) FROM order_items
       WHERE order_id NOT IN (SELECT order_id FROM shop_orders)
UNION ALL SELECT 'order_items', 'orphan_product', COUNT(DISTINCT order_item_id) FROM order_items
       WHERE product_id NOT IN (SELECT product_id FROM products)
UNION ALL SELECT 'order_item_refunds', 'duplicate_key',
       COUNT(*) - COUNT(DISTINCT order_item_refund_id) FROM order_item_refunds
UNION ALL SELECT 'order_item_refunds', 'null_refund_amount_usd',
       COUNT(DISTINCT order_item_refund_id) FILTER (WHERE refund_amount_usd IS NULL)
       FROM order_item_refunds
UNION ALL SELECT 'order_item_refunds', 'orphan_item', COUNT(DISTINCT order_item_refund_id)
       FROM order_item_refunds WHERE order_item_id NOT IN (SELECT order_item_id FROM order_items)
"""

LOAD_SOURCE_TABLES_SQL = """
SELECT 'website_sessions' AS table_name, (SELECT COUNT(*) FROM website_sessions) AS rows_read,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM website_sessions)) AS rows_written
UNION ALL SELECT 'website_pageviews', (SELECT COUNT(*) FROM website_pageviews),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM website_pageviews))
UNION ALL SELECT 'shop_orders', (SELECT COUNT(*) FROM shop_orders),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders))
UNION ALL SELECT 'order_items', (SELECT COUNT(*) FROM order_items),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_items))
UNION ALL SELECT 'order_item_refunds', (SELECT COUNT(*) FROM order_item_refunds),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_item_refunds))
UNION ALL SELECT 'products', (SELECT COUNT(*) FROM products),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products))
"""
