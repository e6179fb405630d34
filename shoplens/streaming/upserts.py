"""Keeping the order and session tables current as raw rows arrive, late or repeated.

Both jobs read their raw tables as file streams. Rows that have arrived before are
told by their key and dropped: each raw table has a table of the rows seen, of which
a micro-batch reads only the key ranges that it falls into (see ``keyed_table``).
Each micro-batch therefore adds only new orders, refunds, sessions or pageviews.

What is known of every order or session so far is kept in a table of facts.
A batch merges its rows into the ranges of that table which they touch, and then
writes the same ranges of the result table anew (see ``keyed_table``). So the
result holds one row per key, and a batch costs in proportion to the ranges it
touches, however many batches came before.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.columns import minutes_between
from shoplens.operators.rollups import CART_PAGE, CHECKOUT_PAGES, page_flag
from shoplens.plans.features import ORDER_TRAFFIC_ATTRIBUTES, SESSION_ATTRIBUTES, funnel_stage
from shoplens.sources.schemas import RAW_TABLES
from shoplens.streaming.keyed_table import KEYS_PER_RANGE, KeyedTable
from shoplens.streaming.sources import start_query, table_stream

ORDERS360_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("website_session_id", T.LongType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("price_usd", T.DecimalType(18, 2)), T.StructField("cogs_usd", T.DecimalType(18, 2)),
    T.StructField("items_purchased", T.LongType()),
    T.StructField("refund_amount_usd", T.DecimalType(18, 2)),
    T.StructField("product_name", T.StringType()), T.StructField("utm_source", T.StringType()),
    T.StructField("utm_campaign", T.StringType()), T.StructField("utm_content", T.StringType()),
    T.StructField("device_type", T.StringType()), T.StructField("is_repeat_session", T.IntegerType()),
])

SESSION360_SCHEMA = T.StructType([
    T.StructField("website_session_id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("session_created_at", T.TimestampNTZType()),
    T.StructField("is_repeat_session", T.IntegerType()), T.StructField("utm_source", T.StringType()),
    T.StructField("utm_campaign", T.StringType()), T.StructField("utm_content", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("session_duration_min", T.DoubleType()),
    T.StructField("total_pageviews", T.LongType()), T.StructField("orders_in_session", T.LongType()),
    T.StructField("is_bounce", T.IntegerType()), T.StructField("funnel_stage", T.StringType()),
])

def _part(schema: T.StructType, *names: str) -> T.StructType:
    return T.StructType([schema[n] for n in names])


# Columns of the order table that the order's own row and its product give.
ORDER_COLUMNS = ("user_id", "website_session_id", "order_date", "price_usd", "cogs_usd", "items_purchased",
                 "product_name")

ORDER_FACTS_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order", _part(ORDERS360_SCHEMA, *ORDER_COLUMNS)),
    T.StructField("refund", T.DecimalType(28, 2)),
    T.StructField("traffic", _part(ORDERS360_SCHEMA, *ORDER_TRAFFIC_ATTRIBUTES)),
])

TRAFFIC_SCHEMA = T.StructType([T.StructField("website_session_id", T.LongType()), ORDER_FACTS_SCHEMA["traffic"]])

SESSION_ORDERS_SCHEMA = T.StructType([
    T.StructField("website_session_id", T.LongType()), T.StructField("order_id", T.LongType()),
])

SESSION_FACTS_SCHEMA = T.StructType([
    T.StructField("website_session_id", T.LongType()),
    T.StructField("views", T.LongType()), T.StructField("orders", T.LongType()),
    T.StructField("first_view_at", T.TimestampNTZType()), T.StructField("last_view_at", T.TimestampNTZType()),
    T.StructField("saw_checkout", T.IntegerType()), T.StructField("saw_cart", T.IntegerType()),
])


def rows_stream(streams: dict[str, DataFrame]) -> DataFrame:
    """One stream of (kind, <table struct columns>), in which a row fills only the column of its table."""
    parts = []
    for kind, df in streams.items():
        cols = [F.struct(*df.columns) if other == kind else F.lit(None).cast(odf.schema) for other, odf in streams.items()]
        parts.append(df.select(F.lit(kind).alias("kind"), *[c.alias(name) for c, name in zip(cols, streams)]))
    return reduce(DataFrame.unionByName, parts)


def _land(spark: SparkSession, batch: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Write the micro-batch once and return the written copy, from which each table's rows can be read alone."""
    landed = os.path.join(folder, "landing", f"{batch_id:012d}-{uuid.uuid4().hex}")
    batch.write.mode("errorifexists").parquet(landed)
    return spark.read.schema(batch.schema).parquet(landed)


def _seen(spark: SparkSession, folder: str, kind: str, schema: T.StructType, keys_per_range: int) -> KeyedTable:
    return KeyedTable(spark, os.path.join(folder, "seen", kind), schema, RAW_TABLES[kind][1], keys_per_range)


def _new_rows(batch: DataFrame, kind: str, folder: str, batch_id: int, keys_per_range: int) -> DataFrame:
    """The batch's rows of one raw table that never arrived before, each once."""
    seen = _seen(batch.sparkSession, folder, kind, batch.schema[kind].dataType, keys_per_range)
    return seen.add_new(batch.where(F.col("kind") == kind).select(f"{kind}.*"), batch_id)


# --- orders ------------------------------------------------------------------------------

def orders360_table(spark: SparkSession, folder: str, keys_per_range: int = KEYS_PER_RANGE) -> KeyedTable:
    return KeyedTable(spark, os.path.join(folder, "orders360"), ORDERS360_SCHEMA, "order_id", keys_per_range)


def run_orders360_upsert(spark: SparkSession, location: str, products: DataFrame, folder: str,
                         checkpoint: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True, keys_per_range: int = KEYS_PER_RANGE):
    """Merge arriving orders, refunds and sessions into the order table by order_id."""
    used = {"shop_orders": ("order_id", "user_id", "website_session_id", "created_at", "price_usd", "cogs_usd",
                            "items_purchased", "primary_product_id"),
            "order_item_refunds": ("order_item_refund_id", "order_id", "refund_amount_usd"),
            "website_sessions": ("website_session_id", *ORDER_TRAFFIC_ATTRIBUTES)}
    stream = rows_stream({n: table_stream(spark, location, n, max_files_per_trigger).select(*columns)
                          for n, columns in used.items()})

    def state(name: str, schema: T.StructType, key: str) -> KeyedTable:
        return KeyedTable(spark, os.path.join(folder, "state", name), schema, key, keys_per_range)

    table = orders360_table(spark, folder, keys_per_range)
    facts = state("order_facts", ORDER_FACTS_SCHEMA, "order_id")
    traffic = state("session_traffic", TRAFFIC_SCHEMA, "website_session_id")
    session_orders = state("session_orders", SESSION_ORDERS_SCHEMA, "website_session_id")
    product_names = products.select(F.col("product_id").alias("primary_product_id"), "product_name").dropDuplicates(
        ["primary_product_id"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = _land(spark, batch, folder, batch_id)
        new = {kind: _new_rows(batch, kind, folder, batch_id, keys_per_range) for kind in used}
        orders = (new["shop_orders"].withColumnRenamed("created_at", "order_date")
                  .join(product_names, "primary_product_id", "left"))
        refunds = (new["order_item_refunds"].groupBy("order_id")
                   .agg(F.sum("refund_amount_usd").cast("decimal(28,2)").alias("refund")))
        sessions = new["website_sessions"].select(
            "website_session_id", F.struct(*ORDER_TRAFFIC_ATTRIBUTES).alias("traffic"))
        placed = orders.where(F.col("website_session_id").isNotNull()).select("website_session_id", "order_id")

        # New sessions meet the orders that came before them, new orders all sessions so far.
        waiting = session_orders.read(session_orders.ranges_of(sessions), batch_id).join(sessions, "website_session_id")
        known = traffic.read(traffic.ranges_of(placed), batch_id).unionByName(sessions)
        tagged = waiting.unionByName(placed.join(known, "website_session_id")).select("order_id", "traffic")

        news = (orders.select("order_id", F.struct(*ORDER_COLUMNS).alias("order"))
                .unionByName(refunds, allowMissingColumns=True).unionByName(tagged, allowMissingColumns=True))
        ranges = facts.merge(news, batch_id, F.first("order", ignorenulls=True).alias("order"),
                             F.sum("refund").cast("decimal(28,2)").alias("refund"),
                             F.first("traffic", ignorenulls=True).alias("traffic"))
        session_orders.add(placed, batch_id)
        traffic.add(sessions, batch_id)
        refund = F.coalesce("refund", F.lit(0)).cast("decimal(18,2)").alias("refund_amount_usd")
        table.replace(facts.read(ranges, batch_id + 1).where(F.col("order").isNotNull())
                      .select("order_id", "order.*", refund, "traffic.*"), ranges, batch_id)

    return start_query(stream.writeStream.foreachBatch(merge), spark, checkpoint, available_now)


def read_orders360(spark: SparkSession, folder: str) -> DataFrame:
    return orders360_table(spark, folder).read()


# --- sessions ------------------------------------------------------------------------------

def session360_table(spark: SparkSession, folder: str, keys_per_range: int = KEYS_PER_RANGE) -> KeyedTable:
    return KeyedTable(spark, os.path.join(folder, "session360"), SESSION360_SCHEMA, "website_session_id",
                      keys_per_range)


def run_session360_upsert(spark: SparkSession, location: str, folder: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True,
                          state_partitions: int | None = None, keys_per_range: int = KEYS_PER_RANGE):
    """Merge arriving sessions, pageviews and orders into the session table by session id."""
    used = {"website_sessions": ("website_session_id", "created_at", *SESSION_ATTRIBUTES),
            "website_pageviews": ("website_pageview_id", "website_session_id", "created_at",
                                  page_flag(CHECKOUT_PAGES, "saw_checkout"), page_flag((CART_PAGE,), "saw_cart")),
            "shop_orders": ("order_id", "website_session_id")}
    stream = rows_stream({n: table_stream(spark, location, n, max_files_per_trigger).select(*columns)
                          for n, columns in used.items()})
    table = session360_table(spark, folder, keys_per_range)
    facts = KeyedTable(spark, os.path.join(folder, "state", "session_facts"), SESSION_FACTS_SCHEMA,
                       "website_session_id", keys_per_range)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = _land(spark, batch, folder, batch_id)
        new = {kind: _new_rows(batch, kind, folder, batch_id, keys_per_range) for kind in used}
        one = F.lit(1).cast("bigint")
        views = new["website_pageviews"].select(
            "website_session_id", one.alias("views"),
            F.col("created_at").alias("first_view_at"), F.col("created_at").alias("last_view_at"),
            "saw_checkout", "saw_cart")
        orders = new["shop_orders"].where(F.col("website_session_id").isNotNull()).select(
            "website_session_id", one.alias("orders"))
        touched = facts.merge(
            views.unionByName(orders, allowMissingColumns=True), batch_id,
            *[F.sum(c).alias(c) for c in ("views", "orders")], F.min("first_view_at").alias("first_view_at"),
            *[F.max(c).alias(c) for c in ("last_view_at", "saw_checkout", "saw_cart")])
        sessions = _seen(spark, folder, "website_sessions", new["website_sessions"].schema, keys_per_range)
        ranges = sorted({*touched, *sessions.ranges_of(new["website_sessions"])})
        n_views, n_orders = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("views", "orders"))
        rows = sessions.read(ranges, batch_id + 1).join(facts.read(ranges, batch_id + 1), "website_session_id", "left").select(
            "website_session_id", F.col("created_at").alias("session_created_at"), *SESSION_ATTRIBUTES,
            minutes_between("first_view_at", "last_view_at").alias("session_duration_min"),
            n_views.alias("total_pageviews"), n_orders.alias("orders_in_session"),
            F.when(n_views == 1, 1).otherwise(0).alias("is_bounce"),
            funnel_stage(n_views == 1, n_orders, F.col("saw_checkout"), F.col("saw_cart")).alias("funnel_stage"))
        table.replace(rows, ranges, batch_id)

    return start_query(stream.writeStream.foreachBatch(merge), spark, checkpoint, available_now)


def read_session360(spark: SparkSession, folder: str) -> DataFrame:
    return session360_table(spark, folder).read()
