"""Structured Streaming jobs over arriving shop tables.

* ``run_session_rollup``: per-session pageview count, first and last view and
  bounce flag, kept current as pageviews arrive, however late.
* ``run_order_ingest``: a de-duplicated order table, appended exactly once.
* ``run_conversion_by_month``: monthly sessions and converted sessions from two
  streams, late rows updating past months.

There is no lateness cut-off: every row counts however late, so every key seen is
kept. The session rollup keeps them in a table by ranges of the key (see
``keyed_table``), of which a batch reads what it touches; the other jobs keep them
in the state store, spread over the shuffle partitions by key. Progress and state live in the checkpoint folder, so a
restarted query resumes after the last committed batch; sinks are idempotent per
batch id, so a batch re-run after a failure writes the same result again.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.columns import pct, year_month
from shoplens.sources.files import path_exists
from shoplens.sources.schemas import SHOP_ORDERS
from shoplens.streaming.keyed_table import KeyedTable
from shoplens.streaming.sources import start_query, table_stream

ROLLUP_SCHEMA = T.StructType([
    T.StructField("website_session_id", T.LongType()),
    T.StructField("total_pageviews", T.LongType()),
    T.StructField("first_view_at", T.TimestampNTZType()),
    T.StructField("last_view_at", T.TimestampNTZType()),
    T.StructField("is_bounce", T.IntegerType()),
])

# What is kept of every pageview that has been counted.
VIEWS_SCHEMA = T.StructType([
    T.StructField("website_pageview_id", T.LongType()),
    T.StructField("website_session_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

MONTHLY_SCHEMA = T.StructType([
    T.StructField("year_month", T.StringType()),
    T.StructField("sessions", T.LongType()),
    T.StructField("converted_sessions", T.LongType()),
    T.StructField("conversion_rate_pct", T.DoubleType()),
])


def run_session_rollup(spark: SparkSession, location: str, table_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Count each arriving pageview once, and add it to its session's row."""
    stream = table_stream(spark, location, "website_pageviews", max_files_per_trigger).select(*VIEWS_SCHEMA.names)
    seen = KeyedTable(spark, os.path.join(table_path, "seen"), VIEWS_SCHEMA, "website_pageview_id")
    views = F.sum("total_pageviews")
    columns = [views.alias("total_pageviews"), F.min("first_view_at").alias("first_view_at"),
               F.max("last_view_at").alias("last_view_at"), F.when(views == 1, 1).otherwise(0).alias("is_bounce")]

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = seen.add_new(batch, batch_id).select(
            "website_session_id", F.lit(1).cast("bigint").alias("total_pageviews"),
            F.col("created_at").alias("first_view_at"), F.col("created_at").alias("last_view_at"))
        rollup_table(spark, table_path).merge(new, batch_id, *columns)

    return start_query(stream.writeStream.foreachBatch(merge), spark, checkpoint, available_now)


def rollup_table(spark: SparkSession, table_path: str) -> KeyedTable:
    return KeyedTable(spark, table_path, ROLLUP_SCHEMA, "website_session_id")


def read_session_rollup(spark: SparkSession, table_path: str) -> DataFrame:
    return rollup_table(spark, table_path).read()


def run_order_ingest(spark: SparkSession, location: str, table_path: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True,
                     state_partitions: int | None = None):
    """Append each new order id once to a Parquet table (file sink, exactly once)."""
    stream = table_stream(spark, location, "shop_orders", max_files_per_trigger)
    deduped = stream.dropDuplicates(["order_id"])
    return start_query(deduped.writeStream.outputMode("append").format("parquet")
                       .option("path", table_path), spark, checkpoint, available_now,
                       state_partitions)


def read_order_table(spark: SparkSession, table_path: str) -> DataFrame:
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], SHOP_ORDERS)
    return spark.read.schema(SHOP_ORDERS).parquet(table_path)


def monthly_keys(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """One stream of (kind, year_month, id): sessions by start month, ordering sessions by order month."""
    s = sessions.select(F.lit("session").alias("kind"), year_month("created_at").alias("year_month"),
                        F.col("website_session_id").alias("id"))
    o = (orders.where(F.col("website_session_id").isNotNull())
         .select(F.lit("converted").alias("kind"), year_month("created_at").alias("year_month"),
                 F.col("website_session_id").alias("id")))
    return s.unionByName(o)


def run_conversion_by_month(spark: SparkSession, location: str, table_path: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True,
                            state_partitions: int | None = None):
    keys = monthly_keys(table_stream(spark, location, "website_sessions", max_files_per_trigger),
                        table_stream(spark, location, "shop_orders", max_files_per_trigger))
    sessions, converted = (F.count_if(F.col("kind") == kind) for kind in ("session", "converted"))
    counts = (keys.dropDuplicates(["kind", "year_month", "id"]).groupBy("year_month")
              .agg(sessions.alias("sessions"), converted.alias("converted_sessions")))
    most = [F.max(c) for c in ("sessions", "converted_sessions")]  # counts only grow

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("sessions > 0").persist(StorageLevel.DISK_ONLY)
        monthly_table(spark, table_path).merge(
            rows, batch_id, most[0].alias("sessions"), most[1].alias("converted_sessions"),
            pct(most[1], most[0]).alias("conversion_rate_pct"))
        rows.unpersist()

    return start_query(counts.writeStream.outputMode("update").foreachBatch(merge), spark,
                       checkpoint, available_now, state_partitions)


def monthly_table(spark: SparkSession, table_path: str) -> KeyedTable:
    return KeyedTable(spark, table_path, MONTHLY_SCHEMA, "year_month")


def read_conversion_by_month(spark: SparkSession, table_path: str) -> DataFrame:
    return monthly_table(spark, table_path).read()
