"""Approximate distinct counts for very large traffic.

HyperLogLog++ sketches (``approx_count_distinct``) merge map-side and need a
fixed few kilobytes per group, so visitors per month or buyers per source never
shuffle the user ids themselves. The relative standard deviation is 1%, well
inside the stated 5% bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import year_month
from shoplens.operators.rollups import distinct_sessions
from shoplens.sources.tables import ShopTables

# Relative standard deviation asked of the sketches.
SKETCH_RSD = 0.01


def approx_users_by_month(t: ShopTables, rsd: float = SKETCH_RSD) -> DataFrame:
    """Sessions are de-duplicated by id first, so the month aggregate has no distinct
    count: mixing one with a sketch would carry a sketch buffer per (month, session)."""
    return (distinct_sessions(t.sessions, "created_at", "user_id")
            .groupBy(year_month("created_at").alias("year_month"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("est_users"),
                 F.count(F.lit(1)).alias("sessions")))


def approx_buyers_by_source(t: ShopTables, rsd: float = SKETCH_RSD) -> DataFrame:
    return (t.orders_traffic().where(F.col("utm_source").isNotNull()).groupBy("utm_source")
            .agg(F.approx_count_distinct("user_id", rsd).alias("est_buyers"),
                 F.count(F.lit(1)).alias("orders")))
