"""Combining aggregates: one-row packs side by side, and shares of a total."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates into one row.

    Each frame is a global aggregate with its own column names. They are stacked
    and collapsed by one more global aggregate, so no join is planned and each
    input keeps its own partial aggregation.
    """
    names = [c for f in frames for c in f.columns]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in names])


def with_share(df: DataFrame, value: str, out: str = "share_pct") -> DataFrame:
    """Add 100 * value / sum(value) over all rows of a small, already aggregated frame.

    Only for results whose row count is bounded by a dimension (sources,
    devices, products), never for fact rows.
    """
    total = F.sum(F.col(value)).over(Window.partitionBy())
    return df.withColumn(out, F.try_divide(F.lit(100.0) * F.col(value).cast("double"),
                                           total.cast("double")))
