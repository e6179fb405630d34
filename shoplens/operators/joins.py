"""Joins that stay balanced when one key value is very common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_nulls_apart(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on ``key`` in which rows with a null key never enter the join.

    A null key matches nothing, yet a shuffle would send every null-key row to
    one task. Those rows are instead passed through with null right-hand columns
    and appended, so the join itself only sees real keys and can reuse an
    existing partitioning of ``right`` by ``key``.
    """
    matched = left.where(F.col(key).isNotNull()).join(right, key, "left")
    missing = [F.lit(None).cast(right.schema[c].dataType).alias(c)
               for c in right.columns if c != key]
    unmatched = left.where(F.col(key).isNull()).select("*", *missing)
    return matched.unionByName(unmatched.select(*matched.columns))
