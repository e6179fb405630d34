"""Long results to wide tables for display."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_wide(df: DataFrame, index: str | Sequence[str], column: str, value: str,
            values: Sequence | None = None, fill=0) -> DataFrame:
    """One row per ``index``, one column per value of ``column``, cells from ``value``.

    Missing cells become ``fill``. Pass ``values`` to fix the columns; without
    them Spark first finds the distinct values of ``column``, which is fine for
    dimensions such as sources or campaigns. Each (index, column) pair must hold
    at most one value, as in the long results of this library.
    """
    index = [index] if isinstance(index, str) else list(index)
    grouped = df.groupBy(*index)
    pivoted = (grouped.pivot(column, list(values)) if values is not None
               else grouped.pivot(column)).agg(F.first(value))
    if fill is None:
        return pivoted
    value_cols = [c for c in pivoted.columns if c not in index]
    return pivoted.fillna({c: fill for c in value_cols})
