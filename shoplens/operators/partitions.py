"""Dealing rows out to tasks that stay small in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt out by ``keys`` to as many tasks as the session has shuffle partitions.

    Left alone, adaptive execution merges shuffled partitions up to a size that it
    measures after compression. Ids that count up compress so well that a merged
    task can hold ten times that size once it groups or sorts its rows. Partitions
    of a given number are not merged, nor are those that are joined with them.
    Grouping by these keys, or by more, needs no other shuffle, so no task lists
    keys before it either.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
