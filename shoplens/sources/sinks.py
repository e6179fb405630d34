"""Writing result tables: Parquet tables for reuse, CSV folders for people.

A table lives in a folder; every write adds a new version below it
(``version=<time>-<id>``) and readers take the newest, so a rerun replaces the
table without deleting anything (nothing is appended to an older version, and
no file the run did not make is removed). Display exports round every
fractional number to two decimals; the Parquet tables keep full precision.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_PREFIX = "version="


def new_version(path: str) -> str:
    """A fresh version folder below the table folder ``path``; versions sort by time."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return os.path.join(path, f"{VERSION_PREFIX}{stamp}-{time.time_ns() % 10**9:09d}-{uuid.uuid4().hex[:6]}")


def current_version(spark: SparkSession, path: str) -> str:
    """The newest version folder of the table folder ``path`` whose write has finished."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [st.getPath().getName() for st in fs.listStatus(folder)
             if st.isDirectory() and st.getPath().getName().startswith(VERSION_PREFIX)
             and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))]
    if not names:
        raise FileNotFoundError(f"no table version under {path}")
    return os.path.join(path, max(names))


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The current (newest) version of the table at ``path``."""
    return spark.read.parquet(current_version(spark, path))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of the table at ``path`` and return the written table.

    A partitioned write is rebalanced by the partition columns first: adaptive
    execution then sizes each writing task to the advisory partition size,
    splitting large partitions and merging small ones, so each folder gets a few
    well-sized files rather than one small file from every task.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    target = new_version(path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return df.sparkSession.read.parquet(target)


def rounded_for_display(df: DataFrame, places: int = 2) -> DataFrame:
    """Round doubles, floats and decimals to ``places`` (half-to-even); other columns stay."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.bround(F.col(f.name), places).alias(f.name))
        elif isinstance(f.dataType, T.DecimalType):
            cols.append(F.bround(F.col(f.name), places).cast(
                T.DecimalType(f.dataType.precision, min(f.dataType.scale, places))).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def export_table(df: DataFrame, path: str, fmt: str = "parquet", places: int = 2) -> DataFrame:
    """Write a query result for display as a new version at ``path``: numbers rounded,
    as a Parquet table or a CSV folder."""
    shown = rounded_for_display(df, places)
    target = new_version(path)
    writer = shown.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", True).csv(target)
        return df.sparkSession.read.schema(shown.schema).option("header", True).csv(target)
    if fmt != "parquet":
        raise ValueError(f"unknown export format {fmt!r}")
    writer.parquet(target)
    return df.sparkSession.read.parquet(target)
