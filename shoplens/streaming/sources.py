"""Streaming reads of the raw shop tables.

A table is read as a file stream: files are taken in the order they appear,
each file once, with progress kept in the query's checkpoint. A table stored as
one file is read through a filter on its parent folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.files import is_directory
from shoplens.sources.schemas import RAW_TABLES


def table_stream(spark: SparkSession, location: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of ``table`` under ``location`` (a folder of files or one file)."""
    schema = RAW_TABLES[table][0]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for candidate in (os.path.join(location, table), os.path.join(location, f"{table}.parquet")):
        if is_directory(spark, candidate):
            return reader.parquet(candidate)
    single = os.path.join(location, f"{table}.parquet")
    return reader.option("pathGlobFilter", os.path.basename(single)).parquet(location)


def start_query(writer, spark: SparkSession, checkpoint: str, available_now: bool = True,
                state_partitions: int | None = None):
    """Start a streaming write; with an available-now trigger, wait until the input is drained.

    ``state_partitions`` sets the number of state partitions of a new query (a
    restarted query keeps the number recorded in its checkpoint). The session
    setting is changed only while the query starts: the stream runs on its own
    copy of the session, and other jobs keep the session's value.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    if state_partitions:
        spark.conf.set(key, str(state_partitions))
    try:
        query = writer.start()
    finally:
        spark.conf.set(key, before)
    if available_now:
        query.awaitTermination()
    return query
