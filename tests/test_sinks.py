"""Written tables and keyed logs: reruns replace results without removing files."""

import os
import pathlib
from pyspark.sql import types as T

from compare import assert_same_rows, data_root
from shoplens.sources import quality
from shoplens.sources.schemas import RAW_TABLES
from shoplens.sources.sinks import current_version, export_table, read_current, write_table
from shoplens.streaming.keyed_table import KeyedTable


def test_rewrite_adds_a_version_and_readers_take_the_newest(spark, tmp_path):
    path = str(tmp_path / "table")
    first = spark.createDataFrame([(1, "a")], "k long, v string")
    second = spark.createDataFrame([(1, "b"), (2, "c")], "k long, v string")
    write_table(first, path)
    old = current_version(spark, path)
    written = write_table(second, path)
    assert sorted(map(tuple, written.collect())) == [(1, "b"), (2, "c")]
    assert sorted(map(tuple, read_current(spark, path).collect())) == [(1, "b"), (2, "c")]
    assert current_version(spark, path) != old and os.path.isdir(old.replace("file:", ""))


def test_export_rounds_for_display(spark, tmp_path):
    df = spark.createDataFrame([(1.23456, 2.5)], "a double, b double")
    out = export_table(df, str(tmp_path / "out"), fmt="csv").first()
    assert (out.a, out.b) == (1.23, 2.5)


def _counts_table(spark, path):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("n", T.LongType())])
    return KeyedTable(spark, path, schema, "k", keys_per_range=10)


def test_unfinished_versions_are_passed_over(spark, scratch_dir):
    path = os.path.join(scratch_dir, "unfinished")
    write_table(spark.range(3), path)
    os.makedirs(os.path.join(path, "version=99990101T000000-unfinished"))
    assert read_current(spark, path).count() == 3


def test_clean_copies_hold_each_source_row_once(spark, tmp_path):
    quality.load_source_tables(spark, data_root("odd"), str(tmp_path))
    for name in RAW_TABLES:
        assert_same_rows(read_current(spark, str(tmp_path / name)), data_root("odd"), f"SELECT DISTINCT * FROM {name}")


def test_clean_copies_are_made_in_partitions_that_are_not_merged(spark, tmp_path):
    quality.load_source_tables(spark, data_root("sf0.001"), str(tmp_path))
    files = read_current(spark, str(tmp_path / "website_pageviews")).inputFiles()
    assert len(files) == int(spark.conf.get("spark.sql.shuffle.partitions"))
