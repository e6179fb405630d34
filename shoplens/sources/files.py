"""File checks through Hadoop's FileSystem, so paths may be local, HDFS or object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of all files and folders in ``folder``; none if it does not exist."""
    fs, p = _fs_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def read_text(spark: SparkSession, path: str) -> str:
    """The whole text of a small file."""
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file; it appears under its name only once it is whole."""
    fs, unfinished = _fs_path(spark, f"{path}.unfinished")
    stream = fs.create(unfinished, False)
    stream.write(text.encode())
    stream.close()
    fs.rename(unfinished, _fs_path(spark, path)[1])
