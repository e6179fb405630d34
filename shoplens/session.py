"""Spark session settings and the shared folder for checkpoints and written tables.

The library never picks a machine-local folder on its own: checkpoints, result
tables and streaming state go under the folder named by ``spark.checkpoint.dir``,
which on a cluster points at shared storage, or else under the session's
warehouse folder, unless that is on the disk of one machine of a cluster. Only local runs (tests, notebooks) name a folder themselves,
through :func:`create_session`.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings every job of this library relies on: adaptive execution re-plans
# joins and partition counts from runtime sizes, splits skewed join partitions,
# and timestamps carry no zone shift.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def cluster_conf(input_bytes: int, executor_cores: int, executors: int,
                 target_partition_bytes: int = 256 * 1024 ** 2) -> dict[str, str]:
    """Settings sized for a cluster run over ``input_bytes`` of Parquet input.

    Shuffles carry projected, partially aggregated rows, far fewer bytes than
    the input, so shuffle partitions start at one per 4 GiB of input (at least
    three per core, at most 65536); adaptive execution then merges partitions
    below the advisory size and splits skewed ones. Scans read 512 MiB splits,
    so a 100 TB input is about 200k scan tasks and 25600 shuffle partitions.
    """
    cores = executor_cores * executors
    partitions = max(3 * cores, min(input_bytes // (4 * 1024 ** 3), 65536))
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(2 * target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
    }


def create_session(master: str = "local[*]", app_name: str = "shoplens",
                   shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                   extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Build a session for local runs with the library's recommended settings.

    ``checkpoint_dir`` is used only when the environment names no
    ``spark.checkpoint.dir``. On a cluster, submit with these settings in the
    job configuration instead.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, default: str | None = None) -> str:
    """Return the session's shared folder for checkpoints, written tables and stream state.

    Order: ``spark.checkpoint.dir``, then ``default`` (local runs set it), then
    the session's warehouse folder. The folder name is stable across sessions,
    so a restarted job finds its earlier state. The context's checkpoint folder
    is pointed there too when it has none, so ``DataFrame.checkpoint()`` works.
    On a cluster, a warehouse folder on a local disk is refused: other machines
    could not read what is written there.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = default or spark.conf.get("spark.sql.warehouse.dir")
        if not default and not folder_is_shared(folder, spark.sparkContext.master):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all machines share; {folder} is on a local disk")
        if default:
            spark.conf.set("spark.checkpoint.dir", folder)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def folder_is_shared(folder: str, master: str) -> bool:
    """Whether all processes of a session see ``folder``: any does for a local master, else one not on a local disk."""
    one_machine = master.split("[")[0] == "local"
    return one_machine or ("://" in folder and not folder.startswith("file:"))


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, for written tables and stream state."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root.rstrip("/"), "shoplens", *parts)


def input_tag(root: str) -> str:
    """Short stable tag of an input folder, so outputs of different inputs never mix."""
    name = root.rstrip("/") if "://" in root else os.path.abspath(root)
    return hashlib.sha1(name.encode()).hexdigest()[:12]
