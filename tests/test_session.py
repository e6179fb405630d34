"""Session helpers: cluster sizing and the shared folder."""

from shoplens.session import cluster_conf, ensure_checkpoint_dir, folder_is_shared, input_tag, shared_path


def test_cluster_conf_sizes_partitions_from_input():
    big = cluster_conf(100 * 1024 ** 4, executor_cores=8, executors=1000)
    assert big["spark.sql.shuffle.partitions"] == "25600"
    assert big["spark.sql.adaptive.enabled"] == "true"
    small = cluster_conf(10 * 1024 ** 3, executor_cores=4, executors=10)
    assert small["spark.sql.shuffle.partitions"] == "120"


def test_shared_folder_comes_from_the_session(spark):
    folder = ensure_checkpoint_dir(spark)
    assert folder == spark.conf.get("spark.checkpoint.dir")
    assert shared_path(spark, "tables", "x").startswith(folder.rstrip("/"))


def test_input_tag_is_stable_and_distinct():
    assert input_tag("/data/a") == input_tag("/data/a/")
    assert input_tag("/data/a") != input_tag("/data/b")
    assert input_tag("s3a://bucket/shop") == input_tag("s3a://bucket/shop/")


def test_a_local_disk_is_shared_by_one_machine_only():
    assert folder_is_shared("/tmp/warehouse", "local[8]")
    assert not folder_is_shared("file:/tmp/warehouse", "yarn")
    assert not folder_is_shared("/tmp/warehouse", "local-cluster[3,2,1024]")
    assert folder_is_shared("s3a://bucket/warehouse", "spark://host:7077")
