"""Refreshing the shop tables: the same rows as the single jobs, and all tables or none."""

import os

import pytest

from compare import data_root
from shoplens import jobs
from shoplens.plans import refresh
from shoplens.sources.tables import load_tables


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tables_equal_the_single_jobs(spark, scratch_dir, scale):
    root, path = data_root(scale), os.path.join(scratch_dir, f"refresh-{scale}")
    report = {r.table_name: r for r in refresh.refresh_tables(load_tables(spark, root), path).collect()}
    read = refresh.read_refreshed(spark, path)
    for name, table in read.items():
        single = getattr(jobs, f"build_{name}")(spark, root).select(*table.columns)
        assert table.exceptAll(single).isEmpty() and single.exceptAll(table).isEmpty()
        assert report[name].rows_written == table.count()
    assert len({r.orders_covered + r.orders_missing for r in report.values()}) == 1
    assert report["orders360"].orders_missing == 0


def test_a_failed_run_publishes_nothing(spark, scratch_dir, monkeypatch):
    t, path = load_tables(spark, data_root("sf0.001")), os.path.join(scratch_dir, "refresh-failed")
    refresh.refresh_tables(t, path)
    before = {name: table.inputFiles() for name, table in refresh.read_refreshed(spark, path).items()}
    monkeypatch.setattr(refresh, "customer360", lambda state: state.orders.select("user_id").limit(1).selectExpr(
        "user_id", "explode(array(1L, 2L)) AS total_orders"))
    with pytest.raises(ValueError, match="customer360"):
        refresh.refresh_tables(t, path)
    assert {name: table.inputFiles() for name, table in refresh.read_refreshed(spark, path).items()} == before
