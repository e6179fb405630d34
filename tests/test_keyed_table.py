"""Tables that remember which rows have arrived, over made-up pageviews."""

import os
import tempfile

from shoplens.streaming import streams
from shoplens.streaming.keyed_table import KeyedTable


def _views(spark, *ids):
    return spark.createDataFrame([(i, i % 3, None) for i in ids], streams.VIEWS_SCHEMA)


def _ids(df):
    return sorted(r.website_pageview_id for r in df.collect())


def test_new_rows_are_added_once_and_others_stay_in_place(spark, scratch_dir):
    path = tempfile.mkdtemp(dir=scratch_dir)
    table = KeyedTable(spark, path, streams.VIEWS_SCHEMA, "website_pageview_id", keys_per_range=10)
    assert _ids(table.add_new(_views(spark, 1, 2, 2, 15), 0)) == [1, 2, 15]
    before = table.folders()
    assert _ids(table.add_new(_views(spark, 2, 3, 27), 1)) == [3, 27]
    assert _ids(table.add_new(_views(spark, 2, 3, 27), 1)) == [3, 27]  # the batch runs again after a failure
    assert _ids(table.add_new(_views(spark, 1, 27), 2)) == []
    assert _ids(table.read()) == [1, 2, 3, 15, 27]
    assert all(set(folders) <= set(table.folders()[k]) for k, folders in before.items())


def test_session_rollup_keeps_no_keys_in_the_state_store(spark, scratch_dir):
    run = tempfile.mkdtemp(dir=scratch_dir)
    landing, table, checkpoint = (os.path.join(run, p) for p in ("landing", "table", "checkpoint"))
    for ids in ((1, 2, 4), (2, 4, 7)):
        _views(spark, *ids).write.mode("append").parquet(os.path.join(landing, "website_pageviews"))
        streams.run_session_rollup(spark, landing, table, checkpoint)
    rows = streams.read_session_rollup(spark, table).collect()
    assert {(r.website_session_id, r.total_pageviews, r.is_bounce) for r in rows} == {(1, 3, 0), (2, 1, 1)}
    assert not os.path.exists(os.path.join(checkpoint, "state"))
