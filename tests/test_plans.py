"""Physical plans: no Python in the hot path, filters and column pruning reach the scan."""

import pytest

from compare import data_root
from shoplens import jobs
from shoplens.plans import customers, engagement, filters, journeys, kpis, pages, traffic
from shoplens.sources import quality
from shoplens.sources.tables import load_tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")

READ_ONLY_JOBS = [
    "kpi_traffic", "kpi_financial", "kpi_session_duration", "ceo_engagement_kpis",
    "session_paths", "orders_by_path", "landing_pages", "bounce_by_page", "funnel_stage_users",
    "channel_kpi_matrix_items", "channel_kpi_zscores", "first_vs_repeat_orders",
    "cross_sell_pairs", "product_top_channels", "date_segment_filter", "filter_domains",
    "approx_users_by_month", "csv_export_rejects",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_evaluation(spark, name):
    df = getattr(jobs, name)(spark, data_root("sf0.001"))
    text = plan_text(df)
    assert not any(node in text for node in PYTHON_NODES), text


def test_column_pruning_reaches_the_scan(spark):
    t = load_tables(spark, data_root("sf0.001"))
    text = plan_text(traffic.sessions_by_month(t))
    assert "ReadSchema: struct<website_session_id:bigint,created_at:timestamp_ntz>" in text


def test_slice_filters_are_pushed_to_the_scan(spark):
    t = load_tables(spark, data_root("sf0.001"))
    text = plan_text(filters.session_slice(t))
    assert "EqualTo(device_type,mobile)" in text
    assert "PushedFilters: [IsNotNull(created_at), EqualTo(device_type,mobile)" in text


def test_quality_report_reads_pageviews_twice(spark):
    report = quality.quality_report(load_tables(spark, data_root("sf0.001")))
    assert plan_text(report).count("website_pageviews.parquet") == 2


def test_single_views_are_told_without_listing_pageviews(spark):
    t = load_tables(spark, data_root("sf0.001"))
    for plan in (engagement.funnel_by_source, engagement.bounce_by_source):
        text = plan_text(plan(t))
        assert "keys=[website_session_id" in text
        assert not [line for line in text.splitlines() if "keys=[" in line and "website_pageview_id" in line.split("functions=")[0]]


def test_attribution_reads_sessions_once_for_all_its_steps(spark):
    text = plan_text(customers.multi_touch_attribution(load_tables(spark, data_root("sf0.001"))))
    assert "website_sessions.parquet" not in text  # the result is put together from buyers' events alone


def test_rebuilt_sessions_move_pageviews_once(spark):
    text = plan_text(journeys.rebuilt_sessions(load_tables(spark, data_root("sf0.001"))))
    shuffles = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    assert not [line for line in shuffles if "website_pageview_id" in line]


def shuffles_and_groupings(df):
    """From the top of the plan down: its shuffles by key and its groupings."""
    return [line for line in plan_text(df).splitlines() if "Exchange hashpartitioning" in line or "keys=[" in line]


def test_paths_are_collected_in_partitions_that_are_not_merged(spark):
    steps = shuffles_and_groupings(pages.orders_by_path(load_tables(spark, data_root("sf0.001"))))
    assert [line for line in steps if "hashpartitioning(website_session_id" in line and "bucket" in line
            and "REPARTITION_BY_NUM" in line]


def test_pageviews_are_dealt_out_before_they_are_counted(spark):
    t = load_tables(spark, data_root("sf0.001"))
    for plan in (kpis.pageview_kpis, kpis.site_performance_kpis):
        by_view = [line for line in shuffles_and_groupings(plan(t)) if "website_pageview_id" in line]
        assert "REPARTITION_BY_NUM" in by_view[-1]


def test_views_of_a_page_are_counted_after_one_shuffle(spark):
    steps = shuffles_and_groupings(engagement.bounce_by_page(load_tables(spark, data_root("sf0.001"))))
    assert not [line for line in steps if "Exchange" in line and "pageview_url" in line and "website_session_id" in line]
    assert "REPARTITION_BY_NUM" in [line for line in steps if "part" in line.split("functions=")[0]][-1]


def test_sessions_meet_their_views_in_partitions_that_are_not_merged(spark):
    steps = shuffles_and_groupings(engagement.bounce_by_source(load_tables(spark, data_root("sf0.001"))))
    assert [line for line in steps if "hashpartitioning(website_session_id" in line and "REPARTITION_BY_NUM" in line]
