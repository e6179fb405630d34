"""Reports over filtered tables: their sections equal the queries run on the same filtered tables."""

import pytest

from compare import data_root
from shoplens import jobs
from shoplens.plans import engagement, filters, kpis, pages, revenue, traffic
from shoplens.sources.tables import load_tables


def _rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def _check(spark, report, cut, plans):
    index = {r.section: r for r in report.collect()}
    for plan in plans:
        written = index[plan.__name__]
        expected = _rows(plan(cut))
        assert _rows(spark.read.parquet(written.path)) == expected, plan.__name__
        assert written.rows == len(expected)


@pytest.fixture(scope="module")
def tables(spark):
    return load_tables(spark, data_root("sf0.01"))


def test_marketing_report(spark, tables):
    cut = filters.filter_dates_and_segments(tables, filters.DEFAULT_DATE_SEGMENT)
    _check(spark, jobs.marketing_report(spark, data_root("sf0.01")), cut,
           [kpis.kpi_traffic, kpis.kpi_bounce, revenue.orders_by_month, traffic.sessions_by_month])


def test_website_report(spark, tables):
    cut = filters.slice_sessions(tables, filters.DEFAULT_SESSION_SLICE).replace(pageview_rollup_override=None)
    _check(spark, jobs.website_report(spark, data_root("sf0.01")), cut,
           [kpis.site_performance_kpis, kpis.pageview_kpis, engagement.bounce_by_page, pages.landing_pages])
