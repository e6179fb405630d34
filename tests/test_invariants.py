"""Relations that must hold between queries, and results that must not depend on partitioning."""

import pytest
from pyspark.sql import functions as F

from compare import data_root
from shoplens.plans import conversion, kpis, pages, revenue
from shoplens.sources.tables import load_tables


@pytest.fixture(scope="module")
def t(spark):
    return load_tables(spark, data_root("sf0.01"))


def test_monthly_revenue_sums_to_gross(t):
    monthly = revenue.revenue_by_month(t).agg(F.sum("gross_revenue")).first()[0]
    assert monthly == kpis.ceo_financial_kpis(t).first()["gross_revenue"]


def test_first_plus_repeat_is_all_orders(t):
    split = sum(r.orders for r in revenue.first_vs_repeat_orders(t).collect())
    assert split == kpis.investor_growth_kpis(t).first()["total_orders"]


def test_landing_counts_cover_sessions_with_timed_pages(t):
    landed = pages.landing_pages(t).agg(F.sum("sessions")).first()[0]
    stored = t.sessions.select("website_session_id")
    timed = (t.pageviews.where(F.col("pageview_url").isNotNull() & F.col("created_at").isNotNull())
             .join(stored, "website_session_id", "left_semi")
             .select("website_session_id").distinct().count())
    assert landed == timed


def test_zscores_average_zero(t):
    means = conversion.channel_kpi_zscores(t).groupBy("kpi").agg(F.avg("z_score").alias("m"))
    for r in means.collect():
        assert r.m == pytest.approx(0.0, abs=1e-9)


def test_results_survive_repartitioning(t):
    shuffled = t.replace(sessions=t.sessions.repartition(13), pageviews=t.pageviews.repartition(7),
                         orders=t.orders.repartition(5))
    for query in (conversion.channel_kpi_matrix, pages.session_paths, revenue.first_vs_repeat_orders,
                  kpis.kpi_traffic):
        a = sorted(map(tuple, query(t).collect()), key=repr)
        b = sorted(map(tuple, query(shuffled).collect()), key=repr)
        assert a == b, query.__name__
