"""Hand-computed results on five sessions, three orders and two refunds."""

import pytest

from fixtures import five_sessions
from shoplens.plans import conversion, kpis, pages, revenue


@pytest.fixture(scope="module")
def t(spark):
    return five_sessions(spark)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_traffic_pack(t):
    r = one(kpis.kpi_traffic(t))
    assert (r["total_sessions"], r["total_users"], r["total_buyers"]) == (5, 4, 2)
    assert r["sessions_per_user"] == pytest.approx(1.25)
    assert r["sessions_per_buyer"] == pytest.approx(2.5)
    assert r["repeat_session_rate_pct"] == pytest.approx(20.0)


def test_financial_pack_counts_null_refund_as_none(t):
    r = one(kpis.kpi_financial(t))
    assert float(r["gross_revenue"]) == 150 and float(r["net_revenue"]) == 120
    assert float(r["gross_profit"]) == 60 and r["gross_profit_pct"] == pytest.approx(50.0)
    assert r["total_refunds"] == 1


def test_conversion_by_session_and_by_user(t):
    assert one(kpis.kpi_conversion(t))["conversion_rate_pct"] == pytest.approx(60.0)
    assert one(kpis.investor_traffic_kpis(t))["user_conversion_pct"] == pytest.approx(50.0)


def test_duration_and_bounce(t):
    r = one(kpis.kpi_session_duration(t))
    assert r["avg_session_duration_min"] == pytest.approx(1.8)
    assert r["avg_buyer_session_duration_min"] == pytest.approx(3.0)
    assert one(kpis.kpi_bounce(t))["bounce_rate_pct"] == pytest.approx(40.0)


def test_order_value_variants(t):
    assert one(kpis.ceo_financial_kpis(t))["avg_order_value"] == pytest.approx(50.0)
    assert one(kpis.investor_revenue_kpis(t))["avg_order_value_per_user"] == pytest.approx(42.5)


def test_paths_break_time_ties_by_pageview_id(t):
    paths = {r["website_session_id"]: r["pageview_url"] for r in pages.session_paths(t).collect()}
    assert paths[2] == "/home → /cart"
    landings = {r["landing_page"]: r["sessions"] for r in pages.landing_pages(t).collect()}
    assert landings == {"/home": 4, "/lander": 1}


def test_monthly_conversion_fills_months_without_orders(t):
    rates = {r["year_month"]: r["conversion_rate_pct"]
             for r in conversion.conversion_by_month(t).collect()}
    assert rates == {"2014-01": 50.0, "2014-02": 100.0, "2014-03": 0.0}


def test_source_conversion_cleans_both_sides(t):
    rows = {r["source_label"]: r["conversion"] for r in conversion.conversion_by_source(t).collect()}
    assert rows["gsearch"] == pytest.approx(2 / 3)
    assert rows["Others"] == pytest.approx(1.0)
    assert rows["bsearch"] is None


def test_channel_matrix_joins_on_source(t):
    rows = {r["utm_source"]: r for r in conversion.channel_kpi_matrix(t).collect()}
    assert set(rows) == {"gsearch", "bsearch"}
    assert rows["gsearch"]["conversion_rate_pct"] == pytest.approx(200 / 3)
    assert rows["bsearch"]["conversion_rate_pct"] is None


def test_zscores(t):
    z = {(r["utm_source"], r["kpi"]): r["z_score"] for r in conversion.channel_kpi_zscores(t).collect()}
    assert z[("bsearch", "total_sessions")] == pytest.approx(-1.0)
    assert z[("gsearch", "total_sessions")] == pytest.approx(1.0)
    assert z[("bsearch", "aov")] is None
    assert z[("gsearch", "aov")] == pytest.approx(0.0)


def test_first_vs_repeat(t):
    rows = {r["order_type"]: r["orders"] for r in revenue.first_vs_repeat_orders(t).collect()}
    assert rows == {"First Order": 2, "Repeat Order": 1}
