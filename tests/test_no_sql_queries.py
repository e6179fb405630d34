"""Queries without a DuckDB statement: checked by bounds, rebuilds in Python and round trips."""

import decimal

import pytest

from pyspark.sql import functions as F

from compare import assert_same_rows, data_root, duckdb_rows
from shoplens import jobs
from shoplens.functions.columns import comma_label, plain_label, short_number_label
from shoplens.plans import conversion, features, kpis, revenue
from shoplens.sources.tables import load_tables

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_approx_users_within_five_percent(spark, scale):
    root = data_root(scale)
    got = {r.year_month: (r.est_users, r.sessions) for r in jobs.approx_users_by_month(spark, root).collect()}
    _, exact = duckdb_rows(root, """
        SELECT strftime(created_at, '%Y-%m'), COUNT(DISTINCT user_id), COUNT(DISTINCT website_session_id)
        FROM website_sessions GROUP BY 1""")
    assert set(got) == {m for m, _, _ in exact}
    for month, users, sessions in exact:
        est, n = got[month]
        assert n == sessions
        assert abs(est - users) <= 0.05 * users


@pytest.mark.parametrize("scale", SCALES)
def test_approx_buyers_within_five_percent(spark, scale):
    root = data_root(scale)
    got = {r.utm_source: (r.est_buyers, r.orders)
           for r in jobs.approx_buyers_by_source(spark, root).collect()}
    _, exact = duckdb_rows(root, features.with_views("""
        SELECT utm_source, COUNT(DISTINCT user_id), COUNT(*) FROM orders360
        WHERE utm_source IS NOT NULL GROUP BY 1""", "orders360"))
    assert set(got) == {s for s, _, _ in exact}
    for source, buyers, orders in exact:
        est, n = got[source]
        assert n == orders
        assert abs(est - buyers) <= 0.05 * buyers and (est == 0) == (buyers == 0)


def _plain(value) -> str:
    if isinstance(value, int):
        return str(value)
    if isinstance(value, decimal.Decimal):
        return f"{value:.2f}"
    return repr(float(value))


def _label(value) -> str:
    v = float(value)
    if v >= 1_000_000:
        return f"{v / 1_000_000:.2f}M"
    if v >= 1_000:
        return f"{v / 1_000:.2f}K"
    return _plain(value)


def test_display_labels_rebuilt_in_python(spark):
    t = load_tables(spark, data_root("sf0.01"))
    pack = kpis.ceo_financial_kpis(t).first().asDict()
    labels = {r.kpi: (r.value, r.label) for r in jobs.kpi_display_labels(spark, data_root("sf0.01"))
              .collect()}
    assert set(labels) == set(pack)
    for kpi, value in pack.items():
        assert labels[kpi][0] == pytest.approx(float(value))
        assert labels[kpi][1] == _label(value), kpi


def test_metric_tiles_rebuilt_in_python(spark):
    root = data_root("sf0.01")
    tiles = {r.kpi: (r.value, r.label) for r in jobs.ceo_metric_tiles(spark, root).collect()}
    t = load_tables(spark, root)
    pack = {**kpis.ceo_financial_kpis(t).first().asDict(), **kpis.ceo_engagement_kpis(t).first().asDict()}
    expected = {k: _label(pack[k]) for k in ("total_customers", "total_orders", "total_sessions")}
    expected |= {k: "$" + _label(pack[k]) for k in ("gross_revenue", "net_revenue", "gross_profit", "net_profit")}
    expected |= {"avg_order_value": f"${pack['avg_order_value']:,.2f}", "refund_count": f"{pack['refund_count']:,}"}
    expected |= {k: f"{pack[k]:.2f}%" for k in ("conversion_rate_pct", "bounce_rate_pct")}
    assert tiles == {k: (pytest.approx(float(pack[k])), label) for k, label in expected.items()}


def test_labels_round_by_the_exact_binary_value(spark):
    values = [1005.0, 3.125, 1234567.5, -12.5, 0.005, 2.675, 999999.99]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select(
        comma_label(F.col("v")), short_number_label(F.col("v"), plain_label(F.col("v")))).collect()
    assert [tuple(r) for r in rows] == [(f"{v:,.2f}", _label(v) if v >= 1000 else f"{v:.2f}") for v in values]


def test_export_round_trip(spark):
    root = data_root("sf0.01")
    exported = {r.utm_source: r for r in jobs.export_result_tables(spark, root).collect()}
    matrix = {r.utm_source: r for r in conversion.channel_kpi_matrix(load_tables(spark, root))
              .collect()}
    assert set(exported) == set(matrix)
    for source, row in matrix.items():
        out = exported[source]
        for name, value in row.asDict().items():
            if isinstance(value, float):
                assert out[name] == round(value, 2)
            else:
                assert out[name] == value


def test_investor_report_sections_equal_standalone_queries(spark):
    root = data_root("sf0.01")
    index = {r.section: r for r in jobs.investor_report(spark, root).collect()}
    t = load_tables(spark, root)
    standalone = {"revenue_by_month": revenue.revenue_by_month(t),
                  "first_vs_repeat_orders": revenue.first_vs_repeat_orders(t),
                  "traffic_kpis": kpis.investor_traffic_kpis(t)}
    for name, df in standalone.items():
        written = spark.read.parquet(index[name].path)
        assert sorted(map(tuple, written.collect())) == sorted(map(tuple, df.collect()))
        assert index[name].rows == df.count()


CEO_SEGMENT_FINANCIAL_SQL = features.with_views("""
, kept AS (SELECT * FROM orders360 WHERE utm_source IN ('gsearch', 'bsearch')
           AND device_type = 'mobile' AND utm_campaign = 'nonbrand'),
r AS (SELECT CAST(COALESCE(SUM(refund_amount_usd), 0) AS DECIMAL(18,2)) AS refund_amount,
             COUNT(*) AS refund_count
      FROM (SELECT DISTINCT order_item_refund_id, refund_amount_usd FROM order_item_refunds))
SELECT CAST(SUM(price_usd) AS DECIMAL(18,2)) AS gross_revenue,
       CAST(SUM(cogs_usd) AS DECIMAL(18,2)) AS total_cogs, r.refund_amount, r.refund_count,
       CAST(SUM(price_usd) - r.refund_amount AS DECIMAL(18,2)) AS net_revenue,
       CAST(SUM(price_usd) - SUM(cogs_usd) AS DECIMAL(18,2)) AS gross_profit,
       CAST(SUM(price_usd) - SUM(cogs_usd) - r.refund_amount AS DECIMAL(18,2)) AS net_profit,
       COUNT(*) AS total_orders, COUNT(DISTINCT user_id) AS total_customers,
       SUM(price_usd)::DOUBLE / COUNT(*) AS avg_order_value
FROM kept, r GROUP BY r.refund_amount, r.refund_count
""", "orders360")


def test_ceo_report_filters_orders_but_not_refunds(spark):
    root = data_root("sf0.01")
    index = {r.section: r.path for r in jobs.ceo_report(spark, root).collect()}
    assert_same_rows(spark.read.parquet(index["financial_kpis"]), root, CEO_SEGMENT_FINANCIAL_SQL)
