"""Runnable jobs: each takes a session and the folder of raw shop tables.

These are the entry points a scheduler calls. Each opens the tables with their
declared schemas and returns the query's DataFrame; jobs that produce a table
also write it under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans import (activity, approx, conversion, customers, engagement, filters, journeys, kpis, likelihood,
                            pages, products, revenue, traffic)
from shoplens.functions.columns import year_month
from shoplens.plans import features, refresh, reports
from shoplens.session import input_tag, shared_path
from shoplens.sources import csv_exports, quality
from shoplens.sources.sinks import export_table, write_table
from shoplens.sources.tables import ShopTables, load_tables, read_table


def _out(spark: SparkSession, root: str, name: str) -> str:
    return shared_path(spark, "tables", input_tag(root), name)


def _over_tables(plan: Callable[[ShopTables], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """The job that opens the tables of a folder and runs ``plan`` on them."""
    def job(spark: SparkSession, root: str) -> DataFrame:
        return plan(load_tables(spark, root))

    job.__name__, job.__doc__ = plan.__name__, plan.__doc__
    return job


# --- feature tables (written) ---------------------------------------------------

def build_session360(spark: SparkSession, root: str) -> DataFrame:
    """Write the session table partitioned by month of session start."""
    df = load_tables(spark, root).session360(counts=True)
    return write_table(df.withColumn("session_month", year_month("session_created_at")),
                       _out(spark, root, "session360"), ["session_month"]).drop("session_month")


def build_orders360(spark: SparkSession, root: str) -> DataFrame:
    """Write the order table partitioned by month of order."""
    df = load_tables(spark, root).orders360()
    return write_table(df.withColumn("order_month", year_month("order_date")),
                       _out(spark, root, "orders360"), ["order_month"]).drop("order_month")


def build_product360(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    df = features.product360(t.products, t.items, t.refunds, t.orders)
    return write_table(df, _out(spark, root, "product360"))


def build_customer360(spark: SparkSession, root: str) -> DataFrame:
    return write_table(customers.customer360(load_tables(spark, root)), _out(spark, root, "customer360"))


# --- KPI packs --------------------------------------------------------------------

kpi_traffic = _over_tables(kpis.kpi_traffic)
kpi_financial = _over_tables(kpis.kpi_financial)
kpi_conversion = _over_tables(kpis.kpi_conversion)
revenue_per_channel = _over_tables(kpis.revenue_per_channel)
kpi_session_duration = _over_tables(kpis.kpi_session_duration)
kpi_bounce = _over_tables(kpis.kpi_bounce)
ceo_financial_kpis = _over_tables(kpis.ceo_financial_kpis)
ceo_engagement_kpis = _over_tables(kpis.ceo_engagement_kpis)
investor_growth_kpis = _over_tables(kpis.investor_growth_kpis)
investor_revenue_kpis = _over_tables(kpis.investor_revenue_kpis)
investor_traffic_kpis = _over_tables(kpis.investor_traffic_kpis)
site_performance_kpis = _over_tables(kpis.site_performance_kpis)
visitor_loyalty = _over_tables(kpis.visitor_loyalty)
pageview_kpis = _over_tables(kpis.pageview_kpis)
search_channel_kpis = _over_tables(kpis.search_channel_kpis)


# --- paths and pages -------------------------------------------------------------------

session_paths = _over_tables(pages.session_paths)
path_duration_stats = _over_tables(pages.path_duration_stats)
orders_by_path = _over_tables(pages.orders_by_path)
landing_pages = _over_tables(pages.landing_pages)
sessions_by_page = _over_tables(pages.sessions_by_page)


# --- bounce, engagement, funnel ---------------------------------------------------------

bounce_by_page = _over_tables(engagement.bounce_by_page)
bounce_by_quarter = _over_tables(engagement.bounce_by_quarter)
bounce_by_source = _over_tables(engagement.bounce_by_source)
bounce_count_by_source = _over_tables(engagement.bounce_count_by_source)
bounce_by_source_campaign = _over_tables(engagement.bounce_by_source_campaign)
bounce_by_source_content = _over_tables(engagement.bounce_by_source_content)
duration_by_device = _over_tables(engagement.duration_by_device)
visitors_by_quarter_type = _over_tables(engagement.visitors_by_quarter_type)
funnel_stage_users = _over_tables(engagement.funnel_stage_users)


# --- traffic ---------------------------------------------------------------------------

sessions_by_month = _over_tables(traffic.sessions_by_month)
session_share_by_source = _over_tables(traffic.session_share_by_source)
sessions_by_source = _over_tables(traffic.sessions_by_source)
sessions_by_quarter_source = _over_tables(traffic.sessions_by_quarter_source)
sessions_by_source_device = _over_tables(traffic.sessions_by_source_device)
sessions_by_source_campaign = _over_tables(traffic.sessions_by_source_campaign)
sessions_by_source_content = _over_tables(traffic.sessions_by_source_content)
users_by_device = _over_tables(traffic.users_by_device)
buyers_by_device = _over_tables(traffic.buyers_by_device)
converted_sessions_by_source = _over_tables(traffic.converted_sessions_by_source)
orders_by_source = _over_tables(traffic.orders_by_source)


# --- conversion and attribution --------------------------------------------------------

conversion_by_month = _over_tables(conversion.conversion_by_month)
conversion_by_month_product = _over_tables(conversion.conversion_by_month_product)
conversion_by_source = _over_tables(conversion.conversion_by_source)
sessions_vs_orders_by_source = _over_tables(conversion.sessions_vs_orders_by_source)
conversion_by_source_campaign = _over_tables(conversion.conversion_by_source_campaign)
conversion_by_source_content = _over_tables(conversion.conversion_by_source_content)
channel_kpi_matrix = _over_tables(conversion.channel_kpi_matrix)
channel_kpi_zscores = _over_tables(conversion.channel_kpi_zscores)
channel_kpi_matrix_items = _over_tables(conversion.channel_kpi_matrix_items)


# --- orders, revenue, products -------------------------------------------------------

orders_by_month = _over_tables(revenue.orders_by_month)
first_vs_repeat_orders = _over_tables(revenue.first_vs_repeat_orders)
revenue_by_source = _over_tables(revenue.revenue_by_source)
revenue_by_month = _over_tables(revenue.revenue_by_month)
revenue_vs_cogs_by_month = _over_tables(revenue.revenue_vs_cogs_by_month)
revenue_by_quarter = _over_tables(revenue.revenue_by_quarter)
product_revenue_by_month = _over_tables(revenue.product_revenue_by_month)
units_by_product = _over_tables(revenue.units_by_product)
refund_amount_by_product = _over_tables(revenue.refund_amount_by_product)
refund_count_by_product = _over_tables(products.refund_count_by_product)
refund_delay_by_product = _over_tables(products.refund_delay_by_product)
cross_sell_pairs = _over_tables(products.cross_sell_pairs)
product_top_channels = _over_tables(products.product_top_channels)


# --- filters and building blocks ------------------------------------------------------

order_segment_filter = _over_tables(filters.order_segment_filter)
date_segment_filter = _over_tables(filters.date_segment_filter)
session_slice = _over_tables(filters.session_slice)
filter_domains = _over_tables(filters.filter_domains)
channel_others_cleanup = _over_tables(filters.channel_others_cleanup)
channel_unknown_cleanup = _over_tables(filters.channel_unknown_cleanup)
attributed_sessions = _over_tables(filters.attributed_sessions)
calendar_enrichment = _over_tables(filters.calendar_enrichment)
kpi_display_labels = _over_tables(filters.kpi_display_labels)


# --- approximate counts --------------------------------------------------------------

approx_users_by_month = _over_tables(approx.approx_users_by_month)
approx_buyers_by_source = _over_tables(approx.approx_buyers_by_source)


# --- sources, checks and exports ---------------------------------------------------

def load_csv_order_exports(spark, root):
    """Parse the CSV export lines; write parsed orders and the quarantine table."""
    return csv_exports.load_order_exports(read_table(spark, root, "csv_export_lines"),
                                          _out(spark, root, "csv_exports"))


def csv_export_rejects(spark, root):
    classified = csv_exports.classify_lines(read_table(spark, root, "csv_export_lines"))
    return csv_exports.rejected_lines(classified)


def load_source_tables(spark, root):
    return quality.load_source_tables(spark, root, _out(spark, root, "clean"))


def source_quality_report(spark, root):
    report = quality.quality_report(load_tables(spark, root))
    return write_table(report, _out(spark, root, "source_quality_report"))


def export_result_tables(spark, root):
    """Export the channel matrix for display: a CSV folder and a rounded Parquet table."""
    matrix = conversion.channel_kpi_matrix(load_tables(spark, root))
    export_table(matrix, _out(spark, root, "exports/channel_kpi_matrix_csv"), fmt="csv")
    return export_table(matrix, _out(spark, root, "exports/channel_kpi_matrix"))


# --- reports ---------------------------------------------------------------------

def ceo_report(spark, root):
    return reports.ceo_report(load_tables(spark, root), _out(spark, root, "reports/ceo"))


def marketing_report(spark, root):
    return reports.marketing_report(load_tables(spark, root), _out(spark, root, "reports/marketing"))


def website_report(spark, root):
    return reports.website_report(load_tables(spark, root), _out(spark, root, "reports/website"))


def investor_report(spark, root):
    return reports.investor_report(load_tables(spark, root), _out(spark, root, "reports/investor"))


# --- further shop analyses ------------------------------------------------------------

landing_page_conversion = _over_tables(pages.landing_page_conversion)
repeat_purchase_interval = _over_tables(revenue.repeat_purchase_interval)
launch_sales_curve = _over_tables(products.launch_sales_curve)
sessions_by_weekday_hour = _over_tables(traffic.sessions_by_weekday_hour)
funnel_by_source = _over_tables(engagement.funnel_by_source)
refund_rate_by_month = _over_tables(products.refund_rate_by_month)
visitor_cohorts = _over_tables(customers.visitor_cohorts)
multi_touch_attribution = _over_tables(customers.multi_touch_attribution)
page_transitions = _over_tables(pages.page_transitions)
product_page_funnel = _over_tables(products.product_page_funnel)
channel_kpi_heatmap = _over_tables(conversion.channel_kpi_heatmap)
ceo_metric_tiles = _over_tables(filters.ceo_metric_tiles)
rebuilt_sessions = _over_tables(journeys.rebuilt_sessions)
removal_effect_attribution = _over_tables(journeys.removal_effect_attribution)
frequent_page_sequences = _over_tables(journeys.frequent_page_sequences)
rolling_active_visitors = _over_tables(activity.rolling_active_visitors)
peak_concurrent_sessions = _over_tables(activity.peak_concurrent_sessions)
refund_survival_curve = _over_tables(products.refund_survival_curve)
kpi_cube = _over_tables(kpis.kpi_cube)
abandoned_carts = _over_tables(customers.abandoned_carts)
customer_rfm_scores = _over_tables(customers.customer_rfm_scores)
purchase_likelihood = _over_tables(likelihood.purchase_likelihood)
daily_kpi_alerts = _over_tables(activity.daily_kpi_alerts)


def refresh_shop_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the session, order, product and customer tables and publish them together."""
    return refresh.refresh_tables(load_tables(spark, root), _out(spark, root, "refreshed"))


def duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Write one duration summary per day; answer all months and years from them."""
    summaries = activity.daily_duration_summaries(load_tables(spark, root))
    return activity.duration_percentiles(write_table(summaries, _out(spark, root, "daily_durations")))


def audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Write one visitor summary per source and month; compare all pairs by them."""
    summaries = activity.visitor_summaries(load_tables(spark, root))
    return activity.audience_overlap(write_table(summaries, _out(spark, root, "visitor_summaries")))
