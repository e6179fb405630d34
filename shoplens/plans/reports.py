"""The four reports (executive, marketing, website, investor) as named result tables.

A report filters the table bundle once, writes the shared per-order and
per-session tables (so every section reads the same cut and the lineage is
short if an executor is lost), then builds its sections from that bundle.
``write_report`` writes every section as a table and returns an index.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans import conversion, engagement, filters, kpis, pages, revenue, traffic
from shoplens.plans import products as product_plans
from shoplens.sources.sinks import current_version, write_table
from shoplens.sources.tables import ShopTables


def materialize(t: ShopTables, folder: str, filtered: bool = False) -> ShopTables:
    """Write the bundle's shared tables under ``folder`` and read them back.

    The per-session pageview rollup, the session table built on it and the order
    table are computed once; every section then reads the written copies. Of a
    ``filtered`` bundle, so are the sessions and orders that the filter keeps.
    """
    if filtered:
        t = t.replace(sessions=write_table(t.sessions, os.path.join(folder, "_sessions")),
                      orders=write_table(t.orders, os.path.join(folder, "_orders")))
    rollup = write_table(t.pageview_rollup(counts=True), os.path.join(folder, "_pageview_rollup"))
    t = t.replace(pageview_rollup_override=rollup)
    orders360 = write_table(t.orders360(), os.path.join(folder, "_orders360"))
    session360 = write_table(t.session360(), os.path.join(folder, "_session360"))
    return t.replace(orders360_override=orders360, session360_override=session360)


def ceo_sections(t: ShopTables, segment: filters.OrderSegment, whole: ShopTables
                 ) -> dict[str, DataFrame]:
    """Order-segment filter on orders only; refunds, sessions and pageviews stay whole."""
    f = filters.filter_orders(t, segment)
    return {
        "financial_kpis": kpis.ceo_financial_kpis(f),
        "kpi_labels": filters.kpi_display_labels(f),
        "engagement_kpis": kpis.ceo_engagement_kpis(f),
        "revenue_by_source": revenue.revenue_by_source(f),
        "buyers_by_device": traffic.buyers_by_device(f),
        "first_vs_repeat_orders": revenue.first_vs_repeat_orders(f),
        "converted_sessions_by_source": traffic.converted_sessions_by_source(f),
        "revenue_by_month": revenue.revenue_by_month(f),
        "revenue_vs_cogs_by_month": revenue.revenue_vs_cogs_by_month(f),
        "revenue_by_quarter": revenue.revenue_by_quarter(f),
        "bounce_count_by_source": engagement.bounce_count_by_source(whole),
        "refund_count_by_product": product_plans.refund_count_by_product(whole),
        "funnel_stage_users": engagement.funnel_stage_users(whole),
    }


def marketing_sections(f: ShopTables, whole: ShopTables) -> dict[str, DataFrame]:
    """Sections over the date-and-segment filtered bundle ``f``.

    Order paths use the unfiltered pageviews, as the attribution chart does.
    """
    return {
        "kpi_traffic": kpis.kpi_traffic(f),
        "kpi_financial": kpis.kpi_financial(f),
        "kpi_conversion": kpis.kpi_conversion(f),
        "revenue_per_channel": kpis.revenue_per_channel(f),
        "kpi_session_duration": kpis.kpi_session_duration(f),
        "kpi_bounce": kpis.kpi_bounce(f),
        "conversion_by_month": conversion.conversion_by_month(f),
        "session_share_by_source": traffic.session_share_by_source(f),
        "channel_kpi_matrix": conversion.channel_kpi_matrix(f),
        "channel_kpi_zscores": conversion.channel_kpi_zscores(f),
        "path_duration_stats": pages.path_duration_stats(f),
        "bounce_by_source_campaign": engagement.bounce_by_source_campaign(f),
        "bounce_by_source_content": engagement.bounce_by_source_content(f),
        "sessions_by_month": traffic.sessions_by_month(f),
        "sessions_by_source_device": traffic.sessions_by_source_device(f),
        "sessions_by_source_campaign": traffic.sessions_by_source_campaign(f),
        "sessions_by_source_content": traffic.sessions_by_source_content(f),
        "orders_by_month": revenue.orders_by_month(f),
        "conversion_by_source_campaign": conversion.conversion_by_source_campaign(f),
        "conversion_by_source_content": conversion.conversion_by_source_content(f),
        "orders_by_path": pages.orders_by_path(f.replace(pageviews=whole.pageviews)),
        "product_revenue_by_month": revenue.product_revenue_by_month(f),
        "units_by_product": revenue.units_by_product(f),
        "refund_amount_by_product": revenue.refund_amount_by_product(f),
    }


def website_sections(f: ShopTables) -> dict[str, DataFrame]:
    """Sections over the session slice ``f`` (sessions, their pageviews and orders)."""
    return {
        "site_performance_kpis": kpis.site_performance_kpis(f),
        "visitor_loyalty": kpis.visitor_loyalty(f),
        "bounce_by_quarter": engagement.bounce_by_quarter(f),
        "duration_by_device": engagement.duration_by_device(f),
        "visitors_by_quarter_type": engagement.visitors_by_quarter_type(f),
        "sessions_by_quarter_source": traffic.sessions_by_quarter_source(f),
        "pageview_kpis": kpis.pageview_kpis(f),
        "landing_pages": pages.landing_pages(f),
        "bounce_by_page": engagement.bounce_by_page(f),
        "sessions_by_page": pages.sessions_by_page(f),
        "bounce_by_source": engagement.bounce_by_source(f),
        "search_channel_kpis": kpis.search_channel_kpis(f),
        "sessions_by_source_device": traffic.sessions_by_source_device(f),
        "conversion_by_source": conversion.conversion_by_source(f),
        "sessions_vs_orders_by_source": conversion.sessions_vs_orders_by_source(f),
        "funnel_stage_users": engagement.funnel_stage_users(f),
    }


def investor_sections(t: ShopTables) -> dict[str, DataFrame]:
    return {
        "growth_kpis": kpis.investor_growth_kpis(t),
        "revenue_kpis": kpis.investor_revenue_kpis(t),
        "traffic_kpis": kpis.investor_traffic_kpis(t),
        "users_by_device": traffic.users_by_device(t),
        "orders_by_source": traffic.orders_by_source(t),
        "sessions_by_source": traffic.sessions_by_source(t),
        "orders_by_month": revenue.orders_by_month(t),
        "sessions_by_month": traffic.sessions_by_month(t),
        "first_vs_repeat_orders": revenue.first_vs_repeat_orders(t),
        "revenue_by_month": revenue.revenue_by_month(t),
        "revenue_vs_cogs_by_month": revenue.revenue_vs_cogs_by_month(t),
        "revenue_by_quarter": revenue.revenue_by_quarter(t),
        "funnel_stage_users": engagement.funnel_stage_users(t),
    }


# Sections written at the same time; each is a small job, so a few run side by side.
PARALLEL_SECTIONS = 4


def write_report(spark: SparkSession, sections: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each section under ``folder``; return (section, rows, path of the written version).

    Sections are independent jobs, submitted from a few threads so the cluster
    runs them side by side instead of one after another.
    """
    def write(item):
        name, df = item
        path = os.path.join(folder, name)
        written = write_table(df, path)
        return name, written.count(), current_version(spark, path)

    with ThreadPoolExecutor(max_workers=PARALLEL_SECTIONS) as pool:
        index = list(pool.map(write, sections.items()))
    return spark.createDataFrame(index, "section string, rows bigint, path string")


def ceo_report(t: ShopTables, folder: str,
               segment: filters.OrderSegment = filters.DEFAULT_ORDER_SEGMENT) -> DataFrame:
    whole = materialize(t, folder)
    return write_report(t.spark, ceo_sections(whole, segment, whole), folder)


def marketing_report(t: ShopTables, folder: str,
                     seg: filters.DateSegment = filters.DEFAULT_DATE_SEGMENT) -> DataFrame:
    cut = materialize(filters.filter_dates_and_segments(t, seg), folder, filtered=True)
    return write_report(t.spark, marketing_sections(cut, t), folder)


def website_report(t: ShopTables, folder: str,
                   sl: filters.SessionSlice = filters.DEFAULT_SESSION_SLICE) -> DataFrame:
    cut = materialize(filters.slice_sessions(t, sl), folder, filtered=True)
    # Page sections count views per session before they look up the kept sessions. With the
    # uncut pageviews, no single view has to be joined to the slice.
    cut = cut.replace(pageviews=t.pageviews, pageview_rollup_override=cut.pageview_rollup_override)
    return write_report(t.spark, website_sections(cut), folder)


def investor_report(t: ShopTables, folder: str) -> DataFrame:
    return write_report(t.spark, investor_sections(materialize(t, folder)), folder)
