"""Every query with a DuckDB statement beside it must return the same rows as DuckDB.

Run on the sf0.01 tables and on the small table copy with nulls, repeated rows
and repeated keys.
"""

import os

import pytest

from compare import assert_same_rows, data_root
from shoplens import jobs
from shoplens.plans import (activity, conversion, customers, engagement, features, filters, journeys, kpis,
                            pages, products, revenue, traffic)
from shoplens.sources import quality

CASES = {
    "build_orders360": (jobs.build_orders360, features.ORDERS360_SQL),
    "build_session360": (jobs.build_session360, features.SESSION360_SQL),
    "build_product360": (jobs.build_product360, features.PRODUCT360_SQL),
    "kpi_traffic": (jobs.kpi_traffic, kpis.KPI_TRAFFIC_SQL),
    "kpi_financial": (jobs.kpi_financial, kpis.KPI_FINANCIAL_SQL),
    "kpi_conversion": (jobs.kpi_conversion, kpis.KPI_CONVERSION_SQL),
    "revenue_per_channel": (jobs.revenue_per_channel, kpis.REVENUE_PER_CHANNEL_SQL),
    "kpi_session_duration": (jobs.kpi_session_duration, kpis.KPI_SESSION_DURATION_SQL),
    "kpi_bounce": (jobs.kpi_bounce, kpis.KPI_BOUNCE_SQL),
    "ceo_financial_kpis": (jobs.ceo_financial_kpis, kpis.CEO_FINANCIAL_KPIS_SQL),
    "ceo_engagement_kpis": (jobs.ceo_engagement_kpis, kpis.CEO_ENGAGEMENT_KPIS_SQL),
    "investor_growth_kpis": (jobs.investor_growth_kpis, kpis.INVESTOR_GROWTH_KPIS_SQL),
    "investor_revenue_kpis": (jobs.investor_revenue_kpis, kpis.INVESTOR_REVENUE_KPIS_SQL),
    "investor_traffic_kpis": (jobs.investor_traffic_kpis, kpis.INVESTOR_TRAFFIC_KPIS_SQL),
    "site_performance_kpis": (jobs.site_performance_kpis, kpis.SITE_PERFORMANCE_KPIS_SQL),
    "visitor_loyalty": (jobs.visitor_loyalty, kpis.VISITOR_LOYALTY_SQL),
    "pageview_kpis": (jobs.pageview_kpis, kpis.PAGEVIEW_KPIS_SQL),
    "search_channel_kpis": (jobs.search_channel_kpis, kpis.SEARCH_CHANNEL_KPIS_SQL),
    "session_paths": (jobs.session_paths, pages.SESSION_PATHS_SQL),
    "path_duration_stats": (jobs.path_duration_stats, pages.PATH_DURATION_STATS_SQL),
    "orders_by_path": (jobs.orders_by_path, pages.ORDERS_BY_PATH_SQL),
    "landing_pages": (jobs.landing_pages, pages.LANDING_PAGES_SQL),
    "sessions_by_page": (jobs.sessions_by_page, pages.SESSIONS_BY_PAGE_SQL),
    "bounce_by_page": (jobs.bounce_by_page, engagement.BOUNCE_BY_PAGE_SQL),
    "bounce_by_quarter": (jobs.bounce_by_quarter, engagement.BOUNCE_BY_QUARTER_SQL),
    "bounce_by_source": (jobs.bounce_by_source, engagement.BOUNCE_BY_SOURCE_SQL),
    "bounce_count_by_source": (jobs.bounce_count_by_source, engagement.BOUNCE_COUNT_BY_SOURCE_SQL),
    "bounce_by_source_campaign": (jobs.bounce_by_source_campaign,
                                  engagement.BOUNCE_BY_SOURCE_CAMPAIGN_SQL),
    "bounce_by_source_content": (jobs.bounce_by_source_content,
                                 engagement.BOUNCE_BY_SOURCE_CONTENT_SQL),
    "duration_by_device": (jobs.duration_by_device, engagement.DURATION_BY_DEVICE_SQL),
    "visitors_by_quarter_type": (jobs.visitors_by_quarter_type,
                                 engagement.VISITORS_BY_QUARTER_TYPE_SQL),
    "funnel_stage_users": (jobs.funnel_stage_users, engagement.FUNNEL_STAGE_USERS_SQL),
    "sessions_by_month": (jobs.sessions_by_month, traffic.SESSIONS_BY_MONTH_SQL),
    "session_share_by_source": (jobs.session_share_by_source, traffic.SESSION_SHARE_BY_SOURCE_SQL),
    "sessions_by_source": (jobs.sessions_by_source, traffic.SESSIONS_BY_SOURCE_SQL),
    "sessions_by_quarter_source": (jobs.sessions_by_quarter_source,
                                   traffic.SESSIONS_BY_QUARTER_SOURCE_SQL),
    "sessions_by_source_device": (jobs.sessions_by_source_device,
                                  traffic.SESSIONS_BY_SOURCE_DEVICE_SQL),
    "sessions_by_source_campaign": (jobs.sessions_by_source_campaign,
                                    traffic.SESSIONS_BY_SOURCE_CAMPAIGN_SQL),
    "sessions_by_source_content": (jobs.sessions_by_source_content,
                                   traffic.SESSIONS_BY_SOURCE_CONTENT_SQL),
    "users_by_device": (jobs.users_by_device, traffic.USERS_BY_DEVICE_SQL),
    "buyers_by_device": (jobs.buyers_by_device, traffic.BUYERS_BY_DEVICE_SQL),
    "converted_sessions_by_source": (jobs.converted_sessions_by_source,
                                     traffic.CONVERTED_SESSIONS_BY_SOURCE_SQL),
    "orders_by_source": (jobs.orders_by_source, traffic.ORDERS_BY_SOURCE_SQL),
    "conversion_by_month": (jobs.conversion_by_month, conversion.CONVERSION_BY_MONTH_SQL),
    "conversion_by_month_product": (jobs.conversion_by_month_product,
                                    conversion.CONVERSION_BY_MONTH_PRODUCT_SQL),
    "conversion_by_source": (jobs.conversion_by_source, conversion.CONVERSION_BY_SOURCE_SQL),
    "sessions_vs_orders_by_source": (jobs.sessions_vs_orders_by_source,
                                     conversion.SESSIONS_VS_ORDERS_BY_SOURCE_SQL),
    "conversion_by_source_campaign": (jobs.conversion_by_source_campaign,
                                      conversion.CONVERSION_BY_SOURCE_CAMPAIGN_SQL),
    "conversion_by_source_content": (jobs.conversion_by_source_content,
                                     conversion.CONVERSION_BY_SOURCE_CONTENT_SQL),
    "channel_kpi_matrix": (jobs.channel_kpi_matrix, conversion.CHANNEL_KPI_MATRIX_SQL),
    "channel_kpi_zscores": (jobs.channel_kpi_zscores, conversion.CHANNEL_KPI_ZSCORES_SQL),
    "channel_kpi_matrix_items": (jobs.channel_kpi_matrix_items,
                                 conversion.CHANNEL_KPI_MATRIX_ITEMS_SQL),
    "orders_by_month": (jobs.orders_by_month, revenue.ORDERS_BY_MONTH_SQL),
    "first_vs_repeat_orders": (jobs.first_vs_repeat_orders, revenue.FIRST_VS_REPEAT_ORDERS_SQL),
    "revenue_by_source": (jobs.revenue_by_source, revenue.REVENUE_BY_SOURCE_SQL),
    "revenue_by_month": (jobs.revenue_by_month, revenue.REVENUE_BY_MONTH_SQL),
    "revenue_vs_cogs_by_month": (jobs.revenue_vs_cogs_by_month,
                                 revenue.REVENUE_VS_COGS_BY_MONTH_SQL),
    "revenue_by_quarter": (jobs.revenue_by_quarter, revenue.REVENUE_BY_QUARTER_SQL),
    "product_revenue_by_month": (jobs.product_revenue_by_month,
                                 revenue.PRODUCT_REVENUE_BY_MONTH_SQL),
    "units_by_product": (jobs.units_by_product, revenue.UNITS_BY_PRODUCT_SQL),
    "refund_amount_by_product": (jobs.refund_amount_by_product,
                                 revenue.REFUND_AMOUNT_BY_PRODUCT_SQL),
    "refund_count_by_product": (jobs.refund_count_by_product, products.REFUND_COUNT_BY_PRODUCT_SQL),
    "refund_delay_by_product": (jobs.refund_delay_by_product, products.REFUND_DELAY_BY_PRODUCT_SQL),
    "cross_sell_pairs": (jobs.cross_sell_pairs, products.CROSS_SELL_PAIRS_SQL),
    "product_top_channels": (jobs.product_top_channels, products.PRODUCT_TOP_CHANNELS_SQL),
    "order_segment_filter": (jobs.order_segment_filter, filters.ORDER_SEGMENT_FILTER_SQL),
    "date_segment_filter": (jobs.date_segment_filter, filters.DATE_SEGMENT_FILTER_SQL),
    "session_slice": (jobs.session_slice, filters.SESSION_SLICE_SQL),
    "filter_domains": (jobs.filter_domains, filters.FILTER_DOMAINS_SQL),
    "channel_others_cleanup": (jobs.channel_others_cleanup, filters.CHANNEL_OTHERS_CLEANUP_SQL),
    "channel_unknown_cleanup": (jobs.channel_unknown_cleanup, filters.CHANNEL_UNKNOWN_CLEANUP_SQL),
    "attributed_sessions": (jobs.attributed_sessions, filters.ATTRIBUTED_SESSIONS_SQL),
    "calendar_enrichment": (jobs.calendar_enrichment, filters.CALENDAR_ENRICHMENT_SQL),
    "landing_page_conversion": (jobs.landing_page_conversion, pages.LANDING_PAGE_CONVERSION_SQL),
    "repeat_purchase_interval": (jobs.repeat_purchase_interval,
                                 revenue.REPEAT_PURCHASE_INTERVAL_SQL),
    "launch_sales_curve": (jobs.launch_sales_curve, products.LAUNCH_SALES_CURVE_SQL),
    "sessions_by_weekday_hour": (jobs.sessions_by_weekday_hour,
                                 traffic.SESSIONS_BY_WEEKDAY_HOUR_SQL),
    "funnel_by_source": (jobs.funnel_by_source, engagement.FUNNEL_BY_SOURCE_SQL),
    "build_customer360": (jobs.build_customer360, customers.CUSTOMER360_SQL),
    "visitor_cohorts": (jobs.visitor_cohorts, customers.VISITOR_COHORTS_SQL),
    "multi_touch_attribution": (jobs.multi_touch_attribution, customers.MULTI_TOUCH_ATTRIBUTION_SQL),
    "page_transitions": (jobs.page_transitions, pages.PAGE_TRANSITIONS_SQL),
    "product_page_funnel": (jobs.product_page_funnel, products.PRODUCT_PAGE_FUNNEL_SQL),
    "channel_kpi_heatmap": (jobs.channel_kpi_heatmap, conversion.CHANNEL_KPI_HEATMAP_SQL),
    "refund_rate_by_month": (jobs.refund_rate_by_month, products.REFUND_RATE_BY_MONTH_SQL),
    "customer_rfm_scores": (jobs.customer_rfm_scores, customers.CUSTOMER_RFM_SCORES_SQL),
    "abandoned_carts": (jobs.abandoned_carts, customers.ABANDONED_CARTS_SQL),
    "daily_kpi_alerts": (jobs.daily_kpi_alerts, activity.DAILY_KPI_ALERTS_SQL),
    "rebuilt_sessions": (jobs.rebuilt_sessions, journeys.REBUILT_SESSIONS_SQL),
    "rolling_active_visitors": (jobs.rolling_active_visitors, activity.ROLLING_ACTIVE_VISITORS_SQL),
    "peak_concurrent_sessions": (jobs.peak_concurrent_sessions, activity.PEAK_CONCURRENT_SESSIONS_SQL),
    "refund_survival_curve": (jobs.refund_survival_curve, products.REFUND_SURVIVAL_CURVE_SQL),
    "kpi_cube": (jobs.kpi_cube, kpis.KPI_CUBE_SQL),
    "load_source_tables": (jobs.load_source_tables, quality.LOAD_SOURCE_TABLES_SQL),
    "source_quality_report": (jobs.source_quality_report, quality.QUALITY_REPORT_SQL),
}

SCALES = [s for s in ("sf0.01", "odd")
          if os.path.isdir(os.path.join(os.environ.get("TEST_DATA_DIR", ""), s))]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    root = data_root(scale)
    assert_same_rows(job(spark, root), root, sql)
