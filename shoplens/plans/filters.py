"""Report filters and the per-row building blocks the reports share.

The filters return either the kept ids (for checking) or a filtered
``ShopTables`` bundle, so a report filters once and runs all of its queries on
the result. All predicates are plain column expressions, which Spark pushes to
the Parquet scan where the column is stored.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import (comma_label, is_attributed, is_null_word, month_name, others_label,
                                        plain_label, quarter_of, short_number_label, timestamp_text,
                                        unknown_label, weekday_name, year_month, year_quarter)
from shoplens.operators.combine import side_by_side
from shoplens.operators.rollups import distinct_sessions
from shoplens.plans.features import with_views
from shoplens.plans.kpis import ceo_engagement_kpis, ceo_financial_kpis
from shoplens.sources.tables import ShopTables

ALL = "All"


def _in_list(column: str, values: Sequence[str] | None):
    """True when ``values`` is empty; else exact membership (a null never matches)."""
    if not values:
        return F.lit(True)
    return F.col(column).isin(*values) & F.col(column).isNotNull()


@dataclasses.dataclass(frozen=True)
class OrderSegment:
    """Lists of allowed values; an empty list leaves that column unrestricted."""
    sources: Sequence[str] = ()
    devices: Sequence[str] = ()
    products: Sequence[str] = ()
    campaigns: Sequence[str] = ()

    def condition(self):
        return (_in_list("utm_source", self.sources) & _in_list("device_type", self.devices)
                & _in_list("product_name", self.products)
                & _in_list("utm_campaign", self.campaigns))


# Segment used when the order filter is run without arguments.
DEFAULT_ORDER_SEGMENT = OrderSegment(sources=("gsearch", "bsearch"), devices=("mobile",),
                                     products=(), campaigns=("nonbrand",))


def filter_orders(t: ShopTables, segment: OrderSegment) -> ShopTables:
    """Bundle whose orders keep only the segment; sessions, pageviews and refunds stay whole."""
    kept = t.orders360(refunds=False).where(segment.condition())
    orders = t.orders.join(kept.select("order_id"), "order_id", "left_semi")
    return t.replace(orders=orders, orders360_override=kept)


def order_segment_filter(t: ShopTables, segment: OrderSegment = DEFAULT_ORDER_SEGMENT
                         ) -> DataFrame:
    return (t.orders360(refunds=False).where(segment.condition())
            .select("order_id", "utm_source", "device_type", "product_name", "utm_campaign"))


ORDER_SEGMENT_FILTER_SQL = with_views("""
SELECT order_id, utm_source, device_type, product_name, utm_campaign FROM orders360
WHERE utm_source IN ('gsearch', 'bsearch') AND device_type IN ('mobile')
  AND utm_campaign IN ('nonbrand')
""", "orders360")


@dataclasses.dataclass(frozen=True)
class DateSegment:
    """Whole calendar days, inclusive, plus order segment lists (no campaign list)."""
    first_day: dt.date | None = None
    last_day: dt.date | None = None
    sources: Sequence[str] = ()
    devices: Sequence[str] = ()
    products: Sequence[str] = ()


DEFAULT_DATE_SEGMENT = DateSegment(dt.date(2022, 3, 1), dt.date(2022, 5, 31), sources=("gsearch",))


def _day_bounds(t: ShopTables, seg: DateSegment) -> tuple[dt.date, dt.date]:
    if seg.first_day is not None and seg.last_day is not None:
        return seg.first_day, seg.last_day
    # Two scalars from one global aggregate; the default range is the order history.
    row = t.orders.agg(F.min("created_at").alias("lo"), F.max("created_at").alias("hi")).first()
    lo = seg.first_day or (row["lo"].date() if row["lo"] else dt.date.min)
    hi = seg.last_day or (row["hi"].date() if row["hi"] else dt.date.max)
    return lo, hi


def filter_dates_and_segments(t: ShopTables, seg: DateSegment) -> ShopTables:
    """Orders in range and segment; pageviews in range; sessions with a kept pageview.

    A session cut by the range keeps only its in-range pageviews, so a long
    session can turn into a bounce inside the range.
    """
    lo, hi = _day_bounds(t, seg)

    def in_range(c: str):
        return F.to_date(F.col(c)).between(F.lit(lo), F.lit(hi))

    segment = OrderSegment(seg.sources, seg.devices, seg.products, ())
    orders360 = t.orders360().where(in_range("order_date") & segment.condition())
    pageviews = t.pageviews.where(in_range("created_at"))
    sessions = t.sessions.join(pageviews.select("website_session_id").distinct(),
                               "website_session_id", "left_semi")
    orders = t.orders.join(orders360.select("order_id"), "order_id", "left_semi")
    return t.replace(orders=orders, pageviews=pageviews, sessions=sessions,
                     orders360_override=orders360, session360_override=None)


def date_segment_filter(t: ShopTables, seg: DateSegment = DEFAULT_DATE_SEGMENT) -> DataFrame:
    f = filter_dates_and_segments(t, seg)
    orders = f.orders360().select(F.lit("order").alias("entity"), F.col("order_id").alias("entity_id"))
    pageviews = (f.pageviews.select(F.lit("pageview").alias("entity"),
                                    F.col("website_pageview_id").alias("entity_id")).distinct())
    sessions = (f.sessions.select(F.lit("session").alias("entity"),
                                  F.col("website_session_id").alias("entity_id")).distinct())
    return orders.unionByName(pageviews).unionByName(sessions)


DATE_SEGMENT_FILTER_SQL = with_views("""
SELECT 'order' AS entity, order_id AS entity_id FROM orders360
WHERE CAST(order_date AS DATE) BETWEEN DATE '2022-03-01' AND DATE '2022-05-31'
  AND utm_source IN ('gsearch')
UNION ALL
SELECT DISTINCT 'pageview', website_pageview_id FROM website_pageviews
WHERE CAST(created_at AS DATE) BETWEEN DATE '2022-03-01' AND DATE '2022-05-31'
UNION ALL
SELECT DISTINCT 'session', website_session_id FROM website_sessions
WHERE website_session_id IN (SELECT website_session_id FROM website_pageviews
                             WHERE CAST(created_at AS DATE) BETWEEN DATE '2022-03-01'
                                                                AND DATE '2022-05-31')
""", "orders360")


@dataclasses.dataclass(frozen=True)
class SessionSlice:
    """Equality filters on sessions; 'All' disables a part. Source is matched after clean-up."""
    year: int | str = ALL
    month: str = ALL
    weekday: str = ALL
    device: str = ALL
    source: str = ALL

    def condition(self):
        cond = F.lit(True)
        parts = [(self.year, F.year("created_at")), (self.month, month_name("created_at")),
                 (self.weekday, weekday_name("created_at")), (self.device, F.col("device_type")),
                 (self.source, others_label("utm_source"))]
        for value, column in parts:
            if value != ALL:
                cond = cond & (column == F.lit(value)) & column.isNotNull()
        return cond


DEFAULT_SESSION_SLICE = SessionSlice(year=2023, month=ALL, weekday="Saturday", device="mobile",
                                     source="Others")


def slice_sessions(t: ShopTables, sl: SessionSlice) -> ShopTables:
    """Bundle cut to the sliced sessions, with pageviews and orders of those sessions only.

    The pageview rollup is cut after it was built, when even an endless session is one row.
    """
    sessions = t.sessions.where(sl.condition())
    ids = sessions.select("website_session_id")
    pageviews = t.pageviews.join(ids, "website_session_id", "left_semi")
    orders = t.orders.join(ids, "website_session_id", "left_semi")
    return t.replace(sessions=sessions, pageviews=pageviews, orders=orders,
                     pageview_rollup_override=t.pageview_rollup().join(ids, "website_session_id", "left_semi"),
                     orders360_override=None, session360_override=None)


def session_slice(t: ShopTables, sl: SessionSlice = DEFAULT_SESSION_SLICE) -> DataFrame:
    s = slice_sessions(t, sl)
    return (s.sessions.select(F.lit("session").alias("entity"),
                              F.col("website_session_id").alias("entity_id")).distinct()
            .unionByName(s.pageviews.select(F.lit("pageview").alias("entity"),
                                            F.col("website_pageview_id").alias("entity_id"))
                         .distinct())
            .unionByName(s.orders.select(F.lit("order").alias("entity"),
                                         F.col("order_id").alias("entity_id")).distinct()))


SESSION_SLICE_SQL = """
WITH s AS (SELECT DISTINCT website_session_id FROM website_sessions
           WHERE year(created_at) = 2023 AND dayname(created_at) = 'Saturday'
             AND device_type = 'mobile'
             AND (CASE WHEN utm_source IS NULL OR utm_source IN ('NULL', '') THEN 'Others'
                       ELSE utm_source END) = 'Others')
SELECT 'session' AS entity, website_session_id AS entity_id FROM s
UNION ALL
SELECT DISTINCT 'pageview', website_pageview_id FROM website_pageviews
WHERE website_session_id IN (SELECT website_session_id FROM s)
UNION ALL
SELECT DISTINCT 'order', order_id FROM shop_orders
WHERE website_session_id IN (SELECT website_session_id FROM s)
"""


def filter_domains(t: ShopTables) -> DataFrame:
    o = t.orders360(refunds=False)
    order_dims = (o.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("dimension"), F.col(c).alias("value"))
        for c in ("utm_source", "device_type", "product_name", "utm_campaign")])).alias("d"))
        .select("d.dimension", "d.value"))
    s = t.sessions
    session_dims = (s.select(F.explode(F.array(
        F.struct(F.lit("session_year").alias("dimension"),
                 F.year("created_at").cast("string").alias("value")),
        F.struct(F.lit("session_month").alias("dimension"), month_name("created_at").alias("value")),
        F.struct(F.lit("session_weekday").alias("dimension"),
                 weekday_name("created_at").alias("value")),
        F.struct(F.lit("session_device").alias("dimension"), F.col("device_type").alias("value")),
        F.struct(F.lit("session_source").alias("dimension"), F.col("utm_source").alias("value")),
    )).alias("d")).select("d.dimension", "d.value"))
    bounds = o.agg(timestamp_text(F.min("order_date")).alias("min_order_date"),
                   timestamp_text(F.max("order_date")).alias("max_order_date")).select(
        F.explode(F.array(
            F.struct(F.lit("min_order_date").alias("dimension"), F.col("min_order_date").alias("value")),
            F.struct(F.lit("max_order_date").alias("dimension"), F.col("max_order_date").alias("value"))
        )).alias("d")).select("d.dimension", "d.value")
    return (order_dims.unionByName(session_dims).where(F.col("value").isNotNull()).distinct()
            .unionByName(bounds.where(F.col("value").isNotNull())))


FILTER_DOMAINS_SQL = with_views("""
SELECT DISTINCT 'utm_source' AS dimension, utm_source AS value FROM orders360 WHERE utm_source IS NOT NULL
UNION SELECT DISTINCT 'device_type', device_type FROM orders360 WHERE device_type IS NOT NULL
UNION SELECT DISTINCT 'product_name', product_name FROM orders360 WHERE product_name IS NOT NULL
UNION SELECT DISTINCT 'utm_campaign', utm_campaign FROM orders360 WHERE utm_campaign IS NOT NULL
UNION SELECT DISTINCT 'session_year', CAST(year(created_at) AS VARCHAR) FROM website_sessions
UNION SELECT DISTINCT 'session_month', monthname(created_at) FROM website_sessions
UNION SELECT DISTINCT 'session_weekday', dayname(created_at) FROM website_sessions
UNION SELECT DISTINCT 'session_device', device_type FROM website_sessions WHERE device_type IS NOT NULL
UNION SELECT DISTINCT 'session_source', utm_source FROM website_sessions WHERE utm_source IS NOT NULL
UNION SELECT 'min_order_date', strftime(MIN(order_date), '%Y-%m-%d %H:%M:%S') FROM orders360
UNION SELECT 'max_order_date', strftime(MAX(order_date), '%Y-%m-%d %H:%M:%S') FROM orders360
""", "orders360")


def channel_others_cleanup(t: ShopTables) -> DataFrame:
    return distinct_sessions(t.sessions, "utm_source").select(
        "website_session_id", others_label("utm_source").alias("source_label"))


CHANNEL_OTHERS_CLEANUP_SQL = """
SELECT DISTINCT website_session_id,
       CASE WHEN utm_source IS NULL OR utm_source IN ('NULL', '') THEN 'Others' ELSE utm_source END
           AS source_label
FROM website_sessions
"""


def channel_unknown_cleanup(t: ShopTables) -> DataFrame:
    s = distinct_sessions(t.sessions, "utm_source")
    return (s.where(F.col("utm_source").isNull() | ~is_null_word("utm_source"))
            .select("website_session_id", unknown_label("utm_source").alias("source_label")))


CHANNEL_UNKNOWN_CLEANUP_SQL = """
SELECT DISTINCT website_session_id, COALESCE(utm_source, 'Unknown') AS source_label
FROM website_sessions WHERE utm_source IS NULL OR upper(utm_source) <> 'NULL'
"""


def attributed_sessions(t: ShopTables) -> DataFrame:
    return distinct_sessions(t.sessions, "utm_source").where(is_attributed("utm_source"))


ATTRIBUTED_SESSIONS_SQL = """
SELECT DISTINCT website_session_id, utm_source FROM website_sessions
WHERE utm_source IS NOT NULL AND upper(utm_source) <> 'NULL'
"""


def calendar_enrichment(t: ShopTables) -> DataFrame:
    ts = F.col("created_at")
    return distinct_sessions(t.sessions, "created_at").select(
        "website_session_id", F.year(ts).alias("year"), month_name(ts).alias("month_name"),
        weekday_name(ts).alias("weekday_name"), quarter_of(ts).alias("quarter"),
        year_month(ts).alias("year_month"), year_quarter(ts).alias("year_quarter"))


CALENDAR_ENRICHMENT_SQL = """
SELECT DISTINCT website_session_id, CAST(year(created_at) AS INTEGER) AS year,
       monthname(created_at) AS month_name, dayname(created_at) AS weekday_name,
       CAST(quarter(created_at) AS INTEGER) AS quarter, strftime(created_at, '%Y-%m') AS year_month,
       CAST(year(created_at) AS VARCHAR) || 'Q' || CAST(quarter(created_at) AS VARCHAR) AS year_quarter
FROM website_sessions
"""


def kpi_display_labels(t: ShopTables) -> DataFrame:
    """One row per executive KPI: its value as a double and a short display label."""
    pack = ceo_financial_kpis(t)
    entries = []
    for field in pack.schema.fields:
        c = F.col(field.name)
        value = c.cast("double")
        entries.append(F.struct(F.lit(field.name).alias("kpi"), value.alias("value"),
                                short_number_label(value, c.cast("string")).alias("label")))
    return pack.select(F.explode(F.array(*entries)).alias("e")).select("e.kpi", "e.value", "e.label")


def ceo_metric_tiles(t: ShopTables) -> DataFrame:
    """The executive report's number tiles: one row per KPI with its value and the label shown."""
    pack = side_by_side(ceo_financial_kpis(t), ceo_engagement_kpis(t))

    def dollars(text: Column) -> Column:
        return F.concat(F.lit("$"), text)

    def count(v: Column) -> Column:
        return short_number_label(v, plain_label(v, 0))

    def amount(v: Column) -> Column:
        return dollars(short_number_label(v, plain_label(v)))

    def percent(v: Column) -> Column:
        return F.concat(plain_label(v), F.lit("%"))

    labels = {"total_customers": count, "total_orders": count, "total_sessions": count,
              "gross_revenue": amount, "net_revenue": amount, "gross_profit": amount, "net_profit": amount,
              "avg_order_value": lambda v: dollars(comma_label(v)), "refund_count": lambda v: comma_label(v, 0),
              "conversion_rate_pct": percent, "bounce_rate_pct": percent}
    tiles = [F.struct(F.lit(kpi).alias("kpi"), F.col(kpi).cast("double").alias("value"),
                      label(F.col(kpi).cast("double")).alias("label")) for kpi, label in labels.items()]
    return pack.select(F.inline(F.array(*tiles)))
