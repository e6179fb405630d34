"""Traffic mixes: sessions, visitors and buyers by month, source, campaign, content and device.

Distinct counts are planned with a first shuffle on (group, counted id), which
is the map-side de-duplication of repeated rows; the second shuffle carries one
partial count per group. Shares are computed on the aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import (is_null_word, iso_weekday, others_label, pct,
                                        quarter_of, unknown_label, weekday_name, year_month)
from shoplens.operators.combine import with_share
from shoplens.plans.features import with_views
from shoplens.sources.tables import ShopTables


def _sessions_by(sessions: DataFrame, *dims) -> DataFrame:
    return sessions.groupBy(*dims).agg(F.countDistinct("website_session_id").alias("sessions"))


def _non_null(*names: str):
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNotNull()
    return cond


def sessions_by_month(t: ShopTables) -> DataFrame:
    return _sessions_by(t.sessions, year_month("created_at").alias("year_month"))


SESSIONS_BY_MONTH_SQL = """
SELECT strftime(created_at, '%Y-%m') AS year_month, COUNT(DISTINCT website_session_id) AS sessions
FROM website_sessions GROUP BY 1
"""


def session_share_by_source(t: ShopTables) -> DataFrame:
    kept = t.sessions.where(~is_null_word("utm_source") | F.col("utm_source").isNull())
    counts = _sessions_by(kept, unknown_label("utm_source").alias("source_label"))
    return with_share(counts, "sessions")


SESSION_SHARE_BY_SOURCE_SQL = """
WITH c AS (SELECT COALESCE(utm_source, 'Unknown') AS source_label,
                  COUNT(DISTINCT website_session_id) AS sessions
           FROM website_sessions WHERE utm_source IS NULL OR upper(utm_source) <> 'NULL'
           GROUP BY 1)
SELECT source_label, sessions, 100.0::DOUBLE * sessions / SUM(sessions) OVER () AS share_pct FROM c
"""


def sessions_by_source(t: ShopTables) -> DataFrame:
    return _sessions_by(t.sessions.where(_non_null("utm_source")), "utm_source")


SESSIONS_BY_SOURCE_SQL = """
SELECT utm_source, COUNT(DISTINCT website_session_id) AS sessions FROM website_sessions
WHERE utm_source IS NOT NULL GROUP BY 1
"""


def sessions_by_quarter_source(t: ShopTables) -> DataFrame:
    return _sessions_by(t.sessions, quarter_of("created_at").alias("quarter"),
                        others_label("utm_source").alias("source_label"))


SESSIONS_BY_QUARTER_SOURCE_SQL = """
SELECT CAST(quarter(created_at) AS INTEGER) AS quarter,
       CASE WHEN utm_source IS NULL OR utm_source IN ('NULL', '') THEN 'Others' ELSE utm_source END
           AS source_label,
       COUNT(DISTINCT website_session_id) AS sessions
FROM website_sessions GROUP BY 1, 2
"""


def sessions_by_source_device(t: ShopTables) -> DataFrame:
    return _sessions_by(t.sessions.where(_non_null("utm_source", "device_type")),
                        "utm_source", "device_type")


SESSIONS_BY_SOURCE_DEVICE_SQL = """
SELECT utm_source, device_type, COUNT(DISTINCT website_session_id) AS sessions
FROM website_sessions WHERE utm_source IS NOT NULL AND device_type IS NOT NULL GROUP BY 1, 2
"""


def sessions_by_source_campaign(t: ShopTables) -> DataFrame:
    return _sessions_by(t.sessions.where(_non_null("utm_source", "utm_campaign")),
                        "utm_source", "utm_campaign")


SESSIONS_BY_SOURCE_CAMPAIGN_SQL = """
SELECT utm_source, utm_campaign, COUNT(DISTINCT website_session_id) AS sessions
FROM website_sessions WHERE utm_source IS NOT NULL AND utm_campaign IS NOT NULL GROUP BY 1, 2
"""


def sessions_by_source_content(t: ShopTables) -> DataFrame:
    return _sessions_by(t.sessions.where(_non_null("utm_source", "utm_content")),
                        "utm_source", "utm_content")


SESSIONS_BY_SOURCE_CONTENT_SQL = """
SELECT utm_source, utm_content, COUNT(DISTINCT website_session_id) AS sessions
FROM website_sessions WHERE utm_source IS NOT NULL AND utm_content IS NOT NULL GROUP BY 1, 2
"""


def users_by_device(t: ShopTables) -> DataFrame:
    counts = (t.sessions.where(_non_null("device_type")).groupBy("device_type")
              .agg(F.countDistinct("user_id").alias("users")))
    return with_share(counts, "users")


USERS_BY_DEVICE_SQL = """
WITH c AS (SELECT device_type, COUNT(DISTINCT user_id) AS users FROM website_sessions
           WHERE device_type IS NOT NULL GROUP BY 1)
SELECT device_type, users, 100.0::DOUBLE * users / NULLIF(SUM(users) OVER (), 0) AS share_pct FROM c
"""


def buyers_by_device(t: ShopTables) -> DataFrame:
    counts = (t.orders_traffic().where(_non_null("device_type")).groupBy("device_type")
              .agg(F.countDistinct("user_id").alias("buyers")))
    return with_share(counts, "buyers")


BUYERS_BY_DEVICE_SQL = with_views("""
, c AS (SELECT device_type, COUNT(DISTINCT user_id) AS buyers FROM orders360
        WHERE device_type IS NOT NULL GROUP BY 1)
SELECT device_type, buyers, 100.0::DOUBLE * buyers / NULLIF(SUM(buyers) OVER (), 0) AS share_pct
FROM c
""", "orders360")


def converted_sessions_by_source(t: ShopTables) -> DataFrame:
    return (t.orders_traffic().where(_non_null("utm_source")).groupBy("utm_source")
            .agg(F.countDistinct("website_session_id").alias("converted_sessions")))


CONVERTED_SESSIONS_BY_SOURCE_SQL = with_views("""
SELECT utm_source, COUNT(DISTINCT website_session_id) AS converted_sessions FROM orders360
WHERE utm_source IS NOT NULL GROUP BY 1
""", "orders360")


def orders_by_source(t: ShopTables) -> DataFrame:
    return (t.orders_traffic().where(_non_null("utm_source")).groupBy("utm_source")
            .agg(F.count(F.lit(1)).alias("orders")))


ORDERS_BY_SOURCE_SQL = with_views("""
SELECT utm_source, COUNT(DISTINCT order_id) AS orders FROM orders360
WHERE utm_source IS NOT NULL GROUP BY 1
""", "orders360")


def sessions_by_weekday_hour(t: ShopTables) -> DataFrame:
    """Sessions, converted sessions and conversion per weekday and hour of session start.

    Weekday numbers run from 1 (Monday) to 7 (Sunday). Sessions are one row per
    id before the conversion flag is joined, so the join meets one row per key.
    """
    starts = t.sessions.select("website_session_id", "created_at").dropDuplicates(
        ["website_session_id"])
    converted = (t.orders.where(F.col("website_session_id").isNotNull())
                 .select("website_session_id").distinct().withColumn("converted", F.lit(1)))
    iso_day = iso_weekday("created_at")
    return (starts.join(converted, "website_session_id", "left")
            .groupBy(iso_day.alias("weekday"), weekday_name("created_at").alias("weekday_name"),
                     F.hour("created_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count("converted").alias("converted_sessions"))
            .withColumn("conversion_rate_pct", pct("converted_sessions", "sessions")))


SESSIONS_BY_WEEKDAY_HOUR_SQL = """
WITH s AS (SELECT DISTINCT website_session_id, created_at FROM website_sessions),
c AS (SELECT DISTINCT website_session_id FROM shop_orders WHERE website_session_id IS NOT NULL)
SELECT CAST(isodow(s.created_at) AS INTEGER) AS weekday, dayname(s.created_at) AS weekday_name,
       CAST(hour(s.created_at) AS INTEGER) AS hour, COUNT(*) AS sessions,
       COUNT(c.website_session_id) AS converted_sessions,
       100.0::DOUBLE * COUNT(c.website_session_id) / COUNT(*) AS conversion_rate_pct
FROM s LEFT JOIN c USING (website_session_id) GROUP BY 1, 2, 3
"""
