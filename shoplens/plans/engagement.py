"""Bounce, duration, visitor type and funnel measures.

Three bounce definitions exist side by side: the session table's flag
(``is_bounce``), and bounces recounted straight from pageviews (a session with
exactly one distinct pageview). Each query says which it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import others_label, pct, quarter_of
from shoplens.operators.combine import with_share
from shoplens.operators.partitions import spread
from shoplens.operators.rollups import distinct_sessions
from shoplens.plans.features import FUNNEL_STAGES, with_views
from shoplens.sources.tables import ShopTables

# Over so many tasks at most the views of one session are counted.
ID_PARTS = 256


def bounce_by_page(t: ShopTables) -> DataFrame:
    """Mean session bounce flag over all views of each URL, in percent; zero rates dropped.

    Views are first counted per (URL, session, part of the pageview ids), so a session
    with very many views is dealt out to many tasks, and few rows from then on. Unless a session table is supplied, the
    session's bounce flag comes from the same counts: a window per session over
    those rows sums its views (copies share one URL), so pageviews are read once.
    """
    views = t.pageviews.withColumn("part", F.pmod("website_pageview_id", F.lit(ID_PARTS)))
    per_page_session = (spread(views, "website_session_id", "part")
                        .groupBy("pageview_url", "website_session_id", "part")
                        .agg(F.countDistinct("website_pageview_id").alias("views")))
    stored = spread(t.sessions.select("website_session_id"), "website_session_id")
    if t.session360_override is not None:
        flags = t.session360_override.select("website_session_id", "is_bounce")
        rows = per_page_session.join(flags, "website_session_id")
    else:
        total = F.sum("views").over(Window.partitionBy("website_session_id"))
        rows = (per_page_session.withColumn("is_bounce", F.when(total == 1, 1).otherwise(0))
                .join(stored, "website_session_id", "left_semi"))
    rate = pct(F.sum(F.col("views") * F.col("is_bounce")), F.sum("views"))
    return (rows.where(F.col("pageview_url").isNotNull())
            .groupBy("pageview_url").agg(rate.alias("bounce_rate_pct"))
            .where(F.col("bounce_rate_pct") != 0))


BOUNCE_BY_PAGE_SQL = with_views("""
, pv AS (SELECT DISTINCT website_pageview_id, website_session_id, pageview_url
         FROM website_pageviews WHERE pageview_url IS NOT NULL)
SELECT pageview_url, 100.0::DOUBLE * AVG(s.is_bounce) AS bounce_rate_pct
FROM pv JOIN session360 s USING (website_session_id)
GROUP BY pageview_url HAVING 100.0::DOUBLE * AVG(s.is_bounce) <> 0
""", "session360")


def bounce_by_quarter(t: ShopTables) -> DataFrame:
    return (t.session360().groupBy(quarter_of("session_created_at").alias("quarter"))
            .agg(F.avg(F.col("is_bounce").cast("double")).alias("bounce_fraction"))
            .withColumn("bounce_rate_pct", F.lit(100.0) * F.col("bounce_fraction")))


BOUNCE_BY_QUARTER_SQL = with_views("""
SELECT CAST(quarter(session_created_at) AS INTEGER) AS quarter, AVG(is_bounce) AS bounce_fraction,
       100.0::DOUBLE * AVG(is_bounce) AS bounce_rate_pct
FROM session360 GROUP BY 1
""", "session360")


def bounce_by_source(t: ShopTables) -> DataFrame:
    """Bounce rate per cleaned label, rounded half-to-even to 4 places of the fraction."""
    rates = (t.session360().groupBy(others_label("utm_source").alias("source_label"))
             .agg((F.lit(100.0) * F.bround(F.avg(F.col("is_bounce").cast("double")), 4))
                  .alias("bounce_rate_pct"))
             .where(F.col("bounce_rate_pct") != 0))
    return with_share(rates, "bounce_rate_pct")


BOUNCE_BY_SOURCE_SQL = with_views("""
, r AS (SELECT CASE WHEN utm_source IS NULL OR utm_source IN ('NULL', '') THEN 'Others'
                    ELSE utm_source END AS source_label,
               100.0::DOUBLE * round_even(AVG(is_bounce::DOUBLE), 4) AS bounce_rate_pct
        FROM session360 GROUP BY 1)
SELECT source_label, bounce_rate_pct,
       100.0::DOUBLE * bounce_rate_pct / SUM(bounce_rate_pct) OVER () AS share_pct
FROM r WHERE bounce_rate_pct <> 0
""", "session360")


def bounce_count_by_source(t: ShopTables) -> DataFrame:
    sources = distinct_sessions(t.sessions, "utm_source").where(F.col("utm_source").isNotNull())
    counts = (t.bounced_sessions().join(sources, "website_session_id")
              .groupBy("utm_source").agg(F.count(F.lit(1)).alias("bounce_sessions")))
    return with_share(counts, "bounce_sessions")


BOUNCE_COUNT_BY_SOURCE_SQL = """
WITH b AS (SELECT website_session_id FROM website_pageviews GROUP BY website_session_id
           HAVING COUNT(DISTINCT website_pageview_id) = 1),
s AS (SELECT DISTINCT website_session_id, utm_source FROM website_sessions
      WHERE utm_source IS NOT NULL),
c AS (SELECT utm_source, COUNT(*) AS bounce_sessions FROM b JOIN s USING (website_session_id)
      GROUP BY 1)
SELECT utm_source, bounce_sessions, 100.0::DOUBLE * bounce_sessions / SUM(bounce_sessions) OVER ()
    AS share_pct
FROM c
"""


def _bounce_by_pair(t: ShopTables, second: str) -> DataFrame:
    sessions = distinct_sessions(t.sessions, "utm_source", second).where(
        F.col("utm_source").isNotNull() & F.col(second).isNotNull())
    flagged = sessions.join(t.bounced_sessions().withColumn("b", F.lit(1)),
                            "website_session_id", "left")
    return (flagged.groupBy("utm_source", second)
            .agg(F.count(F.lit(1)).alias("sessions"), F.count("b").alias("bounced_sessions"))
            .withColumn("bounce_rate_pct", pct("bounced_sessions", "sessions")))


def bounce_by_source_campaign(t: ShopTables) -> DataFrame:
    return _bounce_by_pair(t, "utm_campaign")


def bounce_by_source_content(t: ShopTables) -> DataFrame:
    return _bounce_by_pair(t, "utm_content")


_BOUNCE_PAIR_SQL = """
WITH b AS (SELECT website_session_id FROM website_pageviews GROUP BY website_session_id
           HAVING COUNT(DISTINCT website_pageview_id) = 1),
s AS (SELECT DISTINCT website_session_id, utm_source, {c} FROM website_sessions
      WHERE utm_source IS NOT NULL AND {c} IS NOT NULL)
SELECT utm_source, {c}, COUNT(*) AS sessions, COUNT(b.website_session_id) AS bounced_sessions,
       100.0::DOUBLE * COUNT(b.website_session_id) / COUNT(*) AS bounce_rate_pct
FROM s LEFT JOIN b USING (website_session_id) GROUP BY 1, 2
"""
BOUNCE_BY_SOURCE_CAMPAIGN_SQL = _BOUNCE_PAIR_SQL.format(c="utm_campaign")
BOUNCE_BY_SOURCE_CONTENT_SQL = _BOUNCE_PAIR_SQL.format(c="utm_content")


def duration_by_device(t: ShopTables) -> DataFrame:
    return (t.session360().where(F.col("device_type").isNotNull()).groupBy("device_type")
            .agg(F.avg("session_duration_min").alias("avg_session_duration_min")))


DURATION_BY_DEVICE_SQL = with_views("""
SELECT device_type, AVG(session_duration_min) AS avg_session_duration_min FROM session360
WHERE device_type IS NOT NULL GROUP BY 1
""", "session360")


def visitors_by_quarter_type(t: ShopTables) -> DataFrame:
    flag = F.col("is_repeat_session")
    return (t.sessions.where(flag.isin(0, 1))
            .groupBy(quarter_of("created_at").alias("quarter"), "is_repeat_session")
            .agg(F.countDistinct("user_id").alias("visitors"))
            .select("quarter", "is_repeat_session",
                    F.when(flag == 0, "Unique Visitor").otherwise("Returning Visitor")
                    .alias("visitor_type"), "visitors"))


VISITORS_BY_QUARTER_TYPE_SQL = """
SELECT CAST(quarter(created_at) AS INTEGER) AS quarter, is_repeat_session,
       CASE WHEN is_repeat_session = 0 THEN 'Unique Visitor' ELSE 'Returning Visitor' END
           AS visitor_type,
       COUNT(DISTINCT user_id) AS visitors
FROM website_sessions WHERE is_repeat_session IN (0, 1) GROUP BY 1, 2, 3
"""


def stage_rank(stage) -> F.Column:
    rank = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(FUNNEL_STAGES, start=1))):
        rank = F.when(stage == name, F.lit(i)).otherwise(rank)
    return rank


def funnel_stage_users(t: ShopTables) -> DataFrame:
    """Visitors per funnel stage, ranked, with each stage as a percent of the first present."""
    users = (t.session360().groupBy("funnel_stage")
             .agg(F.countDistinct("user_id").alias("users"))
             .withColumn("stage_rank", stage_rank(F.col("funnel_stage"))))
    first = F.first("users").over(Window.orderBy(F.asc_nulls_last("stage_rank"), "funnel_stage")
                                  .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return users.select("funnel_stage", "stage_rank", "users",
                        pct(F.col("users"), first).alias("pct_of_first"))


FUNNEL_STAGE_USERS_SQL = with_views("""
, u AS (SELECT funnel_stage, COUNT(DISTINCT user_id) AS users,
               CASE funnel_stage WHEN 'Landing Bounce' THEN 1 WHEN 'Dropped at Product' THEN 2
                    WHEN 'Dropped at Checkout' THEN 3 WHEN 'Dropped at Cart' THEN 4
                    WHEN 'Converted Session' THEN 5 END AS stage_rank
        FROM session360 GROUP BY 1)
SELECT funnel_stage, CAST(stage_rank AS INTEGER) AS stage_rank, users,
       100.0::DOUBLE * users / NULLIF(FIRST_VALUE(users) OVER (ORDER BY stage_rank NULLS LAST,
           funnel_stage ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS pct_of_first
FROM u
""", "session360")


def funnel_by_source(t: ShopTables) -> DataFrame:
    """Sessions per cleaned source label and funnel stage, with each stage's share of the label.

    Source labels follow the website clean-up (null, 'NULL' and '' become 'Others').
    Shares are taken within a label over the already aggregated rows.
    """
    counts = (t.session360().groupBy(others_label("utm_source").alias("source_label"),
                                     "funnel_stage")
              .agg(F.count(F.lit(1)).alias("sessions"))
              .withColumn("stage_rank", stage_rank(F.col("funnel_stage"))))
    label_total = F.sum("sessions").over(Window.partitionBy("source_label"))
    return counts.select("source_label", "funnel_stage", "stage_rank", "sessions",
                         pct(F.col("sessions"), label_total).alias("share_pct"))


FUNNEL_BY_SOURCE_SQL = with_views("""
, c AS (SELECT CASE WHEN utm_source IS NULL OR utm_source IN ('NULL', '') THEN 'Others'
                    ELSE utm_source END AS source_label, funnel_stage, COUNT(*) AS sessions
        FROM session360 GROUP BY 1, 2)
SELECT source_label, funnel_stage,
       CAST(CASE funnel_stage WHEN 'Landing Bounce' THEN 1 WHEN 'Dropped at Product' THEN 2
            WHEN 'Dropped at Checkout' THEN 3 WHEN 'Dropped at Cart' THEN 4
            WHEN 'Converted Session' THEN 5 END AS INTEGER) AS stage_rank,
       sessions, 100.0::DOUBLE * sessions / SUM(sessions) OVER (PARTITION BY source_label) AS share_pct
FROM c
""", "session360")
