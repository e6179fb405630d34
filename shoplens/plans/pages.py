"""Session paths and page measures built from pageviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import epoch_seconds, page_of, pct, shorten, year_month
from shoplens.operators import paths
from shoplens.sources.tables import ShopTables

# Number of paths the attribution chart keeps.
TOP_PATHS = 20
# Paths longer than this many characters are cut for display and grouping.
PATH_DISPLAY_WIDTH = 60


def session_paths(t: ShopTables) -> DataFrame:
    return paths.session_paths(t.pageviews)


SESSION_PATHS_SQL = """
WITH pv AS (SELECT DISTINCT website_pageview_id, website_session_id, created_at, pageview_url
            FROM website_pageviews)
SELECT website_session_id,
       COALESCE(string_agg(pageview_url, ' → ' ORDER BY created_at NULLS LAST, website_pageview_id)
                FILTER (WHERE pageview_url IS NOT NULL), '') AS pageview_url,
       MIN(created_at) AS session_start, MAX(created_at) AS session_end,
       date_diff('microsecond', MIN(created_at), MAX(created_at)) / 6e7 AS session_duration_min
FROM pv GROUP BY website_session_id
"""


def path_duration_stats(t: ShopTables) -> DataFrame:
    return (session_paths(t).groupBy(F.col("pageview_url").alias("session_path"))
            .agg(F.count(F.lit(1)).alias("session_count"),
                 F.avg("session_duration_min").alias("avg_duration_min")))


PATH_DURATION_STATS_SQL = f"""
SELECT pageview_url AS session_path, COUNT(*) AS session_count,
       AVG(session_duration_min) AS avg_duration_min
FROM ({SESSION_PATHS_SQL}) GROUP BY 1
"""


def orders_by_path(t: ShopTables, top_n: int = TOP_PATHS) -> DataFrame:
    """Top paths by orders placed in sessions with that path, after shortening."""
    orders = (t.orders.where(F.col("website_session_id").isNotNull())
              .select("order_id", "website_session_id").distinct())
    path_of = paths.session_paths(t.pageviews, only=orders, longest=PATH_DISPLAY_WIDTH + 1).select(
        "website_session_id", shorten("pageview_url", PATH_DISPLAY_WIDTH).alias("short_path"))
    top = (orders.join(path_of, "website_session_id")
           .groupBy("short_path").agg(F.countDistinct("order_id").alias("orders"))
           .orderBy(F.desc("orders"), F.asc("short_path")).limit(top_n))
    rank = F.row_number().over(Window.orderBy(F.desc("orders"), F.asc("short_path")))
    return top.select(rank.cast("int").alias("rank"), "short_path", "orders")


ORDERS_BY_PATH_SQL = f"""
WITH p AS ({SESSION_PATHS_SQL}),
o AS (SELECT DISTINCT order_id, website_session_id FROM shop_orders),
g AS (SELECT CASE WHEN length(p.pageview_url) > 60 THEN substring(p.pageview_url, 1, 60) || '...'
                  ELSE p.pageview_url END AS short_path,
             COUNT(DISTINCT o.order_id) AS orders
      FROM o JOIN p USING (website_session_id) GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY orders DESC, short_path) AS INTEGER) AS rank, short_path,
       orders
FROM g ORDER BY orders DESC, short_path LIMIT 20
"""


def landing_pages(t: ShopTables) -> DataFrame:
    """Sessions per first page viewed (earliest time, then smallest pageview id)."""
    first_page = (t.pageviews.where(F.col("pageview_url").isNotNull()
                                    & F.col("created_at").isNotNull())
                  .groupBy("website_session_id")
                  .agg(F.min_by("pageview_url", F.struct("created_at", "website_pageview_id"))
                       .alias("landing_page")))
    stored = t.sessions.select("website_session_id")
    return (first_page.join(stored, "website_session_id", "left_semi")
            .groupBy("landing_page").agg(F.count(F.lit(1)).alias("sessions"))
            .orderBy("sessions", "landing_page"))


LANDING_PAGES_SQL = """
WITH f AS (SELECT website_session_id,
                  arg_min(pageview_url, (created_at, website_pageview_id)) AS landing_page
           FROM website_pageviews WHERE pageview_url IS NOT NULL AND created_at IS NOT NULL
             AND website_session_id IN (SELECT website_session_id FROM website_sessions)
           GROUP BY 1)
SELECT landing_page, COUNT(*) AS sessions FROM f GROUP BY 1
"""


def sessions_by_page(t: ShopTables) -> DataFrame:
    pairs = (t.pageviews.where(F.col("pageview_url").isNotNull())
             .select("pageview_url", "website_session_id").distinct())
    stored = t.sessions.select("website_session_id")
    return (pairs.join(stored, "website_session_id", "left_semi")
            .groupBy("pageview_url").agg(F.count(F.lit(1)).alias("sessions")))


SESSIONS_BY_PAGE_SQL = """
SELECT pageview_url, COUNT(DISTINCT website_session_id) AS sessions FROM website_pageviews
WHERE pageview_url IS NOT NULL
  AND website_session_id IN (SELECT website_session_id FROM website_sessions)
GROUP BY 1
"""


def landing_page_conversion(t: ShopTables) -> DataFrame:
    """Per landing page and month of session start: sessions, converted sessions and rate.

    The landing page is the session's first page as in ``landing_pages``; a session
    converts when any order carries its id. Both sides are one row per session
    before they are joined.
    """
    first_page = (t.pageviews.where(F.col("pageview_url").isNotNull()
                                    & F.col("created_at").isNotNull())
                  .groupBy("website_session_id")
                  .agg(F.min_by("pageview_url", F.struct("created_at", "website_pageview_id"))
                       .alias("landing_page")))
    starts = t.sessions.select("website_session_id", "created_at").dropDuplicates(
        ["website_session_id"])
    converted = (t.orders.where(F.col("website_session_id").isNotNull())
                 .select("website_session_id").distinct().withColumn("converted", F.lit(1)))
    per_session = (first_page.join(starts, "website_session_id")
                   .join(converted, "website_session_id", "left"))
    return (per_session.groupBy("landing_page", year_month("created_at").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.count("converted").alias("converted_sessions"))
            .withColumn("conversion_rate_pct", pct("converted_sessions", "sessions")))


LANDING_PAGE_CONVERSION_SQL = """
WITH f AS (SELECT website_session_id,
                  arg_min(pageview_url, (created_at, website_pageview_id)) AS landing_page
           FROM website_pageviews WHERE pageview_url IS NOT NULL AND created_at IS NOT NULL
           GROUP BY 1),
s AS (SELECT DISTINCT website_session_id, created_at FROM website_sessions),
c AS (SELECT DISTINCT website_session_id FROM shop_orders WHERE website_session_id IS NOT NULL)
SELECT f.landing_page, strftime(s.created_at, '%Y-%m') AS year_month, COUNT(*) AS sessions,
       COUNT(c.website_session_id) AS converted_sessions,
       100.0::DOUBLE * COUNT(c.website_session_id) / COUNT(*) AS conversion_rate_pct
FROM f JOIN s USING (website_session_id) LEFT JOIN c USING (website_session_id)
GROUP BY 1, 2
"""


# What a visitor's last page leads to.
EXIT_PAGE = "(exit)"


def page_transitions(t: ShopTables, bucket_seconds: int = 600) -> DataFrame:
    """For each page, the pages viewed right after it or the exit, with counts and shares.

    A crawler's endless session is cut into short spans of time. Views are ordered
    within a span; only the first and last page of each span meet those of others.
    """
    span = ["website_session_id", "bucket"]
    views = (t.pageviews.where(F.col("pageview_url").isNotNull() & F.col("created_at").isNotNull())
             .select("website_session_id", "website_pageview_id", "created_at", page_of("pageview_url").alias("from_page"),
                     F.floor(epoch_seconds("created_at") / bucket_seconds).alias("bucket"))
             .repartition(*span).dropDuplicates([*span, "website_pageview_id"]))
    by_time = Window.partitionBy(*span).orderBy("created_at", "website_pageview_id")
    steps = views.select(*span, "from_page", F.lead("from_page").over(by_time).alias("to_page"),
                         F.first("from_page").over(by_time).alias("entry"))
    by_span = Window.partitionBy("website_session_id").orderBy("bucket")
    lasts = steps.where(F.col("to_page").isNull()).select(
        "from_page", F.coalesce(F.lead("entry").over(by_span), F.lit(EXIT_PAGE)).alias("to_page"))
    counts = (steps.where(F.col("to_page").isNotNull()).select("from_page", "to_page").unionByName(lasts)
              .groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("transitions")))
    total = F.sum("transitions").over(Window.partitionBy("from_page"))
    return counts.withColumn("share_pct", pct("transitions", total))


PAGE_TRANSITIONS_SQL = r"""
WITH v AS (SELECT DISTINCT website_pageview_id, website_session_id, created_at,
                  lower(split_part(pageview_url, '?', 1)) AS url
           FROM website_pageviews WHERE pageview_url IS NOT NULL AND created_at IS NOT NULL),
p AS (SELECT *, CASE WHEN url <> '/' AND url LIKE '%/' THEN left(url, -1) ELSE url END AS page FROM v),
n AS (SELECT page AS from_page, COALESCE(LEAD(page) OVER (PARTITION BY website_session_id
                                         ORDER BY created_at, website_pageview_id), '(exit)') AS to_page FROM p)
SELECT from_page, to_page, COUNT(*) AS transitions,
       100.0::DOUBLE * COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY from_page) AS share_pct
FROM n GROUP BY 1, 2
"""
