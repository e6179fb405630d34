"""Per-session page paths: the session's URLs in time order, joined into one text.

A single session can hold a large share of all pageviews (a crawler that never
leaves). Sorting all of its views in one task would make that task the job's
tail, so the path is built in two levels:

1. group by (session, five minutes of the view): each group sorts and joins its
   own views, so a crawler session is split over the whole time it spans;
2. group by session: join the already built pieces in time order.

Views with no time sort after all timed views, in pageview id order. Identical
repeated rows are removed after the sort in level 1 (copies share their id,
time and URL, so they fall into the same group and sort next to each other).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import PATH_SEPARATOR, epoch_seconds, minutes_between
from shoplens.operators.partitions import spread

# Views without a time go into a bucket that sorts after every real time.
_UNTIMED_BUCKET = 2 ** 62


def session_paths(pageviews: DataFrame, bucket_seconds: int = 300,
                  separator: str = PATH_SEPARATOR, only: DataFrame | None = None,
                  longest: int | None = None) -> DataFrame:
    """One row per session id in ``pageviews``.

    Columns: website_session_id, pageview_url (the path), session_start,
    session_end, session_duration_min. ``only`` (a frame of session ids) keeps
    just those sessions; it is applied to the pieces, where a crawler
    session is already spread over many rows, not to the raw pageviews. With
    ``longest``, only that many first characters of a path are sure to be right:
    each piece is cut to them before the pieces are joined.
    """
    pv = pageviews.select("website_session_id", "website_pageview_id", "created_at", "pageview_url")
    bucket = F.when(F.col("created_at").isNull(), F.lit(_UNTIMED_BUCKET)).otherwise(
        F.floor(epoch_seconds("created_at") / F.lit(float(bucket_seconds))))
    views = F.array_sort(F.collect_list(F.struct(
        F.col("created_at").alias("t"), F.col("website_pageview_id").alias("id"),
        F.col("pageview_url").alias("url"))))
    level1 = (spread(pv.withColumn("bucket", bucket), "website_session_id", "bucket")
              .groupBy("website_session_id", "bucket")
              .agg(views.alias("views"),
                   F.min("created_at").alias("start"), F.max("created_at").alias("end")))
    # Equal views are neighbours once sorted, so repeated rows drop out in one pass.
    fresh = F.filter("views", lambda v, i: (i == 0) | ~v.eqNullSafe(F.get("views", i - 1)))
    urls = F.filter(F.transform(fresh, lambda v: v["url"]), lambda u: u.isNotNull())
    if only is not None:
        kept = spread(only.select("website_session_id"), "website_session_id").distinct()
        level1 = level1.join(kept, "website_session_id", "left_semi")
    piece = F.when(F.size(urls) > 0, F.array_join(urls, separator))
    pieces = level1.select("website_session_id", "bucket", "start", "end",
                           (piece if longest is None else F.substring(piece, 1, longest)).alias("piece"))
    ordered = F.array_sort(F.collect_list(F.struct(F.col("bucket"), F.col("piece"))))
    level2 = (pieces.groupBy("website_session_id")
              .agg(ordered.alias("pieces"),
                   F.min("start").alias("session_start"), F.max("end").alias("session_end")))
    path = F.coalesce(F.array_join(F.transform("pieces", lambda p: p["piece"]), separator), F.lit(""))
    return level2.select(
        "website_session_id",
        path.alias("pageview_url"),
        "session_start", "session_end",
        minutes_between("session_start", "session_end").alias("session_duration_min"))
