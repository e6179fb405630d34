"""How likely a session is to order, learned from past sessions and known from its first page view."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import iso_weekday, others_label, page_of
from shoplens.operators.rollups import distinct_sessions
from shoplens.sources.tables import ShopTables

#: What is known of a session when it starts.
TRAITS = ["source", "campaign", "content", "source_device", "device", "returning", "landing_page", "weekday", "hour"]


def _starts(t: ShopTables) -> DataFrame:
    """One row per stored session: its traits as text, and whether it ordered."""
    landing = (t.pageviews.where(F.col("pageview_url").isNotNull() & F.col("created_at").isNotNull())
               .groupBy("website_session_id")
               .agg(page_of(F.min_by("pageview_url", F.struct("created_at", "website_pageview_id"))).alias("landing_page")))
    buying = t.orders.where(F.col("website_session_id").isNotNull()).select(
        "website_session_id", F.lit(True).alias("ordered")).distinct()
    sessions = distinct_sessions(t.sessions, "created_at", "is_repeat_session", "utm_source", "utm_campaign",
                                 "utm_content", "device_type")
    source, device = F.lower(F.trim(others_label("utm_source"))), F.lower("device_type")
    return (sessions.join(landing, "website_session_id", "left").join(buying, "website_session_id", "left").select(
        "website_session_id", "created_at", F.coalesce("ordered", F.lit(False)).alias("ordered"),
        source.alias("source"), others_label("utm_campaign").alias("campaign"), others_label("utm_content").alias("content"),
        F.concat_ws("/", source, device).alias("source_device"), device.alias("device"),
        F.col("is_repeat_session").cast("string").alias("returning"), "landing_page",
        iso_weekday("created_at").cast("string").alias("weekday"), F.hour("created_at").cast("string").alias("hour")))


def purchase_likelihood(t: ShopTables, since: dt.datetime | None = None, days: int = 28) -> DataFrame:
    """The chance to order of every session that started at ``since`` or later, learned from all earlier ones.

    Without ``since``, the last ``days`` days are scored. ``ordered`` tells what the
    session did in the end, for checking the chances. Past sessions with the same
    traits and outcome count as one weighted row, so what is learned from grows
    with the kinds of sessions, not with their number. Missing traits say
    nothing. If there is no earlier session, the chance is null.
    """
    starts = _starts(t)
    if since is None:
        latest = t.sessions.agg(F.max("created_at")).first()[0]
        since = (latest or dt.datetime.min + dt.timedelta(days)) - dt.timedelta(days)
    begin = F.lit(since.isoformat(" ")).cast("timestamp_ntz")
    current = starts.where(F.col("created_at") >= begin)
    past = (starts.where(F.col("created_at") < begin).groupBy(*TRAITS, F.col("ordered").cast("double").alias("label"))
            .agg(F.count(F.lit(1)).cast("double").alias("weight")))
    columns = ["website_session_id", "created_at", "likelihood", "ordered"]
    if past.isEmpty():
        return current.withColumn("likelihood", F.lit(None).cast("double")).select(*columns)
    model = Pipeline(stages=[
        FeatureHasher(inputCols=TRAITS, outputCol="traits", numFeatures=1 << 14),
        LogisticRegression(featuresCol="traits", weightCol="weight", family="binomial", regParam=1e-4,
                           probabilityCol="chances")]).fit(past)
    return model.transform(current).withColumn("likelihood", F.get(vector_to_array("chances"), F.lit(1))).select(*columns)
