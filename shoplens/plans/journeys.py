"""How visitors move: sessions cut anew from their pageviews, sources they come back through, pages they pass.

A visitor or session can hold a large share of all rows. So time is cut into short
spans: rows are put in order within a span, and only one row of each span meets
those of the visitor's other spans.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import PATH_SEPARATOR, epoch_seconds, others_label, page_of, seconds_between
from shoplens.operators.paths import session_paths
from shoplens.operators.rollups import distinct_sessions
from shoplens.session import ensure_checkpoint_dir
from shoplens.sources.tables import ShopTables


def rebuilt_sessions(t: ShopTables, gap_minutes: int = 30) -> DataFrame:
    """Sessions cut from each visitor's pageviews wherever more than ``gap_minutes`` pass without one.

    A visitor is the stored session's user; without one, the stored session is a
    visitor of its own. Time is cut into spans as long as the gap: views in one
    span always belong together, so each span is aggregated first and only spans
    are put in order.
    """
    gap = gap_minutes * 60
    span = ["website_session_id", "span"]
    # Copies of a pageview share its span, so pageviews are moved once for both steps.
    spans = (t.pageviews.where(F.col("created_at").isNotNull())
             .select("website_session_id", "website_pageview_id", "created_at",
                     F.floor(epoch_seconds("created_at") / gap).alias("span"))
             .repartition(*span).dropDuplicates([*span, "website_pageview_id"]).groupBy(*span)
             .agg(F.count(F.lit(1)).alias("pageviews"), F.max("created_at").alias("ended_at"),
                  F.min(F.struct("created_at", "website_pageview_id")).alias("first")))
    owned = (spans.join(distinct_sessions(t.sessions, "user_id"), "website_session_id", "left")
             .withColumn("known", F.col("user_id").isNotNull())
             .withColumn("visitor", F.coalesce("user_id", "website_session_id")))
    visitor = ["known", "visitor"]
    by_span = Window.partitionBy(*visitor).orderBy("span")
    silence = seconds_between(F.lag("ended_at").over(by_span), F.col("started_at"))
    cuts = (owned.groupBy(*visitor, "span").agg(F.min("first.created_at").alias("started_at"), F.max("ended_at").alias("ended_at"))
            .withColumn("cut", F.when(F.coalesce(silence > gap, F.lit(True)), F.col("span"))))
    cuts = cuts.select(*visitor, "span", F.max("cut").over(by_span.rowsBetween(
        Window.unboundedPreceding, Window.currentRow)).alias("session"))
    # A session is a stored one if it has no other's views and all of that one's.
    parts = (owned.join(cuts, [*visitor, "span"]).groupBy(*visitor, "session", "website_session_id")
             .agg(F.sum("pageviews").alias("pageviews"), F.min("first").alias("first"), F.max("ended_at").alias("ended_at")))
    stored = spans.groupBy("website_session_id").agg(F.sum("pageviews").alias("all_pageviews"))
    return (parts.join(stored, "website_session_id").groupBy(*visitor, "session")
            .agg(F.min("first").alias("first"), F.max("ended_at").alias("ended_at"), F.sum("pageviews").alias("pageviews"),
                 F.count(F.lit(1)).alias("stored_sessions"), F.max("all_pageviews").alias("all_pageviews"))
            .select(F.col("first.website_pageview_id").alias("first_pageview_id"),
                    F.when(F.col("known"), F.col("visitor")).alias("user_id"), F.col("first.created_at").alias("started_at"),
                    "ended_at", "pageviews", "stored_sessions",
                    ((F.col("stored_sessions") == 1) & (F.col("pageviews") == F.col("all_pageviews"))).alias("same_as_stored")))


REBUILT_SESSIONS_SQL = """
WITH u AS (SELECT DISTINCT website_session_id, user_id FROM website_sessions),
v AS (SELECT DISTINCT website_pageview_id AS id, created_at AS ts, website_session_id AS sid, user_id,
             CASE WHEN user_id IS NULL THEN website_session_id END AS alone
      FROM website_pageviews LEFT JOIN u USING (website_session_id) WHERE created_at IS NOT NULL),
c AS (SELECT *, ts - LAG(ts) OVER w > INTERVAL 30 MINUTE AS cut FROM v
      WINDOW w AS (PARTITION BY user_id, alone ORDER BY ts, id)),
s AS (SELECT *, SUM(cut::INT) OVER (PARTITION BY user_id, alone ORDER BY ts, id ROWS UNBOUNDED PRECEDING) AS nr,
             COUNT(*) OVER (PARTITION BY sid) AS own FROM c)
SELECT arg_min(id, (ts, id)) AS first_pageview_id, user_id, MIN(ts) AS started_at, MAX(ts) AS ended_at,
       COUNT(*) AS pageviews, COUNT(DISTINCT sid) AS stored_sessions,
       COUNT(DISTINCT sid) = 1 AND COUNT(*) = MAX(own) AS same_as_stored
FROM s GROUP BY user_id, alone, COALESCE(nr, 0)
"""


def source_steps(t: ShopTables, span_seconds: int = 600) -> DataFrame:
    """Sessions by source label, whether they placed an order, and the label of the visitor's next session.

    The next label is null after a visitor's last session, and where the visitor is unknown.
    """
    placed = t.orders.where(F.col("website_session_id").isNotNull()).select(
        "website_session_id", F.lit(True).alias("converts")).distinct()
    sessions = (distinct_sessions(t.sessions, "user_id", "created_at", "utm_source").join(placed, "website_session_id", "left")
                .select("website_session_id", "user_id", "created_at", others_label("utm_source").alias("label"),
                        F.coalesce("converts", F.lit(False)).alias("converts")))
    known = F.col("user_id").isNotNull()
    span = ["user_id", "span"]
    by_time = Window.partitionBy(*span).orderBy("created_at", "website_session_id")
    steps = sessions.where(known).withColumn("span", F.floor(epoch_seconds("created_at") / span_seconds)).select(
        *span, "label", "converts", F.lead("label").over(by_time).alias("next_label"), F.first("label").over(by_time).alias("entry"))
    lasts = steps.where(F.col("next_label").isNull()).withColumn(
        "next_label", F.lead("entry").over(Window.partitionBy("user_id").orderBy("span")))
    columns = ["label", "converts", "next_label"]
    every = steps.where(F.col("next_label").isNotNull()).select(*columns).unionByName(lasts.select(*columns)).unionByName(
        sessions.where(~known).select("label", "converts", F.lit(None).cast("string").alias("next_label")))
    return every.groupBy(*columns).agg(F.count(F.lit(1)).alias("sessions"))


def removal_effect_attribution(t: ShopTables) -> DataFrame:
    """Orders credited to traffic sources by how many would be lost if visits from a source led nowhere.

    A visitor's sessions form journeys that end with an order or for good. The
    steps between their sources make a Markov chain. Leaving out a source loses
    the journeys that reach it and would have led to an order from there.

    Steps are counted by Spark; the chain has one state for each source, of which
    a shop has hundreds at most, and is solved here.
    """
    counts = source_steps(t).collect()
    labels = sorted({r.label for r in counts})
    place = {label: i for i, label in enumerate(labels)}
    sessions, converted = np.zeros(len(labels), int), np.zeros(len(labels), int)
    onward = np.zeros((len(labels), len(labels)))
    for r in counts:
        i = place[r.label]
        sessions[i] += r.sessions
        if r.converts:
            converted[i] += r.sessions
        elif r.next_label is not None:
            onward[i, place[r.next_label]] += r.sessions
    effect = credit = [None] * len(labels)
    if converted.any():
        starts = sessions - onward.sum(0)
        # Mean number of visits to a source (column) after one to another (row), that one included.
        visits = np.linalg.inv(np.eye(len(labels)) - onward / sessions[:, None])
        converting = visits @ (converted / sessions)
        reached = starts @ visits / np.diag(visits)
        effect = reached * converting / (starts @ converting)
        credit = (converted.sum() * effect / effect.sum()).tolist()
        effect = effect.tolist()
    rows = list(zip(labels, sessions.tolist(), converted.tolist(), effect, credit))
    return t.spark.createDataFrame(rows, "source_label string, sessions bigint, converted_sessions bigint, "
                                         "removal_effect double, credited_sessions double")


def _what_matters(path: Column, pages: list[str], longest: int) -> Column:
    """The beginning of a path that holds every sequence of up to ``longest`` pages which the path holds.

    A sequence can be found page by page, each at its next place. No next place
    is further than that of the page which comes last.
    """
    def furthest(at: Column) -> Column:
        return F.greatest(at, *[F.call_function("locate", F.lit(page), path, at + 1) for page in pages]) if len(pages) > 1 else F.length(path)

    end = F.aggregate(F.sequence(F.lit(1), F.lit(max(1, longest))), F.lit(0), lambda at, _: furthest(at))
    return F.substring(path, F.lit(1), end)


def frequent_page_sequences(t: ShopTables, share_pct: int = 1, least_sessions: int = 20) -> DataFrame:
    """Sequences of two or more pages that many sessions go through, whatever they view in between.

    A sequence can only be frequent if it still is without its last page. So
    sequences grow by one page a round, and those that too few sessions hold are
    left behind. Every page is one character; sessions with the same path, and
    later with the same rest of it after a sequence, are counted together.
    """
    ensure_checkpoint_dir(t.spark)
    views = t.pageviews.where(F.col("pageview_url").isNotNull() & F.col("created_at").isNotNull()).select(
        "website_session_id", "website_pageview_id", "created_at", page_of("pageview_url").alias("page"))
    total = views.agg(F.countDistinct("website_session_id")).first()[0]
    least = max(least_sessions, -(-share_pct * total // 100))
    frequent = views.groupBy("page").agg(F.countDistinct("website_session_id").alias("n")).where(F.col("n") >= least)
    pages = sorted(r.page for r in frequent.select("page").collect())  # a session views few pages, so few are frequent
    codes = [chr(0x4E00 + i) for i in range(len(pages))]
    coded = views.join(t.spark.createDataFrame(list(zip(pages, codes)), "page string, pageview_url string"), "page")
    paths = (session_paths(coded, separator="").groupBy(F.col("pageview_url").alias("rest"))
             .agg(F.count(F.lit(1)).alias("n")).checkpoint())

    # So many sessions must have a path at least as long as a frequent sequence.
    longest, held = 0, 0
    for r in paths.groupBy(F.length("rest").alias("length")).agg(F.sum("n").alias("n")).orderBy(F.desc("length")).collect():
        held += r.n
        if held >= least:
            longest = r.length
            break
    grown = paths.select(F.lit("").alias("codes"), F.when(F.length("rest") > 50 * longest, _what_matters(
        F.col("rest"), codes, longest)).otherwise(F.col("rest")).alias("rest"), "n")
    found = None
    for length in range(1, longest + 1):
        grown = (grown.withColumn("next", F.explode(F.array_distinct(F.split("rest", ""))))
                 .where("next <> ''")
                 .select(F.concat("codes", "next").alias("codes"), F.expr("substring(rest, instr(rest, next) + 1)").alias("rest"), "n")
                 .groupBy("codes", "rest").agg(F.sum("n").alias("n")).checkpoint())
        counted = grown.groupBy("codes").agg(F.sum("n").alias("sessions")).where(F.col("sessions") >= least).checkpoint()
        if counted.isEmpty():
            break
        grown = grown.where("rest <> ''").join(counted.select("codes"), "codes", "left_semi")
        if length > 1:
            found = counted if found is None else found.unionByName(counted)
    if found is None:
        found = t.spark.createDataFrame([], "codes string, sessions bigint")
    names = F.array(*[F.lit(page) for page in pages]) if pages else F.array(F.lit(""))
    place = F.transform(F.split("codes", ""), lambda c: F.get(names, F.ascii(c) - 0x4E00))
    return found.select(
        F.array_join(place, PATH_SEPARATOR).alias("page_sequence"), F.length("codes").alias("pages"), "sessions",
        (100.0 * F.col("sessions") / total).alias("session_share_pct"))
