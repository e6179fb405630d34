"""Who is on the site and when: active visitors, open sessions, and answers from small daily summaries.

Day by day results are running sums of changes: +1 where a visitor or session
comes in, -1 where it leaves. So nobody is counted again for every day.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import epoch_seconds, minutes_between, money_sum, others_label, year_month
from shoplens.operators.rollups import distinct_orders
from shoplens.sources.tables import ShopTables

#: Size of quantile summaries; ranks are right within 0.3 percent.
DURATION_SKETCH = 1000
#: Binary logarithm of the size of visitor summaries; counts are right within about 1 percent.
VISITOR_SKETCH = 14


def _each_day(rows: DataFrame, first: Column, last: Column) -> DataFrame:
    """One row for every calendar day from the least ``first`` to the greatest ``last``."""
    bounds = rows.agg(F.min(F.to_date(first)).alias("first"), F.max(F.to_date(last)).alias("last")).where("first is not null")
    return bounds.select(F.explode(F.sequence("first", "last", F.expr("interval 1 day"))).alias("day"))


def rolling_active_visitors(t: ShopTables, widths: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """For each day, the exact number of visitors active on it or in the last days, for each number of days.

    A visit makes a visitor count for as many days as a range is long, or until
    the next visit, which takes over. A visitor has one row for a day at most.
    """
    days = t.sessions.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull()).select(
        "user_id", F.to_date("created_at").alias("day")).distinct()
    visits = days.withColumn("next_day", F.lead("day").over(Window.partitionBy("user_id").orderBy("day")))
    ends = [F.struct(F.least(F.date_add("day", w), "next_day").alias("day"), F.lit(w).alias("width"), F.lit(-1).alias("change"))
            for w in widths]
    begins = [F.struct("day", F.lit(w).alias("width"), F.lit(1).alias("change")) for w in widths]
    changes = visits.select(F.explode(F.array(*begins, *ends)).alias("c")).select("c.*")
    changes = changes.groupBy("day").agg(*[
        F.sum(F.when(F.col("width") == w, F.col("change")).otherwise(0)).alias(f"visitors_{w}d") for w in widths])
    so_far = Window.orderBy("day")  # one row for each calendar day
    return _each_day(t.sessions, F.col("created_at"), F.col("created_at")).join(changes, "day", "left").select(
        "day", *[F.coalesce(F.sum(f"visitors_{w}d").over(so_far), F.lit(0)).cast("bigint").alias(f"visitors_{w}d") for w in widths])


ROLLING_ACTIVE_VISITORS_SQL = """
WITH a AS (SELECT DISTINCT user_id, created_at::DATE AS d FROM website_sessions WHERE user_id IS NOT NULL),
c AS (SELECT unnest(generate_series(MIN(created_at)::DATE, MAX(created_at)::DATE, INTERVAL 1 DAY))::DATE AS day
      FROM website_sessions)
SELECT day, COUNT(DISTINCT CASE WHEN d = day THEN user_id END) AS visitors_1d,
       COUNT(DISTINCT CASE WHEN d > day - 7 THEN user_id END) AS visitors_7d, COUNT(DISTINCT user_id) AS visitors_28d
FROM c LEFT JOIN a ON d BETWEEN day - 27 AND day GROUP BY 1
"""


def peak_concurrent_sessions(t: ShopTables) -> DataFrame:
    """For each day, the most sessions open at one moment, and the first moment with so many.

    The number of open sessions is a running sum over their starts and ends. It is
    taken over days, then over the minutes of each day, then within each minute,
    so that no task orders more than that.
    """
    sessions = t.pageviews.where(F.col("created_at").isNotNull()).groupBy("website_session_id").agg(
        F.min("created_at").alias("start"), F.max("created_at").alias("end"))
    events = (sessions.select(F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("opens"), F.lit(0).alias("closes")),
                                                F.struct(F.col("end").alias("at"), F.lit(0).alias("opens"), F.lit(1).alias("closes"))))
                              .alias("e")).select("e.*")
              .groupBy("at").agg(F.sum("opens").alias("opens"), F.sum("closes").alias("closes"))
              .select("*", F.to_date("at").alias("day"), F.floor(epoch_seconds("at") / 60).alias("minute")))
    before = (Window.unboundedPreceding, -1)

    def open_before(rows: DataFrame, order: str, *within: str) -> Column:
        window = Window.partitionBy(*within).orderBy(order).rowsBetween(*before)
        return F.coalesce(F.sum(F.col("opens") - F.col("closes")).over(window), F.lit(0))

    def total(*by: str) -> DataFrame:
        return events.groupBy(*by).agg(F.sum("opens").alias("opens"), F.sum("closes").alias("closes"))

    days = _each_day(sessions, F.col("start"), F.col("end")).join(total("day"), "day", "left").fillna(0, ["opens", "closes"])
    days = days.select("day", open_before(days, "day").alias("at_midnight"))
    minutes = total("day", "minute")
    minutes = minutes.select("minute", open_before(minutes, "minute", "day").alias("by_minute"))
    earliest = -epoch_seconds("at")
    # A session is still open at the moment of its end.
    moments = events.select("day", "minute", "at", (F.col("opens") + open_before(events, "at", "minute")).alias("within"))
    best = (moments.join(minutes, "minute").groupBy("day", "minute").agg(
        F.max(F.col("within") + F.col("by_minute")).alias("most"),
        F.max_by("at", F.struct("within", earliest)).alias("at")))
    best = best.groupBy("day").agg(F.max("most").alias("most"), F.max_by(
        "at", F.struct("most", earliest)).alias("at"))
    later = F.col("most") > 0
    return days.join(best, "day", "left").select(
        "day", (F.col("at_midnight") + F.when(later, F.col("most")).otherwise(0)).cast("bigint").alias("peak_sessions"),
        F.when(later, F.col("at")).otherwise(F.col("day").cast("timestamp_ntz")).alias("peak_at"))


PEAK_CONCURRENT_SESSIONS_SQL = """
WITH s AS (SELECT MIN(created_at) AS a, MAX(created_at) AS z FROM website_pageviews WHERE created_at IS NOT NULL
           GROUP BY website_session_id),
d AS (SELECT unnest(generate_series(MIN(a)::DATE, MAX(z)::DATE, INTERVAL 1 DAY))::TIMESTAMP AS day FROM s),
m AS (SELECT day, day AS ts FROM d UNION SELECT date_trunc('day', a), a FROM s),
e AS (SELECT ts, SUM(n) AS n FROM (SELECT a AS ts, 1 AS n FROM s UNION ALL SELECT z + INTERVAL 1 MICROSECOND, -1 FROM s
                                   UNION ALL SELECT day, 0 FROM d) GROUP BY 1),
o AS (SELECT ts, SUM(n) OVER (ORDER BY ts) AS n FROM e)
SELECT day::DATE AS day, MAX(n)::BIGINT AS peak_sessions, arg_max(ts, (n, -epoch_us(ts))) AS peak_at
FROM m JOIN o USING (ts) GROUP BY 1
"""


def daily_duration_summaries(t: ShopTables) -> DataFrame:
    """One row per day on which sessions started: their number, and a summary of their durations in minutes."""
    sessions = t.pageviews.where(F.col("created_at").isNotNull()).groupBy("website_session_id").agg(
        F.min("created_at").alias("start"), F.max("created_at").alias("end"))
    return sessions.groupBy(F.to_date("start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.kll_sketch_agg_double(minutes_between("start", "end"), DURATION_SKETCH).alias("durations"))


def duration_percentiles(summaries: DataFrame, ranges: list[tuple[dt.date, dt.date]] | None = None,
                         percentiles: tuple[int, ...] = (50, 75, 90, 95, 99)) -> DataFrame:
    """Percentiles of session duration for ranges of days, answered from ``daily_duration_summaries``.

    Without ``ranges``, every calendar month and year that has a session is one.
    """
    def span(first: Column, last: Column) -> Column:
        return F.struct(first.cast("date").alias("range_start"), last.cast("date").alias("range_end"))

    if ranges is None:
        year = F.trunc("day", "year")
        own = F.array(span(F.trunc("day", "month"), F.last_day("day")), span(year, F.date_add(F.add_months(year, 12), -1)))
    else:
        own = F.filter(F.array(*[span(F.lit(a), F.lit(z)) for a, z in ranges]),
                       lambda r: F.col("day").between(r["range_start"], r["range_end"]))
    merged = (summaries.select(F.explode(own).alias("range"), "sessions", "durations").groupBy("range")
              .agg(F.sum("sessions").alias("sessions"), F.kll_merge_agg_double("durations", DURATION_SKETCH).alias("durations")))
    answers = F.array(*[F.struct(F.lit(p).alias("percentile"), F.kll_sketch_get_quantile_double(
        "durations", F.lit(p / 100)).alias("duration_min")) for p in percentiles])
    return merged.select("range.*", "sessions", F.explode(answers).alias("a")).select(
        "range_start", "range_end", "a.percentile", "sessions", "a.duration_min")


def visitor_summaries(t: ShopTables) -> DataFrame:
    """One row per traffic source and per month of session start, with a summary of its visitors."""
    audiences = F.array(F.struct(F.lit("source").alias("kind"), others_label("utm_source").alias("audience")),
                        F.struct(F.lit("month").alias("kind"), year_month("created_at").alias("audience")))
    return (t.sessions.where(F.col("user_id").isNotNull()).select("user_id", F.explode(audiences).alias("a"))
            .where(F.col("a.audience").isNotNull()).groupBy("a.kind", "a.audience")
            .agg(F.theta_sketch_agg("user_id", VISITOR_SKETCH).alias("visitors")))


def audience_overlap(summaries: DataFrame) -> DataFrame:
    """Estimated visitors that every two sources, and every two months, have in common, from ``visitor_summaries``."""
    def side(n: int) -> DataFrame:
        return summaries.select("kind", F.col("audience").alias(f"audience_{n}"), F.col("visitors").alias(f"v{n}"))

    pairs = side(1).join(side(2), "kind").where("audience_1 < audience_2")
    return pairs.select(
        "kind", "audience_1", "audience_2", F.theta_sketch_estimate("v1").alias("visitors_1"),
        F.theta_sketch_estimate("v2").alias("visitors_2"),
        F.theta_sketch_estimate(F.theta_union("v1", "v2", VISITOR_SKETCH)).alias("all_visitors"),
        F.theta_sketch_estimate(F.theta_intersection("v1", "v2")).alias("shared_visitors"))


def daily_kpi_alerts(t: ShopTables, limit: int = 5, weeks: int = 8) -> DataFrame:
    """Days on which sessions, orders or revenue depart from the usual level of their weekday.

    The usual level is the median of the same weekday in the last ``weeks`` weeks
    (an even number), and the usual departure the median of those days' distances
    from it. A day is marked if it is off by more than ``limit`` times that.
    """
    amount = "decimal(18,2)"
    starts = t.sessions.groupBy(F.to_date("created_at").alias("day")).agg(
        F.countDistinct("website_session_id").cast(amount).alias("sessions"))
    orders = distinct_orders(t.orders, "created_at", "price_usd").groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).cast(amount).alias("orders"), money_sum("price_usd").alias("gross_revenue"))
    both = t.sessions.select("created_at").union(t.orders.select("created_at"))
    kpis = ["sessions", "orders", "gross_revenue"]
    days = (_each_day(both, F.col("created_at"), F.col("created_at")).join(starts, "day", "left").join(orders, "day", "left")
            .select("day", *[F.coalesce(c, F.lit(0)).cast(amount).alias(c) for c in kpis])
            .unpivot("day", kpis, "kpi", "value"))

    def median(values: Column) -> Column:
        ordered = F.array_sort(values)
        middle = F.get(ordered, F.lit(weeks // 2 - 1)) + F.get(ordered, F.lit(weeks // 2))
        return (middle * F.lit(Decimal("0.5"))).cast("decimal(20,4)")

    by_day = Window.partitionBy("kpi").orderBy("day")  # one row for each calendar day
    earlier = days.withColumn("earlier", F.array(*[F.lag("value", 7 * k).over(by_day) for k in range(1, weeks + 1)]))
    usual = earlier.withColumn("expected", F.when(F.get("earlier", F.lit(weeks - 1)).isNotNull(), median(F.col("earlier"))))
    usual = usual.withColumn("spread", F.when(F.col("expected").isNotNull(), median(
        F.transform("earlier", lambda x: F.abs(x - F.col("expected"))))))
    return usual.select("day", "kpi", "value", "expected", "spread",
                        (F.abs(F.col("value") - F.col("expected")) > limit * F.col("spread")).alias("is_alert"))


DAILY_KPI_ALERTS_SQL = """
WITH s AS (SELECT created_at::DATE AS day, COUNT(DISTINCT website_session_id) AS sessions FROM website_sessions GROUP BY 1),
o AS (SELECT created_at::DATE AS day, COUNT(*) AS orders, SUM(price_usd) AS usd
      FROM (SELECT DISTINCT order_id, created_at, price_usd FROM shop_orders) GROUP BY 1),
d AS (SELECT unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY))::DATE AS day
      FROM (SELECT day FROM s UNION ALL SELECT day FROM o)),
v AS (SELECT day, unnest(['sessions', 'orders', 'gross_revenue']) AS kpi,
             unnest([COALESCE(sessions, 0), COALESCE(orders, 0), COALESCE(usd, 0)]::DECIMAL(18, 2)[]) AS value
      FROM d LEFT JOIN s USING (day) LEFT JOIN o USING (day)),
e AS (SELECT v.day, v.kpi, ANY_VALUE(v.value) AS value, COUNT(w.value) AS n, MEDIAN(w.value::DOUBLE) AS expected,
             list(w.value::DOUBLE) AS earlier
      FROM v LEFT JOIN v w ON w.kpi = v.kpi AND w.day BETWEEN v.day - 56 AND v.day - 7 AND (v.day - w.day) % 7 = 0 GROUP BY 1, 2),
r AS (SELECT day, kpi, value, CASE WHEN n = 8 THEN expected END AS expected,
             CASE WHEN n = 8 THEN list_median(list_transform(earlier, lambda x: ABS(x - expected))) END AS spread FROM e)
SELECT *, ABS(value - expected) > 5 * spread AS is_alert FROM r
"""
