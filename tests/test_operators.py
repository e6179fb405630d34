"""Operators on small built rows with odd cases, checked against brute force in Python."""

import datetime as dt
import itertools
import random
import statistics

import pytest
from pyspark.sql import functions as F

from shoplens.functions.columns import shorten
from shoplens.operators.joins import left_join_nulls_apart
from shoplens.operators.pairs import basket_pair_counts
from shoplens.operators.paths import session_paths
from shoplens.operators.standardize import zscores
from shoplens.sources import schemas


def brute_paths(rows):
    by_session = {}
    for pv_id, ts, sid, url in set(rows):
        by_session.setdefault(sid, {})[pv_id] = (ts, url)
    out = {}
    for sid, views in by_session.items():
        ordered = sorted(views.items(), key=lambda kv: (kv[1][0] is None, kv[1][0] or dt.datetime.min,
                                                        kv[0]))
        out[sid] = " → ".join(url for _, (_, url) in ordered if url is not None)
    return out


def test_paths_span_many_hours_with_ties_nulls_and_copies(spark):
    rnd = random.Random(7)
    start = dt.datetime(2022, 1, 1)
    rows = []
    # A crawler-like session over many hours, plus short sessions.
    for i in range(400):
        rows.append((i, start + dt.timedelta(minutes=rnd.randrange(0, 60 * 48)), 1,
                     rnd.choice(["/home", "/cart", None, "/products"])))
    for sid in range(2, 30):
        for j in range(rnd.randrange(1, 6)):
            ts = None if rnd.random() < 0.1 else start + dt.timedelta(hours=sid, seconds=j // 2)
            rows.append((1000 + sid * 10 + j, ts, sid, rnd.choice(["/a", "/b", None])))
    rows += rows[:50]  # identical repeated rows
    df = spark.createDataFrame(rows, schemas.WEBSITE_PAGEVIEWS)
    got = {r.website_session_id: r.pageview_url for r in session_paths(df, bucket_seconds=600).collect()}
    assert got == brute_paths(rows)


def test_path_of_session_without_urls_is_empty(spark):
    rows = [(1, dt.datetime(2022, 1, 1), 9, None), (2, None, 9, None)]
    got = session_paths(spark.createDataFrame(rows, schemas.WEBSITE_PAGEVIEWS)).collect()
    assert got[0].pageview_url == "" and got[0].session_duration_min == 0.0


def test_shorten_at_sixty_characters(spark):
    df = spark.createDataFrame([("a" * 60,), ("b" * 61,), ("→" * 61,)], "p string")
    out = [r.s for r in df.select(shorten("p").alias("s")).collect()]
    assert out == ["a" * 60, "b" * 60 + "...", "→" * 60 + "..."]


def test_pairs_match_brute_force(spark):
    rnd = random.Random(3)
    items = [(o, rnd.randrange(1, 7)) for o in range(300) for _ in range(rnd.randrange(1, 5))]
    items.append((999, None))
    df = spark.createDataFrame(items, "order_id long, product_id long")
    got = {(r.product_id_1, r.product_id_2): r.orders for r in basket_pair_counts(df).collect()}
    baskets = {}
    for o, p in items:
        if p is not None:
            baskets.setdefault(o, set()).add(p)
    expected = {}
    for products in baskets.values():
        for a, b in itertools.combinations(sorted(products), 2):
            expected[(a, b)] = expected.get((a, b), 0) + 1
    assert got == expected


def test_zscores_population_deviation_nulls_and_constants(spark):
    df = spark.createDataFrame([("a", 1.0, 5.0, None), ("b", 2.0, 5.0, 3.0), ("c", 6.0, 5.0, 1.0)],
                               "k string, x double, y double, w double")
    z = {(r.k, r.kpi): r.z_score for r in zscores(df, "k", ["x", "y", "w"]).collect()}
    xs = [1.0, 2.0, 6.0]
    m, s = statistics.mean(xs), statistics.pstdev(xs)
    for k, v in zip("abc", xs):
        assert z[(k, "x")] == pytest.approx((v - m) / s)
    assert {z[(k, "y")] for k in "abc"} == {0.0}
    assert z[("a", "w")] is None and z[("b", "w")] == pytest.approx(1.0)


def test_left_join_keeps_null_keys_apart_without_changing_result(spark):
    left = spark.createDataFrame([(1, "x"), (None, "y"), (None, "z"), (3, "w")], "k long, v string")
    right = spark.createDataFrame([(1, "one"), (2, "two")], "k long, name string")
    got = sorted(left_join_nulls_apart(left, right, "k").select("k", "v", "name").collect(),
                 key=lambda r: r.v)
    assert [(r.k, r.v, r.name) for r in got] == [(3, "w", None), (1, "x", "one"),
                                                (None, "y", None), (None, "z", None)]


def test_null_word_and_others_labels(spark):
    from shoplens.functions.columns import is_attributed, others_label, unknown_label
    df = spark.createDataFrame([(None,), ("NULL",), ("null",), ("",), ("GSearch",), ("gsearch ",)],
                               "s string")
    out = df.select(others_label("s").alias("o"), unknown_label("s").alias("u"),
                    is_attributed("s").alias("a")).collect()
    assert [r.o for r in out] == ["Others", "Others", "null", "Others", "GSearch", "gsearch "]
    assert [r.u for r in out] == ["Unknown", "NULL", "null", "", "GSearch", "gsearch "]
    assert [r.a for r in out] == [False, False, False, True, True, True]


def test_calendar_labels(spark):
    from shoplens.functions.columns import month_name, weekday_name, year_month, year_quarter
    df = spark.createDataFrame([(dt.datetime(2023, 12, 30, 23, 59),)], "t timestamp_ntz")
    r = df.select(month_name("t").alias("m"), weekday_name("t").alias("w"),
                  year_month("t").alias("ym"), year_quarter("t").alias("yq")).first()
    assert (r.m, r.w, r.ym, r.yq) == ("December", "Saturday", "2023-12", "2023Q4")


def test_short_number_labels(spark):
    from shoplens.functions.columns import short_number_label
    df = spark.createDataFrame([(1_250_000.0,), (1_000.0,), (999.5,), (-2_500_000.0,)], "v double")
    out = [r.l for r in df.select(short_number_label(F.col("v"), F.col("v").cast("string"))
                                  .alias("l")).collect()]
    assert out == ["1.25M", "1.00K", "999.5", "-2500000.0"]


def test_durations_ignore_the_session_time_zone(spark):
    from shoplens.functions.columns import days_between, minutes_between
    # Wall times around both daylight-saving changes of New York in 2023.
    rows = [(dt.datetime(2023, 3, 12, 1, 30), dt.datetime(2023, 3, 12, 2, 30)),
            (dt.datetime(2023, 11, 5, 0, 30), dt.datetime(2023, 11, 5, 2, 30)),
            (dt.datetime(2021, 1, 1, 0, 0), dt.datetime(2023, 12, 31, 23, 59, 59, 500000))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = df.select(minutes_between("a", "b").alias("m"), days_between("a", "b").alias("d")).collect()
        paths = {r.website_session_id: r.session_duration_min for r in session_paths(
            spark.createDataFrame([(1, a, 7, "/x") for a, _ in rows[:1]] + [(2, rows[0][1], 7, "/y")],
                                  schemas.WEBSITE_PAGEVIEWS)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    for (a, b), r in zip(rows, got):
        assert r.m == pytest.approx((b - a).total_seconds() / 60)
        assert r.d == pytest.approx((b - a).total_seconds() / 86400)
    assert paths == {7: pytest.approx(60.0)}


def test_calendar_labels_ignore_the_session_time_zone(spark):
    from shoplens.functions.columns import (month_name, timestamp_text, weekday_name, year_month,
                                            year_quarter)
    # 02:30 on 2023-03-12 does not exist in New York; as a zone-less time it must stay as is.
    df = spark.createDataFrame([(dt.datetime(2023, 3, 12, 2, 30),), (dt.datetime(2024, 12, 31, 23, 59),)],
                               "t timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = df.select(timestamp_text("t").alias("s"), year_month("t").alias("ym"),
                        month_name("t").alias("m"), weekday_name("t").alias("w"),
                        year_quarter("t").alias("q")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in got] == [
        ("2023-03-12 02:30:00", "2023-03", "March", "Sunday", "2023Q1"),
        ("2024-12-31 23:59:00", "2024-12", "December", "Tuesday", "2024Q4")]


def test_to_wide_fills_missing_pairs(spark):
    from shoplens.operators.reshape import to_wide
    df = spark.createDataFrame([("gsearch", "brand", 4), ("gsearch", "nonbrand", 9),
                                ("bsearch", "brand", 2)], "s string, c string, n long")
    rows = {r.s: (r.brand, r.nonbrand) for r in to_wide(df, "s", "c", "n").collect()}
    assert rows == {"gsearch": (4, 9), "bsearch": (2, 0)}
    fixed = to_wide(df, "s", "c", "n", values=["nonbrand", "pilot"])
    assert fixed.columns == ["s", "nonbrand", "pilot"]


def test_top_value_ties_go_to_the_smallest_value(spark):
    from fixtures import tables, ts, money
    # Made-up orders: product 1 has two gsearch and two bsearch orders, one order without source.
    sessions = [(s, ts("2022-01-01 10:00"), s, 0, src, None, None, dev, None)
                for s, src, dev in [(1, "gsearch", "mobile"), (2, "gsearch", "desktop"),
                                    (3, "bsearch", "mobile"), (4, "bsearch", "desktop"),
                                    (5, None, None)]]
    orders = [(10 + s, ts("2022-01-01 11:00"), s, 100 + s, 1, 1, money(10), money(4))
              for s in range(1, 6)]
    items = [(100 + s, ts("2022-01-01 11:00"), 10 + s, 1, 1, money(10), money(4)) for s in range(1, 6)]
    t = tables(spark, sessions, [], orders, items, [], [(1, ts("2021-01-01 00:00"), "P1")])
    from shoplens.plans.products import product_top_channels
    r = product_top_channels(t).first()
    assert (r.total_sessions, r.unique_buyers) == (5, 5)
    assert (r.top_utm_source, r.top_device_type) == ("bsearch", "desktop")


def test_funnel_pages_are_parameters(spark):
    from shoplens.operators.rollups import pageview_rollup
    rows = [(1, dt.datetime(2022, 1, 1, 10), 5, "/Basket/"), (2, dt.datetime(2022, 1, 1, 11), 5, "/home")]
    df = spark.createDataFrame(rows, schemas.WEBSITE_PAGEVIEWS)
    default = pageview_rollup(df).first()
    custom = pageview_rollup(df, cart_pages=("/basket",)).first()
    assert (default.saw_cart, custom.saw_cart) == (0, 1)
    assert custom.total_pageviews == 2


def test_labels_of_a_missing_time_are_null(spark):
    from shoplens.functions.columns import timestamp_text, year_month, year_quarter
    row = spark.sql("SELECT CAST(NULL AS TIMESTAMP_NTZ) AS t")
    assert tuple(row.select(year_month("t"), year_quarter("t"), timestamp_text("t")).first()) == (None, None, None)


def test_only_one_trailing_carriage_return_is_ignored(spark):
    from pyspark.sql import functions as F
    from shoplens.sources.csv_exports import INTEGER_SHAPE, _clean_text
    # Made-up damaged lines.
    rows = spark.createDataFrame([("5\r",), ("5\r\r",)], "line string").select(_clean_text(F.col("line")).alias("c"))
    assert [r[0] for r in rows.select(F.col("c").rlike(INTEGER_SHAPE)).collect()] == [True, False]
