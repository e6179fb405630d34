"""Journeys and daily summaries, against plain Python versions that look at every session."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from compare import data_root, duckdb_rows
from fixtures import money, tables, ts
from shoplens import jobs
from shoplens.plans import activity, journeys
from shoplens.sources.tables import load_tables

START = dt.datetime(2022, 1, 1)


def session(i, user, at, source=None):
    return (i, at, user, 0, source, None, None, "desktop", None)


def order(i, session_id):
    return (i, START, session_id, None, 1, 1, money(5), money(1))


def converting_chance(steps, removed=None):
    """Chance to convert from the start, by following the steps many times; steps into ``removed`` lead nowhere."""
    chance = Counter({"start": 1.0})
    done = 0.0
    for _ in range(3000):
        after = Counter()
        for state, p in chance.items():
            total = sum(steps[state].values())
            for to, n in steps[state].items():
                if to == "converted":
                    done += p * n / total
                elif to not in ("lost", removed):
                    after[to] += p * n / total
        chance = after
    return done


def test_removal_effect_follows_every_journey(spark):
    pick = random.Random(11)
    sessions, orders = [], []
    for i in range(400):
        user = pick.choice([None, *range(40), 7, 7, 7])
        sessions.append(session(i, user, START + dt.timedelta(minutes=pick.randrange(5000)), pick.choice(["a", "b", "c", "NULL", ""])))
        orders += [order(1000 + i, i)] * (pick.random() < 0.2)
    t = tables(spark, sessions + sessions[:20], [], orders + [order(9, None), order(10, 99999)])
    found = {r.source_label: r for r in journeys.removal_effect_attribution(t).collect()}

    placed = {o[2] for o in orders}
    steps, seen, per_user = defaultdict(Counter), Counter(), defaultdict(list)
    for s in sorted(sessions, key=lambda s: (s[1], s[0])):
        per_user[s[2] if s[2] is not None else ("alone", s[0])].append((s[0], "Others" if s[4] in ("NULL", "") else s[4]))
    for own in per_user.values():
        state = "start"
        for i, label in own:
            seen[label] += 1
            steps[state][label] += 1
            state = label
            if i in placed:
                steps[state]["converted"] += 1
                state = "start"
        if state != "start":
            steps[state]["lost"] += 1
    everyone = converting_chance(steps)
    effects = {label: 1 - converting_chance(steps, label) / everyone for label in seen}
    assert set(found) == set(seen) == {"a", "b", "c", "Others"}
    for label, r in found.items():
        assert r.sessions == seen[label]
        assert abs(r.removal_effect - effects[label]) < 1e-9
        assert abs(r.credited_sessions - len(placed) * effects[label] / sum(effects.values())) < 1e-6
    nothing = journeys.removal_effect_attribution(tables(spark, sessions[:5], [], [])).collect()
    assert {(r.removal_effect, r.credited_sessions) for r in nothing} == {(None, None)}
    assert journeys.removal_effect_attribution(tables(spark, [], [], [])).collect() == []


def sequences_of(paths, least):
    """Every sequence of two or more pages that at least ``least`` of the paths hold, grown page by page."""
    def holds(path, sequence):
        rest = iter(path)
        return all(page in rest for page in sequence)

    pages = {p for path in paths for p in path}
    level, found = {(p,): 0 for p in pages}, {}
    while level:
        longer = {}
        for sequence in ({s + (p,) for s in level for p in pages}):
            n = sum(holds(path, sequence) for path in paths)
            if n >= least:
                longer[sequence] = n
        found |= longer
        level = longer
    return found


def test_page_sequences_equal_trying_all(spark):
    pick = random.Random(12)
    pages = ["/home", "/products", "/cart", "/help"]
    paths = [[pick.choice(pages) for _ in range(pick.randrange(1, 6))] for _ in range(150)]
    paths.append([pick.choice(pages[:3]) for _ in range(2000)])  # a made-up crawler
    views = [(1000 * i + 3 * k, START + dt.timedelta(seconds=60 * (k // 2)), i, p.upper() + "/?x=1" if k % 2 else p)
             for i, path in enumerate(paths) for k, p in enumerate(path)]
    odd = [(-1, None, 5, "/home"), (-2, START, 6, None), *views[:30]]
    t = tables(spark, [], views + odd, [])
    found = {tuple(r.page_sequence.split(" → ")): r for r in journeys.frequent_page_sequences(t, 10, 5).collect()}
    expected = sequences_of([[p.lower() for p in path] for path in paths], 16)
    assert {k: r.sessions for k, r in found.items()} == expected and len(expected) > 10
    assert all(r.pages == len(k) and abs(r.session_share_pct - 100 * r.sessions / len(paths)) < 1e-9 for k, r in found.items())
    assert journeys.frequent_page_sequences(tables(spark, [], [], [])).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_page_sequences_lose_none_when_they_shrink(spark, scale):
    found = {tuple(r.page_sequence.split(" → ")): r.sessions
             for r in jobs.frequent_page_sequences(spark, data_root(scale)).collect()}
    assert found
    for sequence, n in found.items():
        for shorter in combinations(sequence, len(sequence) - 1):
            assert len(shorter) < 2 or found[shorter] >= n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duration_percentiles_are_within_one_percent(spark, scale):
    found = jobs.duration_percentiles(spark, data_root(scale)).collect()
    _, sessions = duckdb_rows(data_root(scale), """
        SELECT MIN(created_at)::DATE, (epoch_us(MAX(created_at)) - epoch_us(MIN(created_at))) / 6e7
        FROM website_pageviews WHERE created_at IS NOT NULL GROUP BY website_session_id""")
    months = {(d.year, d.month) for d, _ in sessions}
    assert len(found) == 5 * (len(months) + len({y for y, _ in months}))
    for r in found:
        own = [m for d, m in sessions if r.range_start <= d <= r.range_end]
        assert r.sessions == len(own)
        assert 100 * sum(m < r.duration_min - 1e-9 for m in own) <= (r.percentile + 1) * len(own)
        assert 100 * sum(m <= r.duration_min + 1e-9 for m in own) >= (r.percentile - 1) * len(own)


def test_duration_percentiles_of_chosen_days(spark):
    t = load_tables(spark, data_root("sf0.01"))
    ranges = [(dt.date(2022, 1, 5), dt.date(2022, 2, 3)), (dt.date(2022, 2, 1), dt.date(2022, 2, 1)), (dt.date(1999, 1, 1),) * 2]
    found = activity.duration_percentiles(activity.daily_duration_summaries(t), ranges, (50,)).collect()
    assert {(r.range_start, r.range_end) for r in found} == set(ranges[:2])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audience_overlap_is_within_five_percent(spark, scale):
    found = jobs.audience_overlap(spark, data_root(scale)).collect()
    _, rows = duckdb_rows(data_root(scale), """
        SELECT DISTINCT user_id, strftime(created_at, '%Y-%m'),
               CASE WHEN utm_source IS NULL OR utm_source IN ('NULL', '') THEN 'Others' ELSE utm_source END
        FROM website_sessions WHERE user_id IS NOT NULL""")
    audiences = {"month": defaultdict(set), "source": defaultdict(set)}
    for user, month, source in rows:
        audiences["month"][month].add(user)
        audiences["source"][source].add(user)
    assert len(found) == sum(len(a) * (len(a) - 1) // 2 for a in audiences.values())
    for r in found:
        one, other = audiences[r.kind][r.audience_1], audiences[r.kind][r.audience_2]
        every = len(one | other)
        assert r.audience_1 < r.audience_2
        for estimate, exact, base in ((r.visitors_1, len(one), len(one)), (r.visitors_2, len(other), len(other)),
                                      (r.all_visitors, every, every), (r.shared_visitors, len(one & other), every)):
            assert abs(estimate - exact) <= 0.05 * base


def test_daily_results_by_hand(spark):
    views = [(1, ts("2022-01-01 23:50"), 1, "/"), (2, ts("2022-01-02 00:10"), 1, "/"), (3, ts("2022-01-02 00:10"), 2, "/"),
             (4, ts("2022-01-04 00:00"), 3, "/"), (5, ts("2022-01-04 09:00"), 4, "/")]
    peaks = [(str(r.day), r.peak_sessions, str(r.peak_at)) for r in activity.peak_concurrent_sessions(tables(spark, [], views, [])).collect()]
    assert sorted(peaks) == [("2022-01-01", 1, "2022-01-01 23:50:00"), ("2022-01-02", 2, "2022-01-02 00:10:00"),
                             ("2022-01-03", 0, "2022-01-03 00:00:00"), ("2022-01-04", 1, "2022-01-04 00:00:00")]
    assert activity.peak_concurrent_sessions(tables(spark, [], [], [])).collect() == []
    assert activity.rolling_active_visitors(tables(spark, [], [], [])).collect() == []
