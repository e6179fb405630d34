"""Chances to order: held-out sessions tell whether they hold."""

import datetime as dt
import random

import pytest

from compare import data_root
from fixtures import money, tables
from shoplens import jobs
from shoplens.plans.likelihood import purchase_likelihood

START = dt.datetime(2022, 1, 1)
LATER = START + dt.timedelta(days=60)


def test_chances_match_what_later_sessions_do(spark):
    pick = random.Random(3)
    chance = {("a", "desktop"): 0.6, ("a", "mobile"): 0.1, ("b", "desktop"): 0.2, ("b", None): 0.05}
    sessions, orders, kinds = [], [], {}
    for i in range(6000):
        kinds[i] = source, device = pick.choice(list(chance))
        at = START + dt.timedelta(minutes=pick.randrange(90 * 1440))
        sessions.append((i, at, None, None, source, None, "NULL", device, None))
        if pick.random() < chance[kinds[i]]:
            orders.append((i, at, i, None, 1, 1, money(5), money(1)))
    t = tables(spark, sessions + sessions[:50], [], orders + orders[:50])
    found = purchase_likelihood(t, since=LATER).collect()
    assert sorted(r.website_session_id for r in found) == [s[0] for s in sessions if s[1] >= LATER]
    assert {r.website_session_id for r in found if r.ordered} == {o[0] for o in orders if o[1] >= LATER}
    for kind, expected in chance.items():
        own = [r.likelihood for r in found if kinds[r.website_session_id] == kind]
        assert abs(sum(own) / len(own) - expected) < 0.05


def test_without_a_past_or_without_orders(spark):
    sessions = [(i, START + dt.timedelta(days=i), None, None, None, None, None, None, None) for i in range(4)]
    alone = purchase_likelihood(tables(spark, sessions, [], []), since=START).collect()
    assert len(alone) == 4 and {r.likelihood for r in alone} == {None}
    unsold = purchase_likelihood(tables(spark, sessions, [], []), since=START + dt.timedelta(days=2)).collect()
    assert [r.likelihood for r in unsold] == [0.0, 0.0]
    assert purchase_likelihood(tables(spark, [], [], [])).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scores_every_current_session_once(spark, scale):
    found = jobs.purchase_likelihood(spark, data_root(scale)).collect()
    assert len({r.website_session_id for r in found}) == len(found) > 0
    assert all(0 <= r.likelihood <= 1 for r in found)
