"""Filter audit: against applying the filters one after the other in every order."""

import random
import re
from fractions import Fraction
from itertools import permutations

from shoplens.llm.filter_audit import audit_filters, fair_shares

LABELS = "doc_id bigint, quality int, toxic int, n int"


def fails(docs):
    """Per row its part and the filters that it fails, by the plain rules."""
    found = []
    for doc_id, text, part, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier = any((other or "") == text and i < doc_id for i, other, *_ in docs)
        own = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
               "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": earlier}
        found.append((doc_id, part or "", {k for k, failed in own.items() if failed}))
    return found


def brute_force(docs, labels):
    good, toxic = ({i for i, *marks in labels if marks[k] == 1} for k in (0, 1))
    rows, found = fails(docs), set()
    for part in {p for _, p, _ in rows}:
        own = [(i, failed) for i, p, failed in rows if p == part]
        steps, share = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order):
                gone = [i for i, failed in left if name in failed]
                left = [(i, failed) for i, failed in left if name not in failed]
                share[name] += len(gone)
                steps.append((part, "".join(order), step + 1, len(left), len(gone),
                              sum(name in failed for _, failed in own) - len(gone), sum(failed == {name} for _, failed in own),
                              len(good.intersection(gone)), len(toxic.intersection(gone))))
        found |= {(*s, share[s[1][s[2] - 1]]) for s in steps}
    return found


def test_equals_applying_every_order(spark):
    pick = random.Random(8)
    texts = [None, "", "ok", "é" * 34 + "A", "a" * 34 + "A"]
    for _ in range(60):
        words = [pick.choice(["ALSO", "a#b", "x"]) if pick.random() < 0.02 else f"w{pick.randrange(pick.choice([60, 900]))}"
                 for _ in range(pick.choice([150, 199, 200, 260]))]
        texts.append(pick.choice([" ", "\n", "\xa0 "]).join(words))
    docs = [(i, pick.choice(texts), pick.choice(["en", "fr", "", None]), "x") for i in pick.sample(range(900), 300)]
    labels = [(i, pick.choice([0, 1, None]), pick.choice([0, 1]), 5) for i in range(0, 900, 2)]
    found = audit_filters(spark.createDataFrame(docs, "doc_id bigint, text string, part string, n string"),
                          spark.createDataFrame(labels, LABELS)).collect()
    assert {tuple(r) for r in found} == brute_force(docs, labels)
    assert len(found) == 3 * 120 * 5


def test_odd_rows(spark):
    docs = [(1, "one", None), (1, "one", None), (None, "one", None), (None, "two", None)]
    labels = [(1, 1, 0, 0), (1, 0, 1, 0), (None, 1, 1, 0)]
    docs = spark.createDataFrame(docs, "doc_id bigint, text string, part string")
    first = audit_filters(docs, spark.createDataFrame(labels, LABELS)).where("step = 1 and filter_order like 'E%'").first()
    assert (first.part, first.kept, first.removed, first.good_lost, first.toxic_lost) == ("", 2, 2, 1, 1)
    assert audit_filters(docs.limit(0), spark.createDataFrame([], LABELS)).collect() == []


def test_shares_are_exact():
    # Two players who always remove the same rows share them; the third removes its own.
    removed = [0, 7, 7, 7, 2, 9, 9, 9]
    assert fair_shares(removed, 3) == [Fraction(7, 2), Fraction(7, 2), 2]
