"""Spelling variants: against comparing every word with every other one."""

import random
from collections import Counter

import pytest

from shoplens.llm.spelling_variants import count_words, group_variants


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts, ratio=5):
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        forms[word] = best if best is not None and counts[best] >= ratio * counts[word] else None

    def root(word):
        return word if forms[word] is None else root(forms[word])

    return {(w, forms[w], root(w), n, len(near[w]), counts.get(forms[w])) for w, n in counts.items()}


def test_equals_comparing_all_words(spark):
    pick = random.Random(6)
    counts = {"".join(pick.choice("aabé") for _ in range(pick.randrange(6, 9))): pick.choice([5, 6, 30, 150, 800, 5000])
              for _ in range(700)}
    counts |= {"aaaaaa": 5, "aaaaaaa": 40, "aaaaaaaa": 250, "\U0001f600" * 6: 9, "\U0001f600" * 5 + "a": 90}
    rows = [(w, n, "x", None) for w, n in counts.items()] + [("kurz", 900, "", ""), ("seltenes", 4, "", "")]
    found = group_variants(spark.createDataFrame(rows, "word string, n bigint, prefix string, form string")).collect()
    assert {tuple(r) for r in found} == brute_force(counts)
    assert len(found) == len(counts)


def test_odd_rows(spark):
    rows = [(None, 50), ("nobody", None), ("parcel", 3), ("parcel", 4), ("parcels", 70)]
    found = group_variants(spark.createDataFrame(rows, "word string, n bigint")).collect()
    assert {tuple(r) for r in found} == {("parcel", "parcels", "parcels", 7, 1, 70), ("parcels", None, "parcels", 70, 1, None)}
    assert group_variants(spark.createDataFrame([], "word string, n bigint")).collect() == []
    with pytest.raises(ValueError):
        group_variants(spark.createDataFrame(rows, "word string, n bigint"), ratio=1)


def test_words_of_texts(spark):
    texts = ["Parcel PARCEL, École école don't x1y Āb", None, "", " 12 ", "parcel " * 40_000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    assert {r.word: r.n for r in count_words(docs).collect()} == Counter(
        {"parcel": 40_002, "École": 1, "école": 1, "don": 1, "t": 1, "x": 1, "y": 1, "b": 1})
    assert count_words(docs.limit(0)).collect() == []
