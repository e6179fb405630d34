"""Exact search: against all inner products computed one by one, and the slice arithmetic alone."""

import math

import numpy as np
import pytest

from shoplens.llm import sliced_search
from shoplens.llm.sliced_search import add_slices, best_matches, highest_sum, rows_reaching

SCHEMA = "vec_id bigint, embedding array<float>, score string, cell string"


def brute_force(queries, rows, best=10):
    def usable(table):
        for vec_id, vector, *_ in table:
            if vec_id is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
                yield vec_id, [math.floor(1024 * float(np.float32(x))) for x in vector]

    rows = list(usable(rows))
    found = set()
    for query_id, query in dict(usable(queries)).items():
        scored = sorted((-sum(a * b for a, b in zip(query, vector)), vec_id) for vec_id, vector in rows if vec_id != query_id)
        found |= {(query_id, rank + 1, vec_id, -minus) for rank, (minus, vec_id) in enumerate(scored[:best])}
    return found


def search(spark, queries, rows, best=10):
    found = best_matches(spark.createDataFrame(queries, SCHEMA), spark.createDataFrame(rows, SCHEMA), best)
    return {tuple(r) for r in found.collect()}


def random_rows(n, dims=24, seed=3):
    pick = np.random.default_rng(seed)
    centres = pick.normal(size=(5, dims))
    vectors = centres[pick.integers(0, 5, n)] + pick.normal(size=(n, dims))
    return [(i, [float(x) for x in v], "", "") for i, v in enumerate(vectors / np.linalg.norm(vectors, axis=1)[:, None])]


@pytest.mark.parametrize("groups", [16_384, 7])
def test_equals_brute_force(spark, monkeypatch, groups):
    monkeypatch.setattr(sliced_search, "QUERIES_AT_ONCE", groups)
    rows = random_rows(1500)
    copies = [(5000 + i, rows[0][1], "", "") for i in range(300)]  # all score alike, also among the best
    queries = rows[::50]
    assert search(spark, queries, rows + copies) == brute_force(queries, rows + copies)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = random_rows(60, dims=3) + [
        (100, None, "", ""), (None, [1.0, 1.0, 1.0], "", ""), (101, [1.0, None, 1.0], "", ""), (102, [nan, 0.0, 0.0], "", ""),
        (103, [inf, 0.0, 0.0], "", ""), (104, [], None, None), (105, [0.0, 0.0, 0.0], "", ""), (106, [-3.0], "", ""),
        (107, [0.5, 0.5, 0.5, 0.5, 9.0], "", ""), (108, [1e9, -1e9, 3.0], "", ""), (7, [0.1, 0.2, 0.3], "", "")]
    queries = rows[:3] + rows[60:]
    assert search(spark, queries, rows) == brute_force(queries, rows)
    assert search(spark, queries, rows[:4]) == brute_force(queries, rows[:4])
    assert search(spark, queries, []) == search(spark, [], rows) == set()


def test_slices_add_and_select_like_numbers():
    pick = np.random.default_rng(9)
    one, other = pick.integers(0, 64, (2, 3, 128))

    def slices(numbers, bits):
        return [np.packbits((numbers >> i & 1).astype(np.uint8), axis=1, bitorder="little").view(np.uint64) for i in range(bits)]

    total = add_slices(slices(one, 6), slices(other, 6))
    assert all((a == b).all() for a, b in zip(total, slices(one + other, 7), strict=True))
    everyone = np.full(2, 2**64 - 1, np.uint64)
    tenth = np.sort(one + other, axis=1)[:, -10]
    assert (highest_sum(total, everyone, 10) == tenth).all()
    assert (highest_sum(total, everyone, 200) == 0).all()
    reaching = np.unpackbits(rows_reaching(total, everyone, tenth).view(np.uint8), axis=1, bitorder="little")
    assert (reaching.astype(bool) == (one + other >= tenth[:, None])).all()
