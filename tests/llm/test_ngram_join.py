"""The shingle join against a brute-force comparison of all pairs."""

import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from shoplens.llm import ngram_join
from shoplens.llm.components import connected_components
from shoplens.llm.ngram_join import link_documents


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [shingles(text) for _, text in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    where, links = {}, [0] * len(rows)
    for i, s in enumerate(sets):
        for x in s:
            where.setdefault(x, []).append(i)
    for i, s in enumerate(sets):
        for j in {j for x in s for j in where[x] if j < i}:
            shared = len(s & sets[j])
            if 100 * shared >= 75 * (len(s) + len(sets[j]) - shared):
                parent[root(i)] = root(j)
                links[i] += 1
                links[j] += 1
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        ids = [x for x in (smallest.get(root(i)), doc_id) if x is not None]
        smallest[root(i)] = min(ids, default=None)
    return [(doc_id, len(sets[i]), smallest[root(i)], links[i]) for i, (doc_id, _) in enumerate(rows)]


def order(rows):
    return sorted(rows, key=lambda r: tuple((x is None, x or 0) for x in r))


def joined(spark, rows):
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id bigint, text string, node int")
    return order(map(tuple, link_documents(docs).collect()))


def test_edited_copies_and_odd_rows(spark):
    pick = random.Random(3)
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "One two"), (5, "one  TWO"), (6, "one"), (7, "É two three"),
            (8, "é two three"), (None, "one two"), (9, "same id"), (9, "other words here")]
    for base in range(12):  # copies with more and more words changed, around the threshold
        words = [f"w{pick.randrange(3000)}" for _ in range(pick.choice([8, 40, 150, 400]))]
        for copy in range(12):
            edited = list(words)
            for _ in range(pick.randrange(1 + len(words) // 16)):
                edited[pick.randrange(len(edited))] = f"e{pick.randrange(3000)}"
            rows.append((1000 - 20 * base - copy, " ".join(edited)))
    rows += [(2000 + i, "a passage that every one of these holds and more " + " ".join(
        f"u{pick.randrange(9999)}" for _ in range(30))) for i in range(70)]
    assert joined(spark, rows) == order(brute_force(rows))


def test_one_text_repeated_over_and_over(spark):
    rows = [(5, "x " * 3000), (4, "x " * 2000), (3, "y z " * 900)]
    assert joined(spark, rows) == [(3, 2, 3, 0), (4, 1, 4, 1), (5, 1, 4, 1)]


def test_all_links_of_a_large_group_are_counted(spark):
    pick = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(600):  # near copies, more than are compared at once; some link and some do not
        edited = list(words)
        edited[pick.randrange(60)] = f"e{pick.randrange(200)}"
        rows.append((i, " ".join(edited)))
    found = joined(spark, rows)
    assert found == order(brute_force(rows)) and sum(r[3] for r in found) > 100 * len(rows)
    docs = spark.createDataFrame(rows[:3], "doc_id bigint, text string")
    assert link_documents(docs, count=False).columns == ["doc_id", "n_shingles", "component_id"]


def test_memory_of_a_full_tile():
    """2,048 sets that the bitmaps all let pass, each in a component of its own."""
    pick = np.random.default_rng(5)
    common = pick.integers(0, 2**63, 400).astype(np.uint64)
    sets = [np.unique(np.append(common, pick.integers(0, 2**63, 60).astype(np.uint64))) for _ in range(2048)]
    nodes = np.arange(len(sets))
    tile = pa.RecordBatch.from_pydict({
        "tile": np.zeros(len(sets), np.int64), "node": nodes, "n": [len(s) for s in sets], "label": nodes,
        "bits": [ngram_join._bitmap(s) for s in sets]})
    tracemalloc.start()
    joining = pa.Table.from_batches(ngram_join._join_tiles(75)(iter([tile])))
    apart = pa.Table.from_batches(ngram_join._still_apart(75)(iter([tile])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200e6
    assert joining.num_rows == len(sets) and apart.num_rows == len(sets)


def test_empty_table(spark):
    assert joined(spark, []) == []


def test_documents_of_the_smallest_tables(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert order(map(tuple, link_documents(docs).collect())) == order(brute_force(rows))


@pytest.mark.parametrize("length", [2, 9, 40])
def test_components_of_a_chain(spark, length):
    nodes = list(range(length))
    random.Random(length).shuffle(nodes)
    links = spark.createDataFrame([*zip(nodes, nodes[1:]), (100, 101), (7, 7)], "a bigint, b bigint")
    expected = [(i, 0) for i in range(1, length)] + [(101, 100)]
    assert sorted(map(tuple, connected_components(links).collect())) == expected
