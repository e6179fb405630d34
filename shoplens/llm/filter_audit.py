"""How document filters interact: what each one removes, in every order in which they can be applied.

A document that fails some of the filters is removed by any set of filters (a
coalition) that holds one of those. So all orders follow from one small table per
part of the corpus: how many documents each coalition removes. The difference
between two coalitions is what one step of an order removes.

A filter's fair share of the removals (its Shapley value) is the solution of a
least squares problem: find one number per filter so that sums over coalitions
come as close as possible to what those remove, weighted by coalition size,
while all numbers add up to the removals of all filters. Its normal equations
are solved in fractions, so the shares are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir

#: The filters by name, in the order of their bits: too short, too repetitive, too many capitals, symbols, repeated text.
FILTERS = "ABCDE"
#: Characters of which one is enough to fail the filter for symbols.
SYMBOLS = b"#$%&*|"

_NAMES = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
          "shapley"]
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))


def failed_filters(text: bytes) -> int:
    """The filters that a UTF-8 text fails by itself, as bits; words end at space and 0x09-0x0D only."""
    words = text.split()
    n_chars = len(text) if text.isascii() else len(text.decode())
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return ((len(words) < 200) | (100 * len(set(words)) < 50 * len(words)) << 1 | (100 * capitals > 3 * n_chars) << 2
            | (len(text.translate(None, SYMBOLS)) < len(text)) << 3)


def _check_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        failed, prints = [], []
        for text in batch["text"]:
            text = text.as_buffer().to_pybytes() if text.is_valid else b""
            failed.append(failed_filters(text))
            prints.append(hashlib.blake2b(text, digest_size=16).digest())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["part"], pa.array(failed, pa.int32()), pa.array(prints, pa.binary())],
            ["doc_id", "part", "failed", "print"])


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by what they fail, as (part, failed, n, good, toxic); ``failed`` has a bit for each filter.

    ``docs`` has doc_id, text and part; ``labels`` has doc_id, quality and toxic,
    of which 1 counts. The last filter is failed by every text that a document
    with a smaller doc_id has as well. A text's first document is found by one
    aggregation, and the others are what is left of all documents, so many
    copies of one text never meet in one task.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    labels = labels.where("doc_id is not null").groupBy("doc_id").agg(
        *[F.coalesce(F.max((F.col(c) == 1).cast("bigint")), F.lit(0)).alias(k)
          for c, k in (("quality", "good"), ("toxic", "toxic"))])
    kind = docs.schema["doc_id"].dataType.simpleString()
    checked = docs.select("doc_id", "text", F.coalesce("part", F.lit("")).alias("part")).mapInArrow(
        _check_texts, f"doc_id {kind}, part string, failed int, print binary")
    counts = [F.sum(c).cast("bigint").alias(c) for c in ("n", "good", "toxic")]
    marked = checked.join(labels, "doc_id", "left").withColumn("n", F.lit(1)).fillna(0, ["good", "toxic"])
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "part", "good", "toxic")  # documents without an id come last
    groups = marked.groupBy("print", "failed", "part").agg(
        *counts, F.min(place).alias("place")).checkpoint()
    first = groups.groupBy("print", "failed").agg(F.min("place").alias("first")).select(
        "failed", "first.part", F.lit(1).alias("n"), "first.good", "first.toxic")
    repeated = 1 << len(FILTERS) - 1
    minus = [(-F.col(c)).alias(c) for c in ("n", "good", "toxic")]
    copies = groups.select("part", "failed", "n", "good", "toxic").unionByName(
        first.select("part", "failed", *minus)).withColumn("failed", F.col("failed").bitwiseOR(F.lit(repeated)))
    return first.unionByName(copies).groupBy("part", "failed").agg(*counts)


def solve(rows: list[list[Fraction]]) -> list[Fraction]:
    """Solve linear equations, each given as its coefficients and the right side, by elimination in fractions."""
    rows = [list(r) for r in rows]
    for i in range(len(rows)):
        pivot = next(k for k in range(i, len(rows)) if rows[k][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for k in range(len(rows)):
            if k != i and rows[k][i]:
                rows[k] = [x - rows[k][i] * y for x, y in zip(rows[k], rows[i])]
    return [r[-1] for r in rows]


def fair_shares(removed: list[int], players: int) -> list[Fraction]:
    """The share of each player in ``removed[all players]``; ``removed`` has a number for every coalition, as bits."""
    everyone = len(removed) - 1
    normal = [[Fraction(0)] * (players + 2) for _ in range(players + 1)]
    for coalition in range(1, everyone):
        size = coalition.bit_count()
        weight = Fraction(players - 1, comb(players, size) * size * (players - size))
        within = [i for i in range(players) if coalition >> i & 1]
        for i in within:
            for k in within:
                normal[i][k] += weight
            normal[i][-1] += weight * removed[coalition]
    for i in range(players):  # the condition that shares add up, and its multiplier
        normal[i][players] = normal[players][i] = Fraction(1)
    normal[players][-1] = Fraction(removed[everyone])
    return solve(normal)[:players]


def audit_part(counts: dict[int, tuple[int, int, int]]) -> Iterator[tuple]:
    """Rows (order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley) of one part.

    ``counts`` has documents, good ones and toxic ones for each set of failed filters.
    """
    players = len(FILTERS)
    coalitions = range(1 << players)
    removed, good, toxic = ([sum(c[i] for failed, c in counts.items() if failed & own) for own in coalitions]
                            for i in range(3))
    everyone = coalitions[-1]
    total = sum(c[0] for c in counts.values())
    orders = factorial(players)
    shares = [int(share * orders) for share in fair_shares(removed, players)]
    for order in permutations(range(players)):
        before = 0
        for step, i in enumerate(order):
            after = before | 1 << i
            here = removed[after] - removed[before]
            yield ("".join(FILTERS[k] for k in order), step + 1, total - removed[after], here, removed[1 << i] - here,
                   removed[everyone] - removed[everyone ^ 1 << i], good[after] - good[before],
                   toxic[after] - toxic[before], shares[i])
            before = after


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist()):
            rows = audit_part({c["failed"]: (c["n"], c["good"], c["toxic"]) for c in counts})
            columns = [pa.array(c) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(columns[0])), columns[0], columns[1].cast(pa.int32()), *columns[2:]], _NAMES)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter does at every step of every order, per part of the corpus.

    ``docs`` has doc_id, text and part, ``labels`` doc_id, quality and toxic;
    other columns are not used. The filters are: A, fewer than 200 words; B, fewer
    than half of the words are distinct; C, over 3 % capitals A-Z; D, a character
    of ``#$%&*|``; E, a document with a smaller doc_id has the same text, removed
    or not. Null texts count as empty, a null part as the empty string.

    Returns one row per part, order of the filters and step (the first is 1), with
    the documents that are ``kept`` after the step and ``removed`` by it,
    ``redundant`` (fail its filter but were removed before), ``unique_fails`` (fail
    no other filter), ``good_lost`` and ``toxic_lost`` (removed here, labelled as
    such), and ``shapley``, what the step's filter removes in all orders together.
    Rows that repeat a doc_id are documents of their own, and all but one of them
    repeat its text; documents without an id count as last. An empty table gives
    no rows.
    """
    kinds = "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in _NAMES[3:])
    per_part = count_failures(docs, labels).groupBy("part").agg(
        F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("counts"))  # one for each set of filters at most
    return per_part.mapInArrow(_audit, kinds)
