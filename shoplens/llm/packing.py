"""Documents packed into training sequences of a fixed length.

Documents longer than a sequence are cut into full sequences and a rest. How
the remaining pieces fill sequences is a small problem of its own, because only
the number of pieces of each length matters:

1. Lengths are rounded up to a multiple of a grain, which gives a histogram of
   bounded size.
2. All combinations of a few lengths that fill a sequence exactly are listed.
   Non-negative least squares finds how often each is used so that together they
   use up the histogram.
3. The numbers are rounded down, and what is left of the histogram is packed
   greedily, largest lengths first.

Spark then deals the pieces out: the pieces of one length are numbered, and each
number has its place in the plan.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.tokens import WordTokenizer
from shoplens.session import ensure_checkpoint_dir

#: A combination of lengths (in grains) with how often each occurs in it, and how many sequences use it.
Use = tuple[dict[int, int], int]

_PIECES = "doc_id {id}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


def combinations(full: int, parts: int = 3) -> list[dict[int, int]]:
    """All ways to write ``full`` as a sum of 2 to ``parts`` positive numbers, as counts of each number."""
    def ways(left: int, most: int, count: int) -> Iterator[tuple[int, ...]]:
        if count == 1:
            if left <= most:
                yield (left,)
            return
        for x in range(min(most, left - count + 1), (left - 1) // count, -1):
            yield from ((x, *rest) for rest in ways(left - x, x, count - 1))

    return [dict(Counter(way)) for count in range(2, parts + 1) for way in ways(full, full - 1, count)]


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 1000) -> np.ndarray:
    """The x >= 0 that brings ``a @ x`` closest to ``b`` (active sets, after Lawson and Hanson)."""
    x = np.zeros(a.shape[1])
    active = np.zeros(a.shape[1], bool)
    for _ in range(rounds):
        gain = a.T @ (b - a @ x)
        gain[active] = 0
        best = int(np.argmax(gain))
        if gain[best] <= 1e-9 * max(1.0, float(np.abs(b).max())):
            break
        active[best] = True
        while True:
            chosen = np.flatnonzero(active)
            target = np.linalg.lstsq(a[:, chosen], b, rcond=None)[0]
            if (target > 0).all():
                x[:] = 0
                x[chosen] = target
                break
            falling = target <= 0
            now = x[chosen]
            step = float(np.min(now[falling] / np.maximum(now[falling] - target[falling], 1e-300)))
            x[chosen] = now + step * (target - now)
            gone = chosen[falling & (x[chosen] <= 1e-9)]
            x[gone], active[gone] = 0, False
    return x


def plan_sequences(histogram: dict[int, int], full: int) -> list[Use]:
    """How to fill sequences of ``full`` grains with the pieces counted in ``histogram``; every piece is used once."""
    left = np.zeros(full + 1, np.int64)
    for length, count in histogram.items():
        left[length] += count
    uses: list[Use] = []

    def use(way: dict[int, int], wanted: int) -> None:
        times = min([wanted, *(int(left[k]) // m for k, m in way.items())])
        if times > 0:
            for k, m in way.items():
                left[k] -= m * times
            uses.append((way, times))

    use({full: 1}, int(left[full]))
    ways = [w for w in combinations(full) if all(left[k] >= m for k, m in w.items())]
    if ways:
        matrix = np.zeros((full, len(ways)))
        for j, way in enumerate(ways):
            for k, m in way.items():
                matrix[k, j] = m
        for j in np.argsort(-(times := non_negative_least_squares(matrix, left[:full].astype(float)))):
            use(ways[j], int(times[j]))
    while left.any():
        way: dict[int, int] = {}
        room, free = full, left.copy()
        while room and len(fits := np.flatnonzero(free[:room + 1])):
            k = int(fits[-1])
            way[k] = min(int(free[k]), room // k)
            room -= k * way[k]
            free[k] = 0  # used up, or too long for what is left
        use(way, int(left.sum()))
    return uses


def _pieces(batches: Iterator[pa.RecordBatch], path: str, length: int, end_id: int) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and cut them into pieces of at most ``length`` ids."""
    tokenizer = WordTokenizer(path)  # of this task alone, so its memory is free again afterwards
    for batch in batches:
        rows, starts, lengths, sums, totals = [], [], [], [], []
        row = 0
        for ids, offsets in tokenizer.encode(batch["text"]):
            for at, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                own = np.append(ids[at:end], np.uint32(end_id)).astype("<u4")
                for start in range(0, len(own), length):
                    piece = own[start:start + length]
                    rows.append(row)
                    starts.append(start)
                    lengths.append(len(piece))
                    sums.append(zlib.crc32(piece))
                    totals.append(len(own))
                row += 1
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(pa.array(rows, pa.int64())), *(pa.array(x, pa.int64()) for x in (
                starts, lengths, sums, totals))], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, grain: int = 8, end_id: int = 1) -> DataFrame:
    """Deal the token ids of all documents out to sequences of at most ``length`` ids.

    ``docs`` has doc_id and text; other columns are not used. ``tokenizer`` is the
    path of a tokenizer file that all executors can read. Every document's ids
    are followed by ``end_id``, so a null or empty text is one piece of one id.

    Returns one row per piece: ``doc_id``, ``start`` (ids of its document before
    it), ``length``, ``ids_crc32`` (of its ids as little-endian unsigned 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` inside the sequence.
    Rows with equal or null ids are documents of their own. An empty table gives
    no rows.
    """
    if length % grain:
        raise ValueError("length must be a multiple of grain")
    spark: SparkSession = docs.sparkSession
    ensure_checkpoint_dir(spark)
    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = docs.select("doc_id", "text").mapInArrow(
        partial(_pieces, path=tokenizer, length=length, end_id=end_id), _PIECES.format(id=kind))
    # Pieces of one length are numbered in groups, so that a frequent length is not sorted by one task.
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = (pieces.withColumn("grains", F.ceil(F.col("length") / grain).cast("int"))
              .withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)).cast("int"))
              .checkpoint())
    counts = pieces.groupBy("grains", "part").count()
    histogram = {r.grains: r.n for r in counts.groupBy("grains").agg(F.sum("count").alias("n")).collect()}

    slots, first = [], 0
    for way, times in plan_sequences(histogram, length // grain):
        for k, each in way.items():
            slots.append((k, each, times, first))
        first += times
    taken: Counter[int] = Counter()
    places = []
    for k, each, times, sequence in slots:
        places.append((k, taken[k], taken[k] + each * times, each, sequence))
        taken[k] += each * times
    plan = spark.createDataFrame(places, "grains int, low bigint, high bigint, each int, first bigint")

    before = Window.partitionBy("grains").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("grains", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    order = Window.partitionBy("grains", "part").orderBy("doc_id", "start", "ids_crc32", "length", "doc_tokens")
    numbered = (pieces.withColumn("at", F.row_number().over(order) - 1).join(starts, ["grains", "part"])
                .withColumn("at", F.col("at") + F.col("before")))
    # The plan holds a few thousand rows at most, whatever the number of documents.
    placed = numbered.join(F.broadcast(plan), "grains").where("at >= low and at < high").withColumn(
        "sequence_id", F.col("first") + F.floor((F.col("at") - F.col("low")) / F.col("each")))
    inside = (Window.partitionBy("sequence_id").orderBy(F.desc("grains"), "at")
              .rowsBetween(Window.unboundedPreceding, -1))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(inside), F.lit(0)).alias("offset"))
