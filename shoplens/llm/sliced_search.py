"""Exact search for the vectors with the largest inner products, over a bit-sliced index.

Rows are indexed in blocks. Every component is reduced to a few bits, and bit i
of one component of all rows of a block is one bitmap, a slice. A query weighs
the components with small whole numbers, so its score of all rows at once is a
sum of slices, made by adders out of AND, OR and XOR. The slices of that sum are
read from the most significant one down to find the sum that the best rows
reach. What reduction may have cost is bounded for the block, so rows below that
sum by more cannot be among the best. The others are resolved by their exact
scores.

Queries are dealt into groups of bounded size and rows into parts. Each group
meets each part in one task, which passes on only its best rows for each query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bits that a component of an indexed row keeps, and the largest weight that a query gives one.
ROW_BITS, MOST_WEIGHT = 6, 15
#: Most queries and most rows that meet in one task.
QUERIES_AT_ONCE, ROWS_AT_ONCE = 16_384, 131_072
#: Words of a bitmap that adders work on at once, and pairs that are scored exactly at once.
WORDS_AT_ONCE, PAIRS_AT_ONCE = 640, 200_000

_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Rows of numbers; shorter ones go on with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.zeros((len(vectors), max(1, int(lengths.max(initial=0)))))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows


def add_slices(one: list[np.ndarray], other: list[np.ndarray]) -> list[np.ndarray]:
    """The sum of two numbers given as slices, lowest bit first; the result has one slice more than the longer one."""
    if len(one) < len(other):
        one, other = other, one
    total, carry = [], None
    for i, a in enumerate(one):
        if i < len(other):
            half, both = a ^ other[i], a & other[i]
        else:
            half, both = a, None
        if carry is None:
            total.append(half)
            carry = both if both is not None else np.zeros_like(a)
        else:
            total.append(half ^ carry)
            carry = half & carry if both is None else both | half & carry
    return [*total, carry]


def highest_sum(slices: list[np.ndarray], rows: np.ndarray, most: int) -> np.ndarray:
    """Per query, the sum that its ``most`` best of ``rows`` reach, read from the highest slice down; 0 if there are fewer."""
    within = np.broadcast_to(rows, slices[0].shape)
    missing, reached = np.full(len(within), most), np.zeros(len(within), np.int64)
    for i in reversed(range(len(slices))):
        high = within & slices[i]
        found = np.bitwise_count(high).sum(1, dtype=np.int64)
        enough = found >= missing
        within = np.where(enough[:, None], high, within & ~slices[i])
        missing = np.where(enough, missing, missing - found)
        reached += enough.astype(np.int64) << i
    return reached


def rows_reaching(slices: list[np.ndarray], rows: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Bitmaps of ``rows`` whose sum is at least ``least``, which each query has its own of."""
    above, level = np.zeros_like(slices[0]), np.broadcast_to(rows, slices[0].shape)
    for i in reversed(range(len(slices))):
        wanted = np.where(least >> i & 1, _ALL, np.uint64(0))[:, None]
        above = above | level & slices[i] & ~wanted
        level = level & ~(slices[i] ^ wanted)
    return above | level


def _inner_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, row by row; beyond bigint, its nearest end."""
    bound = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * queries.shape[1]
    if bound < 2**53:
        return np.einsum("ij,ij->i", queries, rows).astype(np.int64)
    ends = np.iinfo(np.int64)
    return np.array([min(max(sum(int(a) * int(b) for a, b in zip(q, r)), ends.min), ends.max)
                     for q, r in zip(queries, rows)], np.int64)


class _Block:
    """The index of some rows: slices of every multiple of every component that a query can ask for."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        self.low = rows.min()
        self.step = (rows.max() - self.low) / (2**ROW_BITS - 1) or 1.0
        kept = np.rint((rows - self.low) / self.step).astype(np.uint8)
        self.lost = np.linalg.norm(rows - self.low - self.step * kept, axis=1).max()
        self.longest = np.linalg.norm(rows, axis=1).max()
        words = -(-len(rows) // 64)
        self.present = self._packed(np.ones((1, len(rows)), bool), words)[0]
        plain = [self._packed((kept >> i & 1).astype(bool).T, words) for i in range(ROW_BITS)]
        multiples = [*self._multiples([~s for s in plain])[:0:-1], *self._multiples(plain)]
        self.multiples = [np.stack([m[i] for m in multiples]) for i in range(len(multiples[0]))]

    @staticmethod
    def _packed(bits: np.ndarray, words: int) -> np.ndarray:
        padded = np.zeros((len(bits), words * 64), bool)
        padded[:, :bits.shape[1]] = bits
        return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)

    @staticmethod
    def _multiples(once: list[np.ndarray]) -> list[list[np.ndarray]]:
        """0, 1, 2, ... times a number, all with as many slices as the last needs."""
        width = (MOST_WEIGHT * (2**ROW_BITS - 1)).bit_length()
        found = [[np.zeros_like(once[0])] * width]
        for _ in range(MOST_WEIGHT):
            found.append(add_slices(found[-1], once)[:width])
        return found

    def sums(self, weights: np.ndarray) -> list[np.ndarray]:
        """Slices of the weighted sums, per query; a component with a negative weight counts from its other end."""
        across = np.arange(weights.shape[1])
        parts = [s[weights + MOST_WEIGHT, across] for s in self.multiples]
        while parts[0].shape[1] > 1:
            half = parts[0].shape[1] // 2
            odd = [p[:, 2 * half:] for p in parts]
            parts = add_slices([p[:, :half] for p in parts], [p[:, half:2 * half] for p in parts])
            if odd[0].shape[1]:
                odd.append(np.zeros_like(odd[0]))
                parts = [np.concatenate(pair, axis=1) for pair in zip(parts, odd)]
        return [p[:, 0] for p in parts]


class _Queries:
    """A group of queries and the best rows that each has found so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, best: int):
        self.ids, self.vectors, self.best = ids, vectors, best
        self.scores = np.zeros((len(ids), best), np.int64)
        self.found = np.full((len(ids), best), -1, np.int64)
        self.count = np.zeros(len(ids), np.int64)

    def search(self, block: _Block) -> None:
        width = min(self.vectors.shape[1], block.rows.shape[1])  # beyond it one side has only zeros
        if width < block.rows.shape[1]:
            block = _Block(block.ids, block.rows[:, :width])
        at_once = max(1, WORDS_AT_ONCE // len(block.present))
        for first in range(0, len(self.ids), at_once):
            part = slice(first, first + at_once)
            pairs = self._candidates(part, self.vectors[part, :width], block)
            for at in range(0, len(pairs[0]), PAIRS_AT_ONCE):
                self._resolve(first + pairs[0][at:at + PAIRS_AT_ONCE], pairs[1][at:at + PAIRS_AT_ONCE], block, width)

    def _candidates(self, part: slice, vectors: np.ndarray, block: _Block) -> tuple[np.ndarray, np.ndarray]:
        """Queries and rows of which the sums don't show that the row is not among the best."""
        unit = np.abs(vectors).max(1) / MOST_WEIGHT
        unit[unit == 0] = 1.0
        weights = np.rint(vectors / unit[:, None]).astype(np.int64)
        slices = block.sums(weights)
        short = unit[:, None] * weights
        # Score = scale * sum + shift, but for an error of at most ``off`` (a little more, as floats are rounded).
        scale = unit * block.step
        shift = block.low * short.sum(1) + scale * (2**ROW_BITS - 1) * np.minimum(weights, 0).sum(1)
        off = (np.linalg.norm(short, axis=1) * block.lost + np.linalg.norm(vectors - short, axis=1) * block.longest)
        off = off * (1 + 1e-6) + 1e-6 * np.linalg.norm(vectors, axis=1) * block.longest
        # One row more than wanted, as the query's own may be among them.
        least = highest_sum(slices, block.present, self.best + 1) - 2 * off / scale
        full = self.count[part] == self.best
        known = (self.scores[part, -1] - shift - off) / scale
        least = np.where(full, np.maximum(least, known), least)
        top = 2**len(slices) - 1
        reaching = rows_reaching(slices, block.present, np.clip(np.floor(least), 0, top).astype(np.int64))
        query, row = np.nonzero(np.unpackbits(reaching.view(np.uint8), axis=1, bitorder="little"))
        return query, row

    def _resolve(self, query: np.ndarray, row: np.ndarray, block: _Block, width: int) -> None:
        """Put rows among the best of their queries by exact score, then by id."""
        other = self.ids[query] != block.ids[row]
        query, row = query[other], row[other]
        touched = np.unique(query)
        scores = _inner_products(self.vectors[query, :width], block.rows[row])
        had = np.arange(self.best) < self.count[touched, None]
        query = np.concatenate([query, np.repeat(touched, self.count[touched])])
        scores = np.concatenate([scores, self.scores[touched][had]])
        ids = np.concatenate([block.ids[row], self.found[touched][had]])
        order = np.lexsort((ids, ~scores, query))  # ~ turns the order round without overflow
        query, scores, ids = query[order], scores[order], ids[order]
        starts = np.flatnonzero(np.append(True, query[1:] != query[:-1])) if len(query) else np.zeros(0, np.int64)
        place = np.arange(len(query)) - np.repeat(starts, np.diff(np.append(starts, len(query))))
        keep = place < self.best
        self.scores[query[keep], place[keep]] = scores[keep]
        self.found[query[keep], place[keep]] = ids[keep]
        self.count[touched] = np.bincount(query[keep], minlength=len(self.ids))[touched]

    def results(self) -> pa.RecordBatch:
        filled = np.arange(self.best) < self.count[:, None]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(self.ids, self.count)), pa.array(self.found[filled]), pa.array(self.scores[filled])],
            ["query_id", "vec_id", "score"])


def _search(best: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Search the rows of each cell for its queries, which come before them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held, queries = None, [], None
        for batch in batches:
            kinds = batch["cell"].to_numpy() * 2 + batch["is_row"].to_numpy()
            cuts = [0, *(np.flatnonzero(kinds[1:] != kinds[:-1]) + 1).tolist(), len(kinds)]
            for at, end in zip(cuts[:-1], cuts[1:]):
                if at == end:
                    continue
                if kinds[at] // 2 != cell:
                    if queries is not None:
                        yield queries.results()
                    cell, held, queries = kinds[at] // 2, [], None
                piece = batch.slice(at, end - at)
                if kinds[at] % 2 == 0:
                    held.append(piece)
                    continue
                if held:
                    both = pa.Table.from_batches(held).combine_chunks()
                    queries = _Queries(both["vec_id"].to_numpy(), _matrix(both["vector"].combine_chunks()), best)
                    held = []
                if queries is not None:
                    queries.search(_Block(piece["vec_id"].to_numpy(), _matrix(piece["vector"])))
        if queries is not None:
            yield queries.results()

    return run


def best_matches(queries: DataFrame, rows: DataFrame, best: int = 10, scale: int = 1024) -> DataFrame:
    """The ``best`` rows with the largest inner product with each query, as (query_id, rank, vec_id, score).

    Both tables have vec_id and embedding; other columns are not used. Every
    component x counts as the whole number floor(scale * x). Equal scores are
    ranked by vec_id, smallest first. A row is never a match of the query with
    its own id. With fewer rows than ``best``, a query gets all there are.

    Vectors take no part if they or their id are null, or if they hold a null,
    NaN or infinite component. Shorter vectors go on with zeros. Of several
    queries with one id only one counts; rows that repeat an id are rows of
    their own. A score beyond bigint becomes its nearest end. Without queries or
    rows the result is empty.
    """
    def usable(table: DataFrame) -> DataFrame:
        vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return table.where(F.col("vec_id").isNotNull() & finite).select(
            F.col("vec_id").cast("bigint").alias("vec_id"), vector.alias("vector"))

    queries, rows = usable(queries).dropDuplicates(["vec_id"]), usable(rows)
    spread = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = -(-queries.count() // QUERIES_AT_ONCE) or 1
    parts = max(-(-spread // groups), -(-rows.count() // ROWS_AT_ONCE))

    def numbers(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # Cell (group, part) holds the queries of the group, then the rows of the part.
    asked = queries.select(F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("group"), numbers(parts).alias("part"),
                           "vec_id", "vector", F.lit(0).alias("is_row"))
    searched = rows.select(numbers(groups).alias("group"), F.pmod(F.xxhash64("vec_id", "vector"), F.lit(parts)).alias("part"),
                           "vec_id", "vector", F.lit(1).alias("is_row"))
    cells = asked.unionByName(searched).select(
        (F.col("group") * parts + F.col("part")).cast("int").alias("cell"), "is_row", "vec_id", "vector")
    found = (cells.repartitionById(groups * parts, "cell").sortWithinPartitions("cell", "is_row")
             .mapInArrow(_search(best), "query_id bigint, vec_id bigint, score bigint"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= best)
