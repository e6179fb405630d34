"""Exact similarity join of documents on their word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. The join finds them without comparing all pairs:

1. Documents with the same set become one node; everything below is per node.
2. Every node lists the quarter of its shingles that comes first in a fixed
   order, frequent ones last. Nodes that link must share one of these.
3. Nodes that share a listed shingle form a tile. Tiles are cut by set size:
   sets of too different sizes never link.
4. Inside a tile, hashed bitmaps of the sets are compared. The number of
   differing bits bounds the overlap from above, which rules most pairs out.
5. The rest is decided by intersecting the sorted sets.

Links only have to connect what belongs together, so a tile first passes on the
most similar pairs that join its nodes (one pair fewer than nodes). A second
round takes the tiles of which pairs were held back. Nodes that may still link
with a node of another component are brought together with their sets, and all
their pairs are decided by exact overlap. Only links that join components leave
that place, again fewer than there are nodes. So no link between components is
lost, and a group of thousands of near copies never turns into all its pairs.

Every link lies inside a component. To count them, the sets of a component are
brought together in the same way, each pair in one place. Only a number for each
node leaves it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.components import connected_components
from shoplens.llm.text_arrays import mix, shingle_sets, text_slices
from shoplens.session import ensure_checkpoint_dir

#: Shingles are counted in blocks of about this many to find frequent ones.
COUNTED_AT_ONCE = 4_000_000
#: Shingles that blocks find repeated so many times in all are listed last. Which ones are found only affects speed.
FREQUENT, MOST_FREQUENT = 20, 200_000
#: Larger groups of nodes are compared block by block.
BLOCK = 1024
#: Links of larger components are counted block by block.
COUNTED_BLOCK = 256
#: Size of the bit filter that spares most sets that no pair needs from being shuffled.
FILTER_BITS = 2**24

_NODES = "doc_id {id}, node bigint, n bigint, bits binary, shingle bigint, times bigint"


def _node(shingles: np.ndarray) -> int:
    """One number for a set of shingles."""
    return int(np.add.reduce(mix(shingles ^ np.uint64(0x5BF03635))).view(np.int64))


def _bitmap(shingles: np.ndarray) -> bytes:
    """Parity of the number of shingles that hash to each bit; 2 to 4 bits per shingle."""
    width = max(64, 1 << int(2 * len(shingles) - 1).bit_length())
    counts = np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def _new_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[list[tuple[int, np.ndarray]]]:
    """The distinct non-empty sets of a task's texts, as lists of (node, shingles)."""
    seen: set[int] = set()
    for batch in batches:
        for _, data, offsets in text_slices(batch["text"]):
            found = []
            for shingles in shingle_sets(data, offsets, words):
                if len(shingles) and (node := _node(shingles)) not in seen:
                    seen.add(node)
                    found.append((node, shingles))
            if found:
                yield found


def _describe(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document its node, set size and, once a task, bitmap; and the frequent shingles of the task."""
    def frequent(blocks: list[np.ndarray], like: pa.RecordBatch) -> pa.RecordBatch:
        values, times = np.unique(np.concatenate(blocks), return_counts=True)
        top = np.argsort(-times, kind="stable")[:MOST_FREQUENT]
        top = top[times[top] > 1]
        none = pa.nulls(len(top))
        return _batch(none.cast(like["doc_id"].type), none, none, none, values[top].view(np.int64), times[top])

    def _batch(ids, nodes, sizes, bits, shingles, times) -> pa.RecordBatch:
        kinds = (None, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
        columns = [c if kind is None else c.cast(kind) if isinstance(c, pa.Array) else pa.array(c, kind)
                   for c, kind in zip((ids, nodes, sizes, bits, shingles, times), kinds)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "node", "n", "bits", "shingle", "times"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        blocks: list[np.ndarray] = []
        held = 0
        for batch in batches:
            nodes, sizes, bits = [], [], []
            for _, data, offsets in text_slices(batch["text"]):
                for shingles in shingle_sets(data, offsets, words):
                    node = _node(shingles) if len(shingles) else None
                    nodes.append(node)
                    sizes.append(len(shingles))
                    if node is None or node in seen:
                        bits.append(None)
                        continue
                    seen.add(node)
                    bits.append(_bitmap(shingles))
                    blocks.append(shingles)
                    held += len(shingles)
                    if held >= COUNTED_AT_ONCE:
                        yield frequent(blocks, batch)
                        blocks, held = [], 0
            none = pa.nulls(len(nodes))
            yield _batch(batch["doc_id"], nodes, sizes, bits, none, none)
        if blocks:
            yield frequent(blocks, batch)

    return run


def _listed(hot: np.ndarray, times: np.ndarray, words: int, percent: int) -> Callable:
    """The shingles under which each node is listed: frequent ones last, then by hash."""
    def first(shingles: np.ndarray) -> np.ndarray:
        n = len(shingles)
        count = n + (-percent * n) // 100 + 1
        if len(hot):
            at = np.minimum(np.searchsorted(hot, shingles), len(hot) - 1)
            known = hot[at] == shingles
            if known.any():
                late = np.flatnonzero(known)
                late = late[np.argsort(times[at[late]], kind="stable")]
                return shingles[np.concatenate([np.flatnonzero(~known), late])[:count]]
        return shingles[:count]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _new_sets(batches, words):
            lists = [first(s) for _, s in found]
            each = [len(x) for x in lists]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(lists).view(np.int64)),
                 pa.array(np.repeat([len(s) for _, s in found], each).astype(np.int64)),
                 pa.array(np.repeat(np.array([node for node, _ in found], np.int64), each))], ["shingle", "n", "node"])

    return run


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no group of equal keys is cut."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = batch[key].to_numpy()
        start = int(np.searchsorted(keys, keys[-1]))
        if start or held and held[-1][key][-1].as_py() != keys[0]:
            yield pa.concat_tables([*held, table.slice(0, start)]).combine_chunks()
            held = []
        held.append(table.slice(start))
    if held:
        yield pa.concat_tables(held).combine_chunks()


def _tiles(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Groups of nodes that share a listed shingle and have similar set sizes, as rows (tile, node)."""
    def cut(nodes: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
        blocks = [slice(i, i + BLOCK) for i in range(0, len(nodes), BLOCK)]
        for i, one in enumerate(blocks):
            for other in blocks[i + 1:]:
                if 100 * sizes[one][-1] >= percent * sizes[other][0]:
                    yield np.concatenate([nodes[one], nodes[other]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for table in _whole_groups(batches, "shingle"):
            keys, sizes, nodes = (table[c].to_numpy() for c in ("shingle", "n", "node"))
            fresh = np.ones(len(keys), bool)  # the same text may have been read by several tasks
            fresh[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
            keys, sizes, nodes = keys[fresh], sizes[fresh], nodes[fresh]
            begins = np.ones(len(keys), bool)
            begins[1:] = (keys[1:] != keys[:-1]) | (100 * sizes[:-1] < percent * sizes[1:])
            starts = np.flatnonzero(begins)
            lengths = np.diff(np.append(starts, len(keys)))
            names = np.add.reduceat(mix(nodes.view(np.uint64)), starts).view(np.int64)
            tiles, members = [], []
            for k in np.flatnonzero(lengths > 1).tolist():
                name, at, length = int(names[k]), int(starts[k]), int(lengths[k])
                if name in seen:
                    continue
                seen.add(name)
                group = nodes[at:at + length]
                if length <= 2 * BLOCK:
                    tiles.append(name)
                    members.append(group)
                    continue
                for part in cut(group, sizes[at:at + length]):
                    tiles.append(int(np.add.reduce(mix(part.view(np.uint64))).view(np.int64)))
                    members.append(part)
            if tiles:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(np.array(tiles, np.int64), [len(m) for m in members])),
                     pa.array(np.concatenate(members))], ["tile", "node"])

    return run


def _differing_bits(bitmaps: list[bytes]) -> np.ndarray:
    """Matrix of differing bits between bitmaps; a wider one is folded to the width of the other."""
    widths = np.array([len(b) for b in bitmaps])
    result = np.zeros((len(bitmaps), len(bitmaps)), np.int32)
    kinds = {w: np.flatnonzero(widths == w) for w in np.unique(widths).tolist()}
    stacks = {w: np.frombuffer(b"".join(bitmaps[i] for i in rows), np.uint64).reshape(len(rows), -1)
              for w, rows in kinds.items()}
    for width, rows in kinds.items():
        for other, columns in kinds.items():
            if other < width:
                continue
            folded = stacks[other]
            while folded.shape[1] > stacks[width].shape[1]:
                half = folded.shape[1] // 2
                folded = folded[:, :half] ^ folded[:, half:]
            step = max(1, 4_000_000 // folded.size)
            for i in range(0, len(rows), step):
                differing = np.bitwise_count(stacks[width][i:i + step, None] ^ folded[None]).sum(-1, dtype=np.int32)
                result[np.ix_(rows[i:i + step], columns)] = differing
                result[np.ix_(columns, rows[i:i + step])] = differing.T
    return result


def _joining_pairs(cost: np.ndarray, most: int) -> list[tuple[int, int]]:
    """The cheapest pairs that join all that pairs of at most ``most`` can join (Prim's algorithm)."""
    pairs = []
    left = np.ones(len(cost), bool)
    while left.any():
        start = int(np.argmax(left))
        left[start] = False
        near, best = np.full(len(cost), start), cost[start].copy()
        while True:
            best[~left] = most + 1
            to = int(np.argmin(best))
            if best[to] > most:
                break
            pairs.append((int(near[to]), to))
            left[to] = False
            closer = cost[to] < best
            near[closer], best = to, np.minimum(best, cost[to])
    return pairs


def _possible(sizes: np.ndarray, labels: np.ndarray, differing: np.ndarray, percent: int) -> np.ndarray:
    """Matrix of the pairs with different labels that the bitmaps do not rule out, made in strips to save memory."""
    possible = labels[:, None] != labels[None]
    for i in range(0, len(sizes), 128):
        strip = slice(i, i + 128)
        possible[strip] &= ((100 + percent) * differing[strip].astype(np.int64)
                            <= (100 - percent) * (sizes[strip, None] + sizes[None]))
    return possible


def _each_tile(table: pa.Table) -> Iterator[slice]:
    """The rows of each tile of a table sorted by tile."""
    tiles = table["tile"].to_numpy()
    starts = np.flatnonzero(np.append(True, tiles[1:] != tiles[:-1])).tolist()
    yield from map(slice, starts, [*starts[1:], len(tiles)])


def _join_tiles(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of a tile that the bitmaps do not rule out, just enough to join its nodes.

    Tiles of which pairs were held back are named in rows of their own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "tile"):
            nodes, sizes = table["node"].to_numpy(), table["n"].to_numpy()
            found, unfinished = [], []
            for rows in _each_tile(table):
                own = nodes[rows]
                if len(own) < 2:
                    continue
                differing = _differing_bits(table["bits"][rows].to_pylist())
                possible = _possible(sizes[rows], own, differing, percent)
                if np.count_nonzero(possible) <= 2:  # no pair or one, as in most tiles
                    found += [sorted((int(own[i]), int(own[j]))) for i, j in np.argwhere(possible)[:1].tolist()]
                    continue
                differing[~possible] = np.iinfo(np.int32).max
                joining = _joining_pairs(differing, np.iinfo(np.int32).max - 1)
                found += [sorted((int(own[i]), int(own[j]))) for i, j in joining]
                if 2 * len(joining) < np.count_nonzero(possible):
                    unfinished.append(table["tile"][rows.start].as_py())
            blank = [None] * len(unfinished)
            yield pa.RecordBatch.from_arrays(
                [pa.array([*(a for a, _ in found), *blank], pa.int64()),
                 pa.array([*(b for _, b in found), *blank], pa.int64()),
                 pa.array([*[None] * len(found), *unfinished], pa.int64())], ["a", "b", "tile"])

    return run


def _still_apart(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Nodes of a tile that may link with a node of another component there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "tile"):
            sizes, labels = table["n"].to_numpy(), table["label"].to_numpy()
            keep = np.zeros(len(sizes), bool)
            for rows in _each_tile(table):
                if (labels[rows] != labels[rows.start]).any():
                    differing = _differing_bits(table["bits"][rows].to_pylist())
                    keep[rows] = _possible(sizes[rows], labels[rows], differing, percent).any(1)
            yield from table.filter(pa.array(keep)).select(["tile", "node", "label"]).to_batches()

    return run


def _needed_sets(wanted: np.ndarray, words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The sets of nodes whose bit is set in ``wanted``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _new_sets(batches, words):
            nodes = np.array([node for node, _ in found], np.int64)
            bits = (nodes & (FILTER_BITS - 1)).astype(np.int64)
            keep = np.flatnonzero(wanted[bits >> 3] >> (bits & 7).astype(np.uint8) & 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[keep]), pa.array([found[i][1].tobytes() for i in keep], pa.binary())],
                ["node", "shingles"])

    return run


def _similar(percent: int) -> Callable:
    @F.pandas_udf(T.BooleanType())
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        def test(a: bytes, b: bytes) -> bool:
            one, other = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            shared = len(np.intersect1d(one, other, assume_unique=True))
            return 100 * shared >= percent * (len(one) + len(other) - shared)

        return pd.Series([test(a, b) for a, b in zip(left, right)], dtype=bool)

    return similar


def _sets_of(texts: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """The sets of ``nodes``, as rows (node, shingles); a few other nodes may be among them."""
    bit = F.col("node").bitwiseAND(F.lit(FILTER_BITS - 1))
    marks = (nodes.groupBy(F.shiftright(bit, 5).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(node & 31 as int))")).alias("mark")).toArrow())
    wanted = np.zeros(FILTER_BITS // 32, "<u4")  # its size does not depend on the data
    wanted[marks["word"].to_numpy()] = marks["mark"].to_numpy().astype(np.uint32)
    return (texts.select("text").mapInArrow(_needed_sets(wanted.view(np.uint8), words), "node bigint, shingles binary")
            .groupBy("node").agg(F.first("shingles").alias("shingles")))


def _true_links(texts: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those pairs of nodes whose sets are similar enough, by exact intersection."""
    sets = _sets_of(texts, pairs.select(F.explode(F.array("a", "b")).alias("node")), words)
    with_left = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
    with_both = with_left.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
    return with_both.where(_similar(percent)("left", "right")).select("a", "b").checkpoint()


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of the number of shingles that each two sets share."""
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    several = times[column] > 1
    row, column = row[several], (np.cumsum(times > 1) - 1)[column[several]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    result = np.zeros((len(sets), len(sets)))
    width = 4_000_000 // len(sets)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        at, end = np.searchsorted(column, [first, first + width])
        held = np.zeros((len(sets), min(width, int(column[-1]) + 1 - first)), np.float32)
        held[row[at:end], column[at:end] - first] = 1
        result += held @ held.T
    return result


def _met(table: pa.Table, percent: int) -> Iterator[tuple[slice, np.ndarray]]:
    """For each meeting of a table, its rows and the matrix of links; nodes of one ``side`` meet elsewhere."""
    sides = table["side"].to_numpy()
    for rows in _each_tile(table):
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"][rows].to_pylist()]
        sizes, side = np.array([len(s) for s in sets]), sides[rows]
        shared = _overlaps(sets)
        linked = 100 * shared >= percent * (sizes[:, None] + sizes[None] - shared)
        linked &= (side[:, None] != side[None]) | (side == -1)
        np.fill_diagonal(linked, False)
        yield rows, linked


def _count_links(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per node of a meeting, the documents that it links with there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "tile"):
            copies, links = table["copies"].to_numpy(), np.zeros(table.num_rows, np.int64)
            for rows, linked in _met(table, percent):
                links[rows] = linked @ copies[rows]
            yield pa.RecordBatch.from_arrays([table["node"].combine_chunks(), pa.array(links)], ["node", "links"])

    return run


def _join_components(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links of a meeting that join components, one fewer than those that they make one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "tile"):
            nodes, labels, found = table["node"].to_numpy(), table["label"].to_numpy(), []
            for rows, linked in _met(table, percent):
                own, component = nodes[rows], labels[rows].copy()
                for i in np.flatnonzero((linked & (component[:, None] != component[None])).any(1)).tolist():
                    for other in np.unique(component[linked[i]]).tolist():
                        if other != component[i]:
                            j = int(np.flatnonzero(linked[i] & (component == other))[0])
                            found.append((int(own[i]), int(own[j])))
                            component[component == other] = component[i]
            yield pa.RecordBatch.from_arrays(
                [pa.array([a for a, _ in found], pa.int64()), pa.array([b for _, b in found], pa.int64())], ["a", "b"])

    return run


def _bring_together(texts: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """Deal nodes with their sets so that every two nodes of a ``group`` meet in one tile.

    ``together`` says how many nodes a group has. Large groups are cut into
    blocks, and every two blocks have a tile, so its size does not grow with the
    group. ``side`` is a node's block where two different ones meet, else -1.
    """
    blocks = F.ceil(F.col("together") / COUNTED_BLOCK)
    placed = nodes.withColumn("own", F.pmod(F.xxhash64("node"), blocks)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
    placed = placed.withColumn("tile", F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other"))).withColumn(
        "side", F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own"))).drop("own", "other", "group", "together")
    return placed.join(_sets_of(texts, nodes, words), "node").repartition("tile").sortWithinPartitions("tile")


def link_documents(docs: DataFrame, words: int = 5, percent: int = 75, count: bool = True) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` percent or more.

    ``docs`` has doc_id and text; other columns are not used. Returns one row for
    each row of ``docs``: ``doc_id``, ``n_shingles`` (size of the set),
    ``component_id``, the smallest doc_id that links lead to, itself included, and
    ``n_links``, the number of other rows it links with. Without ``count``, links
    are not counted and ``n_links`` is left out.

    Words are runs of characters other than white space, with A-Z in lower case.
    A text with fewer than ``words`` words has its whole word sequence as its
    only shingle. Null, empty and blank texts have an empty set and link with
    nothing. Repeated rows and repeated ids are rows of their own; a row without
    an id gets the smallest id of its component, or null. An empty table gives no
    rows.
    """
    spark: SparkSession = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select("doc_id", "text")
    kind = texts.schema["doc_id"].dataType.simpleString()
    found = texts.mapInArrow(_describe(words), _NODES.format(id=kind)).checkpoint()
    rows = found.where("times is null").select("doc_id", "node", "n", "bits")
    hot = (found.where("times is not null").groupBy("shingle").agg(F.sum("times").alias("times"))
           .where(F.col("times") >= FREQUENT).orderBy(F.desc("times"), "shingle").limit(MOST_FREQUENT).toArrow())
    shingles, times = hot["shingle"].to_numpy().view(np.uint64), hot["times"].to_numpy()
    order = np.argsort(shingles)

    listed = texts.select("text").mapInArrow(
        _listed(shingles[order], times[order], words, percent), "shingle bigint, n bigint, node bigint")
    tiles = (listed.repartition("shingle").sortWithinPartitions("shingle", "n", "node")
             .mapInArrow(_tiles(percent), "tile bigint, node bigint").distinct().checkpoint())
    bitmaps = rows.where("bits is not null").groupBy("node").agg(F.first("n").alias("n"), F.first("bits").alias("bits"))

    def described(tiles: DataFrame, known: DataFrame) -> DataFrame:
        return tiles.join(known, "node").repartition("tile").sortWithinPartitions("tile", "n", "node")

    first = described(tiles, bitmaps).mapInArrow(_join_tiles(percent), "a bigint, b bigint, tile bigint").distinct().checkpoint()
    labels = connected_components(
        _true_links(texts, first.where("a is not null").select("a", "b"), words, percent))
    unfinished = tiles.join(first.where("tile is not null").select("tile"), "tile", "left_semi")
    labelled = bitmaps.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    apart = described(unfinished, labelled).mapInArrow(
        _still_apart(percent), "tile bigint, node bigint, label bigint").checkpoint()
    apart = apart.join(apart.groupBy("tile").agg(F.count("*").alias("together")), "tile").withColumnRenamed("tile", "group")
    more = _bring_together(texts, apart, words).mapInArrow(_join_components(percent), "a bigint, b bigint").checkpoint()
    labels = connected_components(labels.select(F.col("node").alias("a"), F.col("label").alias("b")).union(more))

    linked = rows.where("node is not null").select("doc_id", "node", "n")
    smallest = (linked.groupBy("node").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
                .join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")))
    groups = smallest.groupBy("label").agg(F.min("first").alias("component_id"), F.count("*").alias("together"))
    named = smallest.join(groups, "label")
    alone = rows.where("node is null").select("doc_id", F.col("n").alias("n_shingles"),
                                              F.col("doc_id").alias("component_id"))
    columns = ["doc_id", F.col("n").alias("n_shingles"), "component_id"]
    if count:
        named = named.checkpoint()
        several = named.where("together > 1").select("node", F.col("label").alias("group"), "copies", "together")
        links = (_bring_together(texts, several, words).mapInArrow(_count_links(percent), "node bigint, links bigint")
                 .groupBy("node").agg(F.sum("links").alias("links")))
        named = named.join(links, "node", "left")
        columns.append((F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
        alone = alone.withColumn("n_links", F.lit(0).cast("bigint"))
    return linked.join(named, "node").select(*columns).union(alone)
