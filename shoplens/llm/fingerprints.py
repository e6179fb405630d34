"""Order-independent document fingerprints that can be updated in place.

A text is a multiset of paragraphs (its lines). Each paragraph hashes to a wide
vector of numbers, and the fingerprint is the sum of these vectors, every lane
modulo a power of two. Sums do not depend on the order of the paragraphs, and a
paragraph can be added to or taken from a fingerprint without its text.

The vector has two parts:

* IDENTITY_LANES numbers modulo 2^32 expanded from the paragraph's SHA-256:
  texts with equal sums have equal paragraphs.
* LIKENESS_LANES packed counters. At every word of the text starts a run of
  up to RUN_WORDS words, which adds one random bit to every counter. Differences
  of these sums measure how many runs two texts share, without comparing the
  texts. Runs overlap, so an edit changes only the few around it. A run that the
  text repeats adds other bits each time, so that repeats count as often as they
  occur and no more.

Sums of the first part are exact however texts are put together. Those of the
second are too, but for runs that both texts hold: these count as repeats only
in a text that is read as a whole. So ``same_paragraphs`` looks at the first part.

The fingerprint is an ``array<bigint>``; everything here is a Spark expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.llm.expressions import let, total

IDENTITY_LANES = 16
#: Each packs 5 counters of 12 bits, so that every bit of a 60-bit run hash has a counter of its own.
LIKENESS_LANES = 12
RUN_WORDS = 4

_COUNTERS = 5
_IDENTITY_MASK = 2**32 - 1
_ONES = sum(1 << (LIKENESS_LANES * k) for k in range(_COUNTERS))
_LIKENESS_MASK = 2**(LIKENESS_LANES * _COUNTERS) - 1
#: Matches one word; its group is the run of up to RUN_WORDS words that starts there. Runs end with their line.
_RUN = r"(?=([^ \n]++(?: ++[^ \n]++){0,%d}))[^ \n]++" % (RUN_WORDS - 1)


def _sum(values: Column, part: Callable[[Column], Column], mask: int) -> Column:
    """Sum of part(value) over an array, modulo ``mask`` + 1."""
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, v: (acc + part(v)).bitwiseAND(F.lit(mask)))


def _bits(run: Column, k: int) -> Column:
    """What a run adds to packed counter ``k``."""
    return F.shiftrightunsigned(run, k).bitwiseAND(F.lit(_ONES))


def _again(runs: Column) -> Column:
    """Packed counters of the runs of a sorted array that are repeats; every repeat is hashed with its number."""
    lanes = [f"s{k}" for k in range(LIKENESS_LANES)]
    zero = F.lit(0).cast("bigint")

    def count(sums: Column, run: Column) -> Column:
        number = F.when(sums["run"] == run, sums["number"] + 1).otherwise(zero)
        return let(number, lambda n: let(F.xxhash64(run, n), lambda hashed: F.struct(
            run.alias("run"), n.alias("number"),
            *[(sums[lane] + _bits(hashed, k)).bitwiseAND(F.lit(_LIKENESS_MASK)).alias(lane) for k, lane in enumerate(lanes)])))

    start = F.struct(F.lit(None).cast("bigint").alias("run"), *[zero.alias(name) for name in ("number", *lanes)])
    return F.aggregate(runs, start, count, lambda sums: F.array(*[sums[lane] for lane in lanes]))


def _likeness_sums(runs: Column) -> Column:
    """Packed counters over an array of run hashes, then their number."""
    def is_repeat(run: Column, i: Column) -> Column:
        return (i > 0) & (run == F.get(runs, i - 1))

    first = let(F.filter(runs, lambda run, i: ~is_repeat(run, i)), lambda found: F.array(
        *[_sum(found, lambda run, k=k: _bits(run, k), _LIKENESS_MASK) for k in range(LIKENESS_LANES)]))
    sums = F.zip_with(first, _again(F.filter(runs, is_repeat)), lambda a, b: (a + b).bitwiseAND(F.lit(_LIKENESS_MASK)))
    return F.concat(sums, F.array(F.size(runs).cast("bigint")))


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text; a null text counts as empty.

    The last number counts the word runs, which the likeness needs.
    """
    text = F.coalesce(text, F.lit(""))
    paragraphs = F.transform(F.split(text, "\n"), lambda p: F.sha2(p.cast("binary"), 256))
    runs = F.transform(F.regexp_extract_all(text, F.lit(_RUN), F.lit(1)), lambda r: F.xxhash64(r))

    def identity(k: int) -> Callable[[Column], Column]:
        return lambda p: F.xxhash64(p, F.lit(k)).bitwiseAND(F.lit(_IDENTITY_MASK))

    return F.concat(
        let(paragraphs, lambda found: F.array(
            *[_sum(found, identity(k), _IDENTITY_MASK) for k in range(IDENTITY_LANES)])),
        let(F.sort_array(runs), _likeness_sums))


def same_paragraphs(left: Column, right: Column) -> Column:
    """Whether two fingerprints are of the same paragraphs, in any order."""
    return F.slice(left, 1, IDENTITY_LANES) == F.slice(right, 1, IDENTITY_LANES)


def _combined(left: Column, right: Column, sign: int) -> Column:
    """``left`` plus or minus ``right``, each lane modulo its own power of two; the count of runs is a plain number."""
    masks = [_IDENTITY_MASK] * IDENTITY_LANES + [_LIKENESS_MASK] * LIKENESS_LANES + [-1]
    sums = F.zip_with(left, right, lambda a, b: a + sign * b)
    return F.zip_with(sums, F.array(*[F.lit(m).cast("bigint") for m in masks]), lambda x, mask: x.bitwiseAND(mask))


def add(left: Column, right: Column) -> Column:
    """Fingerprint of two texts' paragraphs taken together."""
    return _combined(left, right, 1)


def remove(left: Column, right: Column) -> Column:
    """Fingerprint of ``left`` without the paragraphs of ``right``, which it must hold."""
    return _combined(left, right, -1)


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of word runs that two texts have in common, from 0 to 1; equal paragraphs give 1.

    Its standard error is at most 0.13, for texts that share little, and falls to
    0.02 for near copies.

    Read as signs, a counter is a sum of random +1 and -1, one for each run. The
    squares of such sums estimate how many runs a text has, and the squares of
    two texts' differences how many runs only one of them has. Counters wrap
    around, so each sum is taken as the value nearest to 0 that fits.
    """
    return let(F.struct(left.alias("left"), right.alias("right")), lambda both: _likeness(both["left"], both["right"]))


def _likeness(left: Column, right: Column) -> Column:
    last = IDENTITY_LANES + LIKENESS_LANES
    wrap = 2**LIKENESS_LANES

    def counter(packed: Column, k: int) -> Column:
        return F.shiftright(packed, LIKENESS_LANES * k).bitwiseAND(F.lit(wrap - 1))

    def squares(counts: list[Column], runs: Column) -> Column:
        signs = [F.pmod(2 * count - runs + wrap, F.lit(2 * wrap)) - wrap for count in counts]
        return sum((x * x for x in signs[1:]), signs[0] * signs[0])

    n_left, n_right = F.get(left, F.lit(last)), F.get(right, F.lit(last))
    pairs = F.slice(F.arrays_zip(left.alias("a"), right.alias("b")), IDENTITY_LANES + 1, LIKENESS_LANES)
    own = total(F.transform(pairs, lambda x: squares([counter(x["a"], k) for k in range(_COUNTERS)], n_left)
                            + squares([counter(x["b"], k) for k in range(_COUNTERS)], n_right)))
    apart = total(F.transform(pairs, lambda x: squares(
        [counter(x["a"], k) - counter(x["b"], k) for k in range(_COUNTERS)], n_left - n_right)))
    shared = 1 - apart / F.greatest(own, F.lit(1))
    return F.when(same_paragraphs(left, right), F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), shared)))


def to_text(value: Column) -> Column:
    """The fingerprint as hexadecimal text, 16 digits a number."""
    return F.array_join(F.transform(value, lambda x: F.lpad(F.hex(x), 16, "0")), "")
