"""Group spelling variants: words that differ from a much more frequent one by one edit.

A permuterm index finds neighbours without comparing words. A terminator marks
the end of every word, and all rotations of the marked word are sorted. In one of
them the edited character comes last. Everything before it is a prefix that the
neighbours share: words with another character in that place have rotations with
the same prefix and length, and the word without the character has the prefix
itself as a rotation. Such a range holds no more words than the alphabet has
characters, plus one. It is scanned once, and each of its words is told how many
neighbours it has there and which one is the most frequent.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir

#: Runs of Latin letters, those with accents included (and the two signs among them).
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Marks the end of a word; sorts before and occurs in no word.
TERMINATOR = "\0"
#: A task passes on its counts when it holds so many words.
WORDS_HELD = 500_000


def count_words(docs: DataFrame, pattern: str = LETTERS) -> DataFrame:
    """How often each word occurs in all texts, as (word, n).

    ``docs`` has text; null texts have no words. Words are what ``pattern``
    matches, with A-Z in lower case.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counts() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

        find, held = re.compile(pattern).findall, Counter()
        for batch in batches:
            for text in batch["text"]:
                if text.is_valid:
                    # Bytes are folded, as that leaves all letters but A-Z alone.
                    held.update(find(text.as_buffer().to_pybytes().lower().decode()))
                if len(held) >= WORDS_HELD:
                    yield counts()
                    held.clear()
        yield counts()

    return (docs.select("text").mapInArrow(run, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _rotations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (prefix, last, again, word, n): every rotation without its last character, and, where last is null, whole.

    A character that the next one repeats is marked ``again``: leaving out
    either of them gives the same word, which must count once.
    """
    for batch in batches:
        prefixes, lasts, again, words, times = [], [], [], [], []
        for word, n in zip(batch["word"].to_pylist(), batch["n"].to_pylist()):
            for i in range(len(word) + 1):
                turned = word[i:] + TERMINATOR + word[:i]
                prefixes.append(turned)
                lasts.append(None)
                again.append(False)
                if i:
                    prefixes.append(turned[:-1])
                    lasts.append(turned[-1])
                    again.append(turned[0] == turned[-1])
            rows = len(prefixes) - len(words)
            words += [word] * rows
            times += [n] * rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(prefixes, pa.string()), pa.array(lasts, pa.string()), pa.array(again, pa.bool_()),
             pa.array(words, pa.string()), pa.array(times, pa.int64())], ["prefix", "last", "again", "word", "n"])


def neighbours_in_range(members: list[tuple[bool, bool, str, int]]) -> Iterator[tuple[str, int, str | None, int | None]]:
    """For each member its neighbours in the range: their number, the most frequent one and how often that occurs.

    Members are (is the shorter word, its edited character is marked ``again``,
    word, n). Longer words are neighbours of each other, and of the shorter word
    unless marked.
    """
    def rank(member) -> tuple[int, str]:
        return -member[3], member[2]

    longer = sorted((m for m in members if not m[0]), key=rank)
    shorter = [m for m in members if m[0]]
    unmarked = [m for m in longer if not m[1]]
    for own in members:
        if own[0]:
            number, near = len(unmarked), unmarked[:1]
        else:
            other = [] if own[1] else shorter
            number, near = len(longer) - 1 + len(other), [m for m in longer[:2] if m is not own] + other
        best = min(near, key=rank, default=(None,) * 4)
        yield own[2], number, best[2], best[3]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbours within each range of sorted rotations; a range may go on in the next batch."""
    def result(found: list) -> pa.RecordBatch:
        columns = zip(*found) if found else ([], [], [], [])
        return pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.int64()))],
            ["word", "near", "form", "form_n"])

    prefix, members = None, []
    for batch in batches:
        found = []
        for own, last, again, word, n in zip(*(batch[c].to_pylist() for c in ("prefix", "last", "again", "word", "n"))):
            if own != prefix:
                if len(members) > 1:
                    found += neighbours_in_range(members)
                prefix, members = own, []
            members.append((last is None, again, word, n))
        yield result(found)
    if len(members) > 1:
        yield result(list(neighbours_in_range(members)))


def _last_forms(forms: DataFrame) -> DataFrame:
    """Where following ``form`` from each ``word`` ends; every round doubles the steps taken."""
    ends = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = ends.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        ends = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return ends


def group_variants(words: DataFrame, least_chars: int = 6, least_times: int = 5, ratio: int = 5) -> DataFrame:
    """Tell for every word whether it is a variant spelling of a more frequent one.

    ``words`` has word and n, the number of its occurrences; rows with the same
    word are added up, rows with a null in one of them are left out, and so are
    words with fewer than ``least_chars`` characters or ``least_times``
    occurrences. Two words are near if one inserted, deleted or replaced character
    makes them equal. Returns one row per word: ``word``; ``form``, the near word
    with the most occurrences (of equals the first in character order) if it has
    at least ``ratio`` times as many as the word, else null; ``root``, where
    following forms ends, the word itself if it has none; ``n``; ``n_near``, the
    number of near words; ``form_n``, the occurrences of the form. ``ratio`` is
    above 1, so forms never lead in a circle. An empty table gives no rows.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    ensure_checkpoint_dir(words.sparkSession)
    words = (words.where("word is not null and n is not null").groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))
             .where((F.char_length("word") >= least_chars) & (F.col("n") >= least_times))).checkpoint()
    ranges = (words.mapInArrow(_rotations, "prefix string, last string, again boolean, word string, n bigint")
              .repartition("prefix").sortWithinPartitions("prefix"))
    most = F.struct((-F.col("form_n")).alias("minus"), "form")
    near = (ranges.mapInArrow(_scan, "word string, near bigint, form string, form_n bigint").groupBy("word")
            .agg(F.sum("near").alias("n_near"), F.min(F.when(F.col("form").isNotNull(), most)).alias("first")))
    known = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("first.minus") >= ratio * F.col("n"), F.col("first")).alias("first")).checkpoint()
    known = known.select("word", F.col("first.form").alias("form"), "n", "n_near", (-F.col("first.minus")).alias("form_n"))
    roots = _last_forms(known.where("form is not null"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
