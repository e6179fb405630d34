"""Heuristic document filter: a table of thresholds compiled into one Spark projection.

Every rule compares a ratio of two text measures with bounds. The measures and
the verdict are Spark expressions over the text column, so the filter runs in
the scan, without a shuffle and without user functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.expressions import let, total, words

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "be", "to", "of", "and", "that", "have", "with", "in", "is", "for", "it", "was", "on", "as", "at", "by",
    "der", "die", "das", "und", "in", "den", "von", "zu", "mit", "sich", "des", "auf", "nicht", "ein", "eine", "ist",
    "le", "la", "les", "de", "des", "et", "en", "un", "une", "que", "qui", "dans", "pour", "est", "du", "au",
    "el", "los", "las", "y", "a", "se", "del", "con", "para", "una", "su", "por", "no", "lo", "como",
)


@dataclass(frozen=True)
class Rule:
    """``low <= measure / per <= high``, checked for texts of at least ``from_words`` words."""

    name: str
    measure: str
    per: str
    low: float = 0.0
    high: float = float("inf")
    from_words: int = 1


#: Default thresholds. Short texts carry too few words for a stop-word share.
RULES = (
    Rule("word_length", "word_chars", "n_words", low=2.0, high=20.0),
    Rule("symbols", "n_symbols", "n_words", high=0.3),
    Rule("stop_words", "n_stop_words", "n_words", low=0.02, from_words=50),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.5),
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words")


def repeated_window_words(tokens: Column, window: int = 5) -> Column:
    """Number of words that lie in a ``window``-word run found at least twice in ``tokens``.

    Windows are compared by 64-bit hash. Equal ones become neighbours by a sort,
    so the work stays near linear for texts that repeat themselves throughout.
    """
    def covered(places: Column) -> Column:
        return total(F.transform(places, lambda at, i: F.least(
            F.lit(window), F.coalesce(F.get(places, i + 1) - at, F.lit(window)))))

    def repeated(found: Column) -> Column:
        return F.filter(found, lambda x, i: (x["hash"] == F.get(found, i - 1)["hash"])
                        | (x["hash"] == F.get(found, i + 1)["hash"]))

    def of_windows(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        places = let(F.sort_array(placed), lambda found: F.sort_array(
            F.transform(repeated(found), lambda x: x["at"])))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(places, covered)).otherwise(F.lit(0))

    def of_words(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - window)
        return let(F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(window)])),
                   of_windows)

    return F.when(F.size(tokens) > window, let(F.transform(tokens, lambda w: F.xxhash64(w)), of_words)
                  ).otherwise(F.lit(0)).cast("bigint")


def measures(text: Column, stop_words: tuple[str, ...] = STOP_WORDS) -> Column:
    """Struct of all MEASURES of ``text`` (bigint each); a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of(tokens: Column) -> Column:
        return F.struct(
            F.size(tokens).cast("bigint").alias("n_words"),
            F.char_length(F.array_join(tokens, "")).cast("bigint").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
            let(lines, lambda found: F.struct(
                F.size(found).cast("bigint").alias("n"),
                (F.size(found) - F.size(F.array_distinct(found))).cast("bigint").alias("dup"))).alias("lines"),
            repeated_window_words(tokens).alias("n_repeat_words"),
            F.size(F.filter(tokens, lambda w: F.lower(w).isin(*sorted(set(stop_words))))).cast("bigint").alias("n_stop_words"))

    return let(words(text), of)


def rule_failures(measure: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Names of the rules that a text with these measures breaks, in table order."""
    def broken(rule: Rule) -> Column:
        ratio = measure[rule.measure] / F.greatest(measure[rule.per], F.lit(1))
        outside = (ratio < rule.low) | (ratio > rule.high)
        return F.when(outside & (measure["n_words"] >= rule.from_words), F.lit(rule.name))

    return F.array_compact(F.array(*[broken(rule) for rule in rules]))


def rate_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 10,
                   max_repeat_percent: int = 20, text: str = "text") -> DataFrame:
    """Add the measures, ``base_failed``, ``failed_rules`` and ``kept`` to every row of ``docs``.

    ``base_failed`` marks texts with fewer than ``min_words`` words or with more
    than ``max_repeat_percent`` percent of words in repeated 5-word runs; such
    texts are never kept. A null or empty text has measures of 0 and fails.
    Repeated rows are rated each by itself. Columns of ``docs`` that have the
    name of a result column are replaced.
    """
    results = (*MEASURES, "base_failed", "failed_rules", "kept")
    own = [c for c in docs.columns if c not in results]
    rated = docs.select(F.struct(*own).alias("own"), measures(docs[text]).alias("measured"))
    m = F.col("measured")
    flat = rated.select(
        *[F.col("own")[c].alias(c) for c in own],
        *[m["lines"]["n"].alias(c) if c == "n_lines" else m["lines"]["dup"].alias(c) if c == "n_dup_lines"
          else m[c].alias(c) for c in MEASURES])
    measured = F.struct(*[F.col(c) for c in MEASURES])
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (flat.withColumn("base_failed", failed)
            .withColumn("failed_rules", rule_failures(measured, rules))
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)))
