"""Small Spark expressions that several text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a run of characters other than space and 0x09-0x0D.
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which Spark then computes once however often it is used.

    Written plainly, a value used inside a lambda would be computed again for
    every array element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """All words of ``text`` in order."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def total(numbers: Column) -> Column:
    """Sum of an array of numbers, as bigint; 0 if it is empty."""
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
