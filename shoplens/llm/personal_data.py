"""Find and mask personal data in texts.

An Aho-Corasick automaton finds anchors in one pass over a text: at-signs,
digits, plus signs, address schemes and words that announce an account number.
A small parser at each anchor expands it to its boundaries and validates it.
Texts without anchors cost no more than the pass.

Kinds, in the order in which spans are listed: ``email``, ``ip`` (parts up to
255), ``card`` (13 to 19 digits with a valid Luhn sum), ``phone`` (international,
9 to 15 digits), ``login`` (an address that carries a user name and password) and
``account`` (an IBAN with valid check digits, or digits announced as an account).
"""

from __future__ import annotations

import re
import string
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone", "login", "account")

Span = tuple[str, int, int]
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                  T.StructField("end", T.LongType())]))

_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMERIC = re.compile(r"[0-9 ().+-]*")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"://[^\s/:@]+:[^\s/@]+@[A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?")
_IBAN = re.compile(r"[ :#]*([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
_ACCOUNT = re.compile(r"(?: (?:no|nr|number)\.?)?[ :#]*([0-9](?:[ -]?[0-9]){5,16})(?![0-9])")
_CUES = {"iban": _IBAN, "account": _ACCOUNT, "acct": _ACCOUNT, "konto": _ACCOUNT, "compte": _ACCOUNT,
         "cuenta": _ACCOUNT}


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    found.add_word("@", "@")
    found.add_word("://", "://")
    for sign in "+" + string.digits:
        found.add_word(sign, "number")
    for cue in _CUES:
        for form in (cue, cue.capitalize(), cue.upper()):
            found.add_word(form, cue)
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether a card number's check digit fits."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _iban(text: str) -> bool:
    moved = text[4:] + text[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _numbers(text: str, start: int, end: int) -> list[Span]:
    """Addresses, cards and phones between two positions; nothing numeric touches them from outside."""
    found: list[Span] = []
    for run in _DOTTED.finditer(text, start, end):
        parts, at = run.group().split("."), run.start()
        for k in range(0, len(parts) - 3, 4):
            four = parts[k:k + 4]
            length = sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                found.append(("ip", at, at + length))
            at += length + 1
    for kind, pattern, low, high in (("card", _CARD, 13, 19), ("phone", _PHONE, 9, 15)):
        for run in pattern.finditer(text, start, end):
            digits = _digits(run.group())
            if low <= len(digits) <= high and (kind != "card" or luhn(digits)):
                found.append((kind, *run.span()))
    return found


def find_spans(text: str | None) -> list[Span]:
    """All (kind, start, end) in ``text``, by kind and start; a null text has none.

    Spans of one kind do not overlap; an address part of a longer match that
    fails validation is not tried again. Positions count code points.
    """
    found: list[Span] = []
    mail_end = number_end = 0
    for last, anchor in _anchors().iter(text or ""):
        if anchor == "number":
            if last >= number_end:
                number_end = _NUMERIC.match(text, last).end()
                found += _numbers(text, last, number_end)
        elif anchor == "@":
            start = last
            while start > mail_end and text[start - 1] in _LOCAL:
                start -= 1
            domain = _DOMAIN.match(text, last + 1)
            if domain and start < last:
                mail_end = domain.end()
                found.append(("email", start, mail_end))
        elif anchor == "://":
            login = _LOGIN.match(text, last - 2)
            if login:
                start = last - 2
                while start and text[start - 1].isascii() and text[start - 1].isalnum():
                    start -= 1
                found.append(("login", start, login.end()))
        else:
            number = _CUES[anchor].match(text, last + 1)
            if number and (anchor != "iban" or _iban(number[1].replace(" ", ""))):
                found.append(("account", *number.span(1)))
    return sorted(set(found), key=lambda s: (KINDS.index(s[0]), s[1:]))


def mask(text: str | None) -> str | None:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    spans = sorted(find_spans(text), key=lambda s: (s[1], -s[2]))
    if not spans:
        return text
    parts, end = [], 0
    for kind, start, stop in spans:
        if start >= end:
            parts += [text[end:start], f"[{kind.upper()}]"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


@F.pandas_udf(SPANS)
def spans_of(texts: pd.Series) -> pd.Series:
    return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t)] for t in texts], dtype=object)


@F.pandas_udf(T.StringType())
def masked(texts: pd.Series) -> pd.Series:
    return pd.Series([mask(t) for t in texts], dtype=object)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans``, an array of (kind, start, end), to every row; a column of that name is replaced."""
    return docs.withColumn("spans", spans_of(F.col(text)))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data in ``text``; rows without any, null texts included, stay as they are."""
    return docs.withColumn(text, masked(F.col(text)))
