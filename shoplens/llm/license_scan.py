"""License notices in texts, by alignment with known notices.

A text and a template are aligned like two versions of a file (patience
alignment): words that occur exactly once in both are anchors, the longest run
of anchors in the same order is kept, and the gaps between them are aligned in
the same way. The share of the template's words that are aligned is its
coverage. Changed, missing and added words lower the coverage but do not hide
the notice.

A template can occur in a long text next to anything else, and more than once.
Places worth aligning are those that hold a word pair of a template and, in a
window around it, enough of its words. Whole licenses are templates too, from the
files in ``licenses``. They are looked for by runs of four words, and only in texts
that hold enough of their words.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Short notices as they stand in files and web pages, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-2-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}

_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files")
_BSD_2 = (TEMPLATES["BSD-2-Clause"] + ": Redistributions of source code must retain the above copyright notice, this list of "
          "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
          "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
          "provided with the distribution.")
_ISC = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted")


def _gnu(kind: str, version: str, short: str) -> tuple[str, ...]:
    """Notices of a GNU license: the standard header, its form for one version only, short ones, and the text's title."""
    name = f"GNU {kind} Public License"
    return (f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
            f"published by the Free Software Foundation, either version {version} of the License, or (at your option) "
            "any later version",
            f"under the terms of the {name} version {version} as published by the Free Software Foundation",
            f"This work is licensed under the {name}, version {version}", f"Licensed under the {name} v{version}",
            f"Licensed under the GNU {short} version {version}", f"Licensed under the {short} version {version}",
            f"Licensed under the {short}v{version}",
            f"{name} Version {version} Copyright (C) Free Software Foundation, Inc. Everyone is permitted to copy and "
            "distribute verbatim copies of this license document, but changing it is not allowed")


def _creative_commons() -> dict[str, tuple[str, ...]]:
    """Notices of all Creative Commons licenses that ask for attribution."""
    kinds = {"BY": ("Attribution",), "BY-SA": ("Attribution-ShareAlike", "Attribution-Share Alike"),
             "BY-ND": ("Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"),
             "BY-NC": ("Attribution-NonCommercial", "Attribution-Non-Commercial"),
             "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "Attribution-Noncommercial-Share Alike",
                          "Attribution-Non-Commercial-Share Alike", "Attribution-Non-Commercial-ShareAlike"),
             "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs",
                          "Attribution-Noncommercial-No Derivative Works", "Attribution-Non-Commercial-NoDerivs")}
    forms = ("Licensed under Creative Commons {} {}",
             "This work is licensed under a Creative Commons {} {} International License",
             "This work is licensed under a Creative Commons {} {} Unported License")
    return {f"CC-{kind}-{version}": (f"Licensed under CC {kind} {version}",
                                     *(form.format(name, version) for name in names for form in forms))
            for kind, names in kinds.items() for version in ("1.0", "2.0", "2.5", "3.0", "4.0")}


#: Standard headers, further short notices, short texts of licenses, and the title and opening of long ones.
WORDINGS = {
    "0BSD": (_ISC,),
    "AGPL-3.0": _gnu("Affero General", "3", "AGPL"),
    "Apache-1.1": ("Licensed under the Apache License, Version 1.1", "Apache Software License, Version 1.1"),
    "Apache-2.0": ("Apache License Version 2.0, Terms and conditions for use, reproduction, and distribution",),
    "Artistic-2.0": ("Licensed under the Artistic License 2.0",
                     "The Artistic License 2.0 Everyone is permitted to copy and distribute verbatim copies of this "
                     "license document, but changing it is not allowed"),
    "Artistic-1.0": ("The Artistic License Preamble The intent of this document is to state the conditions under which a "
                     "Package may be copied",),
    "BSD-2-Clause": (_BSD_2, "Released under the BSD License", "Licensed under the BSD 2-Clause License"),
    "BSD-3-Clause": (_BSD_2 + " Neither the name of the copyright holder nor the names of its contributors may be used "
                     "to endorse or promote products derived from this software without specific prior written permission",
                     "Licensed under the BSD 3-Clause License"),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0",
                "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                "software and accompanying documentation covered by this license"),
    "CC0-1.0": ("To the extent possible under law, the author has waived all copyright and related or neighboring rights "
                "to this work", "Licensed under CC0 1.0", "Creative Commons Legal Code CC0 1.0 Universal",
                "Released under the CC0 1.0 Universal Public Domain Dedication"),
    **_creative_commons(),
    "EPL-1.0": ("made available under the terms of the Eclipse Public License v1.0",
                "Licensed under the Eclipse Public License, version 1.0"),
    "EPL-2.0": ("made available under the terms of the Eclipse Public License 2.0",
                "Licensed under the Eclipse Public License, version 2.0"),
    **{f"GFDL-{version}": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        f"Documentation License, Version {version} or any later version published by the Free Software Foundation",
        f"Licensed under the GNU Free Documentation License, version {version}",
        f"GNU Free Documentation License Version {version} Copyright (C) Free Software Foundation, Inc. Everyone is "
        "permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed")
       for version in ("1.1", "1.2", "1.3")},
    "GPL-1.0": _gnu("General", "1", "GPL"),
    "GPL-2.0": _gnu("General", "2", "GPL"),
    "GPL-3.0": _gnu("General", "3", "GPL"),
    "ISC": (_ISC + ", provided that the above copyright notice and this permission notice appear in all copies",
            "Released under the ISC License"),
    "LGPL-2.0": _gnu("Library General", "2", "LGPL"),
    "LGPL-2.1": _gnu("Lesser General", "2.1", "LGPL"),
    "LGPL-3.0": _gnu("Lesser General", "3", "LGPL"),
    "MIT": (_MIT, "Licensed under the MIT License", "MIT License Copyright"),
    "MPL-1.1": ("The contents of this file are subject to the Mozilla Public License Version 1.1",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1",
                "Licensed under the Mozilla Public License, version 1.1"),
    "MPL-2.0": ("Licensed under the Mozilla Public License, version 2.0",),
    "OFL-1.1": ("This Font Software is licensed under the SIL Open Font License, Version 1.1",),
    "Unlicense": ("This is free and unencumbered software released into the public domain",
                  "Released under the Unlicense"),
    "Zlib": ("This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
             "held liable for any damages arising from the use of this software", "Released under the zlib License"),
}


def known_notices() -> dict[str, tuple[str, ...]]:
    """All notices by SPDX identifier: wordings, the tag of source files, the plain name, and whole texts."""
    texts = {path.stem: path.read_text("utf-8") for path in (Path(__file__).parent / "licenses").glob("*.txt")}
    return {name: (*([TEMPLATES[name]] if name in TEMPLATES else []), *WORDINGS.get(name, ()),
                   f"SPDX-License-Identifier: {name}", *([f"{name} license"] if "-" in name else []),
                   *([texts[name]] if name in texts else []))
            for name in sorted({*TEMPLATES, *WORDINGS, *texts})}


NOTICES = T.ArrayType(T.StructType([
    T.StructField("license", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
    T.StructField("coverage", T.DoubleType())]))

_WORD = re.compile(r"[vV](?=[0-9])|[^\W_]+(?:\.[0-9]+)*")
_VERSION = re.compile(r"[0-9]{1,2}(?:\.[0-9]+)*")
_SAME = {"v": "version", "licence": "license", "licenced": "licensed"}
#: Words that a notice may have or lack; they are not compared and always count as there.
_SMALL = frozenset(["the", "a", "an"])
#: A template of more words is a whole license.
LONG = 300

Pair = tuple[int, int]


def _longest_increasing(pairs: list[Pair]) -> list[Pair]:
    """The longest run of pairs, sorted by their first number, whose second numbers increase."""
    tails: list[int] = []
    ends: list[int] = []
    before: list[int | None] = []
    for i, (_, b) in enumerate(pairs):
        at = bisect_left(tails, b)
        tails[at:at + 1] = [b]
        ends[at:at + 1] = [i]
        before.append(ends[at - 1] if at else None)
    run, i = [], ends[-1] if ends else None
    while i is not None:
        run.append(pairs[i])
        i = before[i]
    return run[::-1]


def align(text: list[str], template: list[str]) -> list[Pair]:
    """Pairs of positions at which two word lists are aligned, in order."""
    found: list[Pair] = []
    todo = [(0, len(text), 0, len(template))]
    while todo:
        a, a_end, b, b_end = todo.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            found.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            found.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        once, other = Counter(text[a:a_end]), Counter(template[b:b_end])
        places = {w: i for i, w in enumerate(template[b:b_end], b) if other[w] == 1}
        anchors = _longest_increasing(
            [(i, places[w]) for i, w in enumerate(text[a:a_end], a) if once[w] == 1 and w in places])
        if anchors:
            found += anchors
            corners = [(a - 1, b - 1), *anchors, (a_end, b_end)]
            todo += [(i + 1, j, k + 1, m) for (i, k), (j, m) in zip(corners, corners[1:])]
    return sorted(found)


def _normal(word: str) -> str:
    """One form for spellings of a word that mean the same, such as version 2 and v2.0."""
    word = word.lower()
    while word.endswith(".0"):
        word = word[:-2]
    return _SAME.get(word, word)


def _read(text: str) -> tuple[list[re.Match], list[str]]:
    """The words of a text that are compared, as they stand there and in their normal form."""
    tokens = [t for t in _WORD.finditer(text) if t.group().lower() not in _SMALL]
    return tokens, [_normal(t.group()) for t in tokens]


class Template:
    """The words of a notice, and what a text needs to hold of them."""

    def __init__(self, license: str, text: str, coverage: float):
        self.license = license
        self.words = _read(text)[1]
        self.long = len(self.words) > LONG
        self.distinct = frozenset(self.words)
        #: How often the template has each word; telling ones first, so that other texts are soon ruled out.
        self.times = sorted(Counter(self.words).items(), key=lambda x: (-x[1] * (len(x[0]) > 6), -x[1]))
        self.all_words = len(_WORD.findall(text))
        small = self.all_words - len(self.words)
        self.least = max(1, math.ceil(coverage * self.all_words - 1e-9) - small)
        self.may_lack = len(self.words) - self.least
        self.versions = frozenset(w for w in self.words if _VERSION.fullmatch(w) and not self.long)
        #: Positions of the words that tell the notice from a similar one of another license, a set for each.
        self.telling: set[frozenset[int]] = {frozenset([i]) for i, w in enumerate(self.words) if w in self.versions}

    def tell_from(self, other: Template) -> None:
        """Ask for the words that ``other`` lacks, if it would else be taken for this notice."""
        if len(other.words) >= self.least and self.possible(other.distinct | self.versions):
            shared = {b for _, b in align(other.words, self.words)}
            if self.least <= len(shared) < len(self.words):
                self.telling.add(frozenset(range(len(self.words))) - shared)

    def possible(self, words: set[str]) -> bool:
        """Whether a text of these words can hold the notice."""
        lacking = 0
        for word, times in self.times:
            if word not in words:
                lacking += times
                if lacking > self.may_lack:
                    return False
        return self.versions <= words

    def coverage(self, aligned: int) -> float:
        return (self.all_words - len(self.words) + aligned) / self.all_words

    def covered(self, pairs: list[Pair]) -> bool:
        """Whether enough words are aligned, and of each telling set more than half."""
        places = {b for _, b in pairs}
        return len(pairs) >= self.least and all(2 * len(told & places) > len(told) for told in self.telling)


class Scanner:
    """Finds the notices of ``templates`` of which at least ``coverage`` of the words are there.

    Similar notices of different licenses are told apart: a version number has to
    be there, and so do the words that a similar notice lacks.
    """

    def __init__(self, templates: Mapping[str, str | Sequence[str]], coverage: float):
        wordings = [(name, text) for name, texts in templates.items()
                    for text in ([texts] if isinstance(texts, str) else texts)]
        self.templates = [t for name, text in wordings if (t := Template(name, text, coverage)).words]
        self.pairs: defaultdict[tuple[str, str], list[tuple[int, int]]] = defaultdict(list)
        #: Of so many words of a template as may be missing and one more, a text with the notice holds at least one.
        self.signs: defaultdict[str, list[int]] = defaultdict(list)
        #: Runs of four words that a long template has once, with their places.
        self.runs: defaultdict[tuple[str, ...], list[tuple[int, int]]] = defaultdict(list)
        for k, template in enumerate(self.templates):
            for other in self.templates:
                if other.license != template.license:
                    template.tell_from(other)
            if template.long:
                runs = list(zip(*(template.words[i:] for i in range(4))))
                once = Counter(runs)
                for i, run in enumerate(runs):
                    if once[run] == 1:
                        self.runs[run].append((k, i))
                continue
            for i, pair in enumerate(zip(template.words, template.words[1:])):
                self.pairs[pair].append((k, i))
            for word in sorted(template.distinct, key=lambda w: (-len(w), w))[:template.may_lack + 1]:
                self.signs[word].append(k)

    def scan(self, text: str | None) -> list[tuple[str, int, int, float]]:
        """(license, start, end, coverage) of every notice, by start; positions count code points.

        Of notices that overlap, the one with the most aligned words counts, then
        the one with the higher coverage, then the first by name.
        """
        found_words = _WORD.findall(text or "")
        held = {_normal(w) for w in set(found_words)}
        likely = {k for word in held & self.signs.keys() for k in self.signs[word]}
        likely |= {k for k, t in enumerate(self.templates) if t.long and t.least <= len(found_words)}
        likely = {k for k in likely if self.templates[k].possible(held)}
        if not likely:
            return []
        tokens, words = _read(text)
        starts: defaultdict[int, set[int]] = defaultdict(set)
        for i, pair in enumerate(zip(words, words[1:])):
            for k, at in self.pairs.get(pair, ()):
                if k in likely:
                    starts[k].add(i - at)
        if any(self.templates[k].long for k in likely):
            for i, run in enumerate(zip(*(words[i:] for i in range(4)))):
                for k, at in self.runs.get(run, ()):
                    if k in likely:
                        starts[k].add(i - at)
        found = []
        for k, places in starts.items():
            template = self.templates[k]
            for low, high in self._windows(template, sorted(places)):
                window = words[low:high]
                if not template.possible(set(window)):
                    continue
                pairs = align(window, template.words)
                if template.covered(pairs):
                    found.append((-len(pairs), -template.coverage(len(pairs)), template.license, tokens[low + pairs[0][0]].start(),
                                  tokens[low + pairs[-1][0]].end()))
        kept: list[tuple[str, int, int, float]] = []
        for _, share, name, start, end in sorted(set(found)):
            if all(end <= other[1] or start >= other[2] for other in kept):
                kept.append((name, start, end, round(-share, 4)))
        return sorted(kept, key=lambda n: n[1])


    @staticmethod
    def _windows(template: Template, places: list[int]) -> Iterator[tuple[int, int]]:
        """Parts of a text, as word numbers, that may hold a template which seems to start at ``places``.

        Changes in a long text move its later parts, so starts that are near each other are taken together.
        """
        length = len(template.words)
        slack = 2 + length // 4
        margin = length // 50 if template.long else slack  # places of a long text tell its beginning and its end
        first = 0
        for i, place in enumerate(places):
            if i + 1 == len(places) or (places[i + 1] - place > slack if template.long
                                        else places[i + 1] - places[first] > slack // 2):
                yield max(0, places[first] - margin), place + length + margin
                first = i + 1


def find_licenses(docs: DataFrame, templates: Mapping[str, str | Sequence[str]] | None = None, coverage: float = 0.8,
                  text: str = "text") -> DataFrame:
    """Add ``licenses``, an array of (license, start, end, coverage), to every row of ``docs``.

    ``templates`` has one wording or several for each license; without it, all
    known notices are looked for. Texts are scanned whole. Null and empty texts,
    and texts without a notice, get an empty array. Repeated rows are scanned each
    by itself. A column named ``licenses`` is replaced.
    """
    scanner = Scanner(known_notices() if templates is None else templates, coverage)

    def scan(texts: pd.Series) -> pd.Series:
        fields = ("license", "start", "end", "coverage")
        return pd.Series([[dict(zip(fields, n)) for n in scanner.scan(t)] for t in texts], dtype=object)

    return docs.withColumn("licenses", F.pandas_udf(scan, NOTICES)(F.col(text)))
