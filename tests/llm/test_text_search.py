"""Personal data, license notices, page texts, quality scores and mixing rates."""

import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import license_scan, mixing, personal_data, quality_model
from shoplens.llm.html_text import extract_text, main_text

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(x) <= 255 for x in m[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and personal_data.luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                found.append((kind, *m.span()))
    return found


def test_personal_data_matches_plain_patterns():
    pick = random.Random(9)
    for _ in range(20_000):
        text = "".join(pick.choice("0123456789+-. ()@ab..@1 2é") for _ in range(pick.randrange(40)))
        assert [s for s in personal_data.find_spans(text) if s[0] in PATTERNS] == plain_spans(text)


def test_masking(spark):
    # Made-up people and numbers.
    rows = [("Write to ann@mail.example.com or +1 (555) 010-9999.",), ("4111 1111 1111 1111",), (None,), ("",), ("clean",),
            ("ftp://ann:secret@files.example.com/x",), ("IBAN GB82 WEST 1234 5698 7654 32",)]
    docs = spark.createDataFrame(rows, "text string").withColumn("spans", F.lit("own"))
    assert [r.text for r in personal_data.mask_personal_data(docs).collect()] == [
        "Write to [EMAIL] or [PHONE].", "[CARD]", None, "", "clean", "[LOGIN]/x", "IBAN [ACCOUNT]"]
    assert personal_data.find_personal_data(docs.limit(0)).collect() == []


def test_page_text(spark):
    # A made-up page with the usual surroundings.
    page = """<html><body><header><h1>Site</h1></header><div class="cookie-notice">We use cookies, ok?</div>
        <div class="content"><h2>Title</h2><p>One, two &amp; <b>bo</b>ld text that is long enough, yes.</p>
        <ul><li>point   one</li><li>point two</li></ul></div><div class="sidebar"><p>Side, side, side.</p></div>
        <section id="comments"><p>Nice, very nice, I like it.</p></section><footer>(c)</footer></body></html>"""
    assert main_text(page) == "Title One, two & bold text that is long enough, yes. point one point two"
    rows = spark.createDataFrame([(None, 1), ("", 2), ("<p", 3), ("just text", 4)], "html string, text int")
    assert [r.text for r in extract_text(rows).collect()] == ["", "", main_text("<p"), "just text"]


def test_page_wide_wrappers_do_not_hide_the_article():
    # Made-up pages whose wrappers are named like, or are, elements that are otherwise left out.
    text = "A sentence of the article, long enough to count, stands here."
    inner = f"<nav>Menu</nav><article><p>{text}</p></article><div class='relatedPosts'>More, and more, to read.</div>"
    for start, end in (("<div class='page has-sidebar'>", "</div>"), ("<form id='f'>", "</form>"),
                       ("<div class='no-ads wide'>", "</div>")):
        assert main_text(f"<body>{start}{inner}{end}<footer>Contact</footer></body>") == text
    assert main_text(f"<p>{text}</p><form><p>Your name, please.</p></form>") == text


def test_pages_without_an_article_element_are_kept_whole():
    # A made-up page whose text stands in several plain elements, without the optional end of its head.
    long = "A long sentence of the text, with commas, that goes on, and on, for quite a while. " * 20
    page = f"""<html><head><title>Name</title><body><ul><li><a href="/">Home</a></li><li><a href="/b">Shop</a></li></ul>
        <div><section><p>{long}</p></section><section><p>The end.</p></section></div><ul><li>A point</li></ul>
        <blockquote>A quote</blockquote><p>See <a href="/c">this</a> too.</p><nav>Menu</nav></body></html>"""
    assert main_text(page) == f"{long}The end. A point A quote See this too."


@pytest.mark.parametrize("page", [
    "<article class='post comments-open'>{}</article><p>Imprint</p>", "<div class='post alert-free'>{}</div>",
    "<div class='banner-wrapper'><article>{}</article></div><p>Imprint</p>",
    "<article>{}</article><div class='related-posts'><article><p>Another one, to read as well.</p></article></div>",
    "<article>{}<div class='share-buttons'>Share this</div><section class='comments'><article class='comment'><p>Well said, and "
    "so true, all of it.</p></article></section></article>"])
def test_names_hide_only_what_is_around_the_article(page):
    # Made-up pages whose class names hold words such as comments and alert.
    inside = ("<h2 class='related-work'>Related work</h2><p class='share-price'>The share price rose, a little.</p>"
              "<svg class='i'/><p>After the picture, more text.</p><ul><li><a href='/a'>First source</a></li>"
              "<li><a href='/b'>Second source</a></li></ul>")
    text = "Related work The share price rose, a little. After the picture, more text. First source Second source"
    if "<article" not in page:  # elsewhere a list of links may be a menu
        inside, text = inside[:inside.index("<ul>")], text[:text.index(" First")]
    assert main_text(page.format(inside)) == text


@pytest.mark.parametrize("page", ["<form>a " * 20_000, "<div>" * 3000 + "</b>x" * 20_000, "<b>" * 20_000 + "<i>x</i>" * 20_000])
def test_time_grows_with_the_page(page):
    started = time.process_time()
    main_text(page)
    assert time.process_time() - started < 4


def test_pages_of_an_empty_table(spark):
    assert extract_text(spark.createDataFrame([], "html string")).collect() == []


def test_alignment_covers_changed_notices(spark):
    # Made-up texts around real notices.
    rows = [("Intro. Licensed under the Apache License, Version 2.0. And more.", ["Apache-2.0"]),
            ("LICENSED, under the apache\nlicense version 2.0", ["Apache-2.0"]),
            ("Released under the good MIT License; later: released under the MIT license", ["MIT", "MIT"]),
            ("We licensed the apache helicopter under version rules", []), ("", []), (None, []),
            ("word " * 5000 + license_scan.WORDINGS["MIT"][0], ["MIT"])]
    docs = spark.createDataFrame([(t,) for t, _ in rows], "text string").withColumn("licenses", F.lit(0))
    found = license_scan.find_licenses(docs).collect()
    assert [[n.license for n in r.licenses] for r in found] == [expected for _, expected in rows]
    assert rows[0][0][found[0].licenses[0].start:found[0].licenses[0].end] == license_scan.TEMPLATES["Apache-2.0"]


@pytest.fixture(scope="module")
def scanner():
    return license_scan.Scanner(license_scan.known_notices(), 0.8)


def test_whole_licenses_are_aligned(scanner):
    pick = random.Random(13)
    texts = {name: wordings[-1] for name, wordings in license_scan.known_notices().items()
             if len(wordings[-1].split()) > license_scan.LONG}
    assert len(texts) > 10
    for name, text in texts.items():
        words = text.split()
        rest = words[len(words) // 10:]  # without its opening
        changed = [w for w in words if pick.random() > 0.05]
        found = scanner.scan("Some words before. " + " ".join(rest) + " And after. " + " ".join(changed))
        assert [n[0] for n in found] == [name, name]
        assert abs(found[0][3] - 0.9) < 0.02 and abs(found[1][3] - 0.95) < 0.02


@pytest.mark.parametrize("text, name", [
    ("Licensed under GPLv2 or later", "GPL-2.0"), ("MIT License\n\nCopyright (c) 2020 J. Doe", "MIT"),
    ("Apache-2.0 license", "Apache-2.0"), ("Redistribution and use in source and binary forms, with or without modification, "
     "are permitted provided that the following conditions are met", "BSD-2-Clause")])
def test_short_notices(scanner, text, name):
    assert [n[0] for n in scanner.scan(text)] == [name]


def test_equals_aligning_at_every_word():
    """A notice is found wherever some stretch of the text covers enough of it, and nowhere else."""
    pick = random.Random(14)
    template = "permission is granted to copy and share this manual freely with everyone".split()
    scanner = license_scan.Scanner({"own": " ".join(template)}, 0.75)
    for _ in range(300):
        words = [w for w in template if pick.random() > 0.2]
        for _ in range(pick.randrange(3)):
            words.insert(pick.randrange(len(words) + 1), pick.choice(["also", "surely"]))
        text = ["x"] * pick.randrange(5) + words + ["y"] * pick.randrange(5)
        best = max(len(license_scan.align(text[i:i + 20], template)) for i in range(len(text)))
        assert bool(scanner.scan(" ".join(text))) == (best >= 9)


def test_licenses_of_an_empty_table(spark):
    assert license_scan.find_licenses(spark.createDataFrame([], "text string")).collect() == []


def test_similar_licenses_are_told_apart():
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public "
              "License as published by the Free Software Foundation; either version {} of the License, or (at your option) "
              "any later version.")
    scanner = license_scan.Scanner(license_scan.known_notices(), 0.8)
    for text, expected in (
            ("Licensed under CC BY 4.0", ["CC-BY-4.0"]), ("Licensed under CC BY-NC-SA 3.0", ["CC-BY-NC-SA-3.0"]),
            ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
             ["CC-BY-SA-4.0"]),
            ("This work is licensed under the GNU General Public License, version 2", ["GPL-2.0"]),
            ("This work is licensed under the GNU Lesser General Public License, version 3", ["LGPL-3.0"]),
            (header.format("General", "3"), ["GPL-3.0"]), (header.format("Lesser General", "2.1"), ["LGPL-2.1"]),
            ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
             "granted, provided that the above copyright notice and this permission notice appear in all copies.", ["ISC"]),
            ("SPDX-License-Identifier: OFL-1.1", ["OFL-1.1"]), ("Released under the Example License", [])):
        assert [n[0] for n in scanner.scan(text)] == expected, text


def test_notices_need_no_word_about_licensing():
    unlicense = "This is free and unencumbered software released into the public domain"
    own = license_scan.Scanner({"own": unlicense}, 0.8)
    assert own.scan(f"Note. {unlicense}.") == [("own", 6, 6 + len(unlicense), 1.0)]
    assert own.scan("This software is free") == []
    found = license_scan.Scanner(license_scan.known_notices(), 0.8).scan("Released under the MIT terms")
    assert found == [("MIT", 0, 22, 0.8)]


def test_alignment_is_a_common_subsequence():
    pick = random.Random(10)
    for _ in range(500):
        a, b = ([pick.choice("abcdefgh") for _ in range(pick.randrange(12))] for _ in range(2))
        pairs = license_scan.align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))


def test_gradients_match_differences():
    pick = np.random.default_rng(11)
    x, bounds, y = pick.normal(size=(7, 5)), np.array([0, 2, 3, 7]), np.array([1.0, 0, 1])
    weights = tuple(pick.normal(size=s) for s in ((5, 3), (5, 3), (3,), (5, 3), (3,), (1,)))

    def loss(w):
        score = quality_model._forward(w, x, bounds)[0]
        return -np.mean(y * np.log(score) + (1 - y) * np.log(1 - score))

    for k, gradient in enumerate(quality_model._gradients(weights, x, bounds, y)):
        for at in np.ndindex(gradient.shape):
            moved = [w.copy() for w in weights]
            moved[k][at] += 1e-6
            assert abs((loss(moved) - loss(weights)) / 1e-6 - gradient[at]) < 1e-4


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = quality_model.score_documents(docs, quality_model.train_on_labels(docs, labels))
    known = scored.join(labels.where("quality is not null"), "doc_id").where(quality_model.held_out(F.col("doc_id")))
    right = known.agg(F.avg(((F.col("score") >= 0.3).cast("int") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.9


def test_scores_of_odd_texts(spark):
    docs = spark.createDataFrame([(None, 1), ("", 2), (" \n", 3), ("word", 4)], "text string, score int")
    model = quality_model.train_on(docs.select("text", F.lit(None).cast("int").alias("label")))
    scores = [r.score for r in quality_model.score_documents(docs, model).collect()]
    assert len(scores) == 4 and scores[0] == scores[1] == scores[2] and all(0 <= s <= 1 for s in scores)
    assert quality_model.score_documents(docs.limit(0), model).collect() == []


def test_rates_reach_targets(spark):
    pick = random.Random(12)
    words = {"a": ["sun", "moon", "star"], "b": ["cat", "dog", "cow"]}
    rows = [(i, " ".join(pick.choice(words[d]) for _ in range(50)), d) for i in range(80) for d in "aab"]
    docs = spark.createDataFrame([*rows, (-1, None, None), (-2, "", "c")], "doc_id int, text string, domain string")
    found = mixing.mixing_rates(docs.select("doc_id", "text", F.lit(1).alias("rate")), docs, {"a": 1, "b": 3})
    sums = found.agg(*[F.sum(F.col("tokens") * F.col("rate") * F.col("memberships")[i]) for i in range(2)]).first()
    assert abs(sums[0] / sum(sums) - 0.25) < 0.01 and abs(sum(sums) / 12_000 - 1) < 0.01
    assert found.count() == 242 and found.where("rate is null or rate < 0").count() == 0
    assert mixing.mixing_rates(docs.select("doc_id", "text").limit(0), docs.limit(0), {"a": 1, "b": 3}).collect() == []


def domain_shares(rated, k):
    sums = rated.agg(*[F.sum(F.col("tokens") * F.col("rate") * F.col("memberships")[i]) for i in range(k)]).first()
    return np.array(sums) / sum(sums)


def test_rare_domains_reach_their_targets(spark):
    targets = (0.2, 0.5, 0.15, 0.15)
    for leak in (0.0, 0.02):  # share of each text that counts for every other domain
        rows = [([1 - 3 * leak if i == d else leak for i in range(4)], 100)
                for d, n in enumerate((30, 950, 10, 10)) for _ in range(n)]
        members = spark.createDataFrame(rows, "memberships array<double>, tokens bigint")
        assert np.abs(domain_shares(mixing.fit_rates(members, targets), 4) - targets).max() < 0.005
        grown = mixing.fit_rates(members, targets, keep_all=True)
        assert np.abs(domain_shares(grown, 4) - targets).max() < 0.005
        assert grown.agg(F.min("rate")).first()[0] == 1
    with pytest.warns(UserWarning, match="miss their targets"):
        mixing.fit_rates(spark.createDataFrame([([1.0, 0.0], 5)], members.schema), (1, 1))


def test_copies_are_right_on_average(spark):
    used = spark.range(20_000).select(mixing.copies(F.lit(1.3), F.col("id")).alias("n"))
    low, high, mean = used.agg(F.min("n"), F.max("n"), F.avg("n")).first()
    assert (low, high) == (1, 2) and abs(mean - 1.3) < 0.02
