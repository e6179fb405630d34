"""Fingerprints, chat formatting and quality rules against plain Python versions."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from shoplens.llm import fingerprints
from shoplens.llm.chat_format import ChatTemplate, format_conversations, loss_text, read_turns
from shoplens.llm.quality_rules import rate_documents


def test_fingerprints_ignore_order_and_follow_edits(spark):
    # Made-up paragraphs.
    whole, turned, part = "one two\nthree\nthree\nfour five six", "three\nfour five six\none two\nthree", "one two\nthree"
    row = spark.createDataFrame([(whole, turned, part, "three\nfour five six", None, "")],
                                "a string, b string, c string, d string, e string, f string")
    p = {c: fingerprints.fingerprint(F.col(c)) for c in row.columns}
    found = row.select(
        (p["a"] == p["b"]).alias("turned"), (p["a"] == p["c"]).alias("other"),
        fingerprints.same_paragraphs(fingerprints.add(p["c"], p["d"]), p["a"]).alias("added"),
        fingerprints.same_paragraphs(fingerprints.remove(p["a"], p["d"]), p["c"]).alias("removed"),
        (p["e"] == p["f"]).alias("null")).first()
    assert tuple(found) == (True, False, True, True, True)


def test_likeness_follows_shared_words(spark):
    pick = random.Random(6)
    words = [f"w{pick.randrange(10 ** 6)}" for _ in range(1600)]
    half = words[:800] + [f"v{pick.randrange(10 ** 6)}" for _ in range(800)]
    other = [f"u{pick.randrange(10 ** 6)}" for _ in range(1600)]
    row = spark.createDataFrame([tuple(map(" ".join, (words, half, other)))], "a string, b string, c string")
    p = {c: fingerprints.fingerprint(F.col(c)) for c in row.columns}
    same, near, far = row.select(*[fingerprints.likeness(p["a"], p[c]) for c in "abc"]).first()
    assert same == 1 and 0.3 < near < 0.7 and far < 0.3


def test_likeness_survives_a_word_put_in_near_the_start(spark):
    words = [f"w{i}" for i in range(400)]
    row = spark.createDataFrame([(" ".join(words), " ".join([*words[:2], "new", *words[2:]]))], "a string, b string")
    near = row.select(fingerprints.likeness(*[fingerprints.fingerprint(F.col(c)) for c in "ab"])).first()[0]
    assert near > 0.9


def shared_runs(left, right):
    """Exact share of runs of up to four words that two texts have in common, repeats counted."""
    def runs(text):
        lines = [[w for w in line.split(" ") if w] for line in text.split("\n")]
        return Counter(tuple(line[i:i + 4]) for line in lines for i in range(len(line)))

    a, b = runs(left), runs(right)
    return 2 * (a & b).total() / (a.total() + b.total())


def test_likeness_counts_repeats_as_often_as_they_occur(spark):
    pick = random.Random(16)

    def fresh(n):
        return " ".join(f"w{pick.randrange(10 ** 6)}" for _ in range(n))

    lines = "\n".join(["an equal line in both of them"] * 30)
    base = fresh(900)
    pairs = [(f"{fresh(500)}\n{lines}", f"{lines}\n{fresh(500)}"), ("x " * 8195, "x " * 8100), ("x " * 8195, "y " * 8195),
             (base, base + " " + fresh(300)), (fresh(700), fresh(700)), (lines, f"{lines}\n{lines}")]
    rows = spark.createDataFrame(pairs, "a string, b string")
    near = rows.select("a", "b", fingerprints.likeness(*[fingerprints.fingerprint(F.col(c)) for c in "ab"]).alias("near"))
    for r in near.collect():
        exact = shared_runs(r.a, r.b)
        assert abs(r.near - exact) < 0.03 + 3 * (1 - exact ** 2) / 60 ** 0.5


def test_quality_of_capitals_and_columns_with_any_name(spark):
    text = "THE CAT SAT ON THE MAT AND LOOKED AT EVERY BIRD THAT CAME TO SING IN A TREE BY THE OLD GREY BARN "
    text += "WHILE WE WALKED PAST IT WITH OUR BAGS FULL OF BREAD, CHEESE, APPLES FROM A SHOP AND SOME MILK FOR HER TWO CHILDREN"
    docs = spark.createDataFrame([(1, text, "own")], "doc_id bigint, text string, _m string")
    row = rate_documents(docs).first()
    assert row._m == "own" and "stop_words" not in row.failed_rules
    assert rate_documents(docs.limit(0)).collect() == []


def test_fingerprints_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "text string")
    assert empty.select(fingerprints.fingerprint(F.col("text"))).collect() == []


def test_chats_read_back_whatever_they_say(spark):
    pick = random.Random(7)
    template = ChatTemplate()
    # Made-up turns from pieces of control strings.
    bits = [*template.controls(), "<|im_end", "\\", "|>", "<", "[", "hello", " ", "\n", "é"]
    rows = [(conv, turn, pick.choice(["user", "assistant", "assistant", "system"]),
             "".join(pick.choice(bits) for _ in range(pick.randrange(6)))) for conv in range(60) for turn in range(7)]
    rows += [(90, 1, None, None), (None, 1, "assistant", "no id"), (90, 1, None, None)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").withColumn("segments", F.lit(1))
    done = format_conversations(turns).select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), loss_text(F.col("segments")).alias("loss"))
    found = {r.conv_id: ([tuple(t) for t in r.turns], r.loss) for r in done.collect()}
    expected = {}
    for conv, turn, role, text in rows:
        expected.setdefault(conv, []).append((turn, role or "", text or ""))
    for conv, own in expected.items():
        own = [t[1:] for t in sorted(own)]
        assert found[conv] == (own, "".join(text for role, text in own if role == "assistant"))
    assert format_conversations(turns.limit(0)).collect() == []


def test_quality_measures_match_plain_python(spark):
    pick = random.Random(8)
    bits = ["the", "a", "of", "word", "x#", "$5", "\n", "\n", "\t", " ", "é", "repeat it again and again"]
    texts = [" ".join(pick.choice(bits) for _ in range(pick.randrange(60))) for _ in range(200)] + [None, "", "\n\n"]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id int, text string, kept string")
    word = re.compile(r"[^\x20\x09-\x0D]+")
    for row in rate_documents(docs).collect():
        text = row.text or ""
        words = word.findall(text)
        lines = [line for line in text.split("\n") if word.search(line)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row.kept and row.base_failed)
