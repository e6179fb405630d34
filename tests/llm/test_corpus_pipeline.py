"""Every pipeline stage as it is wired: odd rows, columns with names that stages use, and an empty table."""

import os

import pytest

import corpus_pipeline
from compare import data_root

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, score string, rate string, "
          "copy string, others string, node string, label string")
PROSE = ("The committee met in the old library to discuss how the new bridge would change traffic near the market, "
         "and most of those who spoke were in favour of the plan. Nobody knew what it would cost in the end. ")


def row(doc_id, text, lang="en"):
    return (doc_id, text, lang, "web", None if text is None else len(text), "s", "r", "c", "o", "n", "l")


@pytest.fixture(scope="module")
def docs(spark):
    other = PROSE.replace("bridge", "harbour").replace("library", "theatre").replace("traffic", "prices")
    rows = [row(1, PROSE * 3), row(2, PROSE * 3 + "And so on."), row(3, None), row(4, ""), row(5, other * 2, "fr"),
            row(5, other * 2, "fr"), row(None, "one text without an id"), row(None, "one text without an id"),
            row(6, "Made up for this test: write to jane@example.com today.", None)]
    return spark.createDataFrame(rows, SCHEMA)


def stage(name):
    return dict(corpus_pipeline.STAGES)[name]


def test_quality_keeps_rows_as_they_are(spark, docs):
    kept = stage("quality")(spark, docs, data_root("sf0.01"))
    assert kept.columns == docs.columns
    assert set(kept.collect()) <= set(docs.collect()) and {1, 2, 5} <= {r.doc_id for r in kept.collect()}


def test_one_near_duplicate_stays(spark, docs):
    kept = stage("near_duplicates")(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 4, 5, 6]
    assert set(kept.collect()) <= set(docs.collect())


def test_personal_data_is_masked(spark, docs):
    masked = {r.doc_id: r for r in stage("personal_data")(spark, docs, "").collect()}
    assert "jane@example.com" not in masked[6].text and masked[6].n_chars == len(masked[6].text)
    assert masked[1].text == PROSE * 3 and masked[3].text is None and masked[4].text == ""


def test_mixing_loses_nothing(spark, docs):
    mixed = stage("mixing")(spark, docs, "")
    assert mixed.columns == docs.columns
    assert set(mixed.collect()) == set(docs.collect()) and mixed.count() >= docs.count()


def test_packing_takes_every_document(spark, docs):
    pieces = stage("packing")(spark, docs, "").collect()
    assert sorted((p.doc_id or 0) for p in pieces) == [0, 0, 1, 2, 3, 4, 5, 5, 6]


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_empty_table(spark, docs, name):
    assert stage(name)(spark, docs.limit(0), data_root("sf0.001")).collect() == []


def test_whole_run(spark):
    pieces = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert pieces.count() > 0 and {"doc_id", "sequence_id", "offset"} <= set(pieces.columns)
