"""Text operators applied to whole tables: functions of (spark, folder of the tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (filter_audit, html_text, license_scan, mixing, ngram_join, packing, personal_data,
                          quality_model, quality_rules, sliced_search)

#: Share of all words that each language should have in a training corpus.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15}


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def rated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text measures and whether the quality rules keep it."""
    return quality_rules.rate_documents(documents(spark, sf_dir).select("doc_id", "text")).drop("text")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return html_text.extract_text(pages).select(
        "page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = personal_data.find_personal_data(documents(spark, sf_dir).select("doc_id", "text"))
    base = personal_data.KINDS[:4]

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def only(*kinds: str):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *[F.size(only(kind)).cast("bigint").alias(f"n_{kind}") for kind in base],
        F.sha2(listed(only(*base)).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the smallest doc_id among its near duplicates."""
    return ngram_join.link_documents(documents(spark, sf_dir))


def rate_documents(docs: DataFrame, keep_all: bool = False) -> DataFrame:
    """Language memberships and sampling rates of (doc_id, text, domain); the domains are the labels to learn from."""
    return mixing.mixing_rates(docs.select("doc_id", "text"), docs, LANGUAGE_WEIGHTS, keep_all)


def mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often to use every document so that languages reach their target weights."""
    return rate_documents(documents(spark, sf_dir).select("doc_id", "text", F.col("lang").alias("domain")))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices in every document."""
    return license_scan.find_licenses(documents(spark, sf_dir).select("doc_id", "text")).drop("text")


def tokenizer_path() -> str:
    """The tokenizer for packing, in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return packing.pack_documents(documents(spark, sf_dir), tokenizer_path())


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; labels of the held-out fold are not learned from."""
    docs = documents(spark, sf_dir).select("doc_id", "text")
    model = quality_model.train_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_model.score_documents(docs, model).select(
        "doc_id", quality_model.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    return sliced_search.best_matches(vectors.where("vec_id % 100 = 0"), vectors)


def audited_filters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document filter removes per language, at every step of every order."""
    docs = documents(spark, sf_dir).select("doc_id", "text", F.col("lang").alias("part"))
    return filter_audit.audit_filters(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
