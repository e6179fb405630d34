"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder of the tables), works on all documents that
the stage before it kept, and returns documents with the columns they came with.
The last one returns the pieces of the packed sequences. Between stages the
documents are written as Parquet in the session's shared folder, so a lost
executor costs no more than the stage it was working on.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import jobs, mixing, packing, personal_data, quality_model
from shoplens.llm.ngram_join import link_documents
from shoplens.session import shared_path

#: Documents with a lower quality score are left out.
LEAST_QUALITY = 0.3


def _aside(docs: DataFrame) -> DataFrame:
    """Put all columns but doc_id and text into one, ``others``, so that a stage's own columns never clash with them."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")]).alias("others"))


def _as_in(docs: DataFrame, held: DataFrame) -> DataFrame:
    """Bring the columns that ``_aside`` put away back to their places in ``docs``."""
    return held.select(*[c if c in ("doc_id", "text") else F.col("others")[c].alias(c) for c in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = quality_model.train_on_labels(jobs.documents(spark, sf_dir), labels)
    return _as_in(docs, quality_model.score_documents(_aside(docs), model).where(F.col("score") >= LEAST_QUALITY))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates; of equal rows, one.

    Documents without an id cannot be told apart by it; of those, one of each text stays.
    """
    linked = link_documents(docs, count=False)
    first = linked.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    known = docs.where("doc_id is not null").join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    unnamed = docs.where("doc_id is null").dropDuplicates(["text"])
    return known.select(*docs.columns).unionByName(unnamed)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind; ``n_chars`` follows the new text."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Use documents as often as their rates say, so that languages reach their target weights.

    No rate is below 1. So no document is lost, and those of scarce languages are
    repeated as often as it takes.
    """
    rated = jobs.rate_documents(docs.select("doc_id", "text", F.col("lang").alias("domain")), keep_all=True)
    rates = rated.groupBy("doc_id").agg(F.max("rate").alias("rate"))
    used = _aside(docs).join(rates, "doc_id", "left")
    times = F.greatest(F.lit(1), F.coalesce(mixing.copies(F.col("rate"), F.col("doc_id")), F.lit(1)))
    return _as_in(docs, used.withColumn("copy", F.explode(F.sequence(F.lit(1), times))))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_to_targets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each run writes to a new folder."""
    folder = shared_path(spark, "corpus", uuid.uuid4().hex)
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(os.path.join(folder, name))
        docs = spark.read.parquet(os.path.join(folder, name))
    return docs
