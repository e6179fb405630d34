"""Sampling rates that bring a corpus to target weights of its domains.

A document need not belong to one domain only. A classifier learned from a table
of labelled texts predicts how likely each domain is, and a document counts for
every domain by that share. Rates are fitted so that the expected tokens of each
domain meet its target: projected gradient descent on the squared gaps, starting
from a rate of 1 for every document and never going below a least rate. Steps are
scaled by the curvature, so that a rare domain moves as fast as a common one.

A gradient step needs only the domains' totals, so each round is one pass that
sums a few numbers per domain. All the driver keeps is one row of domain numbers
per round, from which every document's rate follows.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text_arrays import text_slices, word_hashes
from shoplens.session import ensure_checkpoint_dir

#: Words are counted in this many hashed bins.
BINS = 2**14


@dataclass(frozen=True)
class DomainModel:
    """Naive Bayes over hashed words: ``weights`` has a row of log probabilities per domain, ``prior`` one number."""

    domains: tuple[str, ...]
    weights: np.ndarray
    prior: np.ndarray


def _bins(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bin of every word, first word of every text) for runs of rows."""
    for first, data, offsets in text_slices(batch["text"]):
        hashes, starts = word_hashes(data, offsets)
        yield first, (hashes & np.uint64(BINS - 1)).astype(np.int64), starts


def _count_bins(batches: Iterator[pa.RecordBatch], domains: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    """A task's word counts per domain and bin."""
    counts = np.zeros((len(domains), BINS), np.int64)
    for batch in batches:
        place = np.array([domains.index(d) for d in batch["domain"].to_pylist()], np.int64)
        for first, bins, starts in _bins(batch):
            rows = np.repeat(place[first:first + len(starts) - 1], np.diff(starts))
            counts += np.bincount(rows * BINS + bins, minlength=counts.size).reshape(counts.shape)
    rows, bins = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(bins), pa.array(counts[rows, bins])],
                                     ["domain", "bin", "count"])


def learn_domains(labelled: DataFrame, domains: tuple[str, ...]) -> DomainModel:
    """Learn to tell ``domains`` apart from all rows of ``labelled`` (text, domain) that name one of them."""
    known = labelled.where(F.col("domain").isin(*domains)).select("text", "domain")
    found = (known.mapInArrow(partial(_count_bins, domains=domains), "domain bigint, bin bigint, count bigint")
             .groupBy("domain", "bin").agg(F.sum("count").alias("count")).toArrow())  # BINS rows a domain at most
    counts = np.full((len(domains), BINS), 0.5)
    counts[found["domain"].to_numpy(), found["bin"].to_numpy()] += found["count"].to_numpy()
    totals = counts.sum(1, keepdims=True)
    return DomainModel(domains, np.log(counts / totals), np.full(len(domains), -np.log(len(domains))))


def _memberships(batches: Iterator[pa.RecordBatch], model: DomainModel, smoothing: float) -> Iterator[pa.RecordBatch]:
    table = np.ascontiguousarray(model.weights.T)
    for batch in batches:
        shares, tokens = [np.zeros((0, len(model.domains)))], [np.zeros(0, np.int64)]
        for _, bins, starts in _bins(batch):
            each = np.diff(starts)
            scores = np.tile(model.prior, (len(each), 1))
            full = each > 0
            if full.any():
                means = np.add.reduceat(table[bins], starts[:-1][full]) / each[full, None]
                # Words of a text are not independent; their evidence counts as that of so many words at most.
                scores[full] += means * np.minimum(each[full, None], smoothing)
            scores = np.exp(scores - scores.max(1, keepdims=True))
            shares.append(scores / scores.sum(1, keepdims=True))
            tokens.append(each)
        rows = np.concatenate(shares)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(model.domains)),
                                         pa.array(rows.ravel()))
        kept = [name for name in batch.schema.names if name not in ("memberships", "tokens", "text")]
        yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), lists, pa.array(np.concatenate(tokens))],
                                         [*kept, "memberships", "tokens"])


def domain_memberships(docs: DataFrame, model: DomainModel, smoothing: float = 30.0) -> DataFrame:
    """Replace ``text`` by ``memberships``, the share of each domain, and ``tokens``, its number of words."""
    schema = (docs.drop("text", "memberships", "tokens")
              .withColumn("memberships", F.array(F.lit(0.0))).withColumn("tokens", F.lit(0).cast("bigint")).schema)
    return docs.mapInArrow(partial(_memberships, model=model, smoothing=smoothing), schema)


def _rate(memberships: Column, steps: list[np.ndarray], least: float) -> Column:
    """Rate after all gradient steps so far: each adds the step of every domain by its share, and none goes below ``least``."""
    if not steps:
        return F.lit(1.0)
    table = F.array(*[F.array(*[F.lit(float(x)) for x in step]) for step in steps])

    def after(rate: Column, step: Column) -> Column:
        moved = F.aggregate(F.zip_with(memberships, step, lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
        return F.greatest(F.lit(least), rate + moved)

    return F.aggregate(table, F.lit(1.0), after)


def fit_rates(members: DataFrame, targets: tuple[float, ...], tolerance: float = 0.002,
              keep_all: bool = False) -> DataFrame:
    """Add ``rate``, the number of times each row should be used, so that domains reach their ``targets``.

    ``members`` has ``memberships`` and ``tokens``. Targets are weights in the
    order of the memberships; they are scaled to the tokens that there are, so the
    corpus keeps its size. With ``keep_all`` no rate is below 1, and the corpus
    grows until its most overfull domain is no more than its target.

    Fitting stops when all domains are within ``tolerance`` of all tokens. If
    rounds no longer bring them closer, as when a domain has no texts, a warning
    names the gaps that remain. Rows without words keep the rate that their
    memberships give and count for nothing. If there are no tokens at all, every
    rate is 1.
    """
    k = len(targets)
    weights = np.array(targets, float) / sum(targets)
    least = 1.0 if keep_all else 0.0
    steps: list[np.ndarray] = []
    curve, size, gaps_before = None, 0.0, []
    while True:
        share = [F.get("memberships", F.lit(i)) for i in range(k)]
        used = members.withColumn("rate", _rate(F.col("memberships"), steps, least)).select("memberships", "tokens", "rate")
        sums = [F.sum(F.col("tokens") * F.col("rate") * share[i]) for i in range(k)]
        if curve is None:  # how much a step in one domain moves another; the same in every round
            sums += [F.sum(F.col("tokens") * share[i] * share[j]) for i in range(k) for j in range(k)]
            sums.append(F.sum("tokens"))
        found = np.array([x or 0.0 for x in used.agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).first()], float)
        if curve is None:
            curve, size = found[k:-1].reshape(k, k), found[-1]
            if not size:
                break
        if keep_all:
            size = max(size, (found[:k][weights > 0] / weights[weights > 0]).max())
        gaps = weights * size - found[:k]
        worst = np.abs(gaps).max() / size
        if worst <= tolerance:
            break
        if len(gaps_before) >= 5 and worst > 0.99 * gaps_before[-5]:
            warnings.warn(f"domains miss their targets by {np.round(gaps / size, 4).tolist()} of all tokens", stacklevel=2)
            break
        gaps_before.append(worst)
        steps.append(np.linalg.pinv(curve, rcond=1e-6, hermitian=True) @ gaps)
    return members.withColumn("rate", _rate(F.col("memberships"), steps, least))


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float],
                 keep_all: bool = False) -> DataFrame:
    """Domain memberships, words and sampling rate of every document.

    ``docs`` needs ``text``, which is not returned; all other columns are, but
    for ones named memberships, tokens or rate. ``labelled`` has text and domain,
    ``targets`` the weight of each domain. Null and empty texts belong to all
    domains alike. Repeated rows are rated each by itself, with the same result.
    An empty table gives no rows. ``keep_all`` is as for ``fit_rates``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    domains = tuple(sorted(targets))
    members = domain_memberships(docs.drop("rate"), learn_domains(labelled, domains)).checkpoint()
    return fit_rates(members, tuple(targets[d] for d in domains), keep_all=keep_all)


def copies(rate: Column, *key: Column) -> Column:
    """Whole number of times to use a row: the rate rounded up or down by a hash of ``key``, right on average."""
    chance = F.pmod(F.xxhash64(*key), F.lit(1_000_003)) / 1_000_003
    return F.floor(rate + chance).cast("int")
