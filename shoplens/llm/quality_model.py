"""Document quality by attention over passages (multiple-instance learning).

Labels say whether a whole document is good, not which part makes it so. Every
passage of a document is encoded as a vector of measures of its characters and
words. A gated attention layer weighs the passages, and the weighted mean is
scored. Both layers are learned together from document labels.

The model is small: it is trained on a bounded sample of labelled documents and
then applied by all tasks to whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text_arrays import text_slices, word_hashes, word_places

#: Words per passage; the last passage of a text may be shorter.
PASSAGE_WORDS = 100
#: Passages that a model learns from in one document.
MOST_PASSAGES = 40

_SYMBOLS = b"#*$%&|<>@_=+~^\\/{}[]"
_ENDS = b".!?"
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", _ENDS, b",;:", b"!", b"|", b"'\"()-",
            _SYMBOLS, bytes(range(128, 256))]
_TABLE = np.zeros((256, len(_CLASSES)), np.float32)
for _k, _chars in enumerate(_CLASSES):
    _TABLE[list(_chars), _k] = 1

N_FEATURES = 2 * len(_CLASSES) + 8


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of runs of rows that begin at ``starts``."""
    return np.add.reduceat(values, starts, axis=0)


def encode_passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode every passage of a run of texts: (passages x N_FEATURES, first passage of each text and the end).

    A text without words is one passage of zeros but for its last feature.
    """
    hashes, starts = word_hashes(data, offsets)
    begins, ends = word_places(data, offsets)
    n_words = np.diff(starts)
    n_passages = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    bounds = np.concatenate([[0], np.cumsum(n_passages)])
    result = np.zeros((int(bounds[-1]), N_FEATURES), np.float32)
    result[bounds[:-1][n_words == 0], -1] = 1
    if not len(hashes):
        return result, bounds
    text_of = np.repeat(np.arange(len(n_words)), n_words)
    passage = bounds[text_of] + (np.arange(len(hashes)) - starts[text_of]) // PASSAGE_WORDS
    firsts = np.flatnonzero(np.append(True, passage[1:] != passage[:-1]))
    rows = passage[firsts]
    words = np.diff(np.append(firsts, len(hashes))).astype(np.float32)[:, None]
    letters = (ends - begins).astype(np.float32)[:, None]
    chars = _sums(letters, firsts)
    width = len(_CLASSES)

    edges = np.append(begins[firsts], len(data))
    counts = np.empty((len(firsts), width), np.float32)
    for k in range(width):  # one class at a time keeps memory at a few bytes per byte of text
        counts[:, k] = np.add.reduceat(_TABLE[data, k], edges[:-1])
    result[rows, :width] = counts / np.maximum(chars, 1)
    last = _TABLE[data[ends - 1]]
    result[rows, width:2 * width] = _sums(last, firsts) / words

    repeated = np.zeros(len(hashes), np.float32)
    repeated[1:] = (hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1])
    order = np.lexsort((hashes, passage))
    again = np.zeros(len(hashes), np.float32)
    again[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (passage[order[1:]] == passage[order[:-1]])
    upper = _TABLE[data[begins], 0]
    shape = [chars / words / 10, _sums(letters ** 2, firsts) / words / 100, _sums(repeated[:, None], firsts) / words,
             _sums(again[:, None], firsts) / words, _sums(upper[:, None], firsts) / words,
             _sums((letters == 1).astype(np.float32), firsts) / words, np.log1p(words) / 5]
    result[rows, 2 * width:-1] = np.hstack(shape)
    return result, bounds


@dataclass(frozen=True)
class AttentionModel:
    """``weights``: v, u and w of the gated attention, then h, c and b of the scorer; ``mean``, ``scale`` of features."""

    weights: tuple[np.ndarray, ...]
    mean: np.ndarray
    scale: np.ndarray

    def score(self, passages: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability that each text is good."""
        return _forward(self.weights, self.scaled(passages), bounds)[0]

    def scaled(self, passages: np.ndarray) -> np.ndarray:
        return np.clip((passages - self.mean) / self.scale, -20, 20)


def _forward(weights: tuple[np.ndarray, ...], x: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    v, u, w, h, c, b = weights
    starts, each = bounds[:-1], np.diff(bounds)
    hidden = np.tanh(x @ h)
    bent, gate = np.tanh(x @ v), 1 / (1 + np.exp(-(x @ u)))
    raw = (bent * gate) @ w
    raw = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), each))
    attention = raw / np.repeat(np.add.reduceat(raw, starts), each)
    mean = np.add.reduceat(hidden * attention[:, None], starts)
    score = 1 / (1 + np.exp(-np.clip(mean @ c + b[0], -30, 30)))
    return score, hidden, bent, gate, attention, mean


def _gradients(weights: tuple[np.ndarray, ...], x: np.ndarray, bounds: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean log loss."""
    v, u, w, h, c, b = weights
    score, hidden, bent, gate, attention, mean = _forward(weights, x, bounds)
    each = np.diff(bounds)
    error = (score - y) / len(y)
    wide = np.repeat(error, each)
    to_attention = wide * (hidden @ c - np.repeat(mean @ c, each)) * attention
    to_hidden = (wide * attention)[:, None] * c * (1 - hidden ** 2)
    to_gated = to_attention[:, None] * w
    return [x.T @ (to_gated * gate * (1 - bent ** 2)), x.T @ (to_gated * bent * gate * (1 - gate)),
            (bent * gate).T @ to_attention, x.T @ to_hidden, mean.T @ error, np.array([error.sum()])]


def train(passages: np.ndarray, bounds: np.ndarray, labels: np.ndarray, width: int = 16, epochs: int = 40,
          batch: int = 128, rate: float = 0.01, seed: int = 1) -> AttentionModel:
    """Fit the model to document labels (0 or 1) by Adam with a small weight decay."""
    random = np.random.default_rng(seed)
    n = passages.shape[1]
    sizes = ((n, width), (n, width), (width,), (n, width), (width,), (1,))
    weights = [random.normal(0, 0.1, size) for size in sizes]
    mean, scale = passages.mean(0), np.maximum(passages.std(0), 0.01)
    x = np.clip((passages - mean) / scale, -20, 20)
    first, second = [np.zeros(s) for s in sizes], [np.zeros(s) for s in sizes]
    step = 0
    for epoch in range(epochs):
        order = random.permutation(len(labels))
        pace = rate * (1 - epoch / epochs)
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            each = bounds[chosen + 1] - bounds[chosen]
            own = np.concatenate([[0], np.cumsum(each)])
            rows = np.arange(own[-1]) + np.repeat(bounds[chosen] - own[:-1], each)
            step += 1
            for k, g in enumerate(_gradients(tuple(weights), x[rows], own, labels[chosen])):
                g = g + 1e-4 * weights[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                weights[k] = weights[k] - pace * (first[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return AttentionModel(tuple(weights), mean, scale)


def train_on(labelled: DataFrame, documents: int = 12_000, passages: int = 60_000) -> AttentionModel:
    """Train on a table of (text, label); rows without a label are left out.

    Texts are encoded where they are. At most ``documents`` of them, chosen by a
    hash of the text, reach the driver, and of these as many as have so many
    ``passages`` in all. A long document gives MOST_PASSAGES of its passages,
    evenly spaced. Without any label the model gives 0.5 for every text.
    """
    known = labelled.where("label is not null").select(
        F.xxhash64("text").alias("key"), "text", F.col("label").cast("double").alias("label"))
    encoded = (known.mapInArrow(_encode_labelled, "key bigint, label double, passages binary")
               .orderBy("key", "label", "passages").limit(documents).toArrow())
    parts, labels, total = [], [], 0
    for own, label in zip(encoded["passages"].to_pylist(), encoded["label"].to_pylist()):
        part = np.frombuffer(own, np.float32).reshape(-1, N_FEATURES)
        total += len(part)
        if total > passages:
            break
        parts.append(part)
        labels.append(label)
    if not parts:
        parts, labels = [np.zeros((1, N_FEATURES), np.float32)], [0.5]
    bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    return train(np.concatenate(parts), bounds, np.array(labels))


def _encode_labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for _, data, offsets in text_slices(batch["text"]):
            passages, bounds = encode_passages(data, offsets)
            for at, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                taken = np.linspace(at, end - 1, min(end - at, MOST_PASSAGES)).astype(np.int64)
                found.append(passages[taken].tobytes())
        yield pa.RecordBatch.from_arrays([batch["key"], batch["label"], pa.array(found, pa.binary())],
                                         ["key", "label", "passages"])


def _score(batches: Iterator[pa.RecordBatch], model: AttentionModel, text: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [model.score(*encode_passages(data, offsets)) for _, data, offsets in text_slices(batch[text])]
        kept = [name for name in batch.schema.names if name != "score"]
        yield pa.RecordBatch.from_arrays(
            [*(batch[name] for name in kept), pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64())],
            [*kept, "score"])


def score_documents(docs: DataFrame, model: AttentionModel, text: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, to every row of ``docs``; a column of that name is replaced.

    Null, empty and blank texts get the score of a text without words.
    """
    schema = docs.drop("score").withColumn("score", F.lit(0.0)).schema
    return docs.mapInArrow(partial(_score, model=model, text=text), schema)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document belongs to the fold that is never trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def train_on_labels(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> AttentionModel:
    """Train on at most ``sample`` labels outside the held-out fold, chosen by a hash of doc_id.

    ``labels`` has doc_id and quality; no texts are moved.
    """
    doc_id = F.col("doc_id")
    known = labels.where(F.col("quality").isNotNull() & doc_id.isNotNull() & ~held_out(doc_id))
    chosen = known.select("doc_id", F.col("quality").alias("label")).orderBy(F.xxhash64("doc_id"), "label").limit(sample)
    return train_on(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), 2 * sample)
