"""Token ids of whole batches of texts, each distinct word tokenized once per task.

For tokenizers that never join characters across white space, the ids of a text
are the ids of its words one after the other. Words repeat, so the tokenizer
only sees new ones, many at a time, and numpy puts the texts' ids together.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shoplens.llm.text_arrays import text_slices, word_hashes, word_places

#: Words known to a task are forgotten when there are so many, which bounds memory.
KNOWN_WORDS = 2_000_000


class WordTokenizer:
    """Ids of texts by a tokenizer file whose words end at white space and that folds case."""

    def __init__(self, path: str, separator: str = "<|endoftext|>"):
        """``separator`` is one of the tokenizer's special strings; it is put between words to tell their ids apart."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._separator = separator
        self._separator_id = self._tokenizer.token_to_id(separator)
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)  # sorted
        self._starts = np.zeros(0, np.int64)  # of each known word's ids in _ids
        self._lengths = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has."""
        texts = [w.decode() for w in words]
        odd = [i for i, t in enumerate(texts) if "<|" in t]  # may hold special strings
        plain = texts if not odd else ["" if "<|" in t else t for t in texts]
        joined = [self._separator.join(plain[i:i + 500]) for i in range(0, len(plain), 500)]
        runs = []
        for found in self._tokenizer.encode_batch_fast(joined, add_special_tokens=False):
            runs += [np.array(found.ids, np.uint32), np.array([self._separator_id], np.uint32)]
        ids = np.concatenate(runs)
        ends = np.flatnonzero(ids == self._separator_id)
        lengths = np.diff(ends, prepend=-1) - 1
        ids = ids[ids != self._separator_id]
        if odd:
            parts = np.split(ids, np.cumsum(lengths)[:-1])
            for i in odd:
                parts[i] = np.array(self._tokenizer.encode(texts[i], add_special_tokens=False).ids, np.uint32)
            ids, lengths = np.concatenate(parts), np.array([len(p) for p in parts])
        return ids, lengths

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        ids, lengths = self._encode(words)
        starts = len(self._ids) + np.cumsum(lengths) - lengths
        self._ids = np.concatenate([self._ids, ids])
        every = np.concatenate([self._hashes, hashes])
        order = np.argsort(every, kind="stable")
        self._hashes = every[order]
        self._starts = np.concatenate([self._starts, starts])[order]
        self._lengths = np.concatenate([self._lengths, lengths])[order]

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (ids, offsets) for runs of rows in order; null texts count as empty."""
        for _, data, offsets in text_slices(column):
            # Case matters only where a text may hold special strings; the tokenizer folds it anyway.
            whole = data.tobytes()
            hashes, word_starts = word_hashes(data, offsets, lower=b"<|" not in whole)
            distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
            if len(self._hashes) + len(distinct) > KNOWN_WORDS:
                self._forget()
            new = ~np.isin(distinct, self._hashes, assume_unique=True)
            if new.any():
                begins, ends = word_places(data, offsets)
                self._learn(distinct[new], [whole[a:b] for a, b in zip(
                    begins[first[new]].tolist(), ends[first[new]].tolist())])
            at = np.searchsorted(self._hashes, distinct)[which]
            lengths, starts = self._lengths[at], self._starts[at]
            ends = np.cumsum(lengths)
            total = int(ends[-1]) if len(ends) else 0
            places = np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
            yield self._ids[places], np.concatenate([[0], ends])[word_starts]
