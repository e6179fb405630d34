"""Whole batches of texts as flat numpy arrays: bytes, words and word shingles.

Python string objects cost more than the work done on them, so the functions
here read the UTF-8 bytes of an Arrow column directly. Words are runs of bytes
other than space and 0x09-0x0D; those bytes never occur inside a longer UTF-8
character, so the split is exact for any language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Batches are worked on in pieces of about this many bytes, which bounds memory.
SLICE_BYTES = 2_000_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_random = np.random.Generator(np.random.PCG64(7))
_BYTE_CODES = _random.integers(0, 2**63, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows; null texts count as empty.

    A run holds about SLICE_BYTES bytes, or one row that is longer than that.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def _word_begins(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes belong to words, and which of them begin one; a word ends with its text."""
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[1:-1][offsets[1:-1] < len(data)]
    begins[cuts] = inside[cuts]
    return inside, begins


def word_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word and the byte after its last."""
    inside, begins = _word_begins(data, offsets)
    ends = inside & np.append(~inside[1:] | begins[1:], True)[:len(inside)]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word; return the hashes and, per text, where its words start (one more at the end).

    ``lower`` folds A-Z; other letters stay as they are.
    """
    inside, begins = _word_begins(data, offsets)
    starts = np.flatnonzero(begins)
    word_starts = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), word_starts
    letters = data[inside]
    if lower:
        letters = _LOWER[letters]
    firsts = np.flatnonzero(begins[inside])
    lengths = np.diff(np.append(firsts, len(letters)))
    places = np.arange(len(letters)) - np.repeat(firsts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _STEP | np.uint64(1), dtype=np.uint64))
    sums = np.add.reduceat(_BYTE_CODES[letters] * powers[places], firsts)
    return mix(sums + lengths.astype(np.uint64)), word_starts


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int = 5) -> Iterator[np.ndarray]:
    """Yield per text the sorted distinct hashes of its lower-cased word shingles.

    A text with fewer words than a shingle holds gives its whole word sequence
    as one shingle; a text without words gives an empty set.
    """
    hashes, starts = word_hashes(data, offsets)
    rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        rolled = rolled * _STEP + hashes[k:k + len(rolled)]
    rolled = mix(rolled)
    for begin, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if end - begin >= words:
            yield np.unique(rolled[begin:end - words + 1])
        elif end > begin:
            short = np.uint64(end - begin)
            for value in hashes[begin:end]:
                short = mix(np.array([short], np.uint64) * _STEP + value)[0]
            yield np.array([short], np.uint64)
        else:
            yield np.zeros(0, np.uint64)
