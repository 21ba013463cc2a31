"""Vectorised word boundaries and hashes over the byte buffer of an Arrow column.

Python tasks that look at every word of a corpus work on whole batches here:
one numpy pass finds the words of all texts, another hashes them, so no Python
object is made for a word.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
# ASCII punctuation that also ends a word when texts are read for their vocabulary.
PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())

_SEGMENT = 1 << 20  # bytes hashed at a time; bounds the memory of the prefix sums
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass
class Words:
    """All words of a batch of texts, in order: byte range and row of each."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    rows: int

    def per_row(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.rows)


def buffer_of(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(column, separators: bytes = SPACES) -> Words:
    """Maximal runs of bytes that are no ``separators``, never across two rows."""
    data, offsets = buffer_of(column)
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    inside = inside[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    return Words(data, start, end, row, len(offsets) - 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; ``start`` and ``end`` must not decrease."""
    out = np.empty(len(start), np.uint64)
    values, i = _byte_values(), 0
    while i < len(start):
        base = start[i]
        j = max(i + 1, int(np.searchsorted(end, base + _SEGMENT, side="right")))
        size = int(end[j - 1] - base)
        room = max(_SEGMENT, size) + 1
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[base:base + size]] * _powers(_BASE, room)[:size], out=sums[1:])
        a, b = start[i:j] - base, end[i:j] - base
        out[i:j] = (sums[b] - sums[a]) * _powers(_INVERSE, room)[a] + (b - a).astype(np.uint64)
        i = j
    return mix(out)


def hash_words(words: Words) -> np.ndarray:
    return hash_ranges(words.data, words.start, words.end)


def distinct(values: np.ndarray) -> np.ndarray:
    """Distinct values in order; sorting integers is several times as fast as ``np.unique``."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])[:len(values)]]


def hash_windows(word_hashes: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size`` consecutive words of one row, and where each window starts."""
    n = len(word_hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(n, np.uint64)
    for t in range(size):
        out *= np.uint64(_BASE)
        out += word_hashes[t:t + n]
    at = np.flatnonzero(row[:n] == row[size - 1:])
    return mix(out[at]), at


@lru_cache(maxsize=1)
def _lower() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def lower(data: np.ndarray) -> np.ndarray:
    """Lower case of A-Z and of the accented Latin-1 capitals in UTF-8 bytes."""
    data = _lower()[data]
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    accented = accented[(data[accented] >= 0x80) & (data[accented] <= 0x9E) & (data[accented] != 0x97)]
    data[accented] += 0x20
    return data


def slices(batch: pa.RecordBatch | pa.Table, column: str = "text", most_bytes: int = 4_000_000):
    """Consecutive rows of a batch with about ``most_bytes`` of text, or of other bytes, each."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False) if batch.num_rows else []
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end
