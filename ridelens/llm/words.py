"""Words of many texts at once, as Arrow and numpy arrays.

A word is a run of characters other than the six ASCII white-space
characters. Texts come in Arrow batches from ``mapInArrow``; working on
slices of a few megabytes keeps the memory of a task bounded whatever the
batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def as_texts(column: pa.Array) -> pa.Array:
    """The column as large strings, null as the empty text."""
    return pc.fill_null(column.cast(pa.large_string()), "")


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges holding at most ``limit`` bytes of text each; a longer text stands alone."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, stop
        start = stop


def split_words(texts: pa.Array, lower: bool = True) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and the number of words of each text.

    ``lower`` turns A-Z into a-z and leaves every other character alone.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words = lists.flatten()
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    full = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    if not full.all():
        owner = np.repeat(np.arange(len(counts)), counts)
        counts = np.bincount(owner[full], minlength=len(counts)).astype(np.int64)
        words = words.filter(pa.array(full))
    return words, counts


def coded_words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Codes of all words in order, the distinct words they stand for, and each text's word count."""
    words, counts = split_words(texts, lower)
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary, counts


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    data = words.cast(pa.large_string())
    if not len(data):
        return np.empty(0, np.uint64)
    buffers = data.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[data.offset:data.offset + len(data) + 1]
    raw = np.frombuffer(buffers[2], np.uint8)[offsets[0]:offsets[-1]] if buffers[2] else np.empty(0, np.uint8)
    lengths = np.diff(offsets)
    at = offsets - offsets[0]
    return running_hash(raw)(at[:-1], at[1:], lengths.astype(np.uint64))


def running_hash(raw: np.ndarray, counted: np.ndarray | None = None):
    """A function that hashes parts of ``raw`` by their starts and ends; bytes not ``counted`` only take up room."""
    # A polynomial over the bytes, as differences of running sums: each byte is
    # weighed by a power of an odd number, and the power of the start is undone.
    powers, inverse = _powers(len(raw) + 1)
    terms = (raw.astype(np.uint64) + np.uint64(1)) * powers[:len(raw)]
    if counted is not None:
        terms *= counted
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
    return lambda start, end, salt=np.uint64(0): mix((sums[end] - sums[start]) * inverse[start] + salt)


_BASE = 0x9E3779B97F4A7C15
_TABLES: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse modulo 2**64, kept between calls."""
    if not _TABLES or len(_TABLES[0]) < n:
        size = max(n, 1 << 16)
        _TABLES[:] = [
            np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))
            for base in (_BASE, pow(_BASE, -1, 1 << 64))
        ]
    return _TABLES[0], _TABLES[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a hash."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
