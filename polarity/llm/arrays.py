"""Vectorised access to the texts of an Arrow batch: bytes, words and shingles as numpy arrays.

Hashes are 64-bit and depend on nothing but the text, so every task and every
retry of a task computes the same values.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; the numpy arrays of a slice take about 60 times as much.
SLICE_BYTES = 1_000_000
SHINGLE_WORDS = 5
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random value for each byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_WORD_FACTORS = mix(np.arange(1001, 1001 + SHINGLE_WORDS, dtype=np.uint64) * _STEP) | np.uint64(1)
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        made = []
        for factor in (_BASE, inverse):
            column = np.full(max(n, SLICE_BYTES + 1), factor)
            column[0] = 1
            made.append(np.multiply.accumulate(column))
        _powers = (made[0], made[1])
    return _powers[0][:n], _powers[1][:n]


def slices(batches: Iterable[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``limit`` text bytes (one row at least).

    ``text`` names the column of the texts, or one that holds their sizes.
    """
    for batch in batches:
        column = batch.column(text)
        sizes = column if pa.types.is_integer(column.type) else pc.binary_length(column)
        sizes = pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends, start = np.cumsum(sizes), 0
        while start < len(sizes):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()  # workers are used again, next to others of the same executor


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows end to end, and where each row starts (one entry more than rows). Null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, from one running sum over the data."""
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of non-white bytes, and the first word of each row (one entry more than rows)."""
    solid = np.zeros(len(data) + 1, bool)
    solid[:-1] = ~WHITE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True  # a row's end is the next row's start: words never cross rows
    before = np.zeros(len(data) + 1, bool)
    before[1:] = solid[:-1]
    starts = np.flatnonzero(solid & (first | ~before))
    ends = np.flatnonzero(before & (first | ~solid))
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the five-word shingles of each row in text order, and each row's first one.

    A-Z count as a-z. A row with one to four words has one shingle, its whole
    word sequence; a row without words has none.
    """
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends, rows = words(data, offsets)
    hashed = span_hashes(data, starts, ends)
    counts = np.diff(rows)
    sizes = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
    begins = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(begins[-1]) + np.repeat(rows[:-1] - begins[:-1], sizes)
    left = np.repeat(counts, sizes)  # words of the row; only short rows have fewer than a shingle
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate([hashed, np.zeros(SHINGLE_WORDS, np.uint64)])
    for k, factor in enumerate(_WORD_FACTORS):
        total += np.where(left > k, padded[at + k] * factor, np.uint64(0))
    return mix(total), begins


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each row."""
    hashes, begins = shingle_hashes(column)
    return [np.unique(hashes[a:b]) for a, b in zip(begins[:-1], begins[1:], strict=True)]
