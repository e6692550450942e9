"""Vectorised words and word hashes over Arrow text columns.

A word is a maximal run of characters other than space and the control
characters tab to carriage return. Texts are read as the UTF-8 bytes Arrow
holds, so no Python string is made per word or per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text hashed at once; bounds the temporary arrays (about 40 bytes per byte of text).
CHUNK_BYTES = 1 << 21

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(
    1, 2**63, 256, dtype=np.uint64)[_LOWER] * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 2 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        def powers(base):
            steps = np.full(max(n, CHUNK_BYTES), base, dtype=np.uint64)
            steps[0] = 1
            return np.cumprod(steps)
        _powers = powers(_BASE), powers(_INVERSE)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each row's text starts; null reads as ''."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(at):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]], at - at[0]


def row_chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows with at most ``limit`` bytes each (one longer row stands alone)."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, A-Z lower-cased, and each row's first word.

    Returns ``(hashes, starts)``; row ``i`` holds ``hashes[starts[i]:starts[i + 1]]``.
    """
    n = len(data)
    if not n:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    solid = ~_SPACE[data]
    edge = np.ones(n + 1, dtype=bool)
    edge[1:-1] = ~(solid[1:] & solid[:-1])
    edge[offsets] = True
    starts = np.flatnonzero(solid & edge[:-1])
    ends = np.flatnonzero(solid & edge[1:]) + 1
    power, inverse = _power_tables(n)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, starts: np.ndarray, words: int) -> list[np.ndarray]:
    """Each row's sorted distinct hashes of ``words`` consecutive words.

    A row with fewer words has its whole sequence as its one shingle; a row
    without words has none.
    """
    counts = np.diff(starts)
    last = np.repeat(starts[1:], counts)
    at = np.arange(len(hashes))
    value = np.full(len(hashes), 0x51_7C_C1_B7, dtype=np.uint64)
    for step in range(words):
        inside = at + step < last
        value = mix(value * np.uint64(_BASE) + np.where(
            inside, hashes[np.minimum(at + step, len(hashes) - 1)], np.uint64(0)))
    windows = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    return [np.unique(value[a:a + n]) for a, n in zip(starts[:-1], windows)]
