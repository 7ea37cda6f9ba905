"""Whole Arrow text columns as flat byte arrays, so that words and hashes are computed for many
documents at once instead of row by row.

Words are maximal runs of bytes other than ASCII white space (0x20 and 0x09 to 0x0D). No byte of a
multi-byte UTF-8 character lies in that range, so byte positions never cut a character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_POWERS: dict[int, np.ndarray] = {}


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about max_bytes of text; a longer text stays whole."""
    for batch in batches:
        sizes = batch.column(column)
        sizes = np.asarray(pc.fill_null(pc.binary_length(sizes), 0), dtype=np.int64)
        group = np.cumsum(sizes) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts in one array, offsets of the texts in it); null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def lower(data: np.ndarray) -> np.ndarray:
    """A to Z in lower case, every other byte as it is."""
    return _LOWER[data]


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                letters: np.ndarray = ~_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start of each word, its end, index of each text's first word; one more for the end).

    `letters` tells for each byte value whether words may hold it.
    """
    inside = letters[data]
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets[:-1]] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | first[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | first[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_counts(column: pa.Array) -> np.ndarray:
    """Number of words of each text; null counts as empty."""
    return np.diff(word_bounds(*flat(column))[2])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(CHUNK_BYTES * 2, 1 << int(n).bit_length())
    if size not in _POWERS:
        _POWERS.clear()
        with np.errstate(over="ignore"):
            both = [np.full(size, base, dtype=np.uint64) for base in (_BASE, _BASE_INVERSE)]
            for powers in both:
                powers[0] = 1
                np.multiply.accumulate(powers, out=powers)
        _POWERS[size] = both
    return _POWERS[size]


class RollingHash:
    """64-bit polynomial hashes of any substrings of a flat byte array."""

    def __init__(self, data: np.ndarray):
        up, self._down = _powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODE[data] * up[:len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes in each [start, end)."""
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hash of every substring of that length, by start."""
        n = len(self._sums) - length
        if n <= 0:
            return np.empty(0, dtype=np.uint64)
        return mix((self._sums[length:] - self._sums[:n]) * self._down[:n])
