"""Vectorised words of Arrow text columns.

Texts are handled as their UTF-8 bytes, a bounded stretch of documents at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STRETCH = 1 << 20  # bytes of text handled at once; a longer document is handled alone

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """The 64-bit finalizer of SplitMix64: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)


def byte_table(is_word: str) -> np.ndarray:
    """Maps a byte to its lower case (A-Z only), or to 0 where it separates words.

    `is_word` is "printing" (anything but space and \\t-\\r) or "alphanumeric"
    (0-9, A-Z, a-z and all bytes of non-ASCII characters).
    """
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    if is_word == "printing":
        table[0] = 255  # the NUL character is part of a word; no UTF-8 text holds byte 255
        table[[32, *range(9, 14)]] = 0
    else:
        table[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0
    return table


def flat_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and the n + 1 bounds of its texts. Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8), bounds.astype(np.int64)


def stretches(bounds: np.ndarray, size: int = STRETCH) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive documents of at most `size` bytes, or of one longer document."""
    first, last = 0, len(bounds) - 1
    while first < last:
        to = int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1
        to = min(max(to, first + 1), last)
        yield first, to
        first = to


_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, at least n of each."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, STRETCH + 1)
        tables = []
        for base in (int(_ODD), pow(int(_ODD), -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers[:] = tables
    return _powers[0], _powers[1]


@dataclass
class Words:
    """Words of a stretch of documents: document d has words first[d] to first[d + 1]."""

    codes: np.ndarray  # 64-bit hash of each word
    first: np.ndarray
    starts: np.ndarray  # byte positions in the stretch
    ends: np.ndarray


def words_of(data: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> Words:
    """Splits the texts between `bounds` into words and hashes them."""
    base = int(bounds[0])
    edges = bounds - base
    text = table[data[base : int(bounds[-1])]]
    inside = text != 0
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = np.unique(edges[(edges > 0) & (edges < len(text))])
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    power, inverse = _power_tables(len(text) + 1)
    total = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[text] * power[: len(text)], out=total[1:])
    codes = mix((total[stops] - total[starts]) * inverse[starts])
    return Words(codes, np.searchsorted(starts, edges), starts, stops)
