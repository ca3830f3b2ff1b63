"""An adaptive context-mixing range coder for token ids.

Ids are coded in blocks that can be read without each other. A block's model starts
empty and learns as it goes: order 2 and order 1 each predict the id that last
followed the same two ids or one id. Order 0 gives every id its frequency, from a
table stored once for all blocks. How much probability each order gets follows from
how often it has been right in the block. All blocks advance together, one id of
each at a time, in numpy arrays.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

BLOCK = 512
"""Ids in a block."""

_CONTEXTS = 1 << 9
_SHARES = 64
"""Parts into which the probability of a step is divided between the orders."""

_REFRESH = 16
"""Steps after which the shares follow what has been learned."""

_MOST_BITS = 22
_SPAN_BITS, _UNIT = np.uint64(28), np.uint64(32)
_LOW_UNIT = np.uint64((1 << 32) - 1)


@dataclass
class CodedIds:
    """Coded blocks: their bytes and checksums, the order-0 table, and the number of ids.

    A checksum is the CRC-32 of the block's ids as little-endian unsigned 32-bit integers.
    """

    blocks: list[bytes]
    checksums: list[int]
    table: bytes
    n_ids: int


class _Model:
    """What the blocks have learned so far; a row for each block.

    A step's probabilities add up to 2**28. Order 0 gets at least one of 64 shares, so
    that every id can be coded.
    """

    def __init__(self, blocks: int, counts: np.ndarray) -> None:
        self.bits = min(_MOST_BITS, max(12, len(counts).bit_length() + 3))
        self.sums = _sums(counts, self.bits)
        self.sizes = np.diff(self.sums)
        self.scale = np.uint64(_MOST_BITS - self.bits)
        small = np.int16 if len(counts) < 1 << 15 else np.int32  # the less memory, the faster the look-ups
        self.after_one = np.full(blocks * _CONTEXTS, -1, small)
        self.after_two = np.full(blocks * _CONTEXTS, -1, small)
        self.right = np.ones((blocks * 4, 3), np.int32)
        self.first = np.arange(blocks) * _CONTEXTS
        self.states = np.arange(blocks) * 4
        self.one = np.zeros(blocks, np.int64)
        self.two = np.zeros(blocks, np.int64)
        self.steps = 0

    def _share_out(self) -> None:
        total = self.right.sum(1) + 1
        by_two = (1 + self.right[:, 0] * (_SHARES - 3) // total).reshape(-1, 4) * [0, 0, 1, 1]
        by_one = (1 + self.right[:, 1] * (_SHARES - 3) // total).reshape(-1, 4) * [0, 1, 0, 1]
        self.by_two = by_two.reshape(-1).astype(np.uint64) << np.uint64(_MOST_BITS)
        self.by_both = (by_two + by_one).reshape(-1).astype(np.uint64) << np.uint64(_MOST_BITS)
        self.by_none = (_SHARES - by_two - by_one).reshape(-1).astype(np.uint64) << self.scale

    def predict(self, n: int) -> None:
        """Predictions and their shares for the next symbol of the first n blocks."""
        if self.steps % _REFRESH == 0:
            self._share_out()
        self.steps += 1
        one, two, first = self.one[:n], self.two[:n], self.first[:n]
        self.at_one = first + (one >> 4 & _CONTEXTS - 1)
        self.at_two = first + (one + two * 3 >> 3 & _CONTEXTS - 1)
        self.guess_one, self.guess_two = self.after_one[self.at_one], self.after_two[self.at_two]
        has_one = (self.guess_one >= 0) & (self.guess_one != self.guess_two)
        self.state = self.states[:n] + (self.guess_two >= 0) * 2 + has_one
        self.share_two, self.guessed = self.by_two[self.state], self.by_both[self.state]
        self.rest = self.by_none[self.state]

    def interval(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of each symbol's share of the total."""
        start = self.guessed + self.rest * self.sums[symbols]
        size = self.rest * self.sizes[symbols]
        self.order = np.full(len(symbols), 2)
        by_one = np.flatnonzero(symbols == self.guess_one)
        start[by_one] = self.share_two[by_one]
        size[by_one] = self.guessed[by_one] - self.share_two[by_one]
        self.order[by_one] = 1
        by_two = np.flatnonzero(symbols == self.guess_two)
        start[by_two] = 0
        size[by_two] = self.share_two[by_two]
        self.order[by_two] = 0
        return start, size

    def find(self, value: np.ndarray, symbol_at: np.ndarray) -> np.ndarray:
        """The symbol whose share holds each value; `symbol_at` lists order 0's by running sum."""
        beyond = np.maximum(value, self.guessed) - self.guessed
        symbols = symbol_at[beyond.astype(np.uint32) // self.rest.astype(np.uint32)]
        return np.where(value < self.share_two, self.guess_two, np.where(value < self.guessed, self.guess_one, symbols))

    def learn(self, symbols: np.ndarray) -> None:
        """Takes in the symbols last given to `interval`."""
        self.right.reshape(-1)[self.state * 3 + self.order] += 1
        following = symbols.astype(self.after_one.dtype)
        self.after_one[self.at_one] = following
        self.after_two[self.at_two] = following
        n = len(symbols)
        self.two[:n] = self.one[:n]
        self.one[:n] = (symbols + 1) * np.int64(40503)


def _narrow(low: np.ndarray, span: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Narrows each block's range; gives the blocks whose leading 32 bits are to be moved out.

    Where those bits are not final yet, the range is cut so that they are.
    """
    step = span >> _SPAN_BITS
    low += start * step
    np.multiply(size, step, out=span)
    small = np.flatnonzero(span <= _LOW_UNIT)
    room = _LOW_UNIT - (low[small] & _LOW_UNIT)
    span[small] = np.minimum(span[small], room + np.uint64(1))
    return small


def _sums(counts: np.ndarray, bits: int) -> np.ndarray:
    """Running sums of frequencies that are at least 1 and add up to 2**bits."""
    total = 1 << bits
    scaled = 1 + counts.astype(np.int64) * (total - len(counts)) // int(counts.sum())
    scaled[scaled.argmax()] += total - scaled.sum()
    return np.concatenate([[0], np.cumsum(scaled)]).astype(np.uint64)


def _ranked(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ids, each id's place among them, and their counts."""
    if ids.max() >= 1 << _MOST_BITS:
        return np.unique(ids, return_inverse=True, return_counts=True)
    counts = np.bincount(ids)  # ids of a vocabulary are small: no need to sort
    known = np.flatnonzero(counts)
    return known, (np.cumsum(counts > 0) - 1)[ids], counts[known]


def encode_ids(ids: np.ndarray) -> CodedIds:
    """Codes unsigned 32-bit ids, at most two million different ones, in blocks of `BLOCK`."""
    if not len(ids):
        return CodedIds([], [], b"", 0)
    known, symbols, counts = _ranked(ids)
    if len(known) > 1 << _MOST_BITS - 1:
        raise ValueError(f"{len(known)} different ids; at most {1 << _MOST_BITS - 1} can be coded together")
    table = zlib.compress(np.concatenate([np.diff(known, prepend=0), counts]).astype("<u4").tobytes(), 6)
    blocks = -(-len(ids) // BLOCK)
    padded = np.zeros(blocks * BLOCK, np.int32)
    padded[: len(ids)] = symbols
    steps = np.ascontiguousarray(padded.reshape(blocks, BLOCK).T)
    last = len(ids) - (blocks - 1) * BLOCK
    model = _Model(blocks, counts)
    low, span = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    out, used = np.zeros((blocks, BLOCK + 2), np.uint32), np.zeros(blocks, np.int64)
    for step in range(min(BLOCK, len(ids))):
        n = blocks if step < last else blocks - 1
        now = steps[step, :n]
        model.predict(n)
        at = _narrow(low[:n], span[:n], *model.interval(now))
        model.learn(now)
        out[at, used[at]] = low[at] >> _UNIT
        used[at] += 1
        low[at] <<= _UNIT
        span[at] <<= _UNIT
    for _ in range(2):
        out[np.arange(blocks), used] = low >> _UNIT
        used += 1
        low <<= _UNIT
    raw = ids.astype("<u4").tobytes()
    data = [out[b, :n].astype("<u4").tobytes() for b, n in enumerate(used.tolist())]
    return CodedIds(data, [zlib.crc32(raw[b : b + 4 * BLOCK]) for b in range(0, len(raw), 4 * BLOCK)], table, len(ids))


def decode_ids(coded: CodedIds) -> np.ndarray:
    """The ids of `encode_ids`; raises `ValueError` where a block is damaged."""
    if not coded.n_ids:
        return np.zeros(0, np.int64)
    gaps, counts = np.frombuffer(zlib.decompress(coded.table), "<u4").astype(np.int64).reshape(2, -1)
    known, blocks = np.cumsum(gaps), len(coded.blocks)
    sizes = [len(d) // 4 for d in coded.blocks]
    units = np.zeros((blocks, max(sizes) + 2), np.uint64)
    for b, data in enumerate(coded.blocks):
        units[b, : sizes[b]] = np.frombuffer(data, "<u4", sizes[b])
    steps = np.zeros((BLOCK, blocks), np.int32)
    last = coded.n_ids - (blocks - 1) * BLOCK
    model = _Model(blocks, counts)
    symbol_at = np.repeat(np.arange(len(known), dtype=np.int32), model.sizes.astype(np.int64))
    low, span = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    code, used, most = np.zeros(blocks, np.uint64), np.full(blocks, 2), units.shape[1] - 1
    for k in range(2):
        code = code << _UNIT | units[:, k]
    for step in range(min(BLOCK, coded.n_ids)):
        n = blocks if step < last else blocks - 1
        model.predict(n)
        value = np.minimum((code[:n] - low[:n]) // (span[:n] >> _SPAN_BITS), np.uint64((1 << 28) - 1))
        now = model.find(value, symbol_at)
        steps[step, :n] = now
        at = _narrow(low[:n], span[:n], *model.interval(now))
        model.learn(now)
        code[at] = code[at] << _UNIT | units[at, np.minimum(used[at], most)]
        used[at] += 1
        low[at] <<= _UNIT
        span[at] <<= _UNIT
    ids = known[steps.T.reshape(-1)[: coded.n_ids]]
    raw = ids.astype("<u4").tobytes()
    for b, checksum in enumerate(coded.checksums):
        if zlib.crc32(raw[4 * BLOCK * b : 4 * BLOCK * (b + 1)]) != checksum:
            raise ValueError(f"block {b} is damaged")
    return ids
