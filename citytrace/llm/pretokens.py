"""Splits texts into the pieces that a byte-level BPE merges independently."""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import regex

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
"""The published split pattern of byte-level BPE vocabularies."""

_SPACE = r"\t-\r \x85\xa0 -     "

# The same pattern for Python's `re`, twice as fast. Its character classes agree with
# the original's only for long-established letters and digits, so texts with others
# (superscripts, fractions, other scripts) take the original.
_FAST = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\w{_SPACE}]|_)+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
_OTHERS = re.compile(r"[^\x00-\xb1\xb4-\xb8\xba\xbb\xbf-ͷЀ-ԯ -⁤€]")
_EXACT = regex.compile(PATTERN)


def pieces(text: str) -> list[str]:
    """The pieces of a text, in order; joined they give the text."""
    if text.isascii() or not _OTHERS.search(text):
        return _FAST.findall(text)
    return _EXACT.findall(text)


_LETTER, _NUMBER, _OTHER, _SPACE = range(4)


@cache
def _kinds() -> np.ndarray:
    """The split pattern's class of every code point."""
    kinds = np.full(0x110000, _OTHER, np.uint8)
    every = "".join(map(chr, range(0x110000)))
    for kind, run in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        for found in regex.finditer(run, every):
            kinds[found.start() : found.end()] = kind
    return kinds


def _byte_kinds(data: np.ndarray) -> np.ndarray:
    """The class of the character that each byte of UTF-8 belongs to."""
    kinds = _kinds()[:256][data]
    at = np.flatnonzero(data >= 0xC0)
    first = data[at].astype(np.int32)
    size = 2 + (first >= 0xE0) + (first >= 0xF0)
    code = first & (0x7F >> size)
    for k in range(1, 4):
        more = size > k
        code[more] = code[more] << 6 | data[at[more] + k] & 0x3F
    found = _kinds()[code]
    for k in range(4):
        more = size > k
        kinds[at[more] + k] = found[more]
    return kinds


def piece_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where the pieces of many texts start, as `pieces` cuts them.

    `data` holds the bytes of the texts in UTF-8, one text after the other, and `texts`
    the place where each begins.
    """
    n = len(data)
    kinds = _byte_kinds(data)
    edge = np.zeros(n + 4, bool)
    edge[texts] = True
    edge[n:] = True
    start = edge.copy()
    start[1:n] |= kinds[1:] != kinds[:-1]
    # The last space before a word is a piece of its own, or the word's first character.
    end = np.flatnonzero((kinds[:-1] == _SPACE) & (kinds[1:] != _SPACE) & ~edge[1:n])
    start[end[data[end] == 0x20] + 1] = False
    for _ in range(2):
        end = end - (data[end] & 0xC0 == 0x80)
    start[end] = True
    # A quotation mark that starts a piece takes the letters of a contraction with it.
    quotes = np.flatnonzero(data == 0x27)
    quotes = quotes[start[quotes]]
    after = np.concatenate([data, np.zeros(3, np.uint8)])
    one, two = after[quotes + 1], after[quotes + 2]
    short = np.isin(one, list(b"stmd")) & ~edge[quotes + 1]
    long = np.isin(one.astype(np.int32) << 8 | two, [int.from_bytes(c, "big") for c in (b"re", b"ve", b"ll")])
    long &= ~edge[quotes + 1] & ~edge[quotes + 2]
    start[quotes[short | long] + 1] = False
    start[quotes[short] + 2] = True
    start[quotes[long] + 3] = True
    return np.flatnonzero(start[:n])
