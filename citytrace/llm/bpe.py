"""Byte-level BPE by batched merge rounds.

The symbols of many words lie in one flat array. Each round looks up the rank of
every neighbouring pair by binary search over the sorted pair keys, and merges
the lowest-ranked pair of each word, all words at once.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytrace.llm.pretokens import pieces

CACHED_WORDS = 400_000
TEXTS_AT_ONCE = 256
LONG_WORD = 100
"""Characters; longer words are not remembered."""

_SHIFT = 32
_NO_PAIR = np.int64(1 << 40)


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take, in
    order, the characters from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """A vocabulary with its merges, from the text of a tokenizer's JSON file."""

    def __init__(self, source: str) -> None:
        spec = json.loads(source)
        of_char = byte_characters()
        vocab: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(of_char[c] for c in token)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.byte_ids = np.zeros(256, np.int64)
        for char, byte in of_char.items():
            self.byte_ids[byte] = vocab[char]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << _SHIFT | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int64)
        self.pair_ids = np.array([vocab[a + b] for a, b in pairs], np.int64)[order]
        self._known: dict[str, bytes] = {}

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """The token ids of each non-empty word, as little-endian unsigned 32-bit integers."""
        out = [b""] * len(words)
        lengths = np.array([len(w) for w in words], np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        open_words = np.arange(len(words))
        while len(open_words):
            starts = np.cumsum(lengths) - lengths
            ranks = np.full(len(symbols), _NO_PAIR)
            keys = symbols[:-1] << _SHIFT | symbols[1:]
            at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            ranks[:-1] = np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NO_PAIR)
            ranks[starts + lengths - 1] = _NO_PAIR  # a word's last symbol has no right neighbour
            lowest = np.minimum.reduceat(ranks, starts)

            done = lowest == _NO_PAIR
            ids = symbols.astype("<u4").tobytes()
            for word, start, n in zip(open_words[done].tolist(), starts[done].tolist(), lengths[done].tolist(), strict=True):
                out[word] = ids[4 * start : 4 * (start + n)]

            merged = np.flatnonzero((ranks == np.repeat(lowest, lengths)) & (ranks < _NO_PAIR))
            # In a run such as "aaa" the pairs overlap: from the left, every other one merges.
            place = np.arange(len(merged))
            run = np.diff(merged, prepend=-2) != 1
            merged = merged[(place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 0]
            symbols[merged] = self.pair_ids[at[merged]]
            keep = np.repeat(~done, lengths)
            keep[merged + 1] = False
            lengths = np.add.reduceat(keep, starts, dtype=np.int64)[~done]
            symbols, open_words = symbols[keep], open_words[~done]
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text, as little-endian unsigned 32-bit integers."""
        split = [self._split(t) for t in texts]
        new = list(set().union(*split).difference(self._known))
        if len(self._known) + len(new) > CACHED_WORDS:
            self._known.clear()
            new = list(set().union(*split))
        self._known.update(self._specials())
        new = [w for w in new if w not in self._known]
        self._known.update(zip(new, self.merge_words([w.encode() for w in new]), strict=True))
        out = [b"".join(map(self._known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > LONG_WORD:
                del self._known[word]
        return out

    def _specials(self) -> dict[str, bytes]:
        return {token: i.to_bytes(4, "little") for token, i in self.special.items()}

    def _split(self, text: str) -> list[str]:
        if not any(token in text for token in self.special):
            return pieces(text)
        longest_first = sorted(self.special, key=len, reverse=True)
        parts = re.split(f"({'|'.join(map(re.escape, longest_first))})", text)
        return [w for part in parts for w in ([part] if part in self.special else pieces(part))]

    def decode(self, ids: bytes) -> str:
        """The text of token ids given as little-endian unsigned 32-bit integers."""
        tokens = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.token_bytes.__getitem__, tokens)).decode("utf-8", "replace")


def read_tokenizer(path: str | None = None) -> str:
    """The text of a byte-level BPE file; by default the one in `TOKENIZER_DIR`."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def text_groups(column: pa.Array, size: int = TEXTS_AT_ONCE) -> Iterator[list[str]]:
    """The texts of a column, a few at a time; null is empty."""
    for i in range(0, len(column), size):
        yield [t or "" for t in column.slice(i, size).to_pylist()]


def encode_texts(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """For each row: `doc_id, ids` (little-endian unsigned 32-bit integers, binary).

    Null and empty texts have no ids. Special tokens that a text spells out are
    encoded as such. Repeated rows and null ids give a row each.
    """
    model = docs.sparkSession.sparkContext.broadcast(ByteBpe(read_tokenizer(tokenizer_path)))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in text_groups(batch.column(1)):
                ids = pa.array(model.value.encode(texts), pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), ids], ["doc_id", "ids"])
                start += len(texts)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """For each row of `encode_texts`: `doc_id, ids, text`."""
    model = encoded.sparkSession.sparkContext.broadcast(ByteBpe(read_tokenizer(tokenizer_path)))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                texts = pa.array([model.value.decode(ids or b"") for ids in part.column(1).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")


def round_trip_digests(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encodes and decodes each text: `doc_id, n_tokens, ids_sha256, decoded_sha256`."""
    model = docs.sparkSession.sparkContext.broadcast(ByteBpe(read_tokenizer(tokenizer_path)))
    columns = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for texts in text_groups(batch.column(1)):
                for ids in model.value.encode(texts):
                    text = model.value.decode(ids).encode()
                    rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text).hexdigest()))
            found = [pa.array(x) for x in zip(*rows, strict=True)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *found], columns)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token and round-trip digests of the whole `documents` table."""
    return round_trip_digests(spark.read.parquet(f"{data_dir}/documents.parquet"))
