"""Token ids of a corpus in compact files, in document order.

A file row holds a run of documents: their ids, their numbers of tokens, and the
tokens in range-coded blocks with checksums. Rows are Parquet, so the files are
split, committed and retried like any Spark table. A document's place in the whole
stream is the sum of the tokens before it; that needs one number for each file part.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from citytrace.llm.bpe import LONG_WORD, byte_characters, text_groups
from citytrace.llm.pretokens import piece_starts
from citytrace.llm.rangecoder import CodedIds, decode_ids, encode_ids
from citytrace.llm.staging import staging_path

END_ID = 2
"""Appended to each document."""

RUN_IDS = 2_000_000
"""Tokens after which a file row ends; a longer document has a row of its own."""

BYTES_AT_ONCE = 2_000_000
"""Size of the texts that are encoded together, about."""

CACHED_PIECES = 1_000_000

RUN_SCHEMA = """part long, before long, doc_ids array<long>, n_tokens array<long>,
    blocks array<binary>, checksums array<long>, table binary"""
RUN_ARROW = pa.schema(
    [
        ("part", pa.int64()),
        ("before", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("n_tokens", pa.list_(pa.int64())),
        ("blocks", pa.list_(pa.binary())),
        ("checksums", pa.list_(pa.int64())),
        ("table", pa.binary()),
    ]
)


class CachedTokenizer:
    """The tokenizers library behind a memory of pieces.

    Byte-level BPE never merges across the pieces of its split pattern, so each piece
    is encoded once. A text that spells out a special token is encoded whole.
    """

    def __init__(self, source: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(source)
        self.library.no_truncation()
        self.library.no_padding()
        self.model = self.library.model
        self.characters = {byte: char for char, byte in byte_characters().items()}
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}

    def _merge(self, piece: bytes) -> bytes:
        tokens = self.model.tokenize(piece.decode("latin-1").translate(self.characters))
        return array("I", [t.id for t in tokens]).tobytes()

    def _encode_whole(self, text: bytes) -> bytes:
        return array("I", self.library.encode(text.decode(), add_special_tokens=False).ids).tobytes()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text after the other, and each text's number of ids."""
        raw = [t.encode() for t in texts]
        data = np.frombuffer(b"".join(raw), np.uint8)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        bounds = np.cumsum([0, *map(len, raw)])
        starts = piece_starts(data, bounds[:-1])
        whole = [i for i, t in enumerate(texts) if t and (self.library.normalizer or any(s in t for s in self.special))]
        if whole:
            inside = np.repeat(np.isin(np.arange(len(texts)), whole), np.diff(bounds))
            inside[bounds[whole]] = False
            starts = starts[~inside[starts]]
        offsets = np.append(starts, len(data)).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        coded = words.dictionary_encode()
        order = coded.indices.to_numpy()
        different = coded.dictionary.to_numpy(zero_copy_only=False).tolist()

        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        found = [*map(self.known.get, different)]
        apart = {raw[i] for i in whole}
        for i in [i for i, ids in enumerate(found) if ids is None]:
            piece = different[i]
            found[i] = self._encode_whole(piece) if piece in apart else self._merge(piece)
            if piece not in apart and len(piece) <= LONG_WORD:
                self.known[piece] = found[i]

        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(found), np.uint32))
        before = np.concatenate([[0], np.cumsum(sizes[order])])
        return lists.take(coded.indices).flatten().to_numpy(), np.diff(before[np.searchsorted(starts, bounds)])


@lru_cache(maxsize=1)
def shared_tokenizer(source: str) -> CachedTokenizer:
    """A tokenizer that later tasks of the same Python process find with all it has learned."""
    return CachedTokenizer(source)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str | None = None, end_id: int = END_ID) -> None:
    """Writes the tokens of every text in ascending `doc_id` order.

    Null and empty texts have only the end id. A null `doc_id` comes first; rows that
    share one follow each other, by text.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        source = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(part: int, before: int, doc_ids: list[int], n_tokens: list[int], tokens: list[np.ndarray]) -> pa.RecordBatch:
        coded = encode_ids(np.concatenate(tokens).astype(np.int64))
        row = {
            "part": part,
            "before": before,
            "doc_ids": doc_ids,
            "n_tokens": n_tokens,
            "blocks": coded.blocks,
            "checksums": coded.checksums,
            "table": coded.table,
        }
        return pa.RecordBatch.from_pylist([row], RUN_ARROW)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(source.value)
        part, before = TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        n_tokens: list[int] = []
        tokens: list[np.ndarray] = []
        for batch in batches:
            start, size = 0, 1 + len(batch) * BYTES_AT_ONCE // (1 + batch.column(1).nbytes)
            for texts in text_groups(batch.column(1), size):
                ids, sizes = tokenizer.encode(texts)
                doc_ids += batch.column(0).slice(start, len(texts)).to_pylist()
                n_tokens += (sizes + 1).tolist()
                tokens.append(np.insert(ids, np.cumsum(sizes), end_id))
                start += len(texts)
                n_ids = sum(map(len, tokens))
                if n_ids >= RUN_IDS:
                    yield run(part, before, doc_ids, n_tokens, tokens)
                    before, doc_ids, n_tokens, tokens = before + n_ids, [], [], []
        if doc_ids:
            yield run(part, before, doc_ids, n_tokens, tokens)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(write, RUN_SCHEMA).write.parquet(path)


def _stored_runs(rows: pa.RecordBatch) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Each file row with its tokens and the bounds of its documents."""
    for i in range(len(rows)):
        row = rows.slice(i, 1).to_pylist()[0]
        bounds = np.cumsum([0, *row["n_tokens"]])
        yield row, decode_ids(CodedIds(row["blocks"], row["checksums"], row["table"], int(bounds[-1]))), bounds


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of `write_token_files`: `doc_id, ids` (array, with the end id)."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, ids, bounds in _stored_runs(batch):
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), lists], ["doc_id", "ids"])

    return spark.read.schema(RUN_SCHEMA).parquet(path).mapInArrow(read, "doc_id long, ids array<long>")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the stream: `doc_id, start, n_tokens, ids_crc32`.

    The checksum is computed from the tokens read back, end id included.
    """

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, ids, bounds in _stored_runs(batch):
                raw, edges = ids.astype("<u4").tobytes(), (4 * bounds).tolist()
                sums = [zlib.crc32(raw[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
                count = len(sums)
                columns = [[row["part"]] * count, row["doc_ids"], bounds[:-1] + row["before"], row["n_tokens"], sums]
                names = ["part", "doc_id", "place", "n_tokens", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    files = spark.read.schema(RUN_SCHEMA).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = files.select("part", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    # One row for each file part.
    bases = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    documents = files.mapInArrow(index, "part long, doc_id long, place long, n_tokens long, ids_crc32 long")
    return documents.join(bases, "part").select("doc_id", (F.col("base") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def document_token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the tokens of the whole `documents` table and indexes them from the files."""
    path = staging_path(spark, "tokens")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return token_index(spark, path)
