"""Exact deduplication that keeps frequent texts out of the shuffle.

A text copied very often would send all its rows to one task. Misra-Gries
summaries find such texts in one pass; an exact count then confirms them. Their
few digests are broadcast, so their rows are resolved where they are read. All
other digests are grouped by an ordinary shuffle, in groups whose size is
bounded by the summaries' guarantee.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from citytrace.llm.staging import staged

COUNTERS = 1000
"""Digests tracked per task, and the most that are broadcast."""


def normalised(text: F.Column) -> F.Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    # Single spaces stay as they are, so they need no match.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def misra_gries(batches: Iterator[list[bytes]], counters: int) -> dict[bytes, int]:
    """Lower bounds of the counts of frequent values.

    A value that makes up more than 1 / (counters + 1) of all is always present.
    """
    summary: dict[bytes, int] = {}
    for values in batches:
        for value, count in Counter(values).items():
            summary[value] = summary.get(value, 0) + count
        if len(summary) > counters:
            cut = sorted(summary.values(), reverse=True)[counters]
            summary = {v: c - cut for v, c in summary.items() if c > cut}
    return summary


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Exact row count and smallest `doc_id` of the most frequent values of `digest`.

    At most `counters` rows. Values seen once in a task's summary are no candidates.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = misra_gries((batch.column(0).to_pylist() for batch in batches), counters)
        found = {v: c for v, c in found.items() if c > 1}
        yield pa.RecordBatch.from_pydict(
            {"digest": pa.array(list(found), pa.binary()), "at_least": pa.array(list(found.values()), pa.int64())}
        )

    candidates = (
        digests.select("digest")
        .mapInArrow(summarise, "digest binary, at_least long")
        .groupBy("digest")
        .agg(F.sum("at_least").alias("at_least"))
        .orderBy(F.desc("at_least"), "digest")
        .limit(counters)
        .select("digest")
    )
    return (
        digests.join(F.broadcast(candidates), "digest")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )


def text_digest() -> F.Column:
    """The SHA-256 of the normalised `text`."""
    return F.unhex(F.sha2(normalised(F.col("text")).cast("binary"), 256))


def staged_digests(docs: DataFrame, counters: int = COUNTERS) -> tuple[DataFrame, DataFrame]:
    """`doc_id, digest` of each row, and the few `frequent_digests` among them."""
    digests = staged(docs.select("doc_id", text_digest().alias("digest")), "digests")
    return digests, staged(frequent_digests(digests, counters), "frequent")


def exact_groups(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """For each row: `doc_id, keep_id, group_size, kept, text_sha256`.

    Rows with equal normalised texts form a group, and its smallest `doc_id`
    stays. Null and empty texts are equal. Rows that share a `doc_id` and a text
    all count and share their decision; a null `doc_id` stays only where its
    whole group has none. An empty table gives an empty result. Other columns of
    `docs` are ignored.
    """
    digests, frequent = staged_digests(docs, counters)
    marked = digests.join(F.broadcast(frequent), "digest", "left")
    same = Window.partitionBy("digest")
    rare = marked.where(F.col("group_size").isNull()).select(
        "doc_id",
        "digest",
        F.min("doc_id").over(same).alias("keep_id"),
        F.count(F.lit(1)).over(same).alias("group_size"),
    )
    common = marked.where(F.col("group_size").isNotNull()).select("doc_id", "digest", "keep_id", "group_size")
    return common.unionAll(rare).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_frequent_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """`digest, row` of each row of `docs`, less the copies of frequent texts.

    Those are dropped where they are read. Of a frequent text, only rows with its
    smallest `doc_id` are left; of other texts, all rows.
    """
    _, frequent = staged_digests(docs, counters)
    rows = docs.select(text_digest().alias("digest"), F.struct("*").alias("row"))
    stays = F.col("group_size").isNull() | F.col("row.doc_id").eqNullSafe(F.col("keep_id"))
    return rows.join(F.broadcast(frequent), "digest", "left").where(stays).select("digest", "row")


def drop_exact_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """`docs` with one row of each text, the one with the smallest `doc_id`.

    A null `doc_id` stays only where all rows of the text have none. Of rows that share
    a text and a `doc_id`, any one stays.
    """
    # Each task reduces its own rows first, so a frequent text whose rows share an id sends one a task.
    first = F.min_by("row", F.struct(F.col("row.doc_id").isNull(), F.col("row.doc_id")))
    return without_frequent_copies(docs, counters).groupBy("digest").agg(first.alias("row")).select("row.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy groups of the whole `documents` table."""
    return exact_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))


DOCUMENT_COPIES_SQL = r"""
WITH hashed AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM hashed WINDOW same AS (PARTITION BY text_sha256)
"""
"""The same groups for DuckDB."""
