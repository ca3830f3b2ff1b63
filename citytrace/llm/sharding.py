"""Shards of nearly equal size, in an order that keeps copies of a text together.

Records are ordered by a key made from their text and id. Samples of the keys, drawn in
proportion to size, give the boundaries of many small ranges, and ranges that still
hold too many records are divided again. With the totals of all ranges known, only those
in which a shard ends are looked into for the exact record. Each record is then moved
once, to its range.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from citytrace.llm.staging import staged, staging_path

SHARDS = 24
RECORD_BYTES = 8
"""What a record takes besides its text."""

RANGE_RECORDS = 1_000_000
RANGE_BYTES = 1 << 30
"""What a range should hold at most; there are at least as many ranges as shuffle partitions."""

SAMPLES = 32
"""Keys drawn for each range."""

_TIE_BITS = 24


def record_size(text: Column) -> Column:
    """Bytes of a record: its text in UTF-8 and a fixed share; null has no text."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_BYTES


def record_key(text: Column, doc_id: Column) -> Column:
    """Equal texts share the upper bits, so they lie together; their ids tell them apart."""
    upper = F.shiftleft(F.xxhash64(F.coalesce(text, F.lit(""))), _TIE_BITS)
    return upper.bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit((1 << _TIE_BITS) - 1)))


def position(value: Column, boundaries: Sequence[int]) -> Column:
    """How many of the ascending boundaries are not greater than the value."""
    edges = np.array(boundaries, np.int64)

    @F.pandas_udf("int")
    def find(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, values.to_numpy(), side="right"))

    return find(value)


def _quantiles(records: DataFrame, weight: Column, total: int, ranges: int) -> list[int]:
    """Keys that cut the records into ranges of about equal weight, from a sample in proportion to it."""
    step = total / (ranges * SAMPLES)
    # A record is drawn once for each full step, and once more with the chance of the rest.
    chance = F.pmod(F.xxhash64("key", F.lit("draw")), F.lit(1 << 30)) / float(1 << 30)
    drawn = records.select("key", F.floor(weight / step + chance).alias("times")).where("times > 0").toPandas().sort_values("key")
    reached = drawn["times"].to_numpy().cumsum()
    cuts = np.searchsorted(reached, reached[-1] * np.arange(1, ranges) / ranges) if len(drawn) else []
    return np.unique(drawn["key"].to_numpy()[cuts]).tolist() if len(cuts) else []


@dataclass(frozen=True)
class Ranges:
    """Boundaries between the ranges, and the records and bytes before each range, with the totals at the end."""

    boundaries: list[int]
    records: list[int]
    bytes: list[int]


def find_ranges(records: DataFrame, least: int) -> Ranges:
    """Ranges of `records` (`key, doc_id, size`), at least `least` where there are as many keys."""
    count, size = records.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    wanted = max(least, -(-count // RANGE_RECORDS), -(-size // RANGE_BYTES))
    boundaries = _quantiles(records, F.col("size"), max(size, 1), wanted)
    while True:
        placed = records.withColumn("range", position(F.col("key"), boundaries))
        found = {r.range: r for r in placed.groupBy("range").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("bytes")).collect()}
        overfull = [r for r in found.values() if r.n > 2 * max(count / wanted, SAMPLES)]
        added = set()
        for r in overfull:
            inner = placed.where(F.col("range") == r.range)
            added.update(_quantiles(inner, F.lit(1), r.n, -(-r.n * wanted // count)))
        if added <= set(boundaries):  # what is left has one key
            break
        boundaries = sorted(added.union(boundaries))
    each = [found.get(k) for k in range(len(boundaries) + 1)]
    return Ranges(
        boundaries,
        list(accumulate((r.n if r else 0 for r in each), initial=0)),
        list(accumulate((r.bytes if r else 0 for r in each), initial=0)),
    )


def _with_base(rows: DataFrame, bases: list[int]) -> DataFrame:
    """Adds `base`, the total before the row's range."""
    return rows.join(F.broadcast(rows.sparkSession.createDataFrame(list(enumerate(bases)), "range int, base long")), "range")


def shard_starts(records: DataFrame, ranges: Ranges, shards: int) -> list[int]:
    """The number of records before each shard. A record belongs where the middle of its bytes lies."""
    edges = [ranges.bytes[-1] * k // shards for k in range(1, shards)]
    of_edge = (np.searchsorted(ranges.bytes, edges, side="right") - 1).tolist()
    cut = records.withColumn("range", position(F.col("key"), ranges.boundaries)).where(F.col("range").isin(of_edge))
    before = Window.partitionBy("range").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    middles = _with_base(cut.select("range", "size", F.sum("size").over(before).alias("reached")), ranges.bytes).select(
        "range", F.floor(F.col("base") + F.col("reached") - F.col("size") / 2).alias("middle")
    )
    found = middles.groupBy("range", position(F.col("middle"), edges).alias("shard")).count().collect()
    inside = [sum(r["count"] for r in found if r.range == at and r.shard <= k) for k, at in enumerate(of_edge)]
    return [0, *(ranges.records[at] + n for at, n in zip(of_edge, inside, strict=True))]


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Writes `docs` to a new folder as Parquet, one subfolder for each shard.

    All columns stay; `shard` and `slot`, the gapless place in the shard from 0 on, are added
    and replace columns of these names. Shards differ in bytes by little more than their
    longest text. Null texts count as empty ones. Repeated rows and null ids take a slot
    each. An empty table gives an empty folder.
    """
    spark = docs.sparkSession
    key = record_key(F.col("text"), F.col("doc_id"))
    records = staged(docs.select(key.alias("key"), "doc_id", record_size(F.col("text")).alias("size")), "record-sizes")
    ranges = find_ranges(records, max(shards, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    starts = shard_starts(records, ranges, shards)

    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), position(key, ranges.boundaries).alias("range"))
    rows = rows.repartitionByRange(len(ranges.records) - 1, "range")
    order = Window.partitionBy("range").orderBy(record_key(F.col("row.text"), F.col("row.doc_id")), "row.doc_id")
    placed = _with_base(rows.withColumn("place", F.row_number().over(order) - 1), ranges.records)
    index = F.col("base") + F.col("place")
    placed = placed.select("row", index.alias("index"), (position(index, starts) - 1).alias("shard"))
    slot = F.col("index") - F.get(F.lit(starts), F.col("shard"))
    placed.select("row.*", slot.alias("slot"), "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def sharded(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The shards of `docs`, read back: `doc_id, size, text_crc32, law, shard, slot, grown_shard`.

    The law is `bytes`: sizes are nearly equal. `grown_shard` is null, as another number
    of shards moves records between all of them.
    """
    path = staging_path(docs.sparkSession, "shards")
    write_shards(docs, path, shards)
    files = docs.sparkSession.read.schema("doc_id long, text string, slot long, shard int").parquet(path)
    return files.select(
        "doc_id",
        record_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards of the whole `documents` table."""
    return sharded(spark.read.parquet(f"{data_dir}/documents.parquet"))
