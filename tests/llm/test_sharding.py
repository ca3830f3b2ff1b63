"""Shards: every row once, gapless slots and nearly equal sizes, also with very frequent texts."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from citytrace.llm import sharding
from citytrace.llm.staging import staging_path

SCHEMA = "doc_id long, text string, shard string, size string, range long"


def made_up_rows() -> list[tuple]:
    lengths = np.random.default_rng(3).integers(1, 400, 1500).tolist()
    rows = [(i, f"{i} " + "é" * n, "own", "own", i) for i, n in enumerate(lengths)]
    rows += [(2000 + i, "the same text", "", None, 0) for i in range(1500)]
    rows += [(4000 + i, [None, ""][i % 2], "", None, 0) for i in range(1200)]
    return rows + [(6000, "long " * 600, "", None, 0), (6001, "repeated row", "", None, 0), (6001, "repeated row", "", None, 0), (None, "x", "", None, 0)]


@pytest.mark.parametrize("shards", [1, 7, 24])
def test_every_row_has_one_slot_in_shards_of_equal_size(spark, shards):
    rows = made_up_rows()
    got = sharding.sharded(spark.createDataFrame(rows, SCHEMA).repartition(5), shards).collect()
    expected = sorted((r[0] or 0, len((r[1] or "").encode()) + 8, zlib.crc32((r[1] or "").encode())) for r in rows)
    assert sorted((r.doc_id or 0, r["size"], r.text_crc32) for r in got) == expected
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in got:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert sorted(slots) == list(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(size for _, size, _ in expected)


def test_overfull_ranges_are_divided(spark):
    # Empty texts weigh little, so a sample in proportion to size alone leaves them in one range.
    docs = spark.createDataFrame([(i, "" if i % 4 else "long " * 500) for i in range(4000)], "doc_id long, text string")
    records = docs.select(
        sharding.record_key(F.col("text"), F.col("doc_id")).alias("key"), "doc_id", sharding.record_size(F.col("text")).alias("size")
    )
    ranges = sharding.find_ranges(records, 10)
    assert np.diff(ranges.records).max() <= 2 * 4000 / 10 and ranges.records[-1] == 4000


def test_other_columns_stay(spark):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    path = staging_path(spark, "shards")
    sharding.write_shards(docs, path, 3)
    files = spark.read.parquet(path)
    assert set(files.columns) == {*docs.columns, "slot"}
    kept = ["doc_id", "text", "size", "range"]
    assert files.select(kept).exceptAll(docs.select(kept)).isEmpty()


def test_small_tables(spark):
    docs = spark.createDataFrame([(1, "only")], "doc_id long, text string")
    assert [(r.slot, r.law) for r in sharding.sharded(docs).collect()] == [(0, "bytes")]
    assert sharding.sharded(docs.where("false")).count() == 0
