"""Exact n-gram Jaccard join of documents with signature trees.

A document is the set of its distinct word shingles. Two steps find all pairs
whose sets overlap enough:

1. A shingle that no other set holds cannot be shared, and a linked set shares
   most of its shingles. So each set is filed under its rarest shared shingles,
   just enough that any two linked sets meet in one of them. This splits the
   corpus into many small clusters; links never leave a cluster.
2. In each cluster a signature tree is built. A node holds the OR of its sets'
   token bitmaps and their range of sizes. Two nodes are compared only if their
   bitmaps allow the needed overlap; single sets that remain are compared exactly.

Identical sets take part once. Sets already linked through others are not
compared again, so a large group of near copies costs little more than its size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from citytrace.llm.components import components
from citytrace.llm.staging import staged
from citytrace.llm.textbytes import byte_table, flat_bytes, mix, stretches, words_of

SHINGLE = 5
PERCENT = 80
"""Least intersection in percent of the union that links two documents."""

SETS_PER_TREE = 500
"""Sets of small clusters that share a tree, on average."""

LARGEST_CLUSTER = 4000
"""Sets compared in one task; a larger cluster is compared in pairs of blocks."""

LEAF = 16
"""Sets in a leaf, and children of a node."""

WORDS = byte_table("printing")
_STEPS = mix(np.arange(1, SHINGLE + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, as ascending 64-bit codes.

    A text of fewer words has one shingle of them all; one without words has none.
    """
    data, bounds = flat_bytes(column)
    for i, j in stretches(bounds):
        words = words_of(data, bounds[i : j + 1], WORDS)
        count = max(len(words.codes) - SHINGLE + 1, 0)
        codes = mix(sum((words.codes[k : k + count] * _STEPS[k] for k in range(SHINGLE)), np.zeros(count, np.uint64)))
        for first, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            if 0 < end - first < SHINGLE:
                own = words.codes[first:end] * _STEPS[: end - first]
                yield mix(own.sum(dtype=np.uint64, keepdims=True) + np.uint64(end - first))
            else:
                yield np.unique(codes[first : max(end - SHINGLE + 1, first)])


def set_code(shingles: np.ndarray) -> int:
    """A signed 64-bit code that equal sets share."""
    return int(mix(mix(shingles + np.uint64(1)).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def document_sets(docs: DataFrame) -> DataFrame:
    """For each row: `doc_id, n_shingles, set_code, shingles`.

    `shingles` is null for sets that the same task has seen before, so that exact
    copies are not expanded again.
    """

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                sizes, codes, shingles = [], [], []
                for own in shingle_sets(part.column(1)):
                    code = set_code(own)
                    sizes.append(len(own))
                    codes.append(code)
                    shingles.append(None if code in seen else own.view(np.int64))
                    seen.add(code)
                columns = [pa.array(sizes, pa.int64()), pa.array(codes, pa.int64()), pa.array(shingles, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", "n_shingles", "set_code", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sets, "doc_id long, n_shingles long, set_code long, shingles array<long>"
    )


def shared_shingles(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The shared shingles of each set that may be linked: `set_code, n_shingles, shared, places`.

    `shared` is in order of rising frequency. The set is filed under its first `places`.

    Of two linked sets with n and m shingles, each lacks at most (100 - percent) % of
    the other's. So they meet within the first of these many plus one shingles of
    each, in any order common to all. The order is by rising frequency: unshared shingles
    come first and can't meet, and a set with too many of them drops out.
    """
    holders = Window.partitionBy("shingle")
    shared = (
        sets.where(F.col("n_shingles") > 0)
        # Codes of 52 bits are enough, with one place more for a clash within a set.
        .select("set_code", "n_shingles", F.explode("shingles").alias("shingle"))
        .select("set_code", "n_shingles", F.shiftrightunsigned("shingle", 12).alias("shingle"))
        .select(
            "set_code",
            "n_shingles",
            "shingle",
            F.count(F.lit(1)).over(holders).alias("holders"),
            (F.min("set_code").over(holders) != F.max("set_code").over(holders)).alias("shared"),
        )
        .where("shared")
    )
    lacking = F.floor(F.col("n_shingles") * (100 - percent) / 100)
    prefix = lacking + 2 - (F.col("n_shingles") - F.size("found"))
    return (
        shared.groupBy("set_code", "n_shingles")
        .agg(F.array_sort(F.collect_set(F.struct("holders", "shingle"))).alias("found"))
        .where(prefix > 0)
        .select("set_code", "n_shingles", F.col("found.shingle").alias("shared"), prefix.cast("int").alias("places"))
    )


def cluster_links(filed: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links `a, b` between sets filed under the same shingle whose sizes allow a link.

    By rising size, each set is tied to the one before it: as many links as sets.
    """
    by_size = Window.partitionBy("shingle").orderBy("n_shingles", "set_code")
    places = filed.select("set_code", "n_shingles", F.explode(F.slice("shared", F.lit(1), F.col("places"))).alias("shingle"))
    before = places.select(
        F.col("set_code").alias("a"),
        F.col("n_shingles").alias("n"),
        F.lag("set_code").over(by_size).alias("b"),
        F.lag("n_shingles").over(by_size).alias("m"),
    )
    return before.where((F.col("a") != F.col("b")) & (F.col("m") * 100 >= F.col("n") * percent)).select("a", "b").distinct()


class SignatureTree:
    """Levels of nodes over sets in a given order; level 0 holds the sets themselves.

    `sizes` are the whole sets' sizes; `sets` may leave out shingles that no other set has.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray) -> None:
        held = np.array([len(s) for s in sets], np.int64)
        width = 1 << int(2 * held.max()).bit_length()
        width = min(max(width, 64), 1 << 14)
        bits = np.zeros((len(sets), width), bool)
        bits[np.repeat(np.arange(len(sets)), held), (np.concatenate(sets) % np.uint64(width)).astype(np.int64)] = True
        packed = np.packbits(bits, axis=1).view(np.uint64)
        # Tokens that share a bit with others of their set: what a bitmap can hide.
        hidden = held - np.bitwise_count(packed).sum(axis=1, dtype=np.int64)
        self.levels = [(packed, sizes, sizes, hidden)]
        while len(self.levels[-1][0]) > 1:
            bitmaps, least, most, hidden = self.levels[-1]
            starts = np.arange(0, len(bitmaps), LEAF)
            self.levels.append(
                (
                    np.bitwise_or.reduceat(bitmaps, starts),
                    np.minimum.reduceat(least, starts),
                    np.maximum.reduceat(most, starts),
                    np.maximum.reduceat(hidden, starts),
                )
            )

    def may_link(self, level: int, node: int, others: np.ndarray, percent: int) -> np.ndarray:
        """Which of the other nodes of a level may hold a set linked with one of the node's."""
        bitmaps, least, most, hidden = self.levels[level]
        common = np.bitwise_count(bitmaps[others] & bitmaps[node]).sum(axis=1, dtype=np.int64)
        overlap = np.minimum(common + np.minimum(hidden[others], hidden[node]), np.minimum(most[others], most[node]))
        enough = (100 + percent) * overlap >= percent * (least[others] + least[node])
        return enough & (100 * most[others] >= percent * least[node]) & (100 * most[node] >= percent * least[others])


def linked_groups(
    sets: list[np.ndarray], sizes: np.ndarray, percent: int = PERCENT, blocks: np.ndarray | None = None
) -> np.ndarray:
    """A group number for each set; sets linked directly or through others share it.

    `sizes` are the sizes of the whole sets, whose unshared shingles may be left out.

    With `blocks` (0 or 1 for each set), only sets of different blocks are compared.
    """
    group = np.arange(len(sets))
    if len(sets) < 2:
        return group
    tree = SignatureTree(sets, sizes)
    stack = [(len(tree.levels) - 1, 0, 0)]
    while stack:
        level, node, other = stack.pop()
        if level == 0:
            if group[node] != group[other] and (blocks is None or blocks[node] != blocks[other]):
                both = np.intersect1d(sets[node], sets[other], assume_unique=True).size
                if 100 * both >= percent * (sizes[node] + sizes[other] - both):
                    group[group == group[other]] = group[node]
            continue
        span = LEAF**level
        mine, theirs = group[node * span : (node + 1) * span], group[other * span : (other + 1) * span]
        if (mine == mine[0]).all() and (theirs == mine[0]).all():
            continue  # all linked already
        below = len(tree.levels[level - 1][0])
        for child in range(node * LEAF, min((node + 1) * LEAF, below)):
            rivals = np.arange(max(other * LEAF, child + (level == 1)), min((other + 1) * LEAF, below))
            rivals = rivals[tree.may_link(level - 1, child, rivals, percent)]
            # Near nodes on top of the stack: their merges spare later comparisons.
            stack.extend((level - 1, child, rival) for rival in rivals[::-1].tolist())
    return group


def similar_sets(filed: DataFrame, clusters: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links `a, b` that join the similar sets of each cluster into their components.

    `clusters` has `node` (a set's code) and `component`. Small clusters share a tree,
    whose bitmaps keep them apart.
    """
    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("sets"))
    trees = clusters.count() // SETS_PER_TREE + 1
    blocks = F.ceil(F.col("sets") / (LARGEST_CLUSTER // 2)).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda i: F.struct(F.least(i, own).alias("i"), F.greatest(i, own).alias("j")))
    alone = F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))
    large = F.col("sets") > LARGEST_CLUSTER
    placed = clusters.join(sizes, "component").select(
        F.col("node").alias("set_code"),
        F.when(large, F.xxhash64("component")).otherwise(F.pmod("component", F.lit(trees))).alias("tree"),
        own.alias("block"),
        F.col("component").alias("cluster"),
        F.explode(F.when(large, pairs).otherwise(alone)).alias("pair"),
    )

    def join(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("cluster", "ascending"), ("n_shingles", "ascending"), ("set_code", "ascending")])
        sets = [np.sort(x.values.to_numpy().view(np.uint64)) for x in table["shared"]]
        codes, sizes = table["set_code"].to_numpy(), table["n_shingles"].to_numpy()
        group = linked_groups(sets, sizes, percent, None if key[1] == key[2] else table["block"].to_numpy())
        found = np.flatnonzero(group != np.arange(len(group)))
        return pa.table({"a": codes[found], "b": codes[group[found]]})

    return (
        placed.join(filed, "set_code")
        .select("tree", "pair.i", "pair.j", "set_code", "block", "cluster", "n_shingles", "shared")
        .groupBy("tree", "i", "j")
        .applyInArrow(join, "a long, b long")
    )


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """For each row: `doc_id, n_shingles, component_id`.

    Documents link when their shingles' intersection is at least `percent` % of the
    union; `component_id` is the smallest `doc_id` reachable by links. Texts that are
    null or have no words link with nothing. Repeated rows give a row each.
    """
    sets = document_sets(docs)
    rows = staged(sets.select("doc_id", "n_shingles", "set_code"), "sets")
    filed = staged(shared_shingles(sets, percent), "filed")
    clusters = staged(components(cluster_links(filed, percent)), "clusters")
    groups = components(similar_sets(filed, clusters, percent))
    holders = rows.where(F.col("n_shingles") > 0).groupBy("set_code").agg(F.min("doc_id").alias("doc_id"))
    holder = holders.join(groups, F.col("set_code") == F.col("node"), "left")
    group = F.coalesce("component", "set_code")
    lowest = holder.select("set_code", F.min("doc_id").over(Window.partitionBy(group)).alias("component_id"))
    return rows.join(lowest, "set_code", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def drop_near_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """`docs` with one text of each component, the one with the smallest `doc_id`.

    Texts are told apart by a hash of their own, so rows without a `doc_id`, or with a shared
    one, are judged like all others; a missing id comes last. Rows of equal text stay or go
    together: exact copies are for `drop_exact_copies`. Texts that are null or have no
    words stay.
    """
    text = F.xxhash64(F.coalesce("text", F.lit("")))
    groups = staged(near_duplicates(docs.select(text.alias("doc_id"), "text"), percent).distinct(), "groups")
    # Only components with several texts have anything to decide.
    several = groups.where("doc_id != component_id").select("component_id").distinct()
    members = groups.join(several, "component_id", "left_semi").withColumnRenamed("doc_id", "text_hash")
    lowest = docs.groupBy(text.alias("text_hash")).agg(F.min("doc_id").alias("lowest"))
    ranked = staged(members.join(lowest, "text_hash"), "members")
    first = F.min_by("text_hash", F.struct(F.col("lowest").isNull(), "lowest", "text_hash"))
    kept = ranked.groupBy("component_id").agg(first.alias("text_hash"))
    others = ranked.select("text_hash").join(kept, "text_hash", "left_anti")
    return docs.join(others, text == F.col("text_hash"), "left_anti")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the whole `documents` table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
