"""Connected components of a graph that lives in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from citytrace.llm.staging import staged


def _star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Links each node's neighbours to the smallest node among them and itself.

    The large star moves only the larger neighbours; the small star looks only at
    the smaller ones. Alternated, they turn each component into a star around its
    smallest node in few rounds, without ever gathering a node's neighbours.
    """
    if larger_only:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = F.least("a", F.min("b").over(Window.partitionBy("a")))
    starred = both.select("a", "b", low.alias("low"))
    if larger_only:
        moved = starred.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        own = starred.select("a", F.col("low").alias("b"))
        moved = starred.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(own)
    return moved.where("a != b").distinct()


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(edges: DataFrame) -> DataFrame:
    """For each node of `edges` (long columns `a`, `b`): `node, component`, its smallest reachable node.

    Self-links and repeated links are allowed; links with a null end are ignored.
    Each round is written to the shared folder, so a lost executor repeats one round.
    """
    loops = edges.where("a = b").select(F.col("a").alias("node"))
    stars = staged(edges.where("a != b").select("a", "b").distinct(), "links")
    before, now = None, _mark(stars)
    while now != before:
        stars = staged(_star(_star(stars, larger_only=True), larger_only=False), "links")
        before, now = now, _mark(stars)
    leaves = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = stars.select(F.col("b").alias("node")).unionAll(loops).distinct()
    return leaves.unionAll(
        centres.join(leaves.select("node"), "node", "left_anti").select("node", F.col("node").alias("component"))
    )
