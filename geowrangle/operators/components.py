"""Connected components of an undirected graph, by alternating star rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geowrangle.session import cut_lineage


def _stars(edges: DataFrame, upward: bool) -> DataFrame:
    """One round: tie each node's neighbours (the larger ones, or the smaller ones) to its smallest neighbour."""
    ends = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if upward:
        ends = ends.union(edges.select("b", "a"))
    least = ends.groupBy("u").agg(F.min("v").alias("m"))
    tied = ends.join(least, "u")
    if upward:
        out = tied.filter("v > u").select(F.col("v").alias("a"), F.least("u", "m").alias("b"))
    else:
        out = tied.select(F.col("v").alias("a"), F.col("m").alias("b")).union(least.select("u", "m"))
    return out.filter("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach.

    ``edges`` has the long columns ``a`` and ``b``. Returns ``node`` and
    ``component`` for every node of an edge between two different nodes; an
    empty graph gives no rows. Every round's edges are checkpointed. A node
    with very many edges costs one row a task in each grouping, and its side of
    a join can be split, so no group is gathered in one task.
    """
    def mark(rows: DataFrame):
        return rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    now = cut_lineage(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = mark(now)
    while seen[0]:
        now = cut_lineage(_stars(_stars(now, upward=True), upward=False))
        before, seen = seen, mark(now)
        if before == seen:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
