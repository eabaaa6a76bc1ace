"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.store import Workspace


def _toward_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Reconnect each node's neighbours to its least neighbour or itself: the
    larger ones only, or (with edges from larger to smaller) all smaller ones."""
    if larger_only:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = edges.join(least, "a")
    if larger_only:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    moved = joined.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b")))


def components(edges: DataFrame, space: Workspace, name: str) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: long); a component
    is named by its least node.

    Neighbours are moved to ever smaller nodes until each component is a star
    around its least one, which takes about log(size) rounds of joins.  No node's
    neighbours meet in one task, and each round is a written table.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs = space.keep(pairs, f"{name}-0")
    mark = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before, step = mark(pairs), 0
    while before[0]:
        step += 1
        moved = _toward_least(pairs, larger_only=True).distinct()
        pairs = space.keep(_toward_least(moved, larger_only=False).distinct(), f"{name}-{step}")
        now = mark(pairs)
        if now == before:
            break
        before = now
    nodes = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
