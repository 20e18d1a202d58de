"""Connected components of large graphs, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmine.session import Materialiser


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest one (or to itself)."""
    both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(edges: DataFrame, save: Materialiser) -> DataFrame:
    """``node, component`` for every node of ``edges`` (a, b); a component is named by its least node.

    Edges count in both directions; loops and repeats do no harm. Only sums are read back
    between rounds; the edges stay in tables that ``save`` writes.
    """
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b")
    current, before = save(ordered.distinct()), None
    while True:
        digest = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_003), F.sum(F.hash("b", "a") % 1_000_033)).first()
        if digest == before:
            break
        before = digest
        current = save(_small_star(_large_star(current)))
    roots = current.select(F.col("b").alias("a"), "b").distinct()
    return current.union(roots).select(F.col("a").alias("node"), F.col("b").alias("component"))


def linked_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, group_node, group_size)`` for every node; a group is named by its lowest node.

    ``edges`` has ``src`` and ``dst``, and links count in both directions. A node without links
    is a group of one.
    """
    save = Materialiser(nodes.sparkSession, "linked_groups")
    found = connected_components(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")), save)
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return nodes.select("node").join(found.join(sizes, "component"), "node", "left").select(
        "node", F.coalesce("component", "node").alias("group_node"), F.coalesce("size", F.lit(1)).cast("long").alias("group_size")
    )
