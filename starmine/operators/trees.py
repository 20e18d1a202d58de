"""A depth-limited entropy decision tree on integer-coded features, grown level by level.

Each level is one Spark aggregate: rows are routed to their current node by a CASE
expression compiled from the splits chosen so far, features are unpivoted, and rows are
counted per ``(node, feature, code, label)``. That table is bounded by nodes x codes x labels,
whatever the row count; the driver reads it and picks each node's split (as MLlib's tree
learner does with its per-node statistics). Splits are ``code <= t``; the split of largest
information gain wins, ties within a tolerance going to the earlier feature, then the
smaller threshold.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmine.functions.schema import schema

NODE_SCHEMA = schema(
    "node_id bigint, depth int, feature string, threshold int, n_rows bigint, n_no bigint, n_yes bigint, "
    "entropy double, prediction string"
)


def _entropy(counts: Sequence[int]) -> float:
    n = sum(counts)
    if n == 0:
        return 0.0
    return 0.0 - sum((c / n) * math.log2(c / n) for c in counts if c > 0) + 0.0


@dataclass
class Node:
    node_id: int
    depth: int
    counts: list[int]
    feature: str | None = None
    threshold: int | None = None
    children: list[int] = field(default_factory=list)


@dataclass
class Tree:
    features: list[str]
    classes: list[str]
    nodes: dict[int, Node]

    def prediction(self, node: Node) -> str:
        best = 0
        for i, c in enumerate(node.counts):
            if c > node.counts[best]:
                best = i
        return self.classes[best]

    def route(self, depth: int | None = None) -> Column:
        """Node id reached by a row, descending at most to ``depth``."""

        def walk(node_id: int) -> Column:
            node = self.nodes.get(node_id)
            if node is None or node.feature is None or (depth is not None and node.depth >= depth):
                return F.lit(node_id).cast("long")
            return F.when(F.col(node.feature) <= node.threshold, walk(2 * node_id)).otherwise(walk(2 * node_id + 1))

        return walk(1)

    def predict(self) -> Column:
        """The label of the leaf a row reaches, as one expression."""

        def walk(node_id: int) -> Column:
            node = self.nodes[node_id]
            if node.feature is None:
                return F.lit(self.prediction(node))
            return F.when(F.col(node.feature) <= node.threshold, walk(2 * node_id)).otherwise(walk(2 * node_id + 1))

        return walk(1)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = []
        for node in sorted(self.nodes.values(), key=lambda n: n.node_id):
            counts = dict(zip(self.classes, node.counts))
            rows.append(
                (node.node_id, node.depth, node.feature, node.threshold, sum(node.counts),
                 counts.get("No", 0), counts.get("Yes", 0), _entropy(node.counts), self.prediction(node))
            )
        return spark.createDataFrame(rows, NODE_SCHEMA)


def fit_tree(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    classes: Sequence[str],
    max_depth: int = 3,
    tolerance: float = 1e-12,
) -> Tree:
    """Grow the tree on rows with a non-null label; ``classes`` orders labels for ties."""
    features, classes = list(features), list(classes)
    rows = df.filter(F.col(label).isNotNull()).select(*features, label)
    tree = Tree(features, classes, {})
    frontier = [1]
    depth = 0
    while frontier:
        routed = rows.withColumn("_node", tree.route() if tree.nodes else F.lit(1).cast("long"))
        active = routed.filter(F.col("_node").isin(frontier))
        long = active.unpivot(["_node", label], features, "_feature", "_code")
        stats = long.groupBy("_node", "_feature", "_code", label).agg(F.count(F.lit(1)).alias("n")).collect()
        table: dict[int, dict[str, dict[int, list[int]]]] = defaultdict(lambda: defaultdict(lambda: defaultdict(lambda: [0] * len(classes))))
        for r in stats:
            if r[label] in classes and r["_code"] is not None:
                table[r["_node"]][r["_feature"]][int(r["_code"])][classes.index(r[label])] += r["n"]
        next_frontier = []
        for node_id in frontier:
            per_feature = table.get(node_id)
            if per_feature is None:
                continue
            counts = [0] * len(classes)
            for code_counts in per_feature[features[0]].values():
                counts = [a + b for a, b in zip(counts, code_counts)]
            node = Node(node_id, depth, counts)
            tree.nodes[node_id] = node
            parent_h = _entropy(counts)
            n = sum(counts)
            if depth >= max_depth or parent_h == 0.0:
                continue
            best = None
            for f in features:
                codes = sorted(per_feature[f])
                left = [0] * len(classes)
                for t in codes[:-1]:
                    left = [a + b for a, b in zip(left, per_feature[f][t])]
                    right = [a - b for a, b in zip(counts, left)]
                    nl, nr = sum(left), sum(right)
                    gain = parent_h - (nl / n) * _entropy(left) - (nr / n) * _entropy(right)
                    if best is None or gain > best[0] + tolerance:
                        best = (gain, f, t)
            if best is None or best[0] <= tolerance:
                continue
            node.feature, node.threshold = best[1], best[2]
            next_frontier += [2 * node_id, 2 * node_id + 1]
        frontier = next_frontier
        depth += 1
    return tree
