"""An entropy decision tree on numeric vectors with exact thresholds and no depth limit.

A split sends rows with ``feature <= threshold`` left; thresholds lie half-way between two
neighbouring distinct values of the node. The split of largest information gain is taken, even
at gain 0; gains within 1e-12 of it tie and go to the lower feature, then the lower threshold.
Only nodes with one label or with equal vectors are leaves.

Nodes of more than ``node_rows`` training rows are split by Spark, one level at a time: values
are counted per node and feature, and running class counts over the sorted values give every
candidate's gain. A smaller node is a group of its own: one task splits it down to pieces of
``piece_rows`` rows, which are dealt out to all tasks. All ways choose the same splits. Rows to classify travel down with the training rows, so
no task and no broadcast holds the whole tree.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmine.operators.ranking import running_sums
from starmine.session import Materialiser

TOLERANCE = 1e-12
# Vectors of eight values: 32 MB.
NODE_ROWS = 2**19
PIECE_ROWS = 2**12
# Neighbouring candidates whose best split is bounded together.
RUN = 64
NODE_COLUMNS = ["path", "depth", "feature", "threshold", "n_rows", "n_0", "n_1", "entropy", "prediction"]
GROWN = (
    "path string, depth int, feature int, threshold double, n_rows long, n_0 long, n_1 long, "
    "entropy double, prediction int, row_id long, x array<double>, y int, train boolean"
)


def _entropy(ones: Column, rows: Column) -> Column:
    p = ones / rows
    return F.when((ones == 0) | (ones == rows), 0.0).otherwise(-p * F.log2(p) - (1 - p) * F.log2(1 - p))


def _entropies(ones: np.ndarray, rows: np.ndarray) -> np.ndarray:
    p = ones / rows
    q = 1 - p
    return -p * np.log2(np.where(p > 0, p, 1)) - q * np.log2(np.where(q > 0, q, 1)) + 0.0


def _between(low: float, high: float) -> float:
    """A threshold with ``low`` on its left and ``high`` on its right."""
    middle = low / 2 + high / 2 if np.isinf(low + high) else (low + high) / 2
    return float(middle if middle < high else low)


def _best_split(x: np.ndarray, y: np.ndarray, order: np.ndarray, weights: np.ndarray) -> tuple[int, float] | None:
    """Feature (from 0) and threshold of a node's best split, or None where all its vectors are equal.

    ``order`` holds, for each feature, the node's rows of ``x`` and ``y`` sorted by value, and
    ``weights[k]`` is ``k * log2(k)``. Entropy after a split is concave in the ones and zeros on its
    left, so a run of candidates is nowhere below the least of its four corners. Only runs
    that may hold the best split are looked at row by row.
    """
    features, n = order.shape
    labels = y[order]
    starts = np.arange(0, n, RUN)
    ones = np.zeros((features, len(starts) + 1), dtype=np.int64)
    np.add.reduceat(labels, starts, axis=1, dtype=np.int64).cumsum(axis=1, out=ones[:, 1:])
    zeros = np.append(starts, n) - ones
    n_1 = int(ones[0, -1])

    def after(one: np.ndarray, zero: np.ndarray) -> np.ndarray:
        left = weights[one + zero] - weights[one] - weights[zero]
        return (left + weights[n - one - zero] - weights[n_1 - one] - weights[n - n_1 - zero]) / n

    bounds, more = np.zeros(features * len(starts)), features * len(starts)
    if n > 64 * RUN:  # below, looking at all rows costs less than the bounds
        corners = [after(one, zero) for one in (ones[:, :-1], ones[:, 1:]) for zero in (zeros[:, :-1], zeros[:, 1:])]
        bounds, more = np.minimum.reduce(corners).ravel(), 8
    runs = bounds.argsort()
    least, found, done = np.inf, [], 0
    while done < len(runs) and bounds[runs[done]] <= least + 2 * TOLERANCE:
        f, run = (part[:, None] for part in np.divmod(runs[done:done + more], len(starts)))
        done, more = done + more, min(4 * more, 8192)
        last = starts[run] + np.arange(RUN)
        inside = last < n - 1
        last = np.minimum(last, n - 2)
        one = ones[f, run] + labels[f, last].cumsum(axis=1)
        cut = inside & (x[order[f, last + 1], f] > x[order[f, last], f])
        one, last, f = one[cut], last[cut], np.broadcast_to(f, cut.shape)[cut]
        value = after(one, last + 1 - one)
        least = min(least, value.min(initial=np.inf))
        found.append((f, last, value))
    if least == np.inf:
        return None
    f, last, value = (np.concatenate(part) for part in zip(*found))
    feature, at = min(zip(*(part[value <= least + TOLERANCE].tolist() for part in (f, last))))
    return feature, _between(x[order[feature, at], feature], x[order[feature, at + 1], feature])


def _grow(piece_rows: int):
    """The subtree below one node, and the leaf label of the group's rows to classify.

    Nodes of up to ``piece_rows`` training rows are not split: their rows are handed on under
    their path, for other tasks to go on with.
    """

    def run(group: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(group["x"].to_numpy())
        y = group["y"].to_numpy(dtype=np.int8)
        ids = group["row_id"].to_numpy()
        train = group["train"].to_numpy(dtype=bool)
        # A node's training rows are repeated for each chunk of rows to classify; one reports the nodes.
        reports = group["chunk"].iloc[0] == 0
        own = np.flatnonzero(train).astype(np.int32)
        counts = np.arange(len(own) + 1, dtype=float)
        weights = counts * np.log2(np.maximum(counts, 1))
        nodes, labels, pieces, left = [], [], [], np.zeros(len(x), dtype=bool)
        open_nodes = [(group["path"].iloc[0], own[x[own].argsort(axis=0, kind="stable").T], np.flatnonzero(~train))]
        while open_nodes:
            path, order, asked = open_nodes.pop()
            n, ones = order.shape[1], int(y[order[0]].sum())
            if n <= piece_rows:
                rows = np.concatenate([order[0], asked]) if reports else asked
                pieces.append(group.iloc[rows][["row_id", "x", "y", "train"]].assign(path=path))
                continue
            split = _best_split(x, y, order, weights) if 0 < ones < n else None
            label = int(2 * ones > n)
            feature, threshold = (split[0] + 1, split[1]) if split else (None, None)
            entropy = float(_entropies(np.array(ones), np.array(n)))
            nodes.append((path, len(path), feature, threshold, n, n - ones, ones, entropy, label, None))
            if split is None:
                labels += [(None,) * 8 + (label, row) for row in ids[asked].tolist()]
                continue
            left[order[0]] = x[order[0], split[0]] <= threshold
            left[asked] = x[asked, split[0]] <= threshold
            for turn, side in (("L", left), ("R", ~left)):
                open_nodes.append((path + turn, order[side[order]].reshape(len(order), -1), asked[side[asked]]))
        rows = labels + (nodes if reports else [])
        out = pd.concat([pd.DataFrame(rows, columns=[*NODE_COLUMNS, "row_id"], dtype=object).assign(x=None), *pieces])
        out = out.reindex(columns=[*NODE_COLUMNS, "row_id", "x", "y", "train"])
        whole = ("depth", "feature", "n_rows", "n_0", "n_1", "prediction", "row_id", "y")
        return out.astype({c: "Int64" for c in whole} | {"threshold": float, "entropy": float, "train": "boolean"})

    return run


def _grow_below(parts: list[DataFrame], node_rows: int, piece_rows: int) -> DataFrame:
    """Each path's rows as a group for ``_grow``; many rows to classify are dealt out in chunks."""
    rest = reduce(DataFrame.unionByName, parts)
    chunks = rest.groupBy("path").agg(F.greatest(F.lit(1), F.ceil(F.count_if(~F.col("train")) / node_rows)).alias("chunks"))
    own_chunk = F.array(F.pmod(F.xxhash64("row_id"), "chunks"))
    every_chunk = F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)
    dealt = rest.join(chunks, "path").withColumn("chunk", F.explode(F.when(F.col("train"), every_chunk).otherwise(own_chunk)))
    return dealt.drop("chunks").groupBy("path", "chunk").applyInPandas(_grow(piece_rows), GROWN)


def _level_splits(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(path, feature, threshold)`` of each node that can be split, from running class counts."""
    counts = (
        rows.filter("train")
        .select("path", F.posexplode("x").alias("f", "v"), "y")
        .groupBy("path", "f", "v")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("ones"))
    )
    running = running_sums(counts, ["path", "f", "v"], {"_n": "n", "_ones": "ones"})
    starts = running.groupBy("path", "f").agg(
        F.min(F.col("_n") - F.col("n")).alias("_n0"), F.min(F.col("_ones") - F.col("ones")).alias("_ones0")
    )
    left, ones = F.col("_n") - F.col("_n0"), F.col("_ones") - F.col("_ones0")
    candidates = (
        running.join(starts, ["path", "f"])
        .select("path", "f", "v", left.alias("left"), ones.alias("left_ones"))
        .join(nodes.select("path", "n_rows", "n_1"), "path")
        .filter("left < n_rows")
    )
    right, right_ones = F.col("n_rows") - F.col("left"), F.col("n_1") - F.col("left_ones")
    after = (F.col("left") * _entropy(F.col("left_ones"), F.col("left")) + right * _entropy(right_ones, right)) / F.col("n_rows")
    candidates = candidates.select("path", "f", "v", after.alias("after"))
    least = candidates.groupBy("path").agg(F.min("after").alias("least"))
    best = (
        candidates.join(least, "path")
        .filter(F.col("after") <= F.col("least") + TOLERANCE)
        .groupBy("path")
        .agg(F.min(F.struct("f", "v")).alias("b"))
        .select("path", "b.f", F.col("b.v").alias("low"))
    )
    high = running.join(best, ["path", "f"]).filter("v > low").groupBy("path", "f", "low").agg(F.min("v").alias("high"))
    total = F.col("low") + F.col("high")
    middle = F.when(F.abs(total) == float("inf"), F.col("low") / 2 + F.col("high") / 2).otherwise(total / 2)
    threshold = F.when(middle < F.col("high"), middle).otherwise(F.col("low"))
    return high.select("path", (F.col("f") + 1).alias("feature"), threshold.alias("threshold"))


def grow_tree(
    rows: DataFrame, id_col: str, vec_col: str, label_col: str, train: Column, node_rows: int = NODE_ROWS,
    piece_rows: int = PIECE_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Grow the tree on the rows where ``train`` holds and classify the others.

    Labels are 0 or 1 and vectors finite and of one length. Returns the nodes (``path`` is the
    turns from the root as letters L and R) and ``(id_col, predicted)``. Without training rows
    both are empty. One task holds at most about twice ``node_rows`` rows.
    """
    save = Materialiser(rows.sparkSession, "numeric_tree")
    active = save(
        rows.select(
            F.lit("").alias("path"), F.col(id_col).cast("long").alias("row_id"), F.col(vec_col).alias("x"),
            F.col(label_col).cast("int").alias("y"), train.alias("train"),
        )
    )
    columns = active.columns
    nodes, labels, medium, small = [], [], [], []
    piece_rows = min(piece_rows, node_rows)
    while True:
        ones = F.count_if(F.col("train") & (F.col("y") == 1))
        sizes = save(active.groupBy("path").agg(F.count_if("train").alias("n_rows"), ones.alias("n_1")))
        large = sizes.filter(F.col("n_rows") > node_rows)
        for parts, least, most in ((small, 1, piece_rows), (medium, piece_rows + 1, node_rows)):
            parts.append(active.join(sizes.filter(F.col("n_rows").between(least, most)), "path", "left_semi"))
        if large.isEmpty():
            break
        held = active.join(large, "path")
        mixed = large.filter("n_1 > 0 AND n_1 < n_rows")
        splits = save(_level_splits(active.join(mixed, "path", "left_semi"), mixed))
        found = large.join(splits, "path", "left")
        label = (2 * F.col("n_1") > F.col("n_rows")).cast("int")
        nodes.append(
            found.select(
                "path", F.length("path").alias("depth"), "feature", "threshold", "n_rows",
                (F.col("n_rows") - F.col("n_1")).alias("n_0"), "n_1",
                _entropy(F.col("n_1"), F.col("n_rows")).alias("entropy"), label.alias("prediction"),
            )
        )
        labels.append(held.join(splits, "path", "left_anti").filter("NOT train").select("row_id", label.alias("predicted")))
        turn = F.when(F.get("x", F.col("feature") - 1) <= F.col("threshold"), "L").otherwise("R")
        active = save(active.join(splits, "path").withColumn("path", F.concat("path", turn)).select(*columns))
    begun = save(_grow_below(medium, node_rows, piece_rows))
    small.append(begun.filter("train IS NOT NULL").select(*columns))
    grown = begun.filter("train IS NULL").unionByName(save(_grow_below(small, node_rows, 0)))
    all_nodes = grown.filter("row_id IS NULL").select(*NODE_COLUMNS)
    predicted = grown.filter("row_id IS NOT NULL").select("row_id", F.col("prediction").alias("predicted"))
    for part in nodes:
        all_nodes = all_nodes.unionByName(part)
    for part in labels:
        predicted = predicted.unionByName(part)
    return all_nodes, predicted.withColumnRenamed("row_id", id_col)
