"""The unlimited-depth tree against a plain recursive one, for small and large nodes."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmine.operators.numeric_tree import _best_split, grow_tree


def _entropy(labels):
    shares = [labels.count(c) / len(labels) for c in set(labels)]
    return -sum(p * math.log2(p) for p in shares) + 0.0


def _plain(rows, path, out):
    """rows: [(vector, label)]; fills out[path] = (feature, threshold, n_0, n_1)."""
    labels = [y for _, y in rows]
    candidates = []
    if len(set(labels)) > 1:
        for f in range(len(rows[0][0])):
            values = sorted({x[f] for x, _ in rows})
            for low, high in zip(values, values[1:]):
                t = (low + high) / 2
                left = [y for x, y in rows if x[f] <= t]
                right = [y for x, y in rows if x[f] > t]
                after = (len(left) * _entropy(left) + len(right) * _entropy(right)) / len(rows)
                candidates.append((after, f, t))
    if not candidates:
        out[path] = (None, None, labels.count(0), labels.count(1))
        return
    least = min(c[0] for c in candidates)
    _, f, t = min((c for c in candidates if c[0] <= least + 1e-12), key=lambda c: c[1:])
    out[path] = (f + 1, t, labels.count(0), labels.count(1))
    _plain([r for r in rows if r[0][f] <= t], path + "L", out)
    _plain([r for r in rows if r[0][f] > t], path + "R", out)


def _classify(tree, x):
    path = ""
    while tree[path][0] is not None:
        path += "L" if x[tree[path][0] - 1] <= tree[path][1] else "R"
    return int(tree[path][3] > tree[path][2])


@pytest.mark.parametrize(("node_rows", "piece_rows"), [(12, 12), (1000, 1000), (1000, 12), (40, 5)])
def test_tree_equals_plain_tree(spark, node_rows, piece_rows):
    rng = random.Random(5)
    # Few distinct values: equal vectors with different labels, ties and splits without gain.
    rows = [(i, [float(rng.randrange(4)), rng.randrange(5) / 2, 1.0], rng.randrange(2), i % 5 > 0) for i in range(90)]
    rows += [(100 + i, [9.0, 9.0, 1.0], i % 2, True) for i in range(30)]
    df = spark.createDataFrame(rows, "id long, x array<double>, y int, train boolean")
    nodes, predicted = grow_tree(df, "id", "x", "y", F.col("train"), node_rows=node_rows, piece_rows=piece_rows)
    want = {}
    _plain([(x, y) for _, x, y, train in rows if train], "", want)
    got = {r["path"]: (r["feature"], r["threshold"], r["n_0"], r["n_1"]) for r in nodes.collect()}
    assert got == want
    assert {r["id"]: r["predicted"] for r in predicted.collect()} == {
        i: _classify(want, x) for i, x, _, train in rows if not train
    }


def test_tree_of_no_rows_is_empty(spark):
    df = spark.createDataFrame([], "id long, x array<double>, y int")
    nodes, predicted = grow_tree(df, "id", "x", "y", F.lit(True))
    assert nodes.count() == 0 and predicted.count() == 0


def test_long_runs_of_candidates_are_searched_like_single_ones():
    # 6,000 rows are searched by bounds. Few distinct values give ties, many give long runs.
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.integers(0, 5, 6000), rng.normal(size=6000), rng.integers(0, 900, 6000)]).astype(float)
    y = (rng.random(6000) < np.where(x[:, 1] > 1, 0.7, 0.4)).astype(np.int8)
    counts = np.arange(6001.0)
    weights = counts * np.log2(np.maximum(counts, 1))
    got = _best_split(x, y, x.argsort(axis=0, kind="stable").T, weights)
    candidates = []
    for f in range(3):
        values = np.unique(x[:, f])
        for t in (values[1:] + values[:-1]) / 2:
            left = x[:, f] <= t
            sides = [(side.sum(), y[side].mean()) for side in (left, ~left)]
            after = sum(-n * (p * np.log2(p or 1) + (1 - p) * np.log2(1 - p or 1)) for n, p in sides) / 6000
            candidates.append((after, f, t))
    least = min(candidates)[0]
    assert got == min(c[1:] for c in candidates if c[0] <= least + 1e-12)
