"""Lloyd's k-means with given start centroids, one Spark job per iteration.

In each iteration every task assigns its points to their nearest centroids (ties to the lower
cluster) and adds them up per cluster; only these k x (d + 1) sums reach the driver. An empty cluster keeps its
centroid. The points are checkpointed once, so every iteration rereads a fixed input.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmine.operators.vectors import nearest
from starmine.session import shared_dir


def kmeans(
    points: DataFrame,
    col: str,
    start: Sequence[Sequence[float]],
    max_iter: int = 100,
    atol: float = 1e-4,
    rtol: float = 1e-5,
) -> tuple[list[list[float]], int]:
    """Final centroids and the number of iterations run.

    Stops after the first iteration in which every coordinate moved by at most
    ``atol + rtol * abs(new value)``, or after ``max_iter`` iterations.
    """
    return kmeans_runs(points, col, [start], max_iter, atol, rtol)[0]


def kmeans_runs(
    points: DataFrame,
    col: str,
    starts: Sequence[Sequence[Sequence[float]]],
    max_iter: int = 100,
    atol: float = 1e-4,
    rtol: float = 1e-5,
) -> list[tuple[list[list[float]], int]]:
    """``kmeans`` from each of several starts; the runs share their passes over the points."""
    shared_dir(points.sparkSession)
    runs = [([list(map(float, c)) for c in start], 0) for start in starts]
    # Checkpointed for a fixed input that survives lost executors, cached for fast rereads.
    fixed = points.select(col).checkpoint().persist()
    moving = list(range(len(runs)))
    try:
        for iteration in range(1, max_iter + 1):
            if not moving:
                break
            moved = []
            for i, new in zip(moving, _next_centres(fixed, [runs[i][0] for i in moving])):
                pairs = [(n, o) for nc, oc in zip(new, runs[i][0]) for n, o in zip(nc, oc)]
                if any(abs(n - o) > atol + rtol * abs(n) for n, o in pairs):
                    moved.append(i)
                runs[i] = (new, iteration)
            moving = moved
    finally:
        fixed.unpersist()
    return runs


def _next_centres(points: DataFrame, runs: list[list[list[float]]]) -> list[list[list[float]]]:
    """Per run, the mean of the points nearest to each centre; a centre with no points stays."""
    centres = [np.array(centres) for centres in runs]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(old), old.shape[1] + 1)) for old in centres]
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, centres[0].shape[1])
            for old, total in zip(centres, totals):
                far = np.stack([((x - centre) ** 2).sum(axis=1) for centre in old])
                own = far.argmin(axis=0)  # ties go to the lower cluster
                for j in range(old.shape[1]):
                    total[:, j] += np.bincount(own, x[:, j], len(old))
                total[:, -1] += np.bincount(own, minlength=len(old))
        yield pa.RecordBatch.from_arrays([pa.array([np.concatenate(totals).ravel().tolist()])], ["sums"])

    parts = [r["sums"] for r in points.mapInArrow(sums, "sums array<double>").collect()]
    added = np.sum(parts, axis=0).reshape(-1, centres[0].shape[1] + 1) if parts else None
    result, first = [], 0
    for old in centres:
        new = old.copy()
        if added is not None:
            total = added[first:first + len(old)]
            filled = total[:, -1] > 0
            new[filled] = total[filled, :-1] / total[filled, -1:]
        first += len(old)
        result.append(new.tolist())
    return result


def assign(points: DataFrame, col: str, centres: Sequence[Sequence[float]]) -> DataFrame:
    """Add ``cluster`` (from 1) and ``distance`` to the nearest centroid."""
    cluster, d2 = nearest(col, centres)
    return points.withColumns({"cluster": cluster.cast("int"), "distance": F.sqrt(d2)})


def centroid_table(points: DataFrame, col: str, centres: Sequence[Sequence[float]]) -> DataFrame:
    """``(cluster, features, size, sse)`` for clusters 1..k, empty ones included."""
    spark = points.sparkSession
    stats = assign(points, col, centres).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), F.sum(F.col("distance") * F.col("distance")).alias("sse")
    )
    table = spark.createDataFrame(
        [(i + 1, [float(x) for x in c]) for i, c in enumerate(centres)], "cluster int, features array<double>"
    )
    return table.join(stats, "cluster", "left").select(
        "cluster", "features", F.coalesce("size", F.lit(0)).cast("long").alias("size"), F.coalesce("sse", F.lit(0.0)).alias("sse")
    )
