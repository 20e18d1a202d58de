"""Exact top-k search by inner product, with bounds from segment statistics.

A vector is cut into segments. From two vectors' segment means and deviations follows a bound
of their inner product: over a segment of m components it is at most
``m * (mean * mean' + deviation * deviation')``. A few long segments rule out most pairs
cheaply, more and shorter ones rule out most of the rest, and only what survives both is
multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Queries sent to all tasks at once; further ones follow in further passes.
QUERY_BLOCK = 4096
SEGMENTS = (4, 16)
CANDIDATE_ROWS = 1024
# Pairs compared component by component at once.
PAIRS = 2**15


def whole_vectors(ids: pa.Array, vectors: pa.Array, scale: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and matrices ``floor(scale * x)``, one pair for each vector length.

    Vectors that are null, empty or hold a null, NaN or infinite component are left out.
    """
    vectors = vectors.cast(pa.list_(pa.float64()))
    keep = np.asarray(vectors.is_valid()) & np.asarray(ids.is_valid())
    ids, vectors = ids.filter(pa.array(keep)), vectors.filter(pa.array(keep))
    lengths = np.asarray(vectors.value_lengths(), dtype=np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    ids = np.asarray(ids, dtype=np.int64)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        matrix = values[starts[rows][:, None] + np.arange(length)]
        finite = np.isfinite(matrix).all(axis=1)
        yield ids[rows[finite]], np.floor(matrix[finite] * scale)


def segment_features(matrix: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations by segment, weighted so that their inner product is the bound."""
    cuts = np.unique(np.linspace(0, matrix.shape[1], segments + 1).astype(int))
    sizes = np.diff(cuts)
    mean = np.add.reduceat(matrix, cuts[:-1], axis=1) / sizes
    square = np.add.reduceat((matrix - np.repeat(mean, sizes, axis=1)) ** 2, cuts[:-1], axis=1)
    return np.hstack([mean * np.sqrt(sizes), np.sqrt(square)])


class Best:
    """The k best candidates of each query so far: higher score first, then smaller id."""

    def __init__(self, queries: np.ndarray, ids: np.ndarray, k: int):
        self.queries, self.ids, self.k = queries, ids, k
        self.features = [segment_features(queries, s) for s in SEGMENTS]
        self.floor = np.full(len(ids), -np.inf)
        self.found = np.empty((3, 0))

    def add(self, ids: np.ndarray, matrix: np.ndarray) -> None:
        at, rows = 0, CANDIDATE_ROWS if np.isfinite(self.floor).all() else 4 * self.k
        while at < len(ids):  # a few rows first: they set floors that rule out most of the rest
            self._add(ids[at : at + rows], matrix[at : at + rows])
            at, rows = at + rows, min(2 * rows, CANDIDATE_ROWS)

    def _add(self, ids: np.ndarray, matrix: np.ndarray) -> None:
        coarse, fine = (segment_features(matrix, s) for s in SEGMENTS)
        slack = 1e-6 * (1 + np.abs(self.floor))  # the bounds are rounded, the scores are not
        least = np.where(np.isfinite(self.floor), self.floor - slack, -np.inf)
        q, c = np.nonzero(self.features[0] @ coarse.T >= least[:, None])
        new = [self.found]
        for at in range(0, len(q), PAIRS):
            some, other = q[at : at + PAIRS], c[at : at + PAIRS]
            keep = np.einsum("ij,ij->i", self.features[1][some], fine[other]) >= least[some]
            keep &= self.ids[some] != ids[other]
            some, other = some[keep], other[keep]
            score = np.einsum("ij,ij->i", self.queries[some], matrix[other])
            keep = score >= self.floor[some]
            new.append(np.vstack([some[keep], ids[other[keep]], score[keep]]))
        self.found = self._top(np.hstack(new))
        counts = np.bincount(self.found[0].astype(int), minlength=len(self.ids))
        last = np.cumsum(counts) - 1
        full = counts == self.k
        self.floor[full] = self.found[2][last[full]]

    def _top(self, found: np.ndarray) -> np.ndarray:
        found = found[:, np.lexsort((found[1], -found[2], found[0]))]
        counts = np.bincount(found[0].astype(int), minlength=len(self.ids))
        rank = np.arange(found.shape[1]) - np.repeat(np.cumsum(counts) - counts, counts)
        return found[:, rank < self.k]


def _search(blocks: list[tuple[np.ndarray, np.ndarray]], k: int, scale: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {matrix.shape[1]: Best(matrix, ids, k) for ids, matrix in blocks}
        for batch in batches:
            for ids, matrix in whole_vectors(batch.column(0), batch.column(1), scale):
                if len(ids) and matrix.shape[1] in best:
                    best[matrix.shape[1]].add(ids, matrix)
        for b in best.values():
            q, vec, score = b.found
            yield pa.RecordBatch.from_arrays(
                [pa.array(b.ids[q.astype(int)]), pa.array(vec.astype(np.int64)), pa.array(score.astype(np.int64))],
                ["query_id", "vec_id", "score"],
            )

    return run


def top_inner_products(
    queries: DataFrame, base: DataFrame, k: int = 5, scale: float = 256.0
) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's k highest inner products in ``base``.

    Both tables have ``vec_id, embedding``. Components are taken as ``floor(scale * x)``, so
    scores are exact integers (while they and the ids stay below 2**53). Ties go to the
    smaller vec_id. A row never finds itself: candidates with the query's id are left out, and
    a query id given twice is asked once, with its smallest vector. Vectors that are null,
    empty or hold a null or non-finite component take no part, nor do candidates of another
    length than the query's. With fewer than k candidates all are returned.

    Queries go to the tasks in blocks of about ``QUERY_BLOCK``, one pass over ``base`` for each.
    """
    spark = base.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    asked = queries.filter(finite).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    found = None
    for block in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        parts = [
            part
            for chunk in rows.to_batches()
            for part in whole_vectors(chunk.column(0), chunk.column(1), scale)
            if len(part[0])
        ]
        shared = spark.sparkContext.broadcast(parts)

        def run(batches, shared=shared):
            return _search(shared.value, k, scale)(batches)

        part = base.select("vec_id", "embedding").mapInArrow(run, "query_id long, vec_id long, score long")
        found = part if found is None else found.unionByName(part)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", F.col("rank").cast("int"), "vec_id", "score")
    )
