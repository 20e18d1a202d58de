"""Fixed-length numeric vectors in ``array<double>`` columns.

Vector arithmetic is unrolled into one column expression per coordinate, so it stays inside
whole-stage code generation instead of going through higher-order array functions.
Coordinates are read with ``get``, which gives null past the end of an array: Catalyst may
evaluate an expression on a row before the filter that drops short vectors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def valid_vectors(df: DataFrame, col: str, dim: int) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined): valid vectors are non-null with exactly ``dim`` finite values."""
    finite = F.forall(
        col, lambda x: x.isNotNull() & ~F.isnan(x) & (x != float("inf")) & (x != float("-inf"))
    )
    ok = F.col(col).isNotNull() & (F.size(col) == dim) & finite
    ok = F.coalesce(ok, F.lit(False))
    reason = (
        F.when(F.col(col).isNull(), "null_vector")
        .when(F.size(col) != dim, "wrong_length")
        .otherwise("non_finite_value")
    )
    return df.filter(ok), df.filter(~ok).withColumn("reason", reason)


def coords(col: str, dim: int) -> list[Column]:
    return [F.get(F.col(col), j) for j in range(dim)]


def squared_distance(col: str, centre: Sequence[float]) -> Column:
    """Squared Euclidean distance of a vector column to a literal point."""
    total = None
    for j, c in enumerate(centre):
        d = F.get(F.col(col), j) - F.lit(float(c))
        total = d * d if total is None else total + d * d
    return total


def nearest(col: str, centres: Sequence[Sequence[float]]) -> tuple[Column, Column]:
    """(index from 1, squared distance) of the nearest centre; ties go to the lower index.

    The expression grows linearly with the number of centres: the minimum is a ``least``
    over the distances and the index the first position holding it.
    """
    dists = [squared_distance(col, c) for c in centres]
    best_d = F.least(*dists) if len(dists) > 1 else dists[0]
    best_i = F.array_position(F.array(*dists), best_d).cast("int")
    return best_i, best_d

