"""Joins against a side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a checked side is broadcast; above it the join shuffles both sides.
BROADCAST_MAX_ROWS = 1_000_000


def bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` if it holds at most ``max_rows`` rows, else ``df`` unchanged.

    The count is one small job over a side that is usually a model or a dictionary. Above
    the bound Spark plans a shuffle join (and AQE may still pick a broadcast at run time).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    The row is broadcast and matched on a constant key, so the plan is a broadcast hash join
    with a single build row.
    """
    key = "_scalar_key"
    return df.withColumn(key, F.lit(1)).join(
        F.broadcast(one_row.withColumn(key, F.lit(1))), key
    ).drop(key)
