"""Label encoding: codes 0..k-1 in code-point order of each column's distinct values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmine.operators.joins import bounded
from starmine.operators.ranking import row_numbers_within


def code_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, value, code)`` for every distinct non-null value, and ``(column, k)``.

    Values of all columns are numbered together with a distributed exact numbering that
    restarts per column; Spark compares strings by UTF-8 bytes, which is code-point order.
    """
    values = (
        df.select(*[F.col(c).cast("string").alias(c) for c in columns])
        .unpivot([], list(columns), "column", "value")
        .filter(F.col("value").isNotNull())
        .distinct()
    )
    numbered = row_numbers_within(values, "column", ["value"], "_r")
    return numbered.select("column", "value", (F.col("_r") - 1).cast("int").alias("code"))


def encode(df: DataFrame, columns: Sequence[str], dictionary: DataFrame, suffix: str = "_code") -> DataFrame:
    """Add ``<column><suffix>`` for each column; null (or a value not in the dictionary) gets k."""
    sizes = dictionary.groupBy("column").agg(F.count(F.lit(1)).cast("int").alias("k"))
    out = df
    for c in columns:
        table = bounded(dictionary.filter(F.col("column") == c).select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}")))
        k = sizes.filter(F.col("column") == c).select(F.col("k").alias(f"_k_{c}"))
        out = out.join(table, out[c].cast("string") == table[f"_v_{c}"], "left")
        out = _attach_k(out, k, c)
        out = out.withColumn(c + suffix, F.coalesce(F.col(f"_c_{c}"), F.col(f"_k_{c}"), F.lit(0))).drop(f"_v_{c}", f"_c_{c}", f"_k_{c}")
    return out


def _attach_k(df: DataFrame, k: DataFrame, c: str) -> DataFrame:
    """Attach the one-row ``k`` of column ``c`` (absent when the column has no values)."""
    key = "_k_key"
    return df.withColumn(key, F.lit(1)).join(F.broadcast(k.withColumn(key, F.lit(1))), key, "left").drop(key)
