"""Running totals inside groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    df: DataFrame, group: str, chunk: str, order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's earlier rows in ``(chunk, *order)``.

    ``chunk`` cuts each group into parts of a few thousand rows. Sums are run inside each part
    and over the parts' totals, so no task sees a whole group, however large it is.
    """
    earlier = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(group, chunk).agg(F.sum(value).alias("_total"))
    parts = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(group, chunk, F.coalesce(F.sum("_total").over(parts), F.lit(0)).alias("_before"))
    inside = df.withColumn("_inside", F.coalesce(F.sum(value).over(earlier), F.lit(0)))
    return inside.join(before, [group, chunk]).withColumn(name, F.col("_before") + F.col("_inside")).drop(
        "_before", "_inside"
    )
