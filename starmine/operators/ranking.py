"""Exact row numbers over a total order, computed without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task. Here the rows are
range-partitioned on the order (Spark samples the cut points, so a value repeated by a third
of the rows is still spread when the order ends in a unique tie-breaker), sorted within
partitions, and tagged with their partition and position. After a reliable checkpoint fixes
those tags, per-partition counts (one row per partition) give each partition's offset, which
is broadcast back. The result is exact and every step is distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmine.session import shared_dir


def row_numbers(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str = "row_number",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1, 2, 3, ... in ascending ``order``, which must be a total order."""
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumns(
        {"_pid": F.spark_partition_id().cast("long"), "_mid": F.monotonically_increasing_id()}
    ).checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    position = F.col("_mid") - F.shiftleft(F.col("_pid"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_off") + position + 1)
        .drop("_pid", "_mid", "_off")
    )


def row_numbers_within(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    name: str = "row_number",
) -> DataFrame:
    """Row numbers restarting at 1 in every ``group``, skew-safe.

    A global numbering over ``(group, *order)`` is made first; each group's first number,
    from a partial aggregate, is subtracted. A group holding a third of all rows is thus
    spread over many tasks instead of one window partition.
    """
    numbered = row_numbers(df, [group, *order], "_g")
    starts = numbered.groupBy(group).agg(F.min("_g").alias("_start"))
    return numbered.join(starts, group).withColumn(name, F.col("_g") - F.col("_start") + 1).drop("_g", "_start")


def running_sums(df: DataFrame, order: Sequence[str], sums: dict[str, str]) -> DataFrame:
    """Add, per ``name: column``, the column's sum over all rows up to this one in ``order``.

    ``order`` must be a total order. Sums run inside range partitions; the partitions' totals
    (one row each) give what comes before, so no task sees more than one partition.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    totals = tagged.groupBy("_pid").agg(*[F.sum(c).alias(f"_t_{name}") for name, c in sums.items()])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *[F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0)).alias(f"_b_{name}") for name in sums])
    inside = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        tagged.withColumns({f"_i_{name}": F.sum(c).over(inside) for name, c in sums.items()})
        .join(F.broadcast(offsets), "_pid")
        .withColumns({name: F.col(f"_b_{name}") + F.col(f"_i_{name}") for name in sums})
        .drop("_pid", *[f"{p}{name}" for name in sums for p in ("_b_", "_i_")])
    )
