"""Equal-frequency binning and bin smoothing.

Values are sorted by ``(value, id)`` and numbered with a distributed exact numbering, so no
single-partition window is needed; bins are runs of ``size`` consecutive values and the
incomplete last run is dropped. Smoothing is a window over ``(group, bin)``, groups of
``size`` rows each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmine.operators.ranking import row_numbers, row_numbers_within


def equal_frequency_bins(df: DataFrame, value: str, id_col: str, size: int, group: str | None = None) -> DataFrame:
    """Add ``bin`` (from 1) and ``pos`` (1..size within the bin); the remainder is dropped.

    With ``group``, binning restarts in every group and each group drops its own remainder.
    """
    if group is None:
        numbered = row_numbers(df, [value, id_col], "_r")
        total = numbered.agg(F.count(F.lit(1)).alias("_n"))
        numbered = numbered.withColumn("_k", F.lit(1)).join(F.broadcast(total.withColumn("_k", F.lit(1))), "_k").drop("_k")
    else:
        numbered = row_numbers_within(df, group, [value, id_col], "_r")
        sizes = numbered.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
        numbered = numbered.join(sizes, group)
    kept = numbered.filter(F.col("_r") <= F.col("_n") - F.pmod(F.col("_n"), F.lit(size)))
    r0 = F.col("_r") - 1
    return kept.withColumns(
        {"bin": (F.floor(r0 / size) + 1).cast("long"), "pos": (F.pmod(r0, F.lit(size)) + 1).cast("int")}
    ).drop("_r", "_n")


def smooth(binned: DataFrame, value: str, size: int, group: str | None = None) -> DataFrame:
    """Add ``by_mean``, ``by_median`` and ``by_boundary`` for each binned value.

    The median is the middle value of the bin in sort order (the mean of the two middle
    values for an even size); the boundary is the bin's minimum when the value is strictly
    nearer to it than to the maximum, else the maximum.
    """
    w = Window.partitionBy(*([group] if group else []), "bin")
    if size % 2:
        median = F.max(F.when(F.col("pos") == (size + 1) // 2, F.col(value))).over(w)
    else:
        middle = F.col("pos").isin(size // 2, size // 2 + 1)
        median = F.avg(F.when(middle, F.col(value))).over(w)
    lo, hi = F.min(value).over(w), F.max(value).over(w)
    return binned.withColumns(
        {
            "by_mean": F.avg(value).over(w),
            "by_median": median,
            "_lo": lo,
            "_hi": hi,
        }
    ).withColumn(
        "by_boundary", F.when(F.col(value) - F.col("_lo") < F.col("_hi") - F.col(value), F.col("_lo")).otherwise(F.col("_hi"))
    ).drop("_lo", "_hi")


def whole_number_bins(series: DataFrame, value: str, id_col: str, size: int) -> DataFrame:
    """One row per bin of a series of whole numbers: ``bin, numbers, by_mean, by_median, by_boundary``.

    All results are whole: the exact mean is cut towards zero, and so is the mean of the two
    middle numbers where ``size`` is even. A number as near to its bin's smallest as to its
    largest becomes the largest.
    """
    bins = equal_frequency_bins(series, value, id_col, size).groupBy("bin").agg(F.array_sort(F.collect_list(value)).alias("numbers"))

    def cut_mean(numbers: F.Column, n: int) -> F.Column:
        wide = "decimal(38,0)"  # sums and distances may pass 64 bits
        total = F.aggregate(numbers, F.lit(0).cast(wide), lambda a, x: (a + x).cast(wide))
        return F.call_function("div", total, F.lit(n))

    middle = F.slice("numbers", (size + 1) // 2, 2 - size % 2)
    low, high = (F.element_at("numbers", i).cast("decimal(20,0)") for i in (1, -1))
    nearer = F.transform("numbers", lambda x: F.when(x - low < high - x, F.element_at("numbers", 1)).otherwise(F.element_at("numbers", -1)))
    return bins.select(
        "bin", "numbers", cut_mean(F.col("numbers"), size).alias("by_mean"),
        cut_mean(middle, 2 - size % 2).alias("by_median"), nearer.alias("by_boundary"),
    )
