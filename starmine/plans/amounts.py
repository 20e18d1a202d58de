"""Binning, smoothing and approximate summaries of booking amounts.

The series is the booking fact's non-null ``total_amount`` values as doubles, one per
booking, ordered by (value, booking_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmine.operators.binning import equal_frequency_bins, smooth
from starmine.plans import hotel as H
from starmine.plans.hotel_jobs import kept_bookings_sql


def amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = H.booking_fact(H.HotelSources.read(spark, data_dir))
    return fact.filter(F.col("total_amount").isNotNull()).select(
        "booking_id", "hotel_id", F.col("total_amount").cast("double").alias("value")
    )


def _smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    binned = equal_frequency_bins(amounts(spark, data_dir).drop("hotel_id"), "value", "booking_id", 3)
    return smooth(binned, "value", 3)


def amount_equal_frequency_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bins of three sorted amounts; the largest n mod 3 amounts are dropped."""
    binned = equal_frequency_bins(amounts(spark, data_dir).drop("hotel_id"), "value", "booking_id", 3)
    return binned.select("booking_id", "value", "bin")


def amount_smooth_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _smoothed(spark, data_dir).select("booking_id", "value", "bin", F.col("by_mean").alias("smoothed"))


def amount_smooth_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return _smoothed(spark, data_dir).select("booking_id", "value", "bin", F.col("by_median").alias("smoothed"))


def amount_smooth_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _smoothed(spark, data_dir).select("booking_id", "value", "bin", F.col("by_boundary").alias("smoothed"))


def hotel_amount_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel, bins of five sorted amounts smoothed by bin mean and median."""
    binned = equal_frequency_bins(amounts(spark, data_dir), "value", "booking_id", 5, group="hotel_id")
    return smooth(binned, "value", 5, group="hotel_id").select("hotel_id", "booking_id", "value", "bin", "by_mean", "by_median")


def hotel_distinct_guests_approx(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Distinct guests per hotel from mergeable HLL sketches of 2^lg_k registers.

    Small counts stay in the sketch's sparse coupon mode and are near-exact; large ones have
    a relative standard error of about 1.04 / sqrt(2^lg_k), 0.8% at the default. Sketches
    are built per task and merged, so a hotel with a third of all bookings costs one sketch.
    """
    fact = H.booking_fact(H.HotelSources.read(spark, data_dir))
    sketch = F.hll_sketch_agg("customer_id", lg_k)
    return fact.groupBy("hotel_id").agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("distinct_guests")
    )


def hotel_amount_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Quartiles of each hotel's amounts from a mergeable quantile summary (rank error 1/accuracy)."""
    a = amounts(spark, data_dir)
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (
        a.groupBy("hotel_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("hotel_id", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))
    )


# ---- the same results in SQL ------------------------------------------------------------


def _series_sql(size: int, grouped: bool) -> str:
    """The binned and smoothed series, per hotel when ``grouped``."""
    part = "PARTITION BY hotel_id " if grouped else ""
    bin_keys = "hotel_id, bin" if grouped else "bin"
    return kept_bookings_sql() + f""",
s AS (SELECT booking_id, hotel_id, CAST(total_amount AS DOUBLE) AS value FROM fact WHERE total_amount IS NOT NULL),
r AS (SELECT *, row_number() OVER ({part}ORDER BY value, booking_id) AS rn, count(*) OVER ({part}) AS n FROM s),
binned AS (SELECT *, (rn - 1) // {size} + 1 AS bin, (rn - 1) % {size} + 1 AS pos FROM r WHERE rn <= n - n % {size}),
sm AS (
  SELECT *, avg(value) OVER w AS by_mean,
         max(CASE WHEN pos = {(size + 1) // 2} THEN value END) OVER w AS by_median,
         CASE WHEN value - min(value) OVER w < max(value) OVER w - value THEN min(value) OVER w
              ELSE max(value) OVER w END AS by_boundary
  FROM binned WINDOW w AS (PARTITION BY {bin_keys})
)"""


AMOUNT_EQUAL_FREQUENCY_BINS_SQL = _series_sql(3, False) + "\nSELECT booking_id, value, bin FROM sm"
AMOUNT_SMOOTH_MEAN_SQL = _series_sql(3, False) + "\nSELECT booking_id, value, bin, by_mean AS smoothed FROM sm"
AMOUNT_SMOOTH_MEDIAN_SQL = _series_sql(3, False) + "\nSELECT booking_id, value, bin, by_median AS smoothed FROM sm"
AMOUNT_SMOOTH_BOUNDARY_SQL = _series_sql(3, False) + "\nSELECT booking_id, value, bin, by_boundary AS smoothed FROM sm"
HOTEL_AMOUNT_BINS_SQL = _series_sql(5, True) + "\nSELECT hotel_id, booking_id, value, bin, by_mean, by_median FROM sm"
