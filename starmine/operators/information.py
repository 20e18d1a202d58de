"""Entropy and information gain of categorical features, all features in one pass.

Features are unpivoted to ``(feature, value, label)`` and counted once; every entropy is then
computed from that count table, whose size is bounded by the feature vocabularies, not by
the rows. A null feature value is a value of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmine.operators.joins import with_scalars


def _plogp(p: Column) -> Column:
    return F.when(p > 0, -p * F.log2(p)).otherwise(F.lit(0.0))


def label_entropy(df: DataFrame, label: str) -> DataFrame:
    """``(n_rows, entropy)`` of the label over rows with a non-null label."""
    counts = df.filter(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.collect_list("n").alias("_ns"),
    ).select(
        F.coalesce("n_rows", F.lit(0).cast("long")).alias("n_rows"),
        F.aggregate(
            "_ns", F.lit(0.0), lambda acc, n: acc + _plogp(n / F.col("n_rows"))
        ).alias("entropy"),
    )


def feature_label_counts(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """``(feature, position, value, label, n)`` over rows with a non-null label."""
    rows = df.filter(F.col(label).isNotNull()).select(
        label, *[F.col(f).cast("string").alias(f) for f in features]
    )
    long = rows.unpivot([label], list(features), "feature", "value")
    pos = F.create_map(*[x for i, f in enumerate(features) for x in (F.lit(f), F.lit(i + 1))])
    return long.groupBy("feature", "value", label).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "position", pos[F.col("feature")]
    )


def information_gain(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """``(feature, position, gain)`` for a multiway split on each feature."""
    counts = feature_label_counts(df, features, label)
    by_value = Window.partitionBy("feature", "value")
    by_feature = Window.partitionBy("feature")
    # The count table is bounded by feature vocabulary x labels, so these windows are small.
    with_shares = counts.withColumns(
        {"n_value": F.sum("n").over(by_value), "n_all": F.sum("n").over(by_feature)}
    )
    per_value = with_shares.groupBy("feature", "position", "value").agg(
        F.first("n_value").alias("n_value"),
        F.first("n_all").alias("n_all"),
        F.sum(_plogp(F.col("n") / F.col("n_value"))).alias("h_value"),
    )
    conditional = per_value.groupBy("feature", "position").agg(
        F.sum(F.col("n_value") / F.col("n_all") * F.col("h_value")).alias("h_cond")
    )
    total = label_entropy(df, label).select("entropy")
    return (
        with_scalars(conditional, total)
        .select("feature", F.col("position").cast("int").alias("position"), (F.col("entropy") - F.col("h_cond")).alias("gain"))
    )


def best_feature(gains: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """The feature with the largest gain; gains within ``tolerance`` tie to the earlier position."""
    top = gains.agg(F.max("gain").alias("_top"))
    near = with_scalars(gains, top).filter(F.col("gain") >= F.col("_top") - tolerance)
    return near.orderBy("position").limit(1).select("feature", "position", "gain")
