"""Categorical naive Bayes: priors, unsmoothed likelihoods and log-space scoring.

The model is two small tables, ``(label, n_rows, prior)`` and ``(label, feature, value,
n_rows, likelihood)``, whose size is bounded by labels x feature vocabulary. Scoring joins each
row to one pivoted likelihood table per feature (broadcast after a size check), so rows are
never shuffled and never multiplied by the number of classes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmine.operators.information import feature_label_counts
from starmine.operators.joins import bounded, with_scalars


def class_priors(df: DataFrame, label: str) -> DataFrame:
    """``(label, n_rows, prior)`` over rows with a non-null label."""
    counts = df.filter(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    total = counts.agg(F.sum("n_rows").alias("_total"))
    return with_scalars(counts, total).select(label, "n_rows", (F.col("n_rows") / F.col("_total")).alias("prior"))


def likelihoods(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """``(label, feature, value, n_rows, likelihood)``: P(value | label) per feature, unsmoothed."""
    counts = feature_label_counts(df, features, label)
    per_class = df.filter(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("_n_class"))
    return counts.join(F.broadcast(per_class), label).select(
        label, "feature", "value", F.col("n").alias("n_rows"), (F.col("n") / F.col("_n_class")).alias("likelihood")
    )


def _score_name(c: str) -> str:
    return f"score_{c.lower()}"


def nb_predict(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    priors: DataFrame,
    likelihood: DataFrame,
    classes: Sequence[str],
    floor: float = 1e-6,
    tie: float = 1e-12,
) -> DataFrame:
    """Add ``score_<class>`` and ``predicted`` to every row of ``df``.

    ``score(c) = ln prior(c) + sum over features of ln p(value | c)``, with ``floor`` for a
    value never seen with ``c``; the prediction is the class with the largest score; scores
    within ``tie`` go to the class listed first.
    """
    out = df
    for f in features:
        table = likelihood.filter(F.col("feature") == f).groupBy("value").agg(
            *[F.max(F.when(F.col(label) == c, F.log("likelihood"))).alias(f"_lp_{f}_{i}") for i, c in enumerate(classes)]
        )
        table = bounded(table)
        out = out.join(table, out[f].cast("string").eqNullSafe(table["value"]), "left").drop("value")
    prior_row = priors.agg(
        *[F.max(F.when(F.col(label) == c, F.log("prior"))).alias(f"_lprior_{i}") for i, c in enumerate(classes)]
    )
    out = with_scalars(out, prior_row)
    ln_floor = math.log(floor)
    scores: list[Column] = []
    for i, c in enumerate(classes):
        s = F.col(f"_lprior_{i}")
        for f in features:
            s = s + F.coalesce(F.col(f"_lp_{f}_{i}"), F.lit(ln_floor))
        scores.append(s)
        out = out.withColumn(_score_name(c), s)
    best = F.lit(classes[0])
    best_score = F.col(_score_name(classes[0]))
    for c in classes[1:]:
        # A class without training rows has no score and is never predicted.
        better = F.col(_score_name(c)).isNotNull() & (
            best_score.isNull() | (F.col(_score_name(c)) > best_score + tie)
        )
        best = F.when(better, F.lit(c)).otherwise(best)
        best_score = F.greatest(best_score, F.col(_score_name(c)))
    out = out.withColumn("predicted", best)
    helper = [c for c in out.columns if c.startswith("_lp_") or c.startswith("_lprior_")]
    return out.drop(*helper)
