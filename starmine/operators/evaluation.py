"""Classifier evaluation: confusion counts, binary metrics, class report, holdout split."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmine.operators.ranking import row_numbers


def confusion(df: DataFrame, actual: str, predicted: str, positive: str, negative: str) -> DataFrame:
    """One row ``(tp, fp, tn, fn)`` with ``positive`` as the positive label."""
    a, p = F.col(actual), F.col(predicted)
    return df.agg(
        F.count_if((a == positive) & (p == positive)).alias("tp"),
        F.count_if((a == negative) & (p == positive)).alias("fp"),
        F.count_if((a == negative) & (p == negative)).alias("tn"),
        F.count_if((a == positive) & (p == negative)).alias("fn"),
    )


def binary_metrics(df: DataFrame, actual: str, predicted: str, positive: str) -> DataFrame:
    """One row ``(accuracy, precision, recall)``; a ratio with a zero denominator is 0."""
    a, p = F.col(actual), F.col(predicted)
    counts = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(a == p).alias("correct"),
        F.count_if((a == positive) & (p == positive)).alias("tp"),
        F.count_if(p == positive).alias("pred_pos"),
        F.count_if(a == positive).alias("act_pos"),
    )

    def ratio(x: str, y: str):
        return F.coalesce(F.try_divide(F.col(x).cast("double"), F.col(y).cast("double")), F.lit(0.0))

    return counts.select(
        ratio("correct", "n").alias("accuracy"), ratio("tp", "pred_pos").alias("precision"), ratio("tp", "act_pos").alias("recall")
    )


def class_report(df: DataFrame, label: str, predicted: str, classes: Sequence) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted means.

    Computed from one aggregate over the predictions; zero denominators give 0.
    """
    lab, pred = F.col(label), F.col(predicted)
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(lab == pred).alias("correct")]
    for i, c in enumerate(classes):
        aggs += [
            F.count_if((lab == c) & (pred == c)).alias(f"tp{i}"),
            F.count_if(pred == c).alias(f"pp{i}"),
            F.count_if(lab == c).alias(f"ap{i}"),
        ]
    one = df.agg(*aggs)

    def ratio(x, y):
        return F.coalesce(F.try_divide(x.cast("double"), y.cast("double")), F.lit(0.0))

    rows = []
    precisions, recalls, f1s = [], [], []
    for i, c in enumerate(classes):
        p = ratio(F.col(f"tp{i}"), F.col(f"pp{i}"))
        r = ratio(F.col(f"tp{i}"), F.col(f"ap{i}"))
        f1 = F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))
        precisions.append(p)
        recalls.append(r)
        f1s.append(f1)
        rows.append(F.struct(F.lit(str(c)).alias("row_label"), p.alias("precision"), r.alias("recall"), f1.alias("f1"), F.col(f"ap{i}").alias("support")))
    k = len(classes)
    acc = ratio(F.col("correct"), F.col("n"))
    rows.append(F.struct(F.lit("accuracy").alias("row_label"), F.lit(None).cast("double").alias("precision"),
                         F.lit(None).cast("double").alias("recall"), acc.alias("f1"), F.col("n").alias("support")))

    def mean(xs):
        s = xs[0]
        for x in xs[1:]:
            s = s + x
        return s / k

    def weighted(xs):
        s = xs[0] * F.col("ap0")
        for i, x in enumerate(xs[1:], start=1):
            s = s + x * F.col(f"ap{i}")
        return F.coalesce(F.try_divide(s, F.col("n").cast("double")), F.lit(0.0))

    rows.append(F.struct(F.lit("macro avg").alias("row_label"), mean(precisions).alias("precision"),
                         mean(recalls).alias("recall"), mean(f1s).alias("f1"), F.col("n").alias("support")))
    rows.append(F.struct(F.lit("weighted avg").alias("row_label"), weighted(precisions).alias("precision"),
                         weighted(recalls).alias("recall"), weighted(f1s).alias("f1"), F.col("n").alias("support")))
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*").withColumn("support", F.col("support").cast("long"))


def holdout_split(df: DataFrame, id_col: str, seed: int = 42, test_fraction: float | str = "0.2") -> DataFrame:
    """``(id, split)``: exactly ceil(test_fraction x n) rows are ``'test'``, the rest ``'train'``.

    Rows are ordered by a seeded hash of their id (ties by id) and numbered with a
    distributed exact numbering, so the split depends only on the ids and the seed, not on
    row order or partitioning, and it is not stratified.
    """
    frac = Fraction(str(test_fraction))
    n = df.count()
    n_test = -((-frac.numerator * n) // frac.denominator)
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(id_col)))
    numbered = row_numbers(keyed, ["_h", id_col], "_r")
    return numbered.select(id_col, F.when(F.col("_r") <= n_test, "test").otherwise("train").alias("split"))
