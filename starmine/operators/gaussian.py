"""Gaussian naive Bayes from one grouped aggregate.

Per class: prior, and per feature the mean and population variance; every variance is then
increased by ``var_smoothing`` times the largest population variance of any feature over
all training rows. The model (classes x features x 2 numbers) is read by the driver and
compiled into the scoring expression, so scoring is a narrow projection.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



@dataclass
class GaussianModel:
    classes: list
    log_priors: list[float]
    means: list[list[float]]
    variances: list[list[float]]


def fit_gaussian_nb(df: DataFrame, col: str, label: str, dim: int, var_smoothing: float = 1e-9) -> GaussianModel:
    xs = [F.get(F.col(col), j) for j in range(dim)]
    per_class = (
        df.groupBy(label)
        .agg(F.count(F.lit(1)).alias("_n"), *[F.avg(x).alias(f"m{j}") for j, x in enumerate(xs)],
             *[F.var_pop(x).alias(f"v{j}") for j, x in enumerate(xs)])
        .orderBy(label)
        .collect()
    )
    overall = df.agg(*[F.var_pop(x).alias(f"v{j}") for j, x in enumerate(xs)]).first()
    epsilon = var_smoothing * max(overall[f"v{j}"] or 0.0 for j in range(dim))
    total = sum(r["_n"] for r in per_class)
    return GaussianModel(
        classes=[r[label] for r in per_class],
        log_priors=[math.log(r["_n"] / total) for r in per_class],
        means=[[r[f"m{j}"] for j in range(dim)] for r in per_class],
        variances=[[r[f"v{j}"] + epsilon for j in range(dim)] for r in per_class],
    )


def joint_log_likelihood(model: GaussianModel, col: str, i: int) -> Column:
    s = F.lit(model.log_priors[i])
    for j, (m, v) in enumerate(zip(model.means[i], model.variances[i])):
        d = F.get(F.col(col), j) - F.lit(m)
        s = s + F.lit(-0.5 * math.log(2.0 * math.pi * v)) - d * d / F.lit(2.0 * v)
    return s


def predict_gaussian_nb(df: DataFrame, model: GaussianModel, col: str, out: str = "predicted") -> DataFrame:
    """The class of largest joint log-likelihood; a tie goes to the smaller class."""
    best = F.lit(model.classes[0])
    best_s = joint_log_likelihood(model, col, 0)
    for i in range(1, len(model.classes)):
        s = joint_log_likelihood(model, col, i)
        better = s > best_s
        best = F.when(better, F.lit(model.classes[i])).otherwise(best)
        best_s = F.when(better, s).otherwise(best_s)
    return df.withColumn(out, best)

