"""Key and reference checks run before any write.

A staging table may repeat or lack keys and may point at dimension rows that do not exist.
These checks find such rows so that a load can quarantine them instead of writing them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def key_check(df: DataFrame, key: str) -> DataFrame:
    """Keys that are null or appear in more than one row.

    Returns ``(key, n_rows, n_versions)``: all rows of the key including exact repeats, and
    its distinct rows with nulls compared equal. Keys seen exactly once are absent. Only the
    repeated keys, found by a partial count, take part in the distinct-row count.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    flagged = counts.filter((F.col("n_rows") > 1) | F.col(key).isNull())
    rows = df.join(flagged.select(key), df[key].eqNullSafe(flagged[key]), "left_semi")
    versions = rows.distinct().groupBy(key).agg(F.count(F.lit(1)).alias("n_versions"))
    return flagged.join(versions, flagged[key].eqNullSafe(versions[key]), "left").select(
        flagged[key], "n_rows", F.coalesce("n_versions", F.lit(0)).cast("long").alias("n_versions")
    )


def missing_references(
    df: DataFrame,
    row_key: str,
    references: Mapping[str, DataFrame],
) -> DataFrame:
    """Foreign key values that match no dimension row.

    ``references`` maps a column of ``df`` to a one-column DataFrame of the dimension's keys.
    Returns distinct ``(row_key, column, missing_key)``; null foreign keys never fail. The rows
    meet each dimension's keys in turn (see :func:`reference_flags`), so none is multiplied.
    """
    flagged, _ = reference_flags(df.select(row_key, *references), references)
    failed = [
        F.when(
            F.col(c).isNotNull() & F.col(f"_known_{c}").isNull(),
            F.struct(F.lit(c).alias("column"), F.col(c).cast("long").alias("missing_key")),
        )
        for c in references
    ]
    return flagged.select(row_key, F.explode(F.array_compact(F.array(*failed))).alias("failed")).select(row_key, "failed.*").distinct()


def split_quarantine(
    rows: DataFrame,
    row_key: str,
    failures: DataFrame,
    extra_reasons: Sequence[tuple[F.Column, str]] = (),
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (clean, quarantined) using reference failures and row predicates.

    ``failures`` holds ``(row_key, column, missing_key)``; each failing row gets one
    ``reason`` listing ``unknown_<column>`` entries and any ``extra_reasons`` whose predicate
    holds, joined by ``;``.
    """
    reasons = failures.groupBy(row_key).agg(
        F.array_join(F.array_sort(F.collect_set(F.concat(F.lit("unknown_"), "column"))), ";").alias("_ref")
    )
    tagged = rows.join(reasons, row_key, "left")
    parts = [F.when(pred, F.lit(name)) for pred, name in extra_reasons] + [F.col("_ref")]
    tagged = tagged.withColumn("reason", F.concat_ws(";", *parts)).drop("_ref")
    bad = F.col("reason") != ""
    clean = tagged.filter(~bad).drop("reason")
    quarantined = tagged.filter(bad)
    return clean, quarantined


def reference_key_sets(references: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Distinct keys of each dimension, prepared for :func:`reference_flags`.

    No join hint: Spark broadcasts a key set whose size estimate is under the broadcast
    threshold and shuffle-joins it otherwise, and AQE revisits the choice with run-time sizes.
    """
    prepared = {}
    for col, dim in references.items():
        keys = dim.select(F.col(dim.columns[0]).cast("long").alias(f"_key_{col}")).filter(
            F.col(f"_key_{col}").isNotNull()
        ).distinct().withColumn(f"_known_{col}", F.lit(True))
        prepared[col] = keys
    return prepared


def reference_flags(
    df: DataFrame, references: Mapping[str, DataFrame], prepared: Mapping[str, DataFrame] | None = None
) -> tuple[DataFrame, F.Column]:
    """Add one ``_known_<column>`` flag per foreign key and return the failure reason.

    Each dimension's distinct keys are left-joined on its foreign key column (see
    :func:`reference_key_sets`). The rows themselves are never regrouped, so an expensive
    upstream aggregate runs once. The returned column lists ``unknown_<column>`` for every
    non-null key that matched nothing.
    """
    prepared = prepared if prepared is not None else reference_key_sets(references)
    out = df
    reasons = []
    for col in references:
        keys = prepared[col]
        out = out.join(keys, out[col].cast("long") == keys[f"_key_{col}"], "left").drop(f"_key_{col}")
        reasons.append(F.when(F.col(col).isNotNull() & F.col(f"_known_{col}").isNull(), F.lit(f"unknown_{col}")))
    return out, F.concat_ws(";", *reasons)
