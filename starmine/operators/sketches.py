"""Bounded-memory summaries: frequent items with Misra-Gries counters.

Each task keeps at most ``k`` counters. Arrow batches are counted with pandas and merged
into the task's summary by the Misra-Gries rule (add counts, subtract the (k+1)-th largest,
drop what is not positive); summaries of all tasks are merged the same way by one grouped
sum and a top-(k+1). Every estimate is below its true count by at most T / (k + 1), where T
is the number of item occurrences (Agarwal et al., "Mergeable summaries", 2012).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmine.session import shared_dir

SUMMARY_SCHEMA = "item string, n long, kind string"


def _summarise(k: int, items_col: str):
    """The per-task summariser; self-contained so executors need only pandas and numpy."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def prune(counts: pd.Series) -> pd.Series:
            if len(counts) <= k:
                return counts
            cut = counts.nlargest(k + 1).iloc[-1]
            counts = counts - cut
            return counts[counts > 0]

        summary = pd.Series(dtype="int64")
        n_rows = 0
        n_items = 0
        for batch in batches:
            n_rows += len(batch)
            lists = [x for x in batch[items_col] if x is not None and len(x)]
            if not lists:
                continue
            flat = pd.Series(np.concatenate(lists))
            n_items += len(flat)
            summary = prune(summary.add(flat.value_counts(), fill_value=0).astype("int64"))
        out = pd.DataFrame({"item": summary.index.astype(str), "n": summary.values.astype("int64"), "kind": "item"})
        totals = pd.DataFrame({"item": [None, None], "n": [n_rows, n_items], "kind": ["rows", "occurrences"]})
        yield pd.concat([out, totals], ignore_index=True)

    return run


def heavy_hitters(
    baskets: DataFrame, share: float, slack: float, k: int | None = None, items_col: str = "items"
) -> DataFrame:
    """Items in at least ``share`` of the baskets, with an estimated basket count.

    Every item whose true share is at least ``share`` is reported, none below
    ``share - slack``, and each estimate is within ``slack`` x N of the truth, provided the
    counters' error bound T / (k + 1) stays within ``slack`` x N (checked; raise ``k`` for
    baskets with more items). By default ``k`` follows the average basket size, which keeps the
    bound at half the slack. Returns ``(item, est_baskets)``.
    """
    shared_dir(baskets.sparkSession)
    if k is None:
        average = baskets.agg(F.avg(F.greatest(F.size(items_col), F.lit(0)))).first()[0] or 0
        k = max(4096, math.ceil(2 * average / slack))
    summaries = baskets.select(items_col).mapInPandas(_summarise(k, items_col), SUMMARY_SCHEMA)
    merged = summaries.groupBy("kind", "item").agg(F.sum("n").alias("n")).persist()
    try:
        totals = {r["kind"]: r["n"] for r in merged.filter(F.col("kind") != "item").collect()}
        n_rows, n_items = int(totals.get("rows", 0)), int(totals.get("occurrences", 0))
        items = merged.filter(F.col("kind") == "item").select("item", "n")
        top = items.orderBy(F.desc("n")).limit(k + 1).collect()
        cut = top[-1]["n"] if len(top) == k + 1 else 0
        bound = n_items / (k + 1)
        if n_rows and bound > slack * n_rows:
            raise ValueError(f"error bound {bound:.1f} exceeds {slack} x {n_rows}; use more counters")
        est = items.select("item", (F.col("n") - F.lit(cut)).alias("est_baskets"))
        threshold = share * n_rows - bound
        kept = est.filter((F.col("est_baskets") > 0) & (F.col("est_baskets") >= F.lit(threshold)))
        # The result must not depend on the cached summary released below.
        return kept.checkpoint(eager=True)
    finally:
        merged.unpersist()

