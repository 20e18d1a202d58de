"""A bounded sample of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, rows: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``rows`` labelled documents, picked by a hash of the id.

    ``learn`` says of ``doc_id`` whether a label may be learned from. Labels other than 0 and 1
    are left out.
    """
    picked = (
        labels.select("doc_id", F.col(label).alias("label"))
        .filter(F.col("label").isin(0, 1) & learn)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
