"""Quality scores of documents: boosted trees over statistics of the whole text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmine.llm.boosting import Forest, fit_forest
from starmine.llm.labelled import labelled_sample
from starmine.llm.texts import PLAIN, byte_values

# Labelled documents that the trees are fitted on, at most.
SAMPLE_ROWS = 20_000

_CLASSES = np.zeros((256, 7))
for _k, _codes in enumerate(
    [range(65, 91), range(97, 123), range(48, 58), [10], [9, 11, 12, 13, 32], [33, 44, 46, 58, 59, 63], range(128, 256)]
):
    _CLASSES[list(_codes), _k] = 1
_MARKS = [c for c in range(33, 127) if not chr(c).isalnum()]


def text_statistics(raw: bytes) -> list[float]:
    """Statistics of one text; all ratios of an empty text are 0."""
    size = max(len(raw), 1)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    shares = counts @ _CLASSES / size
    marks = counts[_MARKS]
    words = raw.split()
    plain = raw.translate(PLAIN).split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    n, m = max(len(words), 1), max(len(plain), 1)
    return [
        float(np.log1p(len(raw))),
        float(np.log1p(len(words))),
        *shares.tolist(),
        float(marks.sum() / size),
        float(marks.max() / n),
        float(len(raw) / n),
        len(set(words)) / n,
        len(set(plain)) / m,
        len(plain) / n,
        len(set(lines)) / max(len(lines), 1),
        float(np.log1p(len(words) / max(len(lines), 1))),
        max(map(len, words), default=0) / 100,
        sum(w[-1] in b"!$%&*#" for w in words) / n,
    ]


N_STATISTICS = len(text_statistics(b""))


def _with_statistics(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_statistics(raw) for raw in byte_values(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["label", "statistics"]
            )

    return docs.select("label", "text").mapInArrow(run, "label int, statistics array<double>")


def fit_quality(docs: DataFrame, labels: DataFrame, learn: Column, sample_rows: int = SAMPLE_ROWS) -> Forest:
    """Fit the trees on at most ``sample_rows`` documents with a ``quality`` label of 0 or 1."""
    sample = labelled_sample(docs, labels, "quality", learn, sample_rows)
    rows = _with_statistics(sample.withColumn("label", F.col("label").cast("int"))).toArrow()
    features = np.array(rows.column("statistics").to_pylist(), dtype=float).reshape(-1, N_STATISTICS)
    order = np.lexsort(features.T)  # the sample arrives in any order
    return fit_forest(features[order], np.asarray(rows.column("label"), dtype=float)[order])


def score_quality(docs: DataFrame, forest: Forest) -> DataFrame:
    """``doc_id, score`` for every row of ``docs`` (doc_id, text): 0 to 1, higher is better.

    Texts are judged whole; a null text counts as empty. Equal texts get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(forest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_statistics(raw) for raw in byte_values(batch.column(1))], dtype=float)
            scores = shared.value.score(rows.reshape(-1, N_STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, score double")


def good_documents(docs: DataFrame, forest: Forest, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(forest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            rows = np.array([text_statistics(raw) for raw in byte_values(texts)], dtype=float)
            yield batch.filter(pa.array(shared.value.score(rows.reshape(-1, N_STATISTICS)) >= least))

    return docs.mapInArrow(run, docs.schema)
