"""From raw documents to files of token ids: filter, deduplicate, decontaminate, mix, encode.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, data_dir)`` and returns a
DataFrame; all but the last return documents with the columns they were given. ``run`` writes
each stage's result to the session's shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmine.llm.decontamination import without_benchmark_passages
from starmine.llm.quality import fit_quality, good_documents
from starmine.llm.queries import tokenizer_file
from starmine.llm.records import token_files
from starmine.llm.simhash import without_near_duplicates
from starmine.llm.source_mix import mixed_documents
from starmine.session import Materialiser
from starmine.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from all labels."""
    return good_documents(docs, fit_quality(docs, read_table(spark, data_dir, "labels"), F.lit(True)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are linked."""
    return without_near_duplicates(docs, words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks."""
    return mixed_documents(docs, weights=(1, 2, 3), max_repeats=3)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token ids to record files; returns each document's place, length and checksum."""
    return token_files(docs, tokenizer_file(), end_id=2)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the last stage's result."""
    save = Materialiser(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = save(stage(spark, docs, data_dir))
    return docs
