"""Jobs over a folder of tables: each text operator on the whole of its table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmine.llm import quality, toxicity
from starmine.llm.collocations import collocations
from starmine.llm.decontamination import benchmark_passages
from starmine.llm.fill_in_middle import fill_in_middle, restored
from starmine.llm.language_model import score_documents
from starmine.llm.records import token_files
from starmine.llm.repeated_text import cut_repeats
from starmine.llm.simhash import near_duplicates
from starmine.llm.source_mix import mix_sources
from starmine.llm.texts import id_remainder
from starmine.llm.url_filters import judge_urls, rule_table
from starmine.llm.vector_search import top_inner_products
from starmine.llm.warc import archive_pages
from starmine.sources.tables import read_table

URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return judge_urls(read_table(spark, data_dir, "pages"), rule_table(spark, URL_RULES))


def _judged(scores: DataFrame, held_out) -> DataFrame:
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    return _judged(toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels, ~held_out)), held_out)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    return _judged(quality.score_quality(docs, quality.fit_quality(docs, labels, ~held_out)), held_out)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product, for every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights 1, 2, 3 takes."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=4, max_bits=4)


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, exactly or edited."""
    return benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document in files of token ids."""
    return token_files(read_table(spark, data_dir, "documents"), tokenizer_file(), end_id=2)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut from every document what 100-byte strings repeat from earlier text."""
    return cut_repeats(read_table(spark, data_dir, "documents"), length=100)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under models learned from nine tenths of them."""
    held_out = id_remainder(F.col("doc_id"), 10) == 0
    scores = score_documents(read_table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def middle_last_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for filling in its middle, with checksums of the result and of the text rebuilt from it."""
    moved = fill_in_middle(read_table(spark, data_dir, "documents"))

    def sha256(text):
        return F.sha2(text.cast("binary"), 256)

    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        sha256(F.col("output")).alias("output_sha256"),
        sha256(restored(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the WARC records of all pages say once they are written and read back."""
    return archive_pages(read_table(spark, data_dir, "pages")).drop("url", "payload")


def frequent_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of two to four words in each language."""
    return collocations(read_table(spark, data_dir, "documents"))
