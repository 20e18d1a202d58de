"""Rows without ids, repeated ids, clashing columns, and terms that tell only in pairs.

All texts here are made up for the tests.
"""

import random

import numpy as np
from pyspark.sql import functions as F

from starmine.llm import decontamination, toxicity
from starmine.llm.records import WordIds
from starmine.llm.queries import tokenizer_file
from starmine.llm.simhash import without_near_duplicates
from starmine.llm.source_mix import mixed_documents
from starmine.llm.vector_search import top_inner_products


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))


def test_toxicity_learns_terms_that_tell_only_in_pairs():
    """A text is toxic here if it holds exactly one of two terms."""
    rng = np.random.default_rng(3)

    def texts(n):
        first, second = rng.random(n) < 0.5, rng.random(n) < 0.5
        rows = [np.unique([*rng.integers(100, 160, 12), *([1] if a else []), *([2] if b else [])]) for a, b in zip(first, second, strict=True)]
        return rows, (first != second).astype(float)

    machine = toxicity.fit_machine(*texts(3000))
    new, labels = texts(1000)
    assert ((machine.score(new) >= 0.5) == labels).mean() > 0.97


def test_mix_keeps_targets_whatever_the_ids(spark):
    rng = random.Random(2)
    rows = [(i if kind == "named" else None if kind == "none" else 7, kind, f"s{i % 3}", words(rng, 30), "x")
            for kind in ("named", "none", "same") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, kind string, source string, text string, copies string").repartition(4)
    for kind in ("named", "none", "same"):
        mixed = mixed_documents(docs.filter(F.col("kind") == kind))
        taken = {r["source"]: r["n"] * 30 for r in mixed.groupBy("source").agg(F.count("*").alias("n")).collect()}
        assert mixed.columns == docs.columns
        for source, target in {"s0": 1500, "s1": 3000, "s2": 4500}.items():
            assert abs(taken[source] - target) < 0.12 * target


def test_mix_takes_equal_rows_together(spark):
    docs = spark.createDataFrame([(1, "s", "one two three")] * 40, "doc_id long, source string, text string")
    assert mixed_documents(docs).count() == 40


def test_every_text_of_a_benchmark_item_is_found(spark):
    rng = random.Random(4)
    texts = [words(rng, 20) for _ in range(4)]
    benchmark = spark.createDataFrame([(1, texts[0]), (1, texts[1]), (None, texts[2])], "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate([*texts, f"{texts[0]} {texts[1]}"])), "doc_id long, text string")
    found = decontamination.benchmark_passages(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id or 0, r.end_word) for r in found) == [(0, 1, 20), (1, 1, 20), (2, 0, 20), (4, 1, 20)]
    assert [r.doc_id for r in decontamination.without_benchmark_passages(docs, benchmark).collect()] == [3]


def test_near_duplicates_keep_columns_with_clashing_names(spark):
    rng = random.Random(6)
    rows = [(i, words(rng, 40), f"d{i}", "e") for i in range(5)]
    docs = spark.createDataFrame([*rows, (9, rows[2][1], "d9", "e")], "doc_id long, text string, digest string, _digest string")
    kept = without_near_duplicates(docs)
    assert sorted(map(tuple, kept.collect())) == rows


def test_a_query_given_twice_uses_its_valid_vector(spark):
    rows = [(0, [1.0, 0.0]), (0, [None, 0.0]), (1, [0.5, 0.5]), (2, [float("nan"), 1.0])]
    base = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = top_inner_products(base.filter("vec_id = 0"), base).collect()
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [(0, 1, 256 * 128)]


def test_words_are_kept_within_bounds_and_forgotten(monkeypatch):
    monkeypatch.setattr(WordIds, "MOST", 50)
    monkeypatch.setattr(WordIds, "BLOCK", 10)
    encoder, rng = WordIds(tokenizer_file(), np.uint16), random.Random(7)
    assert encoder.by_word
    text = words(rng, 500) + " " + "long" * 40
    want = np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, np.uint16).tobytes()
    assert encoder.encode(text) == want and len(encoder) <= 60
    encoder.by_word = False
    assert encoder.encode(text) == want
