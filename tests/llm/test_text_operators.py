"""Text operators against brute-force versions, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

import hashlib
import os
import random
import zlib

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from starmine.llm import decontamination, quality, records, toxicity
from starmine.llm.language_model import score_documents
from starmine.llm.queries import URL_RULES, tokenizer_file
from starmine.llm.repeated_text import cut_repeats
from starmine.llm.simhash import near_duplicates, simhash, without_near_duplicates
from starmine.llm.source_mix import mix_sources, mixed_documents
from starmine.llm.suffixes import long_common_prefixes, sorted_suffixes
from starmine.llm.url_filters import judge_urls, rule_table
from starmine.llm.vector_search import top_inner_products

DOCS = "doc_id long, text string, lang string, source string, place string, row string"


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Plain, copied, edited, empty, null, very long and repeated texts; some ids and sources null."""
    rng = random.Random(3)
    texts = [words(rng, rng.randint(1, 200)) for _ in range(40)]
    texts += [texts[0], texts[0], texts[1].replace("a", "b", 2), texts[2] * 3, texts[3][:150] + "Q" + texts[3][151:]]
    texts += ["", None, " \n", "a" * 1500, "é" * 99, words(rng, 20_000), texts[5][100:400]]
    out = [(i, t, "en", f"s{i % 3}" if i % 7 else None, "x", "y") for i, t in enumerate(texts)]
    return [*out, out[4], (None, texts[6], None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


def test_urls_against_each_rule_in_turn(spark):
    hosts = ["net", "example.net", "www.example.net", "notexample.net", "a.example.com", "x.org", "EXAMPLE.NET", ""]
    urls = [f"http://{h}{p}" for h in hosts for p in ["/en/1", "/de/", "/fr/x?q=/en/", "", "/", "?a=/en/", "#/de/"]]
    urls += [None, "no scheme", "://", "ftp://example.net/en/a://b/de/", urls[0]]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")

    def judged(url):
        rest = (url or "").partition("://")[2]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, rest = rest[:cut].lower(), rest[cut:]
        path = rest.split("?")[0].split("#")[0]
        fits = [r for r in URL_RULES if ("." + host).endswith("." + r[0]) and path.startswith(r[1])]
        best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
        return host, path, best and best[0] + best[1], best[2] if best else "allow"

    got = {r[0]: tuple(r[1:]) for r in judge_urls(pages, rule_table(spark, URL_RULES)).collect()}
    assert got == {i: judged(u) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), rule_table(spark, URL_RULES)).count() == 0


def test_cut_repeats_equals_scan_of_all_strings(docs, rows):
    seen, want = set(), {}
    for doc_id, text in sorted({(-1 if r[0] is None else r[0], r[1] or "") for r in rows}):
        raw = text.encode()
        gone = np.zeros(len(raw), dtype=bool)
        for at in range(len(raw) - 99):
            gone[at : at + 100] |= raw[at : at + 100] in seen
            seen.add(raw[at : at + 100])
        spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        want[doc_id] = (len(raw), int(gone.sum()), spans, hashlib.sha256(np.frombuffer(raw, np.uint8)[~gone].tobytes()).hexdigest())
    got = cut_repeats(docs).collect()
    assert len(got) == len(rows)
    assert {-1 if r[0] is None else r[0]: tuple(r[1:]) for r in got} == want


def test_cut_repeats_tells_texts_under_one_id_apart(spark):
    rng = random.Random(5)
    passage = words(rng, 60)
    texts = [words(rng, 100) + passage + words(rng, 9) + passage, words(rng, 20), words(rng, 150), words(rng, 200), "", None]
    rows = [(i, t) for i in (None, 7) for t in ([*texts] if i is None else [words(rng, 200), words(rng, 5)])]
    rows += [(8, passage), (7, texts[3])]
    got = cut_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    size = len(passage)
    want = [(i, len(t or ""), {texts[0]: size, passage: size}.get(t, len(t or "") if (i, t) == (7, texts[3]) else 0)) for i, t in rows]
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed) for r in got) == sorted((str(i), n, gone) for i, n, gone in want)


def test_common_prefixes_by_increasing_length():
    codes = np.array([*np.random.default_rng(1).integers(1, 4, 300), 0])
    order = sorted_suffixes(codes, 6)
    alike = long_common_prefixes(codes, order, 6)
    want = [codes[a : a + 6].tolist() == codes[b : b + 6].tolist() for a, b in zip(order[:-1], order[1:], strict=True)]
    assert alike.tolist() == [False, *want]


def brute_simhash(text, n=4):
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(tokens[i : i + n]), 42) for i in range(max(1, len(tokens) - n + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(docs, rows):
    prints = [(r[0], brute_simhash(r[1])) for r in rows]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(prints):
        for j, (_, b) in enumerate(prints):
            if (a ^ b).bit_count() <= 4:
                group = [group[i] if g == group[j] else g for g in group]
    least = {g: min(prints[i][0] for i in range(len(rows)) if group[i] == g and prints[i][0] is not None) for g in group}
    want = sorted((str(d), f"{p:016x}", least[g]) for (d, p), g in zip(prints, group, strict=True))
    assert sorted((str(r[0]), r[1], r[2]) for r in near_duplicates(docs).collect()) == want
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r[0] for r in kept.select("doc_id").collect()) == sorted(set(least.values()))


def test_one_row_is_kept_of_each_group_whatever_the_ids(spark):
    rng = random.Random(6)
    texts = [words(rng, 80) for _ in range(8)]
    rows = [(None, t) for t in texts[:5]] + [(None, texts[0]), (3, texts[5]), (3, texts[6]), (2, texts[6]), (9, texts[1]), (3, texts[7])]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    want = [(None, texts[0]), (9, texts[1]), *((None, t) for t in texts[2:5]), (3, texts[5]), (2, texts[6]), (3, texts[7])]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, want))


def test_chain_of_fingerprints_is_one_group(spark):
    from starmine.operators.components import connected_components
    from starmine.session import Materialiser

    edges = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(90, 80), (80, 80)], "a long, b long")
    got = {r[0]: r[1] for r in connected_components(edges, Materialiser(spark, "chain")).collect()}
    assert got == {i: 0 for i in range(51)} | {80: 80, 90: 80}
    assert simhash(b"", 4) == 0


def test_top_k_equals_all_products(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, (rng.integers(-9, 9, 12) / 8).tolist()) for i in range(300)]
    vectors += [(300, None), (301, []), (302, [float("nan")] * 12), (303, [None] * 12), (304, [0.5] * 3), (350, vectors[7][1])]
    base = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").repartition(4)
    whole = {i: np.floor(256 * np.array(v)) for i, v in vectors if v and len(v) == 12 and i not in (302, 303)}
    want = []
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    got = top_inner_products(base.filter("vec_id % 50 = 0"), base).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_language_model_base_score_and_held_out_gain(spark, docs, rows):
    learn = F.coalesce(F.col("doc_id") % 5 != 0, F.lit(True))
    got = score_documents(docs, learn).toPandas()
    tokens = [[*(r[1] or "").encode().lower().split(), None] for r in rows]
    counts = pd.Series([t for r, ts in zip(rows, tokens, strict=True) if r[0] is None or r[0] % 5 for t in ts]).value_counts(dropna=False)
    n, v = counts.sum(), len(counts)
    known = {k if isinstance(k, bytes) else None: c for k, c in counts.items()}
    want = sorted(
        (len(ts), sum(t in known for t in ts), round(sum(np.log10((known.get(t, 0) + 0.1) / (n + 0.1 * (v + 1))) for t in ts), 4))
        for ts in tokens
    )
    np.testing.assert_allclose(sorted(zip(got.n_tokens, got.n_known, got.base_score.round(4), strict=True)), want, atol=1e-3)
    assert (got.train_tokens == n).all() and (got.score < 0).all()
    assert got.score.sum() / np.log10(2) > -6 * sum(len(r[1] or "") + 1 for r in rows)  # under 6 bits a byte


def test_mix_comes_near_targets_and_repeats(docs, rows):
    got = mix_sources(docs).toPandas()
    assert len(got) == len(rows)
    assert (got.taken <= 3 * got["size"]).all()
    by = got.groupby("source_size").agg(target=("target", "max"), taken=("taken", "sum"))
    assert by.target.sum() == pytest.approx(got["size"].sum())
    assert ((by.taken - by.target).abs() <= 0.03 * by.target + 64).all()
    again = mix_sources(docs.repartition(3)).toPandas()
    key = ["size", "taken", "target"]
    assert sorted(map(tuple, again[key].values)) == sorted(map(tuple, got[key].values))
    assert mixed_documents(docs).columns == docs.columns
    assert mix_sources(docs.limit(0)).count() == 0


def test_mix_returns_repeated_rows_without_words(spark):
    rows = [(1, "s", "")] * 3 + [(None, "s", None)] * 2 + [(None, "s", " "), (2, "s", "some words"), (2, "s", "some words")]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert sorted((str(r.doc_id), r["size"]) for r in got) == [("1", 0)] * 3 + [("2", 2)] * 2 + [("None", 0)] * 3


def test_token_files_round_trip(spark, docs, rows, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    extra = spark.createDataFrame([(900, "It's <|endoftext|>x İ 日本\t語!\r\nDON'T e\u0301")], "doc_id long, text string")
    some = docs.select("doc_id", "text").unionByName(extra)
    got = [tuple(r) for r in records.token_files(some, tokenizer_file(), 2, str(tmp_path / "ids")).collect()]
    want, start = [], 0
    order = sorted(((r[0], r[1]) for r in some.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    for doc_id, text in order:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(got, key=lambda r: r[1]) == want


def test_damaged_record_is_noticed(tmp_path):
    path = tmp_path / "one"
    path.write_bytes(records.frame(b"abcdef")[:-5] + b"X" + records.frame(b"abcdef")[-4:])
    with path.open("rb") as file, pytest.raises(ValueError, match="damaged"):
        records.read_record(file, 0)


def test_leaks_are_found_exact_and_edited(spark):
    rng = random.Random(8)
    items = [(i, words(rng, 30)) for i in range(6)] + [(6, None), (7, "two words"), (None, words(rng, 9))]
    edited = items[1][1].split()
    edited[5], edited[20] = "changed", "too"
    texts = [words(rng, 80) + " " + items[0][1].upper() + "! " + words(rng, 5), " ".join(edited), words(rng, 100), "", None]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_passages(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.end_word) for r in found) == [(0, 0, 110), (1, 1, 30)]
    kept = decontamination.without_benchmark_passages(docs, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4] and kept.columns == docs.columns
    assert decontamination.benchmark_passages(docs, benchmark.limit(0)).count() == 0


def test_every_copy_above_the_threshold_is_found(spark):
    rng = random.Random(9)
    items = [(i, words(rng, n)) for i, n in enumerate([30, 38, 60])]
    texts = []
    for _, text in items:
        for step in (3, 4, 5, 6):  # every so manieth word replaced, or one put in after as many
            copy = text.split()
            texts.append([f"x{k}" if k % step == step - 1 else w for k, w in enumerate(copy)])
            texts.append([v for k, w in enumerate(copy) for v in ([w, "new"] if k % step == step - 1 else [w])])
        texts.append([v for w in text.split() for v in (w, "new")])
        texts.append(text.split()[: len(text.split()) // 2 - 1])
        texts.append(sorted(text.split()))
    texts = [words(rng, 90).split() + t + words(rng, 90).split() for t in texts] + [(items[0][1] + " ").split() * 2]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    want = {}
    for d, text in enumerate(texts):
        for i, item in items:
            above, best = [0] * (len(text) + 1), (0, 0)
            for word in item.split():
                row = [0]
                for k, other in enumerate(text):
                    row.append(max(0, above[k] + (2 if word == other else -1), above[k + 1] - 1, row[k] - 1))
                above, best = row, max(best, max((s, -k) for k, s in enumerate(row)))
            if best[0] >= len(item.split()):
                want[d, i] = (best[0] / 2 / len(item.split()), -best[1])
    assert len(want) == 3 * 9 + 1
    found = decontamination.benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id): (r.score, r.end_word) for r in found.collect()} == want


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_classifiers_on_held_out_labels(spark, sf001, label):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 != 1
    if label == "quality":
        scores = quality.score_quality(docs, quality.fit_quality(docs, labels, learn))
    else:
        scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels, learn))
    held = scores.join(labels, "doc_id").filter(~learn).toPandas()
    assert ((held.score >= 0.5) == (held[label] == 1)).mean() > 0.9


def test_classifiers_without_labels(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for scores in (
        quality.score_quality(docs, quality.fit_quality(docs, labels, F.lit(True))),
        toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels, F.lit(True))),
    ):
        assert scores.count() == docs.count() and scores.filter("score BETWEEN 0 AND 1").count() == docs.count()


def test_pipeline_on_odd_rows(spark, sf001):
    import corpus_pipeline

    tables = os.path.join(os.path.dirname(sf001), "odd")
    if os.path.isdir(tables):
        assert corpus_pipeline.run(spark, tables).count() > 0
