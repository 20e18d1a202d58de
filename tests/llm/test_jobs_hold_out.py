"""Jobs over a folder of tables: what is held out stays unseen, and scores equal plain walks.

All texts and labels here are made up for the tests.
"""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from starmine.llm import queries
from starmine.llm.boosting import fit_forest


def remainder(doc_id, n):
    return zlib.crc32(str(doc_id).encode()) % n


def made_up(n=240):
    rng = random.Random(4)
    good, bad = "river stone quiet garden letter".split(), "awful stupid garbage idiot buy".split()
    rows = []
    for i in range(n):
        label = i % 2
        text = " ".join(rng.choice(good if rng.random() < 0.8 - 0.6 * label else bad) for _ in range(rng.randint(5, 60)))
        rows.append((i, text, "en", "web", label))
    return [*rows, (n, "", "en", "web", 0), (n + 1, None, None, None, 1)]


def write(spark, folder, rows, labels):
    docs = [(*r[:4], len(r[1] or "")) for r in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{folder}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("job,folds,fold", [("toxic_documents", 5, 0), ("document_quality", 3, 1)])
def test_held_out_labels_change_no_score(spark, scratch_dir, job, folds, fold):
    rows = made_up()
    true = [(r[0], r[4], r[4]) for r in rows]
    turned = [(i, 1 - q, 1 - t) if remainder(i, folds) == fold else (i, q, t) for i, q, t in true]
    got, again = (
        {r["doc_id"]: r for r in getattr(queries, job)(spark, write(spark, f"{scratch_dir}/{name}", rows, labels)).collect()}
        for name, labels in (("true", true), ("turned", turned))
    )
    assert set(got) == {r[0] for r in rows}
    for i, r in got.items():
        assert r["held_out"] == (remainder(i, folds) == fold)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5)
        assert r["score"] == pytest.approx(again[i]["score"], abs=1e-9)


def test_language_model_counts_equal_plain_ones(spark, scratch_dir):
    rows = made_up(60)
    rows[3] = (3, "Unseen ÉCOLE words\vhere", "en", "web", 0)
    tokens = {r[0]: [*(r[1] or "").encode().lower().split(), None] for r in rows}
    learned = Counter(t for i, ts in tokens.items() if remainder(i, 10) for t in ts)
    total = sum(learned.values())
    got = queries.language_model_scores(spark, write(spark, scratch_dir + "/t", rows, [(1, 1, 1)])).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(tokens)
    for r in got:
        mine = tokens[r["doc_id"]]
        assert r["held_out"] == (remainder(r["doc_id"], 10) == 0)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(mine), sum(t in learned for t in mine), total)
        base = sum(math.log10((learned[t] + 0.1) / (total + 0.1 * (len(learned) + 1))) for t in mine)
        assert r["base_score"] == pytest.approx(base, rel=1e-9)


def test_forest_scores_equal_a_walk_down_each_tree():
    rng = np.random.default_rng(2)
    rows = np.round(rng.normal(size=(400, 5)), 1)
    labels = (rows[:, 0] * rows[:, 1] > 0).astype(float)
    forest = fit_forest(rows, labels, trees=20, depth=3)

    def walk(row):
        total = forest.base
        for feature, threshold, value in zip(forest.feature, forest.threshold, forest.value, strict=True):
            node = 0
            for _ in range(3):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            total += value[node - 7]
        return 1 / (1 + math.exp(-total))

    assert forest.score(rows) == pytest.approx([walk(r) for r in rows])
    assert ((forest.score(rows) >= 0.5) == labels).mean() > 0.85
