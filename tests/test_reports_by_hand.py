"""Jobs without an SQL statement of their result, against plain computations."""

import math
import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from starmine.plans import survey as S
from starmine.plans import vectors as V


def _valid_vectors(path):
    df = pd.read_parquet(os.path.join(path, "guest_vectors.parquet"))
    ok = [f is not None and len(f) == 8 and np.isfinite(np.array(f, dtype=float)).all() for f in df["features"]]
    return {i: np.array(f, dtype=float) for i, f in zip(df["cust_id"][ok], df["features"][ok])}


def _lloyd(points, centres):
    for _ in range(100):
        own = ((points[:, None, :] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
        new = np.array([points[own == j].mean(axis=0) if (own == j).any() else c for j, c in enumerate(centres)])
        done = np.allclose(centres, new, rtol=1e-5, atol=1e-4)
        centres = new
        if done:
            break
    return centres


def test_kmeans_error_of_each_k(spark, sf0001):
    vectors = _valid_vectors(sf0001)
    points = np.stack(list(vectors.values()))
    rows = V.guest_kmeans_choose_k(spark, sf0001).collect()
    assert [r["k"] for r in rows] == list(range(2, 9))
    for r in rows:
        assert len(set(r["start_ids"])) == r["k"] and r["start_ids"] == sorted(r["start_ids"])
        centres = _lloyd(points, np.stack([vectors[i] for i in r["start_ids"]]))
        want = ((points[:, None, :] - centres[None]) ** 2).sum(axis=2).min(axis=1).sum()
        assert r["sse"] == pytest.approx(want, rel=1e-6)


def test_kmeans_fit_and_assignment(spark, sf0001):
    vectors = _valid_vectors(sf0001)
    points = np.stack(list(vectors.values()))
    centres = _lloyd(points, np.stack([vectors[i] for i in sorted(vectors)[: V.K]]))
    far = ((points[:, None, :] - centres[None]) ** 2).sum(axis=2)
    table = sorted(V.guest_kmeans_fit(spark, sf0001).collect())
    assert np.allclose([r["features"] for r in table], centres, atol=1e-6)
    assert [r["size"] for r in table] == np.bincount(far.argmin(axis=1), minlength=V.K).tolist()
    assigned = {r["cust_id"]: (r["cluster"], r["distance"]) for r in V.guest_kmeans_assign(spark, sf0001).collect()}
    for i, d in zip(vectors, far):
        assert assigned[i] == (d.argmin() + 1, pytest.approx(math.sqrt(d.min())))


def test_survey_folds_of_naive_bayes(spark, sf0001):
    df = pd.read_parquet(os.path.join(sf0001, "stay_survey.parquet"))
    df = df[df["rebook"].notna()].astype(object).where(lambda d: d.notna(), None)
    rows = df[["survey_id", *S.FEATURES, "rebook"]].values.tolist()
    got = {(r["model"], r["fold"]): r for r in S.survey_cross_validation(spark, sf0001).collect()}
    assert set(got) == {(m, i) for m in ("naive_bayes", "tree") for i in range(5)}
    for i in range(5):
        train, test = [r for r in rows if r[0] % 5 != i], [r for r in rows if r[0] % 5 == i]
        n = Counter(r[-1] for r in train)
        seen = Counter((r[-1], f, r[f]) for r in train for f in range(1, 6))

        def score(r, c):
            return math.log(n[c] / len(train)) + sum(math.log(seen[c, f, r[f]] / n[c] or 1e-6) for f in range(1, 6))

        correct = sum(("Yes" if score(r, "Yes") > score(r, "No") + 1e-12 else "No") == r[-1] for r in test)
        assert (got["naive_bayes", i]["n_test"], got["naive_bayes", i]["n_correct"]) == (len(test), correct)
        assert got["tree", i]["n_test"] == len(test) and got["tree", i]["n_correct"] > len(test) / 2
