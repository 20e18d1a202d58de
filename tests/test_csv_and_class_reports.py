"""CSV files read in blocks, class reports, model comparison and rows set aside, against plain computations."""

import csv
import os
import random

import pytest

from starmine.operators.evaluation import class_report
from starmine.plans import vectors as V


def plain_report(pairs, classes):
    rows, n = {}, len(pairs)
    for c in classes:
        hit, said, real = (sum(1 for p in pairs if test(p)) for test in (lambda p: p == (c, c), lambda p: p[1] == c, lambda p: p[0] == c))
        precision, recall = hit / said if said else 0, hit / real if real else 0
        rows[str(c)] = (precision, recall, 2 * precision * recall / (precision + recall) if hit else 0, real)
    each = list(rows.values())
    rows["accuracy"] = (None, None, sum(a == b for a, b in pairs) / n, n)
    rows["macro avg"] = (*(sum(r[k] for r in each) / len(each) for k in range(3)), n)
    rows["weighted avg"] = (*(sum(r[k] * r[3] for r in each) / n for k in range(3)), n)
    return rows


def test_class_report_equals_plain_ratios(spark):
    rng = random.Random(1)
    pairs = [(rng.choice([0, 0, 1, 2]), rng.choice([0, 1, 1])) for _ in range(200)]  # class 2 is never predicted
    report = class_report(spark.createDataFrame(pairs, "label int, said int"), "label", "said", [0, 1, 2]).collect()
    want = plain_report(pairs, [0, 1, 2])
    assert [r["row_label"] for r in report] == list(want)
    for row in report:
        assert tuple(row)[1:] == pytest.approx(want[row["row_label"]])


def test_model_comparison_and_reports_share_one_split(spark, sf0001):
    compared = {r["model"]: (r["n_test"], r["accuracy"]) for r in V.vector_model_compare(spark, sf0001).collect()}
    for model, predictions, report in (
        ("gaussian_nb", V.vector_gaussian_nb, V.vector_class_report),
        ("decision_tree", V.vector_tree_full, V.vector_tree_class_report),
    ):
        pairs = [(r["label"], r["predicted"]) for r in predictions(spark, sf0001).collect()]
        assert compared[model] == (len(pairs), pytest.approx(sum(a == b for a, b in pairs) / len(pairs)))
        got = {r["row_label"]: tuple(r)[1:] for r in report(spark, sf0001).collect()}
        assert all(got[name] == pytest.approx(row) for name, row in plain_report(pairs, [0, 1]).items())


@pytest.mark.parametrize("job", [V.vector_gaussian_nb, V.guest_kmeans_assign, V.guest_ward_top_levels])
def test_invalid_vectors_are_set_aside_with_a_reason(spark, sf0001, scratch_dir, job):
    job(spark, sf0001, out_dir=scratch_dir)
    aside = spark.read.parquet(f"{scratch_dir}/quarantine").collect()
    rows = spark.read.parquet(f"{sf0001}/guest_vectors.parquet").collect()

    def reason(x):
        if x is None:
            return "null_vector"
        return "wrong_length" if len(x) != 8 else "non_finite_value" if any(v is None or v != v or abs(v) == float("inf") for v in x) else None

    assert {r["cust_id"]: r["reason"] for r in aside} == {r["cust_id"]: reason(r["features"]) for r in rows if reason(r["features"])}
