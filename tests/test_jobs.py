"""Jobs over the test tables: reruns, batch merges, and results checked by brute force."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmine.operators.bayes import class_priors, likelihoods, nb_predict
from starmine.operators.information import information_gain, label_entropy
from starmine.plans import amounts as A
from starmine.plans import baskets as B
from starmine.plans import hotel as H
from starmine.plans import survey as S
from starmine.plans import vectors as V
from tests.compare import duck


def test_guest_upsert_in_ordered_batches_equals_whole_feed(spark, sf0001, scratch_dir):
    src = H.HotelSources.read(spark, sf0001)
    wh = H.hotel_warehouse(spark, scratch_dir + "/dw")
    feed = src.guest_feed
    times = sorted(r[0] for r in feed.select("updated_at").distinct().collect())
    cut = times[len(times) // 2]
    both = feed.groupBy("cust_id").agg(F.min("updated_at").alias("a"), F.max("updated_at").alias("b"))
    assert both.filter((F.col("a") <= cut) & (F.col("b") > cut)).count() > 0  # some have versions in both
    H.upsert_guests(wh, feed.filter(F.col("updated_at") <= cut))
    H.upsert_guests(wh, feed.filter(F.col("updated_at") > cut))
    state = H.upsert_guests(wh, feed)  # merging again changes nothing
    whole = H.latest_guest_versions(feed)
    cols = H.GUEST_COLUMNS + ["_ambiguous"]
    assert sorted(map(tuple, state.select(*cols).collect()), key=str) == sorted(map(tuple, whole.select(*cols).collect()), key=str)


# Made-up loan requests of a library: kind, age group, season, and whether the item came back late.
LOANS = [
    ("Novel", "Adult", "Summer", "Yes"), ("Novel", "Child", "Summer", "No"), ("Atlas", "Adult", "Winter", "No"),
    ("Novel", "Adult", "Winter", "Yes"), ("Film", "Child", "Winter", "No"), ("Film", "Adult", "Summer", "Yes"),
    ("Atlas", "Child", "Winter", "No"), ("Film", "Child", "Summer", "Yes"), ("Novel", "Child", "Winter", "No"),
    ("Atlas", "Adult", "Summer", "No"), ("Film", "Adult", "Winter", "No"),
]
LOAN_COLS = ["kind", "age", "season"]


def _entropy(labels):
    return -sum(c / len(labels) * math.log2(c / len(labels)) for c in Counter(labels).values())


def test_entropy_gain_and_naive_bayes_by_hand(spark):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(LOANS)], "id int, kind string, age string, season string, late string")
    labels = [r[-1] for r in LOANS]
    assert abs(label_entropy(df, "late").first()["entropy"] - _entropy(labels)) < 1e-12
    gains = {r["feature"]: r["gain"] for r in information_gain(df, LOAN_COLS, "late").collect()}
    for k, name in enumerate(LOAN_COLS):
        parts = [[r[-1] for r in LOANS if r[k] == v] for v in {r[k] for r in LOANS}]
        want = _entropy(labels) - sum(len(p) / len(LOANS) * _entropy(p) for p in parts)
        assert abs(gains[name] - want) < 1e-12
    scored = nb_predict(df, LOAN_COLS, "late", class_priors(df, "late"), likelihoods(df, LOAN_COLS, "late"), ["No", "Yes"])
    for got in scored.collect():
        row = LOANS[got["id"]]
        chance = {}
        for c in ("No", "Yes"):
            mine = [r for r in LOANS if r[-1] == c]
            chance[c] = len(mine) / len(LOANS) * math.prod(sum(r[k] == row[k] for r in mine) / len(mine) for k in range(3))
            if chance[c]:
                assert abs(got[f"score_{c.lower()}"] - math.log(chance[c])) < 1e-9
        assert got["predicted"] == max(chance, key=chance.get)


def _tree_by_hand(rows, features, classes, depth=0, node=1, out=None, max_depth=3):
    """Recursive greedy binary tree on integer codes, written plainly for comparison."""
    out = {} if out is None else out
    counts = [sum(1 for r in rows if r[-1] == c) for c in classes]
    n = len(rows)

    def h(cs):
        t = sum(cs)
        return 0.0 - sum((c / t) * math.log2(c / t) for c in cs if c) + 0.0 if t else 0.0

    out[node] = (depth, None, None, counts)
    if depth >= max_depth or h(counts) == 0.0:
        return out
    best = None
    for fi, f in enumerate(features):
        codes = sorted({r[fi] for r in rows})
        for t in codes[:-1]:
            left = [r for r in rows if r[fi] <= t]
            right = [r for r in rows if r[fi] > t]
            lc = [sum(1 for r in left if r[-1] == c) for c in classes]
            rc = [sum(1 for r in right if r[-1] == c) for c in classes]
            g = h(counts) - len(left) / n * h(lc) - len(right) / n * h(rc)
            if best is None or g > best[0] + 1e-12:
                best = (g, fi, t, left, right)
    if best is None or best[0] <= 1e-12:
        return out
    g, fi, t, left, right = best
    out[node] = (depth, features[fi], t, counts)
    _tree_by_hand(left, features, classes, depth + 1, 2 * node, out, max_depth)
    _tree_by_hand(right, features, classes, depth + 1, 2 * node + 1, out, max_depth)
    return out


def test_survey_tree_matches_plain_recursive_tree(spark, sf0001):
    enc = S.encoded_survey(spark.read.parquet(os.path.join(sf0001, "stay_survey.parquet")))
    codes = [f"{f}_code" for f in S.FEATURES]
    rows = [tuple(r) for r in enc.filter(F.col("rebook").isNotNull()).select(*codes, "rebook").collect()]
    want = _tree_by_hand(rows, codes, S.CLASSES)
    got = {r["node_id"]: (r["depth"], r["feature"], r["threshold"], [r["n_no"], r["n_yes"]])
           for r in S.survey_tree_nodes(spark, sf0001).collect()}
    assert got == {k: (d, f, t, c) for k, (d, f, t, c) in want.items()}


def test_holdout_split_is_exact_and_stable(spark, sf0001):
    split = V.split_vectors(spark, sf0001)
    n = split.count()
    n_test = split.filter(F.col("split") == "test").count()
    assert n_test == -(-n // 5)
    again = V.split_vectors(spark, sf0001).repartition(3)
    a = {r[0]: r[1] for r in split.select("cust_id", "split").collect()}
    b = {r[0]: r[1] for r in again.select("cust_id", "split").collect()}
    assert a == b


def test_gaussian_nb_matches_numpy(spark, sf0001):
    split = V.split_vectors(spark, sf0001)
    rows = split.collect()
    train = [r for r in rows if r["split"] == "train"]
    x = np.array([r["features"] for r in train])
    y = np.array([r["label"] for r in train])
    eps = 1e-9 * x.var(axis=0).max()
    stats = {c: (np.log((y == c).mean()), x[y == c].mean(0), x[y == c].var(0) + eps) for c in sorted(set(y))}
    got = {r["cust_id"]: r["predicted"] for r in V.gaussian_predictions(split).collect()}
    for r in rows:
        if r["split"] != "test":
            continue
        v = np.array(r["features"])
        scores = {c: p - 0.5 * np.log(2 * np.pi * var).sum() - ((v - m) ** 2 / (2 * var)).sum() for c, (p, m, var) in stats.items()}
        assert got[r["cust_id"]] == max(sorted(scores), key=lambda c: scores[c])


def test_heavy_hitters_within_bounds(spark, sf001):
    con = duck(sf001)
    exact = dict(con.execute(B.BASKETS_CTE_SQL + ", x AS (SELECT DISTINCT basket_id, unnest(items) AS i FROM b) SELECT i, count(*) FROM x GROUP BY i").fetchall())
    n = con.execute("SELECT count(*) FROM stay_baskets").fetchone()[0]
    got = {r["item"]: r["est_baskets"] for r in B.amenity_heavy_hitters_approx(spark, sf001).collect()}
    for item, c in exact.items():
        if c >= 0.05 * n:
            assert item in got
        if c < 0.04 * n:
            assert item not in got
    for item, est in got.items():
        assert abs(est - exact[item]) <= 0.01 * n


def test_quantiles_within_rank_error(spark, sf001):
    amounts = {}
    for r in A.amounts(spark, sf001).collect():
        amounts.setdefault(r["hotel_id"], []).append(r["value"])
    for r in A.hotel_amount_quantiles_approx(spark, sf001).collect():
        vals = sorted(amounts[r["hotel_id"]])
        n = len(vals)
        assert r["n"] == n and r["q25"] <= r["q50"] <= r["q75"]
        for q, v in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            first, last = vals.index(v) + 1, n - vals[::-1].index(v)
            target = math.ceil(q * n)
            # Equal amounts share every position they cover: the value's span must reach the window.
            assert first <= target + 0.01 * n and last >= target - 0.01 * n


def test_distinct_guests_within_bounds(spark, sf0001):
    fact = H.booking_fact(H.HotelSources.read(spark, sf0001))
    exact = {r[0]: r[1] for r in fact.groupBy("hotel_id").agg(F.countDistinct("customer_id")).collect()}
    got = {r[0]: r[1] for r in A.hotel_distinct_guests_approx(spark, sf0001).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[h] - c) / c if c else abs(got[h]) for h, c in exact.items()]
    assert max(errors) <= 0.10 and sum(e > 0.05 for e in errors) <= 0.01 * len(errors)


def test_rules_and_itemsets_are_consistent(spark, sf0001):
    freq = {tuple(r["items"]): r["n_baskets"] for r in B.frequent_amenity_sets(spark, sf0001).collect()}
    for items in freq:
        for k in range(len(items)):
            sub = items[:k] + items[k + 1:]
            if sub:
                assert sub in freq and freq[sub] >= freq[items]
    for r in B.amenity_rules(spark, sf0001).collect():
        z = tuple(sorted(r["antecedent"] + r["consequent"]))
        assert abs(r["confidence"] - freq[z] / freq[tuple(r["antecedent"])]) < 1e-12
        assert r["confidence"] >= 0.6
    assert Counter(len(k) for k in freq)[1] > 0


@pytest.mark.parametrize("files_per_trigger", [1, 2])
def test_booking_stream_ties_do_not_depend_on_batches(spark, sf0001, scratch_dir, files_per_trigger):
    """Two different rows of one booking with one load time, in two files: never loaded."""
    import time

    from pyspark.sql import functions as F
    from starmine.streaming import loads as L

    src = H.HotelSources.read(spark, sf0001)
    good = H.first_bookings(src).select("booking_id", "loaded_at").orderBy("booking_id").limit(2)
    rows = src.booking_feed.join(good, ["booking_id", "loaded_at"]).dropDuplicates(["booking_id"]).select(*src.booking_feed.columns)
    rows = spark.createDataFrame(rows.collect(), rows.schema)
    tied = rows.orderBy("booking_id").limit(1).withColumn("total_amount", (F.col("total_amount") + 1).cast("decimal(10,2)"))
    for part in (rows, tied):
        part.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/staged")
        time.sleep(1.1)
    wh = H.hotel_warehouse(spark, f"{scratch_dir}/dw")
    fact = L.stream_booking_fact(spark, f"{scratch_dir}/staged", src, wh, f"{scratch_dir}/ckpt", files_per_trigger)
    ids = sorted(r[0] for r in rows.select("booking_id").collect())
    assert [r["booking_id"] for r in fact.collect()] == ids[1:]
    assert wh.snapshot("revenue_daily").agg(F.sum(F.col("n_bookings") + F.col("n_late"))).first()[0] == 1
