"""Operators on small rows built here, checked against brute-force computations."""

import datetime as dt
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmine.functions.columns import capitalise_first, strip_white_space
from starmine.operators.binning import equal_frequency_bins, smooth
from starmine.operators.graph import graph_edges, pagerank
from starmine.operators.kmeans import kmeans
from starmine.operators.ranking import row_numbers, row_numbers_within
from starmine.operators.versions import AMBIGUOUS, pick_version
from starmine.operators.warehouse import Warehouse


def test_capitalise_first_only_first_character(spark):
    df = spark.createDataFrame([("ab cD",), (" aB",), (None,), ("ÉCOLE nORD",)], "s string")
    got = [r[0] for r in df.select(capitalise_first("s")).collect()]
    assert got == ["Ab cd", " ab", None, "École nord"]
    twice = df.select(capitalise_first(capitalise_first("s"))).collect()
    assert [r[0] for r in twice] == got


def test_strip_white_space_handles_tabs_and_unicode_spaces(spark):
    df = spark.createDataFrame([("\t a b  ",), ("　x\n",)], "s string")
    assert [r[0] for r in df.select(strip_white_space("s")).collect()] == ["a b", "x"]


def test_row_numbers_exact_with_heavy_ties(spark):
    rows = [(i, i % 3 if i % 2 else 7) for i in range(500)]  # value 7 holds half the rows
    df = spark.createDataFrame(rows, "id long, v long")
    got = {r["id"]: r["row_number"] for r in row_numbers(df, ["v", "id"], partitions=7).collect()}
    want = {i: n + 1 for n, (i, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == want


def test_row_numbers_within_groups(spark):
    rows = [(i, "hot" if i % 3 else f"g{i % 5}", float(i % 11)) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, g string, v double")
    got = {r["id"]: r["rn"] for r in row_numbers_within(df, "g", ["v", "id"], "rn").collect()}
    for g in {r[1] for r in rows}:
        members = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2], r[0]))
        for n, r in enumerate(members):
            assert got[r[0]] == n + 1


def test_pick_version_first_latest_and_ties(spark):
    rows = [
        (1, 10, "a"), (1, 10, "a"), (1, 20, "b"),  # exact repeat, then a later version
        (2, 5, "x"), (2, 5, "y"),  # two different rows tie at the first time
        (3, 1, None), (3, 9, "z"), (3, 9, "w"),  # tie at the latest time
    ]
    df = spark.createDataFrame(rows, "k long, t long, v string")
    first = {r["k"]: (r["v"], r[AMBIGUOUS]) for r in pick_version(df, ["k"], ["t"], latest=False).collect()}
    assert first[1] == ("a", False) and first[2][1] is True and first[3] == (None, False)
    last = {r["k"]: (r["v"], r[AMBIGUOUS]) for r in pick_version(df, ["k"], ["t"], latest=True).collect()}
    assert last[1] == ("b", False) and last[2][1] is True and last[3][1] is True


def test_bins_and_smoothing_small_series(spark):
    values = [1, 2, 7, 10, 12, 14, 99]
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "id long, value double")
    out = smooth(equal_frequency_bins(df, "value", "id", 3), "value", 3).orderBy("value").collect()
    assert [r["value"] for r in out] == [1, 2, 7, 10, 12, 14]  # the largest value is dropped
    assert [round(r["by_mean"], 6) for r in out] == [3.333333] * 3 + [12.0] * 3
    assert [r["by_median"] for r in out] == [2.0] * 3 + [12.0] * 3
    assert [r["by_boundary"] for r in out] == [1.0, 1.0, 7.0, 10.0, 14.0, 14.0]


def _pagerank_numpy(n_nodes, edges, d=0.85, tol=1e-6, max_iter=100):
    out = np.zeros(n_nodes)
    for s, _ in edges:
        out[s] += 1
    r = np.full(n_nodes, 1.0 / n_nodes)
    for _ in range(max_iter):
        new = np.zeros(n_nodes)
        for s, t in edges:
            new[t] += r[s] / out[s]
        new = d * (new + r[out == 0].sum() / n_nodes) + (1 - d) / n_nodes
        if np.abs(new - r).sum() < tol:
            return r
        r = new
    return r


def test_pagerank_matches_power_iteration(spark):
    random.seed(3)
    n = 40
    pairs = {(random.randrange(n), random.randrange(n)) for _ in range(90)} | {(5, 5), (1, 99)}  # 99 is unknown
    vertices = spark.createDataFrame([(i,) for i in range(n)], "node long")
    edges, rejected = graph_edges(vertices, spark.createDataFrame(sorted(pairs), "src long, dst long"))
    assert [tuple(r)[:2] for r in rejected.collect()] == [(1, 99)]
    got = {r["node"]: r["score"] for r in pagerank(vertices, edges).collect()}
    kept = sorted(p for p in pairs if p[1] < n)
    want = _pagerank_numpy(n, kept)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for i in range(n):
        assert abs(got[i] - want[i]) <= 1e-9 * want[i] + 1e-15


def test_stopped_pagerank_goes_on_from_saved_ranks(spark, scratch_dir):
    random.seed(4)
    vertices = spark.range(30).withColumnRenamed("id", "node")
    pairs = spark.createDataFrame(sorted({(random.randrange(30), random.randrange(25)) for _ in range(60)}), "src long, dst long")
    edges, _ = graph_edges(vertices, pairs)
    whole = {r["node"]: r["score"] for r in pagerank(vertices, edges, tol=1e-4).collect()}
    pagerank(vertices, edges, max_iter=7, checkpoint_every=3, state_dir=scratch_dir)  # stops early
    spark.range(3).write.parquet(f"{scratch_dir}/ranks-half-written")
    resumed = {r["node"]: r["score"] for r in pagerank(vertices, edges, tol=1e-4, checkpoint_every=3, state_dir=scratch_dir).collect()}
    assert resumed.keys() == whole.keys() and all(abs(resumed[k] - whole[k]) < 1e-12 for k in whole)
    steps = sorted(r["step"] for r in spark.read.parquet(f"{scratch_dir}/steps").collect())
    assert steps[:4] == [0, 0, 3, 6] and len(set(steps[1:])) == len(steps) - 1  # no step is done twice
    # Other damping, same folder: nothing is taken over.
    other = {r["node"]: r["score"] for r in pagerank(vertices, edges, damping=0.5, tol=1e-2, state_dir=scratch_dir).collect()}
    fresh = {r["node"]: r["score"] for r in pagerank(vertices, edges, damping=0.5, tol=1e-2).collect()}
    assert all(abs(other[k] - fresh[k]) < 1e-12 for k in fresh)


def test_state_merge_writes_only_touched_parts(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir + "/dw", "state_parts")
    rows = spark.range(1000).withColumn("v", F.lit(1))
    wh.write_state("s", rows, ["id"], wh.touched_parts(rows, ["id"]))

    def files():
        return {p: set(os.listdir(f"{scratch_dir}/dw/s/state/{p}")) for p in os.listdir(f"{scratch_dir}/dw/s/state") if "=" in p}

    before = files()
    batch = spark.createDataFrame([(5, 2), (5000, 2)], "id long, v int")
    parts = wh.touched_parts(batch, ["id"])
    want = {i: 1 for i in range(1000)} | {5: 2, 5000: 2}
    for _ in range(2):  # the second time as after a stop: nothing changes
        held = wh.state("s", rows.schema, parts)
        assert 0 < held.count() < 200
        wh.write_state("s", held.join(batch, "id", "left_anti").union(batch), ["id"], parts)
        assert {r["id"]: r["v"] for r in wh.state("s", rows.schema).collect()} == want
    after = files()
    assert len(before) == 32 and {p for p in before if before[p] != after[p]} == {f"state_part={p}" for p in parts}
    # A partition that loses all its rows is replaced, too.
    wh.write_state("s", batch.limit(0), ["id"], parts)
    assert not set(wh.touched_parts(wh.state("s", rows.schema), ["id"])) & set(parts)


def test_kmeans_matches_lloyd(spark):
    rng = np.random.default_rng(7)
    pts = np.vstack([rng.normal(c, 0.5, size=(30, 3)) for c in (0.0, 4.0, 8.0)])
    df = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(pts)], "id long, f array<double>")
    start = pts[:3].tolist()
    got, _ = kmeans(df, "f", start)
    c = np.array(start)
    for _ in range(100):
        lab = np.argmin(((pts[:, None, :] - c[None]) ** 2).sum(2), axis=1)
        new = np.array([pts[lab == k].mean(0) if (lab == k).any() else c[k] for k in range(3)])
        moved = np.abs(new - c) > 1e-4 + 1e-5 * np.abs(new)
        c = new
        if not moved.any():
            break
    assert np.allclose(np.array(got), c, atol=1e-9)


def _greedy_ward(ids, x):
    x = np.array(x, dtype=float)
    s = np.ones(len(ids))
    names = np.array(ids, dtype=np.int64)
    alive = np.ones(len(ids), bool)
    merges = []
    for step in range(1, len(ids)):
        best = None
        for i in np.flatnonzero(alive):
            for j in np.flatnonzero(alive):
                if i < j:
                    w = 2 * s[i] * s[j] / (s[i] + s[j]) * ((x[i] - x[j]) ** 2).sum()
                    if best is None or w < best[0]:
                        best = (w, i, j)
        w, i, j = best
        merges.append((step, min(names[i], names[j]), max(names[i], names[j]), math.sqrt(w), int(s[i] + s[j])))
        x[i] = (s[i] * x[i] + s[j] * x[j]) / (s[i] + s[j])
        s[i] += s[j]
        names[i] = -step
        alive[j] = False
    return merges


def test_snapshot_write_goes_on_after_a_stopped_one(spark, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/stopped", "stopped_writes")
    wh.write_snapshot("t", spark.range(3))
    # A stopped write: its files are there, but the log does not know them.
    spark.range(99).write.parquet(f"{wh.path('t')}/snapshot-000002-left")
    spark.range(99).write.parquet(f"{wh.path('t')}/version=2")
    assert wh.snapshot("t").count() == 3
    assert wh.write_snapshot("t", spark.range(5)).count() == 5
    assert wh.snapshot("t").count() == 5


def test_first_rows_picks_and_marks_ties(spark):
    from starmine.operators.versions import first_rows

    rows = [(1, 5, 10, "a"), (1, 6, 11, "b"), (1, 5, 10, "a"), (2, 1, 20, "a"), (2, 1, 20, None), (3, 2, None, "x")]
    df = spark.createDataFrame(rows, "k long, t long, v int, note string")
    got = {r["k"]: (r["t"], r["v"], r["_ambiguous"]) for r in first_rows(df, "k", "t", ["v"]).collect()}
    assert got == {1: (5, 10, False), 2: (1, 20, True), 3: (2, None, False)}


@pytest.mark.parametrize("latest", [False, True])
@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz", "date", "int"])
def test_first_rows_pick_what_whole_rows_do_in_one_shuffle(spark, latest, kind):
    from starmine.operators.versions import first_rows, pick_version

    rng = random.Random(11)
    start = dt.datetime(1969, 12, 30)
    rows = [
        (rng.choice([None, *range(150)]), start + dt.timedelta(days=rng.randrange(5)), rng.choice([None, 1, 2]), rng.choice("ab"))
        for _ in range(900)
    ]
    df = spark.createDataFrame(rows, "k long, t timestamp, v int, note string").repartition(4)
    at = F.datediff("t", F.lit("1970-01-01")).cast("int") if kind == "int" else F.col("t").cast(kind)
    df = df.withColumn("t", at)
    got = first_rows(df, "k", "t", ["v"], latest=latest)
    want = pick_version(df, ["k"], ["t"], latest=latest)

    def facts(picked):
        return {r["k"]: (r["t"], r["_ambiguous"], None if r["_ambiguous"] else r["v"]) for r in picked.collect()}

    assert facts(got) == facts(want)
    plan = first_rows(df, "k", "t", ["v"], latest=latest)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "SortAggregate" not in plan


def test_rules_from_an_itemset_of_many_items(spark):
    from starmine.operators.association import association_rules

    items = [f"i{n:02d}" for n in range(21)]
    sets = spark.createDataFrame([(items, 4), (items[:1], 4)], "items array<string>, n_baskets long")
    rules = association_rules(sets, 8).collect()
    assert [(r["antecedent"], len(r["consequent"])) for r in rules] == [(["i00"], 20)]
