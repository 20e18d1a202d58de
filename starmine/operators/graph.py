"""Directed graphs as vertex and edge tables: degrees, transition weights and PageRank.

PageRank takes several steps in one Spark job. A step is linear: ranks flow along the edges, and
every vertex gets the same share of what dangling vertices hold. So ranks after m steps are the
first ranks sent m times along the edges, plus a vector of ones sent 0 to m - 1 times, each
times a number. One job sends both; the numbers then follow from a handful of sums, which is all
the driver sees. Ranks are saved after each job, so a stopped run can go on from there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmine.session import Materialiser, new_run_dir, shared_dir


def graph_edges(vertices: DataFrame, pairs: DataFrame, vertex: str = "node") -> tuple[DataFrame, DataFrame]:
    """Distinct edges with both ends among the vertices, and the rejected pairs.

    ``pairs`` has ``src`` and ``dst``; repeats count once and self-loops stay. Returns
    ``(edges, rejected)``, where rejected rows carry a ``reason``.
    """
    distinct = pairs.select("src", "dst").distinct()
    v = vertices.select(F.col(vertex).alias("_v"))
    src_ok = distinct.join(v, distinct["src"] == v["_v"], "left_semi")
    edges = src_ok.join(v, src_ok["dst"] == v["_v"], "left_semi")
    rejected = distinct.join(edges, ["src", "dst"], "left_anti").withColumn("reason", F.lit("unknown_vertex"))
    return edges, rejected


def out_degrees(vertices: DataFrame, edges: DataFrame, vertex: str = "node") -> DataFrame:
    """``(node, out_degree, dangling)`` for every vertex, isolated ones included."""
    deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    joined = vertices.select(F.col(vertex).alias("node")).join(deg, F.col("node") == deg["src"], "left")
    d = F.coalesce("out_degree", F.lit(0)).cast("long")
    return joined.select("node", d.alias("out_degree"), (d == 0).alias("dangling"))


def transition_weights(edges: DataFrame) -> DataFrame:
    """``(src, dst, weight)`` with weight 1 / out-degree of the source."""
    deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    return edges.join(deg, "src").select("src", "dst", (F.lit(1.0) / F.col("_deg")).alias("weight"))


def _sent(weighted: DataFrame, base: DataFrame, value: str, times: int, damping: float, name: str) -> DataFrame:
    """``base`` with ``name``1, ``name``2, ...: its column ``value`` sent along the edges once, twice, ..."""
    flow, out = base.select("node", F.col(value).alias("v")), base
    for k in range(1, times + 1):
        sources = flow.select(F.col("node").alias("src"), "v")
        arrived = weighted.join(sources, "src").groupBy(F.col("dst").alias("node"))
        # Vertices that nothing reaches have no row here, and nothing to send on.
        flow = arrived.agg((damping * F.sum(F.col("v") * F.col("weight"))).alias("v"))
        out = out.join(flow.select("node", F.col("v").alias(f"{name}{k}")), "node", "left")
    return out.na.fill(0.0, [f"{name}{k}" for k in range(1, times + 1)])


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    max_iter: int = 100,
    tol: float = 1e-6,
    checkpoint_every: int = 8,
    vertex: str = "node",
    state_dir: str | None = None,
) -> DataFrame:
    """``(node, score)``: r' = d (inflow + D / n) + (1 - d) / n from r = 1 / n.

    D is the rank held by dangling vertices. Stops when the L1 change of a step falls below
    ``tol`` and returns the ranks before that step, or after ``max_iter`` steps.

    Each job takes ``checkpoint_every`` steps and saves the ranks. With a ``state_dir``, a run that
    was stopped goes on from the newest ranks saved there for the same graph and damping.
    """
    spark = vertices.sparkSession
    shared_dir(spark)
    keep = Materialiser(spark, "pagerank_steps")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    degrees = out_degrees(vertices, edges, vertex).repartition(parts, "node").checkpoint()
    n = degrees.count()
    if n == 0:
        return spark.createDataFrame([], "node long, score double")
    weighted = transition_weights(edges).repartition(parts, "src").checkpoint()
    saved = _SavedRanks(spark, state_dir or new_run_dir(spark, "pagerank"), _fingerprint(degrees, weighted, damping))
    done, ranks = saved.newest(max_iter)
    most = min(checkpoint_every, max_iter)
    ones = keep(_sent(weighted, degrees.select("node", "dangling", F.lit(1.0).alias("one0")), "one0", most, damping, "one"))
    if ranks is None:
        ranks = degrees.select("node", F.lit(1.0 / n).alias("r"))
    while done < max_iter:
        steps = min(checkpoint_every, max_iter - done)
        if done == 0:
            sent = ones.select("*", *[(F.col(f"one{k}") / n).alias(f"r{k}") for k in range(steps + 1)])
        else:
            sent = keep(_sent(weighted, ones.join(ranks.select("node", F.col("r").alias("r0")), "node"), "r0", steps, damping, "r"))
        held = sent.filter("dangling").agg(*[F.sum(f"{name}{k}") for name in ("one", "r") for k in range(steps)]).first()
        held_ones, held_ranks = [x or 0.0 for x in held[:steps]], [x or 0.0 for x in held[steps:]]
        # shares[m] is what every vertex gets in step m + 1, apart from the flow along edges.
        shares: list[float] = []
        for m in range(steps):
            dangling = held_ranks[m] + sum(share * held_ones[m - 1 - k] for k, share in enumerate(shares))
            shares.append((damping * dangling + 1.0 - damping) / n)

        def after(m: int) -> F.Column:
            return sum((F.col(f"one{m - 1 - k}") * shares[k] for k in range(m)), F.col(f"r{m}"))

        changes = sent.agg(*[F.sum(F.abs(after(m + 1) - after(m))) for m in range(steps)]).first()
        final = next((m for m, change in enumerate(changes) if change < tol), None)
        if final is not None:
            return sent.select("node", after(final).alias("score"))
        done += steps
        ranks = sent.select("node", after(steps).alias("r"))
        if steps == checkpoint_every:
            ranks, folder = saved.write(ranks)
            saved.record(done, folder)
    return ranks.select("node", F.col("r").alias("score"))


def _fingerprint(degrees: DataFrame, weighted: DataFrame, damping: float) -> str:
    """Tells graphs and dampings apart, so that ranks of another run are never continued."""
    nodes = degrees.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node") % 1_000_003)).first()
    links = weighted.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst") % 1_000_003)).first()
    return "/".join(str(x) for x in (*nodes, *links, damping))


class _SavedRanks:
    """Ranks saved in a folder: each save is written whole first and then recorded in a log."""

    LOG = "graph string, step int, folder string"

    def __init__(self, spark: SparkSession, root: str, graph: str):
        self.spark, self.root, self.graph = spark, root.rstrip("/"), graph
        self.record(0, None)

    def record(self, step: int, folder: str | None) -> None:
        row = self.spark.createDataFrame([(self.graph, step, folder)], self.LOG)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/steps")

    def newest(self, max_iter: int) -> tuple[int, DataFrame | None]:
        """The last recorded step, up to ``max_iter``, and its ranks; (0, None) at the start."""
        log = self.spark.read.schema(self.LOG).parquet(f"{self.root}/steps")
        mine = log.filter((F.col("graph") == self.graph) & (F.col("step") <= max_iter))
        step, folder = mine.agg(F.max(F.struct("step", "folder"))).first()[0]
        return step, self._read(folder) if folder else None

    def write(self, ranks: DataFrame) -> tuple[DataFrame, str]:
        folder = f"ranks-{uuid.uuid4().hex[:12]}"
        ranks.write.parquet(f"{self.root}/{folder}")
        return self._read(folder), folder

    def _read(self, folder: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{folder}")
