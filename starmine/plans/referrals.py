"""Ranking jobs on the guest referral graph.

Vertices are the distinct guests of ``guest_feed``; edges are the distinct
``(src_guest, dst_guest)`` referral pairs of ``guest_referrals`` whose ends are both guests.
Pairs naming an unknown guest are rejected into a side output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmine.operators.components import linked_groups
from starmine.operators.graph import graph_edges, out_degrees, pagerank, transition_weights
from starmine.operators.versions import AMBIGUOUS
from starmine.plans import hotel as H
from starmine.plans.hotel_jobs import kept_bookings_sql
from starmine.session import new_run_dir
from starmine.sources.tables import read_table
from starmine.sources.text import read_graph


def referral_graph(spark: SparkSession, data_dir: str, reject_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(vertices, edges); rejected pairs are written to ``reject_dir`` when it is given."""
    vertices = read_table(spark, data_dir, "guest_feed").select(F.col("cust_id").alias("node")).distinct()
    pairs = read_table(spark, data_dir, "guest_referrals").select(
        F.col("src_guest").alias("src"), F.col("dst_guest").alias("dst")
    )
    edges, rejected = graph_edges(vertices, pairs)
    if reject_dir is not None:
        rejected.write.mode("overwrite").parquet(reject_dir)
    return vertices, edges


def first_referrers(referrals: DataFrame, guests: DataFrame) -> DataFrame:
    """``(cust_id, referrer, referred_at)``: who first referred each guest, the lowest id if several did at once.

    Referrals of oneself, and those naming somebody who is not among ``guests``, don't count.
    """
    pairs = referrals.filter("src_guest != dst_guest").groupBy("src_guest", "dst_guest").agg(F.min("referred_at").alias("at"))
    for end in ("src_guest", "dst_guest"):
        pairs = pairs.join(guests.select(F.col("cust_id").alias(end)), end, "left_semi")
    earliest = pairs.groupBy("dst_guest").agg(F.min(F.struct("at", "src_guest")).alias("first"))
    return earliest.select(
        F.col("dst_guest").alias("cust_id"), F.col("first.src_guest").alias("referrer"), F.col("first.at").alias("referred_at")
    )


def referral_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guests each referrer brought, with their bookings and revenue since they were referred."""
    src = H.HotelSources.read(spark, data_dir)
    credited = first_referrers(read_table(spark, data_dir, "guest_referrals"), src.guest_feed)
    bookings = H.first_bookings(src).select(F.col("customer_id").alias("cust_id"), "loaded_at", "total_amount")
    brought = (
        bookings.join(credited.select("cust_id", "referred_at"), "cust_id")
        .filter("loaded_at >= referred_at")
        .groupBy("cust_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount"))
    )
    return credited.join(brought, "cust_id", "left").groupBy("referrer").agg(
        F.count(F.lit(1)).alias("n_guests"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_bookings"),
        F.sum("amount").cast("decimal(20,2)").alias("revenue"),
    )


def referral_out_degree(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "referrals")
    vertices, edges = referral_graph(spark, data_dir, f"{out_dir}/rejected_pairs")
    return out_degrees(vertices, edges)


def referral_transition_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return transition_weights(referral_graph(spark, data_dir)[1])


def referral_pagerank(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """PageRank of every guest; run again with the same ``out_dir``, a stopped run goes on."""
    out_dir = out_dir or new_run_dir(spark, "referrals")
    vertices, edges = referral_graph(spark, data_dir, f"{out_dir}/rejected_pairs")
    return pagerank(vertices, edges, state_dir=f"{out_dir}/ranks")


def top_referrers(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` highest-ranked guests with their latest name and loaded booking count."""
    vertices, edges = referral_graph(spark, data_dir)
    scores = pagerank(vertices, edges)
    top = scores.orderBy(F.desc("score"), F.asc("node")).limit(k).checkpoint()
    ranked = top.select(
        F.row_number().over(_top_order()).cast("int").alias("rank"), F.col("node").alias("cust_id"), "score"
    )
    src = H.HotelSources.read(spark, data_dir)
    latest = H.latest_guest_versions(src.guest_feed).filter(~F.col(AMBIGUOUS)).select("cust_id", "full_name")
    ids = F.broadcast(ranked.select("cust_id"))
    names = latest.join(ids, "cust_id", "left_semi")
    bookings = (
        H.booking_fact(src)
        .select(F.col("customer_id").alias("cust_id"))
        .join(ids, "cust_id", "left_semi")
        .groupBy("cust_id")
        .agg(F.count(F.lit(1)).alias("n_bookings"))
    )
    return (
        ranked.join(names, "cust_id", "left")
        .join(bookings, "cust_id", "left")
        .select("rank", "cust_id", "score", "full_name", F.coalesce("n_bookings", F.lit(0)).cast("long").alias("n_bookings"))
    )


def referral_groups(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Groups of guests linked by referrals, from a graph written as text; see ``read_graph``.

    Rejected lines are written to ``out_dir``.
    """
    nodes, edges, rejected = read_graph(spark, path)
    rejected.write.mode("overwrite").parquet(f"{out_dir or new_run_dir(spark, 'referral_groups')}/rejected_lines")
    return linked_groups(nodes, edges)


def _top_order() -> Window:
    # Numbers the k rows of the already-limited top list, so one partition holds at most k rows.
    return Window.orderBy(F.desc("score"), F.asc("node"))


# ---- the same results in SQL ------------------------------------------------------------

GRAPH_CTE_SQL = """
WITH v AS (SELECT DISTINCT cust_id AS node FROM guest_feed),
e AS (SELECT DISTINCT src_guest AS src, dst_guest AS dst FROM guest_referrals
      WHERE src_guest IN (SELECT node FROM v) AND dst_guest IN (SELECT node FROM v)),
deg AS (SELECT src, count(*) AS d FROM e GROUP BY src)"""

REFERRAL_OUT_DEGREE_SQL = GRAPH_CTE_SQL + """
SELECT v.node, coalesce(deg.d, 0) AS out_degree, coalesce(deg.d, 0) = 0 AS dangling
FROM v LEFT JOIN deg ON v.node = deg.src
"""

REFERRAL_TRANSITION_WEIGHTS_SQL = GRAPH_CTE_SQL + """
SELECT e.src, e.dst, 1.0 / deg.d AS weight FROM e JOIN deg ON e.src = deg.src
"""

REFERRAL_REVENUE_SQL = kept_bookings_sql() + """,
counting AS (
  SELECT * FROM guest_referrals WHERE src_guest <> dst_guest
    AND src_guest IN (SELECT cust_id FROM guest_feed) AND dst_guest IN (SELECT cust_id FROM guest_feed)
),
credited AS (
  SELECT dst_guest AS cust_id, src_guest AS referrer, referred_at FROM counting
  QUALIFY row_number() OVER (PARTITION BY dst_guest ORDER BY referred_at, src_guest) = 1
)
SELECT c.referrer, count(DISTINCT c.cust_id) AS n_guests, count(k.booking_id) AS n_bookings,
       CAST(sum(k.total_amount) AS DECIMAL(20,2)) AS revenue
FROM credited c LEFT JOIN kept k ON k.customer_id = c.cust_id AND k.loaded_at >= c.referred_at
GROUP BY c.referrer
"""
