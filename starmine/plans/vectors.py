"""Jobs on guest profile vectors: holdout classifiers and k-means segments.

``guest_vectors`` holds ``(cust_id, features array<double>, label)``. Valid vectors have
exactly eight finite values; other rows are quarantined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmine.operators.evaluation import class_report, holdout_split
from starmine.operators.gaussian import fit_gaussian_nb, predict_gaussian_nb
from starmine.operators.kmeans import assign, centroid_table, kmeans, kmeans_runs
from starmine.operators.numeric_tree import grow_tree
from starmine.operators.vectors import nearest, valid_vectors
from starmine.operators.ward import flat_clusters, micro_clusters, top_levels, ward_linkage, ward_merges_by_lowest
from starmine.plans import hotel as H
from starmine.session import new_run_dir
from starmine.sources.tables import read_table

DIM = 8
K = 6
SEED = 42


def vectors(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Valid vectors; invalid rows go to ``quarantine_dir`` with a reason, by default in a new run folder."""
    good, bad = valid_vectors(read_table(spark, data_dir, "guest_vectors"), "features", DIM)
    bad.write.mode("overwrite").parquet(quarantine_dir or f"{new_run_dir(spark, 'vectors')}/quarantine")
    return good


def split_vectors(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    good = vectors(spark, data_dir, quarantine_dir)
    split = holdout_split(good.select("cust_id"), "cust_id", SEED, "0.2")
    return good.join(split, "cust_id").checkpoint()


def _quarantine(out_dir: str | None) -> str | None:
    return out_dir and f"{out_dir}/quarantine"


def vector_holdout_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "vectors")
    return split_vectors(spark, data_dir, f"{out_dir}/quarantine").select("cust_id", "split")


def gaussian_predictions(split: DataFrame) -> DataFrame:
    model = fit_gaussian_nb(split.filter(F.col("split") == "train"), "features", "label", DIM)
    test = split.filter(F.col("split") == "test")
    return predict_gaussian_nb(test, model, "features").select("cust_id", "label", F.col("predicted").cast("int"))


def tree_predictions(split: DataFrame) -> DataFrame:
    """Test rows classified by the unlimited-depth entropy tree of the train rows."""
    _, predicted = grow_tree(split, "cust_id", "features", "label", F.col("split") == "train")
    return split.select("cust_id", F.col("label").cast("int").alias("label")).join(predicted, "cust_id")


def vector_gaussian_nb(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return gaussian_predictions(split_vectors(spark, data_dir, _quarantine(out_dir)))


def vector_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_report(gaussian_predictions(split_vectors(spark, data_dir)), "label", "predicted", [0, 1])


def vector_tree_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_predictions(split_vectors(spark, data_dir))


def vector_tree_full_nodes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The nodes of the unlimited-depth tree grown on all valid vectors."""
    out_dir = out_dir or new_run_dir(spark, "vector_tree")
    return grow_tree(vectors(spark, data_dir, f"{out_dir}/quarantine"), "cust_id", "features", "label", F.lit(True))[0]


def vector_tree_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 per class of the tree's test predictions."""
    return class_report(tree_predictions(split_vectors(spark, data_dir)), "label", "predicted", [0, 1])


def vector_model_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    split = split_vectors(spark, data_dir)
    parts = []
    for name, pred in (("gaussian_nb", gaussian_predictions(split)), ("decision_tree", tree_predictions(split))):
        parts.append(
            pred.agg(
                F.count(F.lit(1)).alias("n_test"),
                F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("accuracy"),
            ).select(F.lit(name).alias("model"), "n_test", "accuracy")
        )
    return parts[0].unionByName(parts[1])


# ---- k-means ----------------------------------------------------------------------------


def fitted_centroids(points: DataFrame) -> list[list[float]]:
    """k-means from the vectors of the K lowest customer ids (a distributed top-K)."""
    start = [r["features"] for r in points.orderBy("cust_id").limit(K).collect()]
    centres, _ = kmeans(points, "features", start)
    return centres


def guest_kmeans_fit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "kmeans")
    points = vectors(spark, data_dir, f"{out_dir}/quarantine")
    table = centroid_table(points, "features", fitted_centroids(points))
    table.write.parquet(f"{out_dir}/centroids")
    return spark.read.parquet(f"{out_dir}/centroids")


def guest_kmeans_assign(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    points = vectors(spark, data_dir, _quarantine(out_dir))
    return assign(points, "features", fitted_centroids(points)).select("cust_id", "cluster", "distance")


def guest_kmeans_choose_k(
    spark: SparkSession, data_dir: str, ks: Sequence[int] = range(2, 9), out_dir: str | None = None
) -> DataFrame:
    """Error of k-means for several numbers of segments, each from seeded random start points.

    Points are drawn by a seeded hash of their id, so the draw depends on the ids alone. All
    runs share their passes over the points. A k above the number of points has no row.
    """
    out_dir = out_dir or new_run_dir(spark, "kmeans")
    points = vectors(spark, data_dir, f"{out_dir}/quarantine").select("cust_id", "features").checkpoint()
    draws = []
    for k in ks:
        drawn = points.orderBy(F.xxhash64(F.lit(SEED), F.lit(k), "cust_id"), "cust_id").limit(k).collect()
        if len(drawn) == k:
            draws.append(sorted(drawn, key=lambda r: r["cust_id"]))
    found = kmeans_runs(points, "features", [[r["features"] for r in drawn] for drawn in draws]) if draws else []
    errors = [F.sum(nearest("features", centres)[1]).alias(f"sse_{i}") for i, (centres, _) in enumerate(found)]
    sse = points.agg(*errors).first() if errors else []
    rows = [(len(drawn), [r["cust_id"] for r in drawn], error) for drawn, error in zip(draws, sse)]
    return spark.createDataFrame(rows, "k int, start_ids array<long>, sse double")


def guest_segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings, revenue and stay length of each k-means guest segment."""
    points = vectors(spark, data_dir)
    segments = assign(points, "features", fitted_centroids(points)).select("cust_id", "cluster")
    fact = H.booking_fact(H.HotelSources.read(spark, data_dir))
    guests = segments.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_guests"))
    bookings = (
        fact.join(segments, fact["customer_id"] == segments["cust_id"])
        .groupBy("cluster")
        .agg(
            F.count(F.lit(1)).alias("n_bookings"),
            F.sum("total_amount").alias("revenue"),
            F.avg(F.col("total_nights").cast("double")).alias("avg_nights"),
        )
    )
    clusters = spark.range(1, K + 1).select(F.col("id").cast("int").alias("cluster"))
    return (
        clusters.join(guests, "cluster", "left")
        .join(bookings, "cluster", "left")
        .select(
            "cluster",
            F.coalesce("n_guests", F.lit(0)).cast("long").alias("n_guests"),
            F.coalesce("n_bookings", F.lit(0)).cast("long").alias("n_bookings"),
            "revenue",
            "avg_nights",
        )
    )


# ---- Ward hierarchy ---------------------------------------------------------------------


def guest_ward_linkage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The full Ward merge tree of the valid guest vectors."""
    return ward_linkage(vectors(spark, data_dir, _quarantine(out_dir)), "cust_id", "features", DIM).checkpoint()


def guest_ward_rounds_large(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The full Ward merge tree of all guest places (positions on a map)."""
    out_dir = out_dir or new_run_dir(spark, "ward_places")
    good, bad = valid_vectors(read_table(spark, data_dir, "guest_places"), "position", 2)
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return ward_merges_by_lowest(good, "place_id", "position", 2).checkpoint()


def guest_ward_cut(spark: SparkSession, data_dir: str, k: int = 2, out_dir: str | None = None) -> DataFrame:
    points = vectors(spark, data_dir, _quarantine(out_dir))
    linkage = ward_linkage(points, "cust_id", "features", DIM).checkpoint()
    return flat_clusters(linkage, points.select("cust_id"), "cust_id", k)


def guest_ward_top_levels(spark: SparkSession, data_dir: str, levels: int = 5, out_dir: str | None = None) -> DataFrame:
    linkage = ward_linkage(vectors(spark, data_dir, _quarantine(out_dir)), "cust_id", "features", DIM).checkpoint()
    return top_levels(linkage, levels)


def guest_ward_approx(spark: SparkSession, data_dir: str, k: int = 2, grid_levels: int = 3) -> DataFrame:
    """Ward clustering of many vectors through grid micro-clusters.

    Points are reduced to at most grid_levels^8 weighted cells in one aggregate; the cells
    are clustered by exact weighted Ward and the tree cut into at most ``k`` clusters, which
    every point inherits from its cell. Returns ``(cust_id, micro_cluster, cluster,
    n_clusters)``.
    """
    points = vectors(spark, data_dir)
    cells, assigned = micro_clusters(points, "cust_id", "features", DIM, grid_levels)
    cells = cells.checkpoint()
    linkage = ward_linkage(cells, "cell", "centroid", DIM, weight_col="size").checkpoint()
    cut = flat_clusters(linkage, cells.select("cell"), "cell", k)
    return assigned.join(cut, "cell").select("cust_id", F.col("cell").alias("micro_cluster"), "cluster", "n_clusters")
