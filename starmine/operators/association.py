"""Association mining over baskets of distinct items.

* support of given itemsets: exploded basket items are equi-joined to the itemsets' items and
  a basket contains an itemset when every item matched, so no basket x itemset product forms;
* frequent itemsets: MLlib's parallel FP-growth, with the support threshold turned into an
  exact minimum count;
* rules: every split of a frequent itemset into antecedent and consequent (multi-item
  consequents included), enumerated by bit masks and equi-joined to the itemset counts;
* frequent pairs per group: pairs are formed only from items already frequent in that group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmine.operators.joins import bounded, with_scalars


def _bit(mask: Column, i: Column) -> Column:
    """Bit ``i`` of ``mask``."""
    return F.getbit(mask, i)


def min_count(n_baskets: int, numerator: int, denominator: int) -> int:
    """The least count m with m / n >= numerator / denominator, in integer arithmetic."""
    return -((-numerator * n_baskets) // denominator)


def itemset_support(
    baskets: DataFrame, itemsets: Sequence[Sequence[str]], id_col: str = "basket_id", items_col: str = "items"
) -> DataFrame:
    """``(items, n_baskets, support)`` for each given itemset, zero counts included."""
    spark = baskets.sparkSession
    wanted = spark.createDataFrame(
        [(i, sorted(set(s))) for i, s in enumerate(itemsets)], "set_id int, items array<string>"
    ).withColumn("set_size", F.size("items"))
    wanted_items = wanted.select("set_id", "set_size", F.explode("items").alias("item"))
    exploded = baskets.select(F.col(id_col).alias("_b"), F.explode(items_col).alias("item"))
    matched = exploded.join(bounded(wanted_items), "item").groupBy("_b", "set_id", "set_size").agg(
        F.count(F.lit(1)).alias("_m")
    )
    counts = matched.filter(F.col("_m") == F.col("set_size")).groupBy("set_id").agg(F.count(F.lit(1)).alias("n_baskets"))
    n = baskets.agg(F.count(F.lit(1)).alias("_n"))
    out = wanted.join(counts, "set_id", "left").withColumn("n_baskets", F.coalesce("n_baskets", F.lit(0)).cast("long"))
    key = "_one"
    out = out.withColumn(key, F.lit(1)).join(F.broadcast(n.withColumn(key, F.lit(1))), key).drop(key)
    return out.select("items", "n_baskets", (F.col("n_baskets") / F.col("_n")).alias("support"))


def frequent_itemsets(
    baskets: DataFrame, numerator: int = 1, denominator: int = 20, items_col: str = "items"
) -> tuple[DataFrame, int]:
    """Itemsets in at least numerator/denominator of all baskets, and the basket count.

    Returns ``(items sorted, n_baskets, support)``. FP-growth keeps itemsets whose count is
    at least ceil(minSupport x N); passing (m - 0.5) / N for the exact minimum count m makes
    that ceiling m regardless of floating-point rounding.
    """
    n = baskets.count()
    if n == 0:
        empty = baskets.sparkSession.createDataFrame([], "items array<string>, n_baskets long, support double")
        return empty, 0
    m = min_count(n, numerator, denominator)
    fp = FPGrowth(itemsCol=items_col, minSupport=(m - 0.5) / n, minConfidence=1.0)
    freq = fp.fit(baskets.select(items_col)).freqItemsets
    return (
        freq.select(
            F.array_sort("items").alias("items"),
            F.col("freq").alias("n_baskets"),
            (F.col("freq") / F.lit(n)).alias("support"),
        ),
        n,
    )


def association_rules(
    itemsets: DataFrame, n_baskets: int, conf_numerator: int = 3, conf_denominator: int = 5
) -> DataFrame:
    """Rules X => Y from frequent itemsets with confidence >= numerator/denominator.

    For an itemset Z every non-empty proper subset X gives the rule X => Z \\ X; n(X) comes
    from the itemset table itself, since subsets of frequent itemsets are frequent. The
    confidence test is done on integer counts.
    """
    z = itemsets.filter(F.size("items") >= 2).select(F.col("items").alias("z"), F.col("n_baskets").alias("n_z"))
    masks = F.sequence(F.lit(1).cast("long"), F.call_function("shiftleft", F.lit(1).cast("long"), F.size("z")) - 2)
    splits = z.select("z", "n_z", F.explode(masks).alias("_mask")).select(
        "z",
        "n_z",
        F.filter("z", lambda x, i: _bit(F.col("_mask"), i) == 1).alias("antecedent"),
        F.filter("z", lambda x, i: _bit(F.col("_mask"), i) == 0).alias("consequent"),
    )
    x = itemsets.select(F.col("items").alias("antecedent"), F.col("n_baskets").alias("n_x"))
    rules = splits.join(x, "antecedent")
    kept = rules.filter(F.col("n_z") * conf_denominator >= F.col("n_x") * conf_numerator)
    return kept.select(
        "antecedent",
        "consequent",
        (F.col("n_z") / F.lit(n_baskets)).alias("support"),
        (F.col("n_z") / F.col("n_x")).alias("confidence"),
    )


def recommend(baskets: DataFrame, rules: DataFrame, id_col: str = "basket_id", items_col: str = "items") -> DataFrame:
    """``(id, item, confidence)``: the item each basket lacks that the rules suggest most strongly.

    A rule applies to baskets that hold its whole antecedent and suggests every item of its
    consequent; confidences within 1e-12 tie and go to the item first by code point. Baskets are
    cut down to the rules' items first, and rules are matched once per distinct rest.
    """
    offers = rules.select("antecedent", F.explode("consequent").alias("item"), "confidence").groupBy("antecedent", "item").agg(
        F.max("confidence").alias("confidence")
    )
    parts = rules.select("antecedent").distinct().select("antecedent", F.explode("antecedent").alias("item"))
    # A rule's items are frequent, so there are few: at most the mean basket size over the support.
    known = parts.select("item").union(offers.select("item")).agg(F.collect_set("item").alias("_known"))
    keyed = with_scalars(baskets.select(id_col, items_col), known).select(
        id_col, F.array_sort(F.array_intersect(items_col, "_known")).alias("held")
    )
    applying = (
        keyed.select("held").distinct().select("held", F.explode("held").alias("item"))
        .join(parts, "item")
        .groupBy("held", "antecedent")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") == F.size("antecedent"))
    )
    scores = (
        applying.join(offers, "antecedent")
        .filter(~F.array_contains("held", F.col("item")))
        .groupBy("held", "item")
        .agg(F.max("confidence").alias("confidence"))
    )
    best = scores.groupBy("held").agg(
        F.max("confidence").alias("top"), F.collect_list(F.struct("item", "confidence")).alias("offers")
    )
    pick = F.array_min(F.filter("offers", lambda o: o["confidence"] >= F.col("top") - 1e-12))
    return keyed.join(best.select("held", pick.alias("pick")), "held").select(id_col, "pick.item", "pick.confidence")


def frequent_pairs_by_group(
    baskets: DataFrame,
    group: str,
    numerator: int = 1,
    denominator: int = 20,
    id_col: str = "basket_id",
    items_col: str = "items",
) -> DataFrame:
    """``(group, item_a, item_b, n_baskets, support)`` for pairs frequent within their group.

    A pair can only be frequent where both items are, so items are first counted per group
    (a partial aggregate), baskets are cut down to their group's frequent items, and pairs
    are formed from what is left. Support is over all baskets of the group, empty ones
    included.
    """
    per_group = baskets.groupBy(group).agg(F.count(F.lit(1)).alias("_n_group"))
    item_counts = baskets.select(group, F.explode(items_col).alias("item")).groupBy(group, "item").agg(
        F.count(F.lit(1)).alias("_n_item")
    )
    frequent_items = item_counts.join(per_group, group).filter(
        F.col("_n_item") * denominator >= F.col("_n_group") * numerator
    ).select(group, "item")
    kept = (
        baskets.select(group, F.col(id_col).alias("_b"), F.explode(items_col).alias("item"))
        .join(frequent_items, [group, "item"], "left_semi")
        .groupBy(group, "_b")
        .agg(F.array_sort(F.collect_list("item")).alias("_items"))
    )
    pairs = kept.select(
        group,
        F.explode(
            F.flatten(
                F.transform(
                    "_items",
                    lambda x, i: F.transform(
                        F.slice("_items", i + 2, F.size("_items") - i - 1), lambda y: F.struct(x.alias("item_a"), y.alias("item_b"))
                    ),
                )
            )
        ).alias("p"),
    ).select(group, "p.item_a", "p.item_b")
    counted = pairs.groupBy(group, "item_a", "item_b").agg(F.count(F.lit(1)).alias("n_baskets"))
    return counted.join(per_group, group).filter(
        F.col("n_baskets") * denominator >= F.col("_n_group") * numerator
    ).select(group, "item_a", "item_b", "n_baskets", (F.col("n_baskets") / F.col("_n_group")).alias("support"))
