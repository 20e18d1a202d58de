"""Mix the sources of a text collection to target weights, by words.

Each source's documents are put in a fixed shuffled order and cut into blocks of equally many
words. A schedule of slots follows the golden ratio: slot i stands at the fractional part of
i times that ratio, and the source whose share of [0, 1) holds the point fills the slot. So
every stretch of the schedule holds the sources near their weights. A source's slots take its
blocks in turn, starting again after the last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmine.llm.running import running_total
from starmine.llm.texts import WORD_PATTERN, spare_name
from starmine.session import Materialiser

GOLDEN = 0.6180339887498949
# Parts that the interval [0, 1) of the schedule is cut into, to join points with sources.
STRIPS = 4096
CHUNK_ROWS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Add ``source_no`` and ``target`` to ``(source, source_size)``.

    Sources in code point order, null last, take the weights in turn. The words of all sources
    are shared out by weight; where that exceeds ``max_repeats`` times a source's own words,
    the target stops there and the excess goes to the others by weight.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    most = F.col("source_size").cast("double") * max_repeats
    ranked = sizes.withColumn("source_no", F.row_number().over(ordered)).select(
        "*", cycle[(F.col("source_no") - 1) % len(weights)].alias("weight"), most.alias("most")
    )
    # Filled in the order in which they reach their limit, each source sees what is left to
    # share once all before it have stopped; the first that stays under its limit sets the level.
    fill = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    everything = fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before, onward = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", left / F.sum("weight").over(onward))
    open_level = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    return levels.withColumn("level", F.first(open_level, ignorenulls=True).over(everything)).select(
        "source", "source_no", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target")
    )


def schedule(sources: DataFrame, max_repeats: int) -> DataFrame:
    """How often the schedule takes each block: ``source_no, block, times``.

    ``sources`` has ``source_no, target, block_words, blocks``.
    """
    spark = sources.sparkSession
    sources = sources.withColumn("slots", F.col("target") / F.col("block_words"))
    slots = int(sources.agg(F.ceil(F.sum("slots"))).first()[0] or 0)
    order = Window.orderBy("source_no")
    share = F.col("slots") / F.sum("slots").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    until = F.sum("share").over(order.rowsBetween(Window.unboundedPreceding, 0))
    spans = (
        sources.withColumn("share", share)
        .withColumn("until", F.when(F.lead("source_no").over(order).isNull(), 1.0).otherwise(until))
        .withColumn("since", F.coalesce(F.lag("until").over(order), F.lit(0.0)))
        .filter("slots > 0")
        .withColumn("strip", F.explode(F.sequence(F.floor(F.col("since") * STRIPS), F.floor(F.col("until") * STRIPS))))
        .select("strip", "since", "until", "source_no", "blocks")
    )
    turn = F.col("id") * F.lit(GOLDEN)
    points = spark.range(1, slots + 1).select("id", (turn - F.floor(turn)).alias("point"))
    taken = (
        points.withColumn("strip", F.floor(F.col("point") * STRIPS))
        .join(spans, "strip")
        .filter("point >= since AND point < until")
        .select("source_no", "blocks", "id", F.floor(F.col("id") / CHUNK_ROWS).alias("chunk"))
    )
    ranked = running_total(taken, "source_no", "chunk", ["id"], F.lit(1), "turn")
    return (
        ranked.filter(F.col("turn") < F.col("blocks") * max_repeats)
        .groupBy("source_no", (F.col("turn") % F.col("blocks")).alias("block"))
        .agg(F.count(F.lit(1)).alias("times"))
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3, block_words: int = 64
) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every row of ``docs`` (doc_id, source, text).

    ``taken`` counts the document's words that the mix takes, repeats included: at most
    ``max_repeats`` times its size. A source is cut into blocks of ``block_words`` words, or of
    a hundredth of its words if that is less, so its taken words come within about a hundredth
    of its target. Reruns give the same mix. A null text has no words; a null source is a
    source of its own; repeated rows are taken one by one; no rows give no rows.
    """
    spark = docs.sparkSession
    save = Materialiser(spark, "source_mix")
    place = F.xxhash64("doc_id", "text").alias("place")
    sized = save(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), place))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    length = F.greatest(F.lit(1), F.least(F.lit(block_words), F.floor(F.col("source_size") / 100)))
    sources = save(
        source_targets(sizes, weights, max_repeats)
        .withColumn("block_words", length.cast("long"))
        .withColumn("blocks", F.ceil(F.col("source_size") / F.col("block_words")))
    )
    times = schedule(sources, max_repeats)

    chunks = max(1, sized.count() // CHUNK_ROWS)
    shuffled = (
        sized.withColumn("_source", F.coalesce(F.concat(F.lit("s"), "source"), F.lit("")))
        .join(
            sources.select(
                F.coalesce(F.concat(F.lit("s"), "source"), F.lit("")).alias("_source"),
                "source_no", "source_size", "target", "block_words",
            ),
            "_source",
        )
        .select("doc_id", "size", "source_size", "target", "source_no", "block_words", "place")
        .withColumn("chunk", F.floor((F.col("place") / F.lit(2.0**64) + 0.5) * chunks))
    )
    # Rows without words fill no block; nothing tells repeated ones apart, so they go past the sums.
    empty = shuffled.filter("size = 0").select("doc_id", "size", "source_size", "target", F.lit(0).cast("long").alias("taken"))
    placed = running_total(shuffled.filter("size > 0"), "source_no", "chunk", ["place", "doc_id", "size"], F.col("size"), "start")
    length = F.col("block_words")
    last_word = F.col("start") + F.col("size") - 1
    blocks = F.sequence(F.floor(F.col("start") / length), F.floor(last_word / length))
    cut = placed.withColumn("block", F.explode(blocks)).withColumn("row", F.struct("place", "start"))
    inside = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * length) - F.greatest(
        F.col("start"), F.col("block") * length
    )
    return (
        cut.join(times, ["source_no", "block"], "left")
        .groupBy("row", "source_no", "doc_id", "size", "source_size", "target")
        .agg(F.coalesce(F.sum(inside * F.col("times")), F.lit(0)).cast("long").alias("taken"))
        .select("doc_id", "size", "source_size", "target", "taken")
        .unionByName(empty)
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, whole: zero to ``max_repeats`` times.

    A document is repeated as often as the mix takes its words on average, rounded; documents
    without words are not taken. Rows count as one document if all their columns are equal,
    which then comes as often as the mix takes it in all of them. All columns stay as they are.
    """
    # The id and a hash of the whole row: ids may repeat or be null.
    row, taken = spare_name(docs, "row"), spare_name(docs, "copies")
    keyed = docs.withColumn(row, F.struct("doc_id", F.xxhash64(*docs.columns).alias("hash")))
    copies = (
        mix_sources(keyed.select(F.col(row).alias("doc_id"), "source", "text"), **options)
        .filter("size > 0")
        .groupBy(F.col("doc_id").alias(row))
        .agg(F.round(F.sum("taken") / F.first("size")).cast("int").alias(taken))
        .filter(F.col(taken) > 0)
        .select(F.col(f"{row}.hash").alias("hash"), F.col(f"{row}.doc_id").alias("id"), taken)
    )
    once = keyed.withColumn(row, F.col(f"{row}.hash")).dropDuplicates(["doc_id", row])
    return (
        once.join(copies, (once[row] == copies["hash"]) & once["doc_id"].eqNullSafe(copies["id"]))
        .withColumn(taken, F.explode(F.sequence(F.lit(1), F.col(taken))))
        .select(*[once[c] for c in docs.columns])
    )
