"""Language-model scores of documents, learned from all training documents.

Two models are counted over the corpus by Spark: word counts, for a plain base score, and
counts of short byte strings, from which the bit predictors of ``context_mixing`` are built.
Counts and tables grow with the corpus; only what goes to every task has an upper bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmine.llm import context_mixing as cm
from starmine.llm.texts import byte_values
from starmine.session import Materialiser

# Words whose counts go to every task, at most; all others are joined.
COMMON_WORDS = 2**20
CHUNK_BYTES = 2**21
BLOCK = 2**16  # counters that are packed together
END_OF_TEXT = 0  # stands for the end among the word hashes
_MARK = b"\xff" * 7  # never part of UTF-8 text

_rng = np.random.default_rng(11)
_LETTER = _rng.integers(1, 2**64, 256, dtype=np.uint64)
_LETTER[65:91] = _LETTER[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32, 255]] = True
_BASE = int(_rng.integers(2**62, 2**63)) * 8 + 3 & (2**64 - 1)


@dataclass
class Chunk:
    """Some texts side by side: their byte strings and words, each with its text's number."""

    grams: np.ndarray
    gram_counts: np.ndarray  # for each text
    words: np.ndarray
    word_counts: np.ndarray


def read_chunk(texts: list[bytes]) -> Chunk:
    data = np.frombuffer(_MARK + _MARK.join(texts) + _MARK, np.uint8)
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes + 7) - sizes
    # Each byte of a text, and the mark after it, with the bytes before.
    wide = np.ndarray((len(data) - 7,), "<i8", data.tobytes(), strides=(1,))
    keep = np.ones(len(data), dtype=bool)
    keep[(starts[:, None] - np.arange(1, 7)).ravel()] = False
    keep[0] = False
    keep[-6:] = False
    grams = (wide[np.flatnonzero(keep) - 7] >> (56 - cm.LAST)) & ((1 << (cm.LAST + 8)) - 1)

    space = _SPACE[data]
    first = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    last = np.flatnonzero(~space[:-1] & space[1:]) + 1
    powers = np.multiply.accumulate(np.full(len(data), _BASE, dtype=np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTER[data] * powers)])
    inverse = np.multiply.accumulate(np.full(len(data), pow(_BASE, -1, 2**64), dtype=np.uint64))
    words = (sums[last] - sums[first]) * inverse[first]
    words = (words ^ (words >> np.uint64(31))).view(np.int64)
    text = np.searchsorted(starts, first, side="right") - 1
    return Chunk(grams, sizes + 1, words, np.bincount(text, minlength=len(texts)))


def _chunks(column: pa.Array) -> Iterator[list[bytes]]:
    texts, size = [], 0
    for raw in byte_values(column):
        if texts and size + len(raw) > CHUNK_BYTES:
            yield texts
            texts, size = [], 0
        texts.append(raw)
        size += len(raw) + 7
    if texts:
        yield texts


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, where = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return keys, np.bincount(where, np.concatenate([p[1] for p in parts])).astype(np.int64)


def count_corpus(docs: DataFrame) -> DataFrame:
    """``is_word, key, n``: counts of all words and of all short byte strings in ``docs`` (text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: tuple[list, list] = ([], [])
        held = 0

        def rows() -> Iterator[pa.RecordBatch]:
            for is_word, parts in enumerate(found):
                if parts:
                    keys, n = _summed(parts)
                    columns = [pa.array(np.full(len(keys), bool(is_word))), pa.array(keys), pa.array(n)]
                    yield pa.RecordBatch.from_arrays(columns, ["is_word", "key", "n"])
                parts.clear()

        for batch in batches:
            for texts in _chunks(batch.column(0)):
                chunk = read_chunk(texts)
                found[0].append(np.unique(chunk.grams, return_counts=True))
                found[1].append(np.unique(chunk.words, return_counts=True))
                found[1].append((np.array([END_OF_TEXT]), np.array([len(texts)])))
                held += len(found[0][-1][0]) + len(found[1][-2][0])
                if held > 3_000_000:
                    yield from rows()
                    held = 0
        yield from rows()

    counted = docs.select("text").mapInArrow(run, "is_word boolean, key long, n long")
    return counted.groupBy("is_word", "key").agg(F.sum("n").alias("n"))


def _per_part(grams: DataFrame, work, schema: str) -> DataFrame:
    """Run ``work(grams, times)`` on each partition of the byte string counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(np.asarray(b.column(0)), np.asarray(b.column(1))) for b in batches]
        if parts:
            columns = work(*(np.concatenate(x) for x in zip(*parts, strict=True)))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in schema.split(", ")])

    return grams.mapInArrow(run, schema)


def fit_mixer(grams: DataFrame) -> cm.BitMixer:
    """Build the bit predictors and their mixing from ``key, n``, the counts of byte strings.

    The tables grow with the number of strings, up to a bound. They come to the driver as packed
    blocks of counters, two bytes each.
    """
    context = grams.sparkSession.sparkContext
    bits = cm.table_bits(grams.count())
    counters = np.zeros(int(cm.offsets(bits)[-1]), dtype=np.uint16)
    # Strings with the same context go to one task, which keeps the number of partial sums low.
    near = grams.repartition(F.shiftright("key", cm.LAST - 24).bitwiseAND(F.lit((1 << 24) - 1)))
    steps = _per_part(near, lambda keys, times: _count_steps(keys, times, bits), "cell long, n long")
    dealt = steps.repartition(len(counters) // (8 * BLOCK) + 1, F.floor(F.col("cell") / (2 * BLOCK)))
    for row in dealt.mapInArrow(_packed_blocks, "block long, counters binary").toLocalIterator():
        start = row["block"] * BLOCK
        found = np.frombuffer(row["counters"], np.uint16)[: len(counters) - start]
        counters[start : start + len(found)] = found
    tables = context.broadcast(counters)

    def weights(keys: np.ndarray, times: np.ndarray):
        own = cm.fit_weights(keys, times, bits, tables.value).ravel()
        return np.arange(len(own)), own * times.sum(), np.full(len(own), float(times.sum()))

    parts = _per_part(grams, weights, "place long, total double, mass double")
    means = parts.groupBy("place").agg((F.sum("total") / F.sum("mass")).alias("mean")).toPandas().sort_values("place")
    start = np.full(cm.GATES * len(cm.ORDERS), 1 / len(cm.ORDERS))
    learned = means["mean"].to_numpy() if len(means) else start
    mixer = cm.BitMixer(bits, counters, learned.reshape(cm.GATES, -1))
    shared = context.broadcast((mixer.bits, mixer.weights))

    def outcomes(keys: np.ndarray, times: np.ndarray):
        own = cm.BitMixer(shared.value[0], tables.value, shared.value[1])
        total = sum(cm.count_outcomes(own, keys[at : at + 8192], times[at : at + 8192]) for at in range(0, len(keys), 8192))
        some = np.flatnonzero(total)
        return some, total[some].astype(np.int64)

    came = _per_part(grams, outcomes, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(cm.GATES * len(cm.KNOTS) * 2)
    table[came["cell"].to_numpy(dtype=np.int64)] = came["n"]
    mixer.refined = cm.refinement(table)
    return mixer


def _count_steps(keys: np.ndarray, times: np.ndarray, bits: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    parts = range(0, len(keys), 2**17)
    return _summed([cm.count_steps(keys[at : at + 2**17], times[at : at + 2**17], bits) for at in parts])


def _packed_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the cells of each block of counters, and pack them."""
    blocks: dict[int, np.ndarray] = {}
    for batch in batches:
        cells, n = np.asarray(batch.column(0)), np.asarray(batch.column(1))
        number = cells // (2 * BLOCK)
        for block in np.unique(number):
            mine = number == block
            found = np.bincount(cells[mine] - block * 2 * BLOCK, n[mine], 2 * BLOCK)
            blocks[block] = blocks[block] + found if block in blocks else found
    for block, counts in blocks.items():
        packed = cm.pack_counts(counts[::2], counts[1::2]).tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([packed], pa.binary())], ["block", "counters"])


def common_words(words: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """The most frequent words with their counts, sorted by hash, and the least count among them."""
    spread = words.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n"))
    least, total = 2**62, 0
    for row in spread.toLocalIterator():
        total += row["words"]
        if total > COMMON_WORDS:
            break
        least = row["n"]
    rows = words.filter(F.col("n") >= least).select("key", "n").toArrow()
    order = np.argsort(np.asarray(rows.column("key")))
    return np.asarray(rows.column("key"))[order], np.asarray(rows.column("n"))[order], least


_SCORED = "row long, doc_id {}, score double, n_tokens long, n_common long, common_score double, rare array<long>"


def _score(common: tuple[np.ndarray, np.ndarray], mixer: cm.BitMixer, batches: Iterator[pa.RecordBatch]):
    keys, counts = common
    logs = np.log10(counts + 0.1)
    model = cm.Remembered(mixer)
    row = TaskContext.get().partitionId() << 33
    for batch in batches:
        at = 0
        for texts in _chunks(batch.column(1)):
            chunk, n = read_chunk(texts), len(texts)
            ends = np.cumsum(chunk.gram_counts)
            scores = np.add.reduceat(model.log10(chunk.grams), ends - chunk.gram_counts)
            distinct, where = np.unique(np.r_[chunk.words, END_OF_TEXT], return_inverse=True)
            place = np.minimum(np.searchsorted(keys, distinct), max(len(keys) - 1, 0))
            is_common = keys[place] == distinct if len(keys) else np.zeros(len(distinct), bool)
            log = np.where(is_common, logs[place] if len(keys) else 0.0, 0.0)[where]
            known = is_common[where]
            text = np.r_[np.repeat(np.arange(n), chunk.word_counts), np.arange(n)]
            each = np.r_[np.arange(len(chunk.words)), np.full(n, len(chunk.words))]
            rare = ~known[each]
            order = np.argsort(text[rare], kind="stable")
            offsets = np.r_[0, np.cumsum(np.bincount(text[rare], minlength=n))]
            values = np.r_[chunk.words, END_OF_TEXT][each[rare][order]]
            columns = [
                pa.array(np.arange(row, row + n)),
                batch.column(0).slice(at, n),
                pa.array(scores),
                pa.array(chunk.word_counts + 1),
                pa.array(np.bincount(text, known[each], n).astype(np.int64)),
                pa.array(np.bincount(text, log[each], n)),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _SCORED.split(", ")])
            row, at = row + n, at + n


def score_documents(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) by models learned where ``learn`` holds.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.
    Tokens are a text's lower-cased words and one end. ``base_score`` adds up
    ``log10((c + 0.1) / (N + 0.1 * (V + 1)))`` for a token seen c times among the N training
    tokens, V of them distinct; ``n_known`` counts tokens seen at all. ``score`` is the log10
    probability of the text's bytes and its end under the mixed bit predictors. A null text
    counts as empty; repeated rows are scored one by one; with nothing to learn from, all
    tokens are unknown and all bytes equally likely.
    """
    spark = docs.sparkSession
    save = Materialiser(spark, "language_model")
    counts = save(count_corpus(docs.filter(learn)))
    grams, words = counts.filter("NOT is_word").select("key", "n"), counts.filter("is_word").select("key", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    keys, times, least = common_words(words)
    shared = spark.sparkContext.broadcast(((keys, times), fit_mixer(grams)))
    schema = _SCORED.format(docs.schema["doc_id"].dataType.simpleString())
    scored = save(docs.select("doc_id", "text").mapInArrow(lambda batches: _score(*shared.value, batches), schema))

    rare = scored.select("row", F.explode("rare").alias("key")).join(words.filter(F.col("n") < least), "key", "left")
    rest = rare.groupBy("row").agg(
        F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.1))).alias("rare_score")
    )
    each = float(np.log10(total + 0.1 * (distinct + 1)))
    return scored.drop("rare").join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0)) - F.col("n_tokens") * each).alias("base_score"),
        "score",
    )
