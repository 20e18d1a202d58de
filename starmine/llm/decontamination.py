"""Find passages of benchmark items in training documents.

An item is aligned with a document's words (Smith-Waterman), so edited and paraphrased copies
are found as well as exact ones. Only places that cannot reach the wanted score are passed
over: an alignment with a given share of the best score matches at least that share of the
item's words, within a bounded stretch of the document.

Common words hardly tell such places. If ``need`` of an item's n words must match, at least k of
any n - need + k of them do, so the words that most items have can be left out of the count.
For k = 1 these are an item's seeds, by which documents find the items to look at.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmine.llm.texts import PLAIN, byte_values

LEAST_WORDS = 3  # of an item that is looked for
MATCH, MISS, GAP = 2, -1, -1
# Share of the matching words that the count of an item's rarer words asks for. Any share finds
# the same passages; a higher one looks at more words and aligns less often.
COUNTED = 0.75
# Benchmark items sent to all tasks at once; further ones follow in further passes.
ITEM_BLOCK = 20_000


@dataclass
class Items:
    """A block of benchmark items, for alignments with at least a share ``least`` of the best score."""

    least: float
    words: dict[bytes, int]  # numbers from 1
    ids: list[int | None]
    texts: list[np.ndarray]
    reach: np.ndarray  # words that an alignment with the wanted share can span
    need: np.ndarray  # how many of an item's rarer words must match
    rare: np.ndarray  # the rarer words, item by item, each once
    times: np.ndarray  # how often the item has each
    starts: np.ndarray  # of each item in ``rare``
    sizes: np.ndarray
    seeded: np.ndarray  # items by seed word
    seeds: np.ndarray  # where each word's items start in ``seeded``

    def numbers(self, raw: bytes) -> np.ndarray:
        """The text's words as numbers; 0 for words that no item has."""
        words = raw.translate(PLAIN).split()
        get = self.words.get
        return np.fromiter([get(w, 0) for w in words], np.int64, len(words))

    def candidates(self, numbers: np.ndarray) -> np.ndarray:
        """Items of which a text has enough words, anywhere."""
        present = np.zeros(len(self.words) + 1, dtype=bool)
        present[numbers] = True
        present[0] = False
        found = np.flatnonzero(present)
        items = np.unique(self.seeded[_ranges(self.seeds[found], self.seeds[found + 1] - self.seeds[found])])
        if not len(items):
            return items
        sizes = self.sizes[items]
        rare = _ranges(self.starts[items], sizes)
        held = present[self.rare[rare]] * self.times[rare]
        return items[np.add.reduceat(held, np.cumsum(sizes) - sizes) >= self.need[items]]

    def stretches(self, numbers: np.ndarray) -> Iterator[tuple[int, list[tuple[int, int]]]]:
        """Items, each with the parts of a text that hold every alignment with the wanted share.

        These surround all runs of ``reach`` words with ``need`` of the item's rarer words, where a
        word counts as often as the item has it at most.
        """
        items = self.candidates(numbers)
        if not len(items):
            return
        places = np.argsort(numbers, kind="stable")
        ends = np.cumsum(np.bincount(numbers, minlength=len(self.words) + 1))
        rare = _ranges(self.starts[items], self.sizes[items])
        word, owner = self.rare[rare], np.repeat(np.arange(len(items)), self.sizes[items])
        sizes = ends[word] - ends[word - 1]
        place, owner = places[_ranges(ends[word - 1], sizes)], np.repeat(owner, sizes)
        # An occurrence counts for runs that start after the one ``times`` occurrences before it.
        before = np.arange(len(place)) - np.repeat(self.times[rare], sizes)
        since = np.where(before >= np.repeat(np.cumsum(sizes) - sizes, sizes), place[before] + 1, 0)
        since = np.maximum(since, place - self.reach[items][owner] + 1)
        # Items follow each other, each with its own copy of the text's positions.
        since, place = np.sort(since + owner * len(numbers)), np.sort(place + owner * len(numbers))
        held = np.searchsorted(since, place, side="right") - np.arange(len(place))
        owner, place = np.divmod(place, len(numbers))
        enough = held >= self.need[items][owner]
        owner, place = owner[enough], place[enough]
        for part in np.split(np.arange(len(owner)), np.flatnonzero(np.diff(owner)) + 1) if len(owner) else []:
            item, at = int(items[owner[part[0]]]), place[part]
            reach = int(self.reach[item])
            groups = np.split(at, np.flatnonzero(np.diff(at) >= 2 * reach) + 1)
            # An alignment may begin with common words, before its first rarer one.
            yield item, [(max(0, int(g[0]) - reach), int(g[-1]) + reach) for g in groups]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``sizes`` of them, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def item_block(rows: list[tuple[int, bytes]], least: float) -> Items:
    words: dict[bytes, int] = {}
    ids, texts = [], []
    for item, raw in rows:
        numbers = np.array([words.setdefault(w, len(words) + 1) for w in raw.translate(PLAIN).split()], dtype=np.int64)
        if len(numbers) >= LEAST_WORDS:
            ids.append(item)
            texts.append(numbers)
    none = np.zeros(0, dtype=np.int64)
    spread = np.bincount(np.concatenate([none, *map(np.unique, texts)]), minlength=len(words) + 1)
    rare, seeds, need = [], [], []
    for text in texts:
        matches = max(1, int(np.ceil(least * len(text) - 1e-9)))
        need.append(max(1, int(matches * COUNTED)))
        rarest_first = text[np.argsort(spread[text], kind="stable")]
        rare.append(np.unique(rarest_first[: len(text) - matches + need[-1]], return_counts=True))
        seeds.append(np.unique(rarest_first[: len(text) - matches + 1]))
    sizes = np.array([len(word) for word, _ in rare], dtype=np.int64)
    all_seeds = np.concatenate([none, *seeds])
    return Items(
        least=least,
        words=words,
        ids=ids,
        texts=texts,
        # At most all words match, and the others in between cost no more than the score can spare.
        reach=np.array([int((3 - 2 * least) * len(t)) + 1 for t in texts], dtype=np.int64),
        need=np.array(need, dtype=np.int64),
        rare=np.concatenate([none, *(word for word, _ in rare)]),
        times=np.concatenate([none, *(times for _, times in rare)]),
        starts=np.cumsum(sizes) - sizes,
        sizes=sizes,
        seeded=np.repeat(np.arange(len(seeds)), [len(x) for x in seeds])[np.argsort(all_seeds, kind="stable")],
        seeds=np.r_[0, np.cumsum(np.bincount(all_seeds, minlength=len(words) + 1))],
    )


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment: its score and the (first) position after its last word in the passage."""
    # Scores are kept with the cost of a gap up to their position added, so that a running
    # maximum carries them across gaps.
    steps = -GAP * np.arange(len(passage) + 1)
    row, top = steps, steps
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH - GAP, MISS - GAP)
        row = np.maximum(row + GAP, steps)
        np.maximum(row[1:], diagonal, out=row[1:])
        np.maximum.accumulate(row, out=row)
        top = np.maximum(top, row)
    scores = top - steps
    end = int(scores.argmax())
    return int(scores[end]), end


def passages(items: Items, raw: bytes) -> Iterator[tuple[int, float, int]]:
    """Items that a text holds: item, share of the best possible score, end of the passage in words."""
    numbers = items.numbers(raw)
    for k, parts in items.stretches(numbers):
        text, best = items.texts[k], (0, 0)
        for first, last in parts:
            score, end = align(text, numbers[first:last])
            best = max(best, (score, -(first + end)))
        share = best[0] / (MATCH * len(text))
        if best[0] and share >= items.least:
            yield items.ids[k], share, -best[1]


def benchmark_blocks(benchmark: DataFrame, least: float) -> Iterator[Items]:
    """The benchmark in blocks of about ``ITEM_BLOCK`` items."""
    blocks = max(1, -(-benchmark.count() // ITEM_BLOCK))
    for block in range(blocks):
        part = benchmark.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select(
            "item_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("raw")
        )
        rows = {(r["item_id"], bytes(r["raw"])) for r in part.collect()}
        yield item_block(sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1])), least)


def best_passages(items: Items, raw: bytes) -> list[tuple[int | None, float, int]]:
    """The best passage of each item id that a text holds."""
    best: dict[int | None, tuple[float, int]] = {}
    for item, share, end in passages(items, raw):
        best[item] = max(best.get(item, (0.0, 0)), (share, -end))
    return [(item, share, -end) for item, (share, end) in best.items()]


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """``doc_id, item_id, score, end_word``: the benchmark items that documents hold.

    One row for each document and item whose best alignment has at least ``least`` of the
    score of an exact copy; documents without any have no row. ``end_word`` is the number of
    words up to the passage's end. A null text holds nothing. Of a repeated item id each text
    is looked for and the best passage counts; items without an id count as one with a null
    id. An item of fewer than three words is not looked for: any text may hold it.
    """
    spark, out = docs.sparkSession, None
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id long, score double, end_word long"
    for items in benchmark_blocks(benchmark, least):
        shared = spark.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    (at, *hit)
                    for at, raw in enumerate(byte_values(batch.column(1)))
                    for hit in best_passages(shared.value, raw)
                ]
                at, item, score, end = zip(*rows, strict=True) if rows else ((), (), (), ())
                columns = [pa.array(item, pa.int64()), pa.array(score, pa.float64()), pa.array(end, pa.int64())]
                ids = batch.column(0).take(pa.array(at, pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "item_id", "score", "end_word"])

        part = docs.select("doc_id", "text").mapInArrow(run, schema)
        out = part if out is None else out.unionByName(part)
    return out


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    kept = docs
    for items in benchmark_blocks(benchmark, least):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = byte_values(batch.column(batch.schema.get_field_index("text")))
                clean = [next(passages(shared.value, raw), None) is None for raw in texts]
                yield batch.filter(pa.array(clean, pa.bool_()))

        kept = kept.mapInArrow(run, docs.schema)
    return kept
