"""Frequent word collocations of each language, counted by fingerprints.

Text is cut into pieces at punctuation and line ends, and pieces into words. Prefix sums of
a polynomial over all bytes give each word its fingerprint, and the same over words gives one
to each run of words (Rabin and Karp). Three passes over the text count them:

1. fingerprints of words and pairs are counted, and the rare ones dropped;
2. so are longer runs, as far as all pairs in them may be frequent;
3. runs that may be frequent are compared with the text that they point at, written out once
   for each slice of text, and counted as text. Different phrases with one fingerprint thus
   cost time but never change a count.

Between passes the frequent fingerprints travel as a table of bits with a bounded size. Where
several share a bit, a rare run may reach the next shuffle; it is counted and dropped there.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmine.llm.texts import byte_values
from starmine.session import Materialiser

#: Odd, so that a power can be undone modulo 2**64.
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
SLICE_BYTES = 4 * 2**20
LONGEST = 4
#: The table of bits takes at most 2**MOST_BITS bits, 32 MB.
MOST_BITS = 28

_ENDS = b".,;:!?\n\v\f\r"


def _cleaned(byte: int) -> int:
    if byte in _ENDS:
        return 10
    return 32 if byte == 9 else byte + 32 if 65 <= byte <= 90 else byte


#: Lower-cases A-Z, makes every tab a space and every end of a piece a line feed.
_CLEAN = bytes(map(_cleaned, range(256)))


def _pieces(text: bytes) -> Iterator[bytes]:
    """A cleaned text in parts of about SLICE_BYTES, cut between pieces only."""
    at = 0
    while len(text) - at > SLICE_BYTES:
        cut = text.rfind(b"\n", at, at + SLICE_BYTES)
        cut = cut if cut >= 0 else text.find(b"\n", at)
        if cut < 0:
            break
        yield text[at:cut]
        at = cut + 1
    yield text[at:]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """``lang`` and cleaned text of many documents at a time."""
    waiting, size = defaultdict(list), 0
    for batch in batches:
        for lang, raw in zip(batch.column(0).to_pylist(), byte_values(batch.column(1)), strict=True):
            for part in _pieces(raw.translate(_CLEAN)):
                waiting[lang].append(part)
                size += len(part) + 1
                if size > SLICE_BYTES:
                    yield from ((name, b"\n".join(parts)) for name, parts in waiting.items())
                    waiting, size = defaultdict(list), 0
    yield from ((name, b"\n".join(parts)) for name, parts in waiting.items())


def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, dtype=np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


class Words:
    """The words of one slice: first byte, end, piece and fingerprint of each."""

    def __init__(self, text: bytes, lang: str, byte_base: int):
        self.text, self.data = text, np.frombuffer(text, dtype=np.uint8)
        edges = np.diff(np.r_[0, (self.data != 32) & (self.data != 10), 0].astype(np.int8))
        self.starts, self.ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        self.pieces = np.searchsorted(np.flatnonzero(self.data == 10), self.starts)
        sums = np.zeros(len(text) + 1, dtype=np.uint64)
        np.cumsum(self.data * _powers(byte_base, len(text)), out=sums[1:])
        back = _powers(pow(byte_base, -1, 2**64), len(text))
        self.prints = (sums[self.ends] - sums[self.starts]) * back[self.starts]
        self.salt = int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=7).digest())

    def __len__(self) -> int:
        return len(self.starts)

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints of the runs of ``n`` words, and which of them lie within one piece."""
        count = max(0, len(self) - n + 1)
        prints = np.full(count, self.salt + n, dtype=np.uint64)
        for k in range(n):
            prints = (prints + self.prints[k : k + count]) * np.uint64(WORD_BASE)
        return prints, self.pieces[:count] == self.pieces[len(self) - count :]

    def numbers(self) -> np.ndarray:
        """A number for each word; equal words have equal numbers, different ones never do."""
        _, first, numbers = np.unique(self.prints, return_index=True, return_inverse=True)
        sizes, model = self.ends - self.starts, first[numbers]
        same = sizes == sizes[model]
        check = np.flatnonzero(same & (model != np.arange(len(model))))
        lengths = sizes[check]
        within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        here = self.data[np.repeat(self.starts[check], lengths) + within]
        there = self.data[np.repeat(self.starts[model[check]], lengths) + within]
        same[np.repeat(check, lengths)[here != there]] = False
        others: dict[bytes, int] = {}
        for i in np.flatnonzero(~same):
            numbers[i] = len(first) + others.setdefault(self.text[self.starts[i] : self.ends[i]], len(others))
        return numbers

    def phrases(self, n: int, numbers: np.ndarray, at: np.ndarray, prints: np.ndarray) -> Iterator[tuple[str, int]]:
        """Text and count of each different run of ``n`` words among those that start at ``at``."""
        while len(at):
            _, first, group = np.unique(prints, return_index=True, return_inverse=True)
            model = at[first]
            same = np.all([numbers[at + k] == numbers[model[group] + k] for k in range(n)], axis=0)
            counts = np.bincount(group[same], minlength=len(first))
            for start, end, count in zip(self.starts[model], self.ends[model + n - 1], counts.tolist(), strict=True):
                yield b" ".join(self.text[start:end].split()).decode(), count
            at, prints = at[~same], prints[~same]


def may_hold(slots: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Which fingerprints have their bit set in a table of bits; the top bits choose it."""
    place = prints >> np.uint64(64 - 6 - (len(slots).bit_length() - 1))
    return (slots[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def bit_table(prints: DataFrame, most_bits: int = MOST_BITS) -> np.ndarray:
    """A table of bits with those of all ``prints`` (print) set, 16 or more for each as far as ``most_bits`` allows."""
    bits = min(most_bits, max(7, (16 * prints.count()).bit_length()))
    place = F.shiftrightunsigned("print", 64 - bits)
    one = F.expr("shiftleft(1L, cast(place & 63 as int))")
    rows = prints.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("slot")).agg(F.bit_or(one).alias("set"))
    found, slots = rows.toPandas(), np.zeros(2 ** (bits - 6), dtype=np.uint64)
    slots[found["slot"].to_numpy()] = found["set"].to_numpy().astype(np.int64).view(np.uint64)
    return slots


def frequent_prints(texts: DataFrame, lengths: Sequence[int], min_count: int, pairs, byte_base: int) -> DataFrame:
    """Fingerprints (print) of runs that occur ``min_count`` times or more.

    ``pairs`` is a broadcast table of bits of the frequent pairs, or None: runs that hold another
    pair are not counted.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _slices(batches):
            words = Words(text, lang, byte_base)
            frequent = None if pairs is None else may_hold(pairs.value, words.runs(2)[0])
            for n in lengths:
                prints, inside = words.runs(n)
                if frequent is not None:
                    for k in range(n - 1):
                        inside = inside & frequent[k : k + len(inside)]
                found, counts = np.unique(prints[inside], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["print", "n"])

    # Dealt out first: there is little left to add up before the shuffle.
    counts = texts.mapInArrow(run, "print long, n long").repartition("print")
    return counts.groupBy("print").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count).select("print")


def phrase_counts(texts: DataFrame, frequent, longest: int, byte_base: int) -> DataFrame:
    """``lang, words, phrase, n`` of runs whose fingerprint may be frequent; a row of 0 words counts all words."""

    def rows(lang: str, words: Words) -> Iterator[tuple]:
        numbers = words.numbers()
        yield lang, 0, "", len(words)
        for n in range(1, longest + 1):
            prints, inside = words.runs(n)
            at = np.flatnonzero(inside & may_hold(frequent.value, prints))
            yield from ((lang, n, phrase, count) for phrase, count in words.phrases(n, numbers, at, prints[at]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _slices(batches):
            yield pa.RecordBatch.from_pylist(
                [dict(zip(schema.names, row, strict=True)) for row in rows(lang, Words(text, lang, byte_base))], schema
            )

    schema = pa.schema([("lang", pa.string()), ("words", pa.int64()), ("phrase", pa.string()), ("n", pa.int64())])
    found = texts.mapInArrow(run, "lang string, words long, phrase string, n long")
    return found.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))


def scored(phrases: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of every phrase of two words or more in ``phrases`` (lang, words, phrase, n).

    A cut after k words has the score 2,000,000 a / (l + r), rounded down: a counts the phrase, l and
    r its two parts. The lowest counts, the earliest of equals.
    """
    cuts = phrases.filter("words > 1").select(
        "lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.expr("sequence(1L, words - 1)")).alias("k")
    )
    cuts = cuts.select(
        "lang", "phrase", "a", "k",
        F.expr("substring_index(phrase, ' ', cast(k as int))").alias("first"),
        F.expr("substring_index(phrase, ' ', cast(k - words as int))").alias("rest"),
    )
    first = phrases.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rest = phrases.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    score = F.expr("(cast(a as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    cuts = cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).withColumn("score", score)
    lowest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def covered(phrases: DataFrame, percent: int) -> DataFrame:
    """``lang, phrase`` inside a longer phrase that occurs at least ``percent`` / 100 times as often."""
    longer = phrases.filter("words > 2").withColumn("word", F.split("phrase", " "))
    spans = F.expr(
        "flatten(transform(sequence(2, cast(words as int) - 1), size ->"
        " transform(sequence(1, cast(words as int) - size + 1), at -> array_join(slice(word, at, size), ' '))))"
    )
    inner = longer.select("lang", F.explode(spans).alias("phrase"), F.col("n").alias("longer"))
    most = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    often = F.expr(f"cast(longer as decimal(20,0)) * 100 >= cast(n as decimal(20,0)) * {percent}")
    return phrases.join(most, ["lang", "phrase"]).filter(often).select("lang", "phrase")


def collocations(
    docs: DataFrame, min_count: int = 30, top: int = 2000, percent: int = 80, longest: int = LONGEST, byte_base: int = BYTE_BASE
) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language of ``docs`` (lang, text).

    Phrases occur ``min_count`` times or more within pieces; those that mostly stand in one longer
    phrase are left out (see ``covered``). Returns ``lang, rank, phrase, a, l, r, n, score`` by
    falling score (see ``scored``), falling count and rising phrase; ``n`` counts the language's
    words. Null text counts as empty, a null lang as ``und``; repeated rows count each time.
    Languages without a frequent phrase have no rows. Other columns are not read.
    """
    spark = docs.sparkSession
    save = Materialiser(spark, "collocations")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    short = save(frequent_prints(texts, (1, 2), min_count, None, byte_base))
    pairs = spark.sparkContext.broadcast(bit_table(short))
    long = save(frequent_prints(texts, range(3, longest + 1), min_count, pairs, byte_base))
    frequent = spark.sparkContext.broadcast(bit_table(short.union(long)))
    counts = save(phrase_counts(texts, frequent, longest, byte_base).filter((F.col("n") >= min_count) | (F.col("words") == 0)))
    phrases, totals = counts.filter("words > 0"), counts.filter("words = 0").select("lang", F.col("n").alias("total"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    kept = scored(phrases).join(covered(phrases, percent), ["lang", "phrase"], "left_anti")
    ranked = kept.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
