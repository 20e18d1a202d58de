"""Cut text that repeats: every byte covered by a long enough string that also starts earlier.

Candidates. Each window of ``length`` bytes is filed under its seed, the 24-byte string in it
with the smallest hash (the leftmost of equal ones), so equal windows share a seed wherever
they stand. Neighbouring windows with the same seed occurrence form a piece. Pieces with equal
content stand and fall together, so only the first of them is looked at further.

Comparison. Different pieces under one seed are joined into one text whose suffixes are
sorted; from its Burrows-Wheeler transform follows which neighbours share at least ``length``
bytes (see ``suffixes``). Of windows that do, all but the first repeat earlier text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmine.llm.running import running_total
from starmine.llm.suffixes import long_common_prefixes, sorted_suffixes
from starmine.llm.texts import byte_values
from starmine.session import Materialiser

SEED_BYTES = 24
# Texts are read in stretches of up to this many bytes; a longer text's stretches overlap.
STRETCH = 2**20
# Bytes of different pieces whose suffixes are sorted together; seeds are never split.
SORTED_BYTES = 2**19
# Different texts under one id are told apart by their positions: the n-th has its own from
# n * 2^31 on, as no text is longer than that.
TEXT_BITS = 31
CHUNK_ROWS = 4096

_A, _B, _C, _D, _BASE = (np.uint64(x | 1) for x in np.random.default_rng(100).integers(2**62, 2**64, 5, np.uint64))
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def _powers(base: np.uint64) -> np.ndarray:
    return np.multiply.accumulate(np.full(STRETCH + 1, base)) * np.uint64(pow(int(base), -1, 2**64))


def _hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the SEED_BYTES bytes from each position on."""
    n = len(data) - SEED_BYTES + 1
    word = np.ndarray((len(data) - 7,), "<u8", data.tobytes(), strides=(1,)).astype(np.uint64)
    h = word[:n] * _A + (word[8 : 8 + n] ^ (word[8 : 8 + n] >> np.uint64(29))) * _B
    h += (word[16 : 16 + n] ^ (word[16 : 16 + n] >> np.uint64(31))) * _C
    h ^= h >> np.uint64(32)
    h *= _D
    return h ^ (h >> np.uint64(29))


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of ``width`` values from each position on."""
    reach, least = 1, values
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least


class PieceFinder:
    """Cuts texts into pieces: seed hash, content hash, first window and number of windows."""

    def __init__(self, length: int):
        self.length = length
        self.power, self.inverse = _powers(_BASE), _powers(_INVERSE)

    def pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Pieces of the texts ``data[start:end]``, each of at least ``length`` bytes."""
        hashes = _hashes(data)
        # The low bits give way to the position, so that of equal hashes the leftmost wins.
        low = np.uint64(STRETCH * 2 - 1)
        marked = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        least = _window_minimum(marked, self.length - SEED_BYTES + 1)
        inside = np.zeros(len(least) + 1, dtype=np.int8)
        inside[starts] += 1
        np.add.at(inside, ends - self.length + 1, -1)
        inside = np.cumsum(inside[:-1]).astype(bool)
        new = np.r_[True, least[1:] != least[:-1]] & inside
        new[starts] = True
        first = np.flatnonzero(new)
        text = np.searchsorted(starts, first, side="right") - 1
        after = np.minimum(np.r_[first[1:], len(least)], ends[text] - self.length + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * self.power[: len(hashes)])])
        content = (sums[after - 1 + self.length - SEED_BYTES + 1] - sums[first]) * self.inverse[first]
        seed = hashes[(least[first] & low).astype(np.int64)]
        return text, seed, content ^ (content >> np.uint64(32)), first - starts[text], after - first


def _stretches(texts: Iterator[tuple[int, int, bytes]], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Texts, given with id and first position, of at least ``length`` bytes, joined up to STRETCH bytes: data, ids, offsets, starts, ends."""
    parts, size = [], 0
    for doc_id, base, raw in texts:
        for at in range(0, max(1, len(raw) - length + 1), STRETCH - length + 1):
            part = raw[at : at + STRETCH]
            if len(part) < length:
                continue
            if size + len(part) > STRETCH:
                yield _joined(parts)
                parts, size = [], 0
            parts.append((doc_id, base + at, part))
            size += len(part)
    if parts:
        yield _joined(parts)


def _joined(parts: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, ...]:
    ids, offsets, texts = zip(*parts, strict=True)
    ends = np.cumsum([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    return data, np.array(ids), np.array(offsets), ends - np.array([len(t) for t in texts]), ends


_PIECE = "seed long, content long, doc_id long, start long, windows int, repeated boolean"


def _find_pieces(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = PieceFinder(length)
        for batch in batches:
            found = []
            bases = (version << TEXT_BITS for version in batch.column(1).to_pylist())
            texts = zip(batch.column(0).to_pylist(), bases, byte_values(batch.column(2)), strict=True)
            for data, ids, offsets, starts, ends in _stretches(texts, length):
                text, seed, content, first, windows = finder.pieces(data, starts, ends)
                found.append((seed.view(np.int64), content.view(np.int64), ids[text], offsets[text] + first, windows))
            if found:
                yield _settle(*map(np.concatenate, zip(*found, strict=True)))

    return run


def _settle(seed, content, doc_id, start, windows) -> pa.RecordBatch:
    """Within one batch, pieces that repeat an earlier one are marked and need no comparison."""
    order = np.lexsort((start, doc_id, content, seed))
    seed, content, doc_id, start, windows = (x[order] for x in (seed, content, doc_id, start, windows))
    repeated = _repeats(seed, content, doc_id, start)
    # Marked pieces travel by their place, not by their seed, which very many may share.
    seed = np.where(repeated, doc_id * 1_000_003 + start, seed)
    columns = [seed, content, doc_id, start, windows.astype(np.int32), repeated]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in _PIECE.split(", ")])


def _repeats(seed, content, doc_id, start) -> np.ndarray:
    """Of sorted pieces: those equal to an earlier one at another place."""
    first = np.flatnonzero(np.r_[True, (seed[1:] != seed[:-1]) | (content[1:] != content[:-1])][: len(seed)])
    first = np.repeat(first, np.diff(np.r_[first, len(seed)]))
    return (doc_id != doc_id[first]) | (start != start[first])


def _sort_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated pieces, and those to compare (with their seed), from pieces sorted by seed."""
    carry = None
    for batch in batches:
        carry = pa.Table.from_batches([batch]) if carry is None else pa.concat_tables([carry, pa.Table.from_batches([batch])])
        seeds = np.asarray(carry.column("seed"))
        end = int(np.searchsorted(seeds, seeds[-1])) if len(seeds) else 0
        if end:
            yield _sorted_out(carry.slice(0, end))
            carry = carry.slice(end)
    if carry is not None and len(carry):
        yield _sorted_out(carry)


def _sorted_out(table: pa.Table) -> pa.RecordBatch:
    seed, content, doc_id, start, windows, known = (np.asarray(c) for c in table.columns)
    repeated = known.astype(bool)
    own = np.flatnonzero(~repeated)
    repeated[own] = _repeats(seed[own], content[own], doc_id[own], start[own])
    own = np.flatnonzero(~repeated)
    other = np.r_[False, (seed[own][1:] == seed[own][:-1]) & (content[own][1:] != content[own][:-1])][: len(own)]
    group = np.cumsum(np.r_[True, seed[own][1:] != seed[own][:-1]][: len(own)]) - 1
    mixed = np.bincount(group, other)[group] > 0 if len(own) else np.zeros(0, bool)
    rows = np.r_[np.flatnonzero(repeated), own[mixed]]
    seeds = pa.array(seed[rows], mask=repeated[rows])
    columns = [seeds, pa.array(doc_id[rows]), pa.array(start[rows]), pa.array(windows[rows])]
    return pa.RecordBatch.from_arrays(columns, ["seed", "doc_id", "start", "windows"])


def repeated_windows(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece, given in text order: which of its windows occur in an earlier place."""
    sizes = np.array([len(p) for p in pieces])
    codes = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.int64) + 1
    starts = np.cumsum(sizes + 1) - sizes - 1
    codes[starts + sizes] = 0
    order = sorted_suffixes(codes, length)
    alike = long_common_prefixes(codes, order, length)
    # Only suffixes with a whole window before the end of their piece are windows; these are
    # never alike to the others, as an end mark parts them.
    group = np.cumsum(~alike) - 1
    earliest = np.minimum.reduceat(order, np.flatnonzero(~alike))
    again = np.zeros(len(codes), dtype=bool)
    again[order] = order > earliest[group]
    return [again[s : s + n - length + 1] for s, n in zip(starts, sizes, strict=True)]


def _compare(length: int):
    def settled(rows: list[dict]) -> pa.RecordBatch:
        rows = sorted({(r["doc_id"], r["start"]): r for r in rows}.values(), key=lambda r: (r["doc_id"], r["start"]))
        out = []
        for row, again in zip(rows, repeated_windows([r["piece"] for r in rows], length), strict=True):
            edges = np.flatnonzero(np.diff(np.r_[False, again, False]))
            out += [(row["doc_id"], row["start"] + a, b - a) for a, b in edges.reshape(-1, 2).tolist()]
        doc_id, start, windows = zip(*out, strict=True) if out else ((), (), ())
        columns = [pa.array(doc_id, pa.int64()), pa.array(start, pa.int64()), pa.array(windows, pa.int32())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "windows"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, last = [], 0, None
        for batch in batches:
            for row in batch.to_pylist():
                if size > SORTED_BYTES and row["seed"] != last:
                    yield settled(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row["piece"])
                last = row["seed"]
        if rows:
            yield settled(rows)

    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [_kept(r, s, length) for r, s in zip(byte_values(batch.column(1)), batch.column(2), strict=True)]
            removed, spans, digests = zip(*out, strict=True) if out else ((), (), ())
            sizes = [len(raw) for raw in byte_values(batch.column(1))]
            columns = [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]
            columns.append(pa.array(digests, pa.string()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            )

    return run


def removed_spans(runs: np.ndarray, length: int, size: int) -> list[tuple[int, int]]:
    """Maximal byte spans covered by windows, from rows of (first window, number of windows)."""
    runs = runs[np.argsort(runs[:, 0])]
    starts, ends = runs[:, 0], np.maximum.accumulate(runs[:, 0] + runs[:, 1] + length - 1)
    new = np.r_[True, starts[1:] > ends[:-1]]
    last = np.r_[np.flatnonzero(new)[1:] - 1, len(runs) - 1]
    return list(zip(starts[new].tolist(), np.minimum(ends[last], size).tolist(), strict=True))


def _kept(raw: bytes, runs: pa.ListScalar, length: int) -> tuple[int, int, str]:
    if not runs.is_valid or not len(runs.values):
        return 0, 0, hashlib.sha256(raw).hexdigest()
    values = runs.values
    spans = removed_spans(np.stack([np.asarray(values.field(0)), np.asarray(values.field(1))], axis=1), length, len(raw))
    digest, at = hashlib.sha256(), 0
    for start, end in spans:
        digest.update(raw[at:start])
        at = end
    digest.update(raw[at:])
    return sum(end - start for start, end in spans), len(spans), digest.hexdigest()


def _versions(docs: DataFrame, save: Materialiser) -> DataFrame:
    """``place, digest, version``: numbers from 1 for all but one of the different texts under an id."""
    texts = save(docs.select("place", "digest").distinct())
    chunks = max(1, texts.count() // CHUNK_ROWS)
    cut = texts.withColumn("chunk", F.floor((F.col("digest") / F.lit(2.0**64) + 0.5) * chunks))
    numbered = running_total(cut, "place", "chunk", ["digest"], F.lit(1), "version")
    return save(numbered.filter("version > 0").select("place", "digest", F.col("version").cast("long").alias("version")))


def cut_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for every row of ``docs`` (doc_id, text).

    A byte is removed if a string of ``length`` bytes that covers it also starts earlier: in a
    document with a smaller doc_id, or earlier in the same one. Strings are judged on the texts
    as given and never run from one text into the next. ``n_spans`` counts the maximal removed
    runs; ``kept_sha256`` is the digest of the bytes that are left.

    A null text counts as empty. Rows that repeat an id and text are one document, returned as
    often as given. Different texts under one id are documents of their own, in a fixed order.
    Documents without an id come first.
    """
    save = Materialiser(docs.sparkSession, "repeated_text")
    placed = docs.select(
        "doc_id",
        F.coalesce("doc_id", F.lit(-(2**62))).cast("long").alias("place"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("digest"),
        "text",
    )
    texts = placed.join(_versions(placed, save), ["place", "digest"], "left").select(
        "doc_id", "place", F.coalesce("version", F.lit(0)).cast("long").alias("version"), "text"
    )
    key = ["place", "version"]
    version, start = F.shiftright("start", TEXT_BITS).alias("version"), F.col("start").bitwiseAND(F.lit(2**TEXT_BITS - 1))
    pieces = texts.select(*key, "text").mapInArrow(_find_pieces(length), _PIECE)
    ordered = pieces.repartition("seed").sortWithinPartitions("seed", "content", "doc_id", "start")
    sorted_out = save(ordered.mapInArrow(_sort_out, "seed long, doc_id long, start long, windows int"))

    wanted = (
        sorted_out.filter("seed IS NOT NULL")
        .groupBy(F.col("doc_id").alias("place"), version)
        .agg(F.collect_list(F.struct("seed", "start", "windows")).alias("pieces"))
    )
    raw = F.encode("text", "UTF-8")
    cut_out = texts.join(wanted, key).select("place", F.explode("pieces").alias("p"), raw.alias("raw"))
    compared = (
        cut_out.select(
            F.col("p.seed").alias("seed"),
            F.col("place").alias("doc_id"),
            F.col("p.start").alias("start"),
            F.col("raw")
            .substr((F.col("p.start").bitwiseAND(F.lit(2**TEXT_BITS - 1)) + 1).cast("int"), F.col("p.windows") + length - 1)
            .alias("piece"),
        )
        .repartition("seed")
        .sortWithinPartitions("seed")
        .mapInArrow(_compare(length), "doc_id long, start long, windows int")
    )
    repeated = sorted_out.filter("seed IS NULL").select("doc_id", "start", "windows").union(compared)
    runs = repeated.groupBy(F.col("doc_id").alias("place"), version).agg(
        F.collect_list(F.struct(start.alias("start"), "windows")).alias("runs")
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (
        texts.join(runs, key, "left")
        .select("doc_id", "text", "runs")
        .mapInArrow(
            _cut(length), f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
        )
    )
