"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in at most d of 64 bits agree on at least two of d + 2 blocks, so
every pair of blocks, with its position, is a key under which all such partners meet. Under a
key, fingerprints are compared by their distances to fixed reference fingerprints (pivots):
where one of these differs by more than d, so do the two, and the pair is discarded without a
look at its own distance. Survivors are verified bit by bit. Only links that join two groups
are passed on, never all pairs within a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmine.operators.components import connected_components
from starmine.llm.texts import byte_values, spare_name
from starmine.session import Materialiser

SEED = 42
PIVOTS = np.random.default_rng(64).integers(0, 2**64, 16, dtype=np.uint64)
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def simhash(raw: bytes, words: int) -> int:
    """The 64-bit fingerprint: a bit is 1 if it is set in over half of the shingles' hashes."""
    tokens = raw.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(tokens) - words + 1)
    cuts = zip(starts[:count].tolist(), ends[min(words, len(tokens)) - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], SEED) for a, b in cuts]), np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(hashes[:, k], minlength=256) @ _BITS for k in range(8)])
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, fingerprint`` (64 bits as a long) for every row of ``docs`` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(raw, words) for raw in byte_values(batch.column(1))], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, fingerprint long")


def block_keys(fingerprint, max_bits: int):
    """Every pair of the fingerprint's ``max_bits + 2`` blocks, as one array of keys."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    signed = [(a | b) - (1 << 64) * ((a | b) >> 63) for a, b in combinations(masks, 2)]
    return F.array(*[F.xxhash64(F.lit(k), fingerprint.bitwiseAND(F.lit(m))) for k, m in enumerate(signed)])


def _near(one: np.ndarray, others: np.ndarray, far: np.ndarray, all_far: np.ndarray, max_bits: int) -> np.ndarray:
    """Which of ``others`` are within ``max_bits`` bits of ``one``: pivots first, then the bits."""
    near = np.flatnonzero((np.abs(all_far - far) <= max_bits).all(axis=1))
    return near[np.bitwise_count(others[near] ^ one) <= max_bits]


def _links_within(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that hold the same groups together as all links among ``prints`` would."""
    far = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    rest = np.arange(len(prints))
    while len(rest) > 1:
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            at = front.pop()
            found = _near(prints[at], prints[rest], far[at], far[rest], max_bits)
            for other in rest[found]:
                yield at, other
            front.extend(rest[found])
            rest = np.delete(rest, found)


def _links(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)

        def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, int)
            sizes = np.diff(np.r_[starts, len(keys)])
            # Groups of two are compared all at once, larger ones group by group.
            two = starts[sizes == 2]
            two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= max_bits] if len(two) else two
            a, b = [prints[two]], [prints[two + 1]]
            for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
                group = prints[start : start + size]
                if pairs := list(_links_within(group, max_bits)):
                    x, y = np.array(pairs).T
                    a.append(group[x])
                    b.append(group[y])
            columns = [pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)]
            return pa.RecordBatch.from_arrays(columns, ["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, np.asarray(batch.column(0))])
            prints = np.concatenate([prints, np.asarray(batch.column(1)).view(np.uint64)])
            if len(keys) and keys[0] != keys[-1]:  # the last key may go on in the next batch
                end = np.searchsorted(keys, keys[-1])
                yield links(keys[:end], prints[:end])
                keys, prints = keys[end:], prints[end:]
        yield links(keys, prints)

    return run


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (doc_id, text).

    The fingerprint is 16 lowercase hexadecimal digits, over all shingles of ``words``
    lower-cased words; a shorter text is one shingle; a text without words, or null, has
    fingerprint zero, which is linked like any other. Documents whose fingerprints differ in
    at most ``max_bits`` bits are linked, and ``component_id`` is the smallest doc_id that
    links lead to. Repeated rows come back as often as they are given.
    """
    save = Materialiser(docs.sparkSession, "simhash")
    printed = save(fingerprints(docs, words))
    distinct = save(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")))
    keyed = distinct.select(F.explode(block_keys(F.col("fingerprint"), max_bits)).alias("key"), "fingerprint")
    links = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_links(max_bits), "a long, b long")
    grouped = connected_components(links, save)
    known = distinct.join(grouped, distinct["fingerprint"] == grouped["node"], "left").select(
        "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component")
    )
    named = known.groupBy("component").agg(F.min("least_id").alias("component_id"))
    members = known.join(named, "component").select("fingerprint", "component_id")
    return printed.join(members, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of each group of linked documents: that with the smallest doc_id, null last.

    Rows are told apart by id and text, so different texts under one id, or without any, are
    kept or dropped each for itself. All columns stay as they are.
    """
    name, digest = spare_name(docs, "digest"), F.xxhash64("text")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", digest.alias("digest"))
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text"), words, max_bits)
    first = groups.select(F.col("component_id.doc_id").alias("id"), F.col("component_id.digest").alias("first")).distinct()
    marked = docs.withColumn(name, digest)
    return (
        marked.join(first, marked["doc_id"].eqNullSafe(first["id"]) & (marked[name] == first["first"]), "left_semi")
        .dropDuplicates(["doc_id", name])
        .drop(name)
    )
