"""Toxicity scores of documents: a factorization machine over hashed terms.

Every distinct term of a text has a weight and a short vector. The score adds up the terms'
weights and, for each pair of terms, the inner product of their vectors, so that two terms can
be telling together and harmless apart.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmine.llm.labelled import labelled_sample
from starmine.llm.texts import PLAIN, byte_values

# Labelled documents that the machine is fitted on, at most.
SAMPLE_ROWS = 20_000
HASH_BITS = 20
# Terms that say nothing of the label, alone or in pairs, are left out: chi-square below 0.1 %
# chance for a term, and below that of about one in a million pairs for what a pair adds.
LEAST_CHI_SQUARE = 10.83
LEAST_PAIR_CHI_SQUARE = 35.0
# The most frequent terms, whose pairs are tested.
PAIRED_TERMS = 2048


def text_terms(raw: bytes) -> np.ndarray:
    """Hashes of a text's distinct lower-cased terms."""
    hashes = [zlib.crc32(t) for t in set(raw.translate(PLAIN).split())]
    return np.unique(np.array(hashes, dtype=np.int64) & (2**HASH_BITS - 1))


@dataclass
class TermMachine:
    base: float
    slot: np.ndarray  # for each hash the place of its weights, or -1
    weight: np.ndarray
    vector: np.ndarray

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Probability of label 1 for each text, given as its term hashes."""
        slots = self.slot[np.concatenate([np.empty(0, np.int64), *texts])]
        row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        row, slots = row[slots >= 0], slots[slots >= 0]
        return _probability(self._sum(row, slots, len(texts))[0])

    def _sum(self, row: np.ndarray, slots: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        v = self.vector[slots]
        total = np.stack([np.bincount(row, v[:, k], n) for k in range(v.shape[1])], axis=1)
        pairs = (total**2).sum(1) - np.bincount(row, (v**2).sum(1), n)
        return self.base + np.bincount(row, self.weight[slots], n) + pairs / 2, total


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def telling_terms(row: np.ndarray, term: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The hashes whose presence, alone or with another's, and the label depend on each other."""
    seen = np.bincount(term, minlength=2**HASH_BITS).astype(float)
    chi = _chi_square(seen, np.bincount(term, labels[row], 2**HASH_BITS), labels)
    alone = np.flatnonzero((chi >= LEAST_CHI_SQUARE) & (seen >= 3))
    return np.union1d(alone, _telling_in_pairs(row, term, labels, seen, chi))


def _chi_square(seen: np.ndarray, toxic: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Dependence of the label on marks that ``seen`` texts have, ``toxic`` of them with label 1."""
    n, ones = len(labels), labels.sum()
    spread = seen * (n - seen) * ones * (n - ones)
    return np.where(spread > 0, n * (n * toxic - seen * ones) ** 2 / np.maximum(spread, 1), 0)


def _telling_in_pairs(row: np.ndarray, term: np.ndarray, labels: np.ndarray, seen: np.ndarray, chi: np.ndarray) -> np.ndarray:
    """Frequent terms that tell more in some pair than its two terms do apart."""
    frequent = np.argsort(-seen, kind="stable")[:PAIRED_TERMS]
    frequent = frequent[seen[frequent] >= 10]
    place = np.full(2**HASH_BITS, -1)
    place[frequent] = np.arange(len(frequent))
    row, column = row[place[term] >= 0], place[term[place[term] >= 0]]
    both, toxic = (np.zeros((len(frequent), len(frequent)), dtype=np.float32) for _ in range(2))
    for at in range(0, len(labels), 4096):
        first, last = np.searchsorted(row, (at, at + 4096))
        holds = np.zeros((min(4096, len(labels) - at), len(frequent)), dtype=np.float32)
        holds[row[first:last] - at, column[first:last]] = 1
        both += holds.T @ holds
        ones = holds[labels[at : at + 4096] == 1]
        toxic += ones.T @ ones
    telling = np.zeros(len(frequent), dtype=bool)
    own = chi[frequent]
    for i in range(len(frequent)):
        together = _chi_square(both[i].astype(float), toxic[i].astype(float), labels)
        partners = together >= own + own[i] + LEAST_PAIR_CHI_SQUARE
        partners[i] = False
        telling |= partners
        telling[i] |= partners.any()
    return frequent[telling]


def fit_machine(
    texts: list[np.ndarray], labels: np.ndarray, factors: int = 8, epochs: int = 30, batch: int = 256, seed: int = 7
) -> TermMachine:
    """Fit by adaptive gradient steps on the logistic loss, over small batches."""
    mean = (labels.sum() + 0.5) / (len(labels) + 1)
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    term = np.concatenate([np.empty(0, np.int64), *texts])
    kept = telling_terms(row, term, labels)
    slot = np.full(2**HASH_BITS, -1, dtype=np.int32)
    slot[kept] = np.arange(len(kept))
    rng = np.random.default_rng(seed)
    machine = TermMachine(
        float(np.log(mean / (1 - mean))), slot, np.zeros(len(kept)), rng.normal(0, 0.05, (len(kept), factors))
    )
    row, term = row[slot[term] >= 0], slot[term[slot[term] >= 0]]
    first = np.searchsorted(row, np.arange(len(texts) + 1))
    past_w, past_v, past_b = np.full(len(kept), 1e-6), np.full((len(kept), factors), 1e-6), 1e-6
    for _ in range(epochs if len(kept) else 0):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            docs = order[at : at + batch]
            sizes = first[docs + 1] - first[docs]
            own = np.repeat(np.arange(len(docs)), sizes)
            places = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(first[docs], sizes)
            slots = term[places]
            score, total = machine._sum(own, slots, len(docs))
            miss = (_probability(score) - labels[docs]) / len(docs)
            used, where = np.unique(slots, return_inverse=True)
            g_w = np.bincount(where, miss[own], len(used)) + 1e-5 * machine.weight[used]
            each = miss[own][:, None] * (total[own] - machine.vector[slots])
            g_v = np.stack([np.bincount(where, each[:, k], len(used)) for k in range(factors)], axis=1)
            g_v += 1e-4 * machine.vector[used]
            past_w[used] += g_w**2
            past_v[used] += g_v**2
            past_b += miss.sum() ** 2
            machine.weight[used] -= 0.3 * g_w / np.sqrt(past_w[used])
            machine.vector[used] -= 0.03 * g_v / np.sqrt(past_v[used])
            machine.base -= 0.1 * miss.sum() / np.sqrt(past_b)
    return machine


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, sample_rows: int = SAMPLE_ROWS) -> TermMachine:
    """Fit on at most ``sample_rows`` documents with a ``toxic`` label of 0 or 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [text_terms(raw) for raw in byte_values(batch.column(2))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(terms, pa.list_(pa.int64()))], ["place", "label", "terms"]
            )

    sample = labelled_sample(docs, labels, "toxic", learn, sample_rows)
    sample = sample.select(F.xxhash64("doc_id", "text").alias("place"), F.col("label").cast("int"), "text")
    rows = sample.mapInArrow(run, "place long, label int, terms array<long>").toArrow().sort_by("place")
    terms = rows.column("terms").combine_chunks()
    flat, ends = terms.flatten().to_numpy(), np.cumsum(np.asarray(terms.value_lengths(), dtype=np.int64))
    return fit_machine(np.split(flat, ends)[:-1], np.asarray(rows.column("label"), dtype=float))


def score_toxicity(docs: DataFrame, machine: TermMachine) -> DataFrame:
    """``doc_id, score`` for every row of ``docs`` (doc_id, text): 0 to 1, higher is more toxic.

    Texts are read whole; a null text counts as empty and gets the score of a text without
    telling terms. Equal texts get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score([text_terms(raw) for raw in byte_values(batch.column(1))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, score double")
