"""A compression-style language model: logistic mixing of hashed-context bit predictors.

A byte is predicted bit by bit. For each context length a table of counters, addressed by a
hash of the preceding bytes and the bits known so far, predicts the next bit. The predictions
are combined in the logistic domain by weights that a gate selects: the known bits and the
longest context that has been seen. The result is refined by how often such a prediction came true.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ORDERS = (1, 3, 4, 5)  # context lengths in bytes
GRAM_BYTES = ORDERS[-1] + 1  # the longest context and the byte itself
LAST = 8 * ORDERS[-1]  # where the byte itself starts in a packed string
GATES = 256 * len(ORDERS)
KNOTS = np.linspace(-8, 8, 33)
_PRIME = np.uint64(0x9E3779B97F4A7C15)

# Counters are kept as two codes of a byte each, exact for small counts and within 3 % up to 2.5 million.
_COUNTS = np.expm1(np.arange(256) * np.log(2) / 12)
_PAIRS = np.arange(1 << 16)


def table_bits(strings: int) -> tuple[int, ...]:
    """Bits of each table's addresses: they grow with the distinct strings counted, up to 8 million counters."""
    wanted = max(12, int(strings).bit_length() + 2)
    return tuple(min(8 * order + 8, wanted, 23) for order in ORDERS)


def offsets(bits: tuple[int, ...]) -> np.ndarray:
    """Where each table starts, and the number of all counters."""
    return np.cumsum([0, *(1 << b for b in bits)])


def pack_counts(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    codes = np.rint(12 * np.log2(1 + np.stack([zeros, ones]))).clip(0, 255).astype(np.uint16)
    return (codes[0] << 8) | codes[1]


def bit_steps(grams: np.ndarray, bits: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For packed byte strings, each bit of their last byte: known bits, bit and counter addresses.

    The first axis is the bit. The bits known so far stand behind a leading 1.
    """
    last = grams >> LAST
    step = np.arange(8)[:, None]
    known = (1 << step) | (last >> (8 - step))
    bit = (last >> (7 - step)) & 1
    slots = np.empty((len(ORDERS), 8, len(grams)), dtype=np.int64)
    for k, (order, size, start) in enumerate(zip(ORDERS, bits, offsets(bits), strict=False)):
        context = (grams >> (LAST - 8 * order)) & ((1 << (8 * order)) - 1)
        place = (context << 8) | known
        if 8 * order + 8 > size:
            place = ((place.astype(np.uint64) * _PRIME) >> np.uint64(64 - size)).astype(np.int64)
        slots[k] = place + start
    return known, bit, slots


def prediction(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """What a counter that saw so many zeros and ones predicts, in the logistic domain."""
    return np.clip(np.log((ones + 0.05) / (zeros + 0.05)), -12, 12)


_PREDICTIONS = prediction(_COUNTS[_PAIRS >> 8], _COUNTS[_PAIRS & 255]).astype(np.float32)


def _gate(known: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """The known bits, and which context is the longest that has been seen."""
    longest = np.zeros(known.shape, dtype=np.int64)
    for k in range(1, len(ORDERS)):
        longest[seen[k]] = k
    return longest * 256 + known


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def count_steps(grams: np.ndarray, times: np.ndarray, bits: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Counter cells (twice the address, plus the bit) and how often each came up."""
    _, bit, slots = bit_steps(grams, bits)
    cells, where = np.unique(((slots << 1) | bit).ravel(), return_inverse=True)
    return cells, np.bincount(where, np.tile(times, slots.shape[0] * 8)).astype(np.int64)


def fit_weights(
    grams: np.ndarray, times: np.ndarray, bits: tuple[int, ...], counters: np.ndarray, rate: float = 0.02, batch: int = 2048
) -> np.ndarray:
    """Learn the mixing weights online, one small batch after the other.

    The counters already hold the strings they are tried on, so each string's own occurrence
    is taken out of them first: what is learned holds for unseen text.
    """
    weights = np.full((GATES, len(ORDERS)), 1 / len(ORDERS))
    order = np.random.default_rng(5).permutation(len(grams))
    for at in range(0, len(order), batch):
        part = order[at : at + batch]
        known, bit, slots = bit_steps(grams[part], bits)
        held = counters[slots]
        zeros, ones = np.maximum(_COUNTS[held >> 8] + bit - 1, 0), np.maximum(_COUNTS[held & 255] - bit, 0)
        inputs, gate = prediction(zeros, ones), _gate(known, zeros + ones > 0.5)
        share = np.tile(times[part] / times[part].mean(), (8, 1))
        mixed = sum(weights[gate, k] * inputs[k] for k in range(len(ORDERS)))
        miss = (bit - _chance(mixed)) * share
        mass = np.bincount(gate.ravel(), share.ravel(), GATES) + 1
        for k in range(len(ORDERS)):
            weights[:, k] += rate * np.bincount(gate.ravel(), (miss * inputs[k]).ravel(), GATES) / mass
    return weights


@dataclass
class BitMixer:
    bits: tuple[int, ...]  # of the tables' addresses
    counters: np.ndarray  # all tables, one after the other
    weights: np.ndarray  # by gate and context length
    refined: np.ndarray | None = None  # by gate and knot

    def mixed(self, known: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The gate of each bit, and its mixed prediction."""
        held = self.counters[slots]
        gate = _gate(known, held > 0)
        x = sum(self.weights[gate, k] * _PREDICTIONS[held[k]] for k in range(len(ORDERS)))
        return gate, np.clip(x, KNOTS[0], KNOTS[-1])

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of each string's last byte after the bytes before it."""
        known, bit, slots = bit_steps(grams, self.bits)
        gate, x = self.mixed(known, slots)
        if self.refined is not None:
            place = (x - KNOTS[0]) / (KNOTS[1] - KNOTS[0])
            low = np.minimum(place.astype(int), len(KNOTS) - 2)
            part = place - low
            x = (x + self.refined[gate, low] * (1 - part) + self.refined[gate, low + 1] * part) / 2
        return -np.log1p(np.exp(np.where(bit == 1, -x, x))).sum(0) / np.log(10)


def count_outcomes(mixer: BitMixer, grams: np.ndarray, times: np.ndarray) -> np.ndarray:
    """How often each gate and knot was followed by 0 and by 1."""
    known, bit, slots = bit_steps(grams, mixer.bits)
    gate, x = mixer.mixed(known, slots)
    knot = np.rint((x - KNOTS[0]) / (KNOTS[1] - KNOTS[0])).astype(int)
    cells = ((gate * len(KNOTS) + knot) << 1) | bit
    return np.bincount(cells.ravel(), np.tile(times, 8), GATES * len(KNOTS) * 2)


def refinement(outcomes: np.ndarray, trust: float = 200.0) -> np.ndarray:
    """Knots moved to what came true; each starts at its own value with the weight ``trust``."""
    zeros, ones = outcomes.reshape(GATES, len(KNOTS), 2).transpose(2, 0, 1)
    start = _chance(KNOTS)
    return np.log((ones + trust * start) / (zeros + trust * (1 - start)))


class Remembered:
    """Scores of byte strings, kept in a table of fixed size: most of a text's have come up before."""

    BITS = 21

    def __init__(self, mixer: BitMixer):
        self.mixer = mixer
        self.grams = np.full(1 << self.BITS, -1, dtype=np.int64)
        self.scores = np.zeros(1 << self.BITS)

    def log10(self, grams: np.ndarray) -> np.ndarray:
        place = ((grams.astype(np.uint64) * _PRIME) >> np.uint64(64 - self.BITS)).astype(np.int64)
        scores = self.scores[place]
        missing = np.flatnonzero(self.grams[place] != grams)
        if len(missing):
            new, where = np.unique(grams[missing], return_inverse=True)
            found = np.concatenate([self.mixer.log10(new[at : at + 4096]) for at in range(0, len(new), 4096)])
            scores[missing] = found[where]
            self.grams[place[missing]], self.scores[place[missing]] = grams[missing], scores[missing]
        return scores
