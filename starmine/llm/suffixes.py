"""Common prefixes of suffixes, by backward extension on a Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np


def sorted_suffixes(codes: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, in order of their first ``depth`` symbols at least.

    ``codes`` are below 512. The order of longer common prefixes is left open.
    """
    n, known = len(codes), 7
    padded = np.concatenate([codes.astype(np.int64), np.zeros(known, np.int64)])
    key = np.zeros(n, dtype=np.int64)
    for k in range(known):
        key = (key << 9) | padded[k : k + n]
    order = np.argsort(key)
    first = np.r_[True, key[order[1:]] != key[order[:-1]]]
    rank = np.empty(n + 1, dtype=np.int64)
    rank[n] = -1
    while known < depth:
        group = np.maximum.accumulate(np.where(first, np.arange(n), 0))
        rank[order] = group
        tied = np.flatnonzero(~first | ~np.r_[first[1:], True])
        if not len(tied):
            break
        at = order[tied]
        then = rank[np.minimum(at + known, n)]
        moved = np.lexsort((then, group[tied]))
        order[tied], then, of = at[moved], then[moved], group[tied][moved]
        first[tied] |= np.r_[True, (then[1:] != then[:-1]) | (of[1:] != of[:-1])]
        known *= 2
    return order


def long_common_prefixes(codes: np.ndarray, order: np.ndarray, least: int) -> np.ndarray:
    """For each suffix in order: does it share at least ``least`` symbols with the one before?

    Common prefix lengths are derived breadth first, by increasing value: where two sorted
    suffixes part after l symbols, putting any symbol c before them gives the place where two
    suffixes part after l + 1. Each place is visited once. The search stops below ``least``;
    what it has not reached by then shares at least that many symbols.
    """
    n = len(codes)
    before = codes[order - 1]  # the transform: the symbol before each suffix
    occurrences = np.argsort(before, kind="stable")
    counts = np.bincount(before)
    ends = np.cumsum(counts)
    symbols = [(ends[c] - counts[c], occurrences[ends[c] - counts[c] : ends[c]]) for c in np.flatnonzero(counts)]
    parted = np.zeros(n + 1, dtype=bool)
    parted[n] = True
    places = np.array([start for start, _ in symbols])
    parted[places] = True
    for _ in range(least - 1):
        found = []
        for start, positions in symbols:
            place = start + np.searchsorted(positions, places)
            place = place[~parted[place]]
            if len(place):
                place = place[np.r_[True, place[1:] != place[:-1]]]
                parted[place] = True
                found.append(place)
        if not found:
            break
        places = np.concatenate(found)
    return ~parted[:n]
