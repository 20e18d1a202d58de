"""Whole-number bins and lines of points, against plain Python on a few rows."""

import math
import random

from starmine.operators.binning import whole_number_bins


def test_bins_of_whole_numbers(spark):
    big = 2**63 - 1
    numbers = [-5, -4, -2, big, big - 1, big - 4, 1, 3, 2, 7, 7]
    random.Random(1).shuffle(numbers)
    series = spark.createDataFrame(list(enumerate(numbers)), "pos long, value long")
    got = {r["bin"]: tuple(r)[1:] for r in whole_number_bins(series, "value", "pos", 3).collect()}
    assert got == {
        1: ([-5, -4, -2], -3, -4, [-5, -5, -2]),
        2: ([1, 2, 3], 2, 2, [1, 3, 3]),
        3: ([7, 7, big - 4], (14 + big - 4) // 3, 7, [7, 7, big - 4]),
    }
    assert whole_number_bins(series.limit(2), "value", "pos", 3).count() == 0


def plain_split(points):
    """Greedy Ward clustering by trying all pairs, cut into at most two clusters."""
    clusters = {i + 1: [i] for i in range(len(points))}
    heights, states = [0.0], [list(clusters.values())]

    def height(a, b):
        centres = [[sum(points[i][d] for i in c) / len(c) for d in range(len(points[0]))] for c in (a, b)]
        return math.sqrt(2 * len(a) * len(b) / (len(a) + len(b))) * math.dist(*centres)

    while len(clusters) > 1:
        pairs = [(height(clusters[a], clusters[b]), a, b) for a in clusters for b in clusters if a < b]
        least = min(pairs)[0]
        found, a, b = min((p for p in pairs if p[0] <= least * (1 + 1e-12)), key=lambda p: p[1:])
        clusters[-len(heights)] = clusters.pop(a) + clusters.pop(b)
        heights.append(found)
        states.append(list(clusters.values()))
    last = next(i for i, h in enumerate(heights) if len(states[i]) <= 2 and (i > 0 or len(points) <= 2))
    while last + 1 < len(heights) and heights[last + 1] <= heights[last] * (1 + 1e-12):
        last += 1
    ordered = sorted(sorted(c) for c in states[last])
    return [next(n for n, c in enumerate(ordered, 1) if i in c) for i in range(len(points))], len(ordered)
