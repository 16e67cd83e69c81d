"""Simplified lines against the rules they must keep, checked point by point."""

import math
import random
from collections import defaultdict

import pyarrow as pa
from helpers import data_dir

from transitnet import jobs

TOLERANCE = 0.4


def distance(p, a, b):
    way = (b[0] - a[0], b[1] - a[1])
    square = way[0] ** 2 + way[1] ** 2
    t = min(max(((p[0] - a[0]) * way[0] + (p[1] - a[1]) * way[1]) / square, 0), 1) if square else 0
    return math.hypot(p[0] - a[0] - t * way[0], p[1] - a[1] - t * way[1])


def without_repeats(points):
    return [p for i, p in enumerate(points) if i == 0 or p != points[i - 1]]


def fits(points, kept):
    """Whether the ends and all points left out obey the rules, given the set of kept coordinates."""
    if points[0] not in kept or points[-1] not in kept:
        return False
    places = [i for i, p in enumerate(points) if p in kept]
    return all(
        distance(points[k], points[i], points[j]) <= TOLERANCE + 1e-9 for i, j in zip(places, places[1:]) for k in range(i + 1, j)
    )


def check(before, after):
    """All rules hold, and no single point more could go."""
    assert before.keys() == after.keys()
    before = {k: without_repeats(v) for k, v in before.items()}
    kept = {p for points in after.values() for p in points}
    lines_of = defaultdict(set)
    for k, points in before.items():
        assert after[k] == [p for p in points if p in kept]
        assert fits(points, kept)
        for p in points:
            lines_of[p].add(k)
    needless = 0
    for p in kept:
        rest = kept - {p}
        if all(fits(before[k], rest) for k in lines_of[p]):
            # Only a point between two equal ones may stay without need.
            needless += not any(a == c and b == p for k in lines_of[p] for a, b, c in zip(after[k], after[k][1:], after[k][2:]))
    assert needless == 0


def plain(rows):
    return {r.shape_id: [(p.x, p.y) for p in r.points] for r in rows}


def test_shapes_of_a_feed(spark):
    tables = data_dir("sf0.001")
    found = jobs.simplified_shapes(spark, tables)
    before, after = plain(jobs.build_lines_job(spark, tables).collect()), found.collect()
    assert found.columns == ["shape_id", "n_points", "points"] and all(r.n_points == len(r.points) for r in after)
    check(before, plain(after))
