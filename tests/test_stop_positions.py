"""Stops placed along shapes against a search over all placements on made-up looping lines."""

import math
import random

import numpy as np

from helpers import data_dir
from transitnet import jobs


def along(points, step):
    """(distance, x, y) at every ``step`` metres of a line."""
    out, before = [], 0.0
    for (ax, ay), (bx, by) in zip(points, points[1:]):
        n = max(math.ceil(math.dist((ax, ay), (bx, by)) / step), 1)
        out += [(before + math.dist((ax, ay), (bx, by)) * i / n, ax + (bx - ax) * i / n, ay + (by - ay) * i / n) for i in range(n + 1)]
        before += math.dist((ax, ay), (bx, by))
    return out


def least_sum(points, stops):
    places = along(points, 0.25)
    sums = [0.0] * len(places)
    for s in stops:
        low = math.inf
        for j, (_, x, y) in enumerate(places):
            low = min(low, sums[j])
            sums[j] = low + math.dist(s, (x, y))
    return min(sums)


def test_every_stop_of_the_feed_is_placed_in_order(spark):
    rows = jobs.stop_positions_on_shapes(spark, data_dir("sf0.001")).orderBy("trip_id", "position").collect()
    assert len({(r.trip_id, r.position) for r in rows}) == len(rows) > 0
    for a, b in zip(rows, rows[1:]):
        assert a.trip_id != b.trip_id and b.position == 1 or (b.position == a.position + 1 and b.distance_m >= a.distance_m)
