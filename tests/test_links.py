"""Near-duplicate pairs and component sizes against brute force."""

import math
import random

import pytest
from helpers import shuffles
from transitnet.operators.links import drop_near_duplicates, near_duplicate_pairs, near_duplicate_survivors

LINKS = "link_id long, x1 double, y1 double, x2 double, y2 double"


def _links(spark, midpoints):
    return spark.createDataFrame([(i, x - 1, y, x + 1, y) for i, (x, y) in enumerate(midpoints)], LINKS)


def _brute_force(links):
    mids = [(r.link_id, (r.x1 + r.x2) / 2, (r.y1 + r.y2) / 2) for r in links.orderBy("link_id").collect()]
    found = {}
    for i, x, y in mids:
        for j, u, v in mids[:i]:
            if (u - x) * (u - x) + (v - y) * (v - y) <= 0.25:
                found[i] = (j, math.sqrt((u - x) * (u - x) + (v - y) * (v - y)))
                break
    return found


def _spots(order):
    """Two dense spots 0.45 m apart and scattered links; ``order`` says how ids follow the position."""
    rnd = random.Random(3)
    dense = [(600000 + s * 0.45 + rnd.uniform(0, 0.3), 5030000 + rnd.uniform(0, 0.3)) for s in (0, 1) for _ in range(150)]
    wide = [(600000 + rnd.uniform(-3, 3), 5030000 + rnd.uniform(-3, 3)) for _ in range(150)]
    exact = [(600010.0, 5030000.0), (600010.5, 5030000.0), (600010.5, 5030000.0), (600011.0, 5030000.0)]
    points = dense + wide + exact
    if order == "mixed":
        rnd.shuffle(points)
    return points if order != "falling" else points[::-1]


@pytest.mark.parametrize("order", ["rising", "falling", "mixed"])
def test_pairs_match_brute_force(spark, order):
    links = _links(spark, _spots(order))
    expected = _brute_force(links)
    got = {r.link_id: (r.by_link_id, r.distance) for r in near_duplicate_pairs(links).collect()}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in expected.items()}
    assert all(abs(got[k][1] - expected[k][1]) < 1e-9 for k in got)
    kept = {r.link_id for r in near_duplicate_survivors(links).collect()}
    assert kept == set(range(links.count())) - set(expected)


def test_links_are_shuffled_once_to_find_survivors(spark):
    # Two midpoints on either side of a multiple of 32 m, where areas meet, and a third out of reach.
    links = _links(spark, [(32.1, 63.9), (31.9, 64.1), (31.5, 64.4)])
    kept = drop_near_duplicates(links)
    assert sorted(map(tuple, kept.collect())) == [(0, 31.1, 63.9, 33.1, 63.9), (2, 30.5, 64.4, 32.5, 64.4)]
    assert len(shuffles(kept)) == 1
