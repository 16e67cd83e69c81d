"""Service on the network against brute force over small networks that the tests build."""

import heapq
import math
import random

import pytest

from helpers import data_dir, lines_df
from transitnet import jobs
from transitnet.operators.crossings import join_crossings, unjoined_crossings
from transitnet.operators.reach import distance_to_sources
from transitnet.operators.service import links_per_route, road_nodes, route_counts, shapes_over_links, snap_stops
from transitnet.plans.network import build_from_lines
from transitnet.sources.street_lines import import_street_lines

ROADS = "new_id long, from_node long, to_node long, x1 double, y1 double, x2 double, y2 double"


def roads(spark, places, pairs):
    rows = [(i, a, b, *map(float, places[a]), *map(float, places[b])) for i, (a, b) in enumerate(pairs)]
    return spark.createDataFrame(rows, ROADS)


def grid(size, step=10):
    places = {size * i + j: (i * step, j * step) for i in range(size) for j in range(size)}
    pairs = [(a, b) for a in places for b in places if a < b and math.dist(places[a], places[b]) == step]
    return places, pairs


def test_routes_and_trips_of_each_link(spark, out_dir):
    build = build_from_lines(spark, lines_df(spark, "0 0, 10 0, 20 0; 20 0.25, 10 0.25, 0 0.25; 0 5, 10 5"), out_dir)
    found = shapes_over_links(build.road_links(), build.raw_links(), 0.5)
    trips = spark.createDataFrame(
        [(1, "000", "a"), (1, "001", "b"), (1, "001", "b"), (2, "001", "c"), (3, None, "d"), (3, "missing", "e")],
        "route_id long, shape_id string, trip_id string",
    )
    per_route = links_per_route(found, trips)
    assert sorted(tuple(r)[1:] for r in per_route.collect()) == [(1, 2, 2)] * 2 + [(2, 1, 1)] * 2
    counts = route_counts(build.road_links(), per_route)
    assert sorted(r.route_count for r in counts.collect()) == [0, 2, 2]


def test_pairs_of_links_and_shapes_are_not_shuffled(spark, capsys):
    road_links = roads(spark, {0: (0, 0), 1: (10, 0)}, [(0, 1)])
    shape_links = spark.createDataFrame([("a", 0.0, 0.0, 10.0, 0.0)] * 2, "shape_id string, x1 double, y1 double, x2 double, y2 double")
    found = shapes_over_links(road_links, shape_links, 0.5)
    assert [tuple(r) for r in found.collect()] == [(0, "a")]
    shapes_over_links(road_links, shape_links, 0.5).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_snapping_prefers_the_lowest_of_tied_nodes(spark):
    nodes = road_nodes(roads(spark, {7: (0, 0), 3: (20, 0.0), 5: (100, 0)}, [(7, 3), (3, 5)]))
    stops = spark.createDataFrame(
        [("tie", 10.0, 0.0), ("tie", 10.0, 0.0), ("left", 9.0, 0.0), ("edge", 130.0, 0.0), ("far", 130.5, 0.0), ("none", None, None)],
        "stop_id string, x double, y double",
    )
    got = sorted(tuple(r) for r in snap_stops(stops, nodes).collect())
    assert got == [("edge", 5, 30.0), ("far", None, None), ("left", 7, 9.0), ("none", None, None), ("tie", 3, 10.0), ("tie", 3, 10.0)]


@pytest.mark.parametrize("area", [25.0, 1000.0])
def test_distances_match_a_search_over_the_whole_graph(spark, area):
    places, pairs = grid(8)
    rng = random.Random(4)
    pairs = rng.sample(pairs, 75)
    starts = {0: "a", 37: "b", 999: "off the network"}
    best, queue = {}, [(0.0, n) for n in starts]
    while queue:
        so_far, node = heapq.heappop(queue)
        if node not in best:
            best[node] = so_far
            for a, b in pairs:
                if node in (a, b):
                    heapq.heappush(queue, (so_far + 10, a + b - node))
    sources = spark.createDataFrame(list(starts.items()), "node_id long, source string")
    got = distance_to_sources(roads(spark, places, pairs), sources, area).collect()
    ends = {n for pair in pairs for n in pair}
    assert {r.node_id: r.distance_m for r in got} == {n: best.get(n) for n in ends} and len(got) == len(ends)
    assert all((r.source is None) == (r.distance_m is None) for r in got)


def test_crossings_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(7)
    places = {i: (600000 + rng.uniform(0, 60), 4940000 + rng.uniform(0, 60)) for i in range(60)}
    pairs = [tuple(rng.sample(range(60), 2)) for _ in range(50)]

    def side(a, b, p):
        (ax, ay), (bx, by), (px, py) = places[a], places[b], places[p]
        return (bx - ax) * (py - ay) - (by - ay) * (px - ax)

    want = {
        (i, j) for i, (a, b) in enumerate(pairs) for j, (c, d) in enumerate(pairs)
        if i < j and not {a, b} & {c, d} and side(a, b, c) * side(a, b, d) < 0 and side(c, d, a) * side(c, d, b) < 0
    }
    got = unjoined_crossings(roads(spark, places, pairs)).collect()
    assert len(got) == len(want) > 20 and {(r.new_id, r.other_id) for r in got} == want


def test_touching_and_overlapping_links_do_not_cross(spark):
    places = {0: (0, 0), 1: (10, 0), 2: (5, 0), 3: (5, 9), 4: (2, 0), 5: (8, 0), 6: (3, -3), 7: (3, 3)}
    got = unjoined_crossings(roads(spark, places, [(0, 1), (2, 3), (4, 5), (6, 7)])).collect()
    assert sorted(tuple(r) for r in got) == [(0, 3, 3.0, 0.0), (2, 3, 3.0, 0.0)]


def test_joined_crossings_leave_none_and_keep_every_link_whole(spark):
    rng = random.Random(9)
    places = {i: (600000 + rng.uniform(0, 60), 4940000 + rng.uniform(0, 60)) for i in range(60)}
    # Three links through one point, one that ends half a millimetre past another, and one that crosses none.
    places |= {100: (600100, 4940000), 101: (600110, 4940010), 102: (600100, 4940010), 103: (600110, 4940000), 104: (600105, 4939990), 105: (600105, 4940020)}
    places |= {110: (600200, 4940000), 111: (600210, 4940000), 112: (600205, 4940009), 113: (600205, 4939999.9995), 120: (0, 0), 121: (5, 0)}
    pairs = [tuple(rng.sample(range(60), 2)) for _ in range(40)] + [(100, 101), (102, 103), (104, 105), (110, 111), (112, 113), (120, 121)]
    given = roads(spark, places, pairs)
    joined = join_crossings(given)
    pieces = sorted(joined.collect(), key=lambda r: (r.link_id, r.ordinal))
    assert unjoined_crossings(joined.withColumnRenamed("link_id", "parent").selectExpr("monotonically_increasing_id() new_id", "*")).isEmpty()
    known = dict(places)
    for i, (a, b) in enumerate(pairs):
        own = [r for r in pieces if r.link_id == i]
        assert [r.ordinal for r in own] == list(range(1, len(own) + 1)) and (own[0].from_node, own[-1].to_node) == (a, b)
        assert all(r.to_node == s.from_node for r, s in zip(own, own[1:]))
        assert sum(math.dist((r.x1, r.y1), (r.x2, r.y2)) for r in own) == pytest.approx(math.dist(places[a], places[b]), abs=1e-6)
        for r in own:
            assert known.setdefault(r.from_node, (r.x1, r.y1)) == (r.x1, r.y1) and known.setdefault(r.to_node, (r.x2, r.y2)) == (r.x2, r.y2)
    assert len({r.to_node for r in pieces if r.link_id in (40, 41, 42)} - {101, 103, 105}) == 1
    assert [r.to_node for r in pieces if r.link_id == 43] == [113, 111] and [r.link_id for r in pieces].count(44) == [r.link_id for r in pieces].count(45) == 1


def test_route_counts_can_be_imported_again(spark):
    d = data_dir("sf0.001")
    counts = jobs.link_route_counts(spark, d)
    layer = counts.selectExpr("new_id line_id", "route_count", "link_geom geom_wkt")
    imported, quarantine = import_street_lines(layer)
    assert quarantine.isEmpty() and jobs.build_road_network(spark, d).count() == counts.count()
    assert imported.select("link_id", "route_count").exceptAll(counts.select("new_id", "route_count")).isEmpty()
    assert imported.count() == counts.count()


def test_both_ends_of_a_link_are_reached_alike(spark):
    d = data_dir("sf0.001")
    reached = {r.node_id: r.distance_m for r in jobs.road_distance_to_stop(spark, d).collect()}
    assert any(v == 0 for v in reached.values())
    for r in jobs.road_network_along(spark, d).collect():
        a, b = reached[r.from_node], reached[r.to_node]
        assert (a is None) == (b is None)
        assert a is None or abs(a - b) <= math.dist((r.x1, r.y1), (r.x2, r.y2)) + 1e-6
