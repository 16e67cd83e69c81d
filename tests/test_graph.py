"""Connected components, density clustering, dense ids and the grid distance join against
brute force on small generated inputs."""

import math
import random

import numpy as np

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from transitnet.operators.clustering import cluster_points
from transitnet.functions.geometry import with_morton_key
from transitnet.operators import components
from transitnet.operators.components import _local_minimum_labels, component_labels
from transitnet.operators.ids import compact_index, dense_index
from transitnet.operators.spatial import points_near_segments

SLOW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comp.values() for n in members}


@SLOW
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), min_size=1, max_size=60))
def test_components_match_union_find(spark, edges):
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in component_labels(df).collect()}
    nodes = {n for e in edges for n in e}
    assert got == _union_find(nodes, edges)


def test_components_on_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(0, 3000)]
    random.Random(1).shuffle(edges)
    df = spark.createDataFrame(edges, "src long, dst long")
    comps = component_labels(df).groupBy("component").count().collect()
    assert [(r.component, r["count"]) for r in comps] == [(0, 3001)]


def test_few_roots_are_joined_up_without_rounds(spark, monkeypatch):
    edges = [(0, i) for i in range(1, 200)] + [(i, i + 1) for i in range(300, 400)]
    df = spark.createDataFrame(edges, "src long, dst long")
    with monkeypatch.context() as patch:
        patch.setattr(components, "_large_star", None)
        found = sorted(tuple(r) for r in component_labels(df).collect())
    assert found == sorted(_union_find({n for e in edges for n in e}, edges).items())
    # The rounds for graphs whose roots don't fit in one task give the same.
    monkeypatch.setattr(components, "FEW_EDGES", 0)
    assert sorted(tuple(r) for r in component_labels(df).collect()) == found


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 60), st.integers(0, 60)), min_size=1, max_size=120))
def test_task_contraction_gives_lowest_reachable_node(edges):
    u = np.array([a for a, _ in edges], dtype=np.int64)
    v = np.array([b for _, b in edges], dtype=np.int64)
    nodes, lab = _local_minimum_labels(u, v)
    expected = _union_find({n for e in edges for n in e}, edges)
    assert {int(n): int(nodes[i]) for n, i in zip(nodes, lab)} == expected


def test_components_with_area_locality(spark):
    # Two interleaved chains whose ids jump around, placed along two rows of points, plus
    # an isolated self-loop and a repeated edge.
    rng = random.Random(7)
    ids_a = rng.sample(range(10_000), 400)
    ids_b = rng.sample(range(10_000, 20_000), 300)
    rows = [(ids_a[i], ids_a[i + 1], float(i), 0.0) for i in range(len(ids_a) - 1)]
    rows += [(ids_b[i], ids_b[i + 1], float(i), 500.0) for i in range(len(ids_b) - 1)]
    rows += [(99_999, 99_999, 0.0, 0.0), (ids_a[0], ids_a[1], 0.0, 0.0)]
    df = with_morton_key(spark.createDataFrame(rows, "src long, dst long, x double, y double"), "x", "y", 8.0, "k")
    got = {r.node: r.component for r in component_labels(df, locality="k").collect()}
    expected = _union_find({n for r in rows for n in r[:2]}, [r[:2] for r in rows])
    assert got == expected


def test_morton_key_interleaves_cells(spark):
    df = spark.createDataFrame([(0.5, 0.5), (1.5, 0.5), (0.5, 1.5), (1.5, 1.5), (2.5, 0.5)], "x double, y double")
    keys = [r.k for r in with_morton_key(df, "x", "y", 1.0, "k").collect()]
    assert keys == [0, 1, 2, 3, 4]


def _dbscan(points, eps, min_points):
    ids = [p[0] for p in points]
    nb = {i: [j for j, x2, y2 in points if (x2 - x) ** 2 + (y2 - y) ** 2 <= eps * eps] for i, x, y in points}
    core = {i for i in ids if len(nb[i]) >= min_points}
    edges = [(i, j) for i in core for j in nb[i] if j in core]
    comp = _union_find(core, edges)
    out = {}
    for i in ids:
        if i in core:
            out[i] = comp[i]
        else:
            labels = [comp[j] for j in nb[i] if j in core]
            out[i] = min(labels) if labels else None
    return out


@pytest.mark.parametrize("min_points", [2, 3])
def test_clustering_matches_brute_force(spark, min_points):
    rng = random.Random(7 + min_points)
    pts = []
    for i in range(1, 260):
        if i > 1 and rng.random() < 0.15:
            _, x, y = pts[rng.randrange(len(pts))]
        else:
            x, y = round(rng.uniform(0, 12), 2), round(rng.uniform(0, 12), 2)
        pts.append((i, x, y))
    df = spark.createDataFrame(pts, "endpoint_id long, x double, y double")
    got = {r.endpoint_id: r.cluster_id for r in cluster_points(df, "endpoint_id", 1.0, min_points).collect()}
    assert got == _dbscan(pts, 1.0, min_points)


def test_only_stars_leave_the_areas_of_a_dense_place(spark, monkeypatch):
    seen = []

    def counted(edges):
        seen.append(edges.count())
        return component_labels(edges)

    monkeypatch.setattr("transitnet.operators.clustering.component_labels", counted)
    # 400 places in a square of 2 m, which have more than 10,000 pairs of neighbours in different cells.
    pts = [(i, 64.0 + i % 20 / 10, 64.0 + i // 20 / 10) for i in range(400)]
    df = spark.createDataFrame(pts, "endpoint_id long, x double, y double")
    assert {r.cluster_id for r in cluster_points(df).collect()} == {0}
    assert seen[0] <= 4 * len(pts)


@SLOW
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(-3, 3)), min_size=1, max_size=80), st.integers(1, 7))
def test_dense_index_is_rank(spark, keys, parts):
    rows = [(a, b, i) for i, (a, b) in enumerate(keys)]
    df = spark.createDataFrame(rows, "a int, b int, i int").repartition(parts)
    got = sorted((r.a, r.b, r.id) for r in dense_index(df, ["a", "b"], num_partitions=parts).collect())
    assert [g[2] for g in got] == list(range(len(rows)))
    assert [g[:2] for g in got] == sorted(keys)


@pytest.mark.parametrize("cell", [0.7, 5.0, 64.0])
def test_grid_join_matches_brute_force(spark, cell):
    rng = random.Random(int(cell * 10))
    segs = []
    for i in range(60):
        x1, y1 = rng.uniform(0, 40), rng.uniform(0, 40)
        kind = i % 3
        if kind == 0:
            x2, y2 = x1 + rng.uniform(-30, 30), y1 + rng.uniform(-30, 30)
        elif kind == 1:
            x2, y2 = x1, y1 + rng.uniform(1, 30)
        else:
            x2, y2 = x1 + rng.uniform(1, 30), y1
        segs.append((i, x1, y1, x2, y2))
    pts = [(j, rng.uniform(-1, 60), rng.uniform(-1, 60)) for j in range(400)]
    # Points placed exactly on segments, at their ends, and just inside and outside 0.4.
    for i, x1, y1, x2, y2 in segs[:20]:
        L = math.hypot(x2 - x1, y2 - y1)
        nx, ny = -(y2 - y1) / L, (x2 - x1) / L
        mx, my = (x1 + x2) / 2, (y1 + y2) / 2
        pts += [(len(pts), x1, y1), (len(pts) + 1, mx + 0.39 * nx, my + 0.39 * ny), (len(pts) + 2, mx + 0.41 * nx, my + 0.41 * ny)]
    sdf = spark.createDataFrame(segs, "link_id long, x1 double, y1 double, x2 double, y2 double")
    pdf = spark.createDataFrame(pts, "endpoint_id long, x double, y double")
    got = {(r.endpoint_id, r.link_id) for r in points_near_segments(pdf, sdf, 0.4, cell_size=cell).collect()}

    def dist(px, py, x1, y1, x2, y2):
        dx, dy = x2 - x1, y2 - y1
        t = max(0.0, min(1.0, ((px - x1) * dx + (py - y1) * dy) / (dx * dx + dy * dy)))
        return math.hypot(x1 + t * dx - px, y1 + t * dy - py)

    expected = {(p[0], s[0]) for p in pts for s in segs if dist(p[1], p[2], *s[1:]) <= 0.4}
    assert got == expected
    assert len(expected) > 40


@SLOW
@given(st.sets(st.integers(0, 5000), max_size=80), st.integers(1, 6))
def test_compact_index_ranks_a_sparse_numbering(spark, values, bits):
    df = spark.createDataFrame([(v,) for v in values], "g long")
    got = sorted((r.g, r.id) for r in compact_index(df, "g", "id", bucket_bits=bits).collect())
    assert got == [(v, i) for i, v in enumerate(sorted(values))]


def test_components_of_no_edges_and_self_loops_only(spark):
    empty = spark.createDataFrame([], "src long, dst long")
    assert component_labels(empty).count() == 0
    loops = spark.createDataFrame([(5, 5), (2, 2), (5, 5)], "src long, dst long")
    assert sorted(tuple(r) for r in component_labels(loops).collect()) == [(2, 2), (5, 5)]
