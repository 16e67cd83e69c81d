"""Small planar networks whose stage counts are worked out by hand."""

import pytest
from pyspark.sql import functions as F

from helpers import lines_df, shuffles
from transitnet.operators.topology import cut_links_nearest
from transitnet.plans.network import NetworkOptions, build_from_lines

# (name, lines, raw links, distinct links, survivors, nodes, road links)
CASES = [
    ("copies", "0 0, 10 0; 0 0, 10 0; 10 0, 0 0", 3, 2, 1, 2, 1),
    ("chain", "0 0, 10 0; 0 0.375, 10 0.375; 0 0.75, 10 0.75", 3, 3, 1, 2, 1),
    ("midpoint crossing", "-5 0, 5 0; 0 -5, 0 5", 2, 2, 1, 2, 1),
    ("other crossing", "0 0, 10 0; 3 -2, 3 8", 2, 2, 2, 4, 2),
    ("t junction", "0 0, 10 0; 4 0.25, 4 8", 2, 2, 2, 4, 3),
    ("near miss", "0 0, 10 0; 4 0.5, 4 8", 2, 2, 2, 4, 2),
    ("gap", "0 0, 11 0; 1 0, 1 5; 10 0, 10 5", 3, 3, 3, 6, 4),
    ("tie", "0 0, 10 0; 1 0, 1 5; 5 0, 5 5; 9 0, 9 5", 4, 4, 4, 8, 6),
    ("close ends", "0 0, 10 0; 10.75 0, 20 0", 2, 2, 2, 4, 2),
    ("overlap", "0 0, 10 0; 0 0, 4 0, 10 0", 3, 3, 3, 3, 2),
    ("degenerate", "0 0, 0 0, 10 0; 50 50, 50 50", 1, 1, 1, 2, 1),
]


@pytest.mark.parametrize("name,text,raw,distinct,surv,nodes,road", CASES, ids=[c[0] for c in CASES])
def test_stage_counts(spark, out_dir, name, text, raw, distinct, surv, nodes, road):
    b = build_from_lines(spark, lines_df(spark, text), out_dir)
    got = (
        b.raw_links().count(),
        b.distinct_links().count(),
        b.links().count(),
        b.nodes().count(),
        b.road_links().count(),
    )
    assert got == (raw, distinct, surv, nodes, road)
    r = b.road_links()
    assert r.where(F.col("from_node") == F.col("to_node")).count() == 0
    pairs = r.select(F.least("from_node", "to_node").alias("a"), F.greatest("from_node", "to_node").alias("b"))
    assert pairs.distinct().count() == r.count()
    ids = sorted(x[0] for x in r.select("new_id").collect())
    assert ids == list(range(len(ids)))


@pytest.mark.parametrize("text,expected", [
    ("0 0, 11 0; 1 0, 1 5; 10 0, 10 5", 5),
    ("0 0, 10 0; 1 0, 1 5; 5 0, 5 5; 9 0, 9 5", 7),
])
def test_along_connects_every_node(spark, out_dir, text, expected):
    b = build_from_lines(spark, lines_df(spark, text), out_dir, NetworkOptions(cut="along"))
    assert b.road_links().count() == expected


def test_t_junction_labels(spark, out_dir):
    b = build_from_lines(spark, lines_df(spark, "0 0, 10 0; 4 0.25, 4 8"), out_dir)
    labels = sorted(r[0] for r in b.road_links().select("segment_id").collect())
    assert labels == ["0-1", "0-2", "1"]
    # The cut link bends through the other link's end point.
    bent = b.road_links().where(F.col("link_id") == 0).where((F.col("x2") == 4.0) & (F.col("y2") == 0.25))
    assert bent.count() == 2


def test_tie_goes_to_lower_node(spark, out_dir):
    b = build_from_lines(spark, lines_df(spark, "0 0, 10 0; 1 0, 1 5; 5 0, 5 5; 9 0, 9 5"), out_dir)
    nodes = {(r.x, r.y): r.node_id for r in b.nodes().collect()}
    seg = b.segments().where(F.col("link_id") == 0).collect()
    pairs = {frozenset((s.from_node, s.to_node)) for s in seg}
    # (5 0) is equally far from (1 0) and (9 0); it pairs with (1 0), the lower node id.
    assert frozenset((nodes[(5.0, 0.0)], nodes[(1.0, 0.0)])) in pairs
    assert nodes[(1.0, 0.0)] < nodes[(9.0, 0.0)]


def test_cluster_close_ends(spark, out_dir):
    b = build_from_lines(spark, lines_df(spark, "0 0, 10 0; 10.75 0, 20 0"), out_dir, NetworkOptions(node_mode="cluster"))
    nodes = b.nodes().collect()
    assert len(nodes) == 3
    assert any(abs(n.x - 10.375) < 1e-9 and n.y == 0.0 for n in nodes)
    labels = {r.endpoint_id: r.cluster_id for r in b.endpoint_clusters().collect()}
    assert sum(1 for v in labels.values() if v is None) == 2


def test_cluster_short_link_dropped(spark, out_dir):
    b = build_from_lines(spark, lines_df(spark, "0 0, 0.75 0"), out_dir, NetworkOptions(node_mode="cluster"))
    assert b.nodes().count() == 1
    dropped = b.dropped_links().collect()
    assert [(d.link_id, d.n_nodes) for d in dropped] == [(0, 1)]
    assert b.road_links().count() == 0


def test_nodes_of_a_link_are_shuffled_once_to_cut_it(spark):
    nodes = spark.createDataFrame([(1, 0.0, 0.0), (2, 10.0, 0.0), (3, 4.0, 0.0), (4, 5.0, 0.0)], "node_id long, x double, y double")
    near = spark.createDataFrame([(7, n) for n in (1, 2, 3, 4)] + [(8, 2), (8, 1), (9, 3)], "link_id long, node_id long")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pieces = cut_links_nearest(near, nodes)
        # Both tables by node, then once by link.
        assert len(shuffles(pieces)) == 3
        got = sorted((r.link_id, r.ordinal, r.from_node, r.to_node, r.x1, r.x2) for r in pieces.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert got == [(7, 1, 1, 3, 0.0, 4.0), (7, 2, 2, 4, 10.0, 5.0), (7, 3, 3, 4, 4.0, 5.0), (8, 1, 1, 2, 0.0, 10.0)]
