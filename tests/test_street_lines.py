"""The external street line layer: WKT parsing, validation and import."""

import json

from transitnet.plans.network import build_from_lines
from transitnet.sources.street_lines import import_line_features, import_street_lines, parse_street_lines, read_line_features

SCHEMA = "line_id bigint, route_count int, geom_wkt string"


def test_parse(spark):
    rows = [
        (1, 3, "LINESTRING (1 2, 3.5 4)"),
        (2, None, "linestring(1 2,3 4, 5 6)"),
        (3, 1, "LINESTRING EMPTY"),
        (4, 1, "LINESTRING (1 2)"),
        (5, 1, None),
        (6, 1, "POINT (1 2)"),
        (7, 1, "LINESTRING (1 2, x 4)"),
        (8, 1, "  LineString ( 600000.123456 5030000.1 ,600100 5030000 )  "),
    ]
    got = {r.line_id: r for r in parse_street_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [(p.x, p.y) for p in got[1].points] == [(1.0, 2.0), (3.5, 4.0)] and got[1].valid
    assert got[2].n_points == 3 and got[2].valid and got[2].route_count is None
    assert got[3].points == [] and got[3].n_points == 0 and not got[3].valid
    assert got[4].n_points == 1 and not got[4].valid
    for k in (5, 6, 7):
        assert got[k].points is None and got[k].n_points == 0 and not got[k].valid
    assert got[8].valid and got[8].points[0].x == 600000.123456


def test_import_rejects_and_drops_closed(spark):
    rows = [
        (1, 3, "LINESTRING (0 0, 10 0)"),
        (2, 1, "LINESTRING (0 0, 10 0, 10 10, 0 0)"),
        (3, 1, "LINESTRING (0 0, 5 0)"),
        (3, 1, "LINESTRING (0 1, 5 1)"),
        (None, 1, "LINESTRING (0 2, 5 2)"),
        (4, 1, "LINESTRING EMPTY"),
        (5, None, "LINESTRING (0 5, 5 5)"),
    ]
    imported, quarantine = import_street_lines(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.link_id, r.route_count) for r in imported.collect()) == [(1, 3), (5, None)]
    reasons = sorted((r.line_id if r.line_id is not None else -1, r.reason) for r in quarantine.collect())
    assert reasons == [(-1, "null_id"), (3, "repeated_id"), (3, "repeated_id"), (4, "invalid_geometry")]


def test_geojson_lines_become_a_network(spark, out_dir):
    def feature(kind, coordinates, **properties):
        return json.dumps({"type": "Feature", "geometry": {"type": kind, "coordinates": coordinates}, "properties": properties})

    rows = [
        feature("LineString", [[20, 0], [30, 0], [30, 10]], link_id=7),
        feature("MultiLineString", [[[0, 0], [10, 0]], [[10, 0, 5], [20, 0, 5]]], link_id=3),
        feature("Point", [1, 2], link_id=1),
        feature("LineString", [[1, 2]], link_id=2),
        feature("LineString", [[1, 2], [None, 3]], link_id=2),
        "",
        "no feature",
    ]
    with open(f"{out_dir}/lines.geojson", "w", encoding="utf-8") as fh:
        fh.write("\n".join(rows))
    lines = read_line_features(spark, f"{out_dir}/lines.geojson")
    got = [(r.line_id, r.feature_id, [tuple(p) for p in r.points]) for r in lines.orderBy("line_id").collect()]
    assert got == [(0, 3, [(0, 0), (10, 0)]), (1, 3, [(10, 0), (20, 0)]), (2, 7, [(20, 0), (30, 0), (30, 10)])]
    links = build_from_lines(spark, lines, f"{out_dir}/network", key="line_id").road_links()
    ends = sorted((r.x1, r.y1, r.x2, r.y2) for r in links.collect())
    assert ends == [(0, 0, 10, 0), (10, 0, 20, 0), (20, 0, 30, 0), (30, 0, 30, 10)]


def test_geojson_import_keeps_what_it_rejects(spark, out_dir):
    rows = [
        '{"type":"Feature","properties":{"link_id":1},"geometry":{"type":"MultiLineString","coordinates":[[[0,0],[9.5,0]],[[0,0],[9.5,0]],[[1,1]]]}}',
        '{ "geometry": {"coordinates": [[0, 0], [5, 0], [0, 0]], "type": "LineString"}, "properties": {"link_id": 2} }',
        '{"type":"Feature","properties":{"link_id":null},"geometry":{"type":"LineString","coordinates":[[0,0],[1,0]]}}',
        '{"type":"Feature","properties":{"link_id":4},"geometry":null}',
    ]
    with open(f"{out_dir}/lines.geojson", "w", encoding="utf-8") as fh:
        fh.write("\n".join(rows))
    imported, quarantine = import_line_features(spark, f"{out_dir}/lines.geojson")
    assert [(r.link_id, r.n_points, [tuple(p) for p in r.points]) for r in imported.collect()] == [(1, 2, [(0, 0), (9.5, 0)])] * 2
    rejected = sorted((r.feature, r.part, r.reason) for r in quarantine.collect())
    assert rejected == sorted([(rows[0], 2, "invalid_geometry"), (rows[2], 0, "null_id"), (rows[3], None, "invalid_geometry")])
