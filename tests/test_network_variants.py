"""Networks built from chosen, merged or imported lines equal the reference build on the same points."""

from collections import Counter

import pytest

from compare import assert_same_rows, duck
from helpers import data_dir
from transitnet import jobs
from transitnet.reference_sql import network_sql

POINTS = "posexplode(points) AS (shape_pt_sequence, p)"


def bus_points(spark, d):
    routes, trips = jobs._t(spark, d, "routes").where("route_type = 3"), jobs._t(spark, d, "trips")
    return jobs.project_shapes(spark, d).join(trips.join(routes, "route_id").select("shape_id").distinct(), "shape_id", "left_semi")


def merged_points(spark, d):
    lines = jobs.merge_lines(spark, d)
    return lines.selectExpr("line_id AS shape_id", POINTS).selectExpr("shape_id", "shape_pt_sequence", "p.x", "p.y")


def street_points(spark, d):
    lines = jobs.import_street_lines(spark, d)
    return lines.selectExpr("link_id AS shape_id", POINTS).selectExpr("shape_id", "shape_pt_sequence", "p.x", "p.y")


@pytest.mark.parametrize(
    "job,points",
    [(jobs.bus_road_network, bus_points), (jobs.merged_road_network, merged_points), (jobs.street_lines_road_network, street_points)],
    ids=["bus", "merged", "street lines"],
)
def test_variant_matches_reference_build(spark, job, points):
    d = data_dir("sf0.001")
    con = duck(d)
    con.register("given", points(spark, d).toPandas())
    con.execute("CREATE TABLE projected_shapes AS SELECT * FROM given")
    columns = ["new_id", "link_id", "segment_id", "from_node", "to_node", "x1", "y1", "x2", "y2"]
    expected = con.execute(f"SELECT {', '.join(columns)} FROM ({network_sql('distinct_segments', projected_table=True)})").fetchall()
    assert len(expected) > 50
    assert_same_rows(job(spark, d).select(*columns).collect(), expected, columns)


def test_length_quantiles_have_nearly_the_right_rank(spark):
    d = data_dir("odd")
    lengths = sorted(r[0] for r in jobs.chop_lines(spark, d).selectExpr("sqrt((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1))").collect())
    found = jobs.link_length_quantiles(spark, d).collect()
    assert sorted(r.q for r in found) == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    for r in found:
        below, up_to = sum(v < r.length_m - 1e-9 for v in lengths), sum(v <= r.length_m + 1e-9 for v in lengths)
        assert r.links == len(lengths) and up_to > below
        assert below - 0.01 * r.links <= r.q * r.links <= up_to + 0.01 * r.links


def test_streamed_points_equal_projected_ones(spark):
    d = data_dir("sf0.001")
    streamed, whole = jobs.stream_project_shapes(spark, d), jobs.project_shapes(spark, d)
    assert Counter(map(tuple, streamed.select(*whole.columns).collect())) == Counter(map(tuple, whole.collect()))
