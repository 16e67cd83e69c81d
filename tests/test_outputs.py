"""Exported layers, projected stops and ordered lines hold the values they should."""

import json

import pytest

from helpers import data_dir
from transitnet import jobs
from transitnet.operators.geometry_build import project_shapes, project_stops
from transitnet.operators.lines import build_lines


def test_stops_are_projected_like_shape_points(spark):
    stops = jobs._t(spark, data_dir("odd"), "stops")
    as_shapes = stops.selectExpr("stop_id shape_id", "stop_lat shape_pt_lat", "stop_lon shape_pt_lon", "1 shape_pt_sequence")
    inside = as_shapes.where("shape_pt_lon between -84 and -66 and shape_pt_lat between 0 and 84")
    got = project_stops(stops)
    assert sorted(map(tuple, got.where("x is not null").collect())) == sorted((r.shape_id, r.x, r.y) for r in project_shapes(inside).collect())
    assert got.count() == stops.where("stop_lat is not null and stop_lon is not null").count() > got.where("x is not null").count()


def test_lines_order_their_points_and_keep_repeats(spark):
    rows = [("a", 10, 2.0, 1.0), ("a", 2, 9.0, 9.0), ("a", 10, 1.0, 5.0), ("a", 2, 9.0, 9.0), ("a", None, 0.0, 0.0), ("b", None, 1.0, 1.0), ("A", 1, 3.0, 3.0)]
    lines = build_lines(spark.createDataFrame(rows, "shape_id string, shape_pt_sequence int, x double, y double")).collect()
    assert {r.shape_id: (r.n_points, [tuple(p) for p in r.points]) for r in lines} == {
        "a": (4, [(9, 9), (9, 9), (1, 5), (2, 1)]), "A": (1, [(3, 3)]),
    }
