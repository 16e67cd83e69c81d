"""Sewing lines into chains where exactly two line ends meet."""

from collections import Counter

from pyspark.sql import functions as F

from helpers import lines_df
from transitnet.operators.merge import merge_lines


def _merged(spark, text):
    rows = merge_lines(lines_df(spark, text)).collect()
    return sorted((r.line_id, r.n_lines, [(p.x, p.y) for p in r.points]) for r in rows)


def test_two_lines_meeting_end_to_end(spark):
    assert _merged(spark, "0 0, 1 0; 2 0, 1 0") == [("000", 2, [(0.0, 0.0), (1.0, 0.0), (2.0, 0.0)])]


def test_three_ends_do_not_join(spark):
    assert [r[1] for r in _merged(spark, "0 0, 1 0; 1 0, 2 0; 1 0, 1 1")] == [1, 1, 1]


def test_ring_starts_at_lowest_line(spark):
    got = _merged(spark, "0 0, 1 0; 1 0, 1 1; 1 1, 0 0")
    assert got == [("000", 3, [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 0.0)])]


def test_chain_runs_in_lowest_line_direction(spark):
    # Line 000 sits in the middle of the chain; 001 runs against it and is reversed.
    got = _merged(spark, "5 0, 10 0; 5 0, 0 0; 10 0, 15 0")
    assert got == [("000", 3, [(0.0, 0.0), (5.0, 0.0), (10.0, 0.0), (15.0, 0.0)])]


def test_repeated_points_and_closed_single_line(spark):
    got = _merged(spark, "0 0, 0 0, 1 0; 5 5, 6 5, 6 6, 5 5; 9 9, 9 9")
    assert got == [
        ("000", 1, [(0.0, 0.0), (1.0, 0.0)]),
        ("001", 1, [(5.0, 5.0), (6.0, 5.0), (6.0, 6.0), (5.0, 5.0)]),
    ]


def test_merge_keeps_every_undirected_link(spark):
    text = "0 0, 1 0; 2 0, 1 0; 2 0, 2 1, 3 1; 3 1, 4 1; 3 1, 3 2; 7 7, 8 8, 7 7; 9 0, 10 0"
    lines = lines_df(spark, text)

    def links(rows):
        out = Counter()
        for pts in rows:
            for a, b in zip(pts, pts[1:]):
                if a != b:
                    out[frozenset((a, b))] += 1
        return out

    before = links([[(p.x, p.y) for p in r.points] for r in lines.collect()])
    after = links([[(p.x, p.y) for p in r.points] for r in merge_lines(lines).collect()])
    assert before == after
    assert merge_lines(lines).agg(F.sum("n_lines")).first()[0] == lines.count()
