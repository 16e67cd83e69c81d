"""Stage tables: sharing between build variants and resuming after a cut-off write."""

import pyarrow.parquet as pq
import pytest
from helpers import lines_df, shuffles
from pyspark.sql import functions as F

from transitnet.operators import topology as TP
from transitnet.operators.ids import dense_index
from transitnet.plans import network
from transitnet.plans.network import NetworkOptions, build_from_lines, stage_variant

TEXT = "0 0, 10 0, 20 0; 5 0.2, 5 8; 0 0, 10 0; 10 0, 10 -6, 20 -6"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_variants_share_earlier_stages(spark, out_dir):
    lines = lines_df(spark, TEXT)
    nearest = build_from_lines(spark, lines, out_dir)
    nearest.road_links()
    along = build_from_lines(spark, lines, out_dir, NetworkOptions(cut="along"))
    got = along.road_links()
    # Only the stages after the cut choice are computed; what they read is reused.
    assert sorted(along.store.computed) == ["road_links", "unique_segments"]
    assert {"links", "nodes", "node_links"} <= set(along.store.reused)
    assert along.stage_path("road_links") != nearest.stage_path("road_links")
    fresh = build_from_lines(spark, lines, f"{out_dir}/fresh", NetworkOptions(cut="along"), reuse=False)
    assert _rows(got) == _rows(fresh.road_links())


def test_changed_option_recomputes_dependent_stages(spark, out_dir):
    lines = lines_df(spark, TEXT)
    build_from_lines(spark, lines, out_dir).road_links()
    wider = build_from_lines(spark, lines, out_dir, NetworkOptions(snap_tolerance=0.3))
    wider.road_links()
    assert "links" in wider.store.reused
    assert "incidence" in wider.store.computed
    assert stage_variant("links", wider.opts) == stage_variant("links", NetworkOptions())
    assert stage_variant("incidence", wider.opts) != stage_variant("incidence", NetworkOptions())


def test_cut_off_stage_write_is_redone(spark, out_dir):
    lines = lines_df(spark, TEXT)
    first = build_from_lines(spark, lines, f"{out_dir}/clean")
    expected = _rows(first.road_links())

    # A write that stopped part way leaves files that were never published; here the partial
    # table is made up for the test: only the first link, with a wrong id.
    b = build_from_lines(spark, lines, out_dir)
    b.raw_links()
    partial = b.raw_links().limit(1).withColumn("link_id", F.lit(999).cast("long"))
    partial.write.parquet(b.stage_path("distinct_links") + "/cut-off")

    resumed = build_from_lines(spark, lines, out_dir)
    got = _rows(resumed.road_links())
    assert "raw_links" in resumed.store.reused
    assert "distinct_links" in resumed.store.computed
    assert got == expected


def test_one_member_of_an_exact_node_finds_its_links(spark, out_dir):
    build = build_from_lines(spark, lines_df(spark, TEXT), out_dir)
    ends, near = build.endpoints(), build.incidence()
    found = TP.node_links_exact(TP.collapse_nodes_exact(ends), near)
    assert _rows(found) == _rows(build.node_links()) == _rows(TP.node_links(TP.endpoint_nodes_exact(ends), near))
    assert not any("node_id" in columns or "link_id" in columns for columns in shuffles(found))


def test_marked_incidence_gives_node_links_without_a_shuffle(spark, out_dir):
    build = build_from_lines(spark, lines_df(spark, TEXT), out_dir)
    near = TP.points_near_links(build.nodes(), build.links())
    assert _rows(near.drop("names_node")) == _rows(build.incidence())
    written = near.localCheckpoint()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = TP.node_links_exact(build.nodes(), written)
        assert not shuffles(found) and _rows(found) == _rows(build.node_links())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


@pytest.mark.parametrize("few", [0, 10])
def test_dropped_links_keep_their_place(spark, out_dir, monkeypatch, few):
    monkeypatch.setattr(network, "FEW_DROPPED", few)
    lines = lines_df(spark, "0 0, 0.75 0; 20 0, 30 0")
    build = build_from_lines(spark, lines, out_dir, NetworkOptions(node_mode="cluster"))
    assert _rows(build.dropped_links()) == [(0, 1, 0.0, 0.0, 0.75, 0.0)]


def test_only_ids_are_shuffled_to_find_first_segments(spark, monkeypatch):
    columns = "link_id long, ordinal int, segment_id string, from_node long, to_node long, x1 double, y1 double, x2 double, y2 double"
    rows = [(5, 2, "5-2", 2, 1, 1.0, 0.0, 0.0, 0.0), (5, 1, "5-1", 1, 3, 0.0, 0.0, 4.0, 0.0), (4, 1, "4", 1, 2, 0.0, 0.0, 1.0, 0.0)]
    found = []
    monkeypatch.setattr(TP, "dense_index", lambda df, *rest: found.append(df) or dense_index(df, *rest))
    numbered = TP.distinct_segments(spark.createDataFrame(rows, columns))
    assert _rows(numbered) == [(0, *rows[2]), (1, *rows[1])]
    plan = found[0]._jdf.queryExecution().executedPlan().toString().split("\n")
    shuffled = [line for line in plan if "partial_min(" in line]
    assert shuffled and not any("x1" in line or "segment_id" in line for line in shuffled)


def test_cutting_along_links_gathers_their_nodes_once(spark, out_dir):
    build = build_from_lines(spark, lines_df(spark, TEXT), out_dir, NetworkOptions(cut="along"))
    pieces = build.segments()
    assert len(shuffles(pieces)) == 1
    found = {(r.x1, r.y1, r.x2, r.y2) for r in pieces.where("link_id = 0").collect()}
    assert found == {(0, 0, 5, 0.2), (5, 0.2, 10, 0)}


def test_stage_tables_are_compressed_with_zstd(spark, out_dir):
    build = build_from_lines(spark, lines_df(spark, TEXT), out_dir)
    files = [pq.ParquetFile(f.removeprefix("file://")) for f in build.links().inputFiles()]
    assert {f.metadata.row_group(0).column(0).compression for f in files if f.metadata.num_row_groups} == {"ZSTD"}
