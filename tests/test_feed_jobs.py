"""Jobs on small made-up feeds: streams over files and folders, safe writes, times, headways."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitnet import jobs
from transitnet.operators.lines import BLOCK_BITS, chop_point_rows
from transitnet.operators.timetable import frequency_departures, stop_service_by_date
from transitnet.sources.versions import published
from transitnet.streaming import ingest

STOP_TIMES = "trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence int"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("parts", [1, 5])
def test_stream_reads_file_and_folder_tables_once(spark, out_dir, parts):
    made = [(f"t{i}", "08:00:00", "08:00:30" if i % 4 else "8:0", "s", i) for i in range(40)]
    path = f"{out_dir}/stop_times.parquet"
    spark.createDataFrame(made, STOP_TIMES).repartition(parts).write.parquet(path)
    if parts == 1:
        files = spark.read.parquet(path).inputFiles()
        path = files[0]
    schema = T._parse_datatype_string(STOP_TIMES)
    for _ in range(2):  # the second run finds nothing new
        stream = ingest.read_table_stream(spark, path, schema, max_files=2)
        sink, quarantine = ingest.stream_stop_times(spark, stream, f"{out_dir}/out")
        assert sorted(r.stop_sequence for r in sink.collect()) == [i for i in range(40) if i % 4]
        assert quarantine.count() == 10


def test_long_line_is_chopped_across_blocks(spark):
    n = (1 << BLOCK_BITS) + 10
    points = spark.range(n).select(F.lit("b").alias("shape_id"), F.col("id").cast("int").alias("shape_pt_sequence"),
                                   F.col("id").cast("double").alias("x"), F.lit(0.0).alias("y"))
    short = spark.createDataFrame([("a", 5, 1.0, 1.0), ("a", 7, 1.0, 1.0), ("a", 9, 2.0, 1.0), ("c", 1, 0.0, 0.0)], points.schema)
    links = chop_point_rows(points.unionByName(short)).collect()
    assert [tuple(r) for r in links if r.shape_id != "b"] == [("a", 1, 1.0, 1.0, 2.0, 1.0)]
    assert sorted((r.pos, r.x1, r.x2) for r in links if r.shape_id == "b") == [(i, float(i), float(i + 1)) for i in range(n - 1)]


def test_links_are_numbered_where_their_points_lie(spark, capsys):
    # Three lines over four partitions, with a repeated point on each and a row without a key.
    made = [(key, i, float(i - (i == 3)), 0.0) for key, n in (("a", 2), ("b", 60), ("c", 9)) for i in range(n)] + [(None, 1, 0.0, 0.0)]
    points = spark.createDataFrame(made, "shape_id string, shape_pt_sequence int, x double, y double").repartition(3)
    links = chop_point_rows(points, number="link_id")
    want = [(key, i, float(i - (i == 3)), float(i + 1 - (i == 2))) for key, n in (("a", 2), ("b", 60), ("c", 9)) for i in range(n - 1) if i != 2]
    assert sorted((r.link_id, r.shape_id, r.pos, r.x1, r.x2) for r in links.collect()) == [(i, *row) for i, row in enumerate(want)]
    links.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out


def feed(spark):
    trips = spark.createDataFrame([("t1", 1, "wk"), ("t2", 1, "wk"), ("t3", 2, "wk")], "trip_id string, route_id long, service_id string")
    stop_times = spark.createDataFrame(
        [("t1", "06:00:00", "06:00:00", "A", 1), ("t1", "06:10:00", "06:10:00", "B", 2), ("t2", "07:00:00", "07:00:00", "A", 1),
         ("t2", "07:05:00", "07:05:00", "B", 2), ("t3", "09:00:00", None, "C", 1), ("t3", "09:00:00", None, "C", 1)], STOP_TIMES)
    frequencies = spark.createDataFrame(
        [("t2", "08:00:00", "08:30:00", 600), ("t2", "08:20:00", "08:21:00", 600), ("t2", "9:0", "10:00:00", 60), ("t9", "08:00:00", "09:00:00", 600),
         ("t1", "08:00:00", "09:00:00", 0)], "trip_id string, start_time string, end_time string, headway_secs int")
    dates = spark.createDataFrame([("wk", 20260901, 1), ("wk", 20260902, 1), ("wk", 20260902, 2)], "service_id string, date int, exception_type int")
    return trips, stop_times, frequencies, dates


def test_frequency_departures(spark):
    trips, _, frequencies, _ = feed(spark)
    assert rows(frequency_departures(frequencies, trips)) == [("t2", 1, "wk", s) for s in (28800, 29400, 30000)]


def test_stop_service_counts_headway_runs(spark):
    # t1 has only a window without a headway, so it never runs.
    assert sorted(map(tuple, stop_service_by_date(*feed(spark)).collect())) == [
        (20260901, "A", 3, 28800, 30000), (20260901, "B", 3, 29100, 30300), (20260901, "C", 1, None, None)]


def test_network_build_writes_every_stage(spark, out_dir):
    made = [("s", 44.6, -75.3 + i * 1e-4, i) for i in range(5)]
    schema = "shape_id string, shape_pt_lat float, shape_pt_lon float, shape_pt_sequence int"
    spark.createDataFrame(made, schema).write.parquet(f"{out_dir}/shapes.parquet")
    assert jobs.build_road_network(spark, out_dir).count() == 4
    build = jobs.default_build(spark, out_dir)
    for stage, n in {"lines": 1, "raw_links": 4, "midpoints": 4, "links": 4, "road_links": 4}.items():
        assert published(spark, build.stage_path(stage)).count() == n, stage
