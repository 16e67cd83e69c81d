"""Named jobs over a folder of feed tables stored as ``<table>.parquet``.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame. Jobs that write tables put
them under ``session.output_root`` (the ``spark.transitnet.output.root`` setting, or a folder beside
the checkpoints), keyed by job and input folder. Network jobs share one restartable build
per variant, so asking for a later stage reuses the earlier stages already written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitnet.operators import diagnostics as DG
from transitnet.operators import journeys as JR
from transitnet.operators import links as LK
from transitnet.operators import service as SV
from transitnet.operators import timetable as TT
from transitnet.operators import topology as TP
from transitnet.operators.centre_lines import centre_lines
from transitnet.operators.crossings import join_crossings
from transitnet.operators.crossings import unjoined_crossings as _unjoined_crossings
from transitnet.operators.geometry_build import project_shapes as _project_shapes
from transitnet.operators.geometry_build import project_stops as _project_stops
from transitnet.operators.ids import dense_index
from transitnet.operators.lines import build_lines, chop_polylines, polyline_length
from transitnet.operators.merge import merge_lines as _merge_lines
from transitnet.operators.reach import distance_to_sources
from transitnet.operators.simplify import simplify_alike
from transitnet.operators.stop_positions import stop_positions, trip_patterns
from transitnet.plans.network import STAGES, NetworkBuild, NetworkOptions
from transitnet.session import materialize, output_root
from transitnet.sources import feed as FD
from transitnet.sources.sinks import node_features, segment_features, write_features, write_table
from transitnet.sources.street_lines import import_street_lines as _import_street_lines
from transitnet.sources.street_lines import parse_street_lines as _parse_street_lines
from transitnet.sources.tables import read_profile_table, read_table, table_path
from transitnet.streaming import ingest as SI

FEED_TABLES = [
    "agency", "calendar_dates", "feed_info", "frequencies", "routes", "shapes", "stop_times",
    "stops", "trips",
]


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_profile_table(spark, d, name)


def _feed(spark: SparkSession, d: str) -> dict[str, DataFrame]:
    return {name: _t(spark, d, name) for name in FEED_TABLES}


# -- network builds -----------------------------------------------------------------------


def shapes_build(spark: SparkSession, d: str, location: str = "shapes", **opts) -> NetworkBuild:
    """The restartable build over all shapes of the feed.

    Builds in one location share the stages their options have in common.
    """
    root = output_root(spark, f"network-{location}", d)
    return NetworkBuild(spark, _t(spark, d, "shapes"), root, NetworkOptions(**opts), tag="shapes")


def default_build(spark, d):
    return shapes_build(spark, d)


def along_build(spark, d):
    return shapes_build(spark, d, cut="along")


def cluster_build(spark, d):
    return shapes_build(spark, d, node_mode="cluster")


def bus_build(spark: SparkSession, d: str, route_type: int = 3) -> NetworkBuild:
    shapes = _t(spark, d, "shapes")
    bus = TT.lines_for_route_type(shapes, _t(spark, d, "trips"), _t(spark, d, "routes"), route_type)
    kept = shapes.join(bus.select("shape_id"), "shape_id", "left_semi")
    root = output_root(spark, f"network-bus{route_type}", d)
    return NetworkBuild(spark, kept, root, NetworkOptions(), tag=f"bus{route_type}")


def merged_build(spark: SparkSession, d: str) -> NetworkBuild:
    base = default_build(spark, d)
    root = output_root(spark, "network-merged", d)
    build = NetworkBuild(spark, base.source, root, NetworkOptions(), tag="merged")
    merged = build.store.stage("merged_lines", lambda: _merge_lines(base.lines()))
    build._chopped = lambda: chop_polylines(merged.withColumnRenamed("line_id", "shape_id"))
    return build


def street_build(spark: SparkSession, d: str) -> NetworkBuild:
    street = read_table(spark, d, "street_lines")
    root = output_root(spark, "network-street", d)
    build = NetworkBuild(spark, street, root, NetworkOptions(), tag="street_lines")
    imported, quarantine = _import_street_lines(street)
    build.store.stage("street_quarantine", lambda: quarantine)
    links = build.store.stage("imported_links", lambda: imported)
    build._chopped = lambda: chop_polylines(
        links.select(F.col("link_id").alias("shape_id"), "points")
    ).withColumn("shape_id", F.col("shape_id").cast("long"))
    return build


# -- projection and lines -----------------------------------------------------------------


def project_shapes(spark, d):
    return _project_shapes(_t(spark, d, "shapes"))


def project_stops(spark, d):
    return _project_stops(_t(spark, d, "stops"))


def build_geometry(spark, d):
    """Projected shapes, projected stops and lines written; one row per line with its length."""
    root = output_root(spark, "build_geometry", d)
    shapes = write_table(project_shapes(spark, d), f"{root}/projected_shapes")
    write_table(project_stops(spark, d), f"{root}/projected_stops")
    lines = write_table(build_lines(shapes), f"{root}/lines")
    return lines.select("shape_id", "n_points", polyline_length("points").alias("length_m"))


def build_lines_job(spark, d):
    return default_build(spark, d).lines()


def simplified_shapes(spark, d):
    """The lines of all shapes without the points they don't need; shared streets stay identical."""
    return simplify_alike(build_lines_job(spark, d), NetworkOptions.snap_tolerance)


def chop_lines(spark, d):
    return default_build(spark, d).raw_links().select("shape_id", "pos", "x1", "y1", "x2", "y2")


def dense_link_ids(spark, d):
    return default_build(spark, d).raw_links()


def distinct_links(spark, d):
    return default_build(spark, d).distinct_links()


def link_midpoints(spark, d):
    return default_build(spark, d).midpoints()


def near_duplicate_survivors(spark, d):
    return default_build(spark, d).links().select("link_id")


def drop_near_duplicates(spark, d):
    return default_build(spark, d).links()


def near_duplicate_pairs(spark, d):
    return LK.near_duplicate_pairs(default_build(spark, d).distinct_links())


def simplify_lines(spark, d):
    """The links that survive simplification; every step up to them is written, midpoints included."""
    build = default_build(spark, d)
    build.midpoints()
    return build.links()


def merge_lines(spark, d):
    return merged_build(spark, d).store.read("merged_lines")


def link_length_quantiles(spark, d):
    return DG.link_length_quantiles(default_build(spark, d).raw_links())


def shape_quality_report(spark, d):
    b = default_build(spark, d)
    return DG.shape_quality_report(b.source, b.raw_links())


# -- topology -----------------------------------------------------------------------------


def link_endpoints(spark, d):
    return default_build(spark, d).endpoints()


def points_near_links(spark, d):
    return default_build(spark, d).incidence()


def collapse_nodes_exact(spark, d):
    return default_build(spark, d).nodes()


def node_links(spark, d):
    return default_build(spark, d).node_links()


def node_link_sets(spark, d):
    return TP.node_link_sets(default_build(spark, d).node_links())


def link_nodes(spark, d):
    return TP.link_nodes(default_build(spark, d).node_links())


def classify_links(spark, d):
    return default_build(spark, d).classes()


def cut_links_nearest(spark, d):
    return default_build(spark, d).segments()


def cut_links_along(spark, d):
    return along_build(spark, d).segments()


def label_segments(spark, d):
    return default_build(spark, d).labelled().select("link_id", "ordinal", "segment_id")


def distinct_segments(spark, d):
    return default_build(spark, d).unique_segments()


def cluster_endpoints(spark, d):
    return cluster_build(spark, d).endpoint_clusters()


def collapse_nodes_cluster(spark, d):
    return cluster_build(spark, d).nodes()


def degenerate_links(spark, d):
    return cluster_build(spark, d).dropped_links()


def tolerance_sweep(spark, d):
    b = default_build(spark, d)
    return DG.tolerance_sweep(b.endpoints(), b.links())


# -- whole builds and outputs ---------------------------------------------------------------


def flatten_links(spark, d):
    return default_build(spark, d).road_links()


def build_road_network(spark, d):
    """The road links of the feed's shapes, with every stage table written for inspection."""
    return default_build(spark, d).all_stages()["road_links"]


def resume_road_network(spark, d):
    return shapes_build(spark, d, "resume").road_links()


def road_network_along(spark, d):
    return along_build(spark, d).road_links()


def road_network_clustered(spark, d):
    return cluster_build(spark, d).road_links()


def bus_road_network(spark, d):
    b = bus_build(spark, d)
    b.lines()
    return b.road_links()


def merged_road_network(spark, d):
    return merged_build(spark, d).road_links()


def street_lines_road_network(spark, d):
    return street_build(spark, d).road_links()


def stage_counts(spark, d):
    b = default_build(spark, d)
    b.road_links()
    frames = {
        "points": b.points(),
        "lines": b.lines(),
        "raw_links": b.raw_links(),
        "distinct_links": b.distinct_links(),
        "surviving_links": b.links(),
        "endpoints": b.endpoints(),
        "incidences": b.incidence(),
        "nodes": b.nodes(),
        "node_links": b.node_links(),
        "segments": b.segments(),
        "road_links": b.road_links(),
        "dropped_links": b.dropped_links(),
    }
    return DG.stage_counts(spark, frames)


def write_stage_tables(spark, d):
    b = default_build(spark, d)
    frames = b.all_stages()
    counts = [
        (name, int(frames[name].count())) for name in STAGES if name in frames
    ]
    return spark.createDataFrame(counts, "stage string, rows bigint")


def write_road_links(spark, d):
    root = output_root(spark, "write_road_links", d)
    return write_table(default_build(spark, d).road_links(), f"{root}/road_links")


def road_node_degrees(spark, d):
    b = default_build(spark, d)
    return DG.road_node_degrees(b.road_links(), b.nodes())


def road_network_components(spark, d):
    return DG.road_network_components(default_build(spark, d).road_links())


def parallel_centre_lines(spark, d):
    """One centre line per street, however many shapes run along it, written as a table of links."""
    build = default_build(spark, d)
    # A shape that never leaves its first point has no links, but a place.
    first = F.element_at("points", 1)
    still = build.lines().where(F.forall("points", lambda p: p == first)).select(first.alias("p"))
    places = still.select(*[F.col(f"p.{c[0]}").alias(c) for c in ("x1", "y1", "x2", "y2")])
    lines = centre_lines(build.distinct_links().select("x1", "y1", "x2", "y2").unionByName(places))
    numbered = dense_index(materialize(lines), ["x1", "y1", "x2", "y2"], "link_id").select("link_id", "x1", "y1", "x2", "y2")
    return write_table(numbered, f"{output_root(spark, 'parallel_centre_lines', d)}/centre_lines")


def unjoined_crossings(spark, d):
    """Road links that cross without a common node, where the network may lack a junction."""
    return _unjoined_crossings(default_build(spark, d).road_links())


def crossings_joined_network(spark, d):
    """The road network with a node at every crossing, written as a table."""
    joined = join_crossings(along_build(spark, d).road_links())
    return write_table(joined, f"{output_root(spark, 'crossings_joined_network', d)}/road_pieces")


# -- service on the network ------------------------------------------------------------------


def road_links_per_route(spark, d):
    """How many shapes and trips of each route pass over each road link."""
    return SV.links_per_route(default_build(spark, d).link_shapes(), _t(spark, d, "trips"))


def link_route_counts(spark, d):
    """The number of routes on every road link, also written as a line layer that can be imported again."""
    counts = SV.route_counts(default_build(spark, d).road_links(), road_links_per_route(spark, d))
    layer = counts.select(F.col("new_id").alias("line_id"), "route_count", F.col("link_geom").alias("geom_wkt"))
    written = write_table(layer, f"{output_root(spark, 'link_route_counts', d)}/link_layer")
    return written.select(F.col("line_id").alias("new_id"), "route_count", F.col("geom_wkt").alias("link_geom"))


def stop_to_node_snap(spark, d):
    """The nearest node of the road network within 30 m of every stop."""
    return SV.snap_stops(project_stops(spark, d), SV.road_nodes(default_build(spark, d).road_links()))


def road_distance_to_stop(spark, d):
    """How far every node of the road network is from the nearest stop, along the roads."""
    starts = stop_to_node_snap(spark, d).where("node_id is not null").select("node_id", F.col("stop_id").alias("source"))
    return distance_to_sources(along_build(spark, d).road_links(), starts).withColumnRenamed("source", "stop_id")


def stop_positions_on_shapes(spark, d):
    """How far along its shape every stop of every trip pattern lies."""
    patterns = trip_patterns(_t(spark, d, "trips"), _t(spark, d, "stop_times"), project_stops(spark, d))
    return stop_positions(patterns, build_lines_job(spark, d))


def export_nodes_geojson(spark, d):
    root = output_root(spark, "export_nodes_geojson", d)
    feats = node_features(default_build(spark, d).nodes())
    write_features(feats, f"{root}/nodes.geojsonl")
    return feats


def export_segments_geojson(spark, d):
    root = output_root(spark, "export_segments_geojson", d)
    feats = segment_features(default_build(spark, d).road_links())
    write_features(feats, f"{root}/segments.geojsonl")
    return feats


# -- street line layer ----------------------------------------------------------------------


def parse_street_lines(spark, d):
    return _parse_street_lines(read_table(spark, d, "street_lines"))


def drop_closed_lines(spark, d):
    from transitnet.operators.lines import drop_closed_lines as _drop

    parsed = _parse_street_lines(read_table(spark, d, "street_lines")).where(F.col("n_points") >= 2)
    return _drop(parsed).select("line_id", "n_points")


def import_street_lines(spark, d):
    root = output_root(spark, "import_street_lines", d)
    imported, quarantine = _import_street_lines(read_table(spark, d, "street_lines"))
    write_table(quarantine, f"{root}/quarantine")
    return write_table(imported, f"{root}/imported_links")


# -- timetable ------------------------------------------------------------------------------


def stop_time_seconds(spark, d):
    return TT.stop_time_seconds(_t(spark, d, "stop_times"))


def trip_arrivals(spark, d):
    return TT.trip_arrivals(_t(spark, d, "trips"), _t(spark, d, "stop_times"))


def route_service_arrivals(spark, d):
    return TT.route_service_arrivals(trip_arrivals(spark, d))


def lines_for_route_type(spark, d):
    return TT.lines_for_route_type(_t(spark, d, "shapes"), _t(spark, d, "trips"), _t(spark, d, "routes"), 3)


def shape_usage(spark, d):
    return TT.shape_usage(_t(spark, d, "shapes"), _t(spark, d, "trips"))


def service_trips_by_date(spark, d):
    return TT.service_trips_by_date(_t(spark, d, "calendar_dates"), _t(spark, d, "trips"))


def frequency_departures(spark, d):
    return TT.frequency_departures(_t(spark, d, "frequencies"), _t(spark, d, "trips"))


def stop_service_by_date(spark, d):
    tables = (_t(spark, d, name) for name in ("trips", "stop_times", "frequencies", "calendar_dates"))
    return TT.stop_service_by_date(*tables)


def complete_stop_times(spark, d):
    """Stop times with those that the timetable leaves out filled in by distance."""
    return JR.complete_stop_times(_t(spark, d, "stop_times"), project_stops(spark, d))


def vehicles_in_service(spark, d):
    """How many trips are under way at every moment of each date."""
    return JR.vehicles_in_service(*(_t(spark, d, name) for name in ("trips", "stop_times", "frequencies", "calendar_dates")))


def earliest_arrivals(spark, d, date=20260915, secs=8 * 3600):
    """How early every stop can be reached from the busiest stop of the date, leaving at 8 o'clock."""
    trips, stop_times, frequencies, dates = (_t(spark, d, name) for name in ("trips", "stop_times", "frequencies", "calendar_dates"))
    visits = TT.stop_service_by_date(trips, stop_times, frequencies, dates.where(F.col("date") == date))
    busiest = visits.where("stop_id is not null").orderBy(F.desc("visits"), "stop_id").select("stop_id").first()
    if busiest is None:
        return spark.createDataFrame([], "stop_id string, arrival_secs double")
    return JR.earliest_arrivals(trips, stop_times, frequencies, dates, project_stops(spark, d), busiest[0], date, secs)


def orphan_references(spark, d):
    return TT.orphan_references(_feed(spark, d))


# -- feed validation ------------------------------------------------------------------------


def quarantine_feed_rows(spark, d):
    root = output_root(spark, "quarantine_feed_rows", d)
    return write_table(FD.quarantine_feed_rows(_feed(spark, d)), f"{root}/quarantine")


def load_feed(spark, d):
    """Load report; typed tables are written only when no table has malformed values."""
    root = output_root(spark, "load_feed", d)
    report, _ = FD.load_feed(spark, _feed(spark, d), f"{root}/typed")
    return report


# -- streaming ------------------------------------------------------------------------------


def stream_stop_times(spark, d):
    out = output_root(spark, "stream_stop_times", d)
    stream = SI.read_table_stream(spark, table_path(d, "stop_times"), _t(spark, d, "stop_times").schema)
    sink, _ = SI.stream_stop_times(spark, stream, out)
    return sink


def stream_project_shapes(spark, d):
    out = output_root(spark, "stream_project_shapes", d)
    stream = SI.read_table_stream(spark, table_path(d, "shapes"), _t(spark, d, "shapes").schema)
    return SI.stream_project_shapes(spark, stream, out)
