"""Reference SQL (DuckDB dialect) stating what several jobs return.

The statements read the feed tables under their own names. Network stages share one chain
of definitions (``plans/sql/network_stages.sql``) followed by a final select per job; the
timetable and feed checks are standalone (``operators/sql``). They are brute-force
formulations, independent of the grid joins and id schemes used on Spark, and serve as test
oracles.
"""

from __future__ import annotations

from importlib import resources

NETWORK_JOBS = [
    "project_shapes",
    "chop_lines",
    "dense_link_ids",
    "distinct_links",
    "link_midpoints",
    "near_duplicate_survivors",
    "drop_near_duplicates",
    "near_duplicate_pairs",
    "link_endpoints",
    "points_near_links",
    "node_links",
    "classify_links",
    "cut_links_nearest",
    "cut_links_along",
    "label_segments",
    "distinct_segments",
    "road_node_degrees",
    "tolerance_sweep",
    "stage_counts",
]

# Jobs that return lists, or sums whose last digits depend on the order of addition.
GROUPED_JOBS = ["build_geometry", "collapse_nodes_exact", "node_link_sets", "link_nodes", "shape_quality_report"]

TABLE_JOBS = [
    "stop_time_seconds",
    "trip_arrivals",
    "route_service_arrivals",
    "lines_for_route_type",
    "shape_usage",
    "service_trips_by_date",
    "orphan_references",
    "quarantine_feed_rows",
    "vehicles_in_service",
]


def _read(package: str, name: str) -> str:
    return resources.files(package).joinpath(f"sql/{name}.sql").read_text(encoding="utf-8")


def network_sql(name: str, projected_table: bool = False) -> str:
    """The job's statement over the feed tables.

    With ``projected_table`` the statement reads an existing ``projected_shapes`` relation
    instead of projecting ``shapes`` itself, so topology can be checked on given coordinates.
    """
    stages = _read("transitnet.plans", "network_stages")
    final = _read("transitnet.plans", name)
    if projected_table:
        return "WITH\n" + stages + "\n" + final
    projection = _read("transitnet.plans", "projected_shapes")
    return "WITH\n" + projection + ",\n" + stages + "\n" + final


def table_sql(name: str) -> str:
    return _read("transitnet.operators", name)


def reference_sql() -> dict[str, str]:
    out = {name: network_sql(name) for name in NETWORK_JOBS}
    out.update({name: table_sql(name) for name in TABLE_JOBS})
    return out
