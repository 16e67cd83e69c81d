"""Relate the road network to the service that runs on it: shapes, trips and routes per road link, stops per node."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitnet.functions.geometry import cell, distance
from transitnet.operators.spatial import points_near_segments

# Shape links are 5 to 8 m long, so cells of this size hold few of them.
SHAPE_CELL = 8.0
TIE_METRES = 0.001


def road_nodes(road_links: DataFrame) -> DataFrame:
    """node_id, x, y of every node at an end of a road link."""
    ends = [F.struct(F.col(node).alias("node_id"), F.col(x).alias("x"), F.col(y).alias("y"))
            for node, x, y in (("from_node", "x1", "y1"), ("to_node", "x2", "y2"))]
    return road_links.select(F.inline(F.array(*ends))).distinct()


def shapes_over_links(road_links: DataFrame, shape_links: DataFrame, max_distance: float) -> DataFrame:
    """Distinct (new_id, shape_id) where a link of the shape passes within ``max_distance`` of the road link's midpoint.

    Shape links that lie in the same place are met once each, never with one another, so a street that
    many shapes use costs one row for each of their links and each road link beside it. Those rows are reduced
    to distinct pairs where they arise; only links and midpoints are shuffled.
    """
    middles = road_links.select("new_id", ((F.col("x1") + F.col("x2")) / 2).alias("x"), ((F.col("y1") + F.col("y2")) / 2).alias("y"))
    # A shape link is known by its shape here: which of the shape's links is near doesn't matter.
    links = shape_links.select(F.col("shape_id").alias("link_id"), "x1", "y1", "x2", "y2")
    near = points_near_segments(middles, links, max_distance, "new_id", SHAPE_CELL, with_cell=True)
    pairs = near.select("cx", "cy", "new_id", F.col("link_id").alias("shape_id")).distinct()
    return pairs.select("new_id", "shape_id")


def links_per_route(link_shapes: DataFrame, trips: DataFrame) -> DataFrame:
    """new_id, route_id, and the numbers of shapes and trips of the route that pass over the road link.

    Repeated rows of a trip count once; trips without a known shape count nowhere.
    """
    served = trips.select("route_id", "shape_id", "trip_id").distinct().groupBy("shape_id", "route_id").agg(F.count("*").alias("trips"))
    return link_shapes.join(served, "shape_id").groupBy("new_id", "route_id").agg(
        F.count("*").alias("shapes"), F.sum("trips").alias("trips")
    )


def route_counts(road_links: DataFrame, per_route: DataFrame) -> DataFrame:
    """new_id, route_count (0 where no route passes) and link_geom of every road link."""
    counted = per_route.groupBy("new_id").agg(F.count("*").cast("int").alias("route_count"))
    return road_links.join(counted, "new_id", "left").select("new_id", F.coalesce("route_count", F.lit(0)).alias("route_count"), "link_geom")


def snap_stops(stops: DataFrame, nodes: DataFrame, max_distance: float = 30.0) -> DataFrame:
    """stop_id, node_id and distance_m of the nearest node within ``max_distance``; stops without one keep nulls.

    Nodes at most a millimetre farther away than the nearest are tied with it, and the lowest id wins.
    Stops at one place are matched once.
    """
    def around(c):
        return F.explode(F.sequence(cell(F.col(c) - max_distance, max_distance), cell(F.col(c) + max_distance, max_distance)))

    places = stops.where("x is not null and y is not null").select("x", "y").distinct()
    reach = places.withColumn("cx", around("x")).withColumn("cy", around("y"))
    held = nodes.select("node_id", F.col("x").alias("nx"), F.col("y").alias("ny"), cell("x", max_distance).alias("cx"), cell("y", max_distance).alias("cy"))
    near = reach.join(held, ["cx", "cy"]).withColumn("distance_m", distance("x", "y", "nx", "ny")).where(F.col("distance_m") <= max_distance)
    nearest = F.min("distance_m").over(Window.partitionBy("x", "y"))
    snapped = (
        near.withColumn("nearest", nearest).where(F.col("distance_m") <= F.col("nearest") + TIE_METRES)
        .groupBy("x", "y").agg(F.min(F.struct("node_id", "distance_m")).alias("found"))
    )
    return stops.join(snapped, ["x", "y"], "left").select("stop_id", "found.node_id", "found.distance_m")
