"""Shortest distances along the road network from many starting nodes at once.

The links are dealt into square areas. In each round, every area that got shorter distances settles all
of its nodes in one task, and only nodes on the border of areas carry their distances on to the next
round. There are as many rounds as a shortest path enters areas, not as it has links.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitnet.functions.geometry import cell, distance
from transitnet.session import materialize

AREA_METRES = 2000.0
REACHED = "node_id long, distance_m double, source string"


def _settle(links: pd.DataFrame, seeds: pd.DataFrame) -> pd.DataFrame:
    """Nodes of one area that the seeds reach, each with its shortest distance and the source it comes from."""
    columns = ["node_id", "distance_m", "source"]
    if seeds.empty:
        return pd.DataFrame([], columns=columns, dtype=object)
    ways = defaultdict(list)
    for a, b, length in zip(links["a"].tolist(), links["b"].tolist(), links["length"].tolist(), strict=True):
        ways[a].append((b, length))
        ways[b].append((a, length))
    queue = list(zip(seeds["distance_m"].tolist(), seeds["node_id"].tolist(), seeds["source"].tolist(), strict=True))
    heapq.heapify(queue)
    settled: dict[int, tuple[float, str]] = {}
    while queue:
        so_far, node, source = heapq.heappop(queue)
        if node in settled:
            continue
        settled[node] = (so_far, source)
        for neighbour, length in ways[node]:
            if neighbour not in settled:
                heapq.heappush(queue, (so_far + length, neighbour, source))
    rows = [(node, *found) for node, found in settled.items()]
    return pd.DataFrame(rows, columns=columns)


def distance_to_sources(road_links: DataFrame, starts: DataFrame, area: float = AREA_METRES) -> DataFrame:
    """node_id, distance_m and source for every end of a road link; nulls where no path leads to a start.

    ``starts`` has node_id and source (text); starts at nodes without road links are left out. Links can be
    used both ways. A task holds the links of one area, whatever the size of the network.
    """
    links = road_links.select(
        F.col("from_node").alias("a"), F.col("to_node").alias("b"), distance("x1", "y1", "x2", "y2").alias("length"),
        cell((F.col("x1") + F.col("x2")) / 2, area).alias("ax"), cell((F.col("y1") + F.col("y2")) / 2, area).alias("ay"),
    )
    places = materialize(links.select(F.explode(F.array("a", "b")).alias("node_id"), "ax", "ay").distinct())
    border = places.groupBy("node_id").count().where("count > 1").select("node_id")
    nodes = places.select("node_id").distinct()
    known = starts.groupBy("node_id").agg(F.min("source").alias("source")).join(nodes, "node_id", "left_semi")
    known = materialize(known.select("node_id", F.lit(0.0).alias("distance_m"), "source", F.lit(True).alias("changed")))
    onward = known
    while not onward.isEmpty():
        seeds = onward.select("node_id", "distance_m", "source").join(places, "node_id")
        reached = links.groupBy("ax", "ay").cogroup(seeds.groupBy("ax", "ay")).applyInPandas(lambda own, got: _settle(own, got), REACHED)
        before = known.select("node_id", "distance_m", "source", F.col("distance_m").alias("before"))
        best = before.unionByName(reached.withColumn("before", F.lit(None).cast("double"))).groupBy("node_id").agg(
            F.min(F.struct("distance_m", "source")).alias("best"), F.min("before").alias("before")
        )
        shorter = F.col("before").isNull() | (F.col("best.distance_m") < F.col("before"))
        known = materialize(best.select("node_id", "best.distance_m", "best.source", shorter.alias("changed")))
        onward = known.where("changed").join(border, "node_id", "left_semi")
    return nodes.join(known.drop("changed"), "node_id", "left")
