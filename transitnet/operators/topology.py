"""From simplified links to nodes and road segments.

Endpoints get dense ids, are matched to every link passing within the snap tolerance, and are
grouped into nodes. Each link learns its nodes; links with more than two are cut into
pieces between nodes, and pieces repeating a node pair are removed. Per-link work (cutting)
is grouped by link, and the nodes near one link are bounded by the geometry of a single
straight segment and the tolerance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitnet.functions.geometry import distance, segment_position
from transitnet.functions.wkt import segment_wkt
from transitnet.operators.ids import dense_index
from transitnet.operators.spatial import DEFAULT_CELL, points_near_segments


def link_endpoints(links: DataFrame) -> DataFrame:
    """Two rows per link: starts numbered 1..N and ends N+1..2N in ascending link_id order."""
    ranked = dense_index(links.select("link_id", "x1", "y1", "x2", "y2"), ["link_id"], "_r", start=1)
    n = ranked.count()
    ends = F.array(
        F.struct(F.lit(True).alias("is_start"), F.col("x1").alias("x"), F.col("y1").alias("y"), F.lit(0).alias("k")),
        F.struct(F.lit(False).alias("is_start"), F.col("x2").alias("x"), F.col("y2").alias("y"), F.lit(n).alias("k")),
    )
    return ranked.select("link_id", "_r", F.explode(ends).alias("e")).select(
        (F.col("_r") + F.col("e.k")).cast("long").alias("endpoint_id"),
        "link_id",
        F.col("e.is_start").alias("is_start"),
        F.col("e.x").alias("x"),
        F.col("e.y").alias("y"),
    )


def points_near_links(
    nodes: DataFrame, links: DataFrame, snap_tolerance: float = 0.4, cell_size: float = DEFAULT_CELL
) -> DataFrame:
    """The incidence table: (endpoint_id, link_id, distance) within the tolerance, inclusive.

    ``nodes`` are the exact ones, so endpoints at one place meet the links once. ``names_node`` marks the
    endpoint that its node is named after.
    """
    near = points_near_segments(nodes, links, snap_tolerance, "endpoint_ids", cell_size)
    members = near.select(F.posexplode("endpoint_ids").alias("_at", "endpoint_id"), "link_id", "distance")
    return members.select("endpoint_id", "link_id", "distance", (F.col("_at") == 0).alias("names_node"))


def collapse_nodes_exact(endpoints: DataFrame) -> DataFrame:
    """One node per exact coordinate: lowest endpoint id, sorted member ids."""
    return endpoints.groupBy("x", "y").agg(
        F.min("endpoint_id").alias("node_id"),
        F.sort_array(F.collect_list("endpoint_id")).alias("endpoint_ids"),
    ).select("node_id", "x", "y", "endpoint_ids")


def endpoint_nodes_exact(endpoints: DataFrame) -> DataFrame:
    """(endpoint_id, node_id) for exact nodes, without gathering member lists."""
    nodes = endpoints.groupBy("x", "y").agg(F.min("endpoint_id").alias("node_id"))
    return endpoints.select("endpoint_id", "x", "y").join(nodes, ["x", "y"]).select(
        "endpoint_id", "node_id"
    )


def node_coordinates(nodes: DataFrame) -> DataFrame:
    return nodes.select("node_id", "x", "y")


def node_links(endpoint_nodes: DataFrame, incidence: DataFrame) -> DataFrame:
    """Distinct (node_id, link_id): links near any member endpoint of a node."""
    return (
        endpoint_nodes.join(incidence.select("endpoint_id", "link_id"), "endpoint_id")
        .select("node_id", "link_id")
        .distinct()
    )


def node_links_exact(nodes: DataFrame, incidence: DataFrame) -> DataFrame:
    """``node_links`` for nodes at exact coordinates.

    All members of such a node are equally near to every link, so the member that names it speaks for all.
    They are looked up in ``nodes`` only if ``incidence`` doesn't mark them.
    """
    if "names_node" in incidence.columns:
        named = incidence.where("names_node")
    else:
        named = incidence.join(nodes.select(F.col("node_id").alias("endpoint_id")), "endpoint_id", "left_semi")
    return named.select(F.col("endpoint_id").alias("node_id"), "link_id")


def node_link_sets(node_link_pairs: DataFrame) -> DataFrame:
    return node_link_pairs.groupBy("node_id").agg(
        F.sort_array(F.collect_set("link_id")).alias("link_ids")
    ).select("node_id", "link_ids", F.size("link_ids").cast("int").alias("n_links"))


def link_nodes(node_link_pairs: DataFrame) -> DataFrame:
    return node_link_pairs.groupBy("link_id").agg(
        F.sort_array(F.collect_set("node_id")).alias("node_ids")
    ).select("link_id", "node_ids", F.size("node_ids").cast("int").alias("n_nodes"))


def link_node_counts(node_link_pairs: DataFrame) -> DataFrame:
    """(link_id, n_nodes) without building member arrays."""
    return node_link_pairs.groupBy("link_id").agg(F.count(F.lit(1)).cast("int").alias("n_nodes"))


def classify_links(counts: DataFrame) -> DataFrame:
    """action 'cut' above two nodes, 'keep' at two, 'drop' below."""
    n = F.col("n_nodes")
    return counts.select(
        "link_id",
        n,
        F.when(n > 2, "cut").when(n == 2, "keep").otherwise("drop").alias("action"),
    )


def _nodes_of_links(node_link_pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """link_id and ``nodes``, the link's nodes with their coordinates by ascending id, for links with two or more."""
    placed = node_link_pairs.select("link_id", "node_id").join(node_coordinates(nodes), "node_id")
    gathered = F.sort_array(F.collect_list(F.struct("node_id", "x", "y"))).alias("nodes")
    return placed.groupBy("link_id").agg(gathered).where(F.size("nodes") >= 2)


def _piece() -> list[Column]:
    """The columns of a piece from ``pair``, its two nodes, and ``at``, its place among the link's pieces."""
    ends = [F.col(f"pair.{end}.{c}").alias(f"{c}{n}") for end, n in (("p", 1), ("q", 2)) for c in "xy"]
    return [(F.col("at") + 1).alias("ordinal"), F.col("pair.p.node_id").alias("from_node"), F.col("pair.q.node_id").alias("to_node"), *ends]


def cut_links_nearest(node_link_pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pieces of each link: every node paired with its nearest other node of the link.

    Nodes are visited in ascending id; a node's proposal (p, q) is kept unless the pair was
    already proposed, so each unordered pair keeps the proposal of its lower proposer, and
    ordinals follow the proposers' ids. Ties in distance go to the lower node id.

    The nodes of a link are compared in its own row, so they are shuffled once, with their coordinates.
    """
    per_link = _nodes_of_links(node_link_pairs, nodes)

    def nearest(p):
        others = F.filter("nodes", lambda q: q["node_id"] != p["node_id"])
        ranked = F.transform(others, lambda q: F.struct(distance(p["x"], p["y"], q["x"], q["y"]).alias("d"), q.alias("q")))
        return F.struct(p.alias("p"), F.array_min(ranked)["q"].alias("q"))

    def is_new(pair):
        earlier = pair["q"]["node_id"] < pair["p"]["node_id"]
        return ~(earlier & F.exists("pairs", lambda o: (o["p"]["node_id"] == pair["q"]["node_id"]) & (o["q"]["node_id"] == pair["p"]["node_id"])))

    pairs = per_link.select("link_id", F.transform("nodes", nearest).alias("pairs"))
    pieces = pairs.select("link_id", F.posexplode(F.filter("pairs", is_new)).alias("at", "pair"))
    return pieces.select("link_id", *_piece())


def cut_links_along(node_link_pairs: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Pieces between consecutive nodes ordered by (clamped position along the link, node_id).

    A link with two nodes is one piece from the lower node id. The nodes of a link are put in order in its own
    row, so they are shuffled once, with their coordinates.
    """
    ends = links.select("link_id", F.col("x1").alias("ax"), F.col("y1").alias("ay"), F.col("x2").alias("bx"), F.col("y2").alias("by"))
    per_link = _nodes_of_links(node_link_pairs, nodes).join(ends, "link_id")

    def placed(p):
        at = F.when(F.size("nodes") > 2, segment_position(p["x"], p["y"], "ax", "ay", "bx", "by"))
        return F.struct(at.alias("t"), p["node_id"].alias("node_id"), p["x"].alias("x"), p["y"].alias("y"))

    way = per_link.select("link_id", F.sort_array(F.transform("nodes", placed)).alias("way"))
    steps = F.arrays_zip(F.slice("way", 1, F.size("way") - 1).alias("p"), F.slice("way", 2, F.size("way") - 1).alias("q"))
    return way.select("link_id", F.posexplode(steps).alias("at", "pair")).select("link_id", *_piece())


def label_segments(pieces: DataFrame, classes: DataFrame) -> DataFrame:
    """segment_id: '<link>-<ordinal>' for cut links, '<link>' for kept ones (always text)."""
    lid = F.col("link_id").cast("string")
    return pieces.join(classes.select("link_id", "action"), "link_id").withColumn(
        "segment_id",
        F.when(F.col("action") == "cut", F.concat(lid, F.lit("-"), F.col("ordinal").cast("string"))).otherwise(lid),
    ).drop("action")


def distinct_segments(labelled: DataFrame) -> DataFrame:
    """First segment by (link_id, ordinal) per unordered node pair, numbered densely from 0."""
    cols = ["link_id", "ordinal", "segment_id", "from_node", "to_node", "x1", "y1", "x2", "y2"]
    # Only ids are shuffled to find the first segment of every pair; coordinates and labels stay with their link.
    pair = [F.least("from_node", "to_node").alias("_lo"), F.greatest("from_node", "to_node").alias("_hi")]
    first = labelled.groupBy(*pair).agg(F.min(F.struct("link_id", "ordinal")).alias("s"))
    kept = first.groupBy("s.link_id").agg(F.collect_set("s.ordinal").alias("_kept"))
    segments = labelled.join(kept, "link_id").where(F.array_contains("_kept", F.col("ordinal")))
    numbered = dense_index(segments.select(*cols), ["link_id", "ordinal"], "new_id")
    return numbered.select("new_id", *cols)


def road_link_table(segments: DataFrame, srid: int = 32618) -> DataFrame:
    """The output columns: ids, nodes, coordinates, WKT geometry and SRID."""
    return segments.select(
        "new_id",
        "link_id",
        "segment_id",
        "from_node",
        "to_node",
        "x1",
        "y1",
        "x2",
        "y2",
        segment_wkt("x1", "y1", "x2", "y2").alias("link_geom"),
        F.lit(srid).cast("int").alias("srid"),
    )
