"""Find road links that cross without a common node, and cut them there so that they share one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitnet.functions.geometry import cell
from transitnet.operators.clustering import cluster_points
from transitnet.operators.ids import dense_index
from transitnet.operators.spatial import segment_cells
from transitnet.session import materialize

CELL = 8.0
# Keeps a crossing on a cell's edge inside the cells of both links despite rounding.
MARGIN = 0.001
SAME_PLACE = 0.001


def _side(a: str, b: str, p: str) -> Column:
    """Positive, negative or zero: on which side of the line from a to b the point p lies."""
    def along(end, axis):
        return F.col(f"{axis}{end}") - F.col(f"{axis}{a}")

    return along(b, "x") * along(p, "y") - along(b, "y") * along(p, "x")


def unjoined_crossings(road_links: DataFrame, cell_size: float = CELL) -> DataFrame:
    """new_id, other_id (the higher id) and the crossing point x, y of links that cross inside both but share no node.

    Links meet in the grid cells they pass through, and a pair is kept only in the cell that holds its
    crossing point, so no pair has to be made distinct.
    """
    cells = segment_cells(road_links.select("new_id", "from_node", "to_node", "x1", "y1", "x2", "y2"), MARGIN, cell_size)
    other = cells.select(
        "cx", "cy", F.col("new_id").alias("other_id"), F.col("from_node").alias("other_from"), F.col("to_node").alias("other_to"),
        F.col("x1").alias("x3"), F.col("y1").alias("y3"), F.col("x2").alias("x4"), F.col("y2").alias("y4"),
    )
    apart = ~F.col("from_node").isin(F.col("other_from"), F.col("other_to")) & ~F.col("to_node").isin(F.col("other_from"), F.col("other_to"))
    met = cells.join(other, ["cx", "cy"]).where((F.col("new_id") < F.col("other_id")) & apart)
    first, second = _side("3", "4", "1"), _side("3", "4", "2")
    crossing = (F.signum(first) * F.signum(second) < 0) & (F.signum(_side("1", "2", "3")) * F.signum(_side("1", "2", "4")) < 0)
    share = F.try_divide(first, first - second)
    at = met.where(crossing).select(
        "cx", "cy", "new_id", "other_id",
        (F.col("x1") + share * (F.col("x2") - F.col("x1"))).alias("x"), (F.col("y1") + share * (F.col("y2") - F.col("y1"))).alias("y"),
    )
    return at.where((cell("x", cell_size) == F.col("cx")) & (cell("y", cell_size) == F.col("cy"))).select("new_id", "other_id", "x", "y")


def join_crossings(road_links: DataFrame, cell_size: float = CELL) -> DataFrame:
    """Road links cut wherever they cross another one: link_id, ordinal, from_node, to_node and coordinates.

    ``ordinal`` numbers the pieces of a road link from 1 in its own direction; a link that crosses none is one
    piece. Nodes keep their ids, and a crossing gets a new one above them. Crossings less than a millimetre
    apart share it, and a crossing as close to an end of its road links is that end's node.
    """
    ends = ["from_node", "to_node", "x1", "y1", "x2", "y2"]
    links = road_links.select("new_id", *ends)
    last_node = links.agg(F.max(F.greatest("from_node", "to_node"))).first()[0] or 0
    numbered = dense_index(unjoined_crossings(links, cell_size), ["new_id", "other_id"], "id", start=last_node + 1)
    crossed = numbered.select("id", "x", "y", F.explode(F.array("new_id", "other_id")).alias("new_id"))
    crossing_links = materialize(links.join(crossed, "new_id", "left_semi"))
    both = F.array(*[F.struct(F.col(n).alias("id"), F.col(x).alias("x"), F.col(y).alias("y")) for n, x, y in (("from_node", "x1", "y1"), ("to_node", "x2", "y2"))])
    # The lowest id names a cluster, so an end's node comes before any crossing.
    places = materialize(crossing_links.select(F.inline(both)).distinct().unionByName(numbered.select("id", "x", "y")))
    labels = cluster_points(places, "id", SAME_PLACE, 1).withColumnRenamed("cluster_id", "node")
    at = places.select(F.col("id").alias("node"), F.struct("x", "y").alias("at"))
    cuts = crossed.select("new_id", "id").join(labels, "id").select("new_id", "node").distinct().join(at, "node")

    dx, dy = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    share = ((F.col("at.x") - F.col("x1")) * dx + (F.col("at.y") - F.col("y1")) * dy) / (dx * dx + dy * dy)
    inner = crossing_links.join(cuts, "new_id").where("node not in (from_node, to_node)").select("new_id", share.alias("share"), "node", "at.x", "at.y")
    outer = crossing_links.select(
        "new_id", F.inline(F.array(*[
            F.struct(F.lit(k).alias("share"), F.col(n).alias("node"), F.col(x).alias("x"), F.col(y).alias("y"))
            for k, n, x, y in ((float("-inf"), "from_node", "x1", "y1"), (float("inf"), "to_node", "x2", "y2"))
        ]))
    )
    way = Window.partitionBy("new_id").orderBy("share", "node")
    following = F.lead(F.struct("node", "x", "y")).over(way)
    pieces = inner.unionByName(outer).withColumn("next", following).withColumn("ordinal", F.row_number().over(way)).where("next is not null")
    cut = pieces.select(
        F.col("new_id").alias("link_id"), "ordinal", F.col("node").alias("from_node"), F.col("next.node").alias("to_node"),
        F.col("x").alias("x1"), F.col("y").alias("y1"), F.col("next.x").alias("x2"), F.col("next.y").alias("y2"),
    )
    whole = links.join(crossing_links.select("new_id"), "new_id", "left_anti")
    return cut.unionByName(whole.select(F.col("new_id").alias("link_id"), F.lit(1).alias("ordinal"), *ends))
