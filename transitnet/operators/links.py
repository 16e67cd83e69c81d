"""Exact and near-duplicate link removal.

Near duplicates are decided on link midpoints: a link is removed when a distinct link with a
lower id has its midpoint within ``near_distance``. Every distinct link counts as an
eliminator, removed or not, so this is one anti-join and not a clustering.

The search for survivors runs on a square grid whose cell side is 0.6 x ``near_distance``: the cell
diagonal (0.85 d) is shorter than d, so all midpoints in one cell are within d of each other
and only the lowest id of a cell can survive. Each cell's minimum is then checked against the
midpoints of the 5 x 5 surrounding cells (cells three apart are more than 1.2 d apart). A
midpoint meets at most 25 probes, so the search is linear in the data even when one cell is hot.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitnet.functions.geometry import cell
from transitnet.operators.spatial import deal_by_area, ranges

CELL_FACTOR = 0.6
NEIGHBOUR_RANGE = 2
CELL_ROW = 1 << 32
# Finer cells along the side of a cell, for the search of pairs.
FINE_CELLS = 4


def distinct_links(links: DataFrame) -> DataFrame:
    """One row per exact directed geometry, carrying the lowest link_id (0.0 equals -0.0)."""
    return links.groupBy("x1", "y1", "x2", "y2").agg(F.min("link_id").alias("link_id")).select(
        "link_id", "x1", "y1", "x2", "y2"
    )


def link_midpoints(links: DataFrame) -> DataFrame:
    return links.select(
        "link_id",
        ((F.col("x1") + F.col("x2")) / 2).alias("mx"),
        ((F.col("y1") + F.col("y2")) / 2).alias("my"),
    )


def _gridded(mids: DataFrame, size: float) -> DataFrame:
    return mids.withColumn("cx", cell("mx", size)).withColumn("cy", cell("my", size))


def _neighbour_offsets():
    r = list(range(-NEIGHBOUR_RANGE, NEIGHBOUR_RANGE + 1))
    return F.array(*[F.struct(F.lit(i).alias("dx"), F.lit(j).alias("dy")) for i in r for j in r])


def _eliminated(ids: np.ndarray, x: np.ndarray, y: np.ndarray, near_distance: float) -> np.ndarray:
    """Which midpoints have one with a lower id within ``near_distance``, searched on the grid of cells."""
    size = near_distance * CELL_FACTOR
    # One number per cell, in which a step to a neighbouring cell is a fixed difference.
    key = np.floor(x / size).astype(np.int64) * CELL_ROW + np.floor(y / size).astype(np.int64)
    order = np.lexsort((ids, key))
    ids, x, y, key = ids[order], x[order], y[order], key[order]
    cells, first, count = np.unique(key, return_index=True, return_counts=True)
    lost = np.ones(len(ids), bool)
    # Equal ids are copies of one midpoint.
    lost[ids == np.repeat(ids[first], count)] = False
    alive = np.arange(len(cells))
    steps = range(-NEIGHBOUR_RANGE, NEIGHBOUR_RANGE + 1)
    for step in (i * CELL_ROW + j for i in steps for j in steps if (i, j) != (0, 0)):
        at = np.minimum(np.searchsorted(cells, cells[alive] + step), len(cells) - 1)
        met = (cells[at] == cells[alive] + step) & (ids[first[at]] < ids[first[alive]])
        probe, at = alive[met], at[met]
        other, own = ranges(first[at], count[at]), np.repeat(first[probe], count[at])
        dx, dy = x[other] - x[own], y[other] - y[own]
        hit = (ids[other] < ids[own]) & (dx * dx + dy * dy <= near_distance * near_distance)
        gone = np.unique(own[hit])
        lost[gone] = True
        alive = alive[~np.isin(first[alive], gone)]
    # A cell's lowest id speaks for its copies.
    lost |= np.repeat(lost[first], count)
    found = np.empty(len(ids), bool)
    found[order] = lost
    return found


def _survivors_of_areas(batches: Iterator[pa.RecordBatch], near_distance: float) -> Iterator[pa.RecordBatch]:
    found = [b for b in batches if b.num_rows]
    if not found:
        return
    links = pa.Table.from_batches(found)
    ids, x1, y1, x2, y2, own = (links.column(c).to_numpy() for c in ("link_id", "x1", "y1", "x2", "y2", "own"))
    keep = own & ~_eliminated(ids, (x1 + x2) / 2, (y1 + y2) / 2, near_distance)
    yield from links.filter(pa.array(keep)).drop_columns("own").to_batches()


def drop_near_duplicates(links: DataFrame, near_distance: float = 0.5) -> DataFrame:
    """The links with no lower-id link whose midpoint is within ``near_distance``, with their geometry.

    Links are dealt by the area of their midpoint. Those within ``near_distance`` of another area go there as
    well, so every task sees all neighbours of its own links and each link is shuffled little more than once.
    A task holds one shuffle partition of links.
    """
    columns = ["link_id", "x1", "y1", "x2", "y2"]
    middle = [(F.col(f"{c}1") + F.col(f"{c}2")) / 2 for c in "xy"]
    dealt = deal_by_area(links.select(*columns), *middle, near_distance).select(*columns, "own")
    schema = "link_id long, x1 double, y1 double, x2 double, y2 double"
    return dealt.mapInArrow(partial(_survivors_of_areas, near_distance=near_distance), schema)


def near_duplicate_survivors(links: DataFrame, near_distance: float = 0.5) -> DataFrame:
    """link_id of every link with no lower-id link whose midpoint is within ``near_distance``."""
    return drop_near_duplicates(links, near_distance).select("link_id")


def near_duplicate_pairs(links: DataFrame, near_distance: float = 0.5) -> DataFrame:
    """Each removed link with the lowest-id link within ``near_distance`` of its midpoint.

    All links of a cell are within reach of the cell's lowest id, so only lower ids in the surrounding
    cells can replace it. Those are searched by finer cells. Where two fine cells are within reach of
    each other as a whole, the lowest id of the one settles all links of the other. Single links are only
    compared across fine cells that the limit passes through, and only if their id is below the best
    one settled so far. Dense cells are therefore not compared link by link.
    """
    side = near_distance * CELL_FACTOR / FINE_CELLS
    mids = link_midpoints(links).withColumn("fx", cell("mx", side)).withColumn("fy", cell("my", side))
    link = F.struct("link_id", "mx", "my")
    fine = (
        mids.groupBy("fx", "fy").agg(F.min(link).alias("low"))
        .withColumn("cx", cell("fx", FINE_CELLS)).withColumn("cy", cell("fy", FINE_CELLS))
    )
    cells = fine.groupBy("cx", "cy").agg(F.min("low").alias("cell_low"))

    # Cells with a lower id in a surrounding cell, then the fine cells of both that may be in reach.
    around = cells.select(F.col("cx").alias("qx"), F.col("cy").alias("qy"), "cell_low", F.explode(_neighbour_offsets()).alias("o")).select(
        "qx", "qy", "cell_low", (F.col("qx") + F.col("o.dx")).alias("cx"), (F.col("qy") + F.col("o.dy")).alias("cy")
    )
    lower = fine.join(around, ["cx", "cy"]).where(F.col("low.link_id") < F.col("cell_low.link_id")).select(
        F.col("qx").alias("cx"), F.col("qy").alias("cy"), F.struct("low", "fx", "fy").alias("other")
    )
    apart = [F.abs(F.col(c) - F.col(f"other.{c}")) for c in ("fx", "fy")]
    farthest = side * F.hypot(*[a + 1 for a in apart])
    nearest = side * F.hypot(*[F.greatest(a - 1, F.lit(0)) for a in apart])
    # The small margins keep rounded cell borders on the side that is tested link by link.
    whole = farthest <= near_distance * (1 - 1e-6)
    settled = (
        fine.select("fx", "fy", "cx", "cy").join(lower, ["cx", "cy"])
        .where(nearest <= near_distance * (1 + 1e-6))
        .groupBy("fx", "fy")
        .agg(F.min(F.when(whole, F.col("other.low"))).alias("inner_low"), F.collect_list(F.when(~whole, F.col("other"))).alias("partly"))
    )
    best = (
        fine.select("fx", "fy", "cx", "cy").join(cells, ["cx", "cy"]).join(settled, ["fx", "fy"], "left")
        .select("fx", "fy", F.least("cell_low", "inner_low").alias("best"), "partly")
    )
    single = (
        best.select(F.col("fx").alias("qx"), F.col("fy").alias("qy"), "best", F.explode("partly").alias("other"))
        .where(F.col("other.low.link_id") < F.col("best.link_id"))
        .select("qx", "qy", "best", F.col("other.fx").alias("fx"), F.col("other.fy").alias("fy"))
        .join(mids, ["fx", "fy"])
        .where(F.col("link_id") < F.col("best.link_id"))
        .select(F.col("qx").alias("fx"), F.col("qy").alias("fy"), link.alias("by"))
    )
    dx, dy = F.col("by.mx") - F.col("mx"), F.col("by.my") - F.col("my")
    compared = mids.join(single, ["fx", "fy"]).where(dx * dx + dy * dy <= near_distance * near_distance)
    found = (
        mids.join(best.select("fx", "fy", F.col("best").alias("by")), ["fx", "fy"])
        .unionByName(compared)
        .groupBy("link_id", "mx", "my")
        .agg(F.min("by").alias("by"))
        .where(F.col("by.link_id") < F.col("link_id"))
    )
    return found.select("link_id", F.col("by.link_id").alias("by_link_id"), F.sqrt(dx * dx + dy * dy).alias("distance"))
