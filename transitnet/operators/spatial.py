"""Distance join of points to line segments on a grid.

Each point falls in exactly one square cell. Each segment is expanded to every cell that its
``tolerance``-neighbourhood touches: the grid columns its padded x-range spans, and within each
column only the rows its y-range over that column (padded) spans. Long diagonal segments thus
cover a band of cells, not their whole bounding box. The equi-join on the cell then meets each
(point, segment) pair at most once, and the exact distance to the closed segment filters it.

Cell size trades fan-out against join width: about the typical segment length works well
(segments cover one or two cells, and a cell holds few points).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitnet.functions.geometry import cell, point_segment_distance

DEFAULT_CELL = 32.0
# Side of the areas that points are dealt by; a small part of them lies near the border of two.
AREA_METRES = 32.0


def deal_by_area(points: DataFrame, x: Column, y: Column, reach: float, inner: float = 0.0) -> DataFrame:
    """Every row once for each area within ``reach`` of its place, shuffled so that an area's rows share a task.

    ``own`` marks the one row in the place's own area, and ``inner`` the rows within ``inner`` of the area.
    """
    def areas(c: str, far: float):
        far = far * (1 + 1e-6)
        return F.sequence(cell(F.col(c) - far, AREA_METRES), cell(F.col(c) + far, AREA_METRES))

    return (
        points.withColumns({"_x": x, "_y": y})
        .withColumn("_ax", F.explode(areas("_x", reach))).withColumn("_ay", F.explode(areas("_y", reach)))
        .withColumn("own", (F.col("_ax") == cell("_x", AREA_METRES)) & (F.col("_ay") == cell("_y", AREA_METRES)))
        .withColumn("inner", F.array_contains(areas("_x", inner), F.col("_ax")) & F.array_contains(areas("_y", inner), F.col("_ay")))
        .repartition("_ax", "_ay")
        .drop("_x", "_y", "_ax", "_ay")
    )


def ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, ``count`` of them each, one range after the other."""
    return np.arange(count.sum()) + np.repeat(start - (np.cumsum(count) - count), count)


def segment_cells(links: DataFrame, tolerance: float, cell_size: float = DEFAULT_CELL) -> DataFrame:
    """links with an extra (cx, cy) row for every grid cell within ``tolerance`` of the segment."""
    c = float(cell_size)
    # A small relative pad keeps cell coverage a superset despite rounding; the exact
    # distance test runs afterwards.
    pad = float(tolerance) * 1.000001 + 1e-9 * c
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    minx = F.least(x1, x2)
    maxx = F.greatest(x1, x2)
    col_lo = F.floor((minx - pad) / c).cast("long")
    col_hi = F.floor((maxx + pad) / c).cast("long")
    with_cols = links.withColumn("cx", F.explode(F.sequence(col_lo, col_hi)))
    cx = F.col("cx")
    xa = F.greatest(cx * c - pad, minx)
    xb = F.least((cx + 1) * c + pad, maxx)
    slope = F.try_divide(y2 - y1, F.when(x2 != x1, x2 - x1))
    ya = F.when(x1 == x2, F.least(y1, y2)).otherwise(y1 + (xa - x1) * slope)
    yb = F.when(x1 == x2, F.greatest(y1, y2)).otherwise(y1 + (xb - x1) * slope)
    row_lo = F.floor((F.least(ya, yb) - pad) / c).cast("long")
    row_hi = F.floor((F.greatest(ya, yb) + pad) / c).cast("long")
    return with_cols.withColumn("cy", F.explode(F.sequence(row_lo, row_hi)))


def points_near_segments(
    points: DataFrame,
    links: DataFrame,
    tolerance: float,
    point_id: str = "endpoint_id",
    cell_size: float = DEFAULT_CELL,
    with_cell: bool = False,
) -> DataFrame:
    """(point_id, link_id, distance) for every point within ``tolerance`` of a segment (inclusive).

    ``with_cell`` adds the point's cell as ``cx`` and ``cy``. Rows are already together by cell, so grouping by
    the cell and the point doesn't shuffle them again.
    """
    pts = points.select(point_id, "x", "y").withColumn("cx", cell("x", cell_size)).withColumn(
        "cy", cell("y", cell_size)
    )
    segs = segment_cells(links.select("link_id", "x1", "y1", "x2", "y2"), tolerance, cell_size)
    d = point_segment_distance("x", "y", "x1", "y1", "x2", "y2")
    return (
        pts.join(segs, ["cx", "cy"])
        .select(point_id, "link_id", d.alias("distance"), *(["cx", "cy"] if with_cell else []))
        .where(F.col("distance") <= F.lit(float(tolerance)))
    )
