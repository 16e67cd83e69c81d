"""Planar geometry as column expressions on flat ``double`` coordinates (metres)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def distance(x1, y1, x2, y2) -> Column:
    """Euclidean distance between two points."""
    dx = col_(x2) - col_(x1)
    dy = col_(y2) - col_(y1)
    return F.sqrt(dx * dx + dy * dy)


def segment_position(px, py, ax, ay, bx, by, clamp: bool = True) -> Column:
    """Parameter t of the projection of p onto segment a-b (0 at a, 1 at b).

    With ``clamp`` the value is limited to [0, 1]; a zero-length segment gives 0.
    """
    dx = col_(bx) - col_(ax)
    dy = col_(by) - col_(ay)
    num = (col_(px) - col_(ax)) * dx + (col_(py) - col_(ay)) * dy
    den = dx * dx + dy * dy
    t = F.coalesce(F.try_divide(num, F.when(den > 0, den)), F.lit(0.0))
    if clamp:
        t = F.least(F.greatest(t, F.lit(0.0)), F.lit(1.0))
    return t


def point_segment_distance(px, py, ax, ay, bx, by) -> Column:
    """Distance from point p to the closed segment a-b (nearest point clamped to the ends)."""
    t = segment_position(px, py, ax, ay, bx, by)
    qx = col_(ax) + t * (col_(bx) - col_(ax))
    qy = col_(ay) + t * (col_(by) - col_(ay))
    return distance(px, py, qx, qy)


def cell(v, size: float) -> Column:
    """Grid cell index of a coordinate for square cells of ``size`` metres."""
    return F.floor(col_(v) / F.lit(float(size))).cast("long")


def point_struct(x, y) -> Column:
    return F.struct(col_(x).cast("double").alias("x"), col_(y).cast("double").alias("y"))



_SPREAD_STEPS = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)


def with_morton_key(df, x, y, size: float, name: str = "zkey"):
    """df with ``name``: the Z-order key of the grid cell holding (x, y).

    Nearby cells get nearby keys, so range-partitioning on the key gives tasks compact areas
    rather than thin strips. Cells are taken modulo 2^32 per axis, which only matters for
    locality, never for results. Each bit-spreading step is its own projection, so the
    expression stays linear in size.
    """
    out = df.withColumn("_zx", F.floor(col_(x) / F.lit(float(size))).cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))
    out = out.withColumn("_zy", F.floor(col_(y) / F.lit(float(size))).cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))
    for shift, mask in _SPREAD_STEPS:
        for c in ("_zx", "_zy"):
            out = out.withColumn(c, F.col(c).bitwiseOR(F.shiftleft(c, shift)).bitwiseAND(F.lit(mask)))
    return out.withColumn(name, F.col("_zx").bitwiseOR(F.shiftleft("_zy", 1))).drop("_zx", "_zy")
