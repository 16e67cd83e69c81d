"""Well-known text and GeoJSON for points and two-point lines, written and parsed with built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal notation with micrometre resolution: large projected values never switch to
# scientific notation, and the text reads back within 1 mm.
COORD_FORMAT = "%.6f"

# A LINESTRING in any letter case, optional blanks before the parenthesis, then the point list.
LINESTRING_PATTERN = r"^\s*(?i:linestring)\s*\((.*)\)\s*$"
EMPTY_PATTERN = r"^\s*(?i:linestring)\s+(?i:empty)\s*$"
NUMBER_PATTERN = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
POINT_PATTERN = rf"^\s*({NUMBER_PATTERN})\s+({NUMBER_PATTERN})\s*$"


def segment_wkt(x1, y1, x2, y2) -> Column:
    """'LINESTRING (x1 y1, x2 y2)' in plain decimals."""
    f = COORD_FORMAT
    return F.format_string(f"LINESTRING ({f} {f}, {f} {f})", x1, y1, x2, y2)


def parse_linestring(text) -> tuple[Column, Column]:
    """(points, ok) for WKT line text.

    ``points`` is an array of (x, y) doubles in written order, empty for ``LINESTRING EMPTY``,
    and null when the text is null or cannot be parsed. ``ok`` says whether it parsed.
    """
    t = F.col(text) if isinstance(text, str) else text
    body = F.regexp_extract(t, LINESTRING_PATTERN, 1)
    is_line = t.rlike(LINESTRING_PATTERN)
    is_empty = t.rlike(EMPTY_PATTERN)
    pieces = F.split(body, ",")
    parsed = F.transform(
        pieces,
        lambda p: F.struct(
            F.regexp_extract(p, POINT_PATTERN, 1).try_cast("double").alias("x"),
            F.regexp_extract(p, POINT_PATTERN, 2).try_cast("double").alias("y"),
            p.rlike(POINT_PATTERN).alias("ok"),
        ),
    )
    all_ok = F.forall(parsed, lambda p: p["ok"])
    points = F.transform(parsed, lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y")))
    empty = F.array().cast("array<struct<x:double,y:double>>")
    out = (
        F.when(t.isNull(), F.lit(None))
        .when(is_empty, empty)
        .when(is_line & all_ok, points)
    )
    return out, t.isNotNull() & (is_empty | (is_line & F.coalesce(all_ok, F.lit(False))))
