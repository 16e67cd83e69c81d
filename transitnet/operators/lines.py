"""Polylines: building them from points, chopping them into two-point links, closed lines.

The network build never needs a whole shape in one row: ``chop_point_rows`` puts all points in
order over all partitions (a range shuffle, see ``ids.in_order``) and pairs each point with its
successor where it lies, so a shape holding a large share of all points is spread over many tasks. ``build_lines`` produces the one-row-per-shape polyline table for inspection
and export.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitnet.operators.ids import in_order, number_tagged, offset_of, partition_of

# Points are paired in blocks of at most 2^BLOCK_BITS, however large the batches they come in.
BLOCK_BITS = 14
AFTER = [("x2", T.DoubleType()), ("y2", T.DoubleType()), ("_same", T.BooleanType()), ("_run", T.LongType())]


def valid_points(points: DataFrame, key: str = "shape_id", order: str = "shape_pt_sequence"):
    """Points that can take part in a line: those with a sequence number.

    Projected points always carry both coordinates (rows without them are not projected), so
    no coordinate test is added here; such a test would be pushed below the projection and
    re-evaluate it.
    """
    return points.where(F.col(order).isNotNull())


def build_lines(points: DataFrame, key: str = "shape_id", order: str = "shape_pt_sequence"):
    """One row per key: ``n_points`` and the points ordered by (order, x, y).

    Repeated points stay repeated; sequences need not be consecutive.
    """
    pts = valid_points(points, key, order)
    agg = pts.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col(order).alias("s"), "x", "y"))).alias("_p")
    )
    return agg.select(
        key,
        F.size("_p").cast("int").alias("n_points"),
        F.transform("_p", lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y"))).alias(
            "points"
        ),
    )


def _beside_next(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each point of a partition with the one after it, and the offset at which its line begins here.

    ``_same`` tells whether both are on one line; it is null for the last point, whose successor is elsewhere.
    """
    def beside(points: pa.Table, x2, y2, same, run) -> pa.Table:
        for (name, _), values in zip(AFTER, (x2, y2, same, run)):
            points = points.append_column(name, values)
        return points

    last, run = None, 0
    size = 1 << BLOCK_BITS
    for block in (b.slice(at, size) for b in batches for at in range(0, b.num_rows, size)):
        points = pa.Table.from_batches([block])
        points = points if last is None else pa.concat_tables([last, points])
        here, after = points.slice(0, len(points) - 1), points.slice(1)
        same = pc.fill_null(pc.equal(here["_k"].combine_chunks(), after["_k"].combine_chunks()), False)
        begins = np.where(same.to_numpy(zero_copy_only=False), 0, after["_off"].to_numpy())
        runs = np.maximum.accumulate(np.concatenate([[run], begins]))
        yield from beside(here, after["x"], after["y"], same, pa.array(runs[:-1])).to_batches()
        last, run = points.slice(len(points) - 1), int(runs[-1])
    if last is not None:
        yield from beside(last, pa.nulls(1, pa.float64()), pa.nulls(1, pa.float64()), pa.nulls(1, pa.bool_()), pa.array([run])).to_batches()


def chop_point_rows(
    points: DataFrame,
    key: str = "shape_id",
    order: str = "shape_pt_sequence",
    number: str | None = None,
) -> DataFrame:
    """Links between consecutive points of each line, from point rows.

    Output: key, pos (0-based index of the link's first point in the line's ordered point
    list, repeats counted), x1, y1, x2, y2. Zero-length links are dropped. ``number`` names
    an optional column with dense numbers from 0 in the order of (key, pos).

    The points are shuffled once. Only the first point of every partition, and the number of
    earlier points on its line, go to the partition before it and to its own.
    """
    pts = valid_points(points, key, order).select(
        F.col(key).alias("_k"), F.col(order).alias("_s"), "x", "y"
    )
    placed = in_order(pts, ["_k", "_s", "x", "y"]).select(
        "_k", "x", "y", partition_of("_tag").alias("_part"), offset_of("_tag").alias("_off")
    )
    runs = placed.groupBy("_part", "_k").agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct("_off", "x", "y")).alias("_at"))
    before = Window.partitionBy("_k").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    heads = runs.withColumn("_earlier", F.coalesce(F.sum("_n").over(before), F.lit(0))).where("_at._off = 0")
    # One row per partition.
    borders = heads.select(
        "_part", "_earlier", F.lead(F.struct("_k", "_at.x", "_at.y")).over(Window.orderBy("_part")).alias("_head")
    )
    schema = T.StructType([*placed.schema.fields, *(T.StructField(*field) for field in AFTER)])
    at_border = F.col("_same").isNull()
    links = (
        placed.mapInArrow(_beside_next, schema)
        .join(F.broadcast(borders), "_part")
        .where(F.col("_same") | (at_border & (F.col("_k") == F.col("_head._k"))))
        .select(
            F.col("_k").alias(key),
            (F.col("_off") - F.col("_run") + F.when(F.col("_run") == 0, F.col("_earlier")).otherwise(0)).cast("int").alias("pos"),
            F.col("x").alias("x1"),
            F.col("y").alias("y1"),
            F.when(at_border, F.col("_head.x")).otherwise(F.col("x2")).alias("x2"),
            F.when(at_border, F.col("_head.y")).otherwise(F.col("y2")).alias("y2"),
        )
        .where((F.col("x1") != F.col("x2")) | (F.col("y1") != F.col("y2")))
    )
    return number_tagged(links.withColumn("_tag", F.monotonically_increasing_id()), number) if number else links


def chop_polylines(lines: DataFrame, key: str = "shape_id", points: str = "points") -> DataFrame:
    """Links between consecutive points of array-valued lines; zero-length links dropped."""
    p = F.col(points)
    n = F.size(p)
    pairs = F.when(
        n >= 2,
        F.arrays_zip(
            F.slice(p, 1, n - 1).alias("a"), F.slice(p, 2, n - 1).alias("b")
        ),
    ).otherwise(F.array().cast("array<struct<a:struct<x:double,y:double>,b:struct<x:double,y:double>>>"))
    exploded = lines.select(key, F.posexplode(pairs).alias("pos", "pr"))
    return exploded.select(
        key,
        F.col("pos").cast("int").alias("pos"),
        F.col("pr.a.x").alias("x1"),
        F.col("pr.a.y").alias("y1"),
        F.col("pr.b.x").alias("x2"),
        F.col("pr.b.y").alias("y2"),
    ).where((F.col("x1") != F.col("x2")) | (F.col("y1") != F.col("y2")))


def polyline_length(points: str = "points"):
    """Sum of distances between consecutive points of an array-valued line (0 below 2 points)."""
    p = F.col(points)
    n = F.size(p)
    steps = F.zip_with(
        F.slice(p, 1, F.greatest(n - 1, F.lit(1))),
        F.slice(p, 2, F.greatest(n - 1, F.lit(1))),
        lambda a, b: F.sqrt((b["x"] - a["x"]) * (b["x"] - a["x"]) + (b["y"] - a["y"]) * (b["y"] - a["y"])),
    )
    total = F.aggregate(steps, F.lit(0.0), lambda acc, d: acc + F.coalesce(d, F.lit(0.0)))
    return F.when(n >= 2, total).otherwise(F.lit(0.0))


def drop_closed_lines(lines: DataFrame, points: str = "points") -> DataFrame:
    """Keep lines whose first and last points differ (closed loops are dropped)."""
    first = F.try_element_at(F.col(points), F.lit(1))
    last = F.try_element_at(F.col(points), F.lit(-1))
    closed = (first["x"] == last["x"]) & (first["y"] == last["y"])
    return lines.where(~closed)
