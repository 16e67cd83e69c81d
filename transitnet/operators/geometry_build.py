"""Projecting feed coordinates to planar metres."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitnet.functions.projection import project_columns, zone_bounds


def project_points(df: DataFrame, lon: str, lat: str, keep: list[str], source_srid=4326, srid=32618):
    """Rows with both coordinates present, with projected ``x`` and ``y`` added to ``keep``."""
    present = df.where(F.col(lon).isNotNull() & F.col(lat).isNotNull()).select(*keep, lon, lat)
    return project_columns(present, lon, lat, "x", "y", source_srid, srid).select(*keep, "x", "y")


def project_shapes(shapes: DataFrame, source_srid: int = 4326, srid: int = 32618) -> DataFrame:
    """shape_id, shape_pt_sequence, x, y for every shape point with both coordinates."""
    return project_points(
        shapes, "shape_pt_lon", "shape_pt_lat", ["shape_id", "shape_pt_sequence"], source_srid, srid
    )


def project_stops(stops: DataFrame, source_srid: int = 4326, srid: int = 32618) -> DataFrame:
    """stop_id, x, y; stops outside the zone's valid area keep their row with null x and y."""
    lon, lat = F.col("stop_lon").cast("double"), F.col("stop_lat").cast("double")
    if source_srid == srid:
        inside = F.lit(True)
    else:
        lo_lon, hi_lon, lo_lat, hi_lat = zone_bounds(srid)
        inside = lon.between(lo_lon, hi_lon) & lat.between(lo_lat, hi_lat)
    present = stops.where(F.col("stop_lon").isNotNull() & F.col("stop_lat").isNotNull()).select(
        "stop_id", "stop_lon", "stop_lat", inside.alias("_inside")
    )
    projected = project_columns(present, "stop_lon", "stop_lat", "x", "y", source_srid, srid)
    return projected.select(
        "stop_id", F.when(F.col("_inside"), F.col("x")).alias("x"), F.when(F.col("_inside"), F.col("y")).alias("y")
    )
