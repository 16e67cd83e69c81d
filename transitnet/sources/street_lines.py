"""External line layers in planar metres (WKT tables, GeoJSON files) as network input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitnet.functions.wkt import parse_linestring
from transitnet.operators.ids import dense_index
from transitnet.operators.lines import drop_closed_lines


def parse_street_lines(street_lines: DataFrame, geom_col: str = "geom_wkt") -> DataFrame:
    """line_id, route_count, n_points, points, valid (parses and has at least two points)."""
    points, ok = parse_linestring(geom_col)
    parsed = street_lines.select("line_id", "route_count", points.alias("points"), ok.alias("_ok"))
    n = F.coalesce(F.size("points"), F.lit(0))
    return parsed.select(
        "line_id",
        "route_count",
        F.when(F.col("points").isNull(), 0).otherwise(n).cast("int").alias("n_points"),
        "points",
        (F.col("_ok") & (n >= 2)).alias("valid"),
    )


def classify_street_lines(parsed: DataFrame) -> DataFrame:
    """Adds ``reason``: null for accepted rows, else why the row is rejected.

    Rejected: a null line_id, a line_id on more than one row (all such rows), or a geometry
    that is not a usable line.
    """
    counts = parsed.where(F.col("line_id").isNotNull()).groupBy("line_id").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    j = parsed.join(counts, "line_id", "left")
    reason = (
        F.when(F.col("line_id").isNull(), "null_id")
        .when(F.col("_rows") > 1, "repeated_id")
        .when(~F.col("valid"), "invalid_geometry")
    )
    return j.withColumn("reason", reason).drop("_rows")


def import_street_lines(street_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(imported links, quarantine): accepted open lines, and rejected rows with a reason."""
    classified = classify_street_lines(parse_street_lines(street_lines))
    accepted = classified.where(F.col("reason").isNull())
    imported = drop_closed_lines(accepted).select(
        F.col("line_id").alias("link_id"), "route_count", "n_points", "points"
    )
    quarantine = classified.where(F.col("reason").isNotNull()).select(
        "line_id", "route_count", "n_points", "reason"
    )
    return imported, quarantine


def _feature_lines(spark: SparkSession, path: str, id_property: str) -> DataFrame:
    """feature_id, the feature's text, part, points and usable: a row for every line, or one for a feature without any."""
    kind, coordinates = F.get_json_object("value", "$.geometry.type"), F.get_json_object("value", "$.geometry.coordinates")
    parts = F.when(kind == "LineString", F.concat(F.lit("["), coordinates, F.lit("]"))).when(kind == "MultiLineString", coordinates)
    lines = spark.read.text(path).select(
        F.get_json_object("value", f"$.properties.{id_property}").try_cast("long").alias("feature_id"),
        F.col("value").alias("feature"),
        F.posexplode_outer(F.from_json(parts, "array<array<array<double>>>")).alias("part", "line"),
    )
    points = F.transform("line", lambda p: F.struct(F.get(p, F.lit(0)).alias("x"), F.get(p, F.lit(1)).alias("y")))
    usable = (F.size("points") >= 2) & F.forall("points", lambda p: p["x"].isNotNull() & p["y"].isNotNull())
    return lines.withColumn("points", points).withColumn("usable", F.coalesce(usable, F.lit(False))).drop("line")


def read_line_features(spark: SparkSession, path: str, id_property: str = "link_id") -> DataFrame:
    """line_id, feature_id and points of every line in newline-delimited GeoJSON (one feature per line of text).

    Each part of a MultiLineString is a line of its own. Lines are numbered from 0 by their feature's
    integer ``id_property`` (null sorts first and is allowed) and by part. Other geometries, lines of fewer
    than two points or with missing coordinates, and text that is no feature are left out.
    """
    usable = _feature_lines(spark, path, id_property).where("usable").withColumn("feature", F.xxhash64("feature"))
    return dense_index(usable, ["feature_id", "feature", "part"], "line_id").select("line_id", "feature_id", "points")


def import_line_features(spark: SparkSession, path: str, id_property: str = "link_id") -> tuple[DataFrame, DataFrame]:
    """(imported links, quarantine) of a newline-delimited GeoJSON layer, read like ``read_line_features``.

    Imported links have link_id, n_points and points, one row for each open line; the parts of one feature
    share its id. The quarantine keeps the text of every feature that has no id, and of every line that is
    not usable, with the reason.
    """
    lines = _feature_lines(spark, path, id_property)
    reason = F.when(F.col("feature_id").isNull(), "null_id").when(~F.col("usable"), "invalid_geometry")
    judged = lines.withColumn("reason", reason)
    imported = drop_closed_lines(judged.where("reason is null")).select(
        F.col("feature_id").alias("link_id"), F.size("points").alias("n_points"), "points"
    )
    return imported, judged.where("reason is not null").select("feature_id", "part", "reason", "feature")
