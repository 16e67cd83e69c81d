"""Streaming jobs: typed stop times with a quarantine, and projected shape points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitnet.functions.gtfs_time import time_malformed
from transitnet.operators.geometry_build import project_shapes
from transitnet.operators.timetable import stop_time_seconds
from transitnet.sources.profile import DEFAULT_PROFILE, text_schema
from transitnet.streaming.sinks import batch_writer, read_sink, run_available

MAX_FILES = 64
STOP_TIMES_OUT = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("stop_sequence", T.IntegerType()),
        T.StructField("stop_id", T.StringType()),
        T.StructField("arrival_secs", T.IntegerType()),
        T.StructField("departure_secs", T.IntegerType()),
    ]
)
QUARANTINE_OUT = text_schema(DEFAULT_PROFILE, "stop_times")
SHAPES_OUT = T.StructType(
    [
        T.StructField("shape_id", T.StringType()),
        T.StructField("shape_pt_sequence", T.IntegerType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
    ]
)


def read_table_stream(spark: SparkSession, path: str, schema, max_files: int = MAX_FILES) -> DataFrame:
    """A parquet table, one file or a folder of part files, as a stream of at most ``max_files`` a batch."""
    path = path.rstrip("/")
    # A stream takes a single file only from a pattern; this one matches the path itself.
    pattern = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(pattern)


def ingest_stop_times(stream: DataFrame, sink: str, quarantine: str, checkpoint: str) -> None:
    """Type a stream of stop_times rows; good rows to ``sink``, malformed ones to ``quarantine``."""

    def good(b: DataFrame) -> DataFrame:
        t = stop_time_seconds(b)
        return t.where("time_ok").select(*STOP_TIMES_OUT.fieldNames())

    def bad(b: DataFrame) -> DataFrame:
        return b.where(time_malformed("arrival_time") | time_malformed("departure_time")).select(
            *QUARANTINE_OUT.fieldNames()
        )

    run_available(stream, batch_writer({"sink": (sink, good), "quarantine": (quarantine, bad)}), checkpoint)


def ingest_shape_points(stream: DataFrame, sink: str, checkpoint: str, source_srid=4326, srid=32618) -> None:
    """Project a stream of shape points and append them to ``sink``."""

    def projected(b: DataFrame) -> DataFrame:
        return project_shapes(b, source_srid, srid)

    run_available(stream, batch_writer({"sink": (sink, projected)}), checkpoint)


def stream_stop_times(spark: SparkSession, stream: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Run the stop_times ingestion to completion and return (sink rows, quarantine rows)."""
    ingest_stop_times(stream, f"{out}/sink", f"{out}/quarantine", f"{out}/_checkpoint")
    return (
        read_sink(spark, f"{out}/sink", STOP_TIMES_OUT).select(*STOP_TIMES_OUT.fieldNames()),
        read_sink(spark, f"{out}/quarantine", QUARANTINE_OUT).select(*QUARANTINE_OUT.fieldNames()),
    )


def stream_project_shapes(spark: SparkSession, stream: DataFrame, out: str) -> DataFrame:
    ingest_shape_points(stream, f"{out}/sink", f"{out}/_checkpoint")
    return read_sink(spark, f"{out}/sink", SHAPES_OUT).select(*SHAPES_OUT.fieldNames())
