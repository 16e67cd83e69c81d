"""Idempotent micro-batch sinks.

Each micro-batch is written to its own ``batch=<id>`` folder in overwrite mode. Structured
Streaming replays an unfinished batch with the same id and the same rows after a restart, so
a replay replaces whatever a failed attempt left behind: every input row ends up in the sink
exactly once. Progress is tracked in the query's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def batch_writer(outputs: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]]):
    """A foreachBatch function writing one or more projections of each batch idempotently."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for path, select in outputs.values():
                select(batch).write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")
        finally:
            batch.unpersist()

    return write


def read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    """All committed rows of a batch-folder sink (empty with ``schema`` before any batch)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:  # no batch folder yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


def run_available(
    stream: DataFrame, write_fn, checkpoint: str, name: str | None = None
) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    writer = stream.writeStream.foreachBatch(write_fn).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
