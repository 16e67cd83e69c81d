"""Tables that are replaced as a whole, with readers never seeing a part of a write.

Each write goes to a new folder under the table's path. Only when it is complete is its name added to
``_versions``, and readers take the latest name there. A write that fails leaves the earlier table as
it was. Earlier versions are kept; removing them is left to whoever owns the storage.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from transitnet.session import shuffles_removed

VERSIONS = "written long, key string, folder string"


def publish(df: DataFrame, path: str, key: str = "", kind: str = "parquet") -> DataFrame:
    """Replace the table at ``path`` and return it as read back; ``key`` tells what it was made from.

    ``kind`` is the file format; lines of text are published like any table. Parquet files are compressed with
    zstd, since coordinates, sorted ids and WKT take a quarter less room than with Spark's default codec.
    """
    spark, folder = df.sparkSession, uuid.uuid4().hex
    writer = df.write.format(kind)
    with shuffles_removed(spark):
        (writer.option("compression", "zstd") if kind == "parquet" else writer).save(f"{path}/{folder}")
    version = spark.createDataFrame([(time.time_ns(), key, folder)], VERSIONS)
    version.coalesce(1).write.mode("append").json(f"{path}/_versions")
    return spark.read.format(kind).load(f"{path}/{folder}")


def published(spark: SparkSession, path: str, key: str | None = None, kind: str = "parquet") -> DataFrame | None:
    """The latest complete table at ``path``, or None if there is none or it has another key."""
    try:
        latest = spark.read.schema(VERSIONS).json(f"{path}/_versions").orderBy("written", ascending=False).first()
    except AnalysisException:
        return None
    if latest is None or key is not None and latest["key"] != key:
        return None
    return spark.read.format(kind).load(f"{path}/{latest['folder']}")
