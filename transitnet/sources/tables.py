"""Feed tables stored as parquet, one ``<table>.parquet`` per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitnet.sources.profile import DEFAULT_PROFILE, text_schema


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A parquet table as stored."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_profile_table(
    spark: SparkSession, tables_dir: str, name: str, profile=None
) -> DataFrame:
    """A parquet feed table with the profile's declared column types (times stay text).

    Columns are selected by name and cast, so the scan reads only declared columns.
    """
    profile = profile or DEFAULT_PROFILE
    schema = text_schema(profile, name)
    df = read_table(spark, tables_dir, name)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
