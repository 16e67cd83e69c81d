"""Session-level helpers: the shared checkpoint folder and output locations."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OUTPUT_ROOT_CONF = "spark.transitnet.output.root"
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Checkpoints cut lineage for the dense-id and iterative graph steps; they must live on a
    file system every executor can reach. When the setting is missing, a folder inside the
    session's warehouse is used, never a machine-local temporary folder.
    """
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        # Unset: fall back to the session's warehouse, which is shared storage on a cluster.
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        conf = f"{warehouse}/_transitnet_checkpoints"
    spark.sparkContext.setCheckpointDir(conf)
    return spark.sparkContext.getCheckpointDir()


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of actions begun here as soon as they end.

    Otherwise they stay until the driver collects its garbage, so that a build of many steps fills the disks with
    files that no later step reads.
    """
    before = spark.conf.get(CLEANUP_CONF, None)
    spark.conf.set(CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEANUP_CONF)
        else:
            spark.conf.set(CLEANUP_CONF, before)


def materialize(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: freeze nondeterministic columns and cut lineage."""
    checkpoint_dir(df.sparkSession)
    with shuffles_removed(df.sparkSession):
        # The setting holds for DataFrames made under it.
        return df.select("*").checkpoint(eager=True)


def output_root(spark: SparkSession, job: str, tables_dir: str | None = None) -> str:
    """Folder where a named job writes its tables.

    Taken from the ``spark.transitnet.output.root`` setting, else a ``transitnet`` folder beside the
    checkpoints. The input folder is hashed into the path so that runs over different inputs
    never share stage tables or stream checkpoints, while reruns over the same input do.
    """
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if not root:
        base = checkpoint_dir(spark).rstrip("/")
        root = base.rsplit("/", 1)[0] + "/transitnet-output"
    parts = [root.rstrip("/"), job]
    if tables_dir is not None:
        key = os.path.abspath(tables_dir) if "://" not in tables_dir else tables_dir
        parts.append(hashlib.sha1(key.encode("utf-8")).hexdigest()[:12])
    return "/".join(parts)
