"""Stage tables that an interrupted build can resume from.

Every stage is a table under ``<root>/<stage>[/<variant>]``, published whole under a key made of the
input, the parameters and ``STAGE_VERSION``. The variant names the parameters the stage depends on,
so builds that differ only in later parameters share their earlier stages. A stage whose latest
table has the current key is read back instead of recomputed; a write that was cut off was never
published and is done again.

Reading a stage back after writing it also cuts the lineage, so later stages start from
files on the shared file system rather than recomputing earlier ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitnet.sources.versions import publish, published

# Raise this when an operator's results or a table's columns change, so that stages written before are not reused.
STAGE_VERSION = 3


def content_fingerprint(df: DataFrame) -> str:
    """Row count and an order-independent hash sum of all columns."""
    h = F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(h).alias("h")).first()
    return f"{row['n']}:{row['h']}"


class StageStore:
    def __init__(self, spark: SparkSession, root: str, fingerprint: str, reuse: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fingerprint = fingerprint
        self.reuse = reuse
        self.reused: list[str] = []
        self.computed: list[str] = []

    def path(self, stage: str, variant: str = "") -> str:
        return f"{self.root}/{stage}" + (f"/{variant}" if variant else "")

    def _key(self, stage: str, variant: str = "") -> str:
        return hashlib.sha1(f"{STAGE_VERSION}|{stage}|{variant}|{self.fingerprint}".encode()).hexdigest()

    def is_complete(self, stage: str, variant: str = "") -> bool:
        return published(self.spark, self.path(stage, variant), self._key(stage, variant)) is not None

    def save(self, stage: str, df: DataFrame, variant: str = "") -> DataFrame:
        self.computed.append(stage)
        return publish(df, self.path(stage, variant), self._key(stage, variant))

    def stage(self, stage: str, build: Callable[[], DataFrame], variant: str = "") -> DataFrame:
        """The stage table: reused when complete for this input, else built and written."""
        found = published(self.spark, self.path(stage, variant), self._key(stage, variant)) if self.reuse else None
        if found is not None:
            self.reused.append(stage)
            return found
        return self.save(stage, build(), variant)

    def read(self, stage: str, variant: str = "") -> DataFrame:
        """The latest table of a stage, whatever it was made from."""
        found = published(self.spark, self.path(stage, variant))
        if found is None:
            raise FileNotFoundError(f"no complete table at {self.path(stage, variant)}")
        return found
