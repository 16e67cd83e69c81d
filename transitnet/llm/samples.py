"""Bounded training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, limit: int) -> DataFrame:
    """About ``limit`` rows chosen by a hash of their values, or all rows if there are fewer.

    The same rows give the same sample, however they are partitioned.
    """
    n = rows.count()
    if n <= limit:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit(17), *rows.columns), F.lit(n)) < limit)
