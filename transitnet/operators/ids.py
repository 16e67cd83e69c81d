"""Dense, deterministic ids at any scale.

A global ``row_number`` runs in one task, and ``monotonically_increasing_id`` alone depends on
partitioning. Here rows are range-partitioned on the order key, sorted within each partition,
tagged with their (partition, offset) and checkpointed, so the tags are frozen. Per-partition
counts (one row per partition) give each partition's starting id; the final id is that start
plus the row's offset. The result is the row's rank in the total order, whatever the input
partitioning, and the only data movement is one range shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitnet.session import materialize

_LOCAL_BITS = 33


def partition_of(tag: str) -> Column:
    """The partition that a ``monotonically_increasing_id`` was given in."""
    return F.shiftright(tag, _LOCAL_BITS)


def offset_of(tag: str) -> Column:
    """The row's place in that partition, from 0."""
    return F.col(tag).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))


def in_order(df: DataFrame, order_cols: list, num_partitions: int | None = None) -> DataFrame:
    """The rows in order over all partitions, frozen, each with its partition and offset in ``_tag``."""
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(parts, *order_cols).sortWithinPartitions(*order_cols)
    return materialize(ordered.withColumn("_tag", F.monotonically_increasing_id()))


def dense_index(
    df: DataFrame,
    order_cols: list,
    name: str = "id",
    start: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based (or ``start``-based) rank of each row by ``order_cols``.

    Rows that tie on the whole order key get consecutive ids in arbitrary order, so the key
    should be unique unless tied rows are interchangeable.
    """
    return number_tagged(in_order(df, order_cols, num_partitions), name, start)


def number_tagged(tagged: DataFrame, name: str, start: int = 0) -> DataFrame:
    """Replace ``_tag``, a ``monotonically_increasing_id``, by dense numbers in the same order.

    Every run over ``tagged`` must give the same rows in the same partitions.
    """
    tagged = tagged.withColumn("_part", partition_of("_tag")).withColumn("_off", offset_of("_tag"))
    # One row per partition: bounded by the partition count, never by the data.
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base")
    )
    out = tagged.join(F.broadcast(starts), "_part").withColumn(
        name, (F.col("_base") + F.col("_off") + F.lit(start)).cast("long")
    )
    return out.drop("_tag", "_part", "_off", "_base")


def compact_index(df: DataFrame, source: str, name: str = "id", bucket_bits: int = 17) -> DataFrame:
    """Add ``name``: the 0-based rank of each row's ``source`` among all rows' values.

    ``source`` must hold distinct non-negative longs taken from an existing numbering (for
    example the dense ids of the rows that passed a filter). Values are grouped in blocks of
    2^bucket_bits consecutive numbers: each block is ranked on its own (a window over at most
    that many rows) and offset by the counts of the blocks before it, which form a table of
    one row per block. No range sampling or checkpoint is needed, because the source
    numbering is already fixed.
    """
    blocked = df.withColumn("_blk", F.shiftright(F.col(source), bucket_bits))
    counts = blocked.groupBy("_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    ranked = blocked.withColumn(
        "_r", F.row_number().over(Window.partitionBy("_blk").orderBy(source)) - 1
    )
    return (
        ranked.join(starts, "_blk")
        .withColumn(name, (F.col("_base") + F.col("_r")).cast("long"))
        .drop("_blk", "_r", "_base")
    )
