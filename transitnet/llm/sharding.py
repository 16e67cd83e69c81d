"""Place rows on shards through a permutation-filled lookup table.

Every shard has its own preference order over the slots of a prime-sized table. Shards take turns
claiming their next free slot until the table is full, so all shards own nearly the same number of
slots, and adding or removing one shard moves few others. A row's key is hashed to a slot, and the
slot names the shard.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> np.ndarray:
    """The index of the shard that owns each slot.

    ``size`` must be a prime, at least the number of shards; a hundred slots for each shard keep the
    shares within about one per cent of each other. Shard names must be distinct.
    """
    if size < 3 or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError(f"table size {size} is not a prime above 2")
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct, at least one and at most one for each slot")
    at = [xxhash.xxh64_intdigest(name, seed=1) % size for name in shards]
    step = [xxhash.xxh64_intdigest(name, seed=2) % (size - 1) + 1 for name in shards]
    owner = [-1] * size
    filled = 0
    while True:
        for shard in range(len(shards)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % size
            owner[at[shard]] = shard
            filled += 1
            if filled == size:
                return np.array(owner)


def assign_shards(rows: DataFrame, key: str, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """Rows with the columns ``slot`` (int) and ``shard`` (string) of their key.

    Equal keys share a slot, and a null key has a slot like any other value. Repeated rows stay. If the
    input already has columns named ``slot`` or ``shard``, the new ones replace them. The lookup table
    has ``size`` rows whatever the input holds, so it is broadcast and the rows are not shuffled.
    """
    owner = lookup_table(shards, size)
    table = rows.sparkSession.createDataFrame(
        [(slot, shards[shard]) for slot, shard in enumerate(owner.tolist())], "_slot int, _shard string"
    )
    slots = F.pmod(F.xxhash64(F.col(key)), F.lit(size)).cast("int")
    placed = rows.withColumn("_slot", slots).join(F.broadcast(table), "_slot")
    kept = [F.col(c) for c in rows.columns if c not in ("slot", "shard", "_slot", "_shard")]
    return placed.select(*kept, F.col("_slot").alias("slot"), F.col("_shard").alias("shard"))
