"""Placement of rows on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime
size.  The shards take turns, each claiming its next free slot, until the
table is full.  All shards then own almost equally many slots, and when a
shard joins or leaves, most slots keep their owner.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A prime; a hundred times the number of shards keeps their shares within a per cent or so.
TABLE_SIZE = 65_537


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> np.ndarray:
    """The index of the owning shard for each slot."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards need distinct names, and at least one")
    if size < len(shards) or any(size % n == 0 for n in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime no smaller than the number of shards")
    offsets = [xxhash.xxh64_intdigest(name, 1) % size for name in shards]
    skips = [xxhash.xxh64_intdigest(name, 2) % (size - 1) + 1 for name in shards]
    table, turns, claimed = np.full(size, -1, np.int32), [0] * len(shards), 0
    while True:
        for shard in range(len(shards)):
            while table[slot := (offsets[shard] + turns[shard] * skips[shard]) % size] >= 0:
                turns[shard] += 1
            table[slot] = shard
            claimed += 1
            if claimed == size:
                return table


def assign_shards(rows: DataFrame, key: str, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """All rows and columns, with ``slot`` and ``shard`` of their key.

    The lookup table has ``size`` short rows whatever the data, so it is
    broadcast, and rows are placed without a shuffle.  Rows with equal keys share a
    shard; null is a key like any other.  Input columns named ``slot`` or ``shard``
    are replaced.
    """
    table = lookup_table(shards, size).tolist()
    slots = rows.sparkSession.createDataFrame(
        [(slot, shards[shard]) for slot, shard in enumerate(table)], "slot int, shard string")
    placed = rows.drop("slot", "shard").withColumn(
        "slot", F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(size)).cast("int"))
    return placed.join(F.broadcast(slots), "slot").select(*[c for c in placed.columns if c != "slot"], "slot", "shard")
