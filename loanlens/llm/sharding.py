"""Placing documents on shards with a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose size is
prime. The shards take turns, each claiming the next slot on its list that is still
free, until the table is full. A document's slot is a hash of its key, so a placement
is one lookup; when a shard leaves or joins, few documents of other shards move.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> np.ndarray:
    """For each slot the index of the shard that claims it; ``size`` must be prime.

    Shares differ by at most one slot. Shard names must be distinct, and there
    can be no more of them than slots.
    """
    if size < 2 or any(size % n == 0 for n in range(2, int(size**0.5) + 1)):
        raise ValueError(f"the table size must be a prime number, not {size}")
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError("shards must be distinct, at least one and no more than slots")
    table = np.full(size, -1, dtype=np.int32)
    wanted = [xxhash.xxh64_intdigest(name, 0) % size for name in shards]
    skips = [xxhash.xxh64_intdigest(name, 1) % (size - 1) + 1 for name in shards]
    for turn in range(size):
        shard = turn % len(shards)
        slot = wanted[shard]
        while table[slot] >= 0:
            slot = (slot + skips[shard]) % size
        table[slot] = shard
        wanted[shard] = (slot + skips[shard]) % size
    return table


def place(documents: DataFrame, shards: Sequence[str], key: str = "doc_id", size: int = TABLE_SIZE) -> DataFrame:
    """One row per document: the key, its ``slot`` and its ``shard``.

    Equal keys go to the same shard, null keys to one fixed slot. Hot sources and
    repeated texts spread evenly, since only the key decides.
    """
    table = lookup_table(shards, size)
    spark = documents.sparkSession
    slots = spark.createDataFrame([(i, shards[s]) for i, s in enumerate(table.tolist())], "slot int, shard string")
    slot = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(size)).cast("int")
    # The table has ``size`` rows however many documents there are.
    return documents.select(F.col(key), slot.alias("slot")).join(F.broadcast(slots), "slot").select(key, "slot", "shard")
