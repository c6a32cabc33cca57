"""Stable placement of documents on shards through a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in an order of its own, and the shards
take turns at claiming the next free slot they prefer.  Each gets an equal share of the
slots, and when a shard is added or removed, few slots change hands.  A document's slot is
a hash of its id; a broadcast of the table gives the shard in constant time.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The place in ``shards`` of each slot's owner; ``slots`` is a prime above the number of shards."""
    if not shards or slots <= len(shards) or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"{slots} slots are not a prime number above {len(shards)} shards, or there is no shard")
    at = [zlib.crc32(f"start {s}".encode()) % slots for s in shards]
    step = [zlib.crc32(f"step {s}".encode()) % (slots - 1) + 1 for s in shards]
    owner, free = [-1] * slots, slots
    while free:
        for k in range(min(len(shards), free)):
            while owner[at[k]] >= 0:
                at[k] = (at[k] + step[k]) % slots
            owner[at[k]] = k
            free -= 1
    return owner


def assign_shards(docs: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``docs`` with a column ``shard``, one of the names in ``shards``; a column of that name is replaced.

    Rows with equal keys lie on one shard, rows with a NULL key all on the shard of the slot
    that NULL hashes to.  The table holds ``slots`` rows whatever the number of documents.
    """
    owners = F.split(F.lit(",".join(map(str, lookup_table(shards, slots)))), ",")
    names = F.split(F.lit("\n".join(shards)), "\n")
    table = docs.sparkSession.range(1).select(F.posexplode(owners).alias("_slot", "_owner")).select("_slot", F.get(names, F.col("_owner").cast("int")).alias("_shard"))
    columns = [f"`{c.replace('`', '``')}`" for c in docs.columns if c != "shard"]
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int")
    return docs.withColumn("_slot", slot).join(F.broadcast(table), "_slot", "left").select(*columns, F.col("_shard").alias("shard"))
