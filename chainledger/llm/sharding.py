"""Places documents in shards by a lookup table that hardly changes when a shard comes or goes.

Each shard prefers the slots of a prime-sized table in an order of its own: a start and a step,
both from its name, run through all slots. The shards take turns at claiming the first slot of
their order that is still free, so each gets an equal share of them. A document's key picks a
slot by hash. When a shard leaves, mostly its own slots get new owners.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainledger.llm.frames import free_name

#: Slots of the table, a prime. It stays the same when shards come and go; raise it for more than 650 shards.
SLOTS = 65_537
SHARDS = [f"shard-{i:03}" for i in range(256)]


def _preferences(name: str, size: int) -> Iterator[int]:
    """All slots in the order in which a shard prefers them."""
    digest = hashlib.sha256(name.encode()).digest()
    start, step = int.from_bytes(digest[:8]) % size, int.from_bytes(digest[8:16]) % (size - 1) + 1
    return ((start + i * step) % size for i in range(size))


def lookup_table(shards: list[str], size: int = SLOTS) -> list[int]:
    """For each slot, the number of its shard in `shards`. Shares differ by one slot at most."""
    if len(shards) > size or any(size % d == 0 for d in range(2, int(size ** 0.5) + 1)):
        raise ValueError("the number of slots must be a prime and no smaller than that of shards")
    owner, orders = [-1] * size, [_preferences(name, size) for name in shards]
    for turn in range(size):
        shard = turn % len(shards)
        slot = next(s for s in orders[shard] if owner[s] < 0)
        owner[slot] = shard
    return owner


def with_shards(df: DataFrame, key: str | Column, shards: list[str], out: str = "shard", slots: int = SLOTS) -> DataFrame:
    """Every row of `df` with the name of its shard in column `out`, which replaces a column of that name.

    Rows with equal keys share a shard; a null key counts as a value of its own. The names in
    `shards` must differ, and be at least one. The table sent to all executors has one row for each
    of the `slots`, whatever the size of `df`.
    """
    if not shards or len({*shards}) < len(shards):
        raise ValueError("shards need different names")
    df = df.drop(out)
    slot = free_name(df, "slot")
    owners = lookup_table(shards, slots)
    names = F.split(F.lit("\n".join(shards[i] for i in owners)), "\n")
    table = df.sparkSession.range(1).select(F.posexplode(names).alias(slot, out))
    placed = df.withColumn(slot, F.pmod(F.xxhash64(key), F.lit(len(owners))).cast("int"))
    return placed.join(F.broadcast(table), slot).select(*df.columns, out)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document by its id, over 256 shards: doc_id, shard."""
    return with_shards(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id"), "doc_id", SHARDS)
