"""Placing rows on shards by a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a prime-sized
table, and the shards take turns claiming their next free slot. Every shard
so gets its share of the table, and when a shard comes or goes, hardly any slot
changes hands between the others. A row's key is hashed to a slot, and the
broadcast table names its shard: one lookup a row, whatever the number of
shards, and nothing is shuffled.

Rows are placed with DataFrame functions only; the table itself depends on the
shards and not on the data.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime, over a hundred slots for each of up to 600 shards.
TABLE_SLOTS = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % k for k in range(2, int(n**0.5) + 1))


def fill_table(shards: list[str], slots: int = TABLE_SLOTS) -> list[int]:
    """The index in ``shards`` that holds each slot. Names count, not their
    order: the same names always get the same slots."""
    if not _is_prime(slots):
        raise ValueError(f"{slots} is no prime, so a shard's steps would miss slots")
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards must be distinct, at least one and no more than slots")
    turns = sorted(range(len(shards)), key=lambda k: shards[k])
    at = [zlib.crc32(f"start {s}".encode()) % slots for s in shards]
    step = [1 + zlib.crc32(f"step {s}".encode()) % (slots - 1) for s in shards]
    table, free = [-1] * slots, slots
    while free:
        for shard in turns[:free]:
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            table[at[shard]] = shard
            free -= 1
    return table


def table_frame(spark: SparkSession, shards: list[str], slots: int = TABLE_SLOTS) -> DataFrame:
    """The lookup table with a row for each slot: ``slot`` and ``shard``."""
    holders = F.split(F.lit(",".join(map(str, fill_table(shards, slots)))), ",")
    names = F.array(*map(F.lit, shards))
    return spark.range(1).select(F.posexplode(holders).alias("slot", "holder")).select(
        "slot", names[F.col("holder").cast("int")].alias("shard"))


def place_on_shards(rows: DataFrame, key: str, shards: list[str], slots: int = TABLE_SLOTS) -> DataFrame:
    """``rows`` with the column ``shard`` (replaced if there is one). Equal keys
    share a shard; a null key counts as a value of its own."""
    table = table_frame(rows.sparkSession, shards, slots).select(
        F.col("slot").alias("_shard_slot"), F.col("shard").alias("_shard_name"))
    slot = F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(slots)).cast("int")
    # ``slots`` rows: the table's size is a parameter.
    placed = rows.join(F.broadcast(table), slot == F.col("_shard_slot"))
    return placed.withColumn("shard", F.col("_shard_name")).drop("_shard_slot", "_shard_name")
