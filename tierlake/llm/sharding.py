"""Shards of near-equal size by virtual slots.

Records are hashed to a fixed number of slots.  A versioned map says which shard
holds each slot; rebalancing edits the map and moves few slots, never single
records.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tierlake.session import path_exists

#: Virtual slots; the map has this many rows at most, whatever the corpus.
SLOTS = 8192
MAP_SCHEMA = "version int, virtual_slot int, shard int, n_bytes long"


def virtual_slot(*key: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def edit_map(sizes: dict[int, int], shards: int, old: dict[int, int] | None = None) -> dict[int, int]:
    """Assigns slots to shards of near-equal size.

    Slots that ``old`` has stay where they are as far as the balance allows: a shard
    above the mean gives up its smallest slots first.  The free slots then go, the
    largest first, each to the shard that is smallest at that time."""
    mean = sum(sizes.values()) / shards
    kept: dict[int, int] = {}
    filled = [0] * shards
    for slot in sorted(sizes, key=lambda s: (-sizes[s], s)):
        shard = (old or {}).get(slot, shards)
        if shard < shards and filled[shard] + sizes[slot] <= mean:
            kept[slot] = shard
            filled[shard] += sizes[slot]
    heap = [(n, shard) for shard, n in enumerate(filled)]
    heapq.heapify(heap)
    for slot in sorted(sizes.keys() - kept.keys(), key=lambda s: (-sizes[s], s)):
        n, shard = heapq.heappop(heap)
        kept[slot] = shard
        heapq.heappush(heap, (n + sizes[slot], shard))
    return kept


def write_map(spark, folder: str, sizes: dict[int, int], shards: int) -> DataFrame:
    """The version of the map in ``folder`` that fits the sizes; added if it is new.

    The first version is made from nothing, each later one by editing the last."""
    old, version, every = {}, 0, spark.createDataFrame([], MAP_SCHEMA)
    if path_exists(spark, folder):
        every = spark.read.schema(MAP_SCHEMA).parquet(folder)
        version = every.agg(F.max("version")).first()[0] or 0
        old = {r.virtual_slot: r.shard for r in every.where(F.col("version") == version).collect()}
    new = edit_map(sizes, shards, old)
    if new == old:
        return every.where(F.col("version") == version)
    rows = [(version + 1, slot, shard, sizes[slot]) for slot, shard in new.items()]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return spark.read.schema(MAP_SCHEMA).parquet(folder).where(F.col("version") == version + 1)


def assign_shards(records: DataFrame, key: list[str], folder: str, shards: int, size: str = "size") -> DataFrame:
    """Adds to records: virtual_slot, shard and ``slot``, the record's place in its
    shard (0, 1, 2 ... without gaps, by virtual slot and key).

    Shards have near-equal totals of ``size`` (null: 0).  Equal keys share a slot.
    ``folder`` keeps the versions of the map."""
    placed = records.withColumn("virtual_slot", virtual_slot(*key))
    per_slot = placed.groupBy("virtual_slot").agg(F.coalesce(F.sum(size), F.lit(0)).alias("n_bytes"), F.count("*").alias("n")).collect()
    table = write_map(records.sparkSession, folder, {r.virtual_slot: r.n_bytes for r in per_slot}, shards)
    shard_of = {r.virtual_slot: r.shard for r in table.collect()}
    before, offsets = [0] * shards, []
    for r in sorted(per_slot, key=lambda r: r.virtual_slot):
        shard = shard_of[r.virtual_slot]
        offsets.append((r.virtual_slot, shard, before[shard]))
        before[shard] += r.n
    map_rows = records.sparkSession.createDataFrame(offsets, "virtual_slot int, shard int, _before long")
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*key)) - 1
    return placed.join(F.broadcast(map_rows), "virtual_slot").withColumn("slot", (F.col("_before") + within).cast(T.LongType())).drop("_before")
