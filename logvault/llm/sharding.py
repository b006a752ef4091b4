"""Sharding by fixed virtual slots, with shards of near-equal size in bytes.

Records hash into thousands of virtual slots that never change. Bytes are added up per
slot, and a small versioned map says which shard owns each slot. Rebalancing edits the map
and moves only the slots it names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logvault.llm.components import Written

#: Virtual slots; the slot map has one row for each, whatever the corpus holds.
SLOTS = 4096
#: Records of one slot are numbered in this many runs, so that no task holds a whole shard.
RUNS = 16


def slotted(docs: DataFrame, key: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """(key, size, text_crc32, virtual_slot, run) of each record; size is UTF-8 bytes plus 1.

    Key and text both decide the slot, so a key that many records share spreads out.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    crc = F.crc32(body.cast("binary"))
    spread = F.xxhash64(F.col(key), crc)
    return docs.select(
        F.col(key),
        (F.octet_length(body) + 1).cast("bigint").alias("size"),
        crc.alias("text_crc32"),
        F.pmod(spread, F.lit(slots)).cast("int").alias("virtual_slot"),
        F.pmod(F.shiftrightunsigned(spread, 32), F.lit(RUNS)).cast("int").alias("run"),
    )


def slot_map(slot_bytes: dict[int, int], shards: int, slots: int = SLOTS) -> list[tuple[int, int]]:
    """Version 1 of the map, as (virtual slot, shard): largest slot first, to the lightest shard."""
    load = [0] * shards
    owner = []
    for slot in sorted(range(slots), key=lambda s: (-slot_bytes.get(s, 0), s)):
        shard = min(range(shards), key=lambda i: (load[i], i))
        load[shard] += slot_bytes.get(slot, 0)
        owner.append((slot, shard))
    return sorted(owner)


def rebalance(owner: list[tuple[int, int]], slot_bytes: dict[int, int], shards: int) -> list[tuple[int, int]]:
    """The next version of a map for new slot sizes or more shards, moving few slots.

    The heaviest shard gives a slot to the lightest one while that narrows their gap.
    """
    owned: dict[int, set[int]] = {s: set() for s in range(shards)}
    for slot, shard in owner:
        owned[shard].add(slot)
    load = {s: sum(slot_bytes.get(x, 0) for x in own) for s, own in owned.items()}
    while True:
        high, low = max(load, key=lambda s: (load[s], -s)), min(load, key=lambda s: (load[s], s))
        gap = load[high] - load[low]
        fitting = [x for x in owned[high] if 0 < slot_bytes.get(x, 0) < gap]
        if not fitting:
            return sorted((x, s) for s, own in owned.items() for x in own)
        slot = min(fitting, key=lambda x: (abs(gap - 2 * slot_bytes[x]), x))
        owned[high].remove(slot)
        owned[low].add(slot)
        load[high] -= slot_bytes[slot]
        load[low] += slot_bytes[slot]


def map_table(spark: SparkSession, owner: list[tuple[int, int]], version: int) -> DataFrame:
    """The slot map as rows (version, virtual_slot, shard), to be kept with the shards."""
    shards = ",".join(str(shard) for _, shard in sorted(owner))
    return (
        spark.range(1)
        .select(F.posexplode(F.split(F.lit(shards), ",")).alias("virtual_slot", "shard"))
        .select(F.lit(version).alias("version"), "virtual_slot", F.col("shard").cast("int").alias("shard"))
    )


def shard_by_bytes(docs: DataFrame, shards: int = 16, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, size, text_crc32, shard, slot, virtual_slot, map_version) of every record.

    ``slot`` is the record's place in its shard, without gaps from 0. NULL texts have size
    1, and an empty table gives no rows. Repeated records are placed each.
    """
    spark = docs.sparkSession
    written = Written(spark, "shard_by_bytes")
    # Equal records have equal places, so this numbering comes out alike if a task is run again.
    order = Window.partitionBy("virtual_slot", "run").orderBy(key, "text_crc32", "size")
    placed = written(slotted(docs, key, text).withColumn("place", F.row_number().over(order) - 1), "placed")
    runs = written(placed.groupBy("virtual_slot", "run").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")), "runs")
    sizes = runs.groupBy("virtual_slot").agg(F.sum("bytes")).collect()  # at most SLOTS rows
    owner = map_table(spark, slot_map(dict(map(tuple, sizes)), shards), version=1)

    # Runs of one shard follow each other; there are at most SLOTS * RUNS of them.
    earlier = Window.partitionBy("shard").orderBy("virtual_slot", "run").rowsBetween(Window.unboundedPreceding, -1)
    begin = runs.join(F.broadcast(owner), "virtual_slot").select(
        "virtual_slot", "run", "shard", "version", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin")
    )
    return placed.join(F.broadcast(begin), ["virtual_slot", "run"]).select(
        key, "size", "text_crc32", "shard", (F.col("begin") + F.col("place")).alias("slot"), "virtual_slot", F.col("version").alias("map_version")
    )
