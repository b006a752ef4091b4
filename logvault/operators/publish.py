"""Publishing typed tables as framed Avro records.

Encoding is pure built-in expressions (:mod:`logvault.functions.avro_write`),
so no Python runs while publishing. Rows that break their schema (a required
field NULL after defaults) are split off into a quarantine, never sent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logvault.functions import avro_write
from logvault.functions.frames import frame
from logvault.operators.registry import RECORD_NAMES, RegistrySnapshot, latest_by_subject
from logvault.session import shared_root


def encode_records(df: DataFrame, schema: str, schema_id: int, key_col: str) -> tuple[DataFrame, DataFrame]:
    """(encoded, quarantine): UTF-8 key bytes and framed values, and the rows that violate the schema."""
    cols = df.columns
    bad = avro_write.violates(schema, cols)
    flagged = df.withColumn("_bad", bad)
    good = flagged.filter(~F.col("_bad")).drop("_bad")
    quarantine = flagged.filter(F.col("_bad")).drop("_bad")
    encoded = avro_write.with_encoded(good, schema, "_payload").select(
        F.encode(F.col(key_col).cast("string"), "UTF-8").alias("key"),
        frame(F.lit(schema_id), F.col("_payload")).alias("value"),
    )
    return encoded, quarantine


def sequence_keys(df: DataFrame, order: list[str], start: int = 1, slices: int | None = None) -> DataFrame:
    """Add ``key``: start, start+1, ... in the order of ``order`` (NULLs first), as text.

    No global window: rows are range-partitioned on the sort key, numbered
    within each slice, and offset by the counts of the slices before it. The
    slices are cut once (``checkpoint``), so a retried task sees the same rows.
    """
    spark = df.sparkSession
    shared_root(spark)
    n = slices or spark.sparkContext.defaultParallelism
    sort_cols = [F.col(c).asc_nulls_first() for c in order]
    ranged = df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    ranged = ranged.withColumn("_slice", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    # One row per slice: a window over it is tiny whatever the data size.
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_slice", "_first", F.sum("_n").over(earlier).alias("_before"))
    out = ranged.join(F.broadcast(before), "_slice")
    key = F.lit(start) + F.coalesce(F.col("_before"), F.lit(0)) + (F.col("_mid") - F.col("_first"))
    return out.withColumn("key", key.cast("string")).drop("_slice", "_mid", "_first", "_before")


def rotation_key(i: Column, t: Column, counts: list[int], start: int) -> Column:
    """Publish position of the ``i``-th row (0-based) of type ``t`` when types are sent in
    rotation (row 0 of every type, then row 1, ...) and type ``k`` has ``counts[k]`` rows."""
    before_rounds = reduce(lambda a, b: a + b, [F.least(F.lit(n), i) for n in counts])
    earlier_types = reduce(lambda a, b: a + b, [F.when((F.lit(k) < t) & (F.lit(n) > i), 1).otherwise(0) for k, n in enumerate(counts)])
    return F.lit(start) + before_rounds + earlier_types


def topic_publish(
    tables: dict[str, DataFrame], snap: RegistrySnapshot, topic: str, start: int = 1
) -> tuple[DataFrame, DataFrame]:
    """(published, quarantine): every typed table framed under its subject's latest schema,
    interleaved by rotating through the record types, keyed ``start`` ... in publish order.

    ``tables`` maps record name to its table. The publish order is the
    producer's: row 0 of each type in rotation order, then row 1, and so on;
    within a type, rows go in order of their encoded bytes. All types are
    numbered in one pass; the rotation position then follows from the
    per-type counts (one number per type). Fails when a subject has no schema.
    """
    encoded = []
    quarantined = []
    names = [n for n in RECORD_NAMES if n in tables] + [n for n in tables if n not in RECORD_NAMES]
    for t, name in enumerate(names):
        df = tables[name]
        latest = latest_by_subject(snap, f"{topic}-{name}")
        cols = df.columns
        flagged = df.withColumn("_bad", avro_write.violates(latest["schema"], cols))
        quarantined.append(
            flagged.filter("_bad").select(F.lit(name).alias("record_name"), F.to_json(F.struct(*cols)).alias("row"))
        )
        good = avro_write.with_encoded(flagged.filter(~F.col("_bad")).drop("_bad"), latest["schema"], "_payload")
        encoded.append(
            good.select(
                F.lit(t).alias("_type"),
                F.lit(name).alias("record_name"),
                frame(F.lit(latest["schema_id"]), F.col("_payload")).alias("value"),
            )
        )
    allrows = reduce(DataFrame.unionByName, encoded)
    numbered = sequence_keys(allrows, ["_type", "value"], 0).withColumn("_p", F.col("key").cast("bigint"))
    per_type = {r["_type"]: r["n"] for r in numbered.groupBy("_type").agg(F.count(F.lit(1)).alias("n")).collect()}
    counts = [per_type.get(t, 0) for t in range(len(names))]
    starts = [sum(counts[:t]) for t in range(len(names))]
    type_start = reduce(lambda a, b: a + b, [F.when(F.col("_type") == t, F.lit(s)).otherwise(0) for t, s in enumerate(starts)])
    i = F.col("_p") - type_start
    published = numbered.select(
        F.lit(topic).alias("topic"),
        rotation_key(i, F.col("_type"), counts, start).cast("string").alias("key"),
        "value",
        "record_name",
    )
    quarantine = reduce(DataFrame.unionByName, quarantined)
    return published, quarantine
