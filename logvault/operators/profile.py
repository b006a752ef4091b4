"""Profiles of an archived topic: partitions, keys, headers, sizes, schemas and lag.

The archive is at-least-once, so most reports count distinct record
identities (topic, partition, offset). Each does that as a two-level
aggregation: first by identity (plus the few columns the report needs, which
are equal across copies), then by the report's own key. Both levels are
partial/final aggregates, so a hot key or a hot partition is reduced on the
map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logvault import schemas as S
from logvault.functions.frames import byte_length, has_frame, is_valid_utf8, schema_id
from logvault.operators.decode import decode
from logvault.operators.registry import RegistrySnapshot

OFFSET_BUCKET = 1 << 16


def _records(df: DataFrame, *cols: Column | str) -> DataFrame:
    """One row per record identity with ``copies`` and the given columns (equal across copies)."""
    return df.groupBy(*S.IDENTITY, *cols).agg(F.count(F.lit(1)).alias("copies"))


def row_count(envelopes: DataFrame) -> DataFrame:
    return envelopes.agg(F.count(F.lit(1)).alias("row_count"))


def distinct_schema_ids(envelopes: DataFrame) -> DataFrame:
    """Schema ids present in frames (values of 5+ bytes), unknown ids included."""
    return envelopes.select(schema_id("value").alias("value_schema_id")).filter("value_schema_id IS NOT NULL").distinct()


def partition_stats(envelopes: DataFrame) -> DataFrame:
    """Rows, records, offset range, bytes and record-time range per topic partition."""
    size = byte_length("key") + byte_length("value")
    recs = _records(envelopes, size.alias("bytes"), F.col("timestamp").alias("ts"))
    return recs.groupBy("topic", "partition").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.sum("bytes").alias("bytes"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )


def hot_keys(envelopes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keys with most records per topic, with their share of the topic's records.

    Ranking uses ``row_number() <= k`` over a topic window, which Spark plans
    as a partial per-partition top-k before the shuffle, so a topic with
    millions of keys moves only k candidates per map task.
    """
    recs = _records(envelopes, "key")
    totals = recs.groupBy("topic").agg(F.count(F.lit(1)).alias("topic_records"))
    per_key = recs.filter(F.col("key").isNotNull()).groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    w = Window.partitionBy("topic").orderBy(F.col("records").desc(), F.col("key").asc())
    top = per_key.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return top.join(totals, "topic").select(
        "topic",
        F.col("rank").cast("int").alias("rank"),
        "key",
        "records",
        (F.col("records") / F.col("topic_records")).alias("share"),
    )


def header_census(envelopes: DataFrame) -> DataFrame:
    """Per topic and header name: records carrying it, occurrences, repeats, NULL values, longest value.

    Values are reduced to (name, is NULL, length) before the identity dedup,
    and per-record counts come from array functions, so nothing is exploded
    until one row per (record, distinct name) remains.
    """
    slim = F.transform(
        "headers",
        lambda h: F.struct(h["key"].alias("k"), h["value"].isNull().alias("n"), F.octet_length(h["value"]).alias("l")),
    )
    recs = envelopes.select(*S.IDENTITY, slim.alias("hs")).distinct()
    names = F.array_distinct(F.transform("hs", lambda h: h["k"]))
    per = recs.select("topic", "hs", F.explode(names).alias("header_key"))
    mine = F.filter("hs", lambda h: h["k"].eqNullSafe(F.col("header_key")))
    per = per.select(
        "topic",
        "header_key",
        F.size(mine).alias("occ"),
        F.size(F.filter(mine, lambda h: h["n"])).alias("nulls"),
        F.array_max(F.transform(mine, lambda h: h["l"])).alias("maxlen"),
    )
    return per.groupBy("topic", "header_key").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("occ").cast("bigint").alias("occurrences"),
        F.count(F.when(F.col("occ") > 1, 1)).alias("repeated"),
        F.sum("nulls").cast("bigint").alias("null_values"),
        F.max("maxlen").cast("int").alias("max_value_bytes"),
    )


def invalid_keys(envelopes: DataFrame) -> DataFrame:
    """Per topic: records, NULL keys and keys that are not well-formed UTF-8."""
    recs = _records(envelopes, "key")
    return recs.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
        F.count(F.when(F.col("key").isNotNull() & ~is_valid_utf8("key"), 1)).alias("invalid_utf8_keys"),
    )


def daily_topic_bytes(envelopes: DataFrame) -> DataFrame:
    """Per topic and UTC day of record time: records, bytes, tombstones and distinct keys."""
    size = byte_length("key") + byte_length("value")
    recs = _records(
        envelopes,
        F.to_date("timestamp").alias("day"),
        "key",
        size.alias("bytes"),
        F.col("value").isNull().alias("tomb"),
    )
    return recs.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("bytes").alias("bytes"),
        F.count(F.when(F.col("tomb"), 1)).alias("tombstones"),
        F.count_distinct("key").alias("keys"),
    )


def missing_schemas(envelopes: DataFrame, snap: RegistrySnapshot) -> DataFrame:
    """Frame schema ids the registry does not know, with records and rows per topic."""
    spark = envelopes.sparkSession
    known = spark.createDataFrame([(i,) for i in sorted(snap.texts)], "value_schema_id int")
    framed = envelopes.filter(has_frame("value")).select("topic", "partition", "offset", schema_id("value").alias("value_schema_id"))
    unknown = framed.join(F.broadcast(known), "value_schema_id", "left_anti")
    per = unknown.groupBy("topic", "value_schema_id", "partition", "offset").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("topic", "value_schema_id").agg(
        F.count(F.lit(1)).alias("records"), F.sum("n").alias("rows")
    )


def decode_status_summary(envelopes: DataFrame, snap: RegistrySnapshot) -> DataFrame:
    """Rows and distinct records per topic, partition and decode status."""
    df = decode(envelopes.select(*S.IDENTITY, "value"), snap, json_text=False, with_schema_text=False)
    per = df.groupBy(*S.IDENTITY, "decode_status").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("topic", "partition", "decode_status").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("records")
    )


def approx_distinct_keys(envelopes: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HLL sketch estimate of distinct keys per topic partition, with exact record counts.

    DataSketches HLL (``hll_sketch_agg``) keeps one compact, mergeable sketch
    per group (about 0.8% standard error at lgConfigK 14, exact while small).
    The exact record count is a separate two-level aggregate: mixed with a
    DISTINCT count, Spark would keep one sketch per (partition, offset).
    """
    # The sketch skips empty values, so a fixed byte goes before each key.
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.expr("X'01'"), F.col("key").cast("binary")), lg_config_k))
    keys = envelopes.groupBy("topic", "partition").agg(F.coalesce(sketch, F.lit(0)).cast("bigint").alias("keys_estimate"))
    recs = envelopes.select("topic", "partition", "offset").distinct().groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records")
    )
    return keys.join(recs, ["topic", "partition"]).select("topic", "partition", "keys_estimate", "records")


def value_size_quantiles(envelopes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 of value sizes per topic (distinct records), exact max."""
    recs = envelopes.filter(F.col("value").isNotNull()).select(*S.IDENTITY, F.octet_length("value").alias("size")).distinct()
    q = F.percentile_approx("size", [0.5, 0.95, 0.99], accuracy)
    out = recs.groupBy("topic").agg(q.alias("q"), F.max("size").alias("max_bytes"))
    return out.select(
        "topic",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p95"),
        F.col("q")[2].cast("bigint").alias("p99"),
        F.col("max_bytes").cast("bigint").alias("max_bytes"),
    )


def latest_commits(commits: DataFrame) -> DataFrame:
    """Each group's latest commit per topic partition (latest committed_at, then larger offset)."""
    pick = F.max_by(
        F.struct("committed_offset", "committed_at"), F.struct("committed_at", "committed_offset")
    )
    return commits.groupBy("group_id", "topic", "partition").agg(pick.alias("c")).select(
        "group_id", "topic", "partition", "c.committed_offset", "c.committed_at"
    )


def offset_buckets(envelopes: DataFrame, width: int = OFFSET_BUCKET) -> DataFrame:
    """Distinct offsets counted per (topic, partition, bucket of ``width`` offsets)."""
    d = envelopes.select("topic", "partition", "offset").distinct()
    return d.groupBy("topic", "partition", F.floor(F.col("offset") / width).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.max("offset").alias("max_offset")
    )


def consumer_lag(commits: DataFrame, envelopes: DataFrame, width: int = OFFSET_BUCKET) -> DataFrame:
    """Committed position, log end, lag and records behind per group and topic partition.

    Records behind a commit are counted exactly without pairing every offset
    with every group: whole buckets above the commit's bucket come from a
    small per-bucket count table, and only the commit's own bucket is
    compared offset by offset.
    """
    latest = latest_commits(commits).withColumn("cbucket", F.floor(F.col("committed_offset") / width))
    buckets = offset_buckets(envelopes, width)
    ends = buckets.groupBy("topic", "partition").agg((F.max("max_offset") + 1).alias("log_end_offset"))
    above = (
        latest.join(buckets, ["topic", "partition"])
        .filter(F.col("bucket") > F.col("cbucket"))
        .groupBy("group_id", "topic", "partition")
        .agg(F.sum("n").alias("above"))
    )
    offsets = envelopes.select("topic", "partition", "offset").distinct().withColumn(
        "cbucket", F.floor(F.col("offset") / width)
    )
    inside = (
        latest.join(offsets, ["topic", "partition", "cbucket"])
        .filter(F.col("offset") >= F.col("committed_offset"))
        .groupBy("group_id", "topic", "partition")
        .agg(F.count(F.lit(1)).alias("inside"))
    )
    keys = ["group_id", "topic", "partition"]
    out = latest.join(ends, ["topic", "partition"], "left").join(above, keys, "left").join(inside, keys, "left")
    return out.select(
        "group_id",
        "topic",
        "partition",
        "committed_offset",
        "committed_at",
        "log_end_offset",
        (F.col("log_end_offset") - F.col("committed_offset")).alias("lag"),
        (F.coalesce("above", F.lit(0)) + F.coalesce("inside", F.lit(0))).cast("bigint").alias("records_behind"),
    )
