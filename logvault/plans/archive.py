"""Batch jobs over an archived topic table: splits, decodes, reports and compaction.

Each job reads ``<tables_dir>/topic_records.parquet`` (and the registry where
it decodes) and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvault import schemas as S
from logvault.functions.frames import schema_id
from logvault.operators import compaction, decode, envelope, events, profile
from logvault.operators.registry import latest_schema as latest_schema_op
from logvault.operators.registry import schema_lookup as schema_lookup_op
from logvault.plans.common import envelope_stream, envelopes, registry, snapshot, table, workspace
from logvault.sources.tables import register_external, table_path
from logvault.sources.tables import table_scan as table_scan_op

# ---------------------------------------------------------------- decoding


def type_time_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per record type and the event-time span each covers (decoded payloads)."""
    return events.type_time_span(envelopes(spark, tables_dir), snapshot(spark, tables_dir))


def frame_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Magic byte, schema id and payload of every record value."""
    return envelope.frame_split(envelopes(spark, tables_dir))


def frame_split_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older split: decimal id text and payload, without a length check."""
    return envelope.frame_split_text(envelopes(spark, tables_dir))


def schema_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's writer schema text (NULL for unknown or missing ids)."""
    env = envelopes(spark, tables_dir).select(*S.IDENTITY, schema_id("value").alias("value_schema_id"))
    out = schema_lookup_op(env, snapshot(spark, tables_dir))
    return out.select(*S.IDENTITY, "value_schema_id", "value_schema")


def decode_mixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record decoded by its own writer schema into one JSON column."""
    env = envelopes(spark, tables_dir).select(*S.IDENTITY, "value")
    out = decode.decode(env, snapshot(spark, tables_dir), with_schema_text=False)
    return out.select(*S.IDENTITY, "value_schema_id", "value_deserialized_data")


def decode_errors(spark: SparkSession, tables_dir: str, mode: str = "keep", strict_magic: bool = False) -> DataFrame:
    """Decode outcome and error of every record; ``failfast`` stops at the first bad one.

    The outcomes are written once, those of bad records to a folder of their own, the quarantine.
    """
    env = envelopes(spark, tables_dir).select(*S.IDENTITY, "value")
    out = decode.decode(env, snapshot(spark, tables_dir), json_text=False, strict_magic=strict_magic, with_schema_text=False)
    out = decode.apply_mode(out, mode).select(*S.IDENTITY, "value", "decode_status", "decode_error")
    path = f"{workspace(spark, 'decode_errors')}/outcomes"
    out.withColumn("quarantined", F.col("decode_status").isin(*S.BAD_STATUSES)).write.partitionBy("quarantined").parquet(path)
    return spark.read.schema(out.schema).parquet(path).select(*S.IDENTITY, "decode_status", "decode_error")


def bad_record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the clean and quarantine tables and returns the quarantine."""
    env = envelopes(spark, tables_dir)
    out = decode.decode(env, snapshot(spark, tables_dir), json_text=False, with_schema_text=False)
    out = out.select(*S.IDENTITY, "key", "value", "decode_status").persist()
    clean, quarantine = decode.split_quarantine(out)
    ws = workspace(spark, "bad_record_quarantine")
    clean.write.parquet(f"{ws}/clean")
    quarantine.write.parquet(f"{ws}/quarantine")
    out.unpersist()
    return spark.read.parquet(f"{ws}/quarantine")


def decode_typed(spark: SparkSession, tables_dir: str, schema_id: int = 5, mode: str = "FAILFAST") -> DataFrame:
    """One schema id's records decoded into a typed ``parsedValue`` struct."""
    return decode.decode_typed(envelopes(spark, tables_dir), snapshot(spark, tables_dir), schema_id, mode)


def decode_latest(spark: SparkSession, tables_dir: str, subject: str = "user-actions-OrderPlaced") -> DataFrame:
    """All archived versions of a subject read in its newest version's shape."""
    return decode.decode_latest(envelopes(spark, tables_dir), snapshot(spark, tables_dir), subject)


def latest_schema(spark: SparkSession, tables_dir: str, topic: str = "user-actions") -> DataFrame:
    """Newest schema per record type under ``<topic>-<record>``; fails if one is missing."""
    return latest_schema_op(registry(spark, tables_dir), topic)


def decode_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.decode_status_summary(envelopes(spark, tables_dir), snapshot(spark, tables_dir))


def daily_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold table of decoded events per event day and record type (written, then returned)."""
    out = events.daily_type_counts(envelopes(spark, tables_dir), snapshot(spark, tables_dir))
    path = f"{workspace(spark, 'daily_type_counts')}/gold"
    out.write.parquet(path)
    return spark.read.parquet(path)


def late_records(spark: SparkSession, tables_dir: str, threshold_ms: int = 3_600_000) -> DataFrame:
    return events.late_records(envelopes(spark, tables_dir), snapshot(spark, tables_dir), threshold_ms)


def shipment_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.shipment_latest_status(envelopes(spark, tables_dir), snapshot(spark, tables_dir))


def payment_status_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.payment_status_totals(envelopes(spark, tables_dir), snapshot(spark, tables_dir))


def login_failures_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.login_failures_by_user(envelopes(spark, tables_dir), snapshot(spark, tables_dir))


def missing_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.missing_schemas(envelopes(spark, tables_dir), snapshot(spark, tables_dir))


# ---------------------------------------------------------------- projections


def text_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and value shown as UTF-8 text."""
    env = envelopes(spark, tables_dir)
    return envelope.text_cast(env, ("key", "value")).select("key", "value", *S.IDENTITY)


def envelope_project(spark: SparkSession, tables_dir: str, source: str = "archive") -> DataFrame:
    return envelope.envelope_project(envelopes(spark, tables_dir), source)


def topic_filter(spark: SparkSession, tables_dir: str, topic: str = "user-actions") -> DataFrame:
    return envelope.topic_filter(envelopes(spark, tables_dir), topic)


def schema_filter(spark: SparkSession, tables_dir: str, schema_id: int = 3) -> DataFrame:
    return envelope.schema_filter(envelopes(spark, tables_dir), schema_id)


def expr_filter(spark: SparkSession, tables_dir: str, predicate: str = "fare_amount < 30") -> DataFrame:
    """Trips (events as trip_id, fare_amount) filtered by a SQL predicate."""
    trips = table(spark, tables_dir, "events").select(
        F.col("event_id").alias("trip_id"), F.col("value").alias("fare_amount")
    )
    return envelope.expr_filter(trips, predicate)


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.row_count(envelopes(spark, tables_dir))


def distinct_schema_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.distinct_schema_ids(envelopes(spark, tables_dir))


def preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return envelope.preview(envelopes(spark, tables_dir), n)


def payload_base64(spark: SparkSession, tables_dir: str) -> DataFrame:
    return envelope.payload_base64(envelopes(spark, tables_dir))


def ingest_timestamp(spark: SparkSession, tables_dir: str, now: str | None = None) -> DataFrame:
    env = envelopes(spark, tables_dir).select(*S.IDENTITY)
    return envelope.ingest_timestamp(env, now)


def table_scan(spark: SparkSession, tables_dir: str, name: str = "archive.topic_records") -> DataFrame:
    """Every row of a catalog table by qualified name (the topic table is registered first)."""
    register_external(spark, name, table_path(tables_dir, "topic_records"))
    return table_scan_op(spark, name)


# ---------------------------------------------------------------- profiles


def partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.partition_stats(envelopes(spark, tables_dir))


def hot_keys(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return profile.hot_keys(envelopes(spark, tables_dir), k)


def header_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.header_census(envelopes(spark, tables_dir))


def invalid_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.invalid_keys(envelopes(spark, tables_dir))


def daily_topic_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.daily_topic_bytes(envelopes(spark, tables_dir))


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_distinct_keys(envelopes(spark, tables_dir))


def value_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.value_size_quantiles(envelopes(spark, tables_dir))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.consumer_lag(table(spark, tables_dir, "consumer_commits"), envelopes(spark, tables_dir))


# ---------------------------------------------------------------- compaction


def archive_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the deduplicated archive and returns it."""
    path = f"{workspace(spark, 'archive_dedup')}/archive"
    compaction.archive_dedup(envelopes(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = compaction.latest_per_key(envelopes(spark, tables_dir))
    return out.select("key", "value", "topic", "partition", "offset", "timestamp")


def retention_filter(spark: SparkSession, tables_dir: str, as_of: str = "2025-03-15 00:00:00") -> DataFrame:
    out = compaction.retention_filter(envelopes(spark, tables_dir), as_of)
    return out.select("key", "value", "topic", "partition", "offset", "timestamp")


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compaction.offset_gaps(envelopes(spark, tables_dir))


def start_position(
    spark: SparkSession, tables_dir: str, group: str = "archive-ingest", start: str = "earliest"
) -> DataFrame:
    """Rows that a stream reads when it starts at ``earliest`` or at ``group``'s committed positions.

    For a Kafka stream, :func:`logvault.operators.failover.starting_offsets` gives the same
    positions as its ``startingOffsets``.
    """
    env = envelope_stream(spark, tables_dir)
    if start == "committed":
        env = compaction.committed_start(env, table(spark, tables_dir, "consumer_commits"), group)
    elif start != "earliest":
        raise ValueError("start must be earliest or committed")
    ws = workspace(spark, "start_position")
    rows = env.select("key", "value", "topic", "partition", "offset", "timestamp")
    rows.writeStream.format("parquet").option("checkpointLocation", f"{ws}/_checkpoint").trigger(availableNow=True).start(f"{ws}/rows").awaitTermination()
    return spark.read.schema(rows.schema).parquet(f"{ws}/rows")
