"""Reports over decoded event payloads: spans, daily counts and per-entity summaries.

Each report decodes the archive narrowly (only the fields it needs), then
drops repeated deliveries on the record identity over those few columns, so
the one shuffle before aggregation moves small rows. Aggregations are
partial/final, which absorbs hot keys on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logvault import schemas as S
from logvault.operators.decode import decode, typed_rows
from logvault.operators.registry import RegistrySnapshot


def decoded_event_times(envelopes: DataFrame, snap: RegistrySnapshot) -> DataFrame:
    """(topic, partition, offset, timestamp, record_name, event_ms) of each distinct record that decodes."""
    df = envelopes.select("topic", "partition", "offset", "timestamp", "value")
    df = decode(df, snap, json_text=False, event_ms=True, with_schema_text=False)
    df = df.filter(F.col("decode_status") == S.OK)
    # Copies of an identity are identical, so a distinct over these columns is a
    # dedup on (topic, partition, offset) that runs as a hash aggregate.
    return df.select("topic", "partition", "offset", "timestamp", "record_name", "event_ms").distinct()


def type_time_span(envelopes: DataFrame, snap: RegistrySnapshot) -> DataFrame:
    """Events per record type and the event-time span each covers."""
    ev = decoded_event_times(envelopes, snap)
    return ev.groupBy("record_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.timestamp_millis(F.min("event_ms")).alias("first_event"),
        F.timestamp_millis(F.max("event_ms")).alias("last_event"),
    )


def daily_type_counts(envelopes: DataFrame, snap: RegistrySnapshot) -> DataFrame:
    """Decoded events per UTC event day and record type (versions counted together)."""
    ev = decoded_event_times(envelopes, snap)
    day = F.to_date(F.timestamp_millis(F.col("event_ms")))
    return ev.groupBy(day.alias("event_day"), "record_name").agg(F.count(F.lit(1)).alias("events"))


def late_records(envelopes: DataFrame, snap: RegistrySnapshot, threshold_ms: int = 3_600_000) -> DataFrame:
    """Records whose event time trails their record time by more than ``threshold_ms``."""
    ev = decoded_event_times(envelopes, snap)
    record_ms = F.unix_millis(F.col("timestamp"))
    lag = record_ms - F.col("event_ms")
    return ev.withColumn("lag_ms", lag).filter(F.col("lag_ms") > threshold_ms).select(
        "topic",
        "partition",
        "offset",
        "record_name",
        F.timestamp_millis("event_ms").alias("event_time"),
        F.timestamp_millis(record_ms).alias("record_time"),
        "lag_ms",
    )


def _typed_distinct(envelopes: DataFrame, snap: RegistrySnapshot, ids: list[int], reader_id: int) -> DataFrame:
    writers = {i: snap.texts[i] for i in ids if i in snap.texts}
    df = envelopes.select("topic", "partition", "offset", "value")
    df = typed_rows(df, snap.texts[reader_id], writers).filter(F.col("decode_error").isNull())
    return df.select("topic", "partition", "offset", "parsedValue").distinct()


def shipment_latest_status(envelopes: DataFrame, snap: RegistrySnapshot, schema_id: int = 5) -> DataFrame:
    """Latest shipment status per order: largest updated_at, then offset, then partition."""
    df = _typed_distinct(envelopes, snap, [schema_id], schema_id)
    latest = F.max_by(
        F.struct(F.col("parsedValue.status").alias("status"), F.col("parsedValue.shipment_id").alias("shipment_id"),
                 F.col("parsedValue.updated_at").alias("updated_at")),
        F.struct(F.col("parsedValue.updated_at"), F.col("offset"), F.col("partition")),
    )
    out = df.groupBy(F.col("parsedValue.order_id").alias("order_id")).agg(
        latest.alias("l"), F.count(F.lit(1)).alias("updates")
    )
    return out.select("order_id", "l.status", "l.shipment_id", "l.updated_at", "updates")


def payment_status_totals(envelopes: DataFrame, snap: RegistrySnapshot, schema_id: int = 4) -> DataFrame:
    """Payment count and amount per status, as decoded."""
    df = _typed_distinct(envelopes, snap, [schema_id], schema_id)
    return df.groupBy(F.col("parsedValue.status").alias("status")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("parsedValue.amount").alias("amount")
    )


def login_failures_by_user(envelopes: DataFrame, snap: RegistrySnapshot, ids=(2, 8)) -> DataFrame:
    """Per user: attempts, failures, distinct addresses, first and last attempt (both login versions)."""
    reader = max(ids)
    df = _typed_distinct(envelopes, snap, list(ids), reader)
    p = "parsedValue"
    return df.groupBy(F.col(f"{p}.user_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(~F.col(f"{p}.success"), 1)).alias("failures"),
        F.count_distinct(F.col(f"{p}.ip_address")).alias("distinct_ips"),
        F.min(f"{p}.attempt_time").alias("first_attempt"),
        F.max(f"{p}.attempt_time").alias("last_attempt"),
    )

