"""Row-wise projections and filters over envelopes: all built-in, no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logvault import schemas as S
from logvault.functions.frames import (
    base64_text,
    frame_columns,
    key_text,
    legacy_payload,
    legacy_schema_id_text,
    payload,
    schema_id,
)


def stop_where(df: DataFrame, bad: Column, message: Column) -> DataFrame:
    """``df``, failing the job on the first row for which ``bad`` is true.

    The check is a filter, so it also runs when a query counts rows or reads other columns.
    """
    return df.filter(F.when(bad, F.raise_error(message).cast("boolean")).otherwise(True))


def text_cast(df: DataFrame, columns=("key",)) -> DataFrame:
    """Cast binary columns to UTF-8 text in place (the cast stays in the JVM)."""
    return df.withColumns({c: key_text(c) for c in columns})


def frame_split(df: DataFrame) -> DataFrame:
    """Identity plus magic byte, schema id and payload of each value."""
    return df.select(*S.IDENTITY, *[c.alias(n) for n, c in frame_columns("value").items()])


def frame_split_text(df: DataFrame) -> DataFrame:
    """The older split: decimal id text (no length check) and the bytes from the sixth on."""
    return df.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "timestampType",
        key_text("key").alias("key"),
        legacy_schema_id_text("value").alias("valueSchemaId"),
        legacy_payload("value").alias("fixedValue"),
    )


def envelope_project(df: DataFrame, source: str = "archive") -> DataFrame:
    """Record metadata, split frame fields lifted to columns, and a constant source column."""
    return df.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "timestampType",
        key_text("key").alias("key"),
        schema_id("value").alias("value_schema_id"),
        payload("value").alias("value_serialized_data"),
        F.lit(source).alias("source"),
    )


def topic_filter(df: DataFrame, topic: str) -> DataFrame:
    """One topic's rows (exact, case-sensitive); prunes partitioned tables by topic."""
    return df.filter(F.col("topic") == topic)


def schema_filter(df: DataFrame, schema_id_value: int) -> DataFrame:
    """Records written with one schema id, with their payload."""
    out = df.select(*S.IDENTITY, schema_id("value").alias("value_schema_id"), payload("value").alias("value_serialized_data"))
    return out.filter(F.col("value_schema_id") == schema_id_value)


def expr_filter(df: DataFrame, predicate: str) -> DataFrame:
    """Rows for which a SQL predicate is true (NULL drops the row)."""
    return df.filter(F.expr(predicate))


def preview(df: DataFrame, n: int = 10, order=tuple(S.IDENTITY)) -> DataFrame:
    """The first ``n`` rows in a repeatable order (a top-k, not a full sort)."""
    return df.orderBy(*order).limit(n)


def payload_base64(df: DataFrame) -> DataFrame:
    """Value as base64 text (no line breaks) in place of the binary value."""
    return df.select(key_text("key").alias("key"), *S.IDENTITY, base64_text("value").alias("value64"))


def ingest_timestamp(df: DataFrame, now: str | None = None) -> DataFrame:
    """Stamp rows with ``now`` or the processing time (one value per query)."""
    ts = F.to_timestamp(F.lit(now)) if now else F.current_timestamp()
    return df.withColumn("insert_ts", ts)
