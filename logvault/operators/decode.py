"""Decoding archived records: frame split, status, JSON and typed decodes.

The ingest plan per batch is: built-in frame split -> broadcast registry join
-> built-in walk over the payload -> status expression. Nothing shuffles, so the
decode runs where the scan runs and a micro-batch is one stage. Only records with
nested fields go through Python, and only if the registry holds such a schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logvault.operators.envelope import stop_where
from logvault import schemas as S
from logvault.functions import avro, avro_read, codecs
from logvault.functions.frames import frame_columns, has_frame, key_text, payload, schema_id
from logvault.operators.registry import RegistrySnapshot, schema_lookup

MODES = ("keep", "failfast", "permissive")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer partitions than task slots before its payloads are decoded.

    Large inputs already have many splits and pass unchanged; a small input
    read as one split would otherwise decode in a single task.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if not df.isStreaming and df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def split_frames(df: DataFrame, value: str = "value") -> DataFrame:
    """Add value_magic_byte, value_schema_id and value_serialized_data."""
    return df.withColumns(frame_columns(value))


def status_expr(
    value: Column, known_schema: Column, error: Column, strict_magic: bool = False
) -> Column:
    """The first outcome that applies, in a fixed order.

    tombstone (NULL value), short_frame (under 5 bytes), bad_magic (byte 1 not
    0; only when ``strict_magic``), unknown_schema (id not in the registry),
    corrupt_payload (not exactly one datum of the schema), ok.
    """
    s = F.when(value.isNull(), F.lit(S.TOMBSTONE)).when(~has_frame(value), F.lit(S.SHORT_FRAME))
    if strict_magic:
        s = s.when(F.substring(value, 1, 1) != F.unhex(F.lit("00")), F.lit(S.BAD_MAGIC))
    return s.when(~known_schema, F.lit(S.UNKNOWN_SCHEMA)).when(error.isNotNull(), F.lit(S.CORRUPT_PAYLOAD)).otherwise(
        F.lit(S.OK)
    )


def error_expr(status: Column, value: Column, error: Column) -> Column:
    """Free-text reason for bad rows; NULL for ok and tombstone."""
    sid = schema_id(value).cast("string")
    return (
        F.when(status == S.SHORT_FRAME, F.concat(F.lit("value has "), F.length(value).cast("string"), F.lit(" bytes, under 5")))
        .when(status == S.BAD_MAGIC, F.lit("magic byte is not 0"))
        .when(status == S.UNKNOWN_SCHEMA, F.concat(F.lit("schema id "), sid, F.lit(" is not in the registry")))
        .when(status == S.CORRUPT_PAYLOAD, error)
    )


def read_records(df: DataFrame, snap: RegistrySnapshot, schema_id_col: str, payload_col: str) -> DataFrame:
    """Attach what each payload holds under the schema that its row names.

    Adds ``value_schema``, ``record_name``, ``_error`` (why the payload isn't exactly one datum),
    ``_json`` (the record) and ``_event_ms`` (its last int or long field). What a query doesn't
    use of these is never computed. All are NULL for ids that the registry lacks.
    """
    df = schema_lookup(df, snap, schema_id_col, layout=True)
    df = avro_read.with_fields(df, payload_col, "_layout.steps", "_found")
    error = F.col("_found.error")
    record = avro_read.json_text("_found.fields", "_layout.fields")
    event = F.expr("get(_found.fields, _layout.event).n")
    nested = {i: text for i, text in snap.texts.items() if avro_read.layout(text) is None}
    if nested:
        part = F.when(F.col(schema_id_col).isin(list(nested)), F.col(payload_col))
        df = df.withColumn("_nested", codecs.mixed_decoder(nested, event_ms=True)(F.col(schema_id_col), part))
        error, record, event = (F.coalesce(c, F.col(f"_nested.{n}")) for c, n in ((error, "error"), (record, "json"), (event, "event_ms")))
    reason = F.concat(F.lit("corrupt payload for schema id "), F.col(schema_id_col).cast("string"), F.lit(": "), error)
    df = df.withColumns({"_error": reason, "_json": F.when(error.isNull(), record), "_event_ms": F.when(error.isNull(), event)})
    return df.drop("_layout", "_found", "_nested")


def decode(
    df: DataFrame,
    snap: RegistrySnapshot,
    *,
    json_text: bool = True,
    event_ms: bool = False,
    strict_magic: bool = False,
    with_schema_text: bool = True,
) -> DataFrame:
    """Split, look up and decode every row; one row out per row in.

    Adds the three frame columns, ``value_schema`` and ``record_name`` (from the
    registry), ``decode_status``, ``decode_error`` and, as asked,
    ``value_deserialized_data`` (JSON) and ``event_ms`` (last int or long field).
    """
    df = read_records(split_frames(spread(df)), snap, "value_schema_id", "value_serialized_data")
    status = status_expr(F.col("value"), F.col("record_name").isNotNull(), F.col("_error"), strict_magic)
    df = df.withColumn("decode_status", status)
    ok = F.col("decode_status") == S.OK
    cols = {"decode_error": error_expr(F.col("decode_status"), F.col("value"), F.col("_error"))}
    if json_text:
        cols["value_deserialized_data"] = F.when(ok, F.col("_json"))
    if event_ms:
        cols["event_ms"] = F.when(ok, F.col("_event_ms"))
    df = df.withColumns(cols).drop("_error", "_json", "_event_ms")
    if not with_schema_text:
        df = df.drop("value_schema")
    return df


def decoded_archive(envelopes: DataFrame, snap: RegistrySnapshot, strict_magic: bool = False) -> DataFrame:
    """The archive table: envelope (key as text) + frame parts + schema + JSON + status."""
    df = decode(envelopes, snap, strict_magic=strict_magic)
    return df.withColumn("key", key_text("key")).select(*S.ARCHIVE_COLUMNS)


def apply_mode(df: DataFrame, mode: str, ok_statuses=(S.OK, S.TOMBSTONE)) -> DataFrame:
    """Bad-row handling: keep them with their error, stop at the first, or null the data.

    ``failfast`` raises inside the query when any row's status is not ok or
    tombstone, naming the first offending record it meets.
    """
    mode = mode.lower()
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    if mode == "failfast":
        bad = ~F.col("decode_status").isin(*ok_statuses)
        msg = F.concat_ws(
            " ",
            F.lit("record"),
            F.col("topic"),
            F.col("partition").cast("string"),
            F.col("offset").cast("string"),
            F.lit("did not decode:"),
            F.col("decode_status"),
            F.coalesce(F.col("decode_error"), F.lit("")),
        )
        return stop_where(df, bad, msg)
    return df


def split_quarantine(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): every row lands in exactly one; tombstones are clean."""
    bad = F.col("decode_status").isin(*S.BAD_STATUSES)
    return df.filter(~bad), df.filter(bad)


def typed_rows(df: DataFrame, reader_schema: str, writers: dict[int, str]) -> DataFrame:
    """Rows whose frame id is one of ``writers``, decoded into ``reader_schema``'s struct.

    Adds ``value_schema_id``, ``parsedValue`` (NULL when the payload is not
    exactly one datum) and ``decode_error``.
    """
    df = spread(df.withColumn("value_schema_id", schema_id("value")).filter(F.col("value_schema_id").isin(list(writers))))
    df = df.withColumn("_payload", payload("value"))
    layouts = {i: avro_read.layout(text) for i, text in writers.items()}
    if None in layouts.values() or avro_read.layout(reader_schema) is None:
        df = df.withColumn("_dec", codecs.typed_decoder(reader_schema, writers)(F.col("value_schema_id"), F.col("_payload")))
        return df.withColumns({"parsedValue": F.col("_dec.value"), "decode_error": F.col("_dec.error")}).drop("_dec", "_payload")

    steps = df.sparkSession.createDataFrame([(i, found) for i, found in layouts.items()], f"_writer int, _layout {avro_read.LAYOUT}")
    df = df.join(F.broadcast(steps), F.col("value_schema_id") == F.col("_writer"))
    df = avro_read.with_fields(df, "_payload", "_layout.steps", "_found")
    error, value = F.col("_found.error"), F.lit(None)
    for i, text in writers.items():
        written = F.col("value_schema_id") == i
        typed = avro_read.typed_value("_found.fields", reader_schema, text)
        if typed is None:
            error = F.coalesce(error, F.when(written, F.lit("its fields do not fit the reader's schema")))
        else:
            value = F.when(written, typed).otherwise(value)
    reason = F.concat(F.lit("corrupt payload for schema id "), F.col("value_schema_id").cast("string"), F.lit(": "), error)
    df = df.withColumns({"parsedValue": F.when(error.isNull(), value), "decode_error": reason})
    return df.drop("_writer", "_layout", "_found", "_payload")


def decode_typed(df: DataFrame, snap: RegistrySnapshot, schema_id_value: int, mode: str = "FAILFAST") -> DataFrame:
    """One schema id's records as a typed ``parsedValue`` beside six metadata columns.

    FAILFAST stops the job on the first payload that does not decode;
    PERMISSIVE leaves ``parsedValue`` NULL for it.
    """
    text = snap.texts.get(schema_id_value)
    if text is None:
        raise ValueError(f"schema id {schema_id_value} is not in the registry")
    out = typed_rows(df, text, {schema_id_value: text})
    if mode.upper() == "FAILFAST":
        msg = F.concat_ws(
            " ",
            F.lit("malformed record"),
            F.col("topic"),
            F.col("partition").cast("string"),
            F.col("offset").cast("string"),
            F.col("decode_error"),
        )
        out = stop_where(out, F.col("decode_error").isNotNull(), msg)
    elif mode.upper() != "PERMISSIVE":
        raise ValueError("mode must be FAILFAST or PERMISSIVE")
    return out.select(
        "topic", "partition", "offset", "timestamp", "timestampType", key_text("key").alias("key"), "parsedValue"
    )


def decode_latest(df: DataFrame, snap: RegistrySnapshot, subject: str) -> DataFrame:
    """Every archived version of a subject read in the newest version's shape.

    Each row is decoded by its own writer version; fields the writer lacks take
    the newest schema's default. Rows that do not decode are left out.
    """
    versions = [r for r in snap.rows if r["subject"] == subject]
    if not versions:
        raise ValueError(f"no schema registered for subject {subject}")
    newest = max(versions, key=lambda r: r["version"])
    writers = {r["schema_id"]: r["schema"] for r in versions}
    out = typed_rows(df, newest["schema"], writers).filter(F.col("decode_error").isNull())
    fields = [f["name"] for f in avro.record_fields(newest["schema"])]
    return out.select("topic", "partition", "offset", "value_schema_id", *[F.col(f"parsedValue.{n}").alias(n) for n in fields])


def redecode(archive: DataFrame, snap: RegistrySnapshot) -> DataFrame:
    """Decode again the archived rows an older registry snapshot could not resolve.

    Rows with status ``unknown_schema`` are decoded from their stored bytes
    with ``snap``; all other rows pass unchanged. The result is the next
    version of the archive (same columns), ready to replace the old one.
    """
    stale = F.col("decode_status") == S.UNKNOWN_SCHEMA
    keep = archive.filter(~stale | F.col("decode_status").isNull())
    todo = archive.filter(stale).drop("value_schema", "value_deserialized_data", "decode_status", "decode_error")
    todo = todo.drop("value_magic_byte", "value_schema_id", "value_serialized_data", "record_name")
    redone = decode(todo, snap).select(*archive.columns)
    return keep.unionByName(redone)
