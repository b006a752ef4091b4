"""Mending records whose frame names an unknown or a wrong schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logvault import schemas as S
from logvault.functions.frames import frame, payload
from logvault.operators.decode import decode, read_records
from logvault.operators.registry import RegistrySnapshot


def frame_repair(archive: DataFrame, snap: RegistrySnapshot) -> DataFrame:
    """Unreadable records with the schema id and value that would make them readable.

    The record's last ``event_type`` header names its type. Every version of that type under
    the record's topic is tried on the payload; the newest that fits exactly gives the frame.
    Records that no version fits keep NULL in ``repaired_schema_id`` and ``repaired_value``.
    The other columns are the archive's.
    """
    rows = decode(archive, snap, json_text=False, with_schema_text=False)
    bad = rows.where(F.col("decode_status").isin(S.UNKNOWN_SCHEMA, S.CORRUPT_PAYLOAD)).select(*archive.columns, "value_schema_id").dropDuplicates(S.IDENTITY)
    named = F.filter("headers", lambda h: h["key"] == "event_type")
    subject = F.concat("topic", F.lit("-"), F.element_at(named, -1)["value"].cast("string"))
    bad = bad.withColumn("_subject", F.when(F.size(named) > 0, subject))

    versions = [(r["subject"], r["version"], r["schema_id"]) for r in snap.rows]
    versions = archive.sparkSession.createDataFrame(versions, "_subject string, _version int, _candidate int")
    tried = bad.select(*S.IDENTITY, "_subject", payload("value").alias("_payload")).join(F.broadcast(versions), "_subject")
    fits = read_records(tried, snap, "_candidate", "_payload").where("_error is null")
    best = fits.groupBy(*S.IDENTITY).agg(F.max_by("_candidate", "_version").alias("repaired_schema_id"))
    mended = bad.join(best, S.IDENTITY, "left").drop("_subject")
    return mended.withColumn("repaired_value", F.when(F.col("repaired_schema_id").isNotNull(), frame("repaired_schema_id", payload("value"))))


def repaired_envelopes(repaired: DataFrame) -> DataFrame:
    """The mended records as envelopes that a replay can read."""
    mended = repaired.where("repaired_value is not null").withColumn("value", F.col("repaired_value"))
    return mended.select(*S.ENVELOPE_COLUMNS)
