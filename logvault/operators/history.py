"""Validity spans of archived versions: what each entity looked like at any moment."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logvault import schemas as S
from logvault.operators.compaction import OFFSET_BUCKET
from logvault.operators.decode import decode
from logvault.operators.registry import RegistrySnapshot


def next_marked(df: DataFrame, group: list[str], order: str, marked: Column, value: Column, out: str, width: int = OFFSET_BUCKET) -> DataFrame:
    """Add ``out``: ``value`` of the group's next row by ``order`` for which ``marked`` is true.

    Rows meet only those of their own bucket of ``width`` order values. What later buckets
    begin with comes from one small row per bucket, so a hot group is spread over many tasks.
    Group columns must not be NULL.
    """
    df = df.withColumn("_bucket", F.floor(F.col(order) / width)).withColumn("_mark", F.when(marked, value))
    later = Window.partitionBy(*group, "_bucket").orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_near", F.last("_mark", ignorenulls=True).over(later))
    heads = df.groupBy(*group, "_bucket").agg(F.min_by("_mark", F.when(F.col("_mark").isNotNull(), F.col(order))).alias("_head"))
    after = Window.partitionBy(*group).orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    heads = heads.select(*group, "_bucket", F.last("_head", ignorenulls=True).over(after).alias("_far"))
    return df.join(heads, [*group, "_bucket"]).withColumn(out, F.coalesce("_near", "_far")).drop("_bucket", "_mark", "_near", "_far")


def state_history(
    archive: DataFrame, snap: RegistrySnapshot, width: int = OFFSET_BUCKET, keep: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> DataFrame:
    """Every decodable record with the span in which it was its key's current version.

    A version ends at the key's next version of the same record type, or at a NULL value, in
    its topic partition; the current one has no end. Records without a key have no history.
    Repeated deliveries count once. The decoded records are used several times; ``keep`` may
    write them and return the written table, so that they are decoded once.
    """
    rows = archive.where("key is not null").select(*S.IDENTITY, "timestamp", "key", "value").distinct()
    rows = decode(rows, snap, with_schema_text=False).where(F.col("decode_status").isin(S.OK, S.TOMBSTONE))
    rows = keep(rows.select(*S.IDENTITY, "timestamp", "key", "record_name", "value_deserialized_data"))
    place = F.struct("offset", "timestamp")
    rows = next_marked(rows, ["topic", "partition", "key"], "offset", F.col("record_name").isNull(), place, "_deleted", width)
    versions = next_marked(rows.where("record_name is not null"), ["topic", "partition", "key", "record_name"], "offset", F.lit(True), place, "_replaced", width)
    end = F.least("_deleted", "_replaced")
    return versions.withColumn("_end", end).select(
        *S.IDENTITY, "key", "record_name", F.col("timestamp").alias("valid_from"), F.col("_end.timestamp").alias("valid_to"),
        F.col("_end.offset").alias("end_offset"), "value_deserialized_data",
    )


def text_values(decoded: DataFrame, snap: RegistrySnapshot) -> Column:
    """Array of the string fields of each decoded record, as its schema declares them."""
    from logvault.functions import avro

    is_text = lambda node: node["type"] == "string" or node["type"] == "union" and any(b["type"] == "string" for b in node["branches"])
    names = {sid: [f["name"] for f in avro.record_fields(text) if is_text(f["type"])] for sid, text in snap.texts.items()}
    by_fields: dict[tuple, list[int]] = {}
    for sid, own in names.items():
        by_fields.setdefault(tuple(own), []).append(sid)
    fields = F.from_json("value_deserialized_data", "map<string,string>")
    pick = lambda own: F.array(*(F.element_at(fields, F.lit(n)) for n in own)) if own else F.array().cast("array<string>")
    cases = [(F.col("value_schema_id").isin(ids), pick(own)) for own, ids in by_fields.items()]
    return reduce(lambda chain, case: chain.when(*case), cases[1:], F.when(*cases[0])) if cases else F.array().cast("array<string>")


def erased_records(archive: DataFrame, snap: RegistrySnapshot) -> DataFrame:
    """(topic, partition, offset, reason) of the records that deletions demand to erase.

    A key is deleted if its last record in some topic partition has a NULL value. Its own
    records go (``key``), and so do others of which a string field equals it (``payload``).
    Records with a NULL value stay: they also delete what is delivered later.
    """
    last = archive.where("key is not null").groupBy("topic", "partition", "key").agg(F.max_by(F.col("value").isNull(), "offset").alias("deleted"))
    deleted = last.where("deleted").select(F.col("key").alias("word")).distinct()
    rows = decode(archive.where("value is not null").select(*S.IDENTITY, "key", "value"), snap, with_schema_text=False)
    # Copies of a record name the same words, and so do many records: each pair is sent once.
    texts = F.filter(F.transform(text_values(rows, snap), lambda t: t.cast("binary")), lambda t: F.length(t) > 0)
    texts = F.when(F.col("decode_status") == S.OK, texts).otherwise(F.array().cast("array<binary>"))
    named = F.concat(
        F.array(F.struct(F.col("key").alias("word"), F.lit("key").alias("reason"))),
        F.transform(texts, lambda t: F.struct(t.alias("word"), F.lit("payload").alias("reason"))),
    )
    words = rows.select(*S.IDENTITY, F.inline(named)).where("word is not null")
    return words.join(deleted, "word", "left_semi").groupBy(*S.IDENTITY).agg(F.min("reason").alias("reason"))
