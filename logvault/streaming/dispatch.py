"""Typed tables from a topic that mixes schemas: one per schema id, or one whose columns widen.

Both jobs split each micro-batch by schema id and decode every part into typed columns. A
batch writes only folders named after its own number, so a retried batch replaces what it
wrote before.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logvault.functions.frames import schema_id
from logvault.operators.decode import typed_rows
from logvault.operators.envelope import stop_where
from logvault.operators.registry import RegistrySnapshot, load_snapshot
from logvault.session import path_exists
from logvault.streaming.ingest import Trigger, drain

ENVELOPE = ["topic", "partition", "offset", "timestamp", "timestampType", "key", "value_schema_id"]
MODES = ("PERMISSIVE", "FAILFAST")


class TypeConflict(ValueError):
    """Two record types give one field name different types."""


def typed_parts(batch: DataFrame, snap: RegistrySnapshot, mode: str = "PERMISSIVE") -> dict[int, DataFrame]:
    """The rows of each registered schema id in ``batch``, their record in the struct ``parsedValue``.

    A payload that is not exactly one datum gives a NULL struct, or stops the job under FAILFAST.
    """
    if mode.upper() not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    found = batch.select(schema_id("value").alias("id")).where(F.col("id").isin(list(snap.texts))).distinct()
    parts = {}
    for (sid,) in sorted(found.collect()):  # at most one row per registered schema
        rows = typed_rows(batch, snap.texts[sid], {sid: snap.texts[sid]})
        if mode.upper() == "FAILFAST":
            place = F.concat_ws(" ", F.lit("malformed record"), "topic", F.col("partition").cast("string"), F.col("offset").cast("string"), "decode_error")
            rows = stop_where(rows, F.col("decode_error").isNotNull(), place)
        parts[sid] = rows.select(*ENVELOPE, "parsedValue")
    return parts


def _per_batch(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, trigger: Trigger | None, name: str) -> StreamingQuery:
    def cached(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # each schema id reads it once more
        try:
            write(batch, batch_id)
        finally:
            batch.unpersist()

    return stream.writeStream.foreachBatch(cached).option("checkpointLocation", checkpoint).trigger(**(trigger or drain())).queryName(name).start()


def schema_dispatch(
    stream: DataFrame, registry: Callable[[], DataFrame], root: str, checkpoint: str, trigger: Trigger | None = None, mode: str = "PERMISSIVE"
) -> StreamingQuery:
    """Append each schema id's records to its own typed table, ``root/schema_id=N``.

    Rows whose frame names no registered schema go to no table. The registry is read anew for
    each batch, so a schema registered meanwhile gets its table with the next one.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        for sid, rows in typed_parts(batch, load_snapshot(registry()), mode).items():
            rows.write.mode("overwrite").parquet(f"{root}/schema_id={sid}/batch_id={batch_id}")

    return _per_batch(stream, write, checkpoint, trigger, "schema_dispatch")


def typed_table(spark: SparkSession, root: str, sid: int) -> DataFrame | None:
    """The typed table of one schema id, or None while no record of it has come."""
    path = f"{root}/schema_id={sid}"
    return spark.read.parquet(path).drop("batch_id") if path_exists(spark, path) else None


def widened(known: T.StructType, more: T.StructType) -> T.StructType:
    """``known`` with the fields it lacks added at its end; all may be NULL."""
    have = {f.name: f.dataType for f in known}
    for f in more:
        if f.name in have and have[f.name] != f.dataType:
            raise TypeConflict(f"field {f.name} is {have[f.name].simpleString()} in the table and {f.dataType.simpleString()} in a new record type")
    return T.StructType([*known, *(T.StructField(f.name, f.dataType) for f in more if f.name not in have)])


def merged_fields(spark: SparkSession, table: str, before: int | None = None) -> T.StructType:
    """Fields of the merged table's records as of its last batch, or the last one before ``before``."""
    if not path_exists(spark, f"{table}/_fields"):
        return T.StructType([])
    told = spark.read.schema("fields string, batch_id bigint").parquet(f"{table}/_fields")
    last = (told if before is None else told.where(F.col("batch_id") < before)).orderBy(F.desc("batch_id")).first()
    return T.StructType.fromJson(json.loads(last.fields)) if last else T.StructType([])


def merge_append(
    stream: DataFrame, registry: Callable[[], DataFrame], table: str, checkpoint: str, trigger: Trigger | None = None, mode: str = "PERMISSIVE"
) -> StreamingQuery:
    """Append records of all types to one table, whose ``parsedValue`` holds the union of their fields.

    The fields known so far are kept beside the data, so that a new type widens the table
    without a look at older files. A field name with two types stops the stream with
    :class:`TypeConflict` before anything of that batch is written.
    """
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        parts = typed_parts(batch, load_snapshot(registry()), mode)
        if not parts:
            return
        fields = reduce(widened, (p.schema["parsedValue"].dataType for p in parts.values()), merged_fields(spark, table, batch_id))
        rows = []
        for part in parts.values():
            own = set(part.schema["parsedValue"].dataType.names)
            value = F.struct(*((F.col(f"parsedValue.`{f.name}`") if f.name in own else F.lit(None).cast(f.dataType)).alias(f.name) for f in fields))
            rows.append(part.withColumn("parsedValue", F.when(F.col("parsedValue").isNotNull(), value)))
        spark.createDataFrame([(json.dumps(fields.jsonValue()),)], "fields string").coalesce(1).write.mode("overwrite").parquet(f"{table}/_fields/batch_id={batch_id}")
        reduce(DataFrame.unionByName, rows).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    return _per_batch(stream, write, checkpoint, trigger, "merge_append")


def merged_table(spark: SparkSession, table: str) -> DataFrame:
    """All rows of the merged table, in its widest shape: older ones have NULL in newer fields."""
    fields = merged_fields(spark, table)
    kinds = {"topic": "string", "partition": "int", "offset": "bigint", "timestamp": "timestamp", "timestampType": "int", "key": "binary", "value_schema_id": "int"}
    declared = T.StructType.fromDDL(", ".join(f"{n} {kinds[n]}" for n in ENVELOPE)).add("parsedValue", fields)
    return spark.read.schema(declared).parquet(f"{table}/batch_id=*")
