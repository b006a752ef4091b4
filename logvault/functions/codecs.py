"""Arrow-batched UDFs that decode Avro payloads with nested fields.

Flat records are read by :mod:`logvault.functions.avro_read` instead. Spark hands each worker Arrow
batches of (schema id, payload) pairs; the worker resolves the id against a
registry snapshot taken once on the driver (shipped with the UDF, never looked
up per row), compiles each schema once per process and decodes the batch.

Every UDF returns a struct with an ``error`` field: NULL when the payload is
exactly one datum of its schema, the reason otherwise. Rows without a payload
or with an id the snapshot lacks get NULL everywhere; the JVM-side status
expression classifies them before the error is consulted.
"""

from __future__ import annotations

import sys
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from logvault.functions import avro

# Ship the codec by value inside each UDF, so Python workers need no installed copy.
cloudpickle.register_pickle_by_value(avro)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _compiler():
    """A per-worker cache of parsed and compiled schemas, keyed by schema text."""
    cache: dict[str, tuple[Any, Any]] = {}

    def compiled(schema_text: str) -> tuple[Any, Any]:
        hit = cache.get(schema_text)
        if hit is None:
            node = avro.parse_schema(schema_text)
            hit = cache[schema_text] = (node, avro.compile_reader(node))
        return hit

    return compiled


def _last_long_field(node: Any) -> str | None:
    """The record's event time: its last int or long field (a later optional
    field added by schema evolution, such as a user agent, is skipped)."""
    if node["type"] != "record":
        return None
    for f in reversed(node["fields"]):
        if f["type"]["type"] in ("int", "long"):
            return f["name"]
    return None


def mixed_decoder(schemas: dict[int, str], json_text: bool = True, event_ms: bool = False):
    """UDF ``(schema_id, payload) -> struct<error, [json], [event_ms]>`` over many schemas.

    ``json`` is the record as a JSON object with the writer schema's fields in
    order; ``event_ms`` is the record's last int or long field (its event time).
    """
    fields = [T.StructField("error", T.StringType())]
    if json_text:
        fields.append(T.StructField("json", T.StringType()))
    if event_ms:
        fields.append(T.StructField("event_ms", T.LongType()))
    rtype = T.StructType(fields)
    table = dict(schemas)
    _compiled = _compiler()

    @F.arrow_udf(rtype)
    def decode_mixed(ids: pa.Array, payloads: pa.Array) -> pa.Array:
        errors: list[str | None] = []
        texts: list[str | None] = []
        times: list[int | None] = []
        for sid, raw in zip(ids.to_pylist(), payloads.to_pylist()):
            text = table.get(sid) if sid is not None else None
            if raw is None or text is None:
                errors.append(None)
                texts.append(None)
                times.append(None)
                continue
            node, reader = _compiled(text)
            try:
                value = avro.decode_exact(reader, raw)
            except (avro.AvroError, IndexError, ValueError) as e:
                errors.append(f"corrupt payload for schema id {sid}: {e}")
                texts.append(None)
                times.append(None)
                continue
            errors.append(None)
            texts.append(avro.to_json(value) if json_text else None)
            if event_ms:
                name = _last_long_field(node)
                times.append(value.get(name) if name else None)
            else:
                times.append(None)
        arrays = [pa.array(errors, pa.string())]
        if json_text:
            arrays.append(pa.array(texts, pa.string()))
        if event_ms:
            arrays.append(pa.array(times, pa.int64()))
        return pa.StructArray.from_arrays(arrays, names=[f.name for f in fields])

    # Evaluated once per row: keeps Catalyst from copying the UDF into a filter.
    return decode_mixed.asNondeterministic()


def _resolver(reader_node: Any, writer_node: Any):
    """Map a writer record onto the reader's fields by name, with reader defaults."""
    writer_names = {f["name"] for f in writer_node["fields"]}
    plan = []
    for f in reader_node["fields"]:
        if f["name"] in writer_names:
            plan.append((f["name"], True, None))
        elif "default" in f:
            plan.append((f["name"], False, f["default"]))
        else:
            raise avro.AvroError(f"writer lacks field {f['name']} and the reader gives no default")

    def resolve(value: dict) -> dict:
        return {name: (value.get(name) if present else default) for name, present, default in plan}

    return resolve


def typed_decoder(reader_schema: str, writers: dict[int, str]):
    """UDF ``(schema_id, payload) -> struct<error, value>`` in one reader shape.

    Each row is decoded with its own writer schema (looked up by id), then read
    in ``reader_schema``'s shape: fields matched by name, fields the writer
    lacks filled with the reader's default. With a single writer equal to the
    reader this is a plain typed decode.
    """
    reader_node = avro.parse_schema(reader_schema)
    value_type = avro.spark_type(reader_node)
    rtype = T.StructType([T.StructField("error", T.StringType()), T.StructField("value", value_type)])
    value_arrow = to_arrow_type(value_type)
    table = dict(writers)
    _compiled = _compiler()

    @F.arrow_udf(rtype)
    def decode_typed(ids: pa.Array, payloads: pa.Array) -> pa.Array:
        errors: list[str | None] = []
        values: list[dict | None] = []
        resolvers: dict[str, Any] = {}
        for sid, raw in zip(ids.to_pylist(), payloads.to_pylist()):
            text = table.get(sid) if sid is not None else None
            if raw is None or text is None:
                errors.append(None)
                values.append(None)
                continue
            node, reader = _compiled(text)
            try:
                value = avro.decode_exact(reader, raw)
                if text not in resolvers:
                    resolvers[text] = _resolver(reader_node, node)
                values.append(avro.spark_value(reader_node, resolvers[text](value)))
                errors.append(None)
            except (avro.AvroError, IndexError, ValueError) as e:
                errors.append(f"corrupt payload for schema id {sid}: {e}")
                values.append(None)
        return pa.StructArray.from_arrays(
            [pa.array(errors, pa.string()), pa.array(values, value_arrow)], names=["error", "value"]
        )

    return decode_typed.asNondeterministic()
