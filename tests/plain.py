"""A plain reader of archived records, to state expected results without the library's decoder."""

from __future__ import annotations

import json
import struct

import duckdb


def datum(raw: bytes, schema: str) -> dict | None:
    """The record if ``raw`` is exactly one datum of a flat schema, else None."""
    at = 0

    def take(n: int) -> bytes:
        nonlocal at
        if n < 0 or at + n > len(raw):
            raise ValueError
        at += n
        return raw[at - n : at]

    def number() -> int:
        z = shift = 0
        while True:
            byte = take(1)[0]
            z |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return (z >> 1) ^ -(z & 1)
            if shift > 63:
                raise ValueError

    def value(kind):
        if isinstance(kind, dict):
            kind = kind["type"]
        if isinstance(kind, list):
            branch = number()
            if not 0 <= branch < len(kind):
                raise ValueError
            return value(kind[branch])
        if kind == "null":
            return None
        if kind == "boolean":
            return {b"\0": False, b"\1": True}[take(1)]
        if kind == "double":
            return struct.unpack("<d", take(8))[0]
        if kind == "string":
            return take(number()).decode()
        n = number()
        if kind == "int" and not -(1 << 31) <= n < 1 << 31:
            raise ValueError
        return n

    try:
        found = {f["name"]: value(f["type"]) for f in json.loads(schema)["fields"]}
    except (ValueError, KeyError):
        return None
    return found if at == len(raw) else None


class Archive:
    """The rows of a folder of tables, and what each distinct record holds."""

    def __init__(self, tables_dir: str):
        read = lambda name, more="": [dict(zip(r.keys(), r.values())) for r in duckdb.sql(f"SELECT * FROM '{tables_dir}/{name}.parquet' {more}").to_arrow_table().to_pylist()]
        self.rows = read("topic_records")
        self.registry = read("schema_registry")
        self.schemas = {r["schema_id"]: (r["record_name"], r["schema"]) for r in self.registry}
        self.target = read("recovered_records")
        self.commits = read("consumer_commits")
        self.records = list({(r["topic"], r["partition"], r["offset"]): r for r in self.rows}.values())
        for r in self.rows:
            value = r["value"]
            r["id"] = int.from_bytes(value[1:5], "big", signed=True) if value is not None and len(value) >= 5 else None
            name, schema = self.schemas.get(r["id"], (None, None))
            r["record"] = datum(value[5:], schema) if schema else None
            r["name"] = name if r["record"] is not None else None
            r["at"] = (r["topic"], r["partition"], r["offset"])
