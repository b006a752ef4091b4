"""Avro binary encoding of flat records with built-in expressions only.

Encoding needs no look-ahead, so a record of primitive fields (and ``[null, T]``
unions) can be written as one ``concat`` of per-field byte expressions:
zig-zag varints for int and long, length-prefixed UTF-8 for strings, one byte
for booleans and 8 little-endian bytes for doubles. The whole encoder stays in
the JVM, so publishing a table runs no Python at all.
"""

from __future__ import annotations

from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logvault.functions.avro import AvroError, parse_schema


def _empty() -> Column:
    return F.unhex(F.lit(""))


# Byte expressions are written as SQL text and parsed once per field: building
# them from Column objects would cost one JVM round trip per operator.


def zigzag_sql(n: str) -> str:
    """Zig-zag mapping of a bigint: small magnitudes become small unsigned values."""
    return f"(shiftleft(CAST({n} AS BIGINT), 1) ^ shiftright(CAST({n} AS BIGINT), 63))"


def varint_sql(z: str) -> str:
    """Base-128 varint bytes of an unsigned 64-bit value held in a bigint column ``z``.

    The bytes are assembled as hex digits and converted once.
    """
    digits = []
    for k in range(10):
        chunk = f"shiftrightunsigned({z}, {7 * k})"
        low = f"({chunk} & 127)"
        more = f"(shiftrightunsigned({z}, {7 * (k + 1)}) != 0)" if k < 9 else "false"
        hx = f"lpad(hex(CASE WHEN {more} THEN {low} | 128 ELSE {low} END), 2, '0')"
        digits.append(hx if k == 0 else f"CASE WHEN {chunk} != 0 THEN {hx} ELSE '' END")
    return f"unhex(concat({', '.join(digits)}))"


def _little_endian_sql(bits: str, width: int) -> str:
    h = f"substring(lpad(hex({bits}), {width * 2}, '0'), -{width * 2}, {width * 2})"
    return f"unhex(concat({', '.join(f'substring({h}, {2 * i + 1}, 2)' for i in reversed(range(width)))}))"


def _primitive_sql(t: str, v: str, z: str | None) -> str:
    if t in ("int", "long"):
        return varint_sql(z)
    if t in ("string", "bytes"):
        return f"concat({varint_sql(z)}, {v})"
    if t == "boolean":
        return f"unhex(CASE WHEN CAST({v} AS BOOLEAN) THEN '01' ELSE '00' END)"
    if t == "double":
        bits = f"CAST(reflect('java.lang.Double', 'doubleToRawLongBits', CAST({v} AS DOUBLE)) AS BIGINT)"
        return _little_endian_sql(bits, 8)
    if t == "float":
        bits = f"(CAST(reflect('java.lang.Float', 'floatToRawIntBits', CAST({v} AS FLOAT)) AS BIGINT) & 4294967295)"
        return _little_endian_sql(bits, 4)
    if t == "null":
        return "unhex('')"
    raise AvroError(f"type {t} is not supported by the expression encoder")


def _small_varint_sql(n: int) -> str:
    z = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        if z < 0x80:
            out.append(z)
            break
        out.append((z & 0x7F) | 0x80)
        z >>= 7
    return f"X'{out.hex().upper()}'"


def is_nullable(node: Any) -> bool:
    return node["type"] == "null" or (
        node["type"] == "union" and any(b["type"] == "null" for b in node["branches"])
    )


def record_columns(schema: str, available: list[str]) -> list[tuple[dict, Column]]:
    """Each schema field with the column that fills it: the same-named input
    column with NULL replaced by the field's default, or the default alone."""
    node = parse_schema(schema)
    if node["type"] != "record":
        raise AvroError("schema is not a record")
    out = []
    for f in node["fields"]:
        has_default = "default" in f
        if f["name"] in available:
            c = F.col(f["name"])
            if has_default and f["default"] is not None:
                c = F.coalesce(c, F.lit(f["default"]))
        elif has_default:
            c = F.lit(f["default"])
        else:
            c = F.lit(None)
        out.append((f, c))
    return out


def violates(schema: str, available: list[str]) -> Column:
    """True when a field the schema requires is NULL after defaults."""
    checks = [c.isNull() for f, c in record_columns(schema, available) if not is_nullable(f["type"])]
    return reduce(lambda a, b: a | b, checks, F.lit(False))


def with_encoded(df: DataFrame, schema: str, out: str = "payload") -> DataFrame:
    """Add ``out``: the Avro binary datum of each row under ``schema`` (fields in schema order).

    Built in three projections so every per-field value (UTF-8 bytes,
    zig-zag number) is computed once and the byte expressions only reference
    columns; this keeps plans small however many fields a record has.
    """
    fields = record_columns(schema, df.columns)
    stage1: dict[str, Column] = {}
    stage2: dict[str, str] = {}
    pieces: list[str] = []
    for i, (f, c) in enumerate(fields):
        node = f["type"]
        union = None
        if node["type"] == "union":
            branches = node["branches"]
            null_ix = next((k for k, b in enumerate(branches) if b["type"] == "null"), None)
            others = [(k, b) for k, b in enumerate(branches) if b["type"] != "null"]
            if len(others) != 1:
                raise AvroError("only [null, T] unions are supported by the expression encoder")
            union = (null_ix, others[0][0])
            node = others[0][1]
        t = node["type"]
        v, z = f"_v{i}", f"_z{i}"
        if t == "string":
            stage1[v] = F.encode(c.cast("string"), "UTF-8")
        elif t == "bytes":
            stage1[v] = c.cast("binary")
        else:
            stage1[v] = c
        if t in ("int", "long"):
            stage2[z] = zigzag_sql(v)
        elif t in ("string", "bytes"):
            stage2[z] = zigzag_sql(f"octet_length({v})")
        body = _primitive_sql(t, v, z if z in stage2 else None)
        if union is not None:
            null_ix, ix = union
            value = f"concat({_small_varint_sql(ix)}, {body})"
            body = value if null_ix is None else f"CASE WHEN {v} IS NULL THEN {_small_varint_sql(null_ix)} ELSE {value} END"
        pieces.append(body)
    keep = [F.col(f"`{c}`") for c in df.columns]
    staged = df.select(*keep, *[c.alias(n) for n, c in stage1.items()])
    if stage2:
        staged = staged.select(*keep, *[F.col(n) for n in stage1], *[F.expr(e).alias(n) for n, e in stage2.items()])
    payload = F.expr(f"concat({', '.join(pieces)})") if pieces else _empty()
    return staged.select(*keep, payload.alias(out))
