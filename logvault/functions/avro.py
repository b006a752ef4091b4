"""Avro binary decoding of single datums, written from the Avro specification.

Spark's own ``from_avro`` needs the spark-avro module and takes one constant
schema; archived topics mix many. This helper runs inside Arrow-batched UDFs
(see :mod:`logvault.functions.codecs`): each Python worker parses a schema once
and then walks record bytes with a compiled chain of field readers.

A payload decodes only when it is exactly one complete datum: every length
lies within the bytes, booleans are 0 or 1, strings are valid UTF-8, union
branches and enum indexes exist, and no byte is left over. Avro has no tags or
checksum, so these checks are what tells a corrupt payload from a good one.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Callable
from decimal import Decimal
from typing import Any

from pyspark.sql import types as T

PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")
_INT_MIN, _INT_MAX = -(1 << 31), (1 << 31) - 1
_LONG_MIN, _LONG_MAX = -(1 << 63), (1 << 63) - 1

Reader = Callable[[bytes, int], tuple[Any, int]]


class AvroError(ValueError):
    """The bytes are not one datum of the schema."""


# ---------------------------------------------------------------- schema model


def parse_schema(schema: str | dict | list) -> Any:
    """Parse schema JSON into a normalized tree with named references resolved.

    Records, enums and fixed types are dicts with a ``fullname``; a reference
    to an earlier named type becomes that same dict.
    """
    obj = json.loads(schema) if isinstance(schema, str) else schema
    return _normalize(obj, {}, None)


def _fullname(name: str, namespace: str | None) -> str:
    if "." in name or not namespace:
        return name
    return f"{namespace}.{name}"


def _normalize(s: Any, names: dict[str, Any], namespace: str | None) -> Any:
    if isinstance(s, list):
        return {"type": "union", "branches": [_normalize(b, names, namespace) for b in s]}
    if isinstance(s, str):
        if s in PRIMITIVES:
            return {"type": s}
        full = _fullname(s, namespace)
        if full in names:
            return names[full]
        if s in names:
            return names[s]
        raise AvroError(f"unknown type name {s!r}")
    if not isinstance(s, dict):
        raise AvroError(f"bad schema node {s!r}")
    t = s.get("type")
    if isinstance(t, (dict, list)):
        inner = _normalize(t, names, namespace)
        return inner
    if t in PRIMITIVES:
        node = {"type": t}
        if s.get("logicalType") == "decimal":
            node.update(logical="decimal", precision=int(s["precision"]), scale=int(s.get("scale", 0)))
        return node
    if t in ("record", "error", "enum", "fixed"):
        ns = s.get("namespace", namespace)
        full = _fullname(s["name"], ns)
        ns = full.rpartition(".")[0] or None
        node: dict[str, Any] = {"type": "record" if t == "error" else t, "name": s["name"], "fullname": full}
        names[full] = node
        if t in ("record", "error"):
            node["fields"] = [
                {
                    "name": f["name"],
                    "type": _normalize(f["type"], names, ns),
                    **({"default": f["default"]} if "default" in f else {}),
                }
                for f in s["fields"]
            ]
        elif t == "enum":
            node["symbols"] = list(s["symbols"])
        else:
            node["size"] = int(s["size"])
            if s.get("logicalType") == "decimal":
                node.update(logical="decimal", precision=int(s["precision"]), scale=int(s.get("scale", 0)))
        return node
    if t == "array":
        return {"type": "array", "items": _normalize(s["items"], names, namespace)}
    if t == "map":
        return {"type": "map", "values": _normalize(s["values"], names, namespace)}
    if isinstance(t, str):
        return _normalize(t, names, namespace)
    raise AvroError(f"bad schema node {s!r}")


def canonical(schema: str | dict | list) -> str:
    """Schema JSON with formatting removed (keys sorted, no blanks), for comparing texts."""
    obj = json.loads(schema) if isinstance(schema, str) else schema
    return json.dumps(obj, sort_keys=True, separators=(",", ":"))


def record_fields(schema: Any) -> list[dict]:
    node = parse_schema(schema) if not isinstance(schema, dict) or "type" not in schema else schema
    if node["type"] != "record":
        raise AvroError("schema is not a record")
    return node["fields"]


# ------------------------------------------------------------------- decoding


def _read_varint(b: bytes, p: int, max_shift: int) -> tuple[int, int]:
    n = len(b)
    acc = 0
    shift = 0
    while True:
        if p >= n:
            raise AvroError("varint runs past the end")
        c = b[p]
        p += 1
        acc |= (c & 0x7F) << shift
        if c < 0x80:
            break
        shift += 7
        if shift > max_shift:
            raise AvroError("varint too long")
    return (acc >> 1) ^ -(acc & 1), p


def _read_long(b: bytes, p: int) -> tuple[int, int]:
    v, p = _read_varint(b, p, 63)
    if v < _LONG_MIN or v > _LONG_MAX:
        raise AvroError("long out of range")
    return v, p


def _read_int(b: bytes, p: int) -> tuple[int, int]:
    v, p = _read_varint(b, p, 28)
    if v < _INT_MIN or v > _INT_MAX:
        raise AvroError("int out of range")
    return v, p


def _read_null(b: bytes, p: int) -> tuple[None, int]:
    return None, p


def _read_boolean(b: bytes, p: int) -> tuple[bool, int]:
    if p >= len(b):
        raise AvroError("boolean runs past the end")
    c = b[p]
    if c > 1:
        raise AvroError(f"boolean byte {c} is not 0 or 1")
    return c == 1, p + 1


def _read_float(b: bytes, p: int) -> tuple[float, int]:
    if p + 4 > len(b):
        raise AvroError("float runs past the end")
    return struct.unpack_from("<f", b, p)[0], p + 4


def _read_double(b: bytes, p: int) -> tuple[float, int]:
    if p + 8 > len(b):
        raise AvroError("double runs past the end")
    return struct.unpack_from("<d", b, p)[0], p + 8


def _read_bytes(b: bytes, p: int) -> tuple[bytes, int]:
    n, p = _read_long(b, p)
    if n < 0:
        raise AvroError("negative length")
    end = p + n
    if end > len(b):
        raise AvroError("length runs past the end")
    return bytes(b[p:end]), end


def _read_string(b: bytes, p: int) -> tuple[str, int]:
    n, p = _read_long(b, p)
    if n < 0:
        raise AvroError("negative string length")
    end = p + n
    if end > len(b):
        raise AvroError("string runs past the end")
    try:
        return bytes(b[p:end]).decode("utf-8"), end
    except UnicodeDecodeError as e:
        raise AvroError("string is not valid UTF-8") from e


_PRIMITIVE_READERS: dict[str, Reader] = {
    "null": _read_null,
    "boolean": _read_boolean,
    "int": _read_int,
    "long": _read_long,
    "float": _read_float,
    "double": _read_double,
    "bytes": _read_bytes,
    "string": _read_string,
}


def _decimal_from(raw: bytes, scale: int) -> Decimal:
    return Decimal(int.from_bytes(raw, "big", signed=True)).scaleb(-scale)


def compile_reader(node: Any, _memo: dict | None = None) -> Reader:
    """Compile a normalized schema into a function ``(bytes, pos) -> (value, pos)``."""
    memo = {} if _memo is None else _memo
    key = id(node)
    if key in memo:
        return memo[key]
    t = node["type"]
    if t in _PRIMITIVE_READERS:
        rd = _PRIMITIVE_READERS[t]
        if node.get("logical") == "decimal":
            scale = node["scale"]

            def rd_dec(b: bytes, p: int, _raw=rd, _s=scale) -> tuple[Decimal, int]:
                raw, p = _raw(b, p)
                return _decimal_from(raw, _s), p

            rd = rd_dec
        memo[key] = rd
        return rd
    if t == "record":
        fields: list[tuple[str, Reader]] = []

        def rd_record(b: bytes, p: int) -> tuple[dict, int]:
            out = {}
            for name, frd in fields:
                out[name], p = frd(b, p)
            return out, p

        memo[key] = rd_record
        fields.extend((f["name"], compile_reader(f["type"], memo)) for f in node["fields"])
        return rd_record
    if t == "enum":
        symbols = node["symbols"]

        def rd_enum(b: bytes, p: int) -> tuple[str, int]:
            i, p = _read_int(b, p)
            if i < 0 or i >= len(symbols):
                raise AvroError("enum index out of range")
            return symbols[i], p

        memo[key] = rd_enum
        return rd_enum
    if t == "fixed":
        size = node["size"]
        dec_scale = node["scale"] if node.get("logical") == "decimal" else None

        def rd_fixed(b: bytes, p: int) -> tuple[Any, int]:
            end = p + size
            if end > len(b):
                raise AvroError("fixed runs past the end")
            raw = bytes(b[p:end])
            return (raw if dec_scale is None else _decimal_from(raw, dec_scale)), end

        memo[key] = rd_fixed
        return rd_fixed
    if t == "union":
        branches = [compile_reader(br, memo) for br in node["branches"]]

        def rd_union(b: bytes, p: int) -> tuple[Any, int]:
            i, p = _read_long(b, p)
            if i < 0 or i >= len(branches):
                raise AvroError("union branch out of range")
            return branches[i](b, p)

        memo[key] = rd_union
        return rd_union
    if t in ("array", "map"):
        item = compile_reader(node["items"] if t == "array" else node["values"], memo)
        is_map = t == "map"

        def rd_blocks(b: bytes, p: int) -> tuple[Any, int]:
            out: Any = {} if is_map else []
            while True:
                count, p = _read_long(b, p)
                if count == 0:
                    return out, p
                if count < 0:
                    count = -count
                    _, p = _read_long(b, p)
                if count > len(b) - p + 1_000_000:
                    raise AvroError("block count exceeds the bytes")
                for _ in range(count):
                    if is_map:
                        k, p = _read_string(b, p)
                        out[k], p = item(b, p)
                    else:
                        v, p = item(b, p)
                        out.append(v)

        memo[key] = rd_blocks
        return rd_blocks
    raise AvroError(f"unsupported type {t}")


def decode_exact(reader: Reader, payload: bytes) -> Any:
    """Decode one datum that must use every byte of ``payload``."""
    value, end = reader(payload, 0)
    if end != len(payload):
        raise AvroError(f"{len(payload) - end} bytes left after the datum")
    return value


def _json_default(o: Any) -> Any:
    if isinstance(o, (bytes, bytearray)):
        return bytes(o).decode("latin-1")
    if isinstance(o, Decimal):
        return float(o)
    raise TypeError(type(o).__name__)


def to_json(value: Any) -> str:
    """Render a decoded record as compact JSON, fields in schema order, non-ASCII kept."""
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"), default=_json_default)


# ------------------------------------------------------------- Spark mapping


def spark_type(node: Any) -> T.DataType:
    """Spark type of a normalized schema, following Spark's Avro mapping."""
    t = node["type"]
    if node.get("logical") == "decimal":
        return T.DecimalType(node["precision"], node["scale"])
    simple = {
        "null": T.NullType(),
        "boolean": T.BooleanType(),
        "int": T.IntegerType(),
        "long": T.LongType(),
        "float": T.FloatType(),
        "double": T.DoubleType(),
        "bytes": T.BinaryType(),
        "string": T.StringType(),
        "enum": T.StringType(),
        "fixed": T.BinaryType(),
    }
    if t in simple:
        return simple[t]
    if t == "record":
        return T.StructType([T.StructField(f["name"], spark_type(f["type"]), True) for f in node["fields"]])
    if t == "array":
        return T.ArrayType(spark_type(node["items"]), True)
    if t == "map":
        return T.MapType(T.StringType(), spark_type(node["values"]), True)
    if t == "union":
        others = [b for b in node["branches"] if b["type"] != "null"]
        if len(others) == 1:
            return spark_type(others[0])
        return T.StructType([T.StructField(f"member{i}", spark_type(b), True) for i, b in enumerate(others)])
    raise AvroError(f"unsupported type {t}")


def spark_value(node: Any, value: Any) -> Any:
    """Shape a decoded value for its :func:`spark_type` (only multi-branch unions change)."""
    t = node["type"]
    if value is None:
        return None
    if t == "record":
        return {f["name"]: spark_value(f["type"], value.get(f["name"])) for f in node["fields"]}
    if t == "array":
        return [spark_value(node["items"], v) for v in value]
    if t == "map":
        return {k: spark_value(node["values"], v) for k, v in value.items()}
    if t == "union":
        others = [b for b in node["branches"] if b["type"] != "null"]
        if len(others) == 1:
            return spark_value(others[0], value)
        for i, b in enumerate(others):
            if _matches(b, value):
                return {f"member{j}": (spark_value(b, value) if j == i else None) for j in range(len(others))}
    return value


def _matches(node: Any, value: Any) -> bool:
    t = node["type"]
    checks = {
        "boolean": lambda v: isinstance(v, bool),
        "int": lambda v: isinstance(v, int) and not isinstance(v, bool),
        "long": lambda v: isinstance(v, int) and not isinstance(v, bool),
        "float": lambda v: isinstance(v, float),
        "double": lambda v: isinstance(v, float),
        "bytes": lambda v: isinstance(v, (bytes, Decimal)),
        "fixed": lambda v: isinstance(v, (bytes, Decimal)),
        "string": lambda v: isinstance(v, str),
        "enum": lambda v: isinstance(v, str),
        "record": lambda v: isinstance(v, dict),
        "map": lambda v: isinstance(v, dict),
        "array": lambda v: isinstance(v, list),
    }
    return checks.get(t, lambda v: False)(value)


def default_value(field: dict) -> Any:
    """A field's declared default as a Python value, or raise when there is none."""
    if "default" not in field:
        raise AvroError(f"field {field['name']} has no default")
    return field["default"]
