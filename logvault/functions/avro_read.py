"""Avro binary decoding of flat records with built-in expressions only.

A flat record has fields of primitive types, or ``[null, T]`` unions of them. Its schema is
laid out as data: an array of reading steps that a broadcast join puts beside each row. One
expression walks those steps over the payload, so the plan is the same for one schema or for
thousands, and rows of many schemas are decoded in one pass without leaving the JVM.

The walk gives each field as ``struct<n bigint, b binary>``: ``n`` holds whole numbers, booleans
and the bits of floating-point numbers, ``b`` the bytes of strings. A null has neither.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logvault.functions.avro import parse_schema, spark_type

LAYOUT = "struct<steps:array<struct<kind:string,branches:string>>,fields:array<struct<label:string,kind:string>>,event:int>"
KINDS = {"null": "n", "boolean": "z", "int": "i", "long": "l", "float": "f", "double": "d", "bytes": "b", "string": "s"}
WIDER = {"i": "lfd", "l": "fd", "f": "d", "s": "b", "b": "s"}  # what else a reader may take each kind as


def field_kind(node: Any) -> str | None:
    """The one-letter kind of a field's values, or None if the field isn't flat."""
    if node["type"] == "union":
        kinds = [field_kind(b) for b in node["branches"]]
        valued = [k for k in kinds if k != "n"]
        return None if None in kinds or len(valued) > 1 else valued[0] if valued else "n"
    return None if node.get("logical") else KINDS.get(node["type"])


def layout(schema: str) -> tuple | None:
    """A flat schema as a :data:`LAYOUT` value; None for any other schema.

    ``event`` is the place of the last int or long field, the record's event time.
    """
    node = parse_schema(schema)
    if node["type"] != "record" or any(field_kind(f["type"]) is None for f in node["fields"]):
        return None
    steps, fields, event = [], [], None
    for place, f in enumerate(node["fields"]):
        kind = field_kind(f["type"])
        if f["type"]["type"] == "union":  # read the branch number, then a value of that branch
            steps += [("u", "".join(KINDS[b["type"]] for b in f["type"]["branches"])), ("", None)]
        else:
            steps.append((kind, None))
            event = place if kind in "il" else event
        fields.append((json.dumps(f["name"], ensure_ascii=False) + ":", kind))
    return steps, fields, event


# Expressions are written as SQL text and parsed once: building them from Column objects would
# cost one JVM round trip per operator.


def _let(name: str, value: str, body: str) -> str:
    """``body`` with ``name`` standing for ``value``, which is computed once."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _word(payload: str, at: str) -> str:
    """The 7 bytes from ``at`` on as a big-endian number, with zeros after the end."""
    return f"CAST(conv(rpad(hex(substring({payload}, {at} + 1, 7)), 14, '0'), 16, 10) AS BIGINT)"


def _byte(word: str, i: int) -> str:
    return f"(shiftright({word}, {48 - 8 * i}) & 255)"


def _varint(payload: str, at: str, word: str) -> str:
    """struct<z, size>: an unsigned base-128 number and its length; size 11 if it exceeds 64 bits."""
    rest = _word(payload, f"{at} + 7")
    byte = [_byte(word, i) for i in range(7)] + [_byte(rest, i) for i in range(3)]
    number = f"shiftleft({byte[9]} & 1, 63)"
    size = f"CASE WHEN {byte[9]} < 2 THEN 10 ELSE 11 END"
    for i in reversed(range(9)):
        number = f"CASE WHEN {byte[i]} < 128 THEN shiftleft({byte[i]}, {7 * i}) ELSE shiftleft({byte[i]} & 127, {7 * i}) | {number} END"
        size = f"CASE WHEN {byte[i]} < 128 THEN {i + 1} ELSE {size} END"
    return f"named_struct('z', {number}, 'size', {size})"


def _walk(payload: str, steps: str) -> str:
    """SQL of struct<error, fields> for a binary column and its reading steps."""
    size, none = f"octet_length({payload})", "CAST(NULL AS STRING)"

    def fail(reason: str) -> str:
        return f"named_struct('at', a.at, 'error', '{reason}', 'branch', {none}, 'fields', a.fields)"

    def put(end: str, n: str = "CAST(NULL AS BIGINT)", b: str = "CAST(NULL AS BINARY)") -> str:
        return f"named_struct('at', {end}, 'error', {none}, 'branch', {none}, 'fields', concat(a.fields, array(named_struct('n', {n}, 'b', {b}))))"

    def fixed(width: int) -> str:
        byte = [_byte("s.word", i) for i in range(7)] + [_byte(_word(payload, "a.at + 7"), 0)]
        bits = " | ".join(f"shiftleft({byte[i]}, {8 * i})" for i in range(width))
        return f"CASE WHEN a.at + {width} > {size} THEN {fail('number runs past the end')} ELSE {put(f'a.at + {width}', bits)} END"

    end = "a.at + v.size"
    number = "(shiftrightunsigned(v.z, 1) ^ -(v.z & 1))"
    taken = f"substring({payload}, {end} + 1, CAST(m AS INT))"
    sized = f"""CASE
        WHEN m < 0 THEN {fail("negative length")}
        WHEN m > {size} - ({end}) THEN {fail("length runs past the end")}
        WHEN s.kind = 's' AND NOT is_valid_utf8(CAST({taken} AS STRING)) THEN {fail("string is not valid UTF-8")}
        ELSE {put(f"{end} + CAST(m AS INT)", b=taken)} END"""
    branch = f"""CASE WHEN m < 0 OR m >= length(f.branches) THEN {fail("union branch out of range")}
        ELSE named_struct('at', {end}, 'error', {none}, 'branch', substring(f.branches, CAST(m AS INT) + 1, 1), 'fields', a.fields) END"""
    known = f"CASE WHEN s.kind IN ('i', 'l') THEN {put(end, 'm')} WHEN s.kind = 'u' THEN {branch} ELSE {sized} END"
    counted = f"""CASE
        WHEN v.size > 10 OR (s.kind = 'i' AND (v.size > 5 OR v.z >= 4294967296)) THEN {fail("number out of range")}
        WHEN {end} > {size} THEN {fail("number runs past the end")}
        ELSE {_let("m", number, known)} END"""
    step = f"""CASE
        WHEN s.kind IN ('s', 'l', 'i', 'u', 'b') THEN {_let("v", _varint(payload, "a.at", "s.word"), counted)}
        WHEN s.kind = 'd' THEN {fixed(8)}
        WHEN s.kind = 'f' THEN {fixed(4)}
        WHEN s.kind = 'n' THEN {put("a.at")}
        WHEN a.at >= {size} THEN {fail("boolean runs past the end")}
        WHEN {_byte("s.word", 0)} > 1 THEN {fail("boolean byte is not 0 or 1")}
        ELSE {put("a.at + 1", _byte("s.word", 0))} END"""
    step = _let("s", f"named_struct('kind', CASE WHEN f.kind = '' THEN a.branch ELSE f.kind END, 'word', {_word(payload, 'a.at')})", step)
    start = f"named_struct('at', 0, 'error', {none}, 'branch', {none}, 'fields', CAST(array() AS ARRAY<STRUCT<n: BIGINT, b: BINARY>>))"
    left = f"CASE WHEN a.error IS NULL AND a.at < {size} THEN concat({size} - a.at, ' bytes left after the datum') ELSE a.error END"
    return f"aggregate({steps}, {start}, (a, f) -> CASE WHEN a.error IS NOT NULL THEN a ELSE {step} END, a -> named_struct('error', {left}, 'fields', a.fields))"


def with_fields(df: DataFrame, payload: str, steps: str, out: str) -> DataFrame:
    """Add ``out``, struct<error, fields>: what the walk over each row's payload found.

    It is NULL where the payload or the steps are. The column comes from a generator, which the
    optimizer never copies: filters on it don't decode twice, and other filters pass below it.
    """
    walk = f"CASE WHEN {payload} IS NOT NULL THEN {_walk(payload, steps)} END"
    return df.select("*", F.explode_outer(F.expr(f"array({walk})")).alias(out))


def _double(bits: str) -> str:
    """The double with these bits; each step is exact."""
    exponent, fraction = f"(shiftright({bits}, 52) & 2047)", f"({bits} & 4503599627370495)"
    return f"""(CASE WHEN {bits} < 0 THEN -1D ELSE 1D END * CASE
        WHEN {exponent} = 2047 THEN CASE WHEN {fraction} = 0 THEN DOUBLE('Infinity') ELSE DOUBLE('NaN') END
        WHEN {exponent} = 0 THEN {fraction} * 4.9E-324D
        ELSE (1D + {fraction} / 4503599627370496D) * power(2D, {exponent} - 1023) END)"""


def _float(bits: str) -> str:
    """The float with these bits, as a double."""
    exponent, fraction = f"(shiftright({bits}, 23) & 255)", f"({bits} & 8388607)"
    return f"""(CASE WHEN {bits} >= 2147483648 THEN -1D ELSE 1D END * CASE
        WHEN {exponent} = 255 THEN CASE WHEN {fraction} = 0 THEN DOUBLE('Infinity') ELSE DOUBLE('NaN') END
        WHEN {exponent} = 0 THEN {fraction} * power(2D, -149)
        ELSE (1D + {fraction} / 8388608D) * power(2D, {exponent} - 127) END)"""


def _quoted(text: str) -> str:
    """A JSON string; only texts with characters to escape take the slower way."""
    escaped = _let("t", f"to_json(named_struct('v', {text}))", "substring(t, 6, length(t) - 6)")
    return f"""CASE WHEN {text} RLIKE r'[\\x00-\\x1f"\\\\]' THEN {escaped} ELSE concat('"', {text}, '"') END"""


def json_text(found: str, fields: str) -> Column:
    """The decoded fields as one compact JSON object, in schema order."""
    value = f"""CASE WHEN x.n IS NULL AND x.b IS NULL THEN 'null'
        WHEN f.kind = 's' THEN {_quoted('CAST(x.b AS STRING)')}
        WHEN f.kind = 'z' THEN CASE WHEN x.n = 1 THEN 'true' ELSE 'false' END
        WHEN f.kind = 'd' THEN CAST({_double('x.n')} AS STRING)
        WHEN f.kind = 'f' THEN CAST({_float('x.n')} AS STRING)
        WHEN f.kind = 'b' THEN {_quoted("decode(x.b, 'ISO-8859-1')")}
        ELSE CAST(x.n AS STRING) END"""
    return F.expr(f"concat('{{', array_join(zip_with({found}, {fields}, (x, f) -> concat(f.label, {value})), ','), '}}')")


def typed_value(found: str, reader_schema: str, writer_schema: str) -> Column | None:
    """The decoded fields of a flat writer as the reader's struct.

    Fields are matched by name; those that the writer lacks take the reader's default. None if
    a field has neither, or a type that the reader's can't take.
    """
    writer = {f["name"]: (i, field_kind(f["type"])) for i, f in enumerate(parse_schema(writer_schema)["fields"])}
    columns = []
    for f in parse_schema(reader_schema)["fields"]:
        place, kind = writer.get(f["name"], (None, None))
        wanted = field_kind(f["type"])
        if place is None and "default" not in f:
            return None
        if place is None:
            value = F.lit(f["default"])
        elif kind not in ("n", wanted) and wanted not in WIDER.get(kind, ""):
            return None
        else:
            n, b = f"get({found}, {place}).n", f"get({found}, {place}).b"
            value = F.expr({"d": _double(n), "f": _float(n), "s": b, "b": b, "z": f"{n} = 1", "n": "NULL"}.get(kind, n))
        columns.append(value.cast(spark_type(f["type"])).alias(f["name"]))
    return F.struct(*columns)
