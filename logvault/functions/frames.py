"""Built-in column expressions for framed record values and their keys.

A framed value is one magic byte, a 4-byte big-endian schema id and one Avro
datum. Everything here stays in the JVM (whole-stage code generation), so the
frame split never crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FRAME_HEADER_BYTES = 5
_TWO_32 = 1 << 32
_TWO_31 = 1 << 31


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unsigned_be(b: Column) -> Column:
    """Unsigned big-endian integer of a binary of up to 7 bytes, as bigint."""
    return F.conv(F.hex(b), 16, 10).cast("bigint")


def has_frame(value: Column | str) -> Column:
    """True when the value is long enough to hold magic byte and schema id."""
    return F.coalesce(F.length(_col(value)) >= FRAME_HEADER_BYTES, F.lit(False))


def magic_byte(value: Column | str) -> Column:
    """Byte 1 as 0-255, NULL for values under 5 bytes."""
    v = _col(value)
    return F.when(has_frame(v), unsigned_be(F.substring(v, 1, 1)).cast("int"))


def schema_id(value: Column | str) -> Column:
    """Bytes 2-5 as a signed 32-bit big-endian integer (FFFFFFFF is -1); NULL under 5 bytes."""
    v = _col(value)
    u = unsigned_be(F.substring(v, 2, 4))
    signed = F.when(u >= _TWO_31, u - _TWO_32).otherwise(u)
    return F.when(has_frame(v), signed.cast("int"))


def payload(value: Column | str) -> Column:
    """The bytes after the fifth (empty for a 5-byte value); NULL under 5 bytes."""
    v = _col(value)
    return F.when(has_frame(v), F.substring(v, FRAME_HEADER_BYTES + 1, 1 << 30))


def frame_columns(value: Column | str = "value") -> dict[str, Column]:
    """The three split columns of a framed value, by archive column name."""
    return {
        "value_magic_byte": magic_byte(value),
        "value_schema_id": schema_id(value),
        "value_serialized_data": payload(value),
    }


def legacy_schema_id_text(value: Column | str) -> Column:
    """Older split: bytes 2-5 (or those that exist) as an unsigned decimal string.

    No length check, so a short value gives a partial id; NULL below 2 bytes.
    """
    v = _col(value)
    return F.when(F.length(v) >= 2, unsigned_be(F.substring(v, 2, 4)).cast("string"))


def legacy_payload(value: Column | str) -> Column:
    """Older split: the value from byte 6 on, empty when it has 5 bytes or fewer."""
    v = _col(value)
    return F.when(v.isNotNull(), F.substring(v, FRAME_HEADER_BYTES + 1, 1 << 30))


def schema_id_bytes(schema_id_col: Column | str) -> Column:
    """A schema id as 4 big-endian bytes (negative ids wrap, so -1 is FFFFFFFF)."""
    sid = _col(schema_id_col).cast("bigint")
    unsigned = F.when(sid < 0, sid + _TWO_32).otherwise(sid)
    return F.unhex(F.lpad(F.hex(unsigned), 8, "0"))


def frame(schema_id_col: Column | str, payload_col: Column | str, magic: int = 0) -> Column:
    """Build a framed value: magic byte, 4-byte big-endian schema id, payload."""
    return F.concat(F.unhex(F.lit(f"{magic:02X}")), schema_id_bytes(schema_id_col), _col(payload_col))


def replace_schema_id(value: Column | str, new_id: Column | str) -> Column:
    """Rewrite bytes 2-5 of a framed value, keeping its magic byte and payload."""
    v = _col(value)
    return F.concat(
        F.substring(v, 1, 1), schema_id_bytes(new_id), F.substring(v, FRAME_HEADER_BYTES + 1, 1 << 30)
    )


def key_text(key: Column | str = "key") -> Column:
    """The key bytes read as UTF-8 text, without leaving the JVM."""
    return _col(key).cast("string")


def is_valid_utf8(b: Column | str) -> Column:
    """Strict UTF-8 check of binary bytes (overlong forms, surrogates and
    code points above U+10FFFF are invalid); NULL for NULL."""
    return F.is_valid_utf8(_col(b).cast("string"))


def byte_length(b: Column | str) -> Column:
    """Length in bytes, 0 for NULL."""
    return F.coalesce(F.octet_length(_col(b)), F.lit(0)).cast("bigint")


def base64_text(b: Column | str) -> Column:
    """Standard base64 with padding and no line breaks, however long the input."""
    return F.regexp_replace(F.base64(_col(b)), "[\\r\\n]", "")


def epoch_millis(ts: Column | str) -> Column:
    """Timestamp as epoch milliseconds, truncated."""
    return F.unix_millis(_col(ts).cast("timestamp"))
