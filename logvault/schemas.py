"""Fixed schemas: the Kafka envelope, the registry table and the archive table."""

from __future__ import annotations

from pyspark.sql import types as T

HEADER = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])

# Spark's Kafka source schema with includeHeaders=true.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField("headers", T.ArrayType(HEADER)),
    ]
)

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

# The identity of a record: order exists only within a topic partition.
IDENTITY = ["topic", "partition", "offset"]

REGISTRY = T.StructType(
    [
        T.StructField("subject", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("schema_id", T.IntegerType()),
        T.StructField("record_name", T.StringType()),
        T.StructField("schema", T.StringType()),
    ]
)

# Decode outcomes, in the order they are tested.
TOMBSTONE = "tombstone"
SHORT_FRAME = "short_frame"
BAD_MAGIC = "bad_magic"
UNKNOWN_SCHEMA = "unknown_schema"
CORRUPT_PAYLOAD = "corrupt_payload"
OK = "ok"
BAD_STATUSES = (SHORT_FRAME, BAD_MAGIC, UNKNOWN_SCHEMA, CORRUPT_PAYLOAD)

# Columns the decoded archive adds after the envelope's, in order.
ARCHIVE_EXTRA = [
    "value_magic_byte",
    "value_schema_id",
    "value_serialized_data",
    "value_schema",
    "value_deserialized_data",
    "decode_status",
    "decode_error",
]

ARCHIVE_COLUMNS = ENVELOPE_COLUMNS + ARCHIVE_EXTRA
