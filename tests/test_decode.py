"""Decode status of every kind of frame, and the mixed, typed and latest-version decodes."""

from __future__ import annotations

from pyspark.sql import functions as F

from logvault import schemas as S
from logvault.functions import avro
from logvault.operators import decode as D
from logvault.operators.registry import RegistrySnapshot
from tests.test_codec import GOLDEN, SCHEMAS

NAMES = {1: "UserCreated", 2: "UserLoginAttempt", 5: "ShipmentStatus", 8: "UserLoginAttempt"}


def snap():
    rows = [
        {"subject": f"user-actions-{NAMES[i]}", "version": 2 if i == 8 else 1, "schema_id": i, "record_name": NAMES[i], "schema": SCHEMAS[i]}
        for i in NAMES
    ]
    # The same id under a second subject must not double rows.
    rows.append({**rows[0], "subject": NAMES[1]})
    return RegistrySnapshot(tuple(rows))


G1 = GOLDEN[1][1]
# Edge frames made up for the test: (hex value or None, strict-magic status, default status).
EDGES = [
    (None, S.TOMBSTONE, S.TOMBSTONE),
    ("", S.SHORT_FRAME, S.SHORT_FRAME),
    ("000001", S.SHORT_FRAME, S.SHORT_FRAME),
    ("0000000001", S.CORRUPT_PAYLOAD, S.CORRUPT_PAYLOAD),
    ("00000000010475", S.CORRUPT_PAYLOAD, S.CORRUPT_PAYLOAD),
    ("00000003E702", S.UNKNOWN_SCHEMA, S.UNKNOWN_SCHEMA),
    ("00FFFFFFFF", S.UNKNOWN_SCHEMA, S.UNKNOWN_SCHEMA),
    ("0100000001" + G1, S.BAD_MAGIC, S.OK),
    ("0000000001" + G1, S.OK, S.OK),
]


def edge_frame(spark):
    rows = [
        (bytes.fromhex("FF31") if i == 0 else None if i == 1 else f"k{i}".encode(), None if v is None else bytes.fromhex(v),
         "user-actions", 0, i, None, 0, [("retry", None), ("retry", b"1")])
        for i, (v, _, _) in enumerate(EDGES)
    ]
    return spark.createDataFrame(rows, S.ENVELOPE)


def test_every_edge_frame_gets_its_status(spark):
    df = edge_frame(spark)
    for strict, col in ((False, 2), (True, 1)):
        out = D.decode(df, snap(), strict_magic=strict).orderBy("offset").collect()
        assert [r.decode_status for r in out] == [e[col] for e in EDGES]
        for r in out:
            assert (r.decode_error is None) == (r.decode_status in (S.OK, S.TOMBSTONE))
            assert (r.value_deserialized_data is not None) == (r.decode_status == S.OK)


def test_frame_split_of_edges(spark):
    out = D.split_frames(edge_frame(spark)).orderBy("offset").collect()
    ff = [r for r in out if r.offset == 6][0]
    assert (ff.value_magic_byte, ff.value_schema_id, bytes(ff.value_serialized_data)) == (0, -1, b"")
    assert all(r.value_schema_id is None for r in out[:3])


def test_archive_keeps_every_row_and_column_order(spark):
    out = D.decoded_archive(edge_frame(spark), snap())
    assert out.columns == S.ARCHIVE_COLUMNS
    assert out.count() == len(EDGES)


def test_failfast_stops_and_permissive_keeps(spark):
    df = edge_frame(spark)
    decoded = D.decode(df, snap())
    assert D.apply_mode(decoded, "permissive").count() == len(EDGES)
    try:
        D.apply_mode(decoded, "failfast").collect()
    except Exception as e:
        assert "did not decode" in str(e)
    else:
        raise AssertionError("failfast did not stop")


def test_split_quarantine_is_a_partition_of_rows(spark):
    decoded = D.decode(edge_frame(spark), snap())
    clean, bad = D.split_quarantine(decoded)
    assert clean.count() + bad.count() == len(EDGES)
    assert {r.decode_status for r in clean.collect()} == {S.OK, S.TOMBSTONE}


def test_mixed_decode_matches_direct_decoding_on_real_tables(spark, tiny):
    from logvault.plans import archive, common

    sn = common.snapshot(spark, tiny)
    got = {(r.topic, r.partition, r.offset): r.value_deserialized_data for r in archive.decode_mixed(spark, tiny).collect()}
    raw = common.envelopes(spark, tiny).select("topic", "partition", "offset", "value").collect()
    import json

    for r in raw:
        v = r.value
        want = None
        if v is not None and len(v) >= 5:
            sid = int.from_bytes(v[1:5], "big", signed=True)
            if sid in sn.texts:
                try:
                    want = avro.decode_exact(avro.compile_reader(avro.parse_schema(sn.texts[sid])), bytes(v[5:]))
                except avro.AvroError:
                    want = None
        g = got[(r.topic, r.partition, r.offset)]
        assert (json.loads(g) if g else None) == want


def test_typed_and_latest_decodes(spark, tiny):
    from logvault.plans import archive

    typed = archive.decode_typed(spark, tiny, 5, "PERMISSIVE")
    assert typed.schema["parsedValue"].dataType.fieldNames() == ["shipment_id", "order_id", "status", "updated_at"]
    latest = archive.decode_latest(spark, tiny)
    rows = latest.collect()
    assert {r.value_schema_id for r in rows} <= {3, 7}
    assert all(r.currency == "USD" for r in rows if r.value_schema_id == 3)
