"""The Avro codec: golden payloads, edge frames, strictness and round trips."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logvault.functions import avro
from logvault.functions import avro_write as W

T = 1704067200000  # 2024-01-01 00:00 UTC in epoch milliseconds

SCHEMAS = {
    1: '{"type":"record","name":"UserCreated","fields":[{"name":"user_id","type":"string"},{"name":"username","type":"string"},{"name":"email","type":"string"},{"name":"created_at","type":"long","logicalType":"timestamp-millis"}]}',
    2: '{"type":"record","name":"UserLoginAttempt","fields":[{"name":"user_id","type":"string"},{"name":"ip_address","type":"string"},{"name":"success","type":"boolean"},{"name":"attempt_time","type":"long","logicalType":"timestamp-millis"}]}',
    3: '{"type":"record","name":"OrderPlaced","fields":[{"name":"order_id","type":"string"},{"name":"user_id","type":"string"},{"name":"total_amount","type":"double"},{"name":"order_date","type":"long","logicalType":"timestamp-millis"}]}',
    4: '{"type":"record","name":"PaymentProcessed","fields":[{"name":"payment_id","type":"string"},{"name":"order_id","type":"string"},{"name":"amount","type":"double"},{"name":"status","type":"string"},{"name":"processed_at","type":"long","logicalType":"timestamp-millis"}]}',
    5: '{"type":"record","name":"ShipmentStatus","fields":[{"name":"shipment_id","type":"string"},{"name":"order_id","type":"string"},{"name":"status","type":"string"},{"name":"updated_at","type":"long","logicalType":"timestamp-millis"}]}',
    6: '{"type":"record","name":"InventoryUpdate","fields":[{"name":"product_id","type":"string"},{"name":"quantity","type":"int"},{"name":"warehouse_id","type":"string"},{"name":"update_type","type":"string"},{"name":"updated_at","type":"long","logicalType":"timestamp-millis"}]}',
    8: '{"type":"record","name":"UserLoginAttempt","fields":[{"name":"user_id","type":"string"},{"name":"ip_address","type":"string"},{"name":"success","type":"boolean"},{"name":"attempt_time","type":"long"},{"name":"user_agent","type":["null","string"],"default":null}]}',
}

# Payloads written by the Apache Avro Java library for these values.
GOLDEN = {
    1: (("u1", "ann", "a@x.test", T), "04753106616e6e106140782e7465737480d08fa59863"),
    2: (("u1", "10.0.0.1", True, T), "0475311031302e302e302e310180d08fa59863"),
    3: (("o1", "u1", 10.5, T), "046f31047531000000000000254080d08fa59863"),
    4: (("p1", "o1", 10.5, "SUCCESS", T), "047031046f3100000000000025400e5355434345535380d08fa59863"),
    5: (("s1", "o1", "SHIPPED", T), "047331046f310e5348495050454480d08fa59863"),
    6: (("i1", 1000, "w1", "SALE", T), "046931d00f0477310853414c4580d08fa59863"),
}


def reader(sid):
    return avro.compile_reader(avro.parse_schema(SCHEMAS[sid]))


@pytest.mark.parametrize("sid", sorted(GOLDEN))
def test_golden_payloads_decode(sid):
    values, hexed = GOLDEN[sid]
    got = avro.decode_exact(reader(sid), bytes.fromhex(hexed))
    assert tuple(got.values()) == values


def test_golden_payloads_encode_in_the_jvm(spark):
    for sid, (values, hexed) in GOLDEN.items():
        names = [f["name"] for f in avro.record_fields(SCHEMAS[sid])]
        df = spark.createDataFrame([values], names)
        out = W.with_encoded(df, SCHEMAS[sid], "p").select(F.hex("p").alias("h")).first().h
        assert out.lower() == hexed


@pytest.mark.parametrize(
    "payload",
    [
        "",  # nothing at all
        "0475",  # string length runs past the end
        "04753106616e6e106140782e7465737480d08fa598",  # last long cut short
        "04753106616e6e106140782e7465737480d08fa5986300",  # one byte left over
        "7f",  # negative length
    ],
)
def test_corrupt_payloads_are_rejected(payload):
    with pytest.raises(avro.AvroError):
        avro.decode_exact(reader(1), bytes.fromhex(payload))


def test_boolean_must_be_zero_or_one():
    good = bytes.fromhex(GOLDEN[2][1])
    bad = good.replace(bytes.fromhex("2e3101"), bytes.fromhex("2e3102"))
    with pytest.raises(avro.AvroError):
        avro.decode_exact(reader(2), bad)


def test_invalid_utf8_string_is_rejected():
    # A 2-byte string FF FE (not UTF-8), made up for the test.
    with pytest.raises(avro.AvroError):
        avro.decode_exact(reader(5), bytes.fromhex("04fffe" + "046f31" + "0e53484950504544" + "80d08fa59863"))


def test_union_branch_and_default_resolution():
    payload = bytes.fromhex("0475311031302e302e302e310180d08fa59863") + bytes([0])
    got = avro.decode_exact(reader(8), payload)
    assert got["user_agent"] is None
    with_agent = bytes.fromhex("0475311031302e302e302e310180d08fa59863") + bytes([2, 4]) + b"ua"
    assert avro.decode_exact(reader(8), with_agent)["user_agent"] == "ua"


texts = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)
longs = st.integers(min_value=-(1 << 63), max_value=(1 << 63) - 1)
ints = st.integers(min_value=-(1 << 31), max_value=(1 << 31) - 1)
doubles = st.floats(allow_nan=False)


@settings(max_examples=15, deadline=None)
@given(
    rows=st.lists(st.tuples(texts, ints, texts, st.sampled_from(["RESTOCK", "SALE", "ADJUSTMENT", " é "]), longs), min_size=1, max_size=60),
    orders=st.lists(st.tuples(texts, texts, doubles, longs), min_size=1, max_size=60),
)
def test_jvm_encoding_round_trips_through_the_decoder(spark, rows, orders):
    for sid, data in ((6, rows), (3, orders)):
        names = [f["name"] for f in avro.record_fields(SCHEMAS[sid])]
        df = spark.createDataFrame(data, names)
        encoded = [r.p for r in W.with_encoded(df, SCHEMAS[sid], "p").select("p").collect()]
        rd = reader(sid)
        assert [tuple(avro.decode_exact(rd, bytes(p)).values()) for p in encoded] == [tuple(r) for r in data]


def test_required_null_violates_and_default_fills(spark):
    schema = '{"type":"record","name":"OrderPlaced","fields":[{"name":"order_id","type":"string"},{"name":"currency","type":"string","default":"USD"}]}'
    df = spark.createDataFrame([("o1", None), (None, "EUR")], "order_id string, currency string")
    flags = [r.bad for r in df.select(W.violates(schema, df.columns).alias("bad")).collect()]
    assert flags == [False, True]
    p = W.with_encoded(df.limit(1), schema, "p").first().p
    assert avro.decode_exact(avro.compile_reader(avro.parse_schema(schema)), bytes(p)) == {"order_id": "o1", "currency": "USD"}
