"""Decoding in Spark expressions against the record-by-record decoder: damaged payloads, extreme numbers, texts."""

from __future__ import annotations

import json
import math
import random

from logvault import schemas as S
from logvault.functions import avro, avro_write
from logvault.functions.frames import frame
from logvault.operators import decode as D
from logvault.operators.registry import RegistrySnapshot
from pyspark.sql import functions as F
from tests.test_codec import GOLDEN, SCHEMAS

NUMBERS = '{"type":"record","name":"Reading","fields":[{"name":"label","type":"string"},{"name":"level","type":"double"},{"name":"count","type":"int"},{"name":"at","type":"long"},{"name":"note","type":["null","string"]}]}'
NESTED = '{"type":"record","name":"Basket","fields":[{"name":"items","type":{"type":"array","items":"string"}},{"name":"at","type":"long"}]}'
TEXTS = SCHEMAS | {20: NUMBERS, 21: NESTED}


def snap() -> RegistrySnapshot:
    return RegistrySnapshot(tuple({"subject": f"s{i}", "version": 1, "schema_id": i, "record_name": f"R{i}", "schema": text} for i, text in TEXTS.items()))


def datum(raw: bytes, schema: str) -> dict | None:
    try:
        return avro.decode_exact(avro.compile_reader(avro.parse_schema(schema)), raw)
    except avro.AvroError:
        return None


def envelopes(spark, values):
    rows = [(None, bytes(v), "t", 0, i, None, 0, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, S.ENVELOPE)


def test_damaged_payloads_decode_like_single_records(spark):
    # The payloads are damaged on purpose: bytes changed, cut off, put in or added.
    chance = random.Random(7)
    payloads = [(i, bytes.fromhex(h)) for i, (_, h) in GOLDEN.items()]
    payloads += [(8, bytes.fromhex(GOLDEN[2][1]) + tail) for tail in (b"\0", b"\2\4ua", b"\2\4\xc3\xa9", b"\2\2\xc3", b"\4", b"\1")]
    payloads += [(20, b"\0" + bytes(8) + count + at + b"\0") for count in (b"\xff\xff\xff\xff\x0f", b"\xff\xff\xff\xff\x1f", b"\x80\x80\x80\x80\x80\0")
                 for at in (b"\xff" * 9 + b"\1", b"\xfe" + b"\xff" * 8 + b"\1", b"\xff" * 9 + b"\2", b"\x80" * 7 + b"\1", b"\x80" * 8 + b"\1", b"\x80" * 6 + b"\1")]
    for i, whole in list(payloads):
        for _ in range(40):
            cut = chance.randrange(len(whole) + 1)
            byte = bytes([chance.choice([0, 1, 2, 127, 128, 255, chance.randrange(256)])])
            payloads.append((i, chance.choice([whole[:cut], whole[:cut] + byte + whole[cut + 1 :], whole[:cut] + byte + whole[cut:]])))
    got = D.decode(envelopes(spark, [b"\0" + i.to_bytes(4, "big") + p for i, p in payloads]), snap()).orderBy("offset").collect()
    assert len(got) == len(payloads)
    for (i, p), row in zip(payloads, got):
        want = datum(p, TEXTS[i])
        if want and any(isinstance(v, float) and not math.isfinite(v) for v in want.values()):
            continue
        assert (row.value_deserialized_data and json.loads(row.value_deserialized_data)) == want, (i, p)
        assert (row.decode_status == S.OK) == (want is not None)


def test_numbers_and_texts_survive_encoding_and_typed_decoding(spark):
    levels = [0.0, -0.0, 5e-324, 2.2250738585072014e-308, 1.7976931348623157e308, -1 / 3, 0.1, math.inf, -math.inf]
    labels = ["", "é\n\t\"\\", "\0\x1f", "日本語 😀", "{}", "a" * 9000, "x", "y", "z"]
    rows = [(label, level, (-1) ** k * (2**31 - 1), (-1) ** k * 2 ** (7 * k), None if k % 2 else label) for k, (label, level) in enumerate(zip(labels, levels))]
    table = spark.createDataFrame(rows, "label string, level double, count int, at bigint, note string")
    framed = avro_write.with_encoded(table, NUMBERS).select(frame(F.lit(20), "payload").alias("value"))
    df = envelopes(spark, [r.value for r in framed.collect()])
    typed = [tuple(r.parsedValue) for r in D.decode_typed(df, snap(), 20).orderBy("offset").collect()]
    assert typed == rows and math.copysign(1, typed[1][1]) == -1
    texts = [json.loads(r.value_deserialized_data) for r in D.decode(df, snap()).orderBy("offset").collect()]
    assert [tuple(t.values()) for t in texts] == rows


def test_nested_records_decode_beside_flat_ones(spark):
    basket = b"\x04\x02a\x02b\x00\x0e"  # two items, then a time of 7
    df = envelopes(spark, [b"\0\0\0\0\x15" + basket, b"\0\0\0\0\x01" + bytes.fromhex(GOLDEN[1][1]), b"\0\0\0\0\x15" + basket[:-1]])
    rows = D.decode(df, snap(), event_ms=True).orderBy("offset").collect()
    assert [r.decode_status for r in rows] == [S.OK, S.OK, S.CORRUPT_PAYLOAD]
    assert json.loads(rows[0].value_deserialized_data) == {"items": ["a", "b"], "at": 7}
    assert [r.event_ms for r in rows] == [7, GOLDEN[1][0][3], None]


def test_a_topic_filter_reaches_the_scan_and_flat_records_need_no_python(spark, tiny):
    from logvault.plans import common

    df = D.decode(common.envelopes(spark, tiny), common.snapshot(spark, tiny)).where("topic = 'user-actions' AND decode_status = 'ok'")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(topic,user-actions)" in plan and "Python" not in plan and "ArrowEval" not in plan
