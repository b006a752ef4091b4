"""Publishing and replay: keys, framing, ordering and reconciliation."""

from __future__ import annotations

from logvault.functions import avro
from logvault.operators import publish
from logvault.plans import common
from logvault.plans import publish as pjobs


def test_sequence_keys_follow_the_sort_order(spark, tiny):
    df = common.table(spark, tiny, "placed_orders")
    cols = ["order_date"] + [c for c in df.columns if c != "order_date"]
    got = publish.sequence_keys(df, cols, 5).collect()
    keys = sorted(int(r.key) for r in got)
    assert keys == list(range(5, 5 + df.count()))
    def nulls_first(v):
        return (v is not None, v)

    by_key = [tuple(r[c] for c in cols) for r in sorted(got, key=lambda r: int(r.key))]
    assert by_key == sorted(by_key, key=lambda t: tuple(nulls_first(v) for v in t))


def test_published_topic_rotates_and_decodes(spark, tiny):
    out = pjobs.topic_publish(spark, tiny).collect()
    keys = sorted(int(r.key) for r in out)
    assert keys == list(range(1, len(out) + 1))
    snap = common.snapshot(spark, tiny)
    ordered = sorted(out, key=lambda r: int(r.key))
    assert [r.record_name for r in ordered[:6]] == list(pjobs.TYPED_TABLES)
    for r in out:
        v = bytes(r.value)
        sid = int.from_bytes(v[1:5], "big")
        avro.decode_exact(avro.compile_reader(avro.parse_schema(snap.texts[sid])), v[5:])


def test_encode_records_quarantines_required_nulls(spark, tiny):
    df = common.table(spark, tiny, "placed_orders")
    snap = common.snapshot(spark, tiny)
    enc, bad = publish.encode_records(df, snap.texts[7], 7, "order_id")
    assert enc.count() + bad.count() == df.count()
    assert bad.filter("order_id IS NOT NULL AND user_id IS NOT NULL AND total_amount IS NOT NULL AND order_date IS NOT NULL").count() == 0
