"""Reports without a SQL statement, checked against brute force over collected rows."""

from __future__ import annotations

import math
from collections import defaultdict

from logvault.functions import avro
from logvault.plans import archive, common


def distinct_records(spark, folder):
    rows = common.envelopes(spark, folder).collect()
    return list({(r.topic, r.partition, r.offset): r for r in rows}.values())


def valid_utf8(b):
    try:
        bytes(b).decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def test_invalid_keys(spark, tiny, odd):
    for folder in (tiny, odd):
        want = defaultdict(lambda: [0, 0, 0])
        for r in distinct_records(spark, folder):
            w = want[r.topic]
            w[0] += 1
            w[1] += r.key is None
            w[2] += r.key is not None and not valid_utf8(r.key)
        got = {r.topic: [r.records, r.null_keys, r.invalid_utf8_keys] for r in archive.invalid_keys(spark, folder).collect()}
        assert got == dict(want)


def test_approx_distinct_keys_within_five_percent(spark, tiny, odd):
    for folder in (tiny, odd):
        keys = defaultdict(set)
        recs = defaultdict(int)
        for r in distinct_records(spark, folder):
            recs[(r.topic, r.partition)] += 1
            if r.key is not None:
                keys[(r.topic, r.partition)].add(bytes(r.key))
        for r in archive.approx_distinct_keys(spark, folder).collect():
            exact = len(keys[(r.topic, r.partition)])
            assert abs(r.keys_estimate - exact) <= 0.05 * exact
            assert r.records == recs[(r.topic, r.partition)]


def test_value_size_quantiles_rank_error(spark, tiny, odd):
    for folder in (tiny, odd):
        sizes = defaultdict(list)
        for r in distinct_records(spark, folder):
            if r.value is not None:
                sizes[r.topic].append(len(r.value))
        for r in archive.value_size_quantiles(spark, folder).collect():
            s = sorted(sizes[r.topic])
            n = len(s)
            assert r.max_bytes == s[-1]
            for q, est in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
                target = math.ceil(q * n)
                ranks = [i + 1 for i, v in enumerate(s) if v == est]
                assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_type_time_span_brute_force(spark, tiny):
    snap = common.snapshot(spark, tiny)
    spans = {}
    for r in distinct_records(spark, tiny):
        v = r.value
        if v is None or len(v) < 5:
            continue
        sid = int.from_bytes(v[1:5], "big", signed=True)
        if sid not in snap.texts:
            continue
        try:
            rec = avro.decode_exact(avro.compile_reader(avro.parse_schema(snap.texts[sid])), bytes(v[5:]))
        except avro.AvroError:
            continue
        name = snap.by_id[sid][1]
        t = [v for v in rec.values() if isinstance(v, int) and not isinstance(v, bool)][-1]
        n, lo, hi = spans.get(name, (0, t, t))
        spans[name] = (n + 1, min(lo, t), max(hi, t))
    got = {r.record_name: (r.events, r.first_event, r.last_event) for r in archive.type_time_span(spark, tiny).collect()}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in spans.items()}
    import datetime as dt

    def ms(d):
        return int(d.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) if d.tzinfo is None else int(d.timestamp() * 1000)

    assert {k: (ms(v[1]), ms(v[2])) for k, v in got.items()} == {k: (v[1], v[2]) for k, v in spans.items()}
