"""Typed tables, order journeys, histories, erasure, failover and repair against plain versions."""

from __future__ import annotations

import json
import math
import tempfile
from collections import defaultdict

import pytest

from logvault.operators.history import state_history
from logvault.plans import common, recovery
from logvault.sources.topics import stream_envelopes
from logvault.streaming import dispatch, journey
from tests.plain import Archive, datum


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def archive(tables):
    return Archive(tables)


def _text(record):
    return None if record is None else json.dumps(record)


def test_retried_batches_and_restarts_add_nothing(spark, tiny):
    """The last batch is undone in the checkpoint, as after a crash before its commit."""
    ws = tempfile.mkdtemp(prefix="dispatch-")
    env, registry = common.envelopes(spark, tiny), lambda: common.registry(spark, tiny)
    read = {"typed": lambda: sum(t.count() for i in common.snapshot(spark, tiny).texts if (t := dispatch.typed_table(spark, f"{ws}/typed", i))), "merged": lambda: dispatch.merged_table(spark, f"{ws}/merged").count()}
    jobs = {"typed": dispatch.schema_dispatch, "merged": dispatch.merge_append}
    known = [r.schema_id for r in common.registry(spark, tiny).collect()]
    total = 0
    for part in range(2):
        rows = env.where(f"offset % 2 = {part}")
        rows.write.parquet(f"{ws}/source/{part}")
        total += dispatch.typed_rows(rows, common.snapshot(spark, tiny).texts[1], dict.fromkeys(known, common.snapshot(spark, tiny).texts[1])).count()
        for name, job in jobs.items():
            for attempt in range(2):
                job(stream_envelopes(spark, f"{ws}/source/*"), registry, f"{ws}/{name}", f"{ws}/_{name}").awaitTermination()
                assert read[name]() == total
                import pathlib

                for file in (f"{part}", f".{part}.crc"):
                    pathlib.Path(f"{ws}/_{name}/commits/{file}").unlink(missing_ok=True)
            job(stream_envelopes(spark, f"{ws}/source/*"), registry, f"{ws}/{name}", f"{ws}/_{name}").awaitTermination()


def test_fields_of_one_name_and_two_types_are_refused(spark):
    from pyspark.sql.types import StructType

    known = StructType.fromDDL("id string, amount double")
    assert dispatch.widened(known, StructType.fromDDL("amount double, status string")).names == ["id", "amount", "status"]
    with pytest.raises(dispatch.TypeConflict):
        dispatch.widened(known, StructType.fromDDL("amount string"))


def _journeys(archive):
    orders = defaultdict(lambda: {"placed": [], "paid": [], "shipped": []})
    kinds = {"OrderPlaced": "placed", "PaymentProcessed": "paid", "ShipmentStatus": "shipped"}
    for r in archive.records:
        if r["name"] in kinds:
            orders[r["record"]["order_id"]][kinds[r["name"]]].append(r)
    latest = lambda rows, time: max(rows, key=lambda r: (r["record"][time], r["at"]))["record"] if rows else {}
    for order, o in orders.items():
        placed, shipped = latest(o["placed"], "order_date"), latest(o["shipped"], "updated_at")
        paid = math.fsum(r["record"]["amount"] for r in o["paid"] if r["record"]["status"] == "SUCCESS")
        yield order, placed.get("user_id"), placed.get("total_amount"), placed.get("order_date"), len(o["paid"]), round(paid, 6), shipped.get("status")


def test_order_journey_survives_restarts_and_late_events(spark, tiny):
    ws = tempfile.mkdtemp(prefix="journey-")
    env = common.envelopes(spark, tiny)
    # Later halves come first, and some records are delivered again.
    for part in (env.where("offset % 2 = 1"), env.where("offset % 2 = 0"), env.limit(200)):
        part.write.mode("append").parquet(f"{ws}/source")
        journey.order_journey(stream_envelopes(spark, f"{ws}/source"), common.snapshot(spark, tiny), f"{ws}/journeys", f"{ws}/_checkpoint").awaitTermination()
    got = {(r.order_id, r.user_id, r.total_amount, r.order_date, r.payments, round(r.paid_amount, 6), r.shipment_status) for r in journey.read_journeys(spark, f"{ws}/journeys").collect()}
    assert got == set(_journeys(Archive(tiny)))


@pytest.mark.parametrize("width", [7, 1_000_000])
def test_state_history(spark, tables, archive, width):
    want, open_ = set(), {}
    for r in sorted(archive.records, key=lambda r: r["at"]):
        if r["key"] is None or (r["name"] is None and r["value"] is not None):
            continue
        place = (r["topic"], r["partition"], r["key"])
        for name in [r["name"]] if r["name"] else [n for (p, n) in open_ if p == place]:
            if before := open_.pop((place, name), None):
                want.add((*before["at"], before["name"], before["timestamp"], r["timestamp"], r["offset"]))
        if r["name"]:
            open_[place, r["name"]] = r
    want |= {(*r["at"], r["name"], r["timestamp"], None, None) for r in open_.values()}
    found = state_history(common.envelopes(spark, tables), common.snapshot(spark, tables), width).toArrow().to_pylist()
    assert len(found) == len(want)
    assert {(r["topic"], r["partition"], r["offset"], r["record_name"], r["valid_from"], r["valid_to"], r["end_offset"]) for r in found} == want
    records = {r["at"]: r["record"] for r in archive.records}
    assert all(json.loads(r["value_deserialized_data"]) == records[r["topic"], r["partition"], r["offset"]] for r in found)


def test_tombstone_erasure(spark, tables, archive):
    last = {}
    for r in sorted(archive.records, key=lambda r: r["at"]):
        if r["key"] is not None:
            last[r["topic"], r["partition"], r["key"]] = r["value"] is None
    deleted = {key for (_, _, key), gone in last.items() if gone}
    want = {}
    for r in archive.records:
        words = {v.encode() for v in (r["record"] or {}).values() if isinstance(v, str)} - {b""}
        if r["value"] is not None and (r["key"] in deleted or words & deleted):
            want[r["at"]] = "key" if r["key"] in deleted else "payload"
    assert {(r.topic, r.partition, r.offset): r.reason for r in recovery.tombstone_erasure(spark, tables).collect()} == want


def test_consumer_failover(spark, tables, archive):
    topic, want = "user-actions", set()
    latest = {}
    for c in archive.commits:
        if c["topic"] == topic:
            place = (c["group_id"], c["partition"])
            latest[place] = max(latest.get(place, (c["committed_at"], -1)), (c["committed_at"], c["committed_offset"]))
    source, target = defaultdict(list), defaultdict(list)
    for r in archive.records:
        if r["topic"] == topic:
            source[r["partition"], r["key"], r["value"]].append(r["offset"])
    for r in archive.target:
        target[r["partition"]].append((r["offset"], source.get((r["partition"], r["key"], r["value"]), [])))
    held = {(r["partition"], r["key"], r["value"]) for r in archive.target}
    for (group, partition), (_, committed) in latest.items():
        read = [o for o, copies in target[partition] if copies and max(copies) < committed]
        unread = [o for o, copies in target[partition] if copies and min(copies) >= committed]
        resume = min([max(read) + 1, *unread]) if read else min((o for o, _ in target[partition]), default=None)
        missing = sum(o >= committed for content, copies in source.items() if content[0] == partition and content not in held for o in copies)
        want.add((group, partition, committed, resume, missing))
    assert set(map(tuple, recovery.consumer_failover(spark, tables).collect())) == want


def test_starting_offsets_are_what_a_topic_stream_takes(spark):
    from logvault.operators.failover import starting_offsets

    rows = spark.createDataFrame([("g", 10, 5), ("g", 2, None), ("h", 0, 7)], "group_id string, partition int, at bigint")
    got = {r.group_id: json.loads(r.starting_offsets) for r in starting_offsets(rows, "orders", "at").collect()}
    assert got == {"g": {"orders": {"10": 5, "2": -2}}, "h": {"orders": {"0": 7}}}


def test_frame_repair(spark, tables, archive):
    want = set()
    for r in archive.records:
        if r["id"] is None or r["record"] is not None:
            continue
        named = [h["value"] for h in r["headers"] if h["key"] == "event_type"]
        subject = f"{r['topic']}-{named[-1].decode(errors='replace')}" if named and named[-1] is not None else None
        fits = [(s["version"], s["schema_id"]) for s in archive.registry if s["subject"] == subject and datum(r["value"][5:], s["schema"]) is not None]
        new = max(fits)[1] if fits else None
        want.add((*r["at"], r["id"], r["value"], new, new and b"\0" + new.to_bytes(4, "big") + r["value"][5:]))
    got = {tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in recovery.frame_repair(spark, tables).collect()}
    assert got == want and any(r[5] for r in want)
