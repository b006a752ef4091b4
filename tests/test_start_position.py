"""Streams that start at committed positions, and ingest that polls between arrivals."""

from __future__ import annotations

import json
import tempfile
from collections import Counter

from logvault.operators.failover import starting_offsets
from logvault.operators.profile import latest_commits
from logvault.plans import archive, common
from logvault.sources.topics import kafka_options
from tests.plain import Archive


def _positions(told, group):
    latest = {}
    for c in told.commits:
        if c["group_id"] == group:
            place = (c["topic"], c["partition"])
            latest[place] = max(latest.get(place, (c["committed_at"], -1)), (c["committed_at"], c["committed_offset"]))
    return {place: offset for place, (_, offset) in latest.items()}


def test_stream_starts_at_committed_positions(spark, odd):
    told = Archive(odd)
    group = told.commits[0]["group_id"]
    start = _positions(told, group)
    want = Counter(r["at"] for r in told.rows if r["offset"] >= start.get(r["at"][:2], 0))
    got = Counter((r.topic, r.partition, r.offset) for r in archive.start_position(spark, odd, group, "committed").collect())
    assert got == want and sum(want.values()) < len(told.rows)
    assert archive.start_position(spark, odd).count() == len(told.rows)


def test_commits_become_the_options_of_a_topic_stream(spark, odd):
    told = Archive(odd)
    topic, group = "user-actions", told.commits[0]["group_id"]
    commits = latest_commits(common.table(spark, odd, "consumer_commits").where(f"topic = '{topic}' and group_id = '{group}'"))
    (row,) = starting_offsets(commits, topic, "committed_offset").collect()
    options = kafka_options("broker:9092", topic, starting_offsets=row.starting_offsets)
    assert json.loads(options["startingOffsets"]) == {topic: {str(p): o for (t, p), o in _positions(told, group).items() if t == topic}}


def test_bad_records_are_quarantined(spark, odd):
    told = Archive(odd)
    bad = Counter(r["at"] for r in told.rows if r["value"] is not None and r["record"] is None)
    got = archive.decode_errors(spark, odd)
    assert Counter((r.topic, r.partition, r.offset) for r in got.where("decode_error is not null").collect()) == bad and got.count() == len(told.rows)
    folder = next(f for f in got.inputFiles() if "quarantined=true" in f).rsplit("/", 1)[0]
    assert spark.read.parquet(folder).count() == sum(bad.values())
