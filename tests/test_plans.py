"""Physical plans: the properties that keep jobs cheap at scale."""

from __future__ import annotations

import json

from logvault.plans import archive, common


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_frame_split_is_one_stage_without_python(spark, tiny):
    p = plan(archive.frame_split(spark, tiny))
    assert "Exchange" not in p and "Python" not in p


def test_scan_reads_only_needed_columns(spark, tiny):
    p = plan(archive.row_count(spark, tiny).select("row_count"))
    assert "headers" not in p.split("ReadSchema")[-1].split("\n")[0]
    p = plan(archive.schema_filter(spark, tiny))
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in p


def test_topic_filter_is_pushed_to_the_scan(spark, tiny):
    p = plan(archive.topic_filter(spark, tiny))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,user-actions)]" in p


def test_registry_join_is_broadcast_and_decode_runs_once(spark, tiny):
    from logvault.operators.decode import decode
    from logvault.operators.registry import RegistrySnapshot

    snap = common.snapshot(spark, tiny)
    inner = {"type": "record", "name": "Inner", "fields": [{"name": "n", "type": "long"}]}
    outer = {"type": "record", "name": "Outer", "fields": [{"name": "inner", "type": inner}]}  # only nested records go through Python
    snap = RegistrySnapshot((*snap.rows, {"subject": "nested", "version": 1, "schema_id": 999, "record_name": "Outer", "schema": json.dumps(outer)}))
    df = decode(common.envelopes(spark, tiny), snap).filter("decode_status = 'ok'")
    p = plan(df)
    assert "BroadcastHashJoin" in p
    assert p.count("ArrowEvalPython") == 1


def test_hot_keys_limits_before_the_shuffle(spark, tiny):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(archive.hot_keys(spark, tiny))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in p


def test_publish_runs_no_python(spark, tiny):
    from logvault.operators import publish

    snap = common.snapshot(spark, tiny)
    enc, _ = publish.encode_records(common.table(spark, tiny, "placed_orders"), snap.texts[7], 7, "order_id")
    assert "Python" not in plan(enc)
