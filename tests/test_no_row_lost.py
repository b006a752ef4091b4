"""Late rows, split files and checks that no query can skip. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logvault.operators.decode import apply_mode, decode, decode_typed
from logvault.operators.profile import approx_distinct_keys
from logvault.operators.registry import latest_schema
from logvault.plans import common
from logvault.streaming import landing


def test_a_file_split_over_two_batches_keeps_all_lines(spark):
    ws = tempfile.mkdtemp(prefix="split-")
    early, late = dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 2)
    batches = [
        [("f", n, f'{{"id": {n}}}', early) for n in (1, 2, 3)],
        [("f", n, f'{{"id": {n}}}', early) for n in (4, 5)] + [("f", 1, '{"id": 1}', late)],
    ]
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, landing.LINES).write.parquet(f"{ws}/lines/{k}")
        lines = spark.readStream.schema(landing.LINES).parquet(f"{ws}/lines/*")
        landing.landing_stream(spark, lines, f"{ws}/bronze", f"{ws}/files", f"{ws}/ck").awaitTermination()
    assert sorted(r.id for r in spark.read.parquet(f"{ws}/bronze").collect()) == [1, 2, 3, 4, 5]


def test_bad_records_stop_counts_and_single_columns(spark, tiny):
    envelopes, snap = common.envelopes(spark, tiny), common.snapshot(spark, tiny)
    broken = envelopes.limit(1).withColumn("value", F.expr("X'000000000501'"))
    for query in (decode_typed(broken, snap, 5), apply_mode(decode(broken, snap), "failfast"), latest_schema(common.registry(spark, tiny), "no-topic")):
        with pytest.raises(Exception, match="malformed|did not decode|no schema registered"):
            query.count()
        with pytest.raises(Exception, match="malformed|did not decode|no schema registered"):
            query.select(query.columns[0]).collect()


def test_an_empty_key_is_a_key(spark, tiny):
    rows = common.envelopes(spark, tiny).limit(2).withColumns({"topic": F.lit("t"), "partition": F.lit(0)})
    keyed = rows.limit(1).withColumn("key", F.expr("X''")).union(rows.limit(1).withColumn("key", F.expr("X'61'")))
    assert approx_distinct_keys(keyed).first().keys_estimate == 2
