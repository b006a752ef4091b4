"""Replays and histories keep their tasks and shuffles small however large a partition is."""

from __future__ import annotations

from pathlib import Path

from logvault.operators import history
from logvault.plans import common


def test_history_decodes_records_once(spark, tiny):
    kept = []

    def keep(rows):
        kept.append(rows)
        return spark.createDataFrame(rows.limit(20).collect(), rows.schema)

    found = history.state_history(common.envelopes(spark, tiny), common.snapshot(spark, tiny), keep=keep)
    assert len(kept) == 1 and "parquet" not in found._jdf.queryExecution().optimizedPlan().toString()
