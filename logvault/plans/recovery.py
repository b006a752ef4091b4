"""Jobs that mend, erase and follow archived records, and move their consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logvault import schemas as S
from logvault.operators import failover, history, repair
from logvault.plans.common import RECOVERED, envelopes, snapshot, table, workspace


def state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived version of each entity with the span in which it was current."""
    path = f"{workspace(spark, 'state_history')}/decoded"

    def keep(rows: DataFrame) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    found = history.state_history(envelopes(spark, tables_dir), snapshot(spark, tables_dir), keep=keep)
    return found.select(*S.IDENTITY, "key", "record_name", "valid_from", "valid_to", "end_offset", "value_deserialized_data")


def tombstone_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that deleted keys demand to erase; the archive is written anew without them."""
    ws = workspace(spark, "tombstone_erasure")
    archive = envelopes(spark, tables_dir)
    history.erased_records(archive, snapshot(spark, tables_dir)).write.parquet(f"{ws}/erased")
    erased = spark.read.parquet(f"{ws}/erased")
    archive.join(erased, S.IDENTITY, "left_anti").select(*S.ENVELOPE_COLUMNS).write.parquet(f"{ws}/archive")
    return erased


def consumer_failover(spark: SparkSession, tables_dir: str, topic: str = "user-actions", target_topic: str = "user-actions-recovered") -> DataFrame:
    """Each group's position in the replayed topic; also written as starting offsets of a stream."""
    ws = workspace(spark, "consumer_failover")
    commits = table(spark, tables_dir, "consumer_commits")
    failover.consumer_failover(commits, envelopes(spark, tables_dir), envelopes(spark, tables_dir, RECOVERED), topic).write.parquet(f"{ws}/positions")
    positions = spark.read.parquet(f"{ws}/positions")
    failover.starting_offsets(positions, target_topic, "target_offset").write.parquet(f"{ws}/starting_offsets")
    return positions


def frame_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable records and their mended frames; the mended ones are written for a replay."""
    ws = workspace(spark, "frame_repair")
    repair.frame_repair(envelopes(spark, tables_dir), snapshot(spark, tables_dir)).write.parquet(f"{ws}/examined")
    examined = spark.read.parquet(f"{ws}/examined")
    repair.repaired_envelopes(examined).write.parquet(f"{ws}/repaired")
    return examined.select(*S.IDENTITY, "value_schema_id", "value", "repaired_schema_id", "repaired_value")
