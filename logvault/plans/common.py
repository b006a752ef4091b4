"""Shared inputs of the named jobs: a folder of Parquet tables and a work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logvault.operators.registry import RegistrySnapshot, load_snapshot
from logvault.session import configure, new_workspace
from logvault.sources.tables import read_table, table_path
from logvault.sources.topics import read_envelopes, stream_envelopes

TOPIC = "topic_records"
RECOVERED = "recovered_records"
REGISTRY = "schema_registry"


def prepare(spark: SparkSession) -> SparkSession:
    return configure(spark)


def envelopes(spark: SparkSession, tables_dir: str, name: str = TOPIC) -> DataFrame:
    return read_envelopes(prepare(spark), table_path(tables_dir, name))


def envelope_stream(spark: SparkSession, tables_dir: str, name: str = TOPIC) -> DataFrame:
    return stream_envelopes(prepare(spark), table_path(tables_dir, name))


def registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REGISTRY)


def snapshot(spark: SparkSession, tables_dir: str) -> RegistrySnapshot:
    return load_snapshot(registry(spark, tables_dir))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(prepare(spark), tables_dir, name)


def workspace(spark: SparkSession, job: str) -> str:
    return new_workspace(prepare(spark), job)
