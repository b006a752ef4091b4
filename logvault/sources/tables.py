"""Reading named tables from a folder of Parquet tables, or from the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(path: str) -> str:
    """``path`` of a Parquet table in a form that a file stream reads, be it one file or a folder of files.

    File streams take a plain path for a folder; a pattern may match either.
    """
    folder, _, name = path.rstrip("/").rpartition("/")
    return f"{folder}/{{{name}}}" if name.endswith(".parquet") else path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def register_external(spark: SparkSession, qualified_name: str, path: str, fmt: str = "parquet") -> str:
    """Point a catalog name (``db.table``) at files, creating the database if needed.

    The table is external: dropping or repointing the name never deletes files.
    """
    if "." in qualified_name:
        db = qualified_name.split(".")[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
    spark.sql(f"CREATE TABLE {qualified_name} USING {fmt} LOCATION '{path}'")
    if _partitioned(spark, qualified_name):
        spark.sql(f"ALTER TABLE {qualified_name} RECOVER PARTITIONS")
    return qualified_name


def _partitioned(spark: SparkSession, qualified_name: str) -> bool:
    return any(c.isPartition for c in spark.catalog.listColumns(qualified_name))


def table_scan(spark: SparkSession, qualified_name: str) -> DataFrame:
    """Every row of a table by its qualified name, columns and types unchanged."""
    return spark.read.table(qualified_name)
