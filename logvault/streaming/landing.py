"""Streaming ingest of JSON landing lines into a bronze table.

Each micro-batch keeps the lines of files seen for the first time: within the
batch, a path's earliest arrival; across batches, paths already recorded in
the ingested-files table are skipped, so a file re-sent later is never read
twice, even after a restart. The declared schema is stored once beside the
table.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvault.operators import landing
from logvault.session import new_workspace, path_exists
from logvault.sources.tables import stream_path, table_path
from logvault.streaming.ingest import drain

DECLARED = "id bigint, name string, date string"
LINES = "file_path string, line_number int, line string, arrived_at timestamp"


def store_schema(spark: SparkSession, folder: str, ddl: str = DECLARED) -> None:
    """Write the declared schema once (kept if already there)."""
    path = f"{folder}/_schema"
    if not path_exists(spark, path):
        spark.createDataFrame([(json.dumps({"ddl": ddl}),)], "value string").coalesce(1).write.text(path)


def landing_stream(spark: SparkSession, lines: DataFrame, table: str, files: str, checkpoint: str, trigger=None):
    """Start the bronze ingest of a stream of landing lines."""

    def write(batch: DataFrame, batch_id: int) -> None:
        first = landing.first_arrivals(batch)
        if path_exists(spark, files):
            # A file may come in several batches: lines of its recorded first arrival still count.
            seen = spark.read.parquet(files).filter(F.col("batch_id") != batch_id)
            seen = seen.groupBy("file_path").agg(F.min("arrived_at").alias("first_arrival"))
            first = first.join(seen, "file_path", "left").filter("first_arrival is null or arrived_at <=> first_arrival").drop("first_arrival")
        first = first.persist()
        try:
            first.select("file_path", "arrived_at").distinct().write.mode("overwrite").parquet(f"{files}/batch_id={batch_id}")
            rows = landing.parse_lines(first).select("file_path", "line_number", "id", "name", "date", "corrupt_record")
            rows.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
        finally:
            first.unpersist()

    return (
        lines.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or drain()))
        .queryName("landing_ingest")
        .start()
    )


def ingest_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the landing lines into a fresh bronze table and return its rows."""
    ws = new_workspace(spark, "json_ingest")
    store_schema(spark, ws)
    lines = spark.readStream.schema(LINES).parquet(stream_path(table_path(tables_dir, "landing_json")))
    q = landing_stream(spark, lines, f"{ws}/bronze", f"{ws}/files", f"{ws}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{ws}/bronze").drop("batch_id")
