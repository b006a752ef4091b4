"""Publishing jobs: typed tables to framed records on a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logvault.operators import publish
from logvault.plans.common import snapshot, table, workspace

# The six typed source tables and the record each one carries.
TYPED_TABLES = {
    "UserCreated": "user_signups",
    "UserLoginAttempt": "login_attempts",
    "OrderPlaced": "placed_orders",
    "PaymentProcessed": "payment_events",
    "ShipmentStatus": "shipment_events",
    "InventoryUpdate": "inventory_events",
}


def encode_records(
    spark: SparkSession, tables_dir: str, name: str = "placed_orders", key_col: str = "order_id", schema_id: int = 7
) -> DataFrame:
    """UTF-8 keys and framed Avro values of a typed table; schema violations are quarantined."""
    snap = snapshot(spark, tables_dir)
    encoded, quarantine = publish.encode_records(table(spark, tables_dir, name), snap.texts[schema_id], schema_id, key_col)
    ws = workspace(spark, "encode_records")
    quarantine.write.parquet(f"{ws}/quarantine")
    encoded.write.parquet(f"{ws}/encoded")
    return spark.read.parquet(f"{ws}/encoded")


def sequence_keys(
    spark: SparkSession, tables_dir: str, name: str = "placed_orders", order: str = "order_date", start: int = 1
) -> DataFrame:
    """Keys start, start+1, ... in order of ``order`` then the remaining columns."""
    df = table(spark, tables_dir, name)
    cols = [order] + [c for c in df.columns if c != order]
    return publish.sequence_keys(df, cols, start)


def topic_publish(spark: SparkSession, tables_dir: str, topic: str = "user-actions") -> DataFrame:
    """Writes the six typed tables as one interleaved topic (Parquet sink) and returns the envelopes."""
    snap = snapshot(spark, tables_dir)
    tables = {rec: table(spark, tables_dir, name) for rec, name in TYPED_TABLES.items()}
    published, quarantine = publish.topic_publish(tables, snap, topic)
    ws = workspace(spark, "topic_publish")
    quarantine.write.parquet(f"{ws}/quarantine")
    published.write.parquet(f"{ws}/{topic}")
    return spark.read.parquet(f"{ws}/{topic}")
