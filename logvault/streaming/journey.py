"""Each order's way from placement through payment to shipment, kept current by a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logvault import schemas as S
from logvault.operators.decode import decode
from logvault.operators.registry import RegistrySnapshot
from logvault.streaming.ingest import Trigger, per_batch

STEPS = ("OrderPlaced", "PaymentProcessed", "ShipmentStatus")
FIELDS = "order_id string, user_id string, total_amount double, order_date bigint, amount double, status string, updated_at bigint"


def order_journey(stream: DataFrame, snap: RegistrySnapshot, table: str, checkpoint: str, trigger: Trigger | None = None) -> StreamingQuery:
    """Keep one row per order: its placement, payments and latest shipment status.

    The state of an order is a row of counts, a sum and the latest placement and shipment, so
    late events change it like timely ones. Each record counts once, however often it is
    delivered. Every micro-batch writes the orders it changed; :func:`read_journeys` gives the
    table as it stands. Schemas registered later are known after a restart.
    """
    rows = decode(stream.select(*S.IDENTITY, "value"), snap, with_schema_text=False)
    rows = rows.where((F.col("decode_status") == S.OK) & F.col("record_name").isin(*STEPS))
    rows = rows.select(*S.IDENTITY, "record_name", F.from_json("value_deserialized_data", FIELDS).alias("e")).dropDuplicates(S.IDENTITY)
    is_step = [F.col("record_name") == name for name in STEPS]
    latest = lambda value, time, step: F.max_by(value, F.when(step, F.struct(time, *S.IDENTITY)))
    journeys = rows.groupBy(F.col("e.order_id").alias("order_id")).agg(
        latest(F.struct("e.user_id", "e.total_amount", "e.order_date"), "e.order_date", is_step[0]).alias("placed"),
        F.count_if(is_step[1]).alias("payments"),
        F.coalesce(F.sum(F.when(is_step[1] & (F.col("e.status") == "SUCCESS"), F.col("e.amount"))), F.lit(0.0)).alias("paid_amount"),
        latest(F.col("e.status"), "e.updated_at", is_step[2]).alias("shipment_status"),
    )
    return per_batch(journeys.select("order_id", "placed.*", "payments", "paid_amount", "shipment_status"), lambda batch, _: batch, table, checkpoint, trigger or {"availableNow": True}, "order_journey", mode="update")


def read_journeys(spark: SparkSession, table: str) -> DataFrame:
    """The latest row of each order."""
    rows = spark.read.parquet(table)
    newest = Window.partitionBy("order_id").orderBy(F.desc("batch_id"))
    return rows.withColumn("_newest", F.row_number().over(newest)).where("_newest = 1").drop("_newest", "batch_id")
