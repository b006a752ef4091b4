"""Envelope sources: a Kafka topic, or a Parquet folder of envelopes with the same schema.

Both give the eight columns of :data:`logvault.schemas.ENVELOPE`. The Kafka
path needs Spark's Kafka connector on the classpath; the Parquet path is how
an exported or archived topic is read back, in batch or as a file stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvault.schemas import ENVELOPE, ENVELOPE_COLUMNS
from logvault.sources.tables import stream_path


def kafka_options(
    bootstrap_servers: str,
    topics: list[str] | str,
    *,
    group_id_prefix: str = "logvault",
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = False,
    security: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options for ``format("kafka")``: subscription, headers, start and security.

    ``security`` carries the caller's connection settings, for example
    ``{"kafka.security.protocol": "SASL_SSL", "kafka.sasl.mechanism": "PLAIN",
    "kafka.sasl.jaas.config": ..., "kafka.ssl.truststore.type": "PEM",
    "kafka.ssl.truststore.location": ...}``. Nothing here fetches secrets.
    ``failOnDataLoss=false`` lets a stream carry on past offsets that
    compaction or retention removed.
    """
    subscribe = topics if isinstance(topics, str) else ",".join(topics)
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": subscribe,
        "includeHeaders": "true",
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
        "groupIdPrefix": group_id_prefix,
    }
    opts.update(security or {})
    return opts


def read_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of envelopes stored as Parquet (a file or a folder)."""
    return spark.read.schema(ENVELOPE).parquet(path).select(*ENVELOPE_COLUMNS)


def stream_envelopes(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of envelopes stored as Parquet files, with the fixed schema.

    New files dropped into the folder are picked up by later micro-batches; the
    checkpoint of the consuming query remembers which files were read.
    """
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path)).select(*ENVELOPE_COLUMNS)


def stream_kafka(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Streaming read of Kafka topics with headers (needs the Kafka connector)."""
    return spark.readStream.format("kafka").options(**options).load().select(*ENVELOPE_COLUMNS)


def read_kafka(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Batch read of Kafka topics between offsets (needs the Kafka connector)."""
    opts = {k: v for k, v in options.items() if k not in ("groupIdPrefix",)}
    return spark.read.format("kafka").options(**opts).load().select(*ENVELOPE_COLUMNS)


def subscribe(envelopes: DataFrame, topics: list[str] | str) -> DataFrame:
    """Keep the rows of the subscribed topics (a list, or one name)."""
    names = [topics] if isinstance(topics, str) else list(topics)
    return envelopes.filter(F.col("topic").isin(names))
