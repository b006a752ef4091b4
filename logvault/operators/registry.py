"""Schema registry lookups, expressed as joins against a small registry table.

The registry is a dimension table: (subject, version, schema_id, record_name,
schema). Its size grows with the number of schemas, never with the data, so a
snapshot of it is collected once on the driver (with a hard size check) and
then broadcast: executors never call a registry service.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvault.operators.envelope import stop_where
from logvault.functions import avro, avro_read
from logvault.functions.frames import schema_id

MAX_REGISTRY_ROWS = 100_000
MAX_REGISTRY_BYTES = 64 << 20

RECORD_NAMES = (
    # The six record types the archived topics carry, in the producer's rotation order.
    "UserCreated",
    "UserLoginAttempt",
    "OrderPlaced",
    "PaymentProcessed",
    "ShipmentStatus",
    "InventoryUpdate",
)

_IDS_SCHEMA = f"value_schema_id int, value_schema string, record_name string, _layout {avro_read.LAYOUT}"


@dataclass(frozen=True)
class RegistrySnapshot:
    """The registry rows at one moment, with one schema text per id."""

    rows: tuple = field(repr=False)

    @property
    def by_id(self) -> dict[int, tuple[str, str]]:
        best: dict[int, tuple] = {}
        for r in self.rows:
            rank = (r["version"], r["subject"])
            if r["schema_id"] not in best or rank > best[r["schema_id"]][0]:
                best[r["schema_id"]] = (rank, r["schema"], r["record_name"])
        return {k: (v[1], v[2]) for k, v in best.items()}

    @property
    def texts(self) -> dict[int, str]:
        return {k: v[0] for k, v in self.by_id.items()}

    def ids_frame(self, spark: SparkSession) -> DataFrame:
        """One row per schema id: its text, record name and the steps to read it; broadcast-ready."""
        data = [(k, v[0], v[1], avro_read.layout(v[0])) for k, v in sorted(self.by_id.items())]
        return F.broadcast(spark.createDataFrame(data, _IDS_SCHEMA))

    def without_versions(self, versions: set[int]) -> RegistrySnapshot:
        return RegistrySnapshot(tuple(r for r in self.rows if r["version"] not in versions))


def load_snapshot(registry: DataFrame, max_rows: int = MAX_REGISTRY_ROWS) -> RegistrySnapshot:
    """Collect the registry once, refusing one too large to ship to every task."""
    rows = registry.select("subject", "version", "schema_id", "record_name", "schema").limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"registry has more than {max_rows} rows; too large to broadcast")
    size = sum(len(r["schema"] or "") for r in rows)
    if size > MAX_REGISTRY_BYTES:
        raise ValueError(f"registry schemas total {size} bytes; too large to broadcast")
    return RegistrySnapshot(tuple(r.asDict() for r in rows if r["schema_id"] is not None))


def schema_lookup(df: DataFrame, snap: RegistrySnapshot, id_col: str = "value_schema_id", layout: bool = False) -> DataFrame:
    """Attach ``value_schema`` (and ``record_name``) for each row's schema id.

    With ``layout``, also ``_layout``: how to read a flat record (see :mod:`logvault.functions.avro_read`).

    A broadcast left join on a registry reduced to one row per id: an unknown
    or NULL id keeps its row with NULLs, and an id listed under several
    subjects never multiplies rows.
    """
    spark = df.sparkSession
    ids = snap.ids_frame(spark).withColumnRenamed("value_schema_id", "_sid")
    joined = df.join(ids, df[id_col] == ids["_sid"], "left")
    return joined.drop("_sid") if layout else joined.drop("_sid", "_layout")


def latest_schema(registry: DataFrame, topic: str, record_names=RECORD_NAMES, fail: bool = True) -> DataFrame:
    """Newest version, id and text of each record type's subject ``<topic>-<record>``.

    Fails (``raise_error`` inside the query) when a subject has no row.
    """
    spark = registry.sparkSession
    wanted = spark.createDataFrame(
        [(n, f"{topic}-{n}") for n in record_names], "record_name string, subject string"
    )
    latest = registry.groupBy("subject").agg(
        F.max_by(F.struct("version", "schema_id", "schema"), "version").alias("l")
    )
    out = wanted.join(F.broadcast(latest), "subject", "left").select(
        "record_name",
        "subject",
        F.col("l.version").alias("latest_version"),
        F.col("l.schema_id").alias("latest_schema_id"),
        F.col("l.schema").alias("latest_schema"),
    )
    if fail:
        message = F.concat(F.lit("no schema registered for subject "), F.col("subject"))
        out = stop_where(out, F.col("latest_version").isNull(), message)
    return out


def latest_by_subject(snap: RegistrySnapshot, subject: str) -> dict:
    """Driver-side: the newest registry row of one subject."""
    rows = [r for r in snap.rows if r["subject"] == subject]
    if not rows:
        raise ValueError(f"no schema registered for subject {subject}")
    return max(rows, key=lambda r: r["version"])


def _canonical_ids(snap: RegistrySnapshot, spark: SparkSession) -> DataFrame:
    """Registry rows with a formatting-free schema text, for matching by content."""
    data = [(r["subject"], r["schema_id"], avro.canonical(r["schema"])) for r in snap.rows]
    return spark.createDataFrame(data, "subject string, schema_id int, canon string")


def subject_remap(archive: DataFrame, snap: RegistrySnapshot, target_topic: str) -> DataFrame:
    """Target subject and target schema id of each record, and its reframed value.

    The target subject is ``<target_topic>-<record name>``; the target id is
    the id registered under it for the same schema (compared as parsed JSON).
    ``new_value`` rewrites bytes 2-5; when no target id exists it is the
    original value unchanged.
    """
    from logvault.functions.frames import replace_schema_id

    spark = archive.sparkSession
    canon = {k: avro.canonical(v) for k, v in snap.texts.items()}
    writers = spark.createDataFrame(
        [(k, snap.by_id[k][1], canon[k]) for k in sorted(canon)],
        "value_schema_id int, record_name string, writer_canon string",
    )
    targets = _canonical_ids(snap, spark).groupBy("subject", "canon").agg(F.max("schema_id").alias("target_schema_id"))
    df = archive.withColumn("value_schema_id", schema_id("value"))
    df = df.join(F.broadcast(writers), "value_schema_id", "left")
    df = df.withColumn(
        "target_subject",
        F.when(F.col("record_name").isNotNull(), F.concat(F.lit(f"{target_topic}-"), F.col("record_name"))),
    )
    df = df.join(
        F.broadcast(targets),
        (F.col("target_subject") == F.col("subject")) & (F.col("writer_canon") == F.col("canon")),
        "left",
    )
    return df.withColumn(
        "new_value",
        F.when(F.col("target_schema_id").isNotNull(), replace_schema_id("value", "target_schema_id")).otherwise(
            F.col("value")
        ),
    ).drop("subject", "canon", "writer_canon")


def target_registration_plan(archive: DataFrame, snap: RegistrySnapshot, target_topic: str) -> DataFrame:
    """Writer schemas with no equal schema under their target subject yet, with record counts."""
    remapped = subject_remap(archive, snap, target_topic)
    need = remapped.filter(F.col("record_name").isNotNull() & F.col("target_schema_id").isNull())
    counts = need.groupBy("target_subject", F.col("value_schema_id").alias("source_schema_id"), "record_name").agg(
        F.count(F.lit(1)).alias("records")
    )
    texts = archive.sparkSession.createDataFrame(
        [(k, v) for k, v in sorted(snap.texts.items())], "source_schema_id int, schema string"
    )
    return counts.join(F.broadcast(texts), "source_schema_id", "left").select(
        "target_subject", "source_schema_id", "record_name", "schema", "records"
    )

