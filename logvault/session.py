"""Session settings and the shared work folder for tables and checkpoints.

Jobs that write tables or streaming checkpoints put them under the folder the
cluster names in ``spark.checkpoint.dir``, which must be shared storage (HDFS,
S3, ABFS, ...) so that a lost executor or a restarted driver can read them again.
Only a local-mode session may fall back to a fresh folder on the local disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job here relies on.

    Times are compared and rendered in UTC, and adaptive execution re-plans
    joins and shuffle partitions from runtime sizes (skew splitting included).
    A JSON object that repeats a key keeps the last value instead of being refused.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset, a local
    session gets a new private folder (and the setting points at it); any other
    session must name shared storage, so this raises instead of guessing.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set: name a shared folder for tables and checkpoints"
            )
        root = tempfile.mkdtemp(prefix="logvault-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if root.startswith("/") or root.startswith("file:"):
        os.makedirs(root.removeprefix("file:"), exist_ok=True)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``.

    Each run writes its tables and checkpoints into its own folder, so reruns
    never collide and nothing earlier is overwritten or removed.
    """
    return f"{shared_root(spark).rstrip('/')}/logvault/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
