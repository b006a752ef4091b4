"""Full refresh: rebuild an archive table from its whole source, keeping the old one.

A refresh never deletes: it streams the source from the start into a new
location with a new checkpoint, then points the table name at it. Readers of
the old location keep working.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logvault.sources.tables import register_external
from logvault.streaming.ingest import archive_ingest


class ResetNotAllowed(RuntimeError):
    """The table does not allow a full refresh."""


def full_refresh(
    spark: SparkSession,
    source: Callable[[], DataFrame],
    registry: Callable[[], DataFrame],
    root: str,
    table_name: str,
    allow_reset: bool = False,
) -> str:
    """Rebuild ``table_name`` under ``root`` and repoint it; returns the new location."""
    if not allow_reset:
        raise ResetNotAllowed(f"{table_name} does not allow a reset; nothing was changed")
    version = uuid.uuid4().hex
    location = f"{root}/{version}/archive"
    q = archive_ingest(source(), registry, location, f"{root}/{version}/_checkpoint")
    q.awaitTermination()
    register_external(spark, table_name, location)
    return location
