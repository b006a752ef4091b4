"""Moving consumer groups from a topic to the topic that its records were replayed to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logvault.operators.profile import latest_commits
from logvault.operators.replay import content


def consumer_failover(commits: DataFrame, archive: DataFrame, target: DataFrame, topic: str) -> DataFrame:
    """Where each group must resume in ``target`` to miss no record it has not read in ``topic``.

    A target record counts as read if all its source copies lie below the group's committed
    offset, and as unread if none does. ``target_offset`` is the first unread record's, or one
    past the last read one's if that is smaller; without read records it is the partition's
    start. ``missing`` counts source records the group has not read and the target lacks.
    """
    place = latest_commits(commits.where(F.col("topic") == topic)).select("group_id", "partition", "committed_offset")
    source = archive.where(F.col("topic") == topic).select("partition", "offset", content()).distinct()
    sent = target.select("partition", F.col("offset").alias("at"), content())

    copies = source.groupBy("partition", "content").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    matched = sent.join(copies, ["partition", "content"]).select("partition", "at", "first", "last")
    # Copies of few commits meet every record, but only one row per group and task is shuffled.
    position = matched.join(place, "partition").groupBy("group_id", "partition").agg(
        F.max(F.when(F.col("last") < F.col("committed_offset"), F.col("at"))).alias("read"),
        F.min(F.when(F.col("first") >= F.col("committed_offset"), F.col("at"))).alias("unread"),
    )
    lost = source.join(sent, ["partition", "content"], "left_anti").join(place, "partition").where("offset >= committed_offset")
    lost = lost.groupBy("group_id", "partition").agg(F.count("*").alias("missing"))
    starts = sent.groupBy("partition").agg(F.min("at").alias("start"))
    found = place.join(position, ["group_id", "partition"], "left").join(lost, ["group_id", "partition"], "left").join(starts, "partition", "left")
    resume = F.when(F.col("read").isNotNull(), F.least("unread", F.col("read") + 1)).otherwise(F.col("start"))
    return found.select("group_id", "partition", "committed_offset", resume.alias("target_offset"), F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"))


def starting_offsets(positions: DataFrame, topic: str, offset: str) -> DataFrame:
    """(group_id, starting_offsets): each group's positions as the ``startingOffsets`` of a topic stream.

    A partition without a position starts at its earliest record.
    """
    pair = F.struct(F.col("partition").cast("string").alias("key"), F.coalesce(F.col(offset), F.lit(-2)).alias("value"))
    by_partition = F.map_from_entries(F.array_sort(F.collect_list(pair)))  # a topic's partitions
    return positions.groupBy("group_id").agg(F.to_json(F.create_map(F.lit(topic), by_partition)).alias("starting_offsets"))
