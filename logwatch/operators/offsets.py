"""Consumer positions: where a restarted job resumes, what it left unread, rewinds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def topic_partitions(dumps: DataFrame) -> DataFrame:
    """``topic, kpart, first_offset, last_offset`` of every partition in the dumps."""
    return dumps.groupBy("topic", "kpart").agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))


def resume_positions(commits: DataFrame, dumps: DataFrame, group: str) -> DataFrame:
    """Where ``group`` resumes each partition present in ``dumps``.

    The latest commit wins (greatest ``committed_at``, then greatest
    ``next_offset``), even when it moved the position backwards; a partition
    never committed starts at its first stored message.
    Columns: ``topic, kpart, next_offset, committed, committed_at``.
    """
    latest = (
        commits.filter(F.col("group_id") == group)
        .select("topic", "kpart", "committed_at", "next_offset")
        .groupBy("topic", "kpart")
        .agg(F.max(F.struct("committed_at", "next_offset")).alias("c"))
    )
    parts = topic_partitions(dumps)
    joined = parts.join(latest, ["topic", "kpart"], "left")
    return joined.select(
        "topic",
        "kpart",
        F.coalesce(F.col("c.next_offset"), F.col("first_offset")).alias("next_offset"),
        F.col("c").isNotNull().alias("committed"),
        F.col("c.committed_at").alias("committed_at"),
    )


def consumer_lag(positions: DataFrame, messages: DataFrame) -> DataFrame:
    """Unread backlog per partition: ``topic, kpart, next_offset, last_offset, unread, oldest_unread_ts``.

    ``messages`` must hold each ``(topic, kpart, offset)`` once.
    """
    pos = positions.select("topic", "kpart", "next_offset")
    joined = messages.select("topic", "kpart", "offset", "record_ts").join(F.broadcast(pos), ["topic", "kpart"])  # one row per partition
    unread = F.col("offset") >= F.col("next_offset")
    agg = joined.groupBy("topic", "kpart").agg(
        F.max("offset").alias("last_offset"),
        F.count(F.when(unread, 1)).alias("unread"),
        F.min(F.when(unread, F.col("record_ts"))).alias("oldest_unread_ts"),
    )
    return pos.join(agg, ["topic", "kpart"], "left").select(
        "topic",
        "kpart",
        "next_offset",
        "last_offset",
        F.coalesce("unread", F.lit(0)).alias("unread"),
        "oldest_unread_ts",
    )


def commit_rewinds(commits: DataFrame) -> DataFrame:
    """Commits that moved a group's position backwards.

    Identical repeated commit rows count once; commits of one
    ``(group_id, topic, kpart)`` are ordered by ``(committed_at, next_offset)``.
    """
    keys = ["group_id", "topic", "kpart"]
    one = commits.select(*keys, "committed_at", "next_offset").distinct()
    w = Window.partitionBy(*keys).orderBy("committed_at", "next_offset")
    prev = one.withColumn("previous_offset", F.lag("next_offset").over(w))
    return prev.filter(F.col("next_offset") < F.col("previous_offset")).select(
        *keys, "committed_at", "next_offset", "previous_offset"
    )


def from_positions(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages at or after their partition's resume position."""
    pos = positions.select("kpart", "next_offset")
    return messages.join(F.broadcast(pos), "kpart").filter(F.col("offset") >= F.col("next_offset")).drop("next_offset")
