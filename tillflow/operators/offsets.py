"""Consumer-group positions from the offset-commit log.

A group's position in a partition is the offset of its latest commit (by
commit time, ties by the larger offset); repeated and backward commits count
like any other. From positions follow the messages a group still has to read,
its lag behind the end of each partition, pauses between commits and rewinds
that will replay messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import session
from tillflow.operators.joins import join_small
from tillflow.operators.sequences import consecutive_pairs

GROUP_KEY = ["group_name", "topic", "topic_partition"]


def known_topics(commits: DataFrame, topics: list[str]) -> DataFrame:
    return commits.where(F.col("topic").isin(*topics))


def positions(commits: DataFrame) -> DataFrame:
    """Latest committed offset and its time per group, topic and partition."""
    latest = commits.groupBy(*GROUP_KEY).agg(F.max(F.struct("commit_time", "committed_offset")).alias("_l"))
    return latest.select(
        *GROUP_KEY,
        F.col("_l.committed_offset").alias("committed_offset"),
        F.col("_l.commit_time").alias("last_commit_time"),
    )


def tag_topic(messages: dict[str, DataFrame]) -> DataFrame:
    """Message tables of several topics as one DataFrame with a ``topic`` column."""
    out = None
    for topic, df in messages.items():
        t = df.select(F.lit(topic).alias("topic"), "topic_partition", "msg_offset", "sent_at", "value")
        out = t if out is None else out.unionByName(t)
    return out


def partition_ends(messages: DataFrame) -> DataFrame:
    """``end_offset`` (largest offset + 1) of every topic partition with messages."""
    return messages.groupBy("topic", "topic_partition").agg((F.max("msg_offset") + 1).alias("end_offset"))


def group_partitions(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Position and end of every partition a group committed in, and of all others of the topics it reads.

    ``committed_offset`` is null where the group never committed, ``end_offset`` where there are no messages.
    Partitions travel as one list per group and topic, so each table is read once.
    """
    def missing(name: str, kind: str):
        return F.lit(None).cast(kind).alias(name)

    committed = F.struct("topic_partition", "committed_offset", "last_commit_time", missing("end_offset", "bigint"))
    end = F.struct(
        "topic_partition", missing("committed_offset", "bigint"), missing("last_commit_time", "timestamp"), "end_offset"
    )
    groups = positions(commits).groupBy("group_name", "topic").agg(F.collect_list(committed).alias("_committed"))
    topics = partition_ends(messages).groupBy("topic").agg(F.collect_list(end).alias("_ends"))
    both = F.concat("_committed", F.coalesce("_ends", F.array()))
    return (
        groups.join(topics, "topic", "left")
        .select("group_name", "topic", F.inline(both))
        .groupBy(*GROUP_KEY)
        .agg(*[F.max(c).alias(c) for c in ("committed_offset", "last_commit_time", "end_offset")])
    )


def resume_points(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Where each group resumes in every partition of the topics it reads.

    One row per group, topic it committed on, and partition of that topic
    (with messages), with ``committed_offset`` null where the group never
    committed in that partition (it then reads from the start).
    """
    points = group_partitions(commits, messages).where(F.col("end_offset").isNotNull())
    return points.select(*GROUP_KEY, "committed_offset")


def resume_from_commits(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """For each group, every message at or after its position in each partition.

    The resume points, one per group and partition, are written to a table first. So
    Spark knows how small they are and broadcasts them, and the messages stay where
    they lie, however many there are.
    """
    folder = session.fresh_dir(messages.sparkSession, "resume-points")
    resume_points(commits, messages).write.parquet(folder)
    points = messages.sparkSession.read.parquet(folder)
    cond = F.col("_small.committed_offset").isNull() | (
        F.col("_big.msg_offset") >= F.col("_small.committed_offset")
    )
    joined = join_small(messages, points, ["topic", "topic_partition"], cond)
    return joined.select("group_name", "topic", "topic_partition", "msg_offset", "sent_at", "value")


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Committed position, end offset and lag per group, topic and partition."""
    lag = group_partitions(commits, messages).withColumn("end_offset", F.coalesce("end_offset", F.lit(0).cast("bigint")))
    return lag.withColumn(
        "lag", (F.col("end_offset") - F.coalesce(F.col("committed_offset"), F.lit(0))).cast("bigint")
    )


def _commit_pairs(commits: DataFrame) -> DataFrame:
    return consecutive_pairs(
        commits, GROUP_KEY, ["commit_time", "committed_offset"], F.to_date("commit_time")
    )


def commit_gaps(commits: DataFrame, threshold_seconds: int = 24 * 3600) -> DataFrame:
    """Consecutive commits further apart than the threshold."""
    pairs = _commit_pairs(commits)
    gap = F.unix_micros(F.col("cur.commit_time")) - F.unix_micros(F.col("prev.commit_time"))
    return pairs.where(gap > F.lit(threshold_seconds * 1_000_000)).select(
        *GROUP_KEY,
        F.col("prev.commit_time").alias("gap_start"),
        F.col("cur.commit_time").alias("gap_end"),
        F.floor(gap / F.lit(1_000_000)).cast("bigint").alias("gap_seconds"),
        F.col("prev.committed_offset").alias("offset_before"),
        F.col("cur.committed_offset").alias("offset_after"),
    )


def offset_rewinds(commits: DataFrame) -> DataFrame:
    """Commits whose offset is lower than the one just before them."""
    pairs = _commit_pairs(commits)
    return pairs.where(F.col("cur.committed_offset") < F.col("prev.committed_offset")).select(
        *GROUP_KEY,
        F.col("cur.commit_time").alias("commit_time"),
        F.col("prev.committed_offset").alias("from_offset"),
        F.col("cur.committed_offset").alias("to_offset"),
        (F.col("prev.committed_offset") - F.col("cur.committed_offset")).alias("replayed"),
    )
