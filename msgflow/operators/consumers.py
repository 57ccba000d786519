"""Start positions and consumer-group audits: where reading begins, committed
offsets, lag, rewinds and commits that point outside the log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.operators.sequence import previous_in_sequence

GROUP_PARTITION = ["group_id", "topic", "partition"]


def partition_bounds(records: DataFrame) -> DataFrame:
    """Smallest and largest offset of each topic partition (duplicates do not matter)."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset")
    )


def ends_at(records: DataFrame, instant) -> DataFrame:
    """Per partition, the log end at ``instant``: one past the largest offset with a
    timestamp at or before it, else the partition's smallest offset."""
    return records.groupBy("partition").agg(
        F.coalesce(
            F.max(F.when(F.col("timestamp") <= instant, F.col("offset"))) + 1,
            F.min("offset"),
        ).alias("start_offset")
    )


def from_start(records: DataFrame, start: str, instant) -> DataFrame:
    """Records of one topic that a reader starting at ``earliest`` or ``latest`` (the
    end at ``instant``) would see.  The per-partition start table is tiny and is
    joined with a size-checked broadcast by adaptive execution."""
    if start == "earliest":
        return records
    if start != "latest":
        raise ValueError("start must be 'earliest' or 'latest'")
    starts = ends_at(records, instant)
    return records.join(starts, "partition").filter(F.col("offset") >= F.col("start_offset")).drop("start_offset")


def distinct_commits(commits: DataFrame) -> DataFrame:
    """Exact repeated commit rows count once."""
    return commits.distinct()


def latest_commits(commits: DataFrame) -> DataFrame:
    """Per (group, topic, partition): the commit with the greatest time, ties by the
    greater offset."""
    return commits.groupBy(*GROUP_PARTITION).agg(
        F.max(F.struct("commit_time", "committed_offset")).alias("_c")
    ).select(
        *GROUP_PARTITION,
        F.col("_c.committed_offset").alias("committed_offset"),
        F.col("_c.commit_time").alias("last_commit_time"),
    )


def lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """How far each group trails the log end of each partition it committed to."""
    ends = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    return latest_commits(commits).join(ends, ["topic", "partition"], "left").select(
        "group_id",
        "topic",
        F.col("partition").alias("partition_id"),
        "end_offset",
        "committed_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
        "last_commit_time",
    )


def rewinds(commits: DataFrame) -> DataFrame:
    """Commits lower than the previous commit of the same group partition, in order of
    commit time then offset.  Sequences are cut by UTC day of the commit."""
    day = F.floor(F.unix_micros("commit_time") / F.lit(86_400_000_000)).cast("long")
    prev = previous_in_sequence(
        distinct_commits(commits).select(*GROUP_PARTITION, "commit_time", "committed_offset"),
        GROUP_PARTITION,
        ["commit_time", "committed_offset"],
        day,
        ["committed_offset"],
    )
    return prev.filter(F.col("committed_offset") < F.col("prev_committed_offset")).select(
        "group_id",
        "topic",
        F.col("partition").alias("partition_id"),
        "commit_time",
        "committed_offset",
        F.col("prev_committed_offset").alias("previous_offset"),
        (F.col("prev_committed_offset") - F.col("committed_offset")).alias("rewound"),
    )


def out_of_range(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Commits outside [smallest offset, largest offset + 1] of their partition."""
    c = commits.select(*GROUP_PARTITION, "committed_offset", "commit_time").distinct()
    problem = (
        F.when(F.col("min_offset").isNull(), F.lit("unknown_partition"))
        .when(F.col("committed_offset") > F.col("max_offset") + 1, F.lit("ahead"))
        .when(F.col("committed_offset") < F.col("min_offset"), F.lit("expired"))
    )
    return (
        c.join(partition_bounds(records), ["topic", "partition"], "left")
        .withColumn("problem", problem)
        .filter(F.col("problem").isNotNull())
        .select(
            "group_id",
            "topic",
            F.col("partition").alias("partition_id"),
            "committed_offset",
            "commit_time",
            "problem",
        )
    )


def resume_positions(commits: DataFrame, records: DataFrame, group: str, reset: str = "latest") -> DataFrame:
    """Start offset per partition of the records' topic for a restarting group: its
    last commit when that points into the log, else the reset position."""
    if reset not in ("earliest", "latest"):
        raise ValueError("reset must be 'earliest' or 'latest'")
    last = latest_commits(commits.filter(F.col("group_id") == group)).drop("group_id", "topic")
    bounds = records.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    c = F.col("committed_offset")
    in_range = c.isNotNull() & (c >= F.col("lo")) & (c <= F.col("hi") + 1)
    fallback = F.col("lo") if reset == "earliest" else F.col("hi") + 1
    return bounds.join(last, "partition", "left").select(
        "partition",
        F.when(in_range, c).otherwise(fallback).alias("start_offset"),
        (~in_range).alias("reset_applied"),
    )


def resume(commits: DataFrame, records: DataFrame, group: str, reset: str = "latest") -> DataFrame:
    """Records a restarting group reads: offset at or above its partition's start."""
    starts = resume_positions(commits, records, group, reset)
    return (
        records.select("topic", "partition", "offset")
        .join(starts, "partition")
        .filter(F.col("offset") >= F.col("start_offset"))
        .select(
            "topic",
            F.col("partition").alias("partition_id"),
            F.col("offset").alias("record_offset"),
            "start_offset",
            "reset_applied",
        )
    )
