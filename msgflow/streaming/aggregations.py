"""Stateful streaming aggregations with watermarks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.sources.records import RECORD_KEY


def hourly_key_counts(stream: DataFrame, lateness: str = "4 days", dedup: bool = True) -> DataFrame:
    """Records per topic and key in hourly event-time windows (aligned to the UTC hour).
    Records later than ``lateness`` behind the newest event time are dropped; window state
    is evicted once the watermark passes the window.  Replayed copies of a record count
    once.  Each key of an hour has a state row of its own, so no row grows with the number
    of devices; :func:`topic_windows` adds them up."""
    s = stream.withWatermark("timestamp", lateness)
    if dedup:
        s = s.dropDuplicatesWithinWatermark(RECORD_KEY)
    return (
        s.groupBy("topic", F.window("timestamp", "1 hour"), "key")
        .agg(F.count(F.lit(1)).alias("records"))
        .select("topic", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "key", "records")
    )


def topic_windows(key_counts: DataFrame) -> DataFrame:
    """Records and distinct keys per topic and hour, from one row per topic, hour and key.
    Records without a key count as records only."""
    return key_counts.groupBy("topic", "window_start", "window_end").agg(
        F.sum("records").alias("records"), F.count("key").alias("distinct_keys")
    )


def hourly_distinct_keys(stream: DataFrame, lateness: str = "4 days", rsd: float = 0.02, dedup: bool = True) -> DataFrame:
    """Per topic and UTC hour of event time: a HyperLogLog++ estimate of distinct keys
    and the exact record count, kept current from the stream (run in update mode).
    The sketch state per window has a fixed size, whatever the number of devices."""
    s = stream.withWatermark("timestamp", lateness)
    if dedup:
        s = s.dropDuplicatesWithinWatermark(RECORD_KEY)
    return (
        s.groupBy("topic", F.window("timestamp", "1 hour"))
        .agg(F.approx_count_distinct("key", rsd).alias("approx_keys"), F.count(F.lit(1)).alias("records"))
        .select("topic", F.col("window.start").alias("hour_start"), "approx_keys", "records")
    )
