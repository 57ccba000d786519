"""Audits of the record log: partition profiles, offset holes, key skew, retries,
late records, payload shapes and header drift.

Inputs are distinct records (see ``msgflow.sources.distinct_records``), except where an
operator says that it takes copies: those first reduce each record to what they need, so
that removing copies moves no payloads.  Group-bys run
with map-side partial aggregation, so a hot key or partition is reduced inside each
task before the shuffle; order-dependent audits use the bucketed sequence operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from msgflow.functions.jsonfn import single_json_value
from msgflow.functions.text import byte_length, decode_utf8
from msgflow.operators.sequence import (
    DEFAULT_OFFSET_BUCKET,
    offset_bucket,
    previous_in_sequence,
    rank_in_sequence,
    running_max_before,
)
from msgflow.sources.records import RECORD_KEY, distinct_records

HOUR_MICROS = 3_600_000_000


def utc_hour_start(ts: str = "timestamp"):
    """Start of the UTC hour holding ``ts`` (independent of the session zone)."""
    us = F.unix_micros(F.col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(HOUR_MICROS)))


def partition_stats(records: DataFrame) -> DataFrame:
    """Volume, offset and time range, null keys, tombstones and value bytes per topic
    partition, with each partition's share of its topic.  Takes copies."""
    sized = records.select(
        *RECORD_KEY,
        "timestamp",
        F.col("key").isNull().alias("_no_key"),
        F.col("value").isNull().alias("_tombstone"),
        byte_length("value").alias("_len"),
    )
    per = distinct_records(sized).groupBy("topic", F.col("partition").alias("partition_id")).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"),
        F.count_if("_no_key").alias("null_keys"),
        F.count_if("_tombstone").alias("tombstones"),
        F.coalesce(F.sum("_len"), F.lit(0)).cast("long").alias("value_bytes"),
    )
    topic_total = F.sum("records").over(Window.partitionBy("topic"))
    return per.withColumn("share", F.col("records") / topic_total)


def offset_gaps(records: DataFrame, bucket_width: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    """Holes between consecutive offsets of each topic partition."""
    prev = previous_in_sequence(
        records.select("topic", "partition", "offset"),
        ["topic", "partition"],
        ["offset"],
        offset_bucket("offset", bucket_width),
        ["offset"],
    )
    return prev.filter(F.col("offset") - F.col("prev_offset") > 1).select(
        "topic",
        F.col("partition").alias("partition_id"),
        (F.col("prev_offset") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"),
    )


def hot_keys(records: DataFrame, k: int = 20, fan_out: int = 64) -> DataFrame:
    """Top ``k`` decoded keys by record count per topic (null keys form one group).

    Keys are ranked first inside ``fan_out`` hash buckets per topic, and only each
    bucket's top ``k`` reach the final per-topic ranking, so no task ever sorts all
    keys of a topic."""
    counts = records.groupBy("topic", decode_utf8("key").alias("record_key")).agg(
        F.count(F.lit(1)).alias("records")
    )
    totals = counts.groupBy("topic").agg(F.sum("records").alias("_total"))
    order = [F.desc("records"), F.asc_nulls_last("record_key")]
    bucket = F.pmod(F.xxhash64("record_key"), F.lit(int(fan_out)))
    candidates = (
        counts.withColumn("_b", bucket)
        .withColumn("_r", F.row_number().over(Window.partitionBy("topic", "_b").orderBy(*order)))
        .filter(F.col("_r") <= k)
    )
    ranked = candidates.withColumn(
        "rank", F.row_number().over(Window.partitionBy("topic").orderBy(*order))
    ).filter(F.col("rank") <= k)
    return ranked.join(totals, "topic").select(
        "topic",
        F.col("rank").cast("int").alias("rank"),
        "record_key",
        "records",
        (F.col("records") / F.col("_total")).alias("share"),
    )


def heavy_keys(records: DataFrame, support: float = 0.02) -> DataFrame:
    """Keys holding at least ``support`` of their topic's keyed records.  Counts are
    combined map-side, so the work is one pass plus a shuffle of per-task partial
    counts; the counts are exact, which is within any error bound."""
    keyed = records.filter(F.col("key").isNotNull())
    counts = keyed.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("est_records"))
    totals = keyed.groupBy("topic").agg(F.count(F.lit(1)).alias("topic_records"))
    return (
        counts.join(totals, "topic")
        .filter(F.col("est_records") >= F.col("topic_records") * F.lit(float(support)))
        .select("topic", decode_utf8("key").alias("record_key"), "est_records", "topic_records")
    )


def retry_duplicates(records: DataFrame) -> DataFrame:
    """Same key, value and time at more than one offset of a partition."""
    return (
        records.groupBy("topic", "partition", "key", "value", "timestamp")
        .agg(F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select(
            "topic",
            F.col("partition").alias("partition_id"),
            "first_offset",
            "copies",
            decode_utf8("key").alias("record_key"),
            decode_utf8("value").alias("payload"),
        )
    )


def late_records(records: DataFrame, lateness_seconds: int = 300, bucket_width: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    """Records older than what their partition had already shown, by more than the
    allowed lateness."""
    hw = running_max_before(
        records.select("topic", "partition", "offset", "timestamp"),
        ["topic", "partition"],
        "offset",
        offset_bucket("offset", bucket_width),
        "timestamp",
        "high_water",
    )
    lag_us = F.unix_micros("high_water") - F.unix_micros("timestamp")
    return hw.filter(lag_us > F.lit(int(lateness_seconds) * 1_000_000)).select(
        "topic",
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("ts"),
        "high_water",
        F.floor(lag_us / F.lit(1_000_000)).cast("long").alias("delay_seconds"),
    )


def distinct_keys_per_hour(records: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys per topic and UTC hour, with the exact
    record count."""
    return records.groupBy("topic", utc_hour_start().alias("hour_start")).agg(
        F.approx_count_distinct("key", rsd).alias("approx_keys"),
        F.count(F.lit(1)).alias("records"),
    )


def payload_size_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of value byte length per topic (rank error about
    1/accuracy of the count), exact max and count.  Takes copies."""
    sized = records.filter(F.col("value").isNotNull()).select(*RECORD_KEY, byte_length("value").alias("_len"))
    sized = distinct_records(sized)
    q = F.percentile_approx("_len", [0.5, 0.9, 0.99], accuracy)
    return (
        sized.groupBy("topic")
        .agg(F.count(F.lit(1)).alias("records"), q.alias("_q"), F.max("_len").alias("max_bytes"))
        .select(
            "topic",
            "records",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
            F.col("max_bytes").cast("int").alias("max_bytes"),
        )
    )


def json_type(variant_type):
    """JSON type name of a variant's ``schema_of_variant`` text."""
    t = variant_type
    return (
        F.when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .otherwise("number")
    )


def payload_fields(records: DataFrame) -> DataFrame:
    """Top-level fields of accepted JSON-object payloads per topic, with their JSON
    types and the share of the topic's object payloads that carry them.  Takes copies.

    One pass: the payload is parsed once (see ``single_json_value``) and reduced to its
    fields' names and types.  Every object contributes one row per field and marks its
    first row, and per-topic object counts come from those marks."""
    parsed = records.select(
        *RECORD_KEY,
        F.try_variant_get(single_json_value(decode_utf8("value")), "$.d", "map<string,variant>").alias("_fields"),
    )
    typed = F.transform(
        F.map_entries("_fields"),
        lambda e: F.struct(e["key"].alias("field"), json_type(F.schema_of_variant(e["value"])).alias("json_type")),
    )
    objects = distinct_records(parsed.filter(F.col("_fields").isNotNull()).select(*RECORD_KEY, typed.alias("_fields")))
    exploded = objects.select("topic", F.lit(True).alias("_object"), F.posexplode_outer("_fields").alias("_pos", "_field"))
    per = exploded.groupBy("topic", "_field.field", "_field.json_type").agg(
        F.count_if(F.col("_object")).alias("records"),
        F.count_if(F.col("_object") & F.coalesce(F.col("_pos") == 0, F.lit(True))).alias("_starts"),
    )
    objects = F.sum("_starts").over(Window.partitionBy("topic"))
    return (
        per.withColumn("_objects", objects)
        .filter(F.col("field").isNotNull() & (F.col("records") > 0))
        .select("topic", "field", "json_type", "records", (F.col("records") / F.col("_objects")).alias("share"))
    )


def schema_versions(records: DataFrame) -> DataFrame:
    """Declared schema versions per topic, from ``schema`` headers (null: none).  Takes copies."""
    versions = F.array_distinct(
        F.transform(F.filter(F.coalesce("headers", F.array()), lambda h: h["key"] == "schema"),
                    lambda h: decode_utf8(h["value"]))
    )
    declared = F.when(F.size(versions) > 0, versions).otherwise(F.array(F.lit(None).cast("string")))
    return (
        distinct_records(records.select(*RECORD_KEY, "timestamp", declared.alias("_versions")))
        .select("topic", "timestamp", F.explode("_versions").alias("schema_version"))
        .groupBy("topic", "schema_version")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
    )


def split_keys(records: DataFrame) -> DataFrame:
    """Keys seen in more than one partition of a topic."""
    return (
        records.filter(F.col("key").isNotNull())
        .groupBy("topic", "key")
        .agg(F.collect_set("partition").alias("_parts"), F.count(F.lit(1)).alias("records"))
        .filter(F.size("_parts") > 1)
        .select(
            "topic",
            decode_utf8("key").alias("record_key"),
            F.array_sort("_parts").alias("partitions"),
            "records",
        )
    )


def alert_bursts(records: DataFrame, threshold: int = 3) -> DataFrame:
    """Keys with at least ``threshold`` records in one UTC hour."""
    return (
        records.filter(F.col("key").isNotNull())
        .groupBy(decode_utf8("key").alias("record_key"), utc_hour_start().alias("window_start"))
        .agg(F.count(F.lit(1)).alias("alerts"))
        .filter(F.col("alerts") >= threshold)
    )


def compacted(records: DataFrame) -> DataFrame:
    """Latest value per (partition, raw key) by offset; keys whose latest value is a
    tombstone disappear, as log compaction keeps a topic.  Takes copies, which share an offset."""
    latest = (
        records.filter(F.col("key").isNotNull())
        .groupBy("partition", "key")
        .agg(F.max_by(F.struct("offset", "timestamp", "value"), "offset").alias("_l"))
        .filter(F.col("_l.value").isNotNull())
    )
    return latest.select(
        F.col("partition").alias("partition_id"),
        decode_utf8("key").alias("record_key"),
        F.col("_l.offset").alias("record_offset"),
        F.col("_l.timestamp").alias("ts"),
        decode_utf8(F.col("_l.value")).alias("payload"),
    )


def drain_schedule(records: DataFrame, limit: int = 500, bucket_width: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    """How a backlog drains at most ``limit`` records per partition per batch: one row per
    batch and topic partition, with the offsets it covers (first_offset to last_offset) and
    its records.  A reader delivers a batch by reading those offset ranges, so no payload
    is copied.  Takes copies."""
    offsets = distinct_records(records.select(*RECORD_KEY))
    ranked = rank_in_sequence(offsets, ["topic", "partition"], "offset", offset_bucket("offset", bucket_width))
    return ranked.groupBy(F.floor(F.col("rank") / F.lit(int(limit))).alias("batch_id"), "topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("records")
    )


def drain_batches(schedule: DataFrame) -> DataFrame:
    """Records and contributing partitions of each batch of a drain, and which is the last."""
    last = schedule.agg(F.max("batch_id")).scalar()
    return schedule.groupBy("batch_id").agg(
        F.sum("records").alias("records"), F.count(F.lit(1)).cast("int").alias("partitions")
    ).withColumn("last_batch", F.col("batch_id") == last)
