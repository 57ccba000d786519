"""Audits that tie message keys to the device registry.

Records are reduced to one row per decoded key before they meet the registry, so the
join moves per-key summaries, not records, and a hot gateway key costs no more than
any other key.  The registry is small and fixed in size; adaptive execution
broadcasts it when its measured size allows and falls back to a sort-merge join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.functions.jsonfn import single_json_value
from msgflow.functions.text import decode_utf8
from msgflow.operators.readings import utc_day

DAY_MICROS = 86_400_000_000


def per_key(records: DataFrame) -> DataFrame:
    """Per decoded key: message count, latest record (time, then larger topic,
    partition, offset), earliest time and the set of topics."""
    return (
        records.filter(F.col("key").isNotNull())
        .groupBy(decode_utf8("key").alias("record_key"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.max(F.struct("timestamp", "topic", "partition", "offset")).alias("_last"),
            F.min("timestamp").alias("first_ts"),
            F.collect_set("topic").alias("_topics"),
        )
    )


def last_seen(devices: DataFrame, records: DataFrame) -> DataFrame:
    """Every registered device with its message count and latest record."""
    keys = per_key(records)
    return devices.select("device_id", "device_key").join(
        keys, F.col("device_key") == F.col("record_key"), "left"
    ).select(
        "device_id",
        "device_key",
        F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
        F.col("_last.timestamp").alias("last_ts"),
        F.col("_last.topic").alias("last_topic"),
    )


def unknown_keys(devices: DataFrame, records: DataFrame) -> DataFrame:
    """Decoded keys that match no registered device key exactly."""
    keys = per_key(records)
    known = devices.select(F.col("device_key").alias("record_key"))
    return keys.join(known, "record_key", "left_anti").select(
        "record_key",
        F.col("messages").alias("records"),
        F.array_sort("_topics").alias("topics"),
        "first_ts",
        F.col("_last.timestamp").alias("last_ts"),
    )


def silent(devices: DataFrame, records: DataFrame, quiet_micros: int = DAY_MICROS) -> DataFrame:
    """Active devices with no record in the last day of data, ending at the latest
    record time.  The end instant is a scalar subquery, evaluated once."""
    t_end = records.agg(F.max("timestamp")).scalar()
    last = (
        records.filter(F.col("key").isNotNull())
        .groupBy(decode_utf8("key").alias("record_key"))
        .agg(F.max("timestamp").alias("last_ts"))
    )
    active = devices.filter(F.col("retired_at").isNull() | (F.col("retired_at") > t_end))
    cutoff = F.timestamp_micros(F.unix_micros(t_end) - F.lit(int(quiet_micros)))
    return (
        active.select("device_id", "device_key", "kind")
        .join(last, F.col("device_key") == F.col("record_key"), "left")
        .filter(F.col("last_ts").isNull() | (F.col("last_ts") <= cutoff))
        .select("device_id", "device_key", "kind", "last_ts")
    )


def firmware_rollout(devices: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per firmware version that status messages report in ``fw`` and UTC day: how many
    registered devices report it, and from how many sites and time zones.  A device that
    reports several versions in a day counts under each; repeats change nothing.

    Messages are reduced to one row per key, version and day before they meet the registry."""
    firmware = F.try_variant_get(single_json_value(decode_utf8("value")), "$.d.fw", "variant")
    reports = (
        statuses.filter(F.col("key").isNotNull())
        .select(decode_utf8("key").alias("device_key"), utc_day().alias("day"), firmware.alias("_fw"))
        .filter(F.schema_of_variant("_fw") == "STRING")
        .select("device_key", "day", F.variant_get("_fw", "$", "string").alias("firmware"))
        .distinct()
    )
    places = devices.select("device_id", "device_key", F.lower(F.trim("site")).alias("site"), "zone")
    return reports.join(places, "device_key").groupBy("firmware", "day").agg(
        F.count_distinct("device_id").alias("devices"),
        F.count_distinct("site").alias("sites"),
        F.count_distinct("zone").alias("zones"),
    )
