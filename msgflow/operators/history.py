"""What devices reported over time: state histories, and what was known when an alert came.

One gateway sends a tenth of all messages, so no step puts all records of a key into one
task.  Sequences are cut by time, and only summaries of the cuts are ordered by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgflow.functions.jsonfn import single_json_value
from msgflow.functions.text import decode_utf8
from msgflow.operators.sequence import latest_until, next_in_sequence, previous_in_sequence, rank_in_sequence
from msgflow.sources.records import distinct_records
from msgflow.streaming.state import status_updates

CUT_SECONDS = 600


def _cut(time: str) -> Column:
    return F.floor(F.unix_micros(F.col(time)) / F.lit(CUT_SECONDS * 1_000_000))


def state_history(statuses: DataFrame) -> DataFrame:
    """One row per unbroken stretch in which a key reports the same state: record_key,
    run_no (from 1), state in lower case, valid_from, valid_to (start of the next stretch;
    null for the last) and reports.

    Takes status records, copies included.  Those without a key or without a JSON object
    with a string ``state`` are ignored; late records stand where their time puts them."""
    key = ["record_key"]
    updates = status_updates(statuses).dropDuplicates(["partition_id", "record_offset"])
    updates = updates.select(
        "record_key", F.lower("state").alias("state"), "ts", F.struct("ts", "partition_id", "record_offset").alias("at")
    )
    placed = rank_in_sequence(updates, key, "at", _cut("ts"), "place")
    placed = previous_in_sequence(placed, key, ["at"], _cut("ts"), ["state"])
    starts = placed.where("prev_state IS NULL OR prev_state <> state").drop("prev_state")
    starts = rank_in_sequence(starts, key, "at", _cut("ts"), "run")
    starts = next_in_sequence(starts, key, "at", _cut("ts"), ["ts", "place"])
    totals = updates.groupBy("record_key").agg(F.count("*").alias("total"))
    return starts.join(totals, "record_key").select(
        "record_key", (F.col("run") + 1).alias("run_no"), "state", F.col("ts").alias("valid_from"),
        F.col("next_ts").alias("valid_to"), (F.coalesce("next_place", "total") - F.col("place")).alias("reports"),
    )


#: What an alert is enriched with: topic, path of the value in the payload, its JSON type and SQL type.
CONTEXT = {
    "count": ("trap.readings", "$.d.count", "BIGINT", "bigint"),
    "state": ("trap.status", "$.d.state", "STRING", "string"),
    "image": ("trap.captures", "$.d.image.uri", "STRING", "string"),
}


def alert_context(records: DataFrame, devices: DataFrame, alert_topic: str = "farm.alerts") -> DataFrame:
    """Each alert with its device and what its key had last reported at or before it.

    Columns: partition_id, record_offset, ts, payload; device_id and site of the registered
    device with that key (of several, the smallest id); and for each name in CONTEXT last_name
    and name_ts, the newest value of that kind and its time.  Of equal times the greater
    partition, then offset wins.  What is unknown is null, as is all for alerts without key.

    Takes records, copies included.  The values are searched for in one pass over the sending
    keys' time lines, where alerts and reports are sorted in together."""
    names = list(CONTEXT)
    is_alert = F.col("topic") == alert_topic
    wanted = records.where(F.col("topic").isin([alert_topic, *(topic for topic, *_ in CONTEXT.values())]))
    parsed = wanted.where(is_alert | F.col("key").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", decode_utf8("key").alias("record_key"), decode_utf8("value").alias("_text"),
        F.when(~is_alert, single_json_value(decode_utf8("value"))).alias("_v"),
    )

    def reported(name: str) -> Column:
        topic, path, kind, sql_type = CONTEXT[name]
        member = F.try_variant_get("_v", path, "variant")
        value = F.when((F.col("topic") == topic) & (F.schema_of_variant(member) == kind), F.try_variant_get("_v", path, sql_type))
        return F.when(value.isNotNull(), F.struct("timestamp", "partition", "offset", value.alias("value"))).alias(f"_{name}")

    line = parsed.select(
        "topic", "partition", "offset", "timestamp", "record_key", F.when(is_alert, F.col("_text")).alias("payload"), *map(reported, names)
    )
    line = distinct_records(line.where(is_alert | F.coalesce(*(F.col(f"_{n}.timestamp") for n in names)).isNotNull()))
    known = latest_until(line.where("record_key IS NOT NULL"), ["record_key"], "timestamp", _cut("timestamp"), [f"_{n}" for n in names])
    alerts = known.where(is_alert).unionByName(line.where(is_alert & F.col("record_key").isNull()))
    registered = devices.groupBy(F.col("device_key").alias("record_key")).agg(F.min(F.struct("device_id", "site")).alias("_d"))
    return alerts.join(registered, "record_key", "left").select(
        F.col("partition").alias("partition_id"), F.col("offset").alias("record_offset"), F.col("timestamp").alias("ts"), "payload",
        "_d.device_id", "_d.site", *(c for n in names for c in (F.col(f"_{n}.value").alias(f"last_{n}"), F.col(f"_{n}.timestamp").alias(f"{n}_ts"))),
    )
