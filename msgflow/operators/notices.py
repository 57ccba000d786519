"""Operators over the relational Notices table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.functions.jsonfn import single_json_value

NOTICE_VALUE_COLUMNS = ["device_id", "type", "contents", "is_readed", "created_at"]


def dedup(notices: DataFrame) -> DataFrame:
    """One row per group of rows equal in every column but ``id`` (nulls equal), keeping
    the smallest id, with the group size."""
    return notices.groupBy(*NOTICE_VALUE_COLUMNS).agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")
    ).select("id", *NOTICE_VALUE_COLUMNS, "copies")


def unread_summary(notices: DataFrame, devices: DataFrame) -> DataFrame:
    """Unread and total notices per device id (null is one group), with the device key."""
    per = notices.groupBy("device_id").agg(
        F.count_if(~F.coalesce(F.col("is_readed"), F.lit(False))).alias("unread"),
        F.count(F.lit(1)).alias("total"),
        F.max("created_at").alias("latest_created_at"),
    )
    keys = devices.select(F.col("device_id").alias("_id"), "device_key")
    return per.join(keys, per["device_id"].cast("long") == F.col("_id"), "left").select(
        "device_id", "device_key", "unread", "total", "latest_created_at"
    )


_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"


def fill_from_contents(notices: DataFrame, devices: DataFrame) -> DataFrame:
    """Notices with null device_id and created_at filled from their own message, where
    ``contents`` is a JSON object: the device whose key its member ``device`` names (of several,
    the smallest id), and the UTC date of its member ``at``, if that is a real instant such as
    ``2025-03-27T08:15:00.000Z``.  Nothing else changes, so doing it again changes nothing."""
    message = notices.withColumn("_v", single_json_value("contents"))
    text = lambda name: F.when(
        F.schema_of_variant(F.try_variant_get("_v", f"$.d.{name}", "variant")) == "STRING", F.try_variant_get("_v", f"$.d.{name}", "string")
    )
    message = message.select(*notices.columns, text("device").alias("_key"), text("at").alias("_at"))
    real = F.regexp_like("_at", F.lit(_INSTANT)) & F.try_to_timestamp("_at", F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")).isNotNull()
    ids = devices.groupBy(F.col("device_key").alias("_key")).agg(F.min("device_id").cast("int").alias("_id"))
    filled = {
        "device_id": F.coalesce("device_id", "_id"),
        "created_at": F.coalesce("created_at", F.when(real, F.left("_at", F.lit(10)).cast("date"))),
    }
    return message.join(ids, "_key", "left").withColumns(filled).select(notices.columns)
