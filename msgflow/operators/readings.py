"""Pest-trap readings: what the traps counted, per device and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from msgflow.functions.jsonfn import single_json_value
from msgflow.functions.text import decode_utf8
from msgflow.sources.records import RECORD_KEY, distinct_records

DAY_MICROS = 86_400_000_000


def utc_day(ts: str = "timestamp"):
    """UTC calendar day of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(DAY_MICROS)).cast("int"))


def counted(readings: DataFrame, *columns) -> DataFrame:
    """``columns`` of the readings whose payload is one JSON object with an integer
    ``count``, with _count and _species, the strings in its ``species`` array."""
    parsed = readings.filter(F.col("key").isNotNull()).select(
        *columns, F.try_variant_get(single_json_value(decode_utf8("value")), "$.d", "variant").alias("_v")
    )
    count = F.try_variant_get("_v", "$.count", "variant")
    species = F.try_variant_get("_v", "$.species", "array<variant>")
    return parsed.filter(F.schema_of_variant("_v").startswith("OBJECT")).select(
        *(c for c in parsed.columns if c != "_v"),
        F.when(F.schema_of_variant(count) == "BIGINT", F.variant_get(count, "$", "bigint")).alias("_count"),
        F.transform(
            F.filter(F.coalesce(species, F.array().cast("array<variant>")), lambda s: F.schema_of_variant(s) == "STRING"),
            lambda s: F.variant_get(s, "$", "string"),
        ).alias("_species"),
    ).filter(F.col("_count").isNotNull())


def daily_counts(readings: DataFrame) -> DataFrame:
    """Per sending key and UTC day of the record time: readings with an integer
    ``count``, their total and maximum, and the distinct species names reported.  Copies of
    records count once; species sets are bounded by the species vocabulary."""
    shaped = distinct_records(counted(readings, *RECORD_KEY, decode_utf8("key").alias("record_key"), utc_day().alias("day")))
    return shaped.groupBy("record_key", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("_count").alias("total_count"),
        F.max("_count").alias("max_count"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("_species")))).alias("species"),
    )


def pest_pressure(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Per site, local calendar day and species: devices that counted it, their readings and
    the pests in them.  A reading that names several species counts in full under each.

    The same key and payload sent again are one reading, at its earliest time; they are
    compared by a digest, so no payload is shuffled.  Sites are compared in lower case without
    surrounding spaces, and days follow the device's own zone (UTC where it has none)."""
    sent = counted(readings, "key", F.sha2("value", 256).alias("_digest"), "timestamp")
    sent = sent.groupBy("key", "_digest").agg(
        F.min("timestamp").alias("timestamp"), F.first("_count").alias("_count"), F.first("_species").alias("_species")
    )
    places = devices.select("device_id", "device_key", F.lower(F.trim("site")).alias("site"), F.coalesce("zone", F.lit("UTC")).alias("zone"))
    placed = sent.join(places, decode_utf8("key") == F.col("device_key"))
    local = placed.withColumn("_local", F.from_utc_timestamp("timestamp", F.col("zone")))
    named = local.select("site", utc_day("_local").alias("day"), F.explode(F.array_distinct("_species")).alias("species"), "device_id", "_count")
    return named.groupBy("site", "day", "species").agg(
        F.count_distinct("device_id").alias("devices"), F.count(F.lit(1)).alias("readings"), F.sum("_count").alias("pests")
    )


def outbreaks(pressure: DataFrame, factor: int = 3, min_pests: int = 20, days: int = 7) -> DataFrame:
    """Sites where a species' daily count jumps: at least ``min_pests``, and more than
    ``factor`` times the daily average of the ``days`` calendar days before.

    Takes rows of :func:`pest_pressure`; a day without a row counts as 0 pests.  A site's first
    ``days`` days give no warning, as nothing is known of the time before.  Windows hold one
    row per day and species of a site, however many readings there are."""
    day = F.datediff("day", F.lit("1970-01-01").cast("date"))
    before = Window.partitionBy("site", "species").orderBy(day).rangeBetween(-days, -1)
    known = pressure.select(
        "site", "day", "species", "pests", F.coalesce(F.sum("pests").over(before), F.lit(0)).alias("week_pests"),
        F.min("day").over(Window.partitionBy("site")).alias("_first"),
    )
    jump = (F.col("pests") >= min_pests) & (days * F.col("pests") > factor * F.col("week_pests"))
    return known.where(jump & (F.datediff("day", "_first") >= days)).drop("_first")
