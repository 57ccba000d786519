"""Readings by the site and local calendar day of the device that sent them: degree days, and
counts far out of line with the rest of the site."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from msgflow.operators.readings import utc_day
from msgflow.operators.typed import typed_readings
from msgflow.sources.records import distinct_records


def placed(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Readings of registered devices with device_id, site (lower case, without surrounding
    spaces) and day in the device's zone (UTC where it has none).  A reading whose key belongs
    to several devices counts for each."""
    places = devices.select(
        "device_id", F.col("device_key").alias("record_key"), F.lower(F.trim("site")).alias("site"), F.coalesce("zone", F.lit("UTC")).alias("_zone")
    )
    local = readings.join(places, "record_key").withColumn("_local", F.from_utc_timestamp("ts", F.col("_zone")))
    return local.withColumn("day", utc_day("_local")).drop("_zone", "_local")


def degree_days(readings: DataFrame, devices: DataFrame, base: float = 10.0) -> DataFrame:
    """Per site and day: lowest and highest ``temp_c``, the degree days that their mean is above
    ``base``, and the site's total so far.  Days without readings have no row and add nothing.

    Copies of records change no extreme, so they need not be removed first.  The running total
    sees one row per day of a site."""
    measured = typed_readings(readings).select("record_key", "ts", "temp_c")
    days = placed(measured, devices).groupBy("site", "day").agg(F.min("temp_c").alias("min_temp"), F.max("temp_c").alias("max_temp"))
    # Days without a temperature go only here: a filter on the readings would parse each payload again.
    days = days.where("min_temp IS NOT NULL")
    days = days.withColumn("degree_days", F.greatest((F.col("min_temp") + F.col("max_temp")) / 2 - F.lit(float(base)), F.lit(0.0)))
    return days.withColumn("total_degree_days", F.sum("degree_days").over(Window.partitionBy("site").orderBy("day")))


def implausible_counts(readings: DataFrame, devices: DataFrame, factor: float = 10) -> DataFrame:
    """Readings whose ``count`` is further from the median of their site's day than ``factor``
    times the spread, the median of those distances (taken as 1 where it is less).

    Medians are exact.  They are taken over one row per distinct count of a site's day with its
    frequency, so a busy site costs no more than its range of counts; only the counts found
    implausible go back to the readings."""
    counted = typed_readings(readings).where("count IS NOT NULL").select("topic", "partition", "offset", "record_key", "ts", "count")
    sent = placed(distinct_records(counted), devices)
    group = Window.partitionBy("site", "day")
    tally = sent.groupBy("site", "day", "count").agg(F.count(F.lit(1)).alias("_n"))
    tally = tally.withColumn("median", F.percentile("count", F.lit(0.5), F.col("_n")).over(group))
    tally = tally.withColumn("_off", F.abs(F.col("count") - F.col("median")))
    tally = tally.withColumn("spread", F.percentile("_off", F.lit(0.5), F.col("_n")).over(group))
    odd = tally.where(F.col("_off") > F.lit(float(factor)) * F.greatest("spread", F.lit(1.0)))
    s, o = sent.alias("s"), odd.alias("o")
    same = F.col("s.site").eqNullSafe(F.col("o.site")) & (F.col("s.day") == F.col("o.day")) & (F.col("s.count") == F.col("o.count"))
    return s.join(o, same).select(
        "s.device_id", F.col("s.partition").alias("partition_id"), F.col("s.offset").alias("record_offset"), "s.site", "s.day", "s.count",
        "o.median", "o.spread",
    )
