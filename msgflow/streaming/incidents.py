"""Alerts joined into incidents while they stream in, so that users are told once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msgflow.functions.jsonfn import single_json_value
from msgflow.functions.text import decode_utf8
from msgflow.sinks.keyed import list_numbered
from msgflow.sources.records import RECORD_KEY

MINUTE = 60_000_000
DAY = 1440 * MINUTE


def alerts(records: DataFrame) -> DataFrame:
    """Records with a key, and the strings ``level`` and ``message`` of their payloads."""
    parsed = records.where("key IS NOT NULL").select(
        *RECORD_KEY, "timestamp", decode_utf8("key").alias("record_key"), single_json_value(decode_utf8("value")).alias("_v")
    )

    def text(name: str) -> Column:
        member = F.try_variant_get("_v", f"$.d.{name}", "variant")
        return F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get("_v", f"$.d.{name}", "string")).alias(name)

    return parsed.select(*RECORD_KEY, "timestamp", "record_key", text("level"), text("message"))


class IncidentLog:
    """``foreachBatch`` writer: a key's alerts less than ``gap_minutes`` apart are one incident.

    Every batch joins its alerts with the incidents that were still open and writes the outcome
    to a folder of its own, which a replayed batch overwrites.  An incident is settled once no
    alert that is at most ``lateness_days`` late can reach it; only open ones are carried on, so
    a batch costs the same however long the job has run.  Late alerts may extend an incident or
    join two, so the result does not depend on how the stream was cut into batches.

    Alerts of one key in the same ``gap_minutes`` of the clock always belong together.  They are
    summed up first, which leaves a busy key a few hundred rows."""

    schema = "record_key string, started_at timestamp, ended_at timestamp, alerts bigint, levels array<string>, messages array<string>"

    def __init__(self, root: str, gap_minutes: int = 15, lateness_days: int = 4):
        self.root, self.gap, self.lateness = root.rstrip("/"), gap_minutes * MINUTE, lateness_days * DAY

    def _summed(self, batch: DataFrame) -> DataFrame:
        slot = F.floor(F.unix_micros("timestamp") / F.lit(self.gap))
        return batch.groupBy("record_key", slot.alias("_slot")).agg(
            F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"), F.count(F.lit(1)).alias("alerts"),
            F.collect_set("level").alias("levels"), F.collect_set("message").alias("messages"),
        ).drop("_slot")

    def _joined(self, parts: DataFrame) -> DataFrame:
        line = Window.partitionBy("record_key").orderBy("started_at", "ended_at")
        last = F.max("ended_at").over(line.rowsBetween(Window.unboundedPreceding, -1))
        starts = last.isNull() | (F.unix_micros("started_at") - F.unix_micros(last) >= self.gap)
        numbered = parts.withColumn("_starts", starts.cast("int")).withColumn(
            "_no", F.sum("_starts").over(line.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        )
        return numbered.groupBy("record_key", "_no").agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("alerts").alias("alerts"),
            *[F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("levels", "messages")],
        ).drop("_no")

    def _read(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(f"{self.schema}, batch bigint, settled boolean").option("basePath", self.root).parquet(path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parts = self._summed(batch)
        before = [b for b in list_numbered(spark, self.root, "batch=") if b < batch_id]
        if before:
            open_ = self._read(spark, f"{self.root}/batch={before[-1]}").where("NOT settled")
            parts = parts.unionByName(open_.drop("batch", "settled"))
        parts = parts.persist()
        try:
            newest = parts.agg(F.max(F.unix_micros("ended_at"))).first()[0] or 0
            settled = F.unix_micros("ended_at") + self.gap < newest - self.lateness
            incidents = self._joined(parts).withColumn("settled", settled)
            incidents.write.mode("overwrite").partitionBy("settled").parquet(f"{self.root}/batch={int(batch_id)}")
        finally:
            parts.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """All incidents so far, open ones included."""
        batches = list_numbered(spark, self.root, "batch=")
        if not batches:
            return spark.createDataFrame([], self.schema)
        rows = self._read(spark, self.root).where(F.col("batch") <= batches[-1])
        return rows.where(F.col("settled") | (F.col("batch") == batches[-1])).drop("batch", "settled")
