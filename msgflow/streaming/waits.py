"""What does not come: documents without a reply, and devices that fall silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msgflow.functions.ids import stable_doc_id
from msgflow.functions.text import decode_utf8
from msgflow.sinks.keyed import KeyedTable, list_numbered
from msgflow.streaming.pipeline import run_to_end


def _answered_in_time(wait: str):
    return F.expr(f"reply_id = doc_id AND responded_at >= ts AND responded_at <= ts + INTERVAL {wait}")


def sent_documents(records: DataFrame) -> DataFrame:
    """The document of each record: doc_id and ts, when it was due to be sent."""
    return records.select(stable_doc_id("topic", "partition", "offset").alias("doc_id"), F.col("timestamp").alias("ts"))


def replies(results: DataFrame) -> DataFrame:
    return results.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("reply_id"), "responded_at")


def unanswered_stream(records: DataFrame, results: DataFrame, wait: str = "1 minute", lateness: str = "4 days") -> DataFrame:
    """Documents that got no reply within ``wait``, from a stream of records and one of the
    index's responses.  Any response counts as a reply.  A document is reported once neither
    stream can bring a reply in time any more, both being at most ``lateness`` behind."""
    sent = sent_documents(records).withWatermark("ts", lateness)
    got = replies(results).withWatermark("responded_at", lateness)
    return sent.join(got, _answered_in_time(wait), "leftOuter").where("reply_id IS NULL").select("doc_id", "ts")


def unanswered_until_end(streams: tuple[DataFrame, DataFrame], tables: tuple[DataFrame, DataFrame], work: str,
                         wait: str = "1 minute", lateness: str = "4 days") -> DataFrame:
    """Unanswered documents of two streams that end: records and responses, given as streams
    and, for the waits still open at their end, as tables.

    What the streams settle is published under ``work`` as they run.  Their watermark stops
    ``lateness`` before the end, so the documents after it are settled in one last step."""
    spark = tables[0].sparkSession
    published = unanswered_stream(*streams, wait, lateness)
    query = published.writeStream.format("parquet").option("path", f"{work}/unanswered")
    query = query.option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start()
    run_to_end(query)
    ends = [table.agg(F.max(time)).first()[0] for table, time in zip(tables, ("timestamp", "responded_at"))]
    settled = min((end for end in ends if end is not None), default=None)
    # A little more than the open waits: what was published before is the same and counts once.
    open_ = sent_documents(tables[0])
    if None not in ends:
        open_ = open_.where(F.col("ts") >= F.lit(settled) - F.expr(f"INTERVAL {lateness}") - F.expr(f"INTERVAL {wait}") * 2)
    last = open_.join(replies(tables[1]), _answered_in_time(wait), "left_anti")
    return spark.read.schema("doc_id string, ts timestamp").parquet(f"{work}/unanswered").union(last).dropDuplicates(["doc_id"])


class SilenceAlarms:
    """Alarms for registered devices that have sent nothing for ``hours``.

    The stream is reduced to the first and last time each key sent in every clock hour, which
    late records can only widen; ``hourly`` does that, and each batch hands its changed hours to
    this ``foreachBatch`` writer.  Silences lie between hours, so they follow from those rows
    alone, a few hundred per device and month, in whatever order records arrive.

    Every batch compares the silences known then with those known before, and writes what
    changed: alarms ``raised``, ``cleared`` by a later record, or ``withdrawn`` because a late
    record shows that there was no silence."""

    def __init__(self, devices: DataFrame, work: str, hours: int = 24):
        self.devices, self.work, self.silence = devices, work.rstrip("/"), F.expr(f"INTERVAL {int(hours)} HOURS")
        self.sent = KeyedTable(f"{self.work}/hours", ["record_key", "hour"],
                               schema="record_key string, hour timestamp, first_ts timestamp, last_ts timestamp")

    @staticmethod
    def hourly(stream: DataFrame, lateness: str = "4 days") -> DataFrame:
        """To be run in update mode."""
        keyed = stream.withWatermark("timestamp", lateness).withColumn("record_key", decode_utf8("key"))
        hours = keyed.groupBy("record_key", F.window("timestamp", "1 hour")).agg(
            F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
        return hours.select("record_key", F.col("window.start").alias("hour"), "first_ts", "last_ts")

    def __call__(self, hours: DataFrame, batch_id: int) -> None:
        spark = hours.sparkSession
        self.sent.write(hours, batch_id)
        before = [b for b in list_numbered(spark, f"{self.work}/silences", "b") if b < batch_id]
        self.silences(spark).write.mode("overwrite").parquet(f"{self.work}/silences/b{int(batch_id)}")
        now = spark.read.parquet(f"{self.work}/silences/b{int(batch_id)}")
        known = spark.read.parquet(f"{self.work}/silences/b{before[-1]}") if before else now.limit(0)
        both = now.alias("n").join(known.alias("k"), ["device_id", "last_ts"], "full")
        event = (
            F.when(F.col("n.alarm_at").isNull(), "withdrawn")
            .when(F.col("k.alarm_at").isNull(), "raised")
            .when(F.col("n.cleared_at").isNotNull() & F.col("k.cleared_at").isNull(), "cleared")
        )
        changes = both.select("device_id", "last_ts", event.alias("event")).where("event IS NOT NULL")
        changes.write.mode("overwrite").parquet(f"{self.work}/events/b{int(batch_id)}")

    def silences(self, spark: SparkSession) -> DataFrame:
        """All silences so far: device_id, last_ts, alarm_at, and cleared_at (null while it lasts)."""
        hours = self.sent.read(spark)
        now = hours.agg(F.max("last_ts")).first()[0]
        following = F.lead("first_ts").over(Window.partitionBy("record_key").orderBy("hour"))
        gaps = hours.where("record_key IS NOT NULL").select(
            "record_key", "last_ts", (F.col("last_ts") + self.silence).alias("alarm_at"), following.alias("cleared_at")
        )
        gaps = gaps.where((F.col("alarm_at") <= F.lit(now)) & (F.col("cleared_at").isNull() | (F.col("cleared_at") > F.col("alarm_at"))))
        known = self.devices.select("device_id", F.col("device_key").alias("record_key"), "retired_at")
        alarmed = gaps.join(known, "record_key").where("retired_at IS NULL OR retired_at > alarm_at")
        return alarmed.select("device_id", "last_ts", "alarm_at", "cleared_at")

    def events(self, spark: SparkSession) -> DataFrame:
        """What each batch changed: device_id, last_ts and event."""
        return spark.read.parquet(f"{self.work}/events/b*")
