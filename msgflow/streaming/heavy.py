"""Heavy keys over a stream with bounded memory: a mergeable Misra-Gries summary of
``k`` counters per topic, maintained batch by batch.

Each micro-batch counts its keys (combined map-side), adds the previous summary's
counters, and subtracts the (k+1)-th largest count of its topic, keeping only
positive counters (at most k per topic).  An estimate undercounts a key by at most
N/(k+1), N being the topic's keyed records so far, and never overcounts; the summary
stored per batch stays at k rows per topic however long the stream runs.  Everything
is DataFrame work: the (k+1)-th count comes from per-bucket top lists, so no task sorts
all keys of a topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msgflow.functions.text import decode_utf8
from msgflow.sinks.keyed import list_numbered


def _kth_largest(counts: DataFrame, k: int, fan_out: int) -> DataFrame:
    """Per topic, the k-th largest ``c`` (null when the topic has fewer counters)."""
    order = F.desc("c")
    bucket = F.pmod(F.xxhash64("key"), F.lit(int(fan_out)))
    top = (
        counts.withColumn("_b", bucket)
        .withColumn("_r", F.row_number().over(Window.partitionBy("topic", "_b").orderBy(order, "key")))
        .filter(F.col("_r") <= k)
        .withColumn("_r", F.row_number().over(Window.partitionBy("topic").orderBy(order, "key")))
    )
    return top.filter(F.col("_r") == k).select("topic", F.col("c").alias("_cut"))


class HeavyKeySummary:
    """``foreachBatch`` writer keeping the summary under ``root/b<batch>`` (a replayed
    batch rebuilds its own folder from the previous batch's summary)."""

    def __init__(self, root: str, k: int = 1000, fan_out: int = 64):
        self.root = root.rstrip("/")
        self.k = int(k)
        self.fan_out = int(fan_out)

    def _previous(self, spark: SparkSession, before: int | None):
        done = [b for b in list_numbered(spark, self.root, "b") if before is None or b < before]
        if not done:
            return None, None
        last = f"{self.root}/b{done[-1]}"
        return spark.read.parquet(f"{last}/counters"), spark.read.parquet(f"{last}/totals")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keyed = batch.filter(F.col("key").isNotNull())
        counts = keyed.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("c"))
        totals = keyed.groupBy("topic").agg(F.count(F.lit(1)).alias("n"))
        prev_counts, prev_totals = self._previous(spark, batch_id)
        if prev_counts is not None:
            counts = counts.unionByName(prev_counts).groupBy("topic", "key").agg(F.sum("c").alias("c"))
            totals = totals.unionByName(prev_totals).groupBy("topic").agg(F.sum("n").alias("n"))
        counts = counts.persist()
        try:
            cut = _kth_largest(counts, self.k + 1, self.fan_out)
            reduced = (
                counts.join(cut, "topic", "left")
                .select("topic", "key", (F.col("c") - F.coalesce("_cut", F.lit(0))).alias("c"))
                .filter(F.col("c") > 0)
            )
            folder = f"{self.root}/b{int(batch_id)}"
            reduced.write.mode("overwrite").parquet(f"{folder}/counters")
            totals.write.mode("overwrite").parquet(f"{folder}/totals")
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
            fs = hadoop_path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
            fs.create(hadoop_path(f"{folder}/_SUCCESS")).close()
        finally:
            counts.unpersist()

    def heavy(self, spark: SparkSession, support: float = 0.02) -> DataFrame:
        """Keys whose estimate reaches ``support - 1/(k+1)`` of their topic's keyed
        records: every key at or above ``support`` is included, and with k >= 100 no
        key below half of ``support`` is."""
        counters, totals = self._previous(spark, None)
        if counters is None:
            return spark.createDataFrame([], "topic string, record_key string, est_records bigint, topic_records bigint")
        slack = 1.0 / (self.k + 1)
        return (
            counters.join(totals, "topic")
            .filter(F.col("c") >= F.col("n") * F.lit(float(support) - slack))
            .select(
                "topic",
                decode_utf8("key").alias("record_key"),
                F.col("c").cast("long").alias("est_records"),
                F.col("n").cast("long").alias("topic_records"),
            )
        )
