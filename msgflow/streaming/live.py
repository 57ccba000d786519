"""The live ingest job: index valid records, quarantine the rest, publish progress.

Each micro-batch is previewed, its valid documents go to the index, and every record that
was not indexed goes to a quarantine table with the reason: its payload is no single JSON
value, or the index refused the document.  Only after both outputs are written does the job
publish the batch's offsets, so published progress never runs ahead of them.

All that a batch writes lies in a folder of its own number or has an id of its own, so a
batch that is run again after a stop or a crash replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from msgflow.operators.consumers import ends_at, partition_bounds
from msgflow.operators.records import DEFAULT_INDEX, DEFAULT_T0_MILLIS
from msgflow.sinks.keyed import list_numbered
from msgflow.sinks.preview import BatchPreview
from msgflow.sinks.quarantine import QuarantineSink, RejectedItems
from msgflow.sinks.search import SearchIndexSink
from msgflow.sources.records import subscribe
from msgflow.streaming.pipeline import ingest_stream

PROGRESS = "topic string, partition_id int, committed_offset bigint, indexed bigint, quarantined bigint, commit_time timestamp"
STARTS = "partition int, start_offset bigint"


class LiveIngest:
    """The job of consumer group ``group`` on one ``topic``, with all it keeps under ``work``:
    checkpoint, start offsets, quarantine and progress.  Given the same folder again, it
    continues where it stopped.  ``backend`` is the search index to write to."""

    def __init__(self, work: str, topic: str, backend, index: str = DEFAULT_INDEX, group: str = "spark_id",
                 t0_millis: int = DEFAULT_T0_MILLIS, preview_rows: int = 10):
        self.work = work.rstrip("/")
        self.topic = topic
        self.group = group
        self.t0_millis = t0_millis
        self.preview = BatchPreview(preview_rows)
        self.refused = RejectedItems(f"{self.work}/refused")
        self.quarantine = QuarantineSink(f"{self.work}/quarantine")
        self.index = SearchIndexSink(backend, index, on_responses=self.refused)

    def resolve_starts(self, log: DataFrame, start: str = "latest", instant=None) -> DataFrame:
        """Where reading begins in each partition of ``log``: at its smallest offset
        (``earliest``) or at its end as of ``instant`` (``latest``).  Resolved by the first run
        and kept, so that a restart does not skip what arrived while the job was down."""
        spark = log.sparkSession
        if not list_numbered(spark, self.work, "starts_"):
            topic = subscribe(log, self.topic)
            if start == "earliest":
                starts = partition_bounds(topic).select("partition", F.col("min_offset").alias("start_offset"))
            elif start == "latest":
                starts = ends_at(topic, F.current_timestamp() if instant is None else instant)
            else:
                raise ValueError("start must be 'earliest' or 'latest'")
            starts.write.mode("overwrite").parquet(f"{self.work}/starts_0")
        return spark.read.parquet(f"{self.work}/starts_0")

    def start(self, stream: DataFrame, starts: DataFrame | None = None, interval: str = "1 second",
              dedup_delay: str | None = None) -> StreamingQuery:
        """Start the job on a record stream.  ``starts`` is needed for replayed logs only: a
        broker is told where to begin by its options.  ``awaitTermination`` on the returned
        query raises the job's failure."""
        return ingest_stream(stream, self.topic, [self], f"{self.work}/checkpoint", starts, self.t0_millis,
                             trigger=interval, dedup_delay=dedup_delay, preview=self.preview)

    def __call__(self, docs: DataFrame, batch_id: int) -> None:
        """Write the outputs of one batch of documents, then publish its offsets."""
        docs = docs.persist()
        try:
            self.index(docs, batch_id)
            refused = self.refused.of_batch(docs.sparkSession, batch_id).select(
                "doc_id", F.concat(F.lit("refused by the index: "), F.coalesce("error_type", F.col("status").cast("string"))).alias("refusal")
            )
            judged = docs.join(refused, "doc_id", "left").withColumn("reason", F.coalesce("reason", "refusal"))
            judged = judged.withColumn("accepted", F.col("reason").isNull())
            self.quarantine(judged, batch_id)
            progress = judged.groupBy("topic", "partition_id").agg(
                (F.max("record_offset") + 1).alias("committed_offset"),
                F.count_if("accepted").alias("indexed"),
                F.count_if(~F.col("accepted")).alias("quarantined"),
            )
            progress = progress.withColumn("commit_time", F.current_timestamp())
            progress.write.mode("overwrite").parquet(f"{self.work}/progress/b{int(batch_id)}")
        finally:
            docs.unpersist()

    def _progress(self, spark: SparkSession) -> DataFrame:
        if not list_numbered(spark, f"{self.work}/progress", "b"):
            return spark.createDataFrame([], PROGRESS)
        return spark.read.schema(PROGRESS).parquet(f"{self.work}/progress/b*")

    def report(self, spark: SparkSession) -> DataFrame:
        """One row per partition: group_id, topic, partition_id, start_offset,
        committed_offset (the next to read), and the records indexed and quarantined."""
        done = self._progress(spark).groupBy("partition_id").agg(
            F.max("committed_offset").alias("committed_offset"), F.sum("indexed").alias("indexed"), F.sum("quarantined").alias("quarantined")
        )
        starts = spark.createDataFrame([], STARTS)
        if list_numbered(spark, self.work, "starts_"):
            starts = spark.read.parquet(f"{self.work}/starts_0")
        both = starts.withColumnRenamed("partition", "partition_id").join(done, "partition_id", "full")
        count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
        return both.select(
            F.lit(self.group).alias("group_id"), F.lit(self.topic).alias("topic"), "partition_id", "start_offset",
            F.coalesce("committed_offset", "start_offset").alias("committed_offset"), count("indexed"), count("quarantined"),
        )

    def commits(self, spark: SparkSession) -> DataFrame:
        """The job's progress as a log of committed offsets, for the lag and rewind audits: one
        commit per batch and partition, and the start of partitions that gave nothing yet."""
        names = ["group_id", "topic", "partition", "committed_offset", "commit_time", "metadata"]
        shape = lambda df, time: df.select(
            F.lit(self.group).alias("group_id"), "topic", F.col("partition_id").alias("partition"), "committed_offset",
            time.alias("commit_time"), F.lit(None).cast("string").alias("metadata"),
        )
        idle = self.report(spark).where("indexed + quarantined = 0")
        return shape(self._progress(spark), F.col("commit_time")).unionByName(shape(idle, F.current_timestamp())).select(names)
