"""Alerts delivered to two outputs, each exactly once: the search index and the Notices table.

The index takes documents by id, so writing a batch again changes nothing.  A relational table
has no such key.  A batch's notices are therefore first written to a ledger, with the ids that
they will have and the alert that each comes from.  Then those of them that the table does not
hold yet are appended.  A batch that runs again finds its ledger complete and appends only what
is missing, wherever the run before it died."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from msgflow.operators.records import DEFAULT_INDEX, DEFAULT_T0_MILLIS
from msgflow.sinks.keyed import list_numbered
from msgflow.sinks.relational import with_dense_ids
from msgflow.sinks.search import SearchIndexSink
from msgflow.streaming.pipeline import ingest_stream

NOTICE = ["device_id", "type", "contents", "is_readed", "created_at"]


def alert_notices(docs: DataFrame) -> DataFrame:
    """Unread notices for documents of the ingest job, each with its doc_id."""
    return docs.select(
        "doc_id", F.lit(None).cast("int").alias("device_id"), F.lit(None).cast("string").alias("type"),
        F.col("payload").alias("contents"), F.lit(False).alias("is_readed"), F.lit(None).cast("date").alias("created_at"),
    )


class LedgerAppend:
    """``foreachBatch`` writer that appends notices to ``target`` once, whatever is run again.

    ``target`` takes rows with their ids (a ``ParquetTableTarget`` without id column, or a
    ``JdbcTarget``).  While it runs, nothing else may add rows to the table.  Errors of the
    database end the batch and reach the caller of the stream."""

    def __init__(self, target, ledger: str):
        self.target = target
        self.ledger = ledger.rstrip("/")

    def __call__(self, docs: DataFrame, batch_id: int) -> None:
        spark, path = docs.sparkSession, f"{self.ledger}/b{int(batch_id)}"
        if batch_id not in list_numbered(spark, self.ledger, "b"):
            highest = self.target.read(spark).agg(F.max("id")).first()[0] or 0
            rows = alert_notices(docs).persist()
            try:
                with_dense_ids(rows, highest).write.mode("overwrite").parquet(path)
            finally:
                rows.unpersist()
        planned = spark.read.parquet(path)
        first = planned.agg(F.min("id")).first()[0]
        if first is None:
            return
        there = self.target.read(spark).where(F.col("id") >= first).select("id")
        self.target.append(planned.join(there, "id", "left_anti").select("id", *NOTICE))

    def origins(self, spark: SparkSession) -> DataFrame:
        """Which alert each notice came from: id and doc_id."""
        if not list_numbered(spark, self.ledger, "b"):
            return spark.createDataFrame([], "id bigint, doc_id string")
        return spark.read.parquet(f"{self.ledger}/b*").select("id", "doc_id")


class AlertDelivery:
    """The job that delivers a topic's alerts to ``target`` and to ``index`` of ``backend``, with
    its checkpoint and ledger under ``work``.  Given the same folder, it continues."""

    def __init__(self, work: str, target, backend, topic: str = "farm.alerts", index: str = DEFAULT_INDEX,
                 t0_millis: int = DEFAULT_T0_MILLIS):
        self.work, self.target, self.backend = work.rstrip("/"), target, backend
        self.topic, self.index, self.t0_millis = topic, index, t0_millis
        self.notices = LedgerAppend(target, f"{self.work}/ledger")

    def start(self, stream: DataFrame, interval: str = "1 second", dedup_delay: str | None = None, after=()) -> StreamingQuery:
        """``after`` are further outputs, written once a batch's notices are."""
        sinks = [SearchIndexSink(self.backend, self.index), self.notices, *after]
        return ingest_stream(stream, self.topic, sinks, f"{self.work}/checkpoint", None, self.t0_millis,
                             trigger=interval, dedup_delay=dedup_delay)

    def delivered(self, spark: SparkSession) -> DataFrame:
        """Each alert as both outputs hold it: doc_id, notice_id, contents and doc (null where
        the payload is no JSON value and so was not indexed)."""
        notices = self.target.read(spark).select("id", "contents").join(self.notices.origins(spark), "id")
        docs = self.backend.read(spark, self.index).select("doc_id", "doc")
        return notices.join(docs, "doc_id", "left").select("doc_id", F.col("id").alias("notice_id"), "contents", "doc")
