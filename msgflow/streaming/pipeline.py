"""The ingest job: records -> decode -> stamp -> envelope -> sinks, one micro-batch at a
time.

The record stream is declared once; each micro-batch is handed to ``foreachBatch``:
the preview takes the first values straight from the batch, then the documents are
built with a projection prepared once per job and written to the sinks in order (the
index and any others; persisted only when several sinks read them).  The same
projection runs on a bounded DataFrame for backfills, so live streams and backfills
share every transform.

Progress lives in the checkpoint: a restarted query continues after the last
committed batch, and a batch that failed half-way is replayed with the same batch id,
which the sinks use to overwrite rather than duplicate.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from msgflow.operators.records import BATCH_TS, DEFAULT_T0_MILLIS, document_columns, stamp_text
from msgflow.functions.timefmt import DEFAULT_ZONE
from msgflow.sources.records import RECORD_KEY, subscribe

Sink = Callable[[DataFrame, int], None]


def trigger_options(trigger: str | None) -> dict:
    """``"1 second"`` style intervals, ``"available_now"`` (drain the backlog in
    rate-limited batches, then stop) or ``"once"``."""
    if trigger in (None, "available_now"):
        return {"availableNow": True}
    if trigger == "once":
        return {"once": True}
    return {"processingTime": trigger}


def resolve_start_offsets(spark: SparkSession, records: DataFrame, topic: str, start: str, instant, store: str) -> DataFrame | None:
    """Per-partition start offsets for ``latest``, resolved once and kept at ``store``
    (beside the checkpoint) so a restart does not move the start forward and skip
    what arrived while the job was down.  ``earliest`` needs no table."""
    if start == "earliest":
        return None
    if start != "latest":
        raise ValueError("start must be 'earliest' or 'latest'")
    from msgflow.operators.consumers import ends_at

    path = store.rstrip("/") + "/start_offsets"
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    if not jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path):
        ends_at(subscribe(records, topic), instant).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def admitted(stream: DataFrame, starts: DataFrame | None) -> DataFrame:
    """Records at or after their partition's start offset.  The start table has one
    row per partition of the topic, so broadcasting it is bounded by the topic's
    partition count, not by the data."""
    if starts is None:
        return stream
    return stream.join(F.broadcast(starts), "partition").filter(F.col("offset") >= F.col("start_offset")).drop(
        "start_offset"
    )


def dedup_replayed(stream: DataFrame, delay: str | None) -> DataFrame:
    """Drop repeated rows of a replay dump (same topic, partition, offset).  State is
    kept for ``delay`` of event time, bounded by the watermark; a live broker source
    needs no de-duplication (pass ``None``)."""
    if not delay:
        return stream
    return stream.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(RECORD_KEY)


class IngestBatch:
    """The per-batch work of the ingest job: preview the raw values, build documents
    and fan them out to the sinks in order.

    The preview reads only the first values of the batch (``take``), straight from the
    batch.  If it answers False, it has searched the whole batch and found no record, so
    the sinks get an empty batch and do not search it again.  Documents are persisted only
    when several sinks read them.  The document projection is built once per job and
    reused for every batch; with the job-start stamp its text is evaluated once and
    carried as a literal."""

    def __init__(self, sinks: Sequence[Sink], t0_millis: int = DEFAULT_T0_MILLIS, zone: str = DEFAULT_ZONE,
                 mode: str = "job_start", preview: Callable[[DataFrame, int], bool | None] | None = None):
        self.sinks = list(sinks)
        self.preview = preview
        self.t0_millis = t0_millis
        self.zone = zone
        self.mode = mode
        self._columns = None
        self._preview_column = None

    def _projection(self, spark):
        if self._columns is None:
            stamp = None
            if self.mode == "job_start":
                text = spark.range(1).select(stamp_text("job_start", self.t0_millis, self.zone)).first()[0]
                stamp = F.lit(text)
            self._columns = document_columns(self.t0_millis, self.zone, self.mode, stamp=stamp)
        return self._columns

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.preview is not None:
            if self._preview_column is None:
                self._preview_column = F.make_valid_utf8(F.col("value").cast("string")).alias("payload")
            if self.preview(batch.select(self._preview_column), batch_id) is False:
                batch = batch.limit(0)
        docs = batch.select(*self._projection(batch.sparkSession))
        if self.mode == "batch":
            docs = docs.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        shared = len(self.sinks) > 1
        if shared:
            docs.persist()
        try:
            for sink in self.sinks:
                sink(docs, batch_id)
        finally:
            if shared:
                docs.unpersist()


def start_stream(
    stream: DataFrame,
    batch_fn: Sink,
    checkpoint: str,
    trigger: str | None = "1 second",
    query_name: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start ``batch_fn`` over ``stream`` with a checkpoint; returns the running query.
    ``awaitTermination`` on it raises the stream's failure to the caller."""
    writer = stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
    writer = writer.outputMode(output_mode).trigger(**trigger_options(trigger))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


class DroppedRecords:
    """Adds up the records that a query dropped because they came too late for its watermark.

    Spark drops them without an error and keeps the reports of the last 100 batches only
    (``spark.sql.streaming.numRecentProgressUpdates``), so reports are collected while the
    query runs.  Batches whose report was missed count as an error as well."""

    def __init__(self, query: StreamingQuery):
        self.query = query
        self.reports: dict[tuple[int, str], int] = {}

    def collect(self) -> None:
        for progress in self.query.recentProgress:
            dropped = sum(op.numRowsDroppedByWatermark for op in progress.stateOperators)
            self.reports[progress.batchId, progress.timestamp] = dropped

    def check(self) -> None:
        self.collect()
        name = self.query.name or self.query.id
        if late := sum(self.reports.values()):
            raise RuntimeError(f"stream {name} dropped {late} records behind its watermark")
        batches = {batch for batch, _ in self.reports}
        if batches and len(batches) <= max(batches) - min(batches):
            raise RuntimeError(f"stream {name} gave no report of some batches, which may have dropped records")


def run_to_end(query: StreamingQuery, timeout_seconds: float | None = None) -> StreamingQuery:
    """Wait for a bounded (available-now) query; re-raise its failure.

    Also fails when records came too late for the watermark: files of a replay must then be
    read in record-time order, or with a longer delay."""
    dropped = DroppedRecords(query)
    deadline = None if timeout_seconds is None else time.monotonic() + timeout_seconds
    while not query.awaitTermination(1):
        dropped.collect()
        if deadline is not None and time.monotonic() > deadline:
            query.stop()
            raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_seconds}s")
    if query.exception() is not None:
        raise query.exception()
    dropped.check()
    return query


def run_for(query: StreamingQuery, seconds: float) -> StreamingQuery:
    """Let an interval-triggered query run for ``seconds``, then stop it cleanly;
    re-raise its failure if it failed meanwhile, or if it dropped late records."""
    dropped = DroppedRecords(query)
    end = time.monotonic() + seconds
    while (left := end - time.monotonic()) > 0 and not query.awaitTermination(min(1.0, left)):
        dropped.collect()
    if query.exception() is not None:
        raise query.exception()
    query.stop()
    dropped.check()
    return query


def run_until_idle(query: StreamingQuery) -> StreamingQuery:
    """Let an interval-triggered query process all that has arrived, then stop it cleanly;
    re-raise its failure, or fail if it dropped late records."""
    dropped = DroppedRecords(query)
    with ThreadPoolExecutor(1) as pool:
        arrived = pool.submit(query.processAllAvailable)
        while not wait([arrived], timeout=1).done:
            dropped.collect()
        arrived.result()
    query.stop()
    dropped.check()
    return query


def ingest_stream(
    stream: DataFrame,
    topic: str,
    sinks: Sequence[Sink],
    checkpoint: str,
    starts: DataFrame | None = None,
    t0_millis: int = DEFAULT_T0_MILLIS,
    zone: str = DEFAULT_ZONE,
    mode: str = "job_start",
    trigger: str | None = "1 second",
    dedup_delay: str | None = None,
    preview: Sink | None = None,
) -> StreamingQuery:
    """Start the ingest job over a record stream (Kafka or a replay folder).  The
    preview, when given, runs first in every batch, then the sinks in order."""
    records = dedup_replayed(admitted(subscribe(stream, topic), starts), dedup_delay)
    if mode == "batch":
        # In a streaming plan Spark evaluates current_timestamp() as the micro-batch's
        # own timestamp, kept in the offset log, so a replayed batch gets the same one.
        records = records.withColumn(BATCH_TS, F.current_timestamp())
    batch_fn = IngestBatch(sinks, t0_millis, zone, mode, preview=preview)
    return start_stream(records, batch_fn, checkpoint, trigger, query_name=None)
