"""The ingest job and its variants: live stream, backfill, validation with quarantine,
index writes, per-batch preview, file output, trigger accounting, window counts and
device state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.operators.records import DEFAULT_INDEX, DEFAULT_T0_MILLIS, documents
from msgflow.plans.common import distinct, instant_literal, record_stream, records, run_dir, table
from msgflow.plans.records import DEFAULT_START_INSTANT, DEFAULT_TOPIC, REPLAY_DEDUP_DELAY
from msgflow.sinks.files import DocumentFileSink
from msgflow.sinks.keyed import KeyedTable
from msgflow.sinks.preview import BatchPreview
from msgflow.sinks.quarantine import QuarantineSink
from msgflow.sinks.search import DirectoryIndex, SearchIndexSink
from msgflow.sources.records import subscribe
from msgflow.streaming.aggregations import hourly_key_counts, topic_windows
from msgflow.streaming.incidents import IncidentLog, alerts
from msgflow.streaming.live import LiveIngest
from msgflow.streaming.pipeline import (
    dedup_replayed,
    ingest_stream,
    resolve_start_offsets,
    run_for,
    run_to_end,
    run_until_idle,
    start_stream,
)
from msgflow.streaming.state import DeviceStateMerge
from msgflow.streaming.waits import SilenceAlarms, unanswered_until_end


class PreviewLog:
    """Collects (batch_id, batch_rows, shown_rows, has_more) per batch on the driver:
    one small row per batch, never batch data."""

    def __init__(self):
        self.rows: list[tuple[int, int, int, bool]] = []

    def __call__(self, batch_id, batch_rows, shown_rows, has_more):
        self.rows = [r for r in self.rows if r[0] != batch_id] + [(batch_id, batch_rows, shown_rows, has_more)]

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            self.rows, "batch_id bigint, batch_rows bigint, shown_rows int, has_more boolean"
        )


def run_ingest(
    spark: SparkSession,
    stream: DataFrame,
    batch_records: DataFrame,
    work: str,
    topic: str = DEFAULT_TOPIC,
    start: str = "latest",
    instant: str = DEFAULT_START_INSTANT,
    t0_millis: int = DEFAULT_T0_MILLIS,
    index: str = DEFAULT_INDEX,
    extra_sinks=(),
    preview: BatchPreview | None = None,
    trigger: str | None = "available_now",
    dedup_delay: str | None = None,
    on_invalid: str = "skip",
):
    """Run the ingest job over ``stream`` with its checkpoint and index under ``work``.
    ``batch_records`` is the same log as a bounded DataFrame, used once to resolve
    ``latest`` start offsets.  Returns (query, index backend)."""
    backend = DirectoryIndex(f"{work}/index")
    starts = resolve_start_offsets(spark, batch_records, topic, start, instant_literal(instant), work)
    sinks = [SearchIndexSink(backend, index, on_invalid=on_invalid), *extra_sinks]
    query = ingest_stream(
        stream, topic, sinks, f"{work}/checkpoint", starts, t0_millis, trigger=trigger, dedup_delay=dedup_delay,
        preview=preview or BatchPreview(10),
    )
    return query, backend


def stream_ingest_to_index(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC, start: str = "latest",
                           instant: str = DEFAULT_START_INSTANT, t0_millis: int = DEFAULT_T0_MILLIS,
                           index: str = DEFAULT_INDEX) -> DataFrame:
    """The whole ingest job over the replayed log, drained once; returns the index."""
    work = run_dir(spark, "stream_ingest_to_index")
    query, backend = run_ingest(spark, record_stream(spark, root), records(spark, root), work, topic, start,
                                instant, t0_millis, index)
    run_to_end(query)
    return backend.read(spark, index).select("doc_id", "doc")


def ingest_pipeline(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC, start: str = "latest",
                    instant: str = DEFAULT_START_INSTANT, t0_millis: int = DEFAULT_T0_MILLIS,
                    index: str = DEFAULT_INDEX) -> DataFrame:
    """The ingest job in splice-everything mode: one source fanned out to the batch
    preview and the index, every admitted record indexed as built, valid JSON or not.
    Returns the index read back."""
    work = run_dir(spark, "ingest_pipeline")
    query, backend = run_ingest(spark, record_stream(spark, root), records(spark, root), work, topic, start,
                                instant, t0_millis, index, on_invalid="pass")
    run_to_end(query)
    return backend.read(spark, index).select("doc_id", "doc")


def live_ingest_job(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC, start: str = "latest",
                    instant: str = DEFAULT_START_INSTANT, t0_millis: int = DEFAULT_T0_MILLIS,
                    index: str = DEFAULT_INDEX, group: str = "spark_id", interval: str = "1 second") -> DataFrame:
    """The live ingest job on the replayed log, stopped once all that had arrived is
    processed.  Returns its progress: per partition where it began, the next offset to read,
    and the records indexed and quarantined.  ``python -m msgflow.live`` runs it on a broker."""
    work = run_dir(spark, "live_ingest_job")
    job = LiveIngest(work, topic, DirectoryIndex(f"{work}/index"), index, group, t0_millis)
    starts = job.resolve_starts(records(spark, root), start, instant_literal(instant))
    run_until_idle(job.start(record_stream(spark, root), starts, interval, REPLAY_DEDUP_DELAY))
    return job.report(spark)


def backfill_topic_to_index(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC,
                            t0_millis: int = DEFAULT_T0_MILLIS, index: str = DEFAULT_INDEX) -> DataFrame:
    """Index a whole topic in one bounded run with the streaming job's transforms.
    Documents are written by id, so running it again leaves the same index."""
    work = run_dir(spark, "backfill_topic_to_index")
    backend = DirectoryIndex(f"{work}/index")
    SearchIndexSink(backend, index)(documents(subscribe(records(spark, root), topic), t0_millis), 0)
    return backend.read(spark, index).select("doc_id", "doc")


def validated_ingest_with_quarantine(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC,
                                     t0_millis: int = DEFAULT_T0_MILLIS, index: str = DEFAULT_INDEX) -> DataFrame:
    """Ingest with validation: accepted payloads to the index, rejected ones to a
    quarantine table with the reason.  Returns each distinct record's outcome, from
    the same documents the two sinks received."""
    work = run_dir(spark, "validated_ingest_with_quarantine")
    backend = DirectoryIndex(f"{work}/index")
    quarantine = QuarantineSink(f"{work}/quarantine")
    docs = documents(subscribe(records(spark, root), topic), t0_millis)
    outcomes = docs.select(
        "doc_id",
        F.when(F.col("accepted"), "indexed").otherwise("quarantined").alias("outcome"),
        "reason",
        "payload",
    ).dropDuplicates(["doc_id"])
    result = f"{work}/outcomes"
    docs = docs.persist()
    try:
        SearchIndexSink(backend, index)(docs, 0)
        quarantine(docs, 0)
        outcomes.write.parquet(result)
    finally:
        docs.unpersist()
    return spark.read.parquet(result)


def search_index_sink(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC, index: str = DEFAULT_INDEX,
                      t0_millis: int = DEFAULT_T0_MILLIS) -> DataFrame:
    """Bulk-write a topic's valid documents and read the index back: one document per id,
    however often a record was written."""
    work = run_dir(spark, "search_index_sink")
    backend = DirectoryIndex(f"{work}/index")
    sink = SearchIndexSink(backend, index)
    docs = documents(subscribe(records(spark, root), topic), t0_millis)
    sink(docs, 0)
    return backend.read(spark, index).select("doc_id", "doc")


def search_index_upsert(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC, index: str = DEFAULT_INDEX,
                        t0_millis: int = DEFAULT_T0_MILLIS) -> DataFrame:
    """Merge a new run's documents into the current index: new documents replace those
    with the same id, all others stay.  The merged index is written and read back."""
    work = run_dir(spark, "search_index_upsert")
    current = table(spark, root, "index_docs").filter(F.col("index_name") == index).select("doc_id", "doc")
    new = documents(distinct(spark, root, topic), t0_millis).filter("accepted").select("doc_id", "doc")
    backend = DirectoryIndex(f"{work}/index")
    backend.write(current, index, 0)
    backend.write(new, index, 1)
    merged = backend.read(spark, index)
    return merged.select("doc_id", "doc", F.when(F.col("batch_id") == 1, "new").otherwise("kept").alias("origin"))


def batch_preview(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC, n: int = 10,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Preview each micro-batch of the topic's stream; returns one row per batch."""
    work = run_dir(spark, "batch_preview")
    log = PreviewLog()
    stream = dedup_replayed(subscribe(record_stream(spark, root, max_files_per_trigger), topic), REPLAY_DEDUP_DELAY)
    preview = BatchPreview(n, record=log)
    q = start_stream(stream.select(F.make_valid_utf8(F.col("value").cast("string")).alias("payload")),
                     preview, f"{work}/checkpoint", "available_now")
    run_to_end(q)
    return log.frame(spark)


def microbatch_trigger(spark: SparkSession, root: str, interval: str = "1 second",
                       max_files_per_trigger: int | None = None, run_seconds: float | None = None) -> DataFrame:
    """Process the replayed log in micro-batches and report records per batch.

    The job triggers every ``interval`` and is stopped cleanly once all that had arrived is
    processed, or after ``run_seconds`` where given.  ``available_now`` drains the backlog
    without waiting between batches and ends by itself."""
    work = run_dir(spark, "microbatch_trigger")
    counts = KeyedTable(f"{work}/batches", ["batch_id"], schema="records bigint, batch_id bigint")

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        counts.write(batch.agg(F.count(F.lit(1)).alias("records")).withColumn("batch_id", F.lit(int(batch_id)).cast("long")), batch_id)

    stream = dedup_replayed(record_stream(spark, root, max_files_per_trigger), REPLAY_DEDUP_DELAY)
    query = start_stream(stream.select("topic", "partition", "offset"), count_batch, f"{work}/checkpoint", interval)
    if interval in ("available_now", "once"):
        run_to_end(query)
    elif run_seconds is not None:
        run_for(query, run_seconds)
    else:
        run_until_idle(query)
    return counts.read(spark).select("batch_id", "records")


def document_file_sink(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC,
                       t0_millis: int = DEFAULT_T0_MILLIS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream documents into newline-delimited files, one folder per batch."""
    work = run_dir(spark, "document_file_sink")
    sink = DocumentFileSink(f"{work}/documents")
    stream = dedup_replayed(subscribe(record_stream(spark, root, max_files_per_trigger), topic), REPLAY_DEDUP_DELAY)

    def write(batch: DataFrame, batch_id: int) -> None:
        sink(documents(batch, t0_millis), batch_id)

    run_to_end(start_stream(stream, write, f"{work}/checkpoint", "available_now"))
    return sink.read(spark).select("line")


def event_time_window_counts(spark: SparkSession, root: str, lateness: str = "4 days",
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly event-time counts per topic from the stream.  Counts by key are kept current
    in a keyed table as each batch updates them, and added up on reading."""
    work = run_dir(spark, "event_time_window_counts")
    out = KeyedTable(f"{work}/windows", ["topic", "window_start", "key"],
                     schema="topic string, window_start timestamp, window_end timestamp, key binary, records bigint")
    counts = hourly_key_counts(record_stream(spark, root, max_files_per_trigger), lateness)
    run_to_end(start_stream(counts, out, f"{work}/checkpoint", "available_now", output_mode="update"))
    return topic_windows(out.read(spark))


def device_status_upsert(spark: SparkSession, root: str, topic: str = "trap.status",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge each batch of the status topic into the latest-state table."""
    work = run_dir(spark, "device_status_upsert")
    merge = DeviceStateMerge(f"{work}/state")
    stream = subscribe(record_stream(spark, root, max_files_per_trigger), topic)
    run_to_end(start_stream(stream, merge, f"{work}/checkpoint", "available_now"))
    return merge.read(spark)


def device_silence_alarms(spark: SparkSession, root: str, hours: int = 24,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Alarms for devices that sent nothing for a day, kept while the log is replayed."""
    work = run_dir(spark, "device_silence_alarms")
    alarms = SilenceAlarms(table(spark, root, "devices"), work, hours)
    hourly = SilenceAlarms.hourly(record_stream(spark, root, max_files_per_trigger))
    run_to_end(start_stream(hourly, alarms, f"{work}/checkpoint", "available_now", output_mode="update"))
    return alarms.silences(spark)


def alert_incidents(spark: SparkSession, root: str, topic: str = "farm.alerts", gap_minutes: int = 15,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Bursts of a device's alerts as incidents, published while the log is replayed."""
    work = run_dir(spark, "alert_incidents")
    incidents = IncidentLog(f"{work}/incidents", gap_minutes)
    stream = dedup_replayed(alerts(subscribe(record_stream(spark, root, max_files_per_trigger), topic)), REPLAY_DEDUP_DELAY)
    run_to_end(start_stream(stream, incidents, f"{work}/checkpoint", "available_now"))
    return incidents.read(spark)


def unanswered_documents(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC, wait: str = "1 minute") -> DataFrame:
    """Records whose document got no reply from the search index in time."""
    results = table(spark, root, "bulk_results")
    replayed = spark.readStream.schema(results.schema).parquet(f"{root.rstrip('/')}/bulk_results.parque[t]")
    streams = subscribe(record_stream(spark, root), topic), replayed
    return unanswered_until_end(streams, (subscribe(records(spark, root), topic), results), run_dir(spark, "unanswered_documents"), wait)


def batch_stamp(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC, index: str = DEFAULT_INDEX,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest with each document stamped at the start of its micro-batch; returns the
    index with the batch that wrote each document and its stamp text."""
    work = run_dir(spark, "batch_stamp")
    backend = DirectoryIndex(f"{work}/index")
    stream = record_stream(spark, root, max_files_per_trigger)
    q = ingest_stream(stream, topic, [SearchIndexSink(backend, index)], f"{work}/checkpoint", mode="batch",
                      trigger="available_now", dedup_delay=None)
    run_to_end(q)
    out = backend.read(spark, index)
    return out.select(
        "doc_id",
        "batch_id",
        F.regexp_extract("doc", r'^\{"timestamp":"([^"]*)"', 1).alias("stamp_text"),
        "doc",
    )


# -- reference SQL (DuckDB, tables as views under their names) -------------------------

EVENT_TIME_WINDOW_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, key FROM topic_records),
     w AS (SELECT topic, to_timestamp(CAST(floor(epoch_us(ts) / 3600000000) AS BIGINT) * 3600) AS window_start, key
           FROM r)
SELECT topic, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS records, count(DISTINCT key) AS distinct_keys
FROM w GROUP BY topic, window_start
"""
