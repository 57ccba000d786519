"""Jobs over the record log: source reads, per-record projections and log audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.operators import consumers, devices as dev, history, profile, records as rec, site_days
from msgflow.operators.records import DEFAULT_INDEX, DEFAULT_T0_MILLIS
from msgflow.operators.typed import ReadingsTable, typed_readings
from msgflow.plans.common import (
    distinct,
    drain_stream,
    instant_literal,
    record_stream,
    records,
    run_dir,
    table,
    write_table,
)
from msgflow.sources.records import subscribe
from msgflow.streaming.pipeline import dedup_replayed

DEFAULT_TOPIC = "trap.readings"
DEFAULT_START_INSTANT = "2025-03-27T00:00:00Z"
REPLAY_DEDUP_DELAY = "4 days"


# -- sources ---------------------------------------------------------------------


def kafka_subscribe(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Subscribe to one topic of the replayed log (as a stream) and list its records."""
    work = run_dir(spark, "kafka_subscribe")
    s = dedup_replayed(subscribe(record_stream(spark, root), topic), REPLAY_DEDUP_DELAY)
    return drain_stream(rec.coordinates(s), f"{work}/records", f"{work}/checkpoint")


def kafka_subscribe_topics(spark: SparkSession, root: str, topics=("trap.readings", "farm.alerts")) -> DataFrame:
    """Records of several named topics."""
    return rec.coordinates(distinct(spark, root, list(topics)))


def kafka_start_offsets(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC, start: str = "latest",
                        instant: str = DEFAULT_START_INSTANT) -> DataFrame:
    """Records a reader starting at ``earliest`` or ``latest`` (at ``instant``) sees."""
    r = distinct(spark, root, topic)
    return consumers.from_start(r, start, instant_literal(instant)).select(
        "topic",
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("ts"),
    )


# -- per-record projections ---------------------------------------------------------


def record_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct record with its key and value decoded as UTF-8 (invalid sequences as U+FFFD)."""
    return rec.decoded(distinct(spark, root))


def record_decode_headers(spark: SparkSession, root: str) -> DataFrame:
    """One row per header entry of every distinct record, value bytes decoded as UTF-8."""
    return rec.header_rows(distinct(spark, root))


def invalid_utf8_records(spark: SparkSession, root: str) -> DataFrame:
    """Records whose key or value bytes are not well-formed UTF-8."""
    return rec.invalid_utf8(records(spark, root))


def replay_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Write the de-duplicated record log as a table and return it."""
    return write_table(distinct(spark, root), f"{run_dir(spark, 'replay_dedup')}/records")


def value_project(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The decoded message value of every distinct record of a topic."""
    return rec.values(distinct(spark, root, topic))


def key_value_project(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Decoded key and value pairs of every distinct record of a topic."""
    return rec.key_values(distinct(spark, root, topic))


def ingest_stamp(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC, t0_millis: int = DEFAULT_T0_MILLIS) -> DataFrame:
    """Every record of a topic with the job-start instant, one value for the run."""
    return rec.stamp_job_start(distinct(spark, root, topic), t0_millis)


def iso8601_zoned(spark: SparkSession, root: str, zone: str = "CET") -> DataFrame:
    """Every record's time as ISO-8601 text in a zone (default CET)."""
    return rec.zoned_text(distinct(spark, root), zone)


def record_time_stamp(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Stamp text from each record's own time in CET."""
    return rec.record_time_stamps(distinct(spark, root, topic))


def json_envelope(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC, t0_millis: int = DEFAULT_T0_MILLIS) -> DataFrame:
    """The indexed document of every record of a topic, payload spliced verbatim."""
    return rec.envelopes(distinct(spark, root, topic), t0_millis)


def payload_validate(spark: SparkSession, root: str) -> DataFrame:
    """Whether each payload is one JSON value that splices safely, and why not."""
    return rec.validation(records(spark, root))


def stable_doc_id(spark: SparkSession, root: str) -> DataFrame:
    """The ``topic:partition:offset`` document id of every record."""
    return rec.doc_ids(distinct(spark, root))


def bulk_ndjson_lines(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC, index: str = DEFAULT_INDEX,
                      t0_millis: int = DEFAULT_T0_MILLIS) -> DataFrame:
    """Bulk request lines (action, document) for the accepted documents of a topic."""
    return rec.bulk_lines(rec.documents(distinct(spark, root, topic), t0_millis), index)


def notice_project(spark: SparkSession, root: str, topic: str = "farm.alerts") -> DataFrame:
    """Each message of a topic shaped as an unread Notices row."""
    return rec.notice_rows(distinct(spark, root, topic))


# -- audits of the log -------------------------------------------------------------


def topic_partition_stats(spark: SparkSession, root: str) -> DataFrame:
    """Volume, offset and time range, null keys, tombstones and bytes per partition."""
    return profile.partition_stats(records(spark, root))


def offset_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Holes between consecutive offsets of each topic partition."""
    return profile.offset_gaps(distinct(spark, root))


def hot_key_report(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Top keys by record count per topic."""
    return profile.hot_keys(distinct(spark, root), k)


def approx_heavy_keys(spark: SparkSession, root: str, support: float = 0.02, k: int = 1000) -> DataFrame:
    """Keys carrying at least ``support`` of their topic's keyed records, found in one
    pass over the replayed stream with a bounded Misra-Gries summary per topic."""
    from msgflow.streaming.heavy import HeavyKeySummary
    from msgflow.streaming.pipeline import run_to_end, start_stream

    work = run_dir(spark, "approx_heavy_keys")
    summary = HeavyKeySummary(f"{work}/summary", k)
    stream = dedup_replayed(record_stream(spark, root), REPLAY_DEDUP_DELAY).select("topic", "partition", "offset", "key")
    run_to_end(start_stream(stream, summary, f"{work}/checkpoint", "available_now"))
    return summary.heavy(spark, support)


def producer_retry_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The same key, value and time written at several offsets of a partition."""
    return profile.retry_duplicates(distinct(spark, root))


def late_record_report(spark: SparkSession, root: str, lateness_seconds: int = 300) -> DataFrame:
    """Records older than what their partition had already shown, beyond the lateness."""
    return profile.late_records(distinct(spark, root), lateness_seconds)


def approx_distinct_keys_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct keys and exact records per topic and UTC hour."""
    return profile.distinct_keys_per_hour(distinct(spark, root))


def payload_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate payload size quantiles per topic, with exact count and maximum."""
    return profile.payload_size_quantiles(records(spark, root))


def payload_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Top-level fields and JSON types of object payloads per topic."""
    return profile.payload_fields(records(spark, root))


def header_schema_versions(spark: SparkSession, root: str) -> DataFrame:
    """Declared schema versions per topic from record headers."""
    return profile.schema_versions(records(spark, root))


def key_partition_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Keys seen in more than one partition of a topic."""
    return profile.split_keys(distinct(spark, root))


def alert_frequency_windows(spark: SparkSession, root: str, topic: str = "farm.alerts", threshold: int = 3) -> DataFrame:
    """Keys with at least ``threshold`` alerts in one UTC hour."""
    return profile.alert_bursts(distinct(spark, root, topic), threshold)


def topic_compaction(spark: SparkSession, root: str, topic: str = "trap.status") -> DataFrame:
    """Write the compacted view of a topic as a table and return it."""
    return write_table(profile.compacted(subscribe(records(spark, root), topic)), f"{run_dir(spark, 'topic_compaction')}/compacted")


def rate_limited_batches(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC, limit: int = 500) -> DataFrame:
    """The batches in which a topic's backlog drains at most ``limit`` records per partition
    per batch: records, contributing partitions, whether it is the last."""
    return profile.drain_batches(profile.drain_schedule(subscribe(records(spark, root), topic), limit))


def daily_trap_counts(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Pest counts per trap and UTC day from the readings topic."""
    from msgflow.operators.readings import daily_counts

    return daily_counts(subscribe(records(spark, root), topic))


def pest_pressure_by_site(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Daily pest pressure per site and species, in the site's own calendar days."""
    from msgflow.operators.readings import pest_pressure

    return pest_pressure(subscribe(records(spark, root), topic), table(spark, root, "devices"))


def pest_outbreak_warnings(spark: SparkSession, root: str, factor: int = 3, min_pests: int = 20) -> DataFrame:
    """Sites where a species' daily count jumps far above that of the week before."""
    from msgflow.operators.readings import outbreaks

    return outbreaks(pest_pressure_by_site(spark, root), factor, min_pests)


def readings_table(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The readings topic as a typed table; records that are no JSON object go to quarantine."""
    out = ReadingsTable(f"{run_dir(spark, 'readings_table')}/readings")
    out.write(typed_readings(subscribe(records(spark, root), topic)).dropDuplicates(["topic", "partition", "offset"]))
    return out.readings(spark)


def degree_days_by_site(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC, base: float = 10.0) -> DataFrame:
    """Degree days per site and local day, from which growers predict when a pest emerges."""
    return site_days.degree_days(subscribe(records(spark, root), topic), table(spark, root, "devices"), base)


def implausible_trap_counts(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC, factor: float = 10) -> DataFrame:
    """Counts far out of line with the site's other traps that day, as faulty sensors send."""
    return site_days.implausible_counts(subscribe(records(spark, root), topic), table(spark, root, "devices"), factor)


def device_state_history(spark: SparkSession, root: str, topic: str = "trap.status") -> DataFrame:
    """Each device's state history: when and for how long it was in which state."""
    return history.state_history(subscribe(records(spark, root), topic))


def alert_context(spark: SparkSession, root: str, topic: str = "farm.alerts") -> DataFrame:
    """Each farm alert with its device, site and what the device had last reported."""
    return history.alert_context(records(spark, root), table(spark, root, "devices"), topic)


# -- device registry -----------------------------------------------------------------


def device_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Every registered device with its message count and latest record."""
    return dev.last_seen(table(spark, root, "devices"), distinct(spark, root))


def unknown_device_keys(spark: SparkSession, root: str) -> DataFrame:
    """Message keys that match no registered device."""
    return dev.unknown_keys(table(spark, root, "devices"), distinct(spark, root))


def silent_devices(spark: SparkSession, root: str) -> DataFrame:
    """Active devices with no record in the last day of data."""
    return dev.silent(table(spark, root, "devices"), records(spark, root))


def firmware_rollout(spark: SparkSession, root: str, topic: str = "trap.status") -> DataFrame:
    """Devices, sites and zones that report each firmware version, per UTC day."""
    return dev.firmware_rollout(table(spark, root, "devices"), subscribe(records(spark, root), topic))


# -- consumer groups -----------------------------------------------------------------


def resume_from_committed_offsets(spark: SparkSession, root: str, group: str = "es-ingest", topic: str = DEFAULT_TOPIC,
                                  reset: str = "latest", work: str | None = None) -> DataFrame:
    """Restart consumer group ``group`` on the replayed log: start each partition at the
    group's last commit when it points into the log, else at the reset position, and return
    the records delivered.

    ``work`` is the group's own folder on shared storage; without it a new one is used.  Given
    the same folder again, a restart continues after what earlier ones delivered, since every
    batch publishes its progress there.  A restart that was interrupted is taken up with the
    starts it had resolved."""
    from msgflow.sinks.commits import CommitLog
    from msgflow.sinks.keyed import KeyedTable, list_numbered, make_folder
    from msgflow.streaming.pipeline import run_to_end, start_stream

    work = work or run_dir(spark, "resume_from_committed_offsets")
    finished = list_numbered(spark, work, "finished_", complete_only=False)
    known = table(spark, root, "consumer_offsets")
    for n in finished:
        before = f"{work}/restart_{n}"
        # The starts count as commits too: a partition may have had nothing to deliver.
        begun = spark.read.parquet(f"{before}/starts_{list_numbered(spark, before, 'starts_')[0]}")
        known = known.unionByName(
            begun.select(F.lit(group).alias("group_id"), F.lit(topic).alias("topic"), "partition",
                         F.col("start_offset").alias("committed_offset"), F.col("resolved_at").alias("commit_time")),
            allowMissingColumns=True,
        )
        if list_numbered(spark, f"{before}/commits", "b"):
            known = known.unionByName(CommitLog(f"{before}/commits", group).read(spark))
    here = f"{work}/restart_{len(finished)}"
    starts = resolve_resume_positions(spark, known, records(spark, root), group, topic, reset, here)
    out = KeyedTable(f"{here}/records", ["topic", "partition_id", "record_offset"])
    commits = CommitLog(f"{here}/commits", group)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            out(batch.select("topic", F.col("partition").alias("partition_id"), F.col("offset").alias("record_offset"),
                             "start_offset", "reset_applied"), batch_id)
            commits(batch, batch_id)
        finally:
            batch.unpersist()

    stream = dedup_replayed(subscribe(record_stream(spark, root), topic), REPLAY_DEDUP_DELAY)
    stream = stream.join(F.broadcast(starts), "partition").filter(F.col("offset") >= F.col("start_offset"))
    run_to_end(start_stream(stream, deliver, f"{here}/checkpoint", "available_now"))
    make_folder(spark, f"{work}/finished_{len(finished)}")
    return out.read(spark).select("topic", "partition_id", "record_offset", "start_offset", "reset_applied")


def resolve_resume_positions(spark: SparkSession, commits: DataFrame, log: DataFrame, group: str, topic: str,
                             reset: str, work: str) -> DataFrame:
    """Start offsets of a restarting group, resolved once and stored under ``work``.  A table
    that an interrupted run left incomplete is passed over."""
    from msgflow.sinks.keyed import list_numbered

    complete = list_numbered(spark, work, "starts_")
    if complete:
        return spark.read.parquet(f"{work}/starts_{complete[0]}")
    attempt = len(list_numbered(spark, work, "starts_", complete_only=False))
    starts = consumers.resume_positions(subscribe(commits, topic), subscribe(log, topic), group, reset)
    return write_table(starts.withColumn("resolved_at", F.current_timestamp()), f"{work}/starts_{attempt}")


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """How far each consumer group trails the log end per partition."""
    return consumers.lag(table(spark, root, "consumer_offsets").distinct(), records(spark, root))


def out_of_range_commits(spark: SparkSession, root: str) -> DataFrame:
    """Commits that point outside their partition's log."""
    return consumers.out_of_range(table(spark, root, "consumer_offsets"), records(spark, root))


def commit_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Commits that moved a consumer group backwards."""
    return consumers.rewinds(table(spark, root, "consumer_offsets"))


# -- reference SQL (DuckDB, tables as views under their names) -------------------------

KAFKA_SUBSCRIBE_SQL = """
SELECT DISTINCT topic, "partition" AS partition_id, "offset" AS record_offset
FROM topic_records WHERE topic = 'trap.readings'
"""

KAFKA_SUBSCRIBE_TOPICS_SQL = """
SELECT DISTINCT topic, "partition" AS partition_id, "offset" AS record_offset
FROM topic_records WHERE topic IN ('trap.readings', 'farm.alerts')
"""

KAFKA_START_OFFSETS_SQL = """
WITH r AS (SELECT DISTINCT "partition" AS p, "offset" AS o, "timestamp" AS ts
           FROM topic_records WHERE topic = 'trap.readings'),
     e AS (SELECT p, coalesce(max(o) FILTER (WHERE ts <= TIMESTAMPTZ '2025-03-27 00:00:00+00') + 1, min(o)) AS end_o
           FROM r GROUP BY p)
SELECT 'trap.readings' AS topic, r.p AS partition_id, r.o AS record_offset, r.ts
FROM r JOIN e USING (p) WHERE r.o >= e.end_o
"""

STABLE_DOC_ID_SQL = """
SELECT DISTINCT topic, "partition" AS partition_id, "offset" AS record_offset,
       topic || ':' || CAST("partition" AS VARCHAR) || ':' || CAST("offset" AS VARCHAR) AS doc_id
FROM topic_records
"""

INGEST_STAMP_SQL = """
SELECT DISTINCT "partition" AS partition_id, "offset" AS record_offset,
       TIMESTAMPTZ '2021-01-26 09:59:42.313+00' AS stamp
FROM topic_records WHERE topic = 'trap.readings'
"""

TOPIC_PARTITION_STATS_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records),
     p AS (SELECT topic, "partition" AS partition_id, count(*) AS records,
                  min("offset") AS min_offset, max("offset") AS max_offset,
                  min("timestamp") AS min_ts, max("timestamp") AS max_ts,
                  count(*) FILTER (WHERE key IS NULL) AS null_keys,
                  count(*) FILTER (WHERE value IS NULL) AS tombstones,
                  coalesce(sum(octet_length(value)), 0) AS value_bytes
           FROM r GROUP BY 1, 2)
SELECT *, records / sum(records) OVER (PARTITION BY topic) AS share FROM p
"""

OFFSET_GAP_REPORT_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition" AS p, "offset" AS o FROM topic_records),
     l AS (SELECT topic, p, o, lag(o) OVER (PARTITION BY topic, p ORDER BY o) AS prev FROM r)
SELECT topic, p AS partition_id, prev + 1 AS gap_start, o - 1 AS gap_end, o - prev - 1 AS missing
FROM l WHERE o - prev > 1
"""

LATE_RECORD_REPORT_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition" AS p, "offset" AS o, "timestamp" AS ts FROM topic_records),
     h AS (SELECT *, max(ts) OVER (PARTITION BY topic, p ORDER BY o
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hw FROM r)
SELECT topic, p AS partition_id, o AS record_offset, ts, hw AS high_water,
       (epoch_us(hw) - epoch_us(ts)) // 1000000 AS delay_seconds
FROM h WHERE ts < hw - INTERVAL 5 MINUTE
"""

RATE_LIMITED_BATCHES_SQL = """
WITH r AS (SELECT DISTINCT "partition" AS p, "offset" AS o FROM topic_records WHERE topic = 'trap.readings'),
     k AS (SELECT p, (row_number() OVER (PARTITION BY p ORDER BY o) - 1) // 500 AS batch_id FROM r),
     b AS (SELECT batch_id, count(*) AS records, count(DISTINCT p) AS partitions FROM k GROUP BY 1)
SELECT *, batch_id = max(batch_id) OVER () AS last_batch FROM b
"""

DEVICE_LAST_SEEN_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition" AS p, "offset" AS o, "timestamp" AS ts, key
           FROM topic_records WHERE key IS NOT NULL),
     k AS (SELECT key, topic, ts, count(*) OVER (PARTITION BY key) AS messages,
                  row_number() OVER (PARTITION BY key ORDER BY ts DESC, topic DESC, p DESC, o DESC) AS rn
           FROM r)
SELECT d.device_id, d.device_key, coalesce(k.messages, 0) AS messages, k.ts AS last_ts, k.topic AS last_topic
FROM devices d LEFT JOIN (SELECT * FROM k WHERE rn = 1) k ON k.key = encode(d.device_key)
"""

SILENT_DEVICES_SQL = """
WITH k AS (SELECT key, max("timestamp") AS last_ts FROM topic_records WHERE key IS NOT NULL GROUP BY key)
SELECT d.device_id, d.device_key, d.kind, k.last_ts
FROM devices d LEFT JOIN k ON k.key = encode(d.device_key)
WHERE (d.retired_at IS NULL OR d.retired_at > (SELECT max("timestamp") FROM topic_records))
  AND (k.last_ts IS NULL OR k.last_ts <= (SELECT max("timestamp") FROM topic_records) - INTERVAL 24 HOUR)
"""

CONSUMER_LAG_SQL = """
WITH c AS (SELECT DISTINCT * FROM consumer_offsets),
     l AS (SELECT group_id, topic, "partition", committed_offset, commit_time,
                  row_number() OVER (PARTITION BY group_id, topic, "partition"
                                     ORDER BY commit_time DESC, committed_offset DESC) AS rn FROM c),
     e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM topic_records GROUP BY 1, 2)
SELECT l.group_id, l.topic, l."partition" AS partition_id, e.end_offset, l.committed_offset,
       e.end_offset - l.committed_offset AS lag, l.commit_time AS last_commit_time
FROM l LEFT JOIN e USING (topic, "partition") WHERE rn = 1
"""

OUT_OF_RANGE_COMMITS_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, "partition", committed_offset, commit_time FROM consumer_offsets),
     b AS (SELECT topic, "partition", min("offset") AS lo, max("offset") AS hi FROM topic_records GROUP BY 1, 2),
     j AS (SELECT c.*, CASE WHEN b.lo IS NULL THEN 'unknown_partition'
                            WHEN c.committed_offset > b.hi + 1 THEN 'ahead'
                            WHEN c.committed_offset < b.lo THEN 'expired' END AS problem
           FROM c LEFT JOIN b USING (topic, "partition"))
SELECT group_id, topic, "partition" AS partition_id, committed_offset, commit_time, problem
FROM j WHERE problem IS NOT NULL
"""

COMMIT_REGRESSIONS_SQL = """
WITH c AS (SELECT DISTINCT * FROM consumer_offsets),
     l AS (SELECT group_id, topic, "partition", commit_time, committed_offset,
                  lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                              ORDER BY commit_time, committed_offset) AS prev FROM c)
SELECT group_id, topic, "partition" AS partition_id, commit_time, committed_offset,
       prev AS previous_offset, prev - committed_offset AS rewound
FROM l WHERE committed_offset < prev
"""

RESUME_FROM_COMMITTED_OFFSETS_SQL = """
WITH r AS (SELECT DISTINCT "partition" AS p, "offset" AS o FROM topic_records WHERE topic = 'trap.readings'),
     b AS (SELECT p, min(o) AS lo, max(o) AS hi FROM r GROUP BY p),
     c AS (SELECT "partition" AS p, committed_offset,
                  row_number() OVER (PARTITION BY "partition" ORDER BY commit_time DESC, committed_offset DESC) AS rn
           FROM consumer_offsets WHERE group_id = 'es-ingest' AND topic = 'trap.readings'),
     s AS (SELECT b.p,
                  CASE WHEN c.committed_offset BETWEEN b.lo AND b.hi + 1 THEN c.committed_offset ELSE b.hi + 1 END
                      AS start_offset,
                  NOT coalesce(c.committed_offset BETWEEN b.lo AND b.hi + 1, false) AS reset_applied
           FROM b LEFT JOIN (SELECT * FROM c WHERE rn = 1) c USING (p))
SELECT 'trap.readings' AS topic, r.p AS partition_id, r.o AS record_offset, s.start_offset, s.reset_applied
FROM r JOIN s USING (p) WHERE r.o >= s.start_offset
"""

_CET_TEXT = """
       strftime(loc, '%Y-%m-%dT%H:%M:%S.%g')
       || CASE WHEN m = 0 THEN 'Z'
               ELSE (CASE WHEN m < 0 THEN '-' ELSE '+' END)
                    || lpad(CAST(abs(m) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(abs(m) % 60 AS VARCHAR), 2, '0')
          END"""

ISO8601_ZONED_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts FROM topic_records),
     z AS (SELECT *, timezone('CET', ts) AS loc, timezone('UTC', ts) AS utc FROM r),
     o AS (SELECT *, CAST(date_diff('minute', utc, loc) AS INTEGER) AS m FROM z)
SELECT topic, "partition" AS partition_id, "offset" AS record_offset, ts,""" + _CET_TEXT + """ AS text
FROM o
"""

RECORD_TIME_STAMP_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", "timestamp" AS ts FROM topic_records WHERE topic = 'trap.readings'),
     z AS (SELECT *, timezone('CET', ts) AS loc, timezone('UTC', ts) AS utc FROM r),
     o AS (SELECT *, CAST(date_diff('minute', utc, loc) AS INTEGER) AS m FROM z)
SELECT "partition" AS partition_id, "offset" AS record_offset,""" + _CET_TEXT + """ AS stamp_text
FROM o
"""
