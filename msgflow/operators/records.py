"""Per-record projections of the ingest path: decoding, stamping, validation, the
document envelope, ids and bulk lines.  All are narrow (no shuffle) apart from the
de-duplication of replayed rows, and all accept streaming input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.functions.ids import bulk_action_line, stable_doc_id
from msgflow.functions.jsonfn import envelope, payload_accepted, payload_reason, single_line
from msgflow.functions.text import byte_length, decode_utf8, is_valid_utf8
from msgflow.functions.timefmt import DEFAULT_ZONE, iso8601_zoned, millis_instant
from msgflow.sources.records import RECORD_KEY, decode_records, distinct_records

DEFAULT_T0_MILLIS = 1611655182313
DEFAULT_INDEX = "streaming"
REJECTIONS = ["empty", "duplicate_key", "not_json"]
BATCH_TS = "batch_ts"


def coordinates(records: DataFrame) -> DataFrame:
    """topic, partition_id, record_offset."""
    return records.select(
        "topic", F.col("partition").alias("partition_id"), F.col("offset").alias("record_offset")
    )


def decoded(records: DataFrame) -> DataFrame:
    """Coordinates, time, and key and value as UTF-8 text."""
    return decode_records(records)


def header_rows(records: DataFrame) -> DataFrame:
    """One row per header entry, in list order; records without headers give none."""
    return records.select(
        "topic",
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        F.posexplode("headers").alias("position", "h"),
    ).select(
        "topic",
        "partition_id",
        "record_offset",
        F.col("position").cast("int").alias("position"),
        F.col("h.key").alias("header_key"),
        decode_utf8(F.col("h.value")).alias("header_value"),
    )


def invalid_utf8(records: DataFrame) -> DataFrame:
    """Records whose key or value bytes are not well-formed UTF-8.  Takes copies of records,
    which are removed from the few rows found."""
    bad_key = F.coalesce(~is_valid_utf8("key"), F.lit(False))
    bad_value = F.coalesce(~is_valid_utf8("value"), F.lit(False))
    return records.select(
        "topic",
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        bad_key.alias("bad_key"),
        bad_value.alias("bad_value"),
        byte_length("value").cast("int").alias("value_bytes"),
    ).filter(F.col("bad_key") | F.col("bad_value")).distinct()


def values(records: DataFrame) -> DataFrame:
    """Only the decoded message value."""
    return records.select(decode_utf8("value").alias("payload"))


def key_values(records: DataFrame) -> DataFrame:
    """Decoded key and value pairs."""
    return records.select(decode_utf8("key").alias("record_key"), decode_utf8("value").alias("payload"))


def stamp_job_start(records: DataFrame, t0_millis: int = DEFAULT_T0_MILLIS) -> DataFrame:
    """Every record gets the instant the job was set up: one literal for the run,
    not the current time of each batch."""
    return records.select(
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        millis_instant(t0_millis).alias("stamp"),
    )


def zoned_text(records: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The record time as ISO-8601 text in ``zone``."""
    return records.select(
        "topic",
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("ts"),
        iso8601_zoned("timestamp", zone).alias("text"),
    )


def record_time_stamps(records: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Stamp text from each record's own time, for alerting on recent ranges."""
    return records.select(
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        iso8601_zoned("timestamp", zone).alias("stamp_text"),
    )


def stamp_text(mode: str = "job_start", t0_millis: int = DEFAULT_T0_MILLIS, zone: str = DEFAULT_ZONE, batch_start=None):
    """The stamp text column for a stamping mode.

    ``job_start``: the job-start instant for every document (constant-folded to one
    literal).  ``record``: the record's own time.  ``batch``: the start of the
    micro-batch: ``batch_start`` (epoch milliseconds) when given, else the column
    ``batch_ts`` that the streaming job fills with the batch's own timestamp."""
    if mode == "job_start":
        return iso8601_zoned(millis_instant(t0_millis), zone)
    if mode == "record":
        return iso8601_zoned(F.col("timestamp"), zone)
    if mode == "batch":
        if batch_start is None:
            return iso8601_zoned(F.col(BATCH_TS), zone)
        return iso8601_zoned(millis_instant(batch_start), zone)
    raise ValueError(f"unknown stamp mode: {mode}")


def document_columns(
    t0_millis: int = DEFAULT_T0_MILLIS,
    zone: str = DEFAULT_ZONE,
    mode: str = "job_start",
    batch_start=None,
    stamp=None,
) -> list:
    """The projection that turns records into documents, as a list of Columns that
    can be built once and applied to every micro-batch.  ``stamp`` overrides the stamp
    text column (for example a literal computed once for the run)."""
    payload = decode_utf8("value")
    accepted = payload_accepted(payload)
    stamp_col = stamp if stamp is not None else stamp_text(mode, t0_millis, zone, batch_start)
    return [
        F.col("topic"),
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        payload.alias("payload"),
        stable_doc_id("topic", "partition", "offset").alias("doc_id"),
        accepted.alias("accepted"),
        payload_reason(payload, accepted).alias("reason"),
        envelope(stamp_col, payload).alias("doc"),
    ]


def documents(
    records: DataFrame,
    t0_millis: int = DEFAULT_T0_MILLIS,
    zone: str = DEFAULT_ZONE,
    mode: str = "job_start",
    batch_start=None,
) -> DataFrame:
    """The indexed document of every record with its id and validation outcome:
    topic, partition_id, record_offset, doc_id, payload, accepted, reason, doc.
    One projection: the payload is decoded and parsed once per row (shared by
    ``accepted`` and ``reason`` through subexpression elimination)."""
    return records.select(*document_columns(t0_millis, zone, mode, batch_start))


def envelopes(records: DataFrame, t0_millis: int = DEFAULT_T0_MILLIS, zone: str = DEFAULT_ZONE) -> DataFrame:
    """partition_id, record_offset and the document text, payload spliced verbatim."""
    return records.select(
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        envelope(stamp_text("job_start", t0_millis, zone), decode_utf8("value")).alias("doc"),
    )


def validation(records: DataFrame) -> DataFrame:
    """Per record: whether the payload is one JSON value that splices safely, and why
    not (``empty``, ``duplicate_key`` or ``not_json``).  Takes copies of records; they are
    removed once each payload is reduced to a number, its reason's place in REJECTIONS."""
    reasons = F.array(*map(F.lit, REJECTIONS))
    judged = (
        records.select(*RECORD_KEY, decode_utf8("value").alias("_p"))
        .withColumn("_accepted", payload_accepted("_p"))
        .withColumn("_reason", payload_reason("_p", "_accepted"))
        .select(*RECORD_KEY, F.coalesce(F.array_position(reasons, F.col("_reason")), F.lit(0)).cast("int").alias("_code"))
    )
    return distinct_records(judged).select(
        "topic",
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        (F.col("_code") == 0).alias("accepted"),
        F.get(reasons, F.col("_code") - 1).alias("reason"),
    )


def doc_ids(records: DataFrame) -> DataFrame:
    """Stable document id per record."""
    return coordinates(records).withColumn("doc_id", stable_doc_id())


def bulk_lines(docs: DataFrame, index: str = DEFAULT_INDEX, doc_type: str | None = None) -> DataFrame:
    """Two bulk lines per accepted document: the action (line_no 0) and the document
    with CR and LF replaced by spaces (line_no 1)."""
    ok = docs.filter("accepted")
    return ok.select(
        "doc_id",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("line_no"), bulk_action_line(index, "doc_id", doc_type).alias("line")),
                F.struct(F.lit(1).alias("line_no"), single_line("doc").alias("line")),
            )
        ).alias("l"),
    ).select("doc_id", "l.line_no", "l.line")


def notice_rows(records: DataFrame) -> DataFrame:
    """Each message as an unread notice; the database assigns ``id``."""
    return records.select(
        F.lit(None).cast("int").alias("device_id"),
        F.lit(None).cast("string").alias("type"),
        decode_utf8("value").alias("contents"),
        F.lit(False).alias("is_readed"),
        F.lit(None).cast("date").alias("created_at"),
    )
