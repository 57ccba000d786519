"""Audits of the search index: reading documents back, duplicates, coverage of the
topic, migration of generated ids, and the frozen-stamp drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.functions.ids import parse_doc_id, stable_doc_id
from msgflow.functions.jsonfn import data_text, envelope, payload_accepted, single_json_value
from msgflow.functions.text import decode_utf8
from msgflow.functions.timefmt import DEFAULT_ZONE, iso8601_zoned

STAMP_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"

# A JSON string literal, or a run of JSON white space outside strings.  Possessive
# quantifiers keep the regex engine from recursing per character, so strings of any
# length are safe.
_STRING_OR_SPACE = r'("(?:[^"\\]++|\\.)*+")|[ \t\r\n]++'


def minify(text):
    """Remove white space outside strings; strings, escapes, key order and number
    spelling stay as written."""
    return F.regexp_replace(text, _STRING_OR_SPACE, "$1")


def _doc_variant(doc):
    """The document as a variant object with its value at ``$.d``; null unless the
    document is exactly one JSON value."""
    return single_json_value(doc)


def parse_stamp(text):
    """Instant of ISO-8601 text with an offset (``Z`` or ``+hh:mm``); null otherwise."""
    return F.try_to_timestamp(text, F.lit(STAMP_PATTERN))


# The parts of an object or array that matter for finding its end: strings, brackets, and
# everything between them.
_NESTING = r'"(?:[^"\\]++|\\.)*+"|[\[{]|[\]}]|[^"\[\]{}]++|"'
_OPENS = r"^[ \t\r\n]*+[\[{]"
_SCALAR = r'^[ \t\r\n]*+(?:"(?:[^"\\]++|\\.)*+"|[^"\[\]{},\s]++)'


def first_json_value(text):
    """Text of the first JSON value at the start of ``text`` (null when there is none).

    An object or array ends where its brackets balance, which one pass over its parts
    finds; strings and other scalars end by themselves."""
    t = F.col(text) if isinstance(text, str) else text
    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("length"), F.lit(False).alias("done"))

    def follow(s, part):
        closes = part.isin("]", "}")
        depth = s["depth"] + F.when(part.isin("[", "{"), 1).when(closes, -1).otherwise(0)
        longer = F.struct(depth.alias("depth"), (s["length"] + F.length(part)).alias("length"), (closes & (depth == 0)).alias("done"))
        return F.when(s["done"], s).otherwise(longer)

    nested = F.aggregate(
        F.regexp_extract_all(t, F.lit(_NESTING), F.lit(0)), start, follow, lambda s: F.when(s["done"], F.substr(t, F.lit(1), s["length"]))
    )
    value = F.when(F.regexp_like(t, F.lit(_OPENS)), nested).otherwise(F.regexp_extract(t, _SCALAR, 0))
    return F.get(F.filter(F.array(value), lambda v: single_json_value(v).isNotNull()), F.lit(0))


def data_value_text(doc):
    """Exact text of a valid document's ``index.data`` value.  Normally that is the
    whole spliced payload; when the payload is not one JSON value by itself (it added
    sibling fields), the value is the payload's first JSON value."""
    spliced = data_text(doc)
    whole = F.coalesce(payload_accepted(spliced) & spliced.isNotNull(), F.lit(False))
    return F.when(whole, spliced).otherwise(first_json_value(F.when(~whole, spliced)))


def readback(index_docs: DataFrame) -> DataFrame:
    """doc_id, stamp_text, stamp and the minified ``index.data`` text of each document;
    documents that are not valid JSON give nulls.  Each parse runs once per row: the
    steps are separate projections, which the optimizer keeps apart instead of
    inlining a costly expression into every use."""
    staged = (
        index_docs.select("doc_id", "doc")
        .withColumn("_v", _doc_variant(F.col("doc")))
        .withColumn("_spliced", F.when(F.col("_v").isNotNull(), data_text(F.col("doc"))))
        .withColumn("_whole", F.coalesce(payload_accepted("_spliced") & F.col("_spliced").isNotNull(), F.lit(False)))
        .withColumn(
            "_value",
            F.when(F.col("_whole"), F.col("_spliced")).otherwise(
                first_json_value(F.when(~F.col("_whole"), F.col("_spliced")))
            ),
        )
        .withColumn("stamp_text", F.try_variant_get("_v", "$.d.timestamp", "string"))
    )
    return staged.select(
        "doc_id",
        "stamp_text",
        parse_stamp(F.col("stamp_text")).alias("stamp"),
        minify(F.col("_value")).alias("data_json"),
    )


def duplicates(index_docs: DataFrame) -> DataFrame:
    """Document texts held under two or more ids."""
    return (
        index_docs.groupBy("doc")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("doc_id").alias("first_doc_id"),
            F.min("indexed_at").alias("first_indexed_at"),
        )
        .filter(F.col("copies") > 1)
    )


def _digest(text):
    """A key for comparing texts, which are too long to be join keys; null is the text null."""
    return F.sha2(F.coalesce(text, F.lit("null")), 256)


def _record_texts(records: DataFrame) -> DataFrame:
    return records.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        decode_utf8("value").alias("payload"),
    ).withColumn("doc_id", stable_doc_id("topic", "partition", "offset"))


def missing(records: DataFrame, index_docs: DataFrame) -> DataFrame:
    """Records with no document: neither under their stable id nor with their payload
    as the document's data text."""
    texts = _record_texts(records)
    ids = index_docs.select("doc_id")
    datas = index_docs.select(data_text("doc").alias("_t")).where("_t IS NOT NULL").select(_digest("_t").alias("_text")).distinct()
    return (
        texts.join(ids, "doc_id", "left_anti")
        .withColumn("_text", _digest("payload"))
        .join(datas, "_text", "left_anti")
        .select(
            F.col("partition").alias("partition_id"),
            F.col("offset").alias("record_offset"),
            F.col("timestamp").alias("ts"),
            "payload",
        )
    )


def _matched_by_text(records: DataFrame, index_docs: DataFrame) -> DataFrame:
    """Documents under generated ids, with _candidates, how many records have the document's
    data text as payload, and one of them as _one (its id and time).  Records are reduced to
    one row per payload before the join, so a text repeated by many retries cannot multiply
    rows."""
    legacy = index_docs.join(records.select("doc_id"), "doc_id", "left_anti")
    by_text = records.groupBy(_digest("payload").alias("_text")).agg(
        F.count(F.lit(1)).alias("_candidates"), F.min(F.struct("doc_id", "timestamp")).alias("_one")
    )
    text = data_text("doc")
    joined = legacy.withColumn("_text", F.when(text.isNotNull(), _digest(text))).join(by_text, "_text", "left").drop("_text")
    return joined.withColumn("_candidates", F.coalesce("_candidates", F.lit(0)).cast("long"))


def reindex_map(records: DataFrame, index_docs: DataFrame) -> DataFrame:
    """For documents under generated ids: the stable id of the one record whose payload
    equals the document's data text, or the reason there is none."""
    n = F.col("_candidates")
    return _matched_by_text(_record_texts(records), index_docs.select("doc_id", "doc")).select(
        "doc_id",
        n.alias("candidates"),
        F.when(n == 1, F.col("_one.doc_id")).alias("new_doc_id"),
        F.when(n == 1, "matched").when(n > 1, "ambiguous").otherwise("orphan").alias("status"),
    )


def migrated(records: DataFrame, index_docs: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The index with one document per record, under the record's stable id and stamped with
    its time: doc_id, doc, outcome (``migrated`` or ``kept``) and old_docs, how many documents
    a row replaces.

    Records are found by stable id, else by payload, as in :func:`reindex_map`.  The data text
    is taken over as it is; where several documents of a record differ in it, the one already
    under the stable id counts.  Documents without a record, or with several, are kept as they
    are.  Migrating the result again changes no document."""
    texts = _record_texts(records)
    docs = index_docs.select("doc_id", "doc")
    here = docs.join(texts.select("doc_id", "timestamp"), "doc_id").select(
        "doc_id", "timestamp", F.struct(F.lit(1).alias("stable"), data_text("doc").alias("text"), "doc").alias("_d")
    )
    found = _matched_by_text(texts, docs)
    moved = found.where("_candidates = 1").select(
        "_one.doc_id", "_one.timestamp", F.struct(F.lit(0).alias("stable"), data_text("doc").alias("text"), "doc").alias("_d")
    )
    kept = found.where("_candidates <> 1").select("doc_id", "doc", F.lit("kept").alias("outcome"), F.lit(1).cast("long").alias("old_docs"))
    # A document without data text has nothing to take over, unless another one of its record has.
    best = F.max(F.struct(F.col("_d.text").isNotNull().alias("has_text"), "_d")).alias("_best")
    rows = here.unionByName(moved).groupBy("doc_id", "timestamp").agg(best, F.count(F.lit(1)).alias("old_docs"))
    doc = F.when(F.col("_best.has_text"), envelope(iso8601_zoned("timestamp", zone), F.col("_best._d.text"))).otherwise(F.col("_best._d.doc"))
    return rows.select("doc_id", doc.alias("doc"), F.lit("migrated").alias("outcome"), "old_docs").unionByName(kept)


def stamp_drift(index_docs: DataFrame) -> DataFrame:
    """Per distinct stamp text: documents, first and last indexing time and the largest
    gap between the stamp and the indexing time."""
    parsed = (
        index_docs.select("indexed_at", _doc_variant(F.col("doc")).alias("_v"))
        .withColumn("stamp_text", F.try_variant_get("_v", "$.d.timestamp", "string"))
        .withColumn("stamp", parse_stamp(F.col("stamp_text")))
    )
    return (
        parsed.filter(F.col("stamp").isNotNull())
        .groupBy("stamp_text", "stamp")
        .agg(
            F.count(F.lit(1)).alias("docs"),
            F.min("indexed_at").alias("first_indexed_at"),
            F.max("indexed_at").alias("last_indexed_at"),
        )
        .withColumn(
            "max_drift_seconds",
            F.floor((F.unix_micros("last_indexed_at") - F.unix_micros("stamp")) / F.lit(1_000_000)).cast("long"),
        )
    )


def latency_quantiles(records: DataFrame, index_docs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Delay from record time to indexing per UTC day of indexing: approximate p50 and
    p95, exact count and maximum."""
    ids = index_docs.select("indexed_at", parse_doc_id("doc_id").alias("_c")).select(
        "indexed_at",
        F.col("_c.topic").alias("topic"),
        F.col("_c.partition_id").alias("partition"),
        F.col("_c.record_offset").alias("offset"),
    ).filter(F.col("topic").isNotNull())
    joined = ids.join(records.select("topic", "partition", "offset", "timestamp"), ["topic", "partition", "offset"])
    us = F.unix_micros("indexed_at")
    lat = F.floor((us - F.unix_micros("timestamp")) / F.lit(1000)).cast("long")
    day = F.date_from_unix_date(F.floor(us / F.lit(86_400_000_000)).cast("int"))
    q = F.percentile_approx("_lat", [0.5, 0.95], accuracy)
    return (
        joined.select(day.alias("day"), lat.alias("_lat"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("docs"), q.alias("_q"), F.max("_lat").alias("max_ms"))
        .select("day", "docs", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"), "max_ms")
    )


def _utc_day(ts):
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def coverage_by_day(records: DataFrame, index_docs: DataFrame) -> DataFrame:
    """Per UTC day of the record time: records of the indexed topic, how many have a
    document (by stable id or by payload text, as in :func:`missing`) and the share."""
    totals = records.groupBy(_utc_day(F.col("timestamp")).alias("day")).agg(F.count(F.lit(1)).alias("records"))
    lost = missing(records, index_docs).groupBy(_utc_day(F.col("ts")).alias("day")).agg(F.count(F.lit(1)).alias("_lost"))
    return (
        totals.join(lost, "day", "left")
        .select(
            "day",
            "records",
            (F.col("records") - F.coalesce("_lost", F.lit(0))).alias("indexed"),
        )
        .withColumn("coverage", F.col("indexed") / F.col("records"))
    )


def commit_consistency(commits: DataFrame, index_docs: DataFrame, groups: list[str]) -> DataFrame:
    """Per group and topic partition: the group's latest commit against the highest
    offset the index holds under stable ids.  ``ahead`` marks commits more than one
    past that offset, progress published before documents were written."""
    from msgflow.operators.consumers import latest_commits

    indexed = (
        index_docs.select(parse_doc_id("doc_id").alias("_c"))
        .filter(F.col("_c.topic").isNotNull())
        .groupBy(F.col("_c.topic").alias("topic"), F.col("_c.partition_id").alias("partition"))
        .agg(F.max("_c.record_offset").alias("max_indexed_offset"))
    )
    last = latest_commits(commits.filter(F.col("group_id").isin(list(groups))).distinct())
    return last.join(indexed, ["topic", "partition"], "left").select(
        "group_id",
        "topic",
        F.col("partition").alias("partition_id"),
        "committed_offset",
        "max_indexed_offset",
        F.coalesce(F.col("committed_offset") > F.col("max_indexed_offset") + 1, F.lit(True)).alias("ahead"),
    )
