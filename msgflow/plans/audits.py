"""Jobs over the search index, bulk responses and the Notices table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.operators import bulk, index, notices
from msgflow.plans.common import distinct, records, run_dir, table, write_table
from msgflow.sinks.relational import ParquetTableTarget

INDEXED_TOPIC = "trap.readings"


def index_readback_parse(spark: SparkSession, root: str) -> DataFrame:
    """Each indexed document's stamp and ``index.data`` text, read back."""
    return index.readback(table(spark, root, "index_docs"))


def index_missing_records(spark: SparkSession, root: str, topic: str = INDEXED_TOPIC) -> DataFrame:
    """Records of the indexed topic with no document in the index."""
    return index.missing(distinct(spark, root, topic), table(spark, root, "index_docs"))


def index_coverage_by_day(spark: SparkSession, root: str, topic: str = INDEXED_TOPIC) -> DataFrame:
    """Per UTC day, records of the indexed topic and the share that has a document."""
    return index.coverage_by_day(distinct(spark, root, topic), table(spark, root, "index_docs"))


def ingest_commit_consistency(spark: SparkSession, root: str, groups=("es-ingest", "es-ingest-v2")) -> DataFrame:
    """Whether each indexing group's latest commit runs ahead of what the index holds."""
    return index.commit_consistency(table(spark, root, "consumer_offsets"), table(spark, root, "index_docs"), list(groups))


def index_duplicate_docs(spark: SparkSession, root: str) -> DataFrame:
    """Document texts indexed under two or more ids."""
    return index.duplicates(table(spark, root, "index_docs"))


def index_reindex_with_stable_ids(spark: SparkSession, root: str, topic: str = INDEXED_TOPIC) -> DataFrame:
    """Write the legacy-id to stable-id mapping as a table and return it."""
    mapping = index.reindex_map(distinct(spark, root, topic), table(spark, root, "index_docs"))
    return write_table(mapping, f"{run_dir(spark, 'index_reindex_with_stable_ids')}/mapping")


def index_migration(spark: SparkSession, root: str, topic: str = INDEXED_TOPIC) -> DataFrame:
    """Rebuild the index as a new table: one document per record, under its stable id and
    stamped with its own time.  The old index stays as it is."""
    rebuilt = index.migrated(distinct(spark, root, topic), table(spark, root, "index_docs"))
    return write_table(rebuilt, f"{run_dir(spark, 'index_migration')}/index")


def frozen_stamp_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per stamp text, how far indexing trailed the stamp."""
    return index.stamp_drift(table(spark, root, "index_docs"))


def ingest_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate delay from record time to indexing per UTC day."""
    return index.latency_quantiles(records(spark, root).dropDuplicates(["topic", "partition", "offset"]),
                                   table(spark, root, "index_docs"))


def bulk_retry_plan(spark: SparkSession, root: str, max_attempts: int = 3) -> DataFrame:
    """Per document, whether to retry, or that it is done or failed."""
    return bulk.retry_plan(table(spark, root, "bulk_results"), max_attempts)


def bulk_failure_report(spark: SparkSession, root: str) -> DataFrame:
    """Documents that finally failed to index, by status and error type."""
    return bulk.failures(table(spark, root, "bulk_results"))


def batch_delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per micro-batch, items indexed, retried and failed."""
    return bulk.delivery_audit(table(spark, root, "bulk_results"))


def notices_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Write the de-duplicated Notices table and return it."""
    return write_table(notices.dedup(table(spark, root, "notices")), f"{run_dir(spark, 'notices_dedup')}/notices")


def notices_fill_from_contents(spark: SparkSession, root: str) -> DataFrame:
    """Write the Notices table with devices and dates filled in from the notices' messages."""
    filled = notices.fill_from_contents(table(spark, root, "notices"), table(spark, root, "devices"))
    return write_table(filled, f"{run_dir(spark, 'notices_fill_from_contents')}/notices")


def notices_unread_summary(spark: SparkSession, root: str) -> DataFrame:
    """Unread and total notices per device id, with the device key."""
    return notices.unread_summary(table(spark, root, "notices"), table(spark, root, "devices"))


def jdbc_create_table(spark: SparkSession, root: str) -> DataFrame:
    """Create a table with ``ID INT NOT NULL`` and ``name VARCHAR(200)`` from the
    device registry, then read it back.  Creating it again fails."""
    rows = table(spark, root, "devices").select(
        F.col("device_id").cast("int").alias("ID"),
        F.col("device_key").alias("name"),
    )
    target = ParquetTableTarget(f"{run_dir(spark, 'jdbc_create_table')}/TESTING2", id_column=None)
    target.create(rows, not_null=("ID",), max_lengths={"name": 200})
    out = target.read(spark)
    return out.select(F.col("ID").cast("int"), F.col("name").cast("string"))


# -- reference SQL (DuckDB, tables as views under their names) -------------------------

INDEX_DUPLICATE_DOCS_SQL = """
SELECT doc, count(*) AS copies, min(doc_id) AS first_doc_id, min(indexed_at) AS first_indexed_at
FROM index_docs GROUP BY doc HAVING count(*) > 1
"""

_LAST_RESPONSE = """
WITH l AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY attempt DESC, responded_at DESC,
                                        status DESC, error_type DESC NULLS LAST) AS rn
           FROM bulk_results WHERE doc_id IS NOT NULL)
"""

BULK_RETRY_PLAN_SQL = _LAST_RESPONSE + """
SELECT doc_id, attempt AS attempts, status AS last_status, error_type AS last_error_type,
       CASE WHEN status IN (200, 201) THEN 'done'
            WHEN status = 429 AND attempt < 3 THEN 'retry' ELSE 'failed' END AS action
FROM l WHERE rn = 1
"""

BULK_FAILURE_REPORT_SQL = _LAST_RESPONSE + """
SELECT status, error_type, count(*) AS documents
FROM l WHERE rn = 1 AND status NOT IN (200, 201) GROUP BY status, error_type
"""

BATCH_DELIVERY_AUDIT_SQL = """
WITH d AS (SELECT batch_id, doc_id, max(attempt) AS a, bool_or(status IN (200, 201)) AS ok
           FROM bulk_results WHERE doc_id IS NOT NULL GROUP BY 1, 2),
     b AS (SELECT batch_id, count(*) AS responses, max(took_ms) AS max_took_ms FROM bulk_results GROUP BY 1),
     s AS (SELECT batch_id, count(*) AS items, count(*) FILTER (WHERE ok) AS indexed,
                  count(*) FILTER (WHERE a > 1) AS retried FROM d GROUP BY 1)
SELECT b.batch_id, coalesce(s.items, 0) AS items, coalesce(s.indexed, 0) AS indexed,
       coalesce(s.retried, 0) AS retried, coalesce(s.items, 0) - coalesce(s.indexed, 0) AS failed,
       b.responses, b.max_took_ms
FROM b LEFT JOIN s USING (batch_id)
"""

NOTICES_DEDUP_SQL = """
SELECT min(id) AS id, device_id, type, contents, is_readed, created_at, count(*) AS copies
FROM notices GROUP BY device_id, type, contents, is_readed, created_at
"""

NOTICES_UNREAD_SUMMARY_SQL = """
WITH n AS (SELECT device_id, count(*) FILTER (WHERE NOT coalesce(is_readed, false)) AS unread,
                  count(*) AS total, max(created_at) AS latest_created_at
           FROM notices GROUP BY device_id)
SELECT n.device_id, d.device_key, n.unread, n.total, n.latest_created_at
FROM n LEFT JOIN devices d ON d.device_id = n.device_id
"""

JDBC_CREATE_TABLE_SQL = """
SELECT CAST(device_id AS INTEGER) AS ID, device_key AS name FROM devices
"""

INGEST_COMMIT_CONSISTENCY_SQL = """
WITH c AS (SELECT DISTINCT * FROM consumer_offsets WHERE group_id IN ('es-ingest', 'es-ingest-v2')),
     l AS (SELECT group_id, topic, "partition", committed_offset,
                  row_number() OVER (PARTITION BY group_id, topic, "partition"
                                     ORDER BY commit_time DESC, committed_offset DESC) AS rn FROM c),
     d AS (SELECT regexp_extract(doc_id, '^(.+):([0-9]{1,10}):([0-9]{1,19})$', 1) AS topic,
                  CAST(regexp_extract(doc_id, '^(.+):([0-9]{1,10}):([0-9]{1,19})$', 2) AS INTEGER) AS "partition",
                  CAST(regexp_extract(doc_id, '^(.+):([0-9]{1,10}):([0-9]{1,19})$', 3) AS BIGINT) AS o
           FROM index_docs WHERE regexp_matches(doc_id, '^(.+):([0-9]{1,10}):([0-9]{1,19})$')),
     m AS (SELECT topic, "partition", max(o) AS max_indexed_offset FROM d GROUP BY 1, 2)
SELECT l.group_id, l.topic, l."partition" AS partition_id, l.committed_offset, m.max_indexed_offset,
       coalesce(l.committed_offset > m.max_indexed_offset + 1, true) AS ahead
FROM l LEFT JOIN m USING (topic, "partition") WHERE rn = 1
"""
