"""Each query whose result SQL can state exactly, compared with its reference SQL on
the generated tables and on the small table set with nulls and repeats."""

import pytest

from msgflow.plans import audits, ingest, records
from tests.compare import assert_same, duck
from tests.conftest import data_root

CASES = {
    "kafka_subscribe": (records.kafka_subscribe, records.KAFKA_SUBSCRIBE_SQL),
    "kafka_subscribe_topics": (records.kafka_subscribe_topics, records.KAFKA_SUBSCRIBE_TOPICS_SQL),
    "kafka_start_offsets": (records.kafka_start_offsets, records.KAFKA_START_OFFSETS_SQL),
    "stable_doc_id": (records.stable_doc_id, records.STABLE_DOC_ID_SQL),
    "ingest_stamp": (records.ingest_stamp, records.INGEST_STAMP_SQL),
    "iso8601_zoned": (records.iso8601_zoned, records.ISO8601_ZONED_SQL),
    "record_time_stamp": (records.record_time_stamp, records.RECORD_TIME_STAMP_SQL),
    "topic_partition_stats": (records.topic_partition_stats, records.TOPIC_PARTITION_STATS_SQL),
    "offset_gap_report": (records.offset_gap_report, records.OFFSET_GAP_REPORT_SQL),
    "late_record_report": (records.late_record_report, records.LATE_RECORD_REPORT_SQL),
    "rate_limited_batches": (records.rate_limited_batches, records.RATE_LIMITED_BATCHES_SQL),
    "device_last_seen": (records.device_last_seen, records.DEVICE_LAST_SEEN_SQL),
    "silent_devices": (records.silent_devices, records.SILENT_DEVICES_SQL),
    "consumer_lag": (records.consumer_lag, records.CONSUMER_LAG_SQL),
    "out_of_range_commits": (records.out_of_range_commits, records.OUT_OF_RANGE_COMMITS_SQL),
    "commit_regressions": (records.commit_regressions, records.COMMIT_REGRESSIONS_SQL),
    "resume_from_committed_offsets": (records.resume_from_committed_offsets, records.RESUME_FROM_COMMITTED_OFFSETS_SQL),
    "index_duplicate_docs": (audits.index_duplicate_docs, audits.INDEX_DUPLICATE_DOCS_SQL),
    "ingest_commit_consistency": (audits.ingest_commit_consistency, audits.INGEST_COMMIT_CONSISTENCY_SQL),
    "bulk_retry_plan": (audits.bulk_retry_plan, audits.BULK_RETRY_PLAN_SQL),
    "bulk_failure_report": (audits.bulk_failure_report, audits.BULK_FAILURE_REPORT_SQL),
    "batch_delivery_audit": (audits.batch_delivery_audit, audits.BATCH_DELIVERY_AUDIT_SQL),
    "notices_dedup": (audits.notices_dedup, audits.NOTICES_DEDUP_SQL),
    "notices_unread_summary": (audits.notices_unread_summary, audits.NOTICES_UNREAD_SUMMARY_SQL),
    "jdbc_create_table": (audits.jdbc_create_table, audits.JDBC_CREATE_TABLE_SQL),
    "event_time_window_counts": (ingest.event_time_window_counts, ingest.EVENT_TIME_WINDOW_COUNTS_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, dataset):
    root = f"{data_root()}/{dataset}"
    job, sql = CASES[name]
    assert_same(job(spark, root), duck(root), sql)
