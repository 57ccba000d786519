"""Records and documents are accounted for: folder tables, late records, bulk replies."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from msgflow.plans import ingest
from msgflow.plans.common import record_stream
from msgflow.sources.records import read_records
from msgflow.streaming.pipeline import dedup_replayed, run_to_end, start_stream
from tests.conftest import data_root


def test_stream_reads_a_folder_of_part_files_like_a_single_file(spark, scratch):
    source = f"{data_root()}/sf0.001"
    table = read_records(spark, f"{source}/topic_records.parquet")
    table.repartition(3).write.parquet(f"{scratch}/topic_records.parquet")
    table.limit(5).write.parquet(f"{scratch}/topic_records_old.parquet")
    single = ingest.device_status_upsert(spark, source).collect()
    assert single and sorted(ingest.device_status_upsert(spark, scratch).collect()) == sorted(single)


def test_records_behind_the_watermark_fail_the_run(spark, scratch):
    table = read_records(spark, f"{data_root()}/sf0.001/topic_records.parquet")
    path = f"{scratch}/topic_records.parquet"
    newest = table.agg(F.max("timestamp")).first()[0]
    recent = F.col("timestamp") > F.lit(newest) - F.expr("INTERVAL 1 DAY")
    parts = [table.where(recent & (F.col("offset") % 2 == half)) for half in (0, 1)]
    for when, part in enumerate([*parts, table.where(~recent)]):
        before = set(os.listdir(path)) if os.path.isdir(path) else set()
        part.coalesce(1).write.mode("append").parquet(path)
        for name in set(os.listdir(path)) - before:
            os.utime(f"{path}/{name}", (10**9 + when, 10**9 + when))
    stream = dedup_replayed(record_stream(spark, scratch, max_files_per_trigger=1), "1 hour")
    query = start_stream(stream, lambda batch, batch_id: batch.count(), f"{scratch}/checkpoint", "available_now")
    with pytest.raises(RuntimeError, match="behind its watermark"):
        run_to_end(query)


def test_late_records_are_noticed_in_runs_of_many_batches(spark, scratch):
    """The third of 108 batches holds a record that is far too late."""
    table = read_records(spark, f"{data_root()}/sf0.001/topic_records.parquet").where("topic = 'trap.readings'")
    rows = table.dropDuplicates(["partition", "offset"]).orderBy("timestamp").limit(108).toArrow()
    order = [50, 107, 0, *range(1, 50), *range(51, 107)]
    os.makedirs(f"{scratch}/topic_records.parquet")
    for when, at in enumerate(order):
        path = f"{scratch}/topic_records.parquet/part-{when:03}.parquet"
        pq.write_table(rows.slice(at, 1), path)
        os.utime(path, (10**9 + when, 10**9 + when))
    stream = dedup_replayed(record_stream(spark, scratch, max_files_per_trigger=1), "1 second").select("offset")
    query = start_stream(stream, lambda batch, batch_id: batch.count(), f"{scratch}/checkpoint", "available_now")
    with pytest.raises(RuntimeError, match="behind its watermark"):
        run_to_end(query)
