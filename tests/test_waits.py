"""Documents without reply and silent devices, against plain Python."""

import collections
import datetime

import pytest
from pyspark.sql import functions as F

from msgflow.plans import ingest, records
from msgflow.sinks.relational import ParquetTableTarget
from msgflow.streaming.delivery import LedgerAppend
from msgflow.streaming.pipeline import run_to_end, start_stream
from msgflow.streaming.waits import SilenceAlarms
from tests import brute
from tests.conftest import data_root

DATASETS = ["sf0.01", "odd"]
DAY = datetime.timedelta(days=1)


@pytest.mark.parametrize("ds", DATASETS)
def test_unanswered_documents(spark, ds):
    root = f"{data_root()}/{ds}"
    answers = collections.defaultdict(list)
    for r in brute.table(root, "bulk_results"):
        answers[r["doc_id"]].append(r["responded_at"])
    minute = datetime.timedelta(minutes=1)
    wanted = {(brute.doc_id(r), r["timestamp"]) for r in brute.distinct_records(root, "trap.readings")
              if not any(r["timestamp"] <= t <= r["timestamp"] + minute for t in answers[brute.doc_id(r)])}
    got = ingest.unanswered_documents(spark, root).collect()
    assert {(r.doc_id, r.ts.astimezone(brute.UTC)) for r in got} == wanted and len(got) == len(wanted)


def _silences(root):
    rows = brute.distinct_records(root)
    end = max(r["timestamp"] for r in rows)
    times = collections.defaultdict(set)
    for r in rows:
        times[brute.dec(r["key"])].add(r["timestamp"])
    out = set()
    for d in brute.table(root, "devices"):
        seen = sorted(times.get(d["device_key"], ()))
        for last, after in zip(seen, [*seen[1:], None]):
            alarm = last + DAY
            if alarm <= end and (after is None or after > alarm) and (d["retired_at"] is None or d["retired_at"] > alarm):
                out.add((d["device_id"], last, alarm, after))
    return out


def _rows(df):
    return {(r[0], *(t and t.astimezone(brute.UTC) for t in r[1:])) for r in df.collect()}


@pytest.mark.parametrize("ds", DATASETS)
def test_silences(spark, ds):
    assert _rows(ingest.device_silence_alarms(spark, f"{data_root()}/{ds}")) == _silences(f"{data_root()}/{ds}")


def test_alarms_are_raised_once_cleared_and_withdrawn(spark, scratch):
    """Made-up records in five batches; the third brings one that was two days late."""
    at = lambda day: datetime.datetime(2025, 3, 1, tzinfo=brute.UTC) + day * DAY
    batches = [[("a", 0.0), ("b", 0.0)], [("b", 1.5)], [("a", 0.9), ("a", 1.8), ("c", 2.6)], [("a", 3.0)], [("b", 3.2)]]
    devices = spark.createDataFrame([(1, "a", None), (2, "b", None)], "device_id long, device_key string, retired_at timestamp")
    alarms = SilenceAlarms(devices, f"{scratch}/work")
    for batch in batches:
        rows = spark.createDataFrame([(k.encode(), at(t)) for k, t in batch], "key binary, timestamp timestamp")
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        stream = SilenceAlarms.hourly(spark.readStream.schema(rows.schema).parquet(f"{scratch}/log"))
        run_to_end(start_stream(stream, alarms, f"{scratch}/checkpoint", "available_now", output_mode="update"))
    events = collections.Counter((r.device_id, r.last_ts.astimezone(brute.UTC), r.event) for r in alarms.events(spark).collect())
    assert events == {(1, at(0), "raised"): 1, (1, at(0), "withdrawn"): 1, (2, at(0), "raised"): 1, (2, at(1.5), "raised"): 1,
                      (1, at(1.8), "raised"): 1, (2, at(1.5), "cleared"): 1}
    assert _rows(alarms.silences(spark)) == {(1, at(1.8), at(2.8), at(3.0)), (2, at(0), at(1), at(1.5)), (2, at(1.5), at(2.5), at(3.2))}


def test_a_batch_that_was_appended_in_part_is_completed(spark, scratch):
    """The made-up table lost half of a batch's rows, as after a crash of a database writer."""
    columns = "id long, device_id int, type string, contents string, is_readed boolean, created_at date"
    old = spark.createDataFrame([(7, 1, None, "old", False, None)], columns)
    docs = spark.createDataFrame([(f"d{i}", f"text {i % 3}") for i in range(10)], "doc_id string, payload string")
    whole, half = (ParquetTableTarget(f"{scratch}/{name}", id_column=None) for name in ("whole", "half"))
    whole.create(old)
    writer = LedgerAppend(whole, f"{scratch}/ledger")
    for _ in range(2):
        writer(docs, 0)
    rows = sorted(map(tuple, whole.read(spark).collect()))
    half.create(whole.read(spark).where("id = 7 OR id % 2 = 0"))
    LedgerAppend(half, f"{scratch}/ledger")(docs, 0)
    assert sorted(map(tuple, half.read(spark).collect())) == rows and [r[0] for r in rows] == list(range(7, 18))
