"""Streaming behaviour on small record files built here: restarts from a checkpoint,
replayed batches, batching-independent state, window counts and per-batch laws."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from msgflow.operators.records import documents
from msgflow.sinks.preview import BatchPreview
from msgflow.sources.records import RECORD_SCHEMA, replay_stream
from msgflow.streaming.aggregations import hourly_key_counts, topic_windows
from msgflow.streaming.pipeline import  run_to_end, start_stream
from msgflow.streaming.state import DeviceStateMerge

BASE = datetime.datetime(2025, 3, 29, 22, 0, tzinfo=datetime.timezone.utc)


def _rec(topic, part, off, minutes, key, value, headers=None):
    return (None if key is None else key.encode(), None if value is None else value.encode("utf-8", "surrogatepass"),
            topic, part, off, BASE + datetime.timedelta(minutes=minutes), 0, headers)


def made_up_log():
    """Records made up for the test, in three arrival slices.  Includes a tombstone,
    invalid payloads, a duplicated row, a late record and a producer retry."""
    s0 = [
        _rec("trap.readings", 0, 10, 0, "TRP-1", '{"n": 1}'),
        _rec("trap.readings", 0, 11, 5, "TRP-2", "not json"),
        _rec("trap.readings", 1, 50, 7, "TRP-1", '{"n":2,"n":3}'),
        _rec("trap.status", 0, 100, 8, "TRP-1", '{"state":"ok"}'),
        _rec("trap.status", 0, 101, 9, "TRP-2", '{"state":5}'),
    ]
    s1 = [
        _rec("trap.readings", 0, 12, 70, "TRP-1", "[1,\n2]"),
        _rec("trap.readings", 0, 12, 70, "TRP-1", "[1,\n2]"),
        _rec("trap.readings", 1, 51, 75, None, None),
        _rec("trap.status", 0, 102, 80, "TRP-1", '{"state":"door_open"}'),
        _rec("trap.status", 1, 200, 2, "TRP-1", '{"state":"late"}'),
    ]
    s2 = [
        _rec("trap.readings", 0, 14, 130, "TRP-2", '{"n": 4}'),
        _rec("trap.readings", 0, 15, 130, "TRP-2", '{"n": 4}'),
        _rec("trap.readings", 0, 12, 70, "TRP-1", "[1,\n2]"),
        _rec("trap.status", 0, 103, 140, "TRP-2", None),
        _rec("trap.status", 0, 104, 150, "TRP-1", '{"state":"ok"} x'),
    ]
    return [s0, s1, s2]


def _land(spark, folder, slices):
    for i, rows in enumerate(slices):
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(f"{folder}/s{i}")


def _stream(spark, folder, per_trigger=1):
    return replay_stream(spark, f"{folder}/*", max_files_per_trigger=per_trigger, file_glob="*.parquet")


def _expected_docs(slices, topic="trap.readings"):
    from tests.brute import envelope, strict_json

    out = {}
    for rows in slices:
        for k, v, t, p, o, *_ in rows:
            if t != topic:
                continue
            payload = None if v is None else v.decode("utf-8", "replace")
            if strict_json(payload)[0]:
                out[f"{t}:{p}:{o}"] = envelope(payload).replace("\n", " ").replace("\r", " ")
    return out


class _CrashOnce:
    def __init__(self, at):
        self.at, self.fired = at, False

    def __call__(self, batch, batch_id):
        if batch_id == self.at and not self.fired:
            self.fired = True
            raise RuntimeError("stop after the index write")


def test_device_state_does_not_depend_on_batching(spark, scratch):
    log = made_up_log()
    _land(spark, f"{scratch}/in", log)
    results = []
    for per_trigger in (1, 3):
        merge = DeviceStateMerge(f"{scratch}/state{per_trigger}")
        stream = _stream(spark, f"{scratch}/in", per_trigger).filter("topic = 'trap.status'")
        run_to_end(start_stream(stream, merge, f"{scratch}/ck{per_trigger}", "available_now"))
        results.append({r.record_key: (r.state, r.partition_id, r.record_offset) for r in merge.read(spark).collect()})
    assert results[0] == results[1] == {"TRP-1": ("door_open", 0, 102)}


def test_window_counts_over_several_batches(spark, scratch):
    log = made_up_log()
    _land(spark, f"{scratch}/in", log)
    from msgflow.sinks.keyed import KeyedTable

    out = KeyedTable(f"{scratch}/w", ["topic", "window_start", "key"])
    run_to_end(start_stream(hourly_key_counts(_stream(spark, f"{scratch}/in")), out, f"{scratch}/ck",
                            "available_now", output_mode="update"))
    got = {(r.topic, r.window_start.hour): (r.records, r.distinct_keys) for r in topic_windows(out.read(spark)).collect()}
    seen = {}
    for rows in log:
        for k, v, t, p, o, ts, *_ in rows:
            seen[(t, p, o)] = (t, ts.hour, k)
    want = {}
    for t, h, k in seen.values():
        n, keys = want.get((t, h), (0, set()))
        want[(t, h)] = (n + 1, keys | ({k} if k is not None else set()))
    assert got == {k: (n, len(keys)) for k, (n, keys) in want.items()}


def test_preview_takes_at_most_n_plus_one_rows(spark, scratch):
    log = made_up_log()
    _land(spark, f"{scratch}/in", log)
    printed, stats = [], []
    preview = BatchPreview(2, emit=printed.append, record=lambda *a: stats.append(a))
    stream = _stream(spark, f"{scratch}/in").select(F.col("value").cast("string").alias("payload"))
    run_to_end(start_stream(stream, preview, f"{scratch}/ck", "available_now"))
    assert [s[1] for s in stats] == [5, 5, 5]
    assert all(s[2] == 2 and s[3] for s in stats)
    assert all(p.rstrip().endswith("...") for p in printed)


def test_interval_trigger_runs_until_stopped(spark, scratch):
    _land(spark, f"{scratch}/in", made_up_log())
    seen = []
    q = start_stream(_stream(spark, f"{scratch}/in"), lambda b, i: seen.append((i, b.count())),
                     f"{scratch}/ck", "1 second")
    try:
        q.processAllAvailable()
        assert q.isActive
    finally:
        q.stop()
    assert sum(n for _, n in seen) == 15
    assert [i for i, _ in seen] == list(range(len(seen)))


def test_published_commits_resume_a_second_restart(spark, scratch):
    from msgflow.operators.consumers import resume_positions
    from msgflow.sinks.commits import CommitLog

    log = made_up_log()
    _land(spark, f"{scratch}/in", log[:2])
    commits = CommitLog(f"{scratch}/commits", "g")
    stream = _stream(spark, f"{scratch}/in").filter("topic = 'trap.readings'")
    run_to_end(start_stream(stream, commits, f"{scratch}/ck", "available_now"))
    first = {}
    for rows in log[:2]:
        for k, v, t, p, o, *_ in rows:
            if t == "trap.readings":
                first[p] = max(first.get(p, -1), o + 1)
    written = commits.read(spark).groupBy("partition").agg(F.max("committed_offset").alias("c")).collect()
    assert {r.partition: r.c for r in written} == first

    all_records = spark.createDataFrame([r for rows in log for r in rows], RECORD_SCHEMA).filter("topic = 'trap.readings'")
    starts = {r.partition: (r.start_offset, r.reset_applied)
              for r in resume_positions(commits.read(spark), all_records, "g", "earliest").collect()}
    assert starts == {p: (o, False) for p, o in first.items()}


def test_drain_schedule_caps_partitions_per_batch(spark):
    from msgflow.operators.profile import drain_batches, drain_schedule

    rows = [_rec("t", p, o, o, "K", "{}") for p, n in ((0, 7), (1, 3), (2, 12)) for o in range(100, 100 + n)]
    schedule = drain_schedule(spark.createDataFrame(rows + rows[:4], RECORD_SCHEMA), limit=5, bucket_width=4)
    want = {(i // 5, p): (100 + i // 5 * 5, min(100 + n, 105 + i // 5 * 5) - 1) for p, n in ((0, 7), (1, 3), (2, 12)) for i in range(n)}
    assert {(r.batch_id, r.partition): (r.first_offset, r.last_offset) for r in schedule.collect()} == want
    batches = sorted(map(tuple, drain_batches(schedule).collect()))
    assert batches == [(0, 13, 3, False), (1, 7, 2, False), (2, 2, 1, True)]


@pytest.mark.parametrize("reset", ["latest", "earliest"])
def test_second_restart_delivers_only_new_records(spark, scratch, reset):
    from msgflow.plans.records import resume_from_committed_offsets

    def arrive(rows):
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/topic_records.parquet")

    def restart():
        got = resume_from_committed_offsets(spark, scratch, "g", "t", reset, work=f"{scratch}/group").collect()
        return sorted((r.partition_id, r.record_offset) for r in got)

    commits = [("g", "t", 0, 12, BASE, None)]
    schema = "group_id string, topic string, partition int, committed_offset long, commit_time timestamp, metadata string"
    spark.createDataFrame(commits, schema).write.parquet(f"{scratch}/consumer_offsets.parquet")
    arrive([_rec("t", p, o, o, "K", "{}") for p in (0, 1) for o in range(10, 15)])
    uncommitted = [(1, o) for o in range(10, 15)] if reset == "earliest" else []
    assert restart() == [(0, 12), (0, 13), (0, 14)] + uncommitted
    arrive([_rec("t", p, o, o, "K", "{}") for p in (0, 1) for o in range(15, 17)])
    assert restart() == [(0, 15), (0, 16), (1, 15), (1, 16)]
    assert restart() == []


def test_heavy_key_summary_bounds_over_batches(spark, scratch):
    import random

    from msgflow.streaming.heavy import HeavyKeySummary

    rnd = random.Random(3)
    keys = ["HOT"] * 30 + ["WARM"] * 12 + [f"K{i}" for i in range(60)]
    slices, true, off = [], {}, 0
    for s in range(4):
        rows = []
        for _ in range(120):
            k = rnd.choice(keys)
            rows.append(_rec("t", 0, off, off, k, "{}"))
            true[k] = true.get(k, 0) + 1
            off += 1
        slices.append(rows)
    _land(spark, f"{scratch}/in", slices)
    k = 6
    summary = HeavyKeySummary(f"{scratch}/hk", k=k, fan_out=4)
    run_to_end(start_stream(_stream(spark, f"{scratch}/in"), summary, f"{scratch}/ck", "available_now"))
    n = sum(true.values())
    est = {r.record_key: r.est_records for r in summary.heavy(spark, support=0.0).collect()}
    assert len(est) <= k
    for key, e in est.items():
        assert true[key] - n / (k + 1) <= e <= true[key]
    got = {r.record_key: r for r in summary.heavy(spark, support=0.2).collect()}
    assert all(true[key] >= 0.2 * n - n / (k + 1) for key in got)
    assert {key for key, c in true.items() if c >= 0.2 * n} <= set(got)
    assert all(r.topic_records == n for r in got.values())


def test_record_time_stamp_mode(spark):
    from tests.brute import envelope, iso_text

    rows = made_up_log()[0]
    docs = documents(spark.createDataFrame(rows, RECORD_SCHEMA), mode="record").collect()
    want = {f"{t}:{p}:{o}": envelope(None if v is None else v.decode(), iso_text(ts))
            for k, v, t, p, o, ts, *_ in rows}
    assert {d.doc_id: d.doc for d in docs} == want


def test_hourly_distinct_keys_over_batches(spark, scratch):
    from msgflow.sinks.keyed import KeyedTable
    from msgflow.streaming.aggregations import hourly_distinct_keys

    log = made_up_log()
    _land(spark, f"{scratch}/in", log)
    out = KeyedTable(f"{scratch}/h", ["topic", "hour_start"])
    run_to_end(start_stream(hourly_distinct_keys(_stream(spark, f"{scratch}/in")), out, f"{scratch}/ck",
                            "available_now", output_mode="update"))
    seen = {}
    for rows in log:
        for k, v, t, p, o, ts, *_ in rows:
            seen[(t, p, o)] = (t, ts.hour, k)
    want = {}
    for t, h, k in seen.values():
        n, keys = want.get((t, h), (0, set()))
        want[(t, h)] = (n + 1, keys | ({k} if k is not None else set()))
    got = {(r.topic, r.hour_start.hour): (r.records, r.approx_keys) for r in out.read(spark).collect()}
    assert got == {key: (n, len(keys)) for key, (n, keys) in want.items()}
