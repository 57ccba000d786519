"""Remaining jobs against plain-Python results and their stated laws."""

import collections
import datetime
import json

import pytest

from msgflow.plans import audits, ingest, records
from msgflow.sources.kafka import kafka_options
from tests import brute
from tests.conftest import data_root

DATASETS = ["sf0.01", "odd"]


def _root(ds):
    return f"{data_root()}/{ds}"


def _naive(t):
    return t.astimezone(brute.UTC).replace(tzinfo=None)


@pytest.mark.parametrize("ds", DATASETS)
def test_projections(spark, ds):
    rows = brute.distinct_records(_root(ds), "trap.readings")
    assert sorted((r.payload or "\0") for r in records.value_project(spark, _root(ds)).collect()) == sorted(
        (brute.dec(r["value"]) or "\0") for r in rows)
    kv = collections.Counter((r.record_key, r.payload) for r in records.key_value_project(spark, _root(ds)).collect())
    assert kv == collections.Counter((brute.dec(r["key"]), brute.dec(r["value"])) for r in rows)
    stamps = {(r.partition_id, r.record_offset): r.stamp_text for r in records.record_time_stamp(spark, _root(ds)).collect()}
    assert stamps == {(r["partition"], r["offset"]): brute.iso_text(r["timestamp"]) for r in rows}
    alerts = brute.distinct_records(_root(ds), "farm.alerts")
    notices = records.notice_project(spark, _root(ds)).collect()
    assert sorted((n.contents or "\0") for n in notices) == sorted((brute.dec(r["value"]) or "\0") for r in alerts)
    assert all((n.device_id, n.type, n.is_readed, n.created_at) == (None, None, False, None) for n in notices)


@pytest.mark.parametrize("ds", DATASETS)
def test_replay_dedup_keeps_each_record_once(spark, ds):
    out = records.replay_dedup(spark, _root(ds)).collect()
    keys = [(r.topic, r.partition, r.offset) for r in out]
    assert len(keys) == len(set(keys))
    assert set(keys) == {(r["topic"], r["partition"], r["offset"]) for r in brute.table(_root(ds), "topic_records")}


@pytest.mark.parametrize("ds", DATASETS)
def test_alert_windows(spark, ds):
    c = collections.Counter()
    for r in brute.distinct_records(_root(ds), "farm.alerts"):
        if r["key"] is not None:
            t = _naive(r["timestamp"]).replace(minute=0, second=0, microsecond=0)
            c[(brute.dec(r["key"]), t)] += 1
    want = {k: n for k, n in c.items() if n >= 3}
    got = {(r.record_key, r.window_start): r.alerts for r in records.alert_frequency_windows(spark, _root(ds)).collect()}
    assert got == want


@pytest.mark.parametrize("ds", DATASETS)
def test_device_status_table(spark, ds):
    best = {}
    for r in brute.distinct_records(_root(ds), "trap.status"):
        p = brute.dec(r["value"])
        if r["key"] is None or p is None or not brute.strict_json(p)[0]:
            continue
        v = json.loads(p)
        if not isinstance(v, dict) or not isinstance(v.get("state"), str):
            continue
        k = brute.dec(r["key"])
        order = (r["timestamp"], r["partition"], r["offset"])
        if k not in best or order > best[k][0]:
            best[k] = (order, v["state"])
    got = {r.record_key: (r.state, r.partition_id, r.record_offset)
           for r in ingest.device_status_upsert(spark, _root(ds)).collect()}
    assert got == {k: (s, o[1], o[2]) for k, (o, s) in best.items()}


@pytest.mark.parametrize("ds", DATASETS)
def test_stamp_audit_and_latency(spark, ds):
    docs = brute.table(_root(ds), "index_docs")
    groups = collections.defaultdict(list)
    for d in docs:
        if not brute.strict_json(d["doc"])[0]:
            continue
        text = json.loads(d["doc"]).get("timestamp")
        try:
            stamp = datetime.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%f%z")
        except (TypeError, ValueError):
            continue
        groups[(text, stamp)].append(d["indexed_at"])
    want = {t: (len(v), min(v), max(v), int((max(v) - s).total_seconds() // 1)) for (t, s), v in groups.items()}
    got = {r.stamp_text: (r.docs, r.first_indexed_at, r.last_indexed_at, r.max_drift_seconds)
           for r in audits.frozen_stamp_audit(spark, _root(ds)).collect()}
    assert {k: (v[0], v[3]) for k, v in got.items()} == {k: (v[0], v[3]) for k, v in want.items()}

    recs = {(r["topic"], r["partition"], r["offset"]): r["timestamp"] for r in brute.distinct_records(_root(ds))}
    days = collections.defaultdict(list)
    for d in docs:
        parts = d["doc_id"].rsplit(":", 2)
        if len(parts) != 3 or not parts[1].isdigit() or not parts[2].isdigit():
            continue
        ts = recs.get((parts[0], int(parts[1]), int(parts[2])))
        if ts is None:
            continue
        us = (d["indexed_at"] - ts) // datetime.timedelta(microseconds=1)
        days[_naive(d["indexed_at"]).date()].append(us // 1000)
    out = {r.day: r for r in audits.ingest_latency_quantiles(spark, _root(ds)).collect()}
    assert set(out) == set(days)
    for day, lats in days.items():
        s = sorted(lats)
        r = out[day]
        assert r.docs == len(s) and r.max_ms == s[-1]
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms)):
            lo = sum(1 for x in s if x < v)
            hi = sum(1 for x in s if x <= v)
            assert lo - 0.01 * len(s) <= q * len(s) <= hi + 0.01 * len(s)


@pytest.mark.parametrize("ds", DATASETS)
def test_upsert_keeps_other_ids(spark, ds):
    new = brute.accepted_docs(_root(ds))
    old = {d["doc_id"]: d["doc"] for d in brute.table(_root(ds), "index_docs")}
    want = {k: (v, "kept") for k, v in old.items()}
    want.update({k: (v, "new") for k, v in new.items()})
    got = {r.doc_id: (r.doc, r.origin) for r in ingest.search_index_upsert(spark, _root(ds)).collect()}
    assert {k: v[1] for k, v in got.items()} == {k: v[1] for k, v in want.items()}
    assert {k: v[0] for k, v in got.items() if v[1] == "new"} == new


@pytest.mark.parametrize("ds", DATASETS)
def test_batch_laws(spark, ds):
    n_all = len(brute.distinct_records(_root(ds)))
    n_topic = len(brute.distinct_records(_root(ds), "trap.readings"))
    mb = ingest.microbatch_trigger(spark, _root(ds)).collect()
    assert sum(r.records for r in mb) == n_all
    assert sorted(r.batch_id for r in mb) == list(range(len(mb)))
    pv = ingest.batch_preview(spark, _root(ds)).collect()
    assert sum(r.batch_rows for r in pv) == n_topic
    assert all(r.shown_rows == min(10, r.batch_rows) and r.has_more == (r.batch_rows > 10) for r in pv)
    lines = [r.line for r in ingest.document_file_sink(spark, _root(ds)).collect()]
    want = [brute.envelope(brute.dec(r["value"])).replace("\r", " ").replace("\n", " ")
            for r in brute.distinct_records(_root(ds), "trap.readings")]
    assert sorted(lines) == sorted(want)
    rl = ingest.batch_stamp(spark, _root(ds)).collect()
    assert {r.doc_id for r in rl} == set(brute.accepted_docs(_root(ds)))
    assert all(r.doc.startswith('{"timestamp":"' + r.stamp_text + '"') for r in rl)


def test_kafka_options():
    o = kafka_options("b:9092", "trap.readings", starting_offsets="earliest", group_id="g",
                      max_offsets_per_trigger=1000, extra={"kafka.security.protocol": "SSL"})
    assert o["subscribe"] == "trap.readings" and o["startingOffsets"] == "earliest"
    assert o["kafka.group.id"] == "g" and o["maxOffsetsPerTrigger"] == "1000" and o["includeHeaders"] == "true"
    assert o["kafka.security.protocol"] == "SSL"
    comma = kafka_options("b:9092", "a,b")
    assert "subscribe" not in comma and comma["subscribePattern"] == r"a,b"
    assert kafka_options("b:9092", ["x", "y", "x"])["subscribe"] == "x,y"
    with pytest.raises(ValueError):
        kafka_options("", "t")


@pytest.mark.parametrize("ds", DATASETS)
def test_splice_everything_mode_indexes_invalid_payloads_too(spark, ds):
    import datetime as dt

    rows = brute.distinct_records(_root(ds), "trap.readings")
    s = dt.datetime(2025, 3, 27, tzinfo=brute.UTC)
    ends = {}
    for r in rows:
        p = r["partition"]
        lo = ends.setdefault(p, [None, None])
        if r["timestamp"] <= s:
            lo[0] = r["offset"] if lo[0] is None else max(lo[0], r["offset"])
        lo[1] = r["offset"] if lo[1] is None else min(lo[1], r["offset"])
    start = {p: (a + 1 if a is not None else b) for p, (a, b) in ends.items()}
    want = {brute.doc_id(r): brute.envelope(brute.dec(r["value"])).replace("\r", " ").replace("\n", " ")
            for r in rows if r["offset"] >= start[r["partition"]]}
    got = {r.doc_id: r.doc for r in ingest.ingest_pipeline(spark, _root(ds)).collect()}
    assert got == want


@pytest.mark.parametrize("ds", DATASETS)
def test_daily_trap_counts(spark, ds):
    agg = {}
    for r in brute.distinct_records(_root(ds), "trap.readings"):
        p = brute.dec(r["value"])
        if r["key"] is None or p is None or not brute.strict_json(p)[0]:
            continue
        v = json.loads(p)
        if not isinstance(v, dict) or type(v.get("count")) is not int:
            continue
        key = (brute.dec(r["key"]), _naive(r["timestamp"]).date())
        a = agg.setdefault(key, [0, 0, None, set()])
        a[0] += 1
        a[1] += v["count"]
        a[2] = v["count"] if a[2] is None else max(a[2], v["count"])
        if isinstance(v.get("species"), list):
            a[3] |= {s for s in v["species"] if isinstance(s, str)}
    got = {(r.record_key, r.day): (r.readings, r.total_count, r.max_count, list(r.species))
           for r in records.daily_trap_counts(spark, _root(ds)).collect()}
    assert got == {k: (a[0], a[1], a[2], sorted(a[3], key=lambda x: x.encode())) for k, a in agg.items()}


@pytest.mark.parametrize("ds", DATASETS)
def test_index_coverage_by_day(spark, ds):
    missing = {(r.partition_id, r.record_offset) for r in audits.index_missing_records(spark, _root(ds)).collect()}
    per = collections.defaultdict(lambda: [0, 0])
    for r in brute.distinct_records(_root(ds), "trap.readings"):
        d = per[_naive(r["timestamp"]).date()]
        d[0] += 1
        d[1] += (r["partition"], r["offset"]) not in missing
    got = {r.day: (r.records, r.indexed, r.coverage) for r in audits.index_coverage_by_day(spark, _root(ds)).collect()}
    assert got == {d: (n, k, k / n) for d, (n, k) in per.items()}


def test_interval_trigger_stops_cleanly(spark):
    n_all = len(brute.distinct_records(_root("odd")))
    out = ingest.microbatch_trigger(spark, _root("odd"), interval="1 second", run_seconds=45).collect()
    assert sum(r.records for r in out) == n_all
    assert sorted(r.batch_id for r in out) == list(range(len(out)))


def test_unknown_topic_gives_no_rows(spark):
    root = _root("odd")
    for job in (records.rate_limited_batches, records.kafka_subscribe, ingest.stream_ingest_to_index,
                ingest.backfill_topic_to_index, ingest.device_status_upsert):
        assert job(spark, root, topic="no.such.topic").count() == 0, job.__name__


def test_kafka_reader_needs_only_the_connector(spark):
    from pyspark.errors import AnalysisException

    from msgflow.sources.kafka import kafka_batch, kafka_stream

    opts = kafka_options("broker:9092", "trap.readings")
    for read in (lambda: kafka_stream(spark, opts), lambda: kafka_batch(spark, opts)):
        with pytest.raises(AnalysisException, match="(?i)kafka"):
            read()
