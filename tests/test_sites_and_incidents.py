"""Typed readings, degree days, implausible counts and alert incidents, against plain Python over
whole tables."""

import collections
import datetime
import json
import math
import os
import re
import statistics
import zoneinfo

import pyarrow.parquet as pq
import pytest

from msgflow.operators import site_days
from msgflow.operators.typed import ReadingsTable, typed_readings
from msgflow.plans import ingest, records
from msgflow.sources.records import RECORD_SCHEMA
from tests import brute
from tests.conftest import data_root

DATASETS = ["sf0.01", "odd"]
WHOLE = ("seq", "count", "battery_mv")


def _root(ds):
    return f"{data_root()}/{ds}"


def _object(r):
    text = brute.dec(r["value"])
    value = json.loads(text) if text is not None and brute.strict_json(text)[0] else None
    return value if isinstance(value, dict) else None


def _fits(name, v):
    """The member as its column holds it; null if it does not fit."""
    number = isinstance(v, (int, float)) and not isinstance(v, bool)
    if name in WHOLE:
        return v if number and isinstance(v, int) and -(2**63) <= v < 2**63 else None
    if name in ("temp_c", "humidity"):
        return float(v) if number and math.isfinite(v) else None
    if name == "species":
        return tuple(v) if isinstance(v, list) and all(isinstance(s, str) for s in v) else None
    if name == "at" and isinstance(v, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z", v):
        try:
            return datetime.datetime.fromisoformat(v)
        except ValueError:
            return None
    return v if name == "device" and isinstance(v, str) else None


NAMES = ("device", "seq", "at", "count", "species", "temp_c", "humidity", "battery_mv")


def _typed(r):
    o = _object(r)
    values = [_fits(n, o.get(n)) for n in NAMES]
    misfits = sorted(n for n, v in zip(NAMES, values) if o.get(n) is not None and v is None)
    return (r["partition"], r["offset"], r["timestamp"], brute.dec(r["key"]), *values, tuple(misfits))


def _plain(row):
    as_plain = lambda v: v.astimezone(brute.UTC) if isinstance(v, datetime.datetime) else tuple(v) if isinstance(v, list) else v
    return tuple(map(as_plain, row))


@pytest.mark.parametrize("ds", DATASETS)
def test_readings_table(spark, ds):
    got = [_plain(r) for r in records.readings_table(spark, _root(ds)).collect()]
    want = [_typed(r) for r in brute.distinct_records(_root(ds), "trap.readings") if _object(r) is not None]
    assert collections.Counter(got) == collections.Counter(want) and want


def test_values_that_do_not_fit_are_named(spark, scratch):
    payloads = [
        '{"device":5,"seq":1.0,"count":"7","battery_mv":9223372036854775808,"temp_c":1e999,"humidity":true,"species":["a",null],"at":"2025-02-30T00:00:00.000Z"}',
        '{"device":null,"seq":-3,"count":1e0,"temp_c":1,"humidity":0.25,"species":[],"at":"2025-03-01T24:00:00.000Z"}',
        '{"at":"2025-03-01T10:00:00.000Z\\n","species":["b","a","b"],"temp_c":"1","battery_mv":9223372036854775807}',
        '{"at":"2025-03-01T10:00:60.000Z","species":"a","humidity":12345678901234567890123456789012345678901234567890}',
        '{"at":"2025-03-01T10:00:00.123Z"}', "{}", "[]", "null", "x", " ", '{"a":1,"a":2}', None,
    ]
    when = datetime.datetime(2025, 3, 1, tzinfo=brute.UTC)
    rows = [(None, None if p is None else p.encode(), "t", 0, n, when, 0, None) for n, p in enumerate(payloads)]
    table = ReadingsTable(f"{scratch}/readings")
    table.write(typed_readings(spark.createDataFrame(rows, RECORD_SCHEMA)))
    sent = [{"value": r[1], "key": None, "partition": 0, "offset": r[4], "timestamp": when} for r in rows]
    got = sorted(_plain(r) for r in table.readings(spark).collect())
    assert got == [_typed(r) for r in sent[:6]]
    refused = {r.record_offset: (r.reason, r.payload) for r in table.quarantine(spark).collect()}
    reasons = ["not_object", "not_object", "not_json", "empty", "duplicate_key", "no_payload"]
    assert refused == {n: (why, payloads[n]) for n, why in enumerate(reasons, 6)}


def _placed(ds, name):
    devices = collections.defaultdict(list)
    for d in brute.table(_root(ds), "devices"):
        devices[d["device_key"]].append(d)
    for r in brute.distinct_records(_root(ds), "trap.readings"):
        for d in devices.get(brute.dec(r["key"]), []) if r["key"] is not None else []:
            value = _fits(name, (_object(r) or {}).get(name))
            if value is not None:
                site = None if d["site"] is None else d["site"].strip(" ").lower()
                yield d, r, (site, r["timestamp"].astimezone(zoneinfo.ZoneInfo(d["zone"] or "UTC")).date()), value


@pytest.mark.parametrize("ds", DATASETS)
def test_degree_days(spark, ds):
    days = collections.defaultdict(list)
    for _, _, group, value in _placed(ds, "temp_c"):
        days[group].append(value)
    totals, want = collections.Counter(), {}
    for (site, day), temps in sorted(days.items(), key=lambda g: g[0][1]):
        gained = max((min(temps) + max(temps)) / 2 - 10, 0)
        totals[site] += gained
        want[site, day] = pytest.approx((min(temps), max(temps), gained, totals[site]))
    rows = records.degree_days_by_site(spark, _root(ds)).collect()
    assert {(r.site, r.day): tuple(r)[2:] for r in rows} == want and len(rows) == len(want) > 0


@pytest.mark.parametrize("ds", DATASETS)
@pytest.mark.parametrize("factor", [10, 1])
def test_implausible_counts(spark, ds, factor):
    groups = collections.defaultdict(list)
    for d, r, group, value in _placed(ds, "count"):
        groups[group].append((d["device_id"], r["partition"], r["offset"], value))
    want = collections.Counter()
    for group, sent in groups.items():
        median = statistics.median(float(s[3]) for s in sent)
        spread = statistics.median(abs(s[3] - median) for s in sent)
        want.update((*s[:3], *group, s[3], median, spread) for s in sent if abs(s[3] - median) > factor * max(spread, 1))
    readings = records.subscribe(records.records(spark, _root(ds)), "trap.readings")
    got = site_days.implausible_counts(readings, records.table(spark, _root(ds), "devices"), factor)
    assert collections.Counter(map(tuple, got.collect())) == want
    assert want or factor == 10 or ds == "odd"


def _incidents(rows):
    keys = collections.defaultdict(list)
    for r in rows:
        if r["key"] is not None:
            keys[brute.dec(r["key"])].append((r["timestamp"], _object(r) or {}))
    for key, sent in keys.items():
        runs = []
        for when, payload in sorted(sent, key=lambda s: s[0]):
            if not runs or when - runs[-1][-1][0] >= datetime.timedelta(minutes=15):
                runs.append([])
            runs[-1].append((when, payload))
        for run in runs:
            texts = [tuple(sorted({p[n] for _, p in run if isinstance(p.get(n), str)}, key=str.encode)) for n in ("level", "message")]
            yield key, run[0][0], run[-1][0], len(run), *texts


@pytest.mark.parametrize("ds", DATASETS)
@pytest.mark.parametrize("batches", [1, 7])
def test_alert_incidents(spark, scratch, ds, batches):
    root = _root(ds)
    if batches > 1:
        # The same records in several arrival files; made up for the test, every fiftieth comes 3 days late.
        whole = pq.read_table(f"{root}/topic_records.parquet")
        delay = [datetime.timedelta(days=3 * (n % 50 == 0)) for n in range(len(whole))]
        arrival = [when + late for when, late in zip(whole["timestamp"].to_pylist(), delay)]
        whole = whole.take(sorted(range(len(whole)), key=arrival.__getitem__))
        size = -(-len(whole) // batches)
        os.makedirs(f"{scratch}/topic_records.parquet")
        for n in range(batches):
            path = f"{scratch}/topic_records.parquet/part-{n}.parquet"
            pq.write_table(whole.slice(n * size, size), path)
            os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))
        root = scratch
    got = [_plain(r) for r in ingest.alert_incidents(spark, root, max_files_per_trigger=1).collect()]
    want = list(_incidents(brute.distinct_records(_root(ds), "farm.alerts")))
    assert collections.Counter(got) == collections.Counter(want) and want


def test_late_alerts_join_incidents_and_replays_change_nothing(spark, scratch):
    from msgflow.streaming.incidents import IncidentLog

    start = datetime.datetime(2025, 3, 1, tzinfo=brute.UTC)

    def batch(*minutes):
        rows = [("k", start + datetime.timedelta(minutes=m), f"l{m % 2}", None) for m in minutes]
        return spark.createDataFrame(rows, "record_key string, timestamp timestamp, level string, message string")

    log = IncidentLog(f"{scratch}/incidents")
    read = lambda: sorted(((r.started_at.astimezone(brute.UTC) - start).seconds // 60, r.alerts, r.levels) for r in log.read(spark).collect())
    assert read() == []
    log(batch(0, 15, 28), 0)
    assert read() == [(0, 1, ["l0"]), (15, 2, ["l0", "l1"])]
    for _ in range(2):
        log(batch(14), 1)
        assert read() == [(0, 4, ["l0", "l1"])]
    log(batch(6 * 1440 + 60), 2)
    log(batch(6 * 1440 + 100), 3)
    assert read() == [(0, 4, ["l0", "l1"]), (60, 1, ["l0"]), (100, 1, ["l0"])]
