"""State histories, alert context, outbreak warnings, index migration and filled notices,
against plain Python over whole tables."""

import collections
import datetime
import itertools
import json

import pytest
from pyspark.sql import functions as F

from msgflow.operators import history, index, notices, readings
from msgflow.plans import audits, records
from tests import brute
from tests.conftest import data_root

DATASETS = ["sf0.01", "odd"]


def _root(ds):
    return f"{data_root()}/{ds}"


def _object(r):
    """The payload as a dictionary, with member text kept for whole numbers; else {}."""
    text = brute.dec(r["value"])
    if text is None or not brute.strict_json(text)[0]:
        return {}
    value = json.loads(text)
    return value if isinstance(value, dict) else {}


def _order(r):
    return r["timestamp"], r["partition"], r["offset"]


def _history(rows):
    keys = collections.defaultdict(list)
    for r in rows:
        if r["key"] is not None and isinstance(state := _object(r).get("state"), str):
            keys[brute.dec(r["key"])].append((*_order(r), state.lower()))
    out = set()
    for key, seen in keys.items():
        runs = [list(run) for _, run in itertools.groupby(sorted(seen), key=lambda s: s[3])]
        for no, run in enumerate(runs):
            after = runs[no + 1][0][0] if no + 1 < len(runs) else None
            out.add((key, no + 1, run[0][3], run[0][0], after, len(run)))
    return out


def _utc(rows):
    utc = lambda v: v.astimezone(brute.UTC) if isinstance(v, datetime.datetime) else v
    return {tuple(map(utc, r)) for r in rows}


@pytest.mark.parametrize("ds", DATASETS)
@pytest.mark.parametrize("seconds", [600, 86400])
def test_state_history(spark, monkeypatch, ds, seconds):
    monkeypatch.setattr(history, "CUT_SECONDS", seconds)
    got = records.device_state_history(spark, _root(ds)).collect()
    assert _utc(got) == _history(brute.distinct_records(_root(ds), "trap.status")) and len(got) == len(set(got))


@pytest.mark.parametrize("ds", DATASETS)
def test_alert_context(spark, ds):
    devices = {}
    for d in brute.table(_root(ds), "devices"):
        devices[d["device_key"]] = min(devices.get(d["device_key"], (d["device_id"], d["site"])), (d["device_id"], d["site"]), key=lambda x: x[0])
    sent = collections.defaultdict(list)
    rows = brute.distinct_records(_root(ds))
    for r in rows:
        o = _object(r)
        image = o.get("image")
        value = {"trap.readings": o.get("count"), "trap.status": o.get("state"), "trap.captures": image.get("uri") if isinstance(image, dict) else None}.get(r["topic"])
        right = isinstance(value, str) if r["topic"] != "trap.readings" else type(value) is int and abs(value) < 2**63
        if r["key"] is not None and right:
            sent[brute.dec(r["key"]), r["topic"]].append((*_order(r), value))
    wanted = set()
    for r in rows:
        if r["topic"] == "farm.alerts":
            key, out = brute.dec(r["key"]), []
            for topic in ("trap.readings", "trap.status", "trap.captures"):
                last = max((s for s in sent[key, topic] if s[0] <= r["timestamp"]), default=(None,) * 4)
                out += [last[3], last[0]]
            wanted.add((r["partition"], r["offset"], r["timestamp"], brute.dec(r["value"]), *devices.get(key, (None, None)), *out))
    got = records.alert_context(spark, _root(ds)).collect()
    assert _utc(got) == wanted and len(got) == len(wanted) and any(r.last_count is not None for r in got)


@pytest.mark.parametrize("ds", DATASETS)
def test_outbreak_warnings(spark, ds):
    pressure = [r.asDict() for r in records.pest_pressure_by_site(spark, _root(ds)).collect()]
    got = records.pest_outbreak_warnings(spark, _root(ds), factor=1, min_pests=3).collect()
    assert set(map(tuple, got)) == _warnings(pressure, 1, 3) and got


def _warnings(pressure, factor, least):
    pests = {(r["site"], r["species"], r["day"]): r["pests"] for r in pressure}
    first = {}
    for r in pressure:
        first[r["site"]] = min(first.get(r["site"], r["day"]), r["day"])
    out = set()
    for (site, species, day), n in pests.items():
        week = sum(pests.get((site, species, day - datetime.timedelta(d)), 0) for d in range(1, 8))
        if n >= least and 7 * n > factor * week and (day - first[site]).days >= 7:
            out.add((site, day, species, n, week))
    return out


def test_outbreaks_after_gaps_and_in_first_weeks(spark):
    day = lambda n: datetime.date(2025, 3, 1) + datetime.timedelta(n)
    rows = [("a", 0, "x", 5), ("a", 6, "y", 90), ("a", 7, "x", 40), ("a", 8, "x", 40), ("a", 15, "x", 61), ("a", 16, "x", 19),
            (None, 0, "x", 1), (None, 30, "x", 20), ("b", 3, "x", 900)]
    rows = [dict(zip(("site", "day", "species", "pests"), (s, day(d), k, n))) for s, d, k, n in rows]
    frame = spark.createDataFrame(rows, "site string, day date, species string, pests long")
    got = set(map(tuple, readings.outbreaks(frame).collect()))
    assert got == _warnings(rows, 3, 20) and {(s, d) for s, d, *_ in got} == {("a", day(7)), ("a", day(8)), ("a", day(15)), (None, day(30))}


@pytest.mark.parametrize("ds", DATASETS)
def test_index_migration(spark, ds):
    recs = {brute.doc_id(r): r for r in brute.distinct_records(_root(ds), "trap.readings")}
    by_text = collections.defaultdict(list)
    for i, r in recs.items():
        by_text[brute.null_text(brute.dec(r["value"]))].append(i)
    groups, wanted = collections.defaultdict(list), set()
    docs = brute.table(_root(ds), "index_docs")
    for d in docs:
        same = [d["doc_id"]] if d["doc_id"] in recs else by_text.get(brute.data_text(d["doc"]), [])
        if len(same) == 1:
            groups[same[0]].append(d)
        else:
            wanted.add((d["doc_id"], d["doc"], "kept", 1))
    for i, old in groups.items():
        text = brute.data_text(max(old, key=lambda d: d["doc_id"] == i)["doc"])
        wanted.add((i, brute.envelope(text, brute.iso_text(recs[i]["timestamp"])), "migrated", len(old)))
    got = audits.index_migration(spark, _root(ds))
    assert set(map(tuple, got.collect())) == wanted and got.agg(F.sum("old_docs")).first()[0] == len(docs)
    log = records.distinct(spark, _root(ds), "trap.readings")
    again = index.migrated(log, got)
    assert again.select("doc_id", "doc").exceptAll(got.select("doc_id", "doc")).isEmpty() and again.count() == got.count()


def test_the_document_under_the_stable_id_wins(spark):
    """Made-up documents of one record that differ in their data text."""
    log = records.records(spark, _root("sf0.001")).where("topic = 'trap.readings' AND value IS NOT NULL").orderBy("partition", "offset").limit(1)
    r = log.first().asDict()
    docs = [(brute.doc_id(r), brute.envelope('{"other": 1}')), ("generated", brute.envelope(brute.dec(r["value"]))), ("lost", "no document")]
    got = index.migrated(log, spark.createDataFrame(docs, "doc_id string, doc string")).collect()
    assert {(x.doc_id, x.outcome, x.old_docs) for x in got} == {(docs[0][0], "migrated", 2), ("lost", "kept", 1)}
    assert next(x.doc for x in got if x.outcome == "migrated").endswith('"index":{"data":{"other": 1}}}')


@pytest.mark.parametrize("ds", DATASETS)
def test_notices_are_filled_from_their_messages(spark, ds):
    ids = {}
    for d in brute.table(_root(ds), "devices"):
        ids[d["device_key"]] = min(ids.get(d["device_key"], d["device_id"]), d["device_id"])
    wanted = set()
    for n in brute.table(_root(ds), "notices"):
        o = _object({"value": None if n["contents"] is None else n["contents"].encode()})
        device, at = o.get("device"), o.get("at")
        if n["device_id"] is None and isinstance(device, str):
            n["device_id"] = ids.get(device)
        if n["created_at"] is None and isinstance(at, str) and len(at) == 24:
            try:
                n["created_at"] = datetime.datetime.strptime(at, "%Y-%m-%dT%H:%M:%S.%fZ").date()
            except ValueError:
                pass
        wanted.add(tuple(n.values()))
    got = audits.notices_fill_from_contents(spark, _root(ds))
    assert set(map(tuple, got.collect())) == wanted and got.where("device_id IS NOT NULL").count() > 0
    again = notices.fill_from_contents(got, spark.read.parquet(f"{_root(ds)}/devices.parquet"))
    assert again.exceptAll(got).isEmpty() and again.count() == got.count()
