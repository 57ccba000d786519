"""Record-level jobs checked against plain-Python results over whole tables."""

import collections

import pytest

from msgflow.plans import audits, ingest, records
from tests import brute
from tests.conftest import data_root

DATASETS = ["sf0.01", "odd"]


def _root(ds):
    return f"{data_root()}/{ds}"


def _ts(v):
    return None if v is None else v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(brute.UTC).replace(tzinfo=None)


@pytest.mark.parametrize("ds", DATASETS)
def test_payload_validate_matches_strict_parser(spark, ds):
    got = {(r.topic, r.partition_id, r.record_offset): (r.accepted, r.reason)
           for r in records.payload_validate(spark, _root(ds)).collect()}
    want = {(r["topic"], r["partition"], r["offset"]): brute.strict_json(brute.dec(r["value"]))
            for r in brute.distinct_records(_root(ds))}
    assert got == want


@pytest.mark.parametrize("ds", DATASETS)
def test_record_decode_and_validity(spark, ds):
    rows = brute.distinct_records(_root(ds))
    got = {(r.topic, r.partition_id, r.record_offset): (r.record_key, r.payload)
           for r in records.record_decode(spark, _root(ds)).collect()}
    assert got == {(r["topic"], r["partition"], r["offset"]): (brute.dec(r["key"]), brute.dec(r["value"])) for r in rows}

    def valid(b):
        if b is None:
            return True
        try:
            bytes(b).decode("utf-8", "strict")
            return True
        except UnicodeDecodeError:
            return False

    want = {(r["topic"], r["partition"], r["offset"]): (not valid(r["key"]), not valid(r["value"]),
                                                         None if r["value"] is None else len(r["value"]))
            for r in rows if not valid(r["key"]) or not valid(r["value"])}
    got = {(r.topic, r.partition_id, r.record_offset): (r.bad_key, r.bad_value, r.value_bytes)
           for r in records.invalid_utf8_records(spark, _root(ds)).collect()}
    assert got == want


@pytest.mark.parametrize("ds", DATASETS)
def test_zoned_text_matches_zoneinfo(spark, ds):
    got = {(r.topic, r.partition_id, r.record_offset): r.text for r in records.iso8601_zoned(spark, _root(ds)).collect()}
    want = {(r["topic"], r["partition"], r["offset"]): brute.iso_text(r["timestamp"])
            for r in brute.distinct_records(_root(ds))}
    assert got == want


@pytest.mark.parametrize("ds", DATASETS)
def test_envelopes_and_bulk_lines(spark, ds):
    rows = brute.distinct_records(_root(ds), "trap.readings")
    got = {(r.partition_id, r.record_offset): r.doc for r in records.json_envelope(spark, _root(ds)).collect()}
    assert got == {(r["partition"], r["offset"]): brute.envelope(brute.dec(r["value"])) for r in rows}
    lines = records.bulk_ndjson_lines(spark, _root(ds)).collect()
    docs = brute.accepted_docs(_root(ds))
    assert {r.doc_id for r in lines} == set(docs)
    assert {r.doc_id: r.line for r in lines if r.line_no == 1} == docs
    assert all("\n" not in r.line and "\r" not in r.line for r in lines)


@pytest.mark.parametrize("ds", DATASETS)
def test_index_writers_agree(spark, ds):
    docs = brute.accepted_docs(_root(ds))
    for job in (ingest.backfill_topic_to_index, ingest.search_index_sink):
        got = {r.doc_id: r.doc for r in job(spark, _root(ds)).collect()}
        assert got == docs, job.__name__
    got = {r.doc_id: r.doc for r in ingest.stream_ingest_to_index(spark, _root(ds), start="earliest").collect()}
    assert got == docs


@pytest.mark.parametrize("ds", DATASETS)
def test_quarantine_splits_every_record_once(spark, ds):
    out = ingest.validated_ingest_with_quarantine(spark, _root(ds)).collect()
    want = {}
    for r in brute.distinct_records(_root(ds), "trap.readings"):
        p = brute.dec(r["value"])
        ok, reason = brute.strict_json(p)
        want[brute.doc_id(r)] = ("indexed" if ok else "quarantined", reason, p)
    assert len(out) == len(want)
    assert {r.doc_id: (r.outcome, r.reason, r.payload) for r in out} == want


@pytest.mark.parametrize("ds", DATASETS)
def test_hot_keys(spark, ds):
    got = {(r.topic, r.rank, r.record_key, r.records, round(r.share, 12))
           for r in records.hot_key_report(spark, _root(ds)).collect()}
    assert got == brute.hot_keys(_root(ds))


@pytest.mark.parametrize("ds", DATASETS)
def test_key_audits(spark, ds):
    rows = brute.distinct_records(_root(ds))
    devices = {d["device_key"] for d in brute.table(_root(ds), "devices")}
    agg = collections.defaultdict(lambda: [0, set(), None, None])
    for r in rows:
        k = brute.dec(r["key"])
        if k is None or k in devices:
            continue
        a = agg[k]
        a[0] += 1
        a[1].add(r["topic"])
        t = brute._ts(r["timestamp"]) if hasattr(brute, "_ts") else r["timestamp"]
        a[2] = t if a[2] is None or t < a[2] else a[2]
        a[3] = t if a[3] is None or t > a[3] else a[3]
    got = {r.record_key: (r.records, tuple(r.topics)) for r in records.unknown_device_keys(spark, _root(ds)).collect()}
    assert got == {k: (a[0], tuple(sorted(a[1]))) for k, a in agg.items()}

    parts = collections.defaultdict(lambda: [set(), 0])
    for r in rows:
        if r["key"] is not None:
            p = parts[(r["topic"], bytes(r["key"]))]
            p[0].add(r["partition"])
            p[1] += 1
    want = {(t, brute.dec(k)): (sorted(p[0]), p[1]) for (t, k), p in parts.items() if len(p[0]) > 1}
    got = {(r.topic, r.record_key): (list(r.partitions), r.records)
           for r in records.key_partition_consistency(spark, _root(ds)).collect()}
    assert got == want


@pytest.mark.parametrize("ds", DATASETS)
def test_compaction_and_retries(spark, ds):
    rows = brute.distinct_records(_root(ds))
    latest = {}
    for r in rows:
        if r["topic"] == "trap.status" and r["key"] is not None:
            k = (r["partition"], bytes(r["key"]))
            if k not in latest or r["offset"] > latest[k]["offset"]:
                latest[k] = r
    want = {(r["partition"], r["offset"]): (brute.dec(r["key"]), brute.dec(r["value"]))
            for r in latest.values() if r["value"] is not None}
    got = {(r.partition_id, r.record_offset): (r.record_key, r.payload)
           for r in records.topic_compaction(spark, _root(ds)).collect()}
    assert got == want

    groups = collections.defaultdict(list)
    for r in rows:
        groups[(r["topic"], r["partition"], r["key"], r["value"], r["timestamp"])].append(r["offset"])
    want = {(k[0], k[1], min(v)): (len(v), brute.dec(k[2]), brute.dec(k[3])) for k, v in groups.items() if len(v) > 1}
    got = {(r.topic, r.partition_id, r.first_offset): (r.copies, r.record_key, r.payload)
           for r in records.producer_retry_duplicates(spark, _root(ds)).collect()}
    assert got == want


@pytest.mark.parametrize("ds", DATASETS)
def test_headers(spark, ds):
    rows = brute.distinct_records(_root(ds))
    want = {}
    versions = collections.Counter()
    for r in rows:
        hs = r["headers"] or []
        for i, h in enumerate(hs):
            want[(r["topic"], r["partition"], r["offset"], i)] = (h["key"], brute.dec(h["value"]))
        vs = {brute.dec(h["value"]) for h in hs if h["key"] == "schema"} or {None}
        for v in vs:
            versions[(r["topic"], v)] += 1
    got = {(r.topic, r.partition_id, r.record_offset, r.position): (r.header_key, r.header_value)
           for r in records.record_decode_headers(spark, _root(ds)).collect()}
    assert got == want
    got = {(r.topic, r.schema_version): r.records for r in records.header_schema_versions(spark, _root(ds)).collect()}
    assert got == dict(versions)


@pytest.mark.parametrize("ds", DATASETS)
def test_approximate_reports_within_bounds(spark, ds):
    rows = brute.distinct_records(_root(ds))
    keyed = collections.defaultdict(collections.Counter)
    for r in rows:
        if r["key"] is not None:
            keyed[r["topic"]][bytes(r["key"])] += 1
    out = records.approx_heavy_keys(spark, _root(ds)).collect()
    got = {(r.topic, r.record_key): r for r in out}
    for topic, c in keyed.items():
        n = sum(c.values())
        for k, cnt in c.items():
            if cnt >= 0.02 * n:
                row = got[(topic, brute.dec(k))]
                assert abs(row.est_records - cnt) <= 0.005 * n and row.topic_records == n
    for r in out:
        true = sum(cnt for k, cnt in keyed[r.topic].items() if brute.dec(k) == r.record_key)
        assert true >= 0.01 * r.topic_records

    sizes = collections.defaultdict(list)
    for r in rows:
        if r["value"] is not None:
            sizes[r["topic"]].append(len(r["value"]))
    for r in records.payload_size_quantiles(spark, _root(ds)).collect():
        s = sorted(sizes[r.topic])
        assert r.records == len(s) and r.max_bytes == s[-1]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = q * len(s)
            lo = sum(1 for x in s if x < v)
            hi = sum(1 for x in s if x <= v)
            assert lo - 0.01 * len(s) <= target <= hi + 0.01 * len(s), (r.topic, q, v)

    hours = collections.defaultdict(lambda: [set(), 0])
    for r in rows:
        t = r["timestamp"]
        h = hours[(r["topic"], t.replace(minute=0, second=0, microsecond=0).astimezone(brute.UTC).replace(tzinfo=None))]
        h[1] += 1
        if r["key"] is not None:
            h[0].add(bytes(r["key"]))
    out = records.approx_distinct_keys_per_hour(spark, _root(ds)).collect()
    assert len(out) == len(hours)
    off = 0
    for r in out:
        keys, n = hours[(r.topic, r.hour_start)]
        assert r.records == n
        if keys:
            assert r.approx_keys > 0
        if abs(r.approx_keys - len(keys)) > 0.05 * len(keys):
            off += 1
    assert off <= 0.05 * len(out)


@pytest.mark.parametrize("ds", DATASETS)
def test_field_inventory(spark, ds):
    counts = collections.Counter()
    objects = collections.Counter()
    for r in brute.distinct_records(_root(ds)):
        p = brute.dec(r["value"])
        if p is None or not brute.strict_json(p)[0]:
            continue
        import json

        v = json.loads(p)
        if not isinstance(v, dict):
            continue
        objects[r["topic"]] += 1
        for k, x in v.items():
            t = ("null" if x is None else "boolean" if isinstance(x, bool) else "number" if isinstance(x, (int, float))
                 else "string" if isinstance(x, str) else "array" if isinstance(x, list) else "object")
            counts[(r["topic"], k, t)] += 1
    got = {(r.topic, r.field, r.json_type): r.records for r in records.payload_field_inventory(spark, _root(ds)).collect()}
    assert got == dict(counts)


@pytest.mark.parametrize("ds", DATASETS)
def test_index_audits(spark, ds):
    docs = brute.table(_root(ds), "index_docs")
    rb = {r.doc_id: r for r in audits.index_readback_parse(spark, _root(ds)).collect()}
    import json
    import re

    for d in docs:
        r = rb[d["doc_id"]]
        try:
            parsed = json.loads(d["doc"])
            ok = brute.strict_json(d["doc"])[0]
        except ValueError:
            ok = False
        if not ok:
            assert (r.stamp_text, r.stamp, r.data_json) == (None, None, None)
            continue
        assert r.stamp_text == parsed["timestamp"]
        assert json.loads(r.data_json) == parsed["index"]["data"]
        assert not re.search(r'[ \t\r\n]', re.sub(r'"(?:[^"\\]|\\.)*"', "", r.data_json))

    trap = brute.distinct_records(_root(ds), "trap.readings")
    ids = {d["doc_id"] for d in docs}
    texts = {brute.data_text(d["doc"]) for d in docs}
    want = {(r["partition"], r["offset"]) for r in trap
            if brute.doc_id(r) not in ids and brute.null_text(brute.dec(r["value"])) not in texts}
    got = {(r.partition_id, r.record_offset) for r in audits.index_missing_records(spark, _root(ds)).collect()}
    assert got == want

    stable = {brute.doc_id(r) for r in trap}
    by_text = collections.defaultdict(list)
    for r in trap:
        by_text[brute.null_text(brute.dec(r["value"]))].append(brute.doc_id(r))
    want = {}
    for d in docs:
        if d["doc_id"] in stable:
            continue
        c = by_text.get(brute.data_text(d["doc"]), [])
        want[d["doc_id"]] = (len(c), c[0] if len(c) == 1 else None,
                             "matched" if len(c) == 1 else "ambiguous" if c else "orphan")
    got = {r.doc_id: (r.candidates, r.new_doc_id, r.status)
           for r in audits.index_reindex_with_stable_ids(spark, _root(ds)).collect()}
    assert got == want


@pytest.mark.parametrize("ds", DATASETS)
def test_exact_heavy_keys(spark, ds):
    from msgflow.operators.profile import heavy_keys
    from msgflow.plans.common import distinct

    keyed = collections.defaultdict(collections.Counter)
    for r in brute.distinct_records(_root(ds)):
        if r["key"] is not None:
            keyed[r["topic"]][bytes(r["key"])] += 1
    want = {}
    for topic, c in keyed.items():
        n = sum(c.values())
        for k, cnt in c.items():
            if cnt >= 0.02 * n:
                want[(topic, brute.dec(k))] = (cnt, n)
    got = {(r.topic, r.record_key): (r.est_records, r.topic_records)
           for r in heavy_keys(distinct(spark, _root(ds))).collect()}
    assert got == want


@pytest.mark.parametrize("ds", DATASETS)
def test_firmware_rollout_and_pest_pressure(spark, ds):
    import json
    import zoneinfo

    devices = collections.defaultdict(list)
    for d in brute.table(_root(ds), "devices"):
        devices[d["device_key"]].append(d)
    site = lambda d: None if d["site"] is None else d["site"].strip(" ").lower()

    def objects(topic):
        for r in brute.distinct_records(_root(ds), topic):
            payload = brute.dec(r["value"])
            if payload is not None and r["key"] is not None and brute.strict_json(payload)[0]:
                value = json.loads(payload)
                if isinstance(value, dict):
                    yield r, value, devices.get(brute.dec(r["key"]), [])

    rollout = collections.defaultdict(set)
    for r, value, senders in objects("trap.status"):
        if isinstance(value.get("fw"), str):
            for d in senders:
                rollout[value["fw"], r["timestamp"].astimezone(brute.UTC).date()].add((d["device_id"], site(d), d["zone"]))
    want = {k: (len(v), len({s for _, s, _ in v} - {None}), len({z for _, _, z in v} - {None})) for k, v in rollout.items()}
    assert {(r.firmware, r.day): (r.devices, r.sites, r.zones) for r in records.firmware_rollout(spark, _root(ds)).collect()} == want

    first = {}
    for r, value, senders in objects("trap.readings"):
        if type(value.get("count")) is int and isinstance(value.get("species"), list):
            known = first.get((r["key"], r["value"]))
            if known is None or r["timestamp"] < known[0]:
                first[r["key"], r["value"]] = (r["timestamp"], value, senders)
    pressure = collections.defaultdict(list)
    for ts, value, senders in first.values():
        for d in senders:
            day = ts.astimezone(zoneinfo.ZoneInfo(d["zone"] or "UTC")).date()
            for species in {s for s in value["species"] if isinstance(s, str)}:
                pressure[site(d), day, species].append((d["device_id"], value["count"]))
    want = {k: (len({d for d, _ in v}), len(v), sum(n for _, n in v)) for k, v in pressure.items()}
    got = {(r.site, r.day, r.species): (r.devices, r.readings, r.pests) for r in records.pest_pressure_by_site(spark, _root(ds)).collect()}
    assert got == want and want


def test_first_json_value_keeps_exact_text(spark):
    """Made-up payloads that add fields after their value."""
    import time

    from msgflow.operators.index import first_json_value

    long = '{"a":[' + ",".join(['{"b":"x]}\\\""}'] * 14_000) + "]}"
    wanted = {'1.50,"x":2': "1.50", '"a\\"},b","x":1': '"a\\"},b"', ' {"k":[1.0,"]"] } ,"x":{}': ' {"k":[1.0,"]"] }',
              'true}': "true", "[1": None, "": None, ",1": None, long + ',"x":1': long}
    rows = spark.createDataFrame([(t,) for t in wanted], "text string")
    begun = time.monotonic()
    assert {r.text: r.value for r in rows.select("text", first_json_value("text").alias("value")).collect()} == wanted
    assert time.monotonic() - begun < 20
