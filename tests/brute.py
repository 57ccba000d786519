"""Plain-Python statements of what the queries return, computed over whole tables with
pyarrow; slow but obviously right, for checking the Spark jobs on small data."""

import collections
import datetime
import json
import re
import zoneinfo

import pyarrow.parquet as pq

UTC = datetime.timezone.utc


def table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def distinct_records(root, topic=None):
    seen = {}
    for r in table(root, "topic_records"):
        if topic is not None and r["topic"] != topic:
            continue
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def dec(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def strict_json(text):
    """accepted, reason for a payload, by RFC 8259 with unique member names."""
    if text is None:
        return True, None
    if text.strip(" \t\r\n") == "":
        return False, "empty"
    dup = []

    def pairs(items):
        keys = [k for k, _ in items]
        if len(set(keys)) != len(keys):
            dup.append(True)
        return dict(items)

    def constant(_):
        raise ValueError("constant")

    try:
        json.loads(text, object_pairs_hook=pairs, parse_constant=constant)
    except ValueError:
        return False, "not_json"
    if dup:
        return False, "duplicate_key"
    return True, None


def iso_text(ts, zone="CET"):
    local = ts.astimezone(zoneinfo.ZoneInfo(zone))
    off = local.utcoffset()
    minutes = int(off.total_seconds() // 60)
    if minutes == 0:
        suffix = "Z"
    else:
        sign = "-" if minutes < 0 else "+"
        suffix = f"{sign}{abs(minutes) // 60:02d}:{abs(minutes) % 60:02d}"
    return local.strftime("%Y-%m-%dT%H:%M:%S.") + f"{local.microsecond // 1000:03d}" + suffix


T0_TEXT = "2021-01-26T10:59:42.313+01:00"


def envelope(payload, stamp=T0_TEXT):
    return '{"timestamp":"' + stamp + '","index":{"data":' + ("null" if payload is None else payload) + "}}"


def doc_id(r):
    return f"{r['topic']}:{r['partition']}:{r['offset']}"


def accepted_docs(root, topic="trap.readings"):
    out = {}
    for r in distinct_records(root, topic):
        p = dec(r["value"])
        if strict_json(p)[0]:
            out[doc_id(r)] = envelope(p).replace("\r", " ").replace("\n", " ")
    return out


def data_text(doc):
    i = doc.find('"data":')
    if i < 0:
        return None
    return doc[i + len('"data":'):][:-2] if len(doc) - (i + 7) >= 2 else ""


def null_text(payload):
    return "null" if payload is None else payload


def hot_keys(root, k=20):
    by_topic = collections.defaultdict(collections.Counter)
    for r in distinct_records(root):
        by_topic[r["topic"]][dec(r["key"])] += 1
    out = set()
    for topic, c in by_topic.items():
        total = sum(c.values())
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0] is None, (kv[0] or "").encode("utf-8")))
        for i, (key, n) in enumerate(ranked[:k]):
            out.add((topic, i + 1, key, n, round(n / total, 12)))
    return out
