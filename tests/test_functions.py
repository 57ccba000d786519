"""Golden cases for decoding, time text, validation, envelopes, ids and bulk lines."""

import datetime
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from msgflow.functions import (
    data_text,
    decode_utf8,
    envelope,
    is_valid_utf8,
    iso8601_zoned,
    millis_instant,
    payload_accepted,
    payload_reason,
    single_line,
    stable_doc_id,
)
from msgflow.functions.ids import bulk_action_line, parse_doc_id
from msgflow.operators.index import minify

T0 = 1611655182313


def _one(spark, col, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(col).collect()]


def test_decode_replaces_each_maximal_invalid_subsequence(spark):
    cases = [b"a\xffb", b"a\xff\xffb", b"\xe2\x82", b"\xc0\xaf", b"\xed\xa0\x80x", b"\xef\xbb\xbf{}", b"x\r\n", None]
    got = _one(spark, decode_utf8("b"), [(c,) for c in cases], "b binary")
    want = [None if c is None else c.decode("utf-8", "replace") for c in cases]
    assert got == want
    assert got[0].encode("utf-8") == b"a\xef\xbf\xbdb"


def test_utf8_validity(spark):
    cases = [b"ok", b"\xc0\xaf", b"\xed\xa0\x80", b"\xfe", b"\xff", b"\xf4\x90\x80\x80", "해충".encode(), None]
    got = _one(spark, is_valid_utf8("b"), [(c,) for c in cases], "b binary")
    assert got == [True, False, False, False, False, False, True, None]


ZONE_CASES = [
    (datetime.datetime(2021, 1, 26, 9, 59, 42, 313000), "CET", "2021-01-26T10:59:42.313+01:00"),
    (datetime.datetime(2024, 3, 31, 0, 59, 59, 999000), "CET", "2024-03-31T01:59:59.999+01:00"),
    (datetime.datetime(2024, 3, 31, 1, 0, 0), "CET", "2024-03-31T03:00:00.000+02:00"),
    (datetime.datetime(2024, 10, 27, 0, 30, 0), "CET", "2024-10-27T02:30:00.000+02:00"),
    (datetime.datetime(2024, 10, 27, 1, 30, 0), "CET", "2024-10-27T02:30:00.000+01:00"),
    (datetime.datetime(2023, 12, 31, 23, 30, 0, 999999), "CET", "2024-01-01T00:30:00.999+01:00"),
    (datetime.datetime(2024, 3, 10, 1, 30, 0), "CET", "2024-03-10T02:30:00.000+01:00"),
    (datetime.datetime(2021, 1, 26, 9, 59, 42, 313000), "UTC", "2021-01-26T09:59:42.313Z"),
    (datetime.datetime(2021, 1, 26, 9, 59, 42, 313000), "America/St_Johns", "2021-01-26T06:29:42.313-03:30"),
]


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York", "Europe/Berlin"])
def test_iso8601_zoned_ignores_session_zone(spark, session_zone):
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        for utc, zone, want in ZONE_CASES:
            micros = int(utc.replace(tzinfo=datetime.timezone.utc).timestamp() * 1_000_000)
            micros += utc.microsecond - (micros % 1_000_000)
            df = spark.range(1).select(F.timestamp_micros(F.lit(micros)).alias("ts"))
            assert df.select(iso8601_zoned("ts", zone)).first()[0] == want, (utc, zone)
        df = spark.createDataFrame([(None,)], "ts timestamp")
        assert df.select(iso8601_zoned("ts")).first()[0] is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_job_start_stamp_is_one_literal(spark):
    df = spark.range(3).select(iso8601_zoned(millis_instant(T0)).alias("s"))
    assert {r.s for r in df.collect()} == {"2021-01-26T10:59:42.313+01:00"}
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "2021-01-26T10:59:42.313+01:00" in plan


# Payloads made up for the test, covering accepted and rejected shapes.
PAYLOADS = [
    ('{"k": 69}', True, None),
    ('{"a":{"b":[1,2]}}', True, None),
    ('[{"k":1},{"k":2}]', True, None),
    ('{"m":"해충"}', True, None),
    ('{"z": 1.50, "a":1e2}', True, None),
    ("42", True, None),
    ("null", True, None),
    (None, True, None),
    ('{\n"k":1\n}', True, None),
    (' \t{"a":1}\r\n', True, None),
    ("", False, "empty"),
    ("  \n", False, "empty"),
    ("hello", False, "not_json"),
    ('{"k":', False, "not_json"),
    ('{"k":1} x', False, "not_json"),
    ('1,"x":2', False, "not_json"),
    ('{"k":1}},"extra":{"y":2', False, "not_json"),
    ('{"k":1,"k":2}', False, "duplicate_key"),
    ('{"a":{"b":1,"b":2}}', False, "duplicate_key"),
    ('{"k":NaN}', False, "not_json"),
    ("{'k':1}", False, "not_json"),
    ('﻿{"k":1}', False, "not_json"),
    ('{"k":"a\x01b"}', False, "not_json"),
    ("1,2", False, "not_json"),
    ("0]", False, "not_json"),
    ("0}", False, "not_json"),
    ("0}]", False, "not_json"),
    ("[1]]", False, "not_json"),
    ('{"a":1}}', False, "not_json"),
    ('{"k":1,"k":2}]', False, "not_json"),
    ('{"k":1,"k":2}}', False, "not_json"),
    ("{'k':1,'k':2}", False, "not_json"),
    ("\x0b1", False, "not_json"),
]


def test_payload_validation_cases(spark):
    df = spark.createDataFrame([(p,) for p, _, _ in PAYLOADS], "p string")
    got = df.select(payload_accepted("p").alias("a"), payload_reason("p").alias("r")).collect()
    for (p, acc, reason), row in zip(PAYLOADS, got):
        assert (row.a, row.r) == (acc, reason), p


def _strict(text):
    def pairs(items):
        keys = [k for k, _ in items]
        if len(set(keys)) != len(keys):
            raise ValueError("duplicate")
        return dict(items)

    def constant(_):
        raise ValueError("constant")

    try:
        json.loads(text, object_pairs_hook=pairs, parse_constant=constant)
        return True
    except ValueError:
        return False


json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(allow_nan=False, allow_infinity=False) | st.text(),
    lambda children: st.lists(children, max_size=4) | st.dictionaries(st.text(max_size=6), children, max_size=4),
    max_leaves=12,
)


@settings(max_examples=20, deadline=None)
@given(values=st.lists(json_values, min_size=10, max_size=30), indent=st.sampled_from([None, 1]))
def test_envelope_of_any_json_value_parses_back(spark, values, indent):
    texts = [json.dumps(v, indent=indent, ensure_ascii=False) for v in values]
    rows = (
        spark.createDataFrame(list(enumerate(texts)), "i int, p string")
        .select("i", payload_accepted("p").alias("ok"), envelope(F.lit("S"), "p").alias("doc"))
        .collect()
    )
    for row in rows:
        assert row.ok
        parsed = json.loads(row.doc)
        assert parsed["timestamp"] == "S" and parsed["index"]["data"] == values[row.i]


@settings(max_examples=25, deadline=None)
@given(texts=st.lists(st.text(alphabet=st.sampled_from(list('{}[]":,01 ab\n-.eE\\tn')), max_size=14),
                      min_size=40, max_size=80))
def test_validation_agrees_with_strict_parser(spark, texts):
    from tests.brute import strict_json

    rows = spark.createDataFrame([(t,) for t in texts], "p string").select(
        "p", payload_accepted("p").alias("a"), payload_reason("p").alias("r")
    ).collect()
    for row in rows:
        assert (row.a, row.r) == strict_json(row.p), repr(row.p)


def test_envelope_splices_verbatim_and_nulls(spark):
    rows = [('{"z": 1.50, "a":1e2}',), (None,), ("",)]
    got = _one(spark, envelope(F.lit("T"), "p"), rows, "p string")
    assert got == [
        '{"timestamp":"T","index":{"data":{"z": 1.50, "a":1e2}}}',
        '{"timestamp":"T","index":{"data":null}}',
        '{"timestamp":"T","index":{"data":}}',
    ]


def test_single_line_and_data_text(spark):
    doc = '{"timestamp":"T","index":{"data":{\r\n"k": "a b"}}}'
    row = spark.createDataFrame([(doc,)], "d string").select(
        single_line("d").alias("s"), data_text("d").alias("t"), minify(data_text("d")).alias("m")
    ).first()
    assert row.s == '{"timestamp":"T","index":{"data":{  "k": "a b"}}}'
    assert row.t == '{\r\n"k": "a b"}'
    assert row.m == '{"k":"a b"}'


def test_stable_ids_and_bulk_action(spark):
    df = spark.createDataFrame([("trap.readings", 3, 42)], "topic string, partition_id int, record_offset long")
    row = df.select(stable_doc_id().alias("id")).select(
        "id", bulk_action_line("streaming", "id").alias("a"), parse_doc_id("id").alias("c")
    ).first()
    assert row.id == "trap.readings:3:42"
    assert json.loads(row.a) == {"index": {"_index": "streaming", "_id": "trap.readings:3:42"}}
    assert (row.c.topic, row.c.partition_id, row.c.record_offset) == ("trap.readings", 3, 42)
    typed = df.select(bulk_action_line("streaming", stable_doc_id(), "text")).first()[0]
    assert typed == '{"index":{"_index":"streaming","_type":"text","_id":"trap.readings:3:42"}}'


def test_minify_handles_very_long_strings(spark):
    # A made-up payload with a 200 KB string, as a capture message can carry.
    big = '{"img": "' + ('ab\\"c d' * 30000) + '", "k" : 1}'
    out = spark.createDataFrame([(big,)], "t string").select(minify("t")).first()[0]
    assert out == big.replace('", "k" : 1}', '","k":1}').replace('{"img": "', '{"img":"')
