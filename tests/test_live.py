"""The live ingest job: accounting, restarts, refusals and its command."""

import collections
import json
import threading
import time

import pytest

from msgflow import live
from msgflow.plans import ingest
from msgflow.plans.common import records
from tests import brute
from tests.conftest import data_root

TOPIC = "trap.readings"
INSTANT = "2025-03-27T00:00:00+00:00"


def _expected(root, start):
    import datetime

    instant = datetime.datetime.fromisoformat(INSTANT)
    parts = collections.defaultdict(list)
    for r in brute.distinct_records(root, TOPIC):
        parts[r["partition"]].append(r)
    out = set()
    for p, rows in parts.items():
        seen = [r["offset"] for r in rows if r["timestamp"] <= instant]
        first = max(seen) + 1 if seen and start == "latest" else min(r["offset"] for r in rows)
        taken = [brute.strict_json(brute.dec(r["value"]))[0] for r in rows if r["offset"] >= first]
        out.add(("spark_id", TOPIC, p, first, max(r["offset"] for r in rows) + 1, sum(taken), len(taken) - sum(taken)))
    return out


@pytest.mark.parametrize("ds,start", [("sf0.01", "latest"), ("odd", "earliest"), ("odd", "latest")])
def test_every_admitted_record_is_accounted_for(spark, ds, start):
    got = ingest.live_ingest_job(spark, f"{data_root()}/{ds}", start=start)
    assert set(map(tuple, got.collect())) == _expected(f"{data_root()}/{ds}", start)
