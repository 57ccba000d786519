"""Bucketed order operators against plain per-sequence loops, with buckets small
enough that every sequence spans many of them, including empty ones."""

import random

from pyspark.sql import functions as F

from msgflow.operators.sequence import offset_bucket, previous_in_sequence, rank_in_sequence, running_max_before


def _rows(seed=7, n=600):
    rnd = random.Random(seed)
    rows, used = [], set()
    while len(rows) < n:
        k = rnd.choice(["a", "b", "c"])
        o = rnd.randrange(0, 5000) if k != "c" else rnd.randrange(0, 40)
        if (k, o) in used:
            continue
        used.add((k, o))
        rows.append((k, o, rnd.randrange(0, 100) if rnd.random() > 0.1 else None))
    return rows


def _frame(spark):
    return spark.createDataFrame(_rows(), "k string, o long, v long")


def test_rank_matches_sorted_position(spark):
    out = rank_in_sequence(_frame(spark), ["k"], "o", offset_bucket("o", 16)).collect()
    want = {}
    for k in "abc":
        for i, o in enumerate(sorted(o for kk, o, _ in _rows() if kk == k)):
            want[(k, o)] = i
    assert {(r.k, r.o): r["rank"] for r in out} == want


def test_previous_matches_lag(spark):
    out = previous_in_sequence(_frame(spark), ["k"], ["o"], offset_bucket("o", 16), ["o", "v"]).collect()
    want = {}
    for k in "abc":
        seq = sorted((o, v) for kk, o, v in _rows() if kk == k)
        for i, (o, _) in enumerate(seq):
            want[(k, o)] = (seq[i - 1][0], seq[i - 1][1]) if i else (None, None)
    assert {(r.k, r.o): (r.prev_o, r.prev_v) for r in out} == want


def test_running_max_matches_prefix_max(spark):
    out = running_max_before(_frame(spark), ["k"], "o", offset_bucket("o", 16), "v", "hw").collect()
    want = {}
    for k in "abc":
        best = None
        for o, v in sorted((o, v) for kk, o, v in _rows() if kk == k):
            want[(k, o)] = best
            if v is not None:
                best = v if best is None else max(best, v)
    assert {(r.k, r.o): r.hw for r in out} == want


def test_no_window_over_whole_sequence(spark):
    df = rank_in_sequence(_frame(spark), ["k"], "o", offset_bucket("o", 16))
    plan = df._jdf.queryExecution().executedPlan().toString()
    # Record-level windows are keyed by the bucket as well as the sequence key.
    assert "_bucket" in plan
    assert df.filter(F.col("rank") < 0).count() == 0
