"""The command line runs a named job and writes its result."""

from msgflow.cli import jobs, main
from msgflow.plans import records
from tests.conftest import data_root


def test_every_job_is_listed():
    names = set(jobs())
    assert {"stream_ingest_to_index", "consumer_lag", "hot_key_report", "jdbc_create_table"} <= names
    assert "records" not in names and "table" not in names


def test_cli_writes_job_result(spark, scratch):
    root = f"{data_root()}/sf0.01"
    out = f"{scratch}/hot"
    assert main(["hot_key_report", root, out, "--param", "k=3"], spark=spark) == 0
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == sorted(tuple(r) for r in records.hot_key_report(spark, root, k=3).collect())
