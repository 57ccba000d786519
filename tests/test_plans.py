"""Physical plans of the ingest path: narrow from source to document, filters and
column pruning at the scan."""

from msgflow.operators.records import documents
from msgflow.plans.common import records
from msgflow.sources.records import subscribe
from tests.conftest import data_root


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_source_to_envelope_is_one_narrow_stage(spark):
    docs = documents(subscribe(records(spark, f"{data_root()}/sf0.01"), "trap.readings"))
    plan = _plan(docs.filter("accepted").select("doc_id", "doc"))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_topic_filter_and_pruning_reach_the_scan(spark):
    docs = documents(subscribe(records(spark, f"{data_root()}/sf0.01"), "trap.readings")).select("doc_id", "doc")
    plan = _plan(docs)
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,trap.readings)]" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "headers" not in scan and "timestampType" not in scan and "key:" not in scan


def test_index_readback_stays_on_the_jvm(spark):
    from msgflow.plans.audits import index_readback_parse

    plan = _plan(index_readback_parse(spark, f"{data_root()}/sf0.01"))
    assert "EvalPython" not in plan and "Exchange" not in plan


def test_copies_are_removed_without_moving_payloads(spark):
    from msgflow.plans import records as jobs

    root = f"{data_root()}/sf0.01"
    for job in (jobs.topic_partition_stats, jobs.payload_size_quantiles, jobs.payload_validate, jobs.rate_limited_batches):
        plan = _plan(job(spark, root))
        assert "SortAggregate" not in plan, job.__name__
        for line in plan.splitlines():
            assert "Aggregate" not in line or "first(value" not in line, job.__name__
