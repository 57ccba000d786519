"""Sinks: bulk indexing through an injected transport, the directory index, the
relational targets and dense id assignment."""

import json

import pytest

from msgflow.sinks.relational import ParquetTableTarget, with_dense_ids


def _docs(spark, n=25):
    return spark.createDataFrame([(f"t:0:{i}", '{"k":%d}' % i, True) for i in range(n)],
                                 "doc_id string, doc string, accepted boolean").repartition(3)


def flaky_cluster():
    """A made-up search cluster for the test: throttles every fifth item once,
    rejects ids ending in 7, accepts the rest."""

    def factory():
        seen = set()

        def send(body):
            lines = body.decode().strip().split("\n")
            items = []
            for action in lines[0::2]:
                doc_id = json.loads(action)["index"]["_id"]
                n = int(doc_id.rsplit(":", 1)[1])
                if n % 5 == 0 and doc_id not in seen:
                    seen.add(doc_id)
                    items.append({"index": {"_id": doc_id, "status": 429,
                                            "error": {"type": "es_rejected_execution_exception", "reason": "busy"}}})
                elif n % 10 == 7:
                    items.append({"index": {"_id": doc_id, "status": 400,
                                            "error": {"type": "mapper_parsing_exception", "reason": "bad"}}})
                else:
                    items.append({"index": {"_id": doc_id, "status": 201}})
            return {"errors": True, "items": items}

        return send

    return factory


def test_table_create_validates_and_refuses_existing(spark, scratch):
    target = ParquetTableTarget(f"{scratch}/t", id_column=None)
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "ID int, name string")
    target.create(rows, not_null=("ID",))
    with pytest.raises(FileExistsError):
        target.create(rows)
    assert sorted(r.ID for r in target.read(spark).collect()) == [1, 2]
    bad = ParquetTableTarget(f"{scratch}/bad", id_column=None)
    with pytest.raises(Exception):
        bad.create(spark.createDataFrame([(None, "x")], "ID int, name string"), not_null=("ID",))


def test_append_assigns_dense_ids_above_existing(spark, scratch):
    target = ParquetTableTarget(f"{scratch}/n")
    target.create(spark.createDataFrame([(5, "x"), (9, "y")], "id long, contents string"))
    n = target.append(spark.createDataFrame([(f"m{i}",) for i in range(30)], "contents string").repartition(4))
    assert n == 30
    ids = sorted(r.id for r in target.read(spark).collect())
    assert ids == [5, 9] + list(range(10, 40))


def test_dense_ids_are_unique_and_consecutive(spark):
    df = spark.range(1000).repartition(7).persist()
    ids = sorted(r.id for r in with_dense_ids(df.withColumnRenamed("id", "x"), 100).select("id").collect())
    assert ids == list(range(101, 1101))


def test_keyed_table_reads_the_newest_row_of_each_key(spark, scratch):
    from msgflow.sinks.keyed import KeyedTable

    table = KeyedTable(f"{scratch}/kt", ["k"])
    for b in range(12):
        table.write(spark.createDataFrame([(b % 3, b), (100 + b, b)], "k int, v int"), b)
    table.write(spark.createDataFrame([(2, 99)], "k int, v int"), 11)  # a replayed batch
    got = {r.k: (r.v, r._batch) for r in table.read(spark).collect()}
    assert got == {0: (9, 9), 1: (10, 10), 2: (99, 11)} | {100 + b: (b, b) for b in range(11)}


def test_document_files_replayed_batch_overwrites_its_folder(spark, scratch):
    from msgflow.sinks.files import DocumentFileSink

    sink = DocumentFileSink(f"{scratch}/docs")
    batch0 = spark.createDataFrame([("a\nb",), ("c",)], "doc string")
    sink(batch0, 0)
    sink(batch0, 0)
    sink(spark.createDataFrame([("d\r\n",)], "doc string"), 1)
    lines = sorted(r.line for r in sink.read(spark).collect())
    assert lines == ["a b", "c", "d  "]


def test_required_columns_become_non_nullable(spark):
    from msgflow.sinks.relational import require_not_null

    df = spark.createDataFrame([(1, "a")], "ID int, name string")
    shaped = require_not_null(df, ("ID",))
    assert shaped.schema["ID"].nullable is False and shaped.schema["name"].nullable is True
    assert shaped.collect()[0].ID == 1
    with pytest.raises(Exception, match="NOT NULL"):
        require_not_null(spark.createDataFrame([(None, "a")], "ID int, name string"), ("ID",)).collect()
