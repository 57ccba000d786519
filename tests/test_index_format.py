"""The search index as a data source.  The bulk endpoint is a made-up one that keeps documents as
files, so that all tasks share it."""

import hashlib
import os
import subprocess
import sys
import textwrap
from pathlib import Path

import pytest

from msgflow.sinks.index_format import index_format


def _endpoint(folder, refuse=()):
    def factory():
        import hashlib
        import json
        import os

        def send(body):
            lines = body.decode().split("\n")[:-1]
            items = []
            for action, doc in zip(lines[::2], lines[1::2]):
                doc_id = json.loads(action)["index"]["_id"]
                status = 400 if doc_id in refuse else 201
                if status == 201:
                    with open(os.path.join(folder, hashlib.sha256(doc_id.encode()).hexdigest()), "w") as f:
                        f.write(doc)
                items.append({"index": {"status": status}})
            return {"items": items}

        return send

    return factory


def _kept(folder, ids):
    return {i: Path(folder, hashlib.sha256(i.encode()).hexdigest()).read_text() for i in ids}


def test_batches_and_streams_arrive(spark, scratch):
    docs = spark.range(5000).selectExpr("concat('t:0:', id) AS doc_id", "concat('{\"n\":', id, '\n}') AS doc")
    want = {f"t:0:{n}": f'{{"n":{n} }}' for n in range(5000)}
    for kind in ("batch", "stream"):
        folder = f"{scratch}/{kind}"
        os.mkdir(folder)
        spark.dataSource.register(index_format(_endpoint(folder), f"kept_{kind}"))
        if kind == "batch":
            docs.write.format("kept_batch").option("index", "i").option("max_docs", 300).mode("append").save()
        else:
            docs.write.parquet(f"{scratch}/docs")
            stream = spark.readStream.schema(docs.schema).parquet(f"{scratch}/docs").writeStream.format("kept_stream")
            stream.option("index", "i").option("checkpointLocation", f"{scratch}/cp").trigger(availableNow=True).start().awaitTermination()
        assert _kept(folder, want) == want and len(os.listdir(folder)) == len(want)


def test_refused_documents_fail_the_write_unless_only_logged(spark, scratch):
    spark.dataSource.register(index_format(_endpoint(scratch, {"b"}), "refusing"))
    writer = spark.createDataFrame([("a", "1"), ("b", "2")], "doc_id string, doc string").write.format("refusing").option("index", "i").mode("append")
    with pytest.raises(Exception, match="rejected 1 documents"):
        writer.save()
    writer.option("on_rejected", "log").save()
    assert _kept(scratch, ["a"]) == {"a": "1"} and len(os.listdir(scratch)) == 1


def test_a_failed_task_is_run_again_without_loss(scratch):
    job = """
        import os, sys
        from pyspark.sql import SparkSession
        from msgflow.sinks.index_format import index_format
        from tests.test_index_format import _endpoint

        folder = sys.argv[1]
        os.mkdir(folder + "/docs")

        def factory():
            send, sent = _endpoint(folder + "/docs")(), []

            def unsteady(body):
                # The first task to send its second request breaks down, once.
                if sent and not os.path.exists(folder + "/broke"):
                    open(folder + "/broke", "w").close()
                    raise ConnectionError("made up for the test")
                sent.append(1)
                return send(body)

            return unsteady

        spark = SparkSession.builder.master("local[2,3]").config("spark.ui.enabled", "false").getOrCreate()
        spark.dataSource.register(index_format(factory))
        docs = spark.range(1000).selectExpr("string(id) AS doc_id", "string(id) AS doc")
        docs.write.format("search_index").option("index", "i").option("max_docs", 100).mode("append").save()
    """
    subprocess.run([sys.executable, "-c", textwrap.dedent(job), scratch], check=True, timeout=120, cwd=Path(__file__).parents[1])
    assert os.path.exists(f"{scratch}/broke")
    assert len(os.listdir(f"{scratch}/docs")) == 1000 and _kept(f"{scratch}/docs", ["0", "999"]) == {"0": "0", "999": "999"}
