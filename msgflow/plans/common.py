"""Helpers shared by the jobs."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.sources.records import RECORD_SCHEMA, distinct_records, replay_stream, subscribe
from msgflow.streaming.pipeline import run_to_end
from msgflow.workspace import load, new_run_dir

RECORDS = "topic_records"


def records(spark: SparkSession, root: str) -> DataFrame:
    """The record dump as a batch DataFrame with the source schema."""
    return spark.read.schema(RECORD_SCHEMA).parquet(f"{root.rstrip('/')}/{RECORDS}.parquet")


def distinct(spark: SparkSession, root: str, topic: str | list[str] | None = None) -> DataFrame:
    """Distinct records, optionally of some topics (filtered before the shuffle)."""
    r = records(spark, root)
    if topic is not None:
        r = subscribe(r, topic)
    return distinct_records(r)


def record_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The record table replayed as a stream, be it one file or a folder of part files, read
    in modification order.  The file source refuses the path of a single file, but takes a
    pattern that only that path matches."""
    return replay_stream(spark, f"{root.rstrip('/')}/{RECORDS}.parque[t]", max_files_per_trigger=max_files_per_trigger)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Input table ``name`` from the tables folder."""
    return load(spark, root, name)


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name`` under the session's checkpoint folder."""
    return new_run_dir(spark, name)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a result table and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def drain_stream(stream: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Run a stream to the end of its input into a Parquet folder (exactly once per
    file-sink commit) and read the result back."""
    q = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return stream.sparkSession.read.parquet(path)


def instant_literal(text: str):
    """A timestamp literal for an ISO-8601 instant such as ``2025-03-27T00:00:00Z``."""
    t = datetime.datetime.fromisoformat(text.replace("Z", "+00:00"))
    if t.tzinfo is None:
        t = t.replace(tzinfo=datetime.timezone.utc)
    micros = (t - datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)) // datetime.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(int(micros)).cast("long"))
