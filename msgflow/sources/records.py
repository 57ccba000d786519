"""Broker records with the Kafka source schema, from files or a stream.

A replay dump holds the rows a consumer read: it can repeat whole rows (the dump
overlaps itself), and those copies agree in every column.  ``distinct_records`` keeps
one row per (topic, partition, offset); downstream projections select only the
columns they use, and Catalyst prunes the rest out of the de-duplication shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msgflow.functions.text import decode_utf8

HEADER_TYPE = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
)

# Column layout of Spark's Kafka source (with includeHeaders=true).
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField("headers", HEADER_TYPE),
    ]
)

RECORD_KEY = ["topic", "partition", "offset"]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a record dump stored as Parquet with the source schema."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def replay_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    latest_first: bool = False,
    file_glob: str | None = None,
) -> DataFrame:
    """Streaming read of a folder of record files, in file-modification order.  Each
    new file is picked up once; progress lives in the query's checkpoint.
    ``file_glob`` restricts which file names in the folder are records."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if latest_first:
        reader = reader.option("latestFirst", "true")
    return reader.parquet(path)


def _names(topics: str | Iterable[str]) -> list[str]:
    if isinstance(topics, str):
        return [topics]
    return list(dict.fromkeys(topics))


def subscribe(records: DataFrame, topics: str | Iterable[str]) -> DataFrame:
    """Keep records of the named topics.  Names match exactly; a string is one name
    even when it holds a comma.  The filter reaches the Parquet scan."""
    names = _names(topics)
    if len(names) == 1:
        return records.filter(F.col("topic") == F.lit(names[0]))
    return records.filter(F.col("topic").isin(names))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per log record (topic, partition, offset)."""
    return records.dropDuplicates(RECORD_KEY)


def records_of_topic(records: DataFrame, topics: str | Iterable[str]) -> DataFrame:
    """Distinct records of the given topics, filtered before de-duplication."""
    return distinct_records(subscribe(records, topics))


def decode_records(records: DataFrame) -> DataFrame:
    """Coordinates, time and the key and value decoded as UTF-8 text."""
    return records.select(
        "topic",
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("ts"),
        decode_utf8("key").alias("record_key"),
        decode_utf8("value").alias("payload"),
    )
