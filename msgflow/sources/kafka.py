"""Live broker source.

Spark's Kafka source delivers the same columns as :data:`RECORD_SCHEMA`, so every
transform in this package applies to it unchanged.  Deserializer options are not
accepted by Spark's source; decoding is done with :func:`msgflow.functions.decode_utf8`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession


def kafka_options(
    bootstrap_servers: str,
    topics: str | Iterable[str],
    starting_offsets: str = "latest",
    group_id: str | None = None,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    extra: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Option map for ``format("kafka")``.

    ``topics`` is one exact name or a list; a single string is never split on commas.
    ``starting_offsets`` (``latest``, ``earliest`` or a JSON offset map) applies only on
    the first run of a query: afterwards the checkpoint decides.  Security settings and
    endpoints come from the caller, through ``extra`` (``kafka.*`` keys).
    """
    if not bootstrap_servers:
        raise ValueError("bootstrap_servers is required")
    names = [topics] if isinstance(topics, str) else list(dict.fromkeys(topics))
    if not names or any(not n for n in names):
        raise ValueError("at least one non-empty topic name is required")
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(names),
        "startingOffsets": starting_offsets,
        "includeHeaders": "true",
        "failOnDataLoss": "true",
    }
    if len(names) == 1 and "," in names[0]:
        # A comma would make Spark subscribe to several topics; a pattern of the
        # quoted name selects exactly the one topic.
        import re

        del opts["subscribe"]
        opts["subscribePattern"] = re.escape(names[0])
    if group_id:
        opts["kafka.group.id"] = group_id
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    if min_partitions:
        opts["minPartitions"] = str(int(min_partitions))
    for k, v in (extra or {}).items():
        opts[k] = str(v)
    return opts


def kafka_stream(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Streaming DataFrame over the broker with the options of :func:`kafka_options`.
    Needs the Spark Kafka connector on the classpath."""
    reader = spark.readStream.format("kafka")
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def kafka_batch(spark: SparkSession, options: Mapping[str, str], ending_offsets: str = "latest") -> DataFrame:
    """Bounded read of the broker, for backfills with the same transforms."""
    reader = spark.read.format("kafka")
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.option("endingOffsets", ending_offsets).load()


def starting_offsets_json(starts: DataFrame, topic: str) -> str:
    """``startingOffsets`` JSON (``{"topic":{"0":123,...}}``) from a table of
    (partition, start_offset).  The table has one row per partition of one topic, so
    collecting it is bounded by the topic's partition count."""
    import json

    rows = starts.select("partition", "start_offset").collect()
    return json.dumps({topic: {str(r.partition): int(r.start_offset) for r in rows}}, separators=(",", ":"))
