"""Record sources: the broker (Kafka), replayed Parquet dumps, and their offsets."""

from msgflow.sources.records import (
    RECORD_SCHEMA,
    read_records,
    replay_stream,
    subscribe,
    distinct_records,
    decode_records,
    records_of_topic,
)
from msgflow.sources.kafka import kafka_options, kafka_stream

__all__ = [
    "RECORD_SCHEMA",
    "read_records",
    "replay_stream",
    "subscribe",
    "distinct_records",
    "decode_records",
    "records_of_topic",
    "kafka_options",
    "kafka_stream",
]
