"""Command line of the live ingest job; it runs until it is stopped.

    spark-submit --packages <Kafka connector of your Spark> msgflow/live.py \\
        --servers broker:9092 --topic trap.readings --index-url https://search:9200 \\
        --index streaming --work s3://bucket/ingest --interval "1 second"

SIGTERM or SIGINT stops it after the batch in hand; the same command continues from there.
Credentials are read from files: ``--broker-options`` and ``--index-headers`` name JSON files
with further broker options and HTTP headers.  A failure of the stream ends the command with
that error.  ``--replay`` reads a folder of record files instead of a broker, from the start.
"""

from __future__ import annotations

import argparse
import json
import signal
import sys
import threading

from pyspark.sql import SparkSession

from msgflow.operators.records import DEFAULT_INDEX
from msgflow.sinks.search import BulkHttpIndex
from msgflow.sources.kafka import kafka_options, kafka_stream
from msgflow.sources.records import replay_stream
from msgflow.streaming.live import LiveIngest


def _json_file(path: str) -> dict[str, str]:
    with open(path, encoding="utf-8") as f:
        return json.load(f)


def parse(argv: list[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="msgflow.live", description="Index a topic's records as they arrive.")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--servers", help="broker addresses, host:port[,host:port]")
    source.add_argument("--replay", help="folder of record files to read instead of a broker")
    parser.add_argument("--topic", required=True)
    parser.add_argument("--start", choices=["latest", "earliest"], default="latest", help="where the first run begins")
    parser.add_argument("--group", default="spark_id", help="name under which progress is published")
    parser.add_argument("--index-url", action="append", required=True, help="search node; may be repeated")
    parser.add_argument("--index", default=DEFAULT_INDEX)
    parser.add_argument("--work", required=True, help="folder on shared storage for checkpoint, quarantine and progress")
    parser.add_argument("--interval", default="1 second")
    parser.add_argument("--broker-options", type=_json_file, default={}, metavar="FILE")
    parser.add_argument("--index-headers", type=_json_file, default={}, metavar="FILE")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None, spark: SparkSession | None = None, backend=None, stop: threading.Event | None = None) -> int:
    """Run until ``stop`` is set, or a signal comes.  ``backend`` replaces the search index."""
    args = parse(argv)
    spark = spark or SparkSession.builder.appName(f"msgflow-live-{args.topic}").getOrCreate()
    job = LiveIngest(args.work, args.topic, backend or BulkHttpIndex(args.index_url, args.index_headers), args.index, args.group)
    if args.replay:
        stream = replay_stream(spark, args.replay)
    else:
        stream = kafka_stream(spark, kafka_options(args.servers, args.topic, args.start, extra=args.broker_options))
    if stop is None:
        stop = threading.Event()
        for number in (signal.SIGTERM, signal.SIGINT):
            signal.signal(number, lambda *_: stop.set())
    query = job.start(stream, interval=args.interval)
    while not query.awaitTermination(1):
        if stop.is_set():
            while query.status["isTriggerActive"] and not query.awaitTermination(0.1):
                pass
            query.stop()
            break
    return 0


if __name__ == "__main__":
    sys.exit(main())
