"""The search index as a Spark data source, for batches and streams:

    spark.dataSource.register(index_format())
    docs.write.format("search_index").options(nodes="http://search:9200", index="streaming").mode("append").save()

Rows need the columns ``doc_id`` and ``doc``.  Tasks send their documents in bulk requests.  A
task that fails is run again by Spark and sends all of its documents again; as ids are stable,
this replaces what had arrived and adds no copies.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable

from pyspark.sql.datasource import DataSource, DataSourceStreamWriter, DataSourceWriter, WriterCommitMessage

from msgflow.sinks.search import bulk_functions


def index_format(sender_factory: Callable[[], Callable[[bytes], dict]] | None = None, format_name: str = "search_index") -> type[DataSource]:
    """The data source class to register.  ``sender_factory`` builds, on each executor, what
    sends one bulk body and returns the parsed reply; by default it posts to ``nodes``.

    Options: ``index``, ``nodes`` (separated by commas), ``max_docs`` and ``max_bytes`` of a
    request, ``max_attempts`` for throttled documents, ``backoff_seconds``, and ``on_rejected``:
    ``fail`` (default) ends the write with an error if the index refused documents, ``log``
    only counts them in the log."""
    http_sender, bulk_partition = bulk_functions()

    class Sent(WriterCommitMessage):
        """How many documents of a task ended with each status and error type."""

        def __init__(self, outcomes):
            self.outcomes = outcomes

    class Delivery:
        def __init__(self, options):
            self.index = options["index"]
            self.nodes = [n.strip() for n in options.get("nodes", "").split(",") if n.strip()]
            if sender_factory is None and not self.nodes:
                raise ValueError("option nodes is required")
            self.limits = int(options.get("max_docs", 1000)), int(options.get("max_bytes", 1 << 20))
            self.attempts, self.backoff = int(options.get("max_attempts", 3)), float(options.get("backoff_seconds", 0.5))
            self.on_rejected = options.get("on_rejected", "fail")
            if self.on_rejected not in ("fail", "log"):
                raise ValueError("option on_rejected must be 'fail' or 'log'")

        def write(self, iterator):
            send = sender_factory() if sender_factory else http_sender(self.nodes)
            docs = ((row["doc_id"], row["doc"].replace("\r", " ").replace("\n", " ")) for row in iterator)
            outcomes = Counter()
            for _, attempt, status, error_type, _, _ in bulk_partition(docs, self.index, send, *self.limits, self.attempts, self.backoff):
                if status != 429 or attempt == self.attempts:
                    outcomes[status, error_type] += 1
            return Sent(outcomes)

        def settle(self, messages):
            outcomes = sum((m.outcomes for m in messages if m is not None), Counter())
            rejected = {k: n for k, n in outcomes.items() if k[0] not in (200, 201)}
            log = logging.getLogger("msgflow.search")
            log.info("index %s took %s documents", self.index, sum(outcomes.values()) - sum(rejected.values()))
            for (status, error_type), n in rejected.items():
                log.warning("index %s rejected %s documents with %s %s", self.index, n, status, error_type)
            if rejected and self.on_rejected == "fail":
                raise RuntimeError(f"index {self.index} rejected {sum(rejected.values())} documents")

    class BatchDelivery(Delivery, DataSourceWriter):
        def commit(self, messages):
            self.settle(messages)

    class StreamDelivery(Delivery, DataSourceStreamWriter):
        def commit(self, messages, batchId):
            self.settle(messages)

    class SearchIndex(DataSource):
        @classmethod
        def name(cls):
            return format_name

        def writer(self, schema, overwrite):
            if overwrite:
                raise ValueError("documents are added or replaced by id; write with mode append")
            return BatchDelivery(self.options)

        def streamWriter(self, schema, overwrite):
            return StreamDelivery(self.options)

    return SearchIndex
