"""msgflow: a Spark-native message ingest and audit toolkit.

Reads broker records (live from Kafka or replayed from Parquet dumps), decodes them,
wraps each payload in a timestamped JSON document and delivers documents to a search
index, a per-batch preview and relational tables.  Alongside the ingest path it offers
batch audits over the record log, consumer offsets, the index and bulk responses.
"""

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming"]
