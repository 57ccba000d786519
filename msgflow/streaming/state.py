"""Latest device state from the status topic, merged batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.functions.jsonfn import single_json_value
from msgflow.functions.text import decode_utf8
from msgflow.sinks.keyed import KeyedTable

STATE_ORDER = ["ts", "partition_id", "record_offset"]


def status_updates(records: DataFrame) -> DataFrame:
    """Status records with a key and an accepted JSON-object payload whose ``state``
    member is a string: record_key, state, ts, partition_id, record_offset."""
    payload = decode_utf8("value")
    v = F.try_variant_get(single_json_value("payload"), "$.d", "variant")
    member = F.try_variant_get(v, "$.state", "variant")
    return (
        records.filter(F.col("key").isNotNull() & F.col("value").isNotNull())
        .select(
            decode_utf8("key").alias("record_key"),
            payload.alias("payload"),
            F.col("timestamp").alias("ts"),
            F.col("partition").alias("partition_id"),
            F.col("offset").alias("record_offset"),
        )
        .filter(F.schema_of_variant(v).startswith("OBJECT") & (F.schema_of_variant(member) == "STRING"))
        .select("record_key", F.variant_get(member, "$", "string").alias("state"), *STATE_ORDER)
    )


def latest_per_key(updates: DataFrame) -> DataFrame:
    """The newest update per key by (ts, partition, offset)."""
    best = updates.groupBy("record_key").agg(F.max(F.struct(*STATE_ORDER, "state")).alias("_w"))
    return best.select("record_key", "_w.state", *[F.col("_w")[c].alias(c) for c in STATE_ORDER])


class DeviceStateMerge:
    """``foreachBatch`` writer: reduce the batch to one update per key and merge it into
    the state table, where an older update never replaces a newer one."""

    def __init__(self, table_root: str):
        self.table = KeyedTable(table_root, ["record_key"], STATE_ORDER,
                                schema="record_key string, state string, ts timestamp, partition_id int, record_offset bigint")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(latest_per_key(status_updates(batch)), batch_id)

    def read(self, spark):
        return self.table.read(spark).select("record_key", "state", *STATE_ORDER)
