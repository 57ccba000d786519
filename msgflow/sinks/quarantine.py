"""Side tables for what the index must not or would not take: payloads that failed
validation, and items the search cluster rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.sinks.keyed import KeyedTable, list_numbered


class QuarantineSink:
    """``foreachBatch`` writer of rejected documents (``accepted`` false) with the
    reason and the payload as received, keyed by document id, so a replayed batch or
    a repeated record leaves one row."""

    def __init__(self, root: str):
        self.table = KeyedTable(root, ["doc_id"], schema="doc_id string, reason string, payload string")

    def __call__(self, docs: DataFrame, batch_id: int) -> None:
        self.table.write(docs.filter(~F.col("accepted")).select("doc_id", "reason", "payload"), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark).select("doc_id", "reason", "payload")


class RejectedItems:
    """``on_responses`` handler for a search-index sink: keeps the items whose last
    attempt failed (status, error type and reason) per batch, keyed by id."""

    schema = "doc_id string, status int, error_type string, error_reason string"

    def __init__(self, root: str):
        self.table = KeyedTable(root, ["doc_id"], schema=self.schema)

    def __call__(self, responses: DataFrame, batch_id: int) -> None:
        from msgflow.sinks.search import rejected_items

        self.table.write(rejected_items(responses).select("doc_id", "status", "error_type", "error_reason"), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark).select("doc_id", "status", "error_type", "error_reason")

    def of_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What one batch kept; nothing where the index does not answer by item."""
        if batch_id not in list_numbered(spark, self.table.root, "b"):
            return spark.createDataFrame([], self.schema)
        return spark.read.parquet(f"{self.table.root}/b{int(batch_id)}").select("doc_id", "status", "error_type", "error_reason")
