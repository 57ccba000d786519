"""Accounting over per-item bulk index responses: what to retry, what finally failed
and what each micro-batch delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OK_STATUSES = (200, 201)
THROTTLED = 429


def last_responses(responses: DataFrame) -> DataFrame:
    """Per document id: its last response (highest attempt, ties by latest response)."""
    return (
        responses.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.struct("attempt", "responded_at", "status", "error_type")).alias("_l"))
        .select(
            "doc_id",
            F.col("_l.attempt").alias("attempts"),
            F.col("_l.status").alias("last_status"),
            F.col("_l.error_type").alias("last_error_type"),
        )
    )


def retry_plan(responses: DataFrame, max_attempts: int = 3) -> DataFrame:
    """``done``, ``retry`` (throttled with attempts left) or ``failed`` per document."""
    last = last_responses(responses)
    action = (
        F.when(F.col("last_status").isin(*OK_STATUSES), "done")
        .when((F.col("last_status") == THROTTLED) & (F.col("attempts") < max_attempts), "retry")
        .otherwise("failed")
    )
    return last.withColumn("action", action)


def failures(responses: DataFrame) -> DataFrame:
    """Documents whose last response is not a success, by status and error type."""
    return (
        last_responses(responses)
        .filter(~F.col("last_status").isin(*OK_STATUSES))
        .groupBy(F.col("last_status").alias("status"), F.col("last_error_type").alias("error_type"))
        .agg(F.count(F.lit(1)).alias("documents"))
    )


def delivery_audit(responses: DataFrame) -> DataFrame:
    """Per micro-batch: distinct items, indexed, retried and failed documents, response
    rows and the slowest response."""
    per_doc = responses.groupBy("batch_id", "doc_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.col("status").isin(*OK_STATUSES)).alias("_ok"),
        F.max("attempt").alias("_attempts"),
        F.max("took_ms").alias("_took"),
    )
    has_id = F.col("doc_id").isNotNull()
    return (
        per_doc.groupBy("batch_id")
        .agg(
            F.count_if(has_id).alias("items"),
            F.count_if(has_id & F.col("_ok")).alias("indexed"),
            F.count_if(has_id & (F.col("_attempts") > 1)).alias("retried"),
            F.sum("_rows").alias("responses"),
            F.max("_took").cast("int").alias("max_took_ms"),
        )
        .withColumn("failed", F.col("items") - F.col("indexed"))
        .select("batch_id", "items", "indexed", "retried", "failed", "responses", "max_took_ms")
    )
