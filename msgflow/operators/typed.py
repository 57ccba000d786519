"""Readings as typed rows, for analysts; what does not fit is reported instead of lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.functions.jsonfn import payload_reason, single_json_value
from msgflow.functions.text import decode_utf8
from msgflow.sources.records import RECORD_KEY

#: Members of a reading and the types of their columns.
MEMBERS = {
    "device": "string", "seq": "bigint", "at": "timestamp", "count": "bigint", "species": "array<string>",
    "temp_c": "double", "humidity": "double", "battery_mv": "bigint",
}
INSTANT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"


def typed_member(member: Column, sql_type: str) -> Column:
    """A JSON member as ``sql_type`` where it is written as that type and within its range,
    else null: text is no number, and 1.0 is no integer."""
    kind = F.schema_of_variant(member)
    value = F.try_variant_get(member, "$", "string" if sql_type == "timestamp" else sql_type)
    if sql_type == "timestamp":
        return F.when((kind == "STRING") & value.rlike(INSTANT), value.try_cast("timestamp"))
    if sql_type == "double":
        return F.when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE)") & (F.abs(value) < float("inf")), value)
    if sql_type == "array<string>":
        items = F.try_variant_get(member, "$", "array<variant>")
        return F.when(F.forall(items, lambda i: F.coalesce(F.schema_of_variant(i) == "STRING", F.lit(False))), value)
    return F.when(kind == sql_type.upper(), value)


def typed_readings(records: DataFrame) -> DataFrame:
    """Each record with its payload's members as typed columns, copies of records included.

    ``misfits`` names the members whose value is of another type, form or range; their
    columns are null.  Where the payload is no JSON object, ``reason`` says why
    (``no_payload``, ``not_object``, or why it is no valid JSON) and ``payload`` holds it."""
    read = records.select(*RECORD_KEY, F.col("timestamp").alias("ts"), decode_utf8("key").alias("record_key"), decode_utf8("value").alias("_text"))
    parsed = read.withColumn("_v", single_json_value("_text"))
    members = parsed.select(
        "*", F.coalesce(F.schema_of_variant(F.try_variant_get("_v", "$.d", "variant")).startswith("OBJECT"), F.lit(False)).alias("_object"),
        *[F.try_variant_get("_v", f"$.d.{name}", "variant").alias(f"_{name}") for name in MEMBERS],
    )
    typed = members.select("*", *[typed_member(F.col(f"_{name}"), sql_type).alias(name) for name, sql_type in MEMBERS.items()])
    misfit = [F.when((F.schema_of_variant(f"_{name}") != "VOID") & F.col(name).isNull(), name) for name in sorted(MEMBERS)]
    invalid = payload_reason("_text", F.col("_text").isNull() | F.col("_v").isNotNull())
    return typed.select(
        *RECORD_KEY, "ts", "record_key", *MEMBERS, F.array_compact(F.array(*misfit)).alias("misfits"),
        F.when(~F.col("_object"), F.coalesce(invalid, F.when(F.col("_text").isNull(), "no_payload").otherwise("not_object"))).alias("reason"),
        F.when(~F.col("_object"), F.col("_text")).alias("payload"),
    )


class ReadingsTable:
    """Typed readings and, beside them, the records that are none; written in one pass over
    the records, as two partitions of one Parquet table."""

    columns = f"partition int, offset bigint, ts timestamp, record_key string, {', '.join(f'{n} {t}' for n, t in MEMBERS.items())}, misfits array<string>"

    def __init__(self, path: str):
        self.path = path

    def write(self, typed: DataFrame) -> None:
        rows = typed.withColumn("quarantined", F.col("reason").isNotNull())
        rows.write.mode("errorifexists").partitionBy("quarantined").parquet(self.path)

    def _read(self, spark: SparkSession, quarantined: bool) -> DataFrame:
        table = spark.read.schema(f"topic string, {self.columns}, reason string, payload string, quarantined boolean").parquet(self.path)
        table = table.where(F.col("quarantined") == quarantined)
        return table.withColumnsRenamed({"partition": "partition_id", "offset": "record_offset"})

    def readings(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, False).select(
            "partition_id", "record_offset", "ts", "record_key", "device", "seq", "at", "count", "species", "temp_c", "humidity", "battery_mv", "misfits"
        )

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, True).select("partition_id", "record_offset", "ts", "record_key", "reason", "payload")
