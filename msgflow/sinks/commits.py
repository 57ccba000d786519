"""Publishing consumer progress: per micro-batch, the next offset to read for every
topic partition the batch touched, as rows of a consumer-offsets commit log."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_COLUMNS = ["group_id", "topic", "partition", "committed_offset", "commit_time", "metadata"]


class CommitLog:
    """``foreachBatch`` writer of commits for consumer group ``group``.  Each batch
    writes its own folder (a replayed batch overwrites it), so the log holds one
    commit per partition per batch, in the same shape as a broker's commit log."""

    def __init__(self, root: str, group: str):
        self.root = root.rstrip("/")
        self.group = group

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        now = datetime.datetime.now(datetime.timezone.utc)
        commits = batch.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset"))
        commits.select(
            F.lit(self.group).alias("group_id"),
            "topic",
            "partition",
            "committed_offset",
            F.lit(now).cast("timestamp").alias("commit_time"),
            F.lit(f"batch={int(batch_id)}").alias("metadata"),
        ).write.mode("overwrite").parquet(f"{self.root}/b{int(batch_id)}")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.root}/*").select(*COMMIT_COLUMNS)
