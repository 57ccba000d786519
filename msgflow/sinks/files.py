"""Newline-delimited document files, one folder per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from msgflow.functions.jsonfn import single_line


def batch_folder(root: str, batch_id: int) -> str:
    """Folder of one micro-batch's files."""
    return f"{root.rstrip('/')}/batch_id={int(batch_id)}"


class DocumentFileSink:
    """Write each batch's documents as text lines into its own folder.  A replayed
    batch overwrites its folder, so a restart neither loses nor repeats lines."""

    def __init__(self, root: str, column: str = "doc"):
        self.root = root
        self.column = column

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.select(single_line(self.column).alias("value")).write.mode("overwrite").text(
            batch_folder(self.root, batch_id)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """All lines written so far, with the batch folder as ``batch_id``."""
        return spark.read.text(self.root).withColumnRenamed("value", "line")
