"""Upserts on plain Parquet, for ``foreachBatch`` writers.

Each micro-batch writes its rows into a folder of its own, which a replayed batch
overwrites.  Reading takes the winning row of every key: the one of the newest batch by
default, or the one with the greatest values of given order columns, so that the result
does not depend on how the input was split into batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch"


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def list_numbered(spark: SparkSession, folder: str, prefix: str, complete_only: bool = True) -> list[int]:
    """Numbers N of sub-folders ``<prefix>N`` of ``folder`` (with a ``_SUCCESS`` marker
    when ``complete_only``), ascending."""
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    out = []
    for st in fs.listStatus(jpath):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            if complete_only and not fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                continue
            out.append(int(name[len(prefix):]))
    return sorted(out)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create an empty folder, as a marker; one that exists already stays."""
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


class KeyedTable:
    """Rows by ``keys``; the winner per key has the greatest ``order`` (default: the
    newest batch).  Callable as a ``foreachBatch`` writer.  ``schema`` (DDL of the written
    columns) lets a table that no batch wrote read as empty."""

    def __init__(self, root: str, keys: Sequence[str], order: Sequence[str] | None = None, schema: str | None = None):
        self.schema = schema
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.order = list(order) if order else [BATCH]

    def write(self, rows: DataFrame, batch_id: int) -> None:
        numbered = rows.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
        numbered.write.mode("overwrite").parquet(f"{self.root}/b{int(batch_id)}")

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        self.write(rows, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Current rows: one per key, with the batch that wrote it as ``_batch``."""
        if not list_numbered(spark, self.root, "b"):
            if self.schema is None:
                raise FileNotFoundError(f"no batches written under {self.root}")
            return spark.createDataFrame([], f"{self.schema}, {BATCH} bigint")
        rows = spark.read.parquet(f"{self.root}/b*")
        values = [c for c in rows.columns if c not in self.keys]
        order = self.order + [c for c in values if c not in self.order]
        best = rows.groupBy(*self.keys).agg(F.max(F.struct(*order)).alias("_w"))
        return best.select(*self.keys, *[F.col("_w")[c].alias(c) for c in values])
