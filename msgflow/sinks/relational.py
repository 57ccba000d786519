"""Relational targets: the Notices table and scratch tables.

:class:`JdbcTarget` writes through Spark's JDBC data source (the database assigns ids
and enforces column types).  :class:`ParquetTableTarget` is the same interface on a
Spark table stored on shared storage, for environments without a database; it assigns
ids itself, above the largest existing id, and checks NOT NULL columns on write.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def require_not_null(df: DataFrame, columns) -> DataFrame:
    """Make ``columns`` non-nullable in the schema (so a created table declares them
    NOT NULL) and fail the write on a null value.  The trailing literal only fixes
    the type's nullability; ``raise_error`` fires first for every null."""
    out = df
    for c in columns:
        dtype = df.schema[c].dataType
        out = out.withColumn(
            c,
            F.coalesce(
                F.col(c),
                F.raise_error(F.lit(f"NULL in NOT NULL column {c}")).cast(dtype),
                F.lit(0).cast(dtype) if dtype.typeName() in ("integer", "long", "short", "byte") else F.lit("").cast(dtype),
            ),
        )
    return out


class JdbcTarget:
    """A table in a relational database reached over JDBC.  ``options`` carries the
    driver, user and password from the caller; ``num_partitions`` bounds concurrent
    connections."""

    def __init__(self, url: str, table: str, options: Mapping[str, str] | None = None,
                 num_partitions: int = 4, batch_size: int = 1000):
        self.url = url
        self.table = table
        self.options = dict(options or {})
        self.num_partitions = num_partitions
        self.batch_size = batch_size

    def _writer(self, df: DataFrame):
        w = df.write.format("jdbc").option("url", self.url).option("dbtable", self.table)
        w = w.option("numPartitions", self.num_partitions).option("batchsize", self.batch_size)
        for k, v in self.options.items():
            w = w.option(k, v)
        return w

    def create(self, df: DataFrame, column_types: str, not_null: tuple[str, ...] = ()) -> None:
        """Create the table with the declared column types (such as ``ID INTEGER,
        name VARCHAR(200)``) and load ``df``; columns in ``not_null`` are declared NOT
        NULL.  Fails when the table exists."""
        shaped = require_not_null(df, not_null)
        self._writer(shaped).option("createTableColumnTypes", column_types).mode("errorifexists").save()

    def append(self, df: DataFrame) -> int:
        """Append rows (without ``id``: the database assigns it); returns the count."""
        from pyspark.sql import Observation

        obs = Observation("appended")
        self._writer(df.observe(obs, F.count(F.lit(1)).alias("rows"))).mode("append").save()
        return int(obs.get["rows"])

    def read(self, spark: SparkSession) -> DataFrame:
        r = spark.read.format("jdbc").option("url", self.url).option("dbtable", self.table)
        for k, v in self.options.items():
            r = r.option(k, v)
        return r.load()


def with_dense_ids(df: DataFrame, start_after, name: str = "id") -> DataFrame:
    """Number rows ``start_after + 1, start_after + 2, ...`` without a single-task sort:
    count rows per Spark partition, take running totals over that small table and add
    each row's position within its partition.  ``df`` must be deterministic (persisted
    or read from storage)."""
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.select(
        "_pid",
        "_first",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_before"
        ),
    )
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.lit(start_after).cast("long") + F.col("_before") + (F.col("_mid") - F.col("_first")) + 1))
        .drop("_pid", "_mid", "_first", "_before")
    )


class ParquetTableTarget:
    """A Spark table at ``path`` standing in for a database table."""

    def __init__(self, path: str, id_column: str | None = "id"):
        self.path = path.rstrip("/")
        self.id_column = id_column

    def exists(self, spark: SparkSession) -> bool:
        p = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))

    def create(self, df: DataFrame, not_null: tuple[str, ...] = (), max_lengths: dict[str, int] | None = None) -> None:
        """Create the table from ``df``; fails when it exists.  NOT NULL columns and
        VARCHAR lengths are checked while writing."""
        if self.exists(df.sparkSession):
            raise FileExistsError(f"table at {self.path} already exists")
        checked = require_not_null(df, not_null)
        for c, n in (max_lengths or {}).items():
            checked = checked.withColumn(
                c,
                F.when(F.length(c) > n, F.raise_error(F.lit(f"value longer than {n} in column {c}")).cast("string"))
                .otherwise(F.col(c)),
            )
        checked.write.mode("errorifexists").parquet(self.path)

    def append(self, df: DataFrame, max_existing_id: int | None = None) -> int:
        """Append rows, assigning ids above the largest existing one; returns the count.
        ``df`` should be persisted by the caller (as in ``foreachBatch``)."""
        spark = df.sparkSession
        out = df
        if self.id_column:
            if max_existing_id is None:
                current = spark.read.parquet(self.path).agg(F.max(self.id_column)).first()[0] if self.exists(spark) else None
                max_existing_id = current or 0
            out = with_dense_ids(df, max_existing_id, self.id_column)
            out = out.select(self.id_column, *[c for c in df.columns if c != self.id_column])
        from pyspark.sql import Observation

        obs = Observation("appended")
        out.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(self.path)
        return int(obs.get["rows"])

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)


class AppendSink:
    """``foreachBatch`` writer that appends projected rows to a relational target and
    reports the inserted count per batch.  Appends are at-least-once: a batch replayed
    after a failure between the write and the checkpoint commit is appended again."""

    def __init__(self, target, project=None, on_count=None):
        self.target = target
        self.project = project
        self.on_count = on_count

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.project(batch) if self.project is not None else batch
        rows = rows.persist()
        try:
            n = self.target.append(rows)
        finally:
            rows.unpersist()
        if self.on_count is not None:
            self.on_count(batch_id, n)
