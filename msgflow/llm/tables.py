"""Small helpers that the language-model operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.workspace import new_run_dir


class Workspace:
    """Intermediate tables of one run, in a new folder on the session's shared storage.

    A written table cuts lineage and survives lost executors.  Only what is dropped by name
    is deleted here; for the rest the shared folder's own retention applies."""

    def __init__(self, df: DataFrame, name: str):
        self.spark = df.sparkSession
        self.folder = new_run_dir(self.spark, name)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this workspace saved and that nothing still to be run reads."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def map_arrow(df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``function`` to each Arrow batch; it may return any number of batches."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from function(batch)

    return df.mapInArrow(over, schema)


#: Bits that ``bitmap_construct_agg`` sets in one bitmap.
_BITMAP_BITS = 8 * 4096
#: Most bitmaps that are broadcast: 8 MB.
_MOST_BITMAPS = 2048


def possible_matches(rows: DataFrame, column: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``column`` may be among that of ``ids``, and those
    for which a bitmap of hashes rules that out.

    Only the first part must then be joined with ``ids``, so the others' texts are not
    shuffled.  The bitmap has a bounded size; where it is full, it rules out less."""
    bitmaps = min(_MOST_BITMAPS, 1 + 16 * ids.count() // _BITMAP_BITS)
    slot = F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(bitmaps * _BITMAP_BITS))
    held = ids.select(slot.alias("slot")).groupBy(F.expr(f"slot div {_BITMAP_BITS}").alias("_bitmap"))
    held = F.broadcast(held.agg(F.bitmap_construct_agg(F.col("slot") % _BITMAP_BITS).alias("_bits")))
    place = slot % _BITMAP_BITS
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = (F.floor(slot / _BITMAP_BITS) == F.col("_bitmap")) & (F.getbit(byte, (place % 8).cast("int")) == 1)
    return rows.join(held, found, "left_semi"), rows.join(held, found, "left_anti")


def text_slices(batch: pa.RecordBatch, column: int, size: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose texts together hold about ``size`` bytes; a longer text is in
    a slice of its own or the last of one."""
    before = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(), dtype=np.int64) // size
    starts = np.flatnonzero(np.diff(before, prepend=-1))
    for start, end in zip(starts.tolist(), [*starts.tolist()[1:], batch.num_rows], strict=True):
        yield batch.slice(start, end - start)


def set_aside(table: DataFrame, used: list[str]) -> tuple[DataFrame, dict[str, str]]:
    """``table`` with all columns but ``used`` under neutral names, so that an operator's working
    columns cannot clash with them, and their old names for :func:`put_back`."""
    names = {f"_aside_{i}": c for i, c in enumerate(table.columns) if c not in used}
    return table.toDF(*(c if c in used else f"_aside_{i}" for i, c in enumerate(table.columns))), names


def put_back(table: DataFrame, names: dict[str, str]) -> DataFrame:
    return table.toDF(*(names.get(c, c) for c in table.columns))
