"""Order-dependent operators over long sequences (a topic partition's offsets, a
consumer group's commits) without funnelling a whole sequence into one task.

A plain ``Window.partitionBy(topic, partition)`` would send every record of a hot
partition to a single task.  Instead each sequence is cut into buckets of the order
key (for offsets: ``offset div width``, so a bucket holds at most ``width`` records
because offsets are unique).  Work inside a bucket is an ordinary window; the carry
between buckets comes from a small per-bucket summary whose running totals are taken
over buckets only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_OFFSET_BUCKET = 1 << 14

_B = "_bucket"


def offset_bucket(col: str = "offset", width: int = DEFAULT_OFFSET_BUCKET) -> Column:
    """Bucket of a non-negative integer order key."""
    return F.floor(F.col(col) / F.lit(int(width))).cast("long")


def rank_in_sequence(df: DataFrame, keys: Sequence[str], order: str, bucket: Column, name: str = "rank") -> DataFrame:
    """0-based position of each row within ``keys`` ordered by ``order`` (unique per
    key).  The bucket must not decrease as ``order`` grows."""
    keys = list(keys)
    b = df.withColumn(_B, bucket)
    counts = b.groupBy(*keys, _B).agg(F.count(F.lit(1)).alias("_n"))
    before = counts.select(
        *keys,
        _B,
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_before"),
    )
    within = F.row_number().over(Window.partitionBy(*keys, _B).orderBy(order)) - 1
    return (
        b.withColumn("_within", within)
        .join(before, keys + [_B])
        .withColumn(name, (F.col("_before") + F.col("_within")).cast("long"))
        .drop(_B, "_before", "_within")
    )


def previous_in_sequence(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    carry: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the previous row of
    the same key in ``order`` (null on the first row)."""
    keys, order, carry = list(keys), list(order), list(carry)
    b = df.withColumn(_B, bucket)
    in_bucket = Window.partitionBy(*keys, _B).orderBy(*order)
    packed = F.struct(*[F.col(c) for c in dict.fromkeys(order + carry)])
    last = (
        b.groupBy(*keys, _B)
        .agg(F.max(packed).alias("_last"))
        .select(
            *keys,
            _B,
            F.lag("_last").over(Window.partitionBy(*keys).orderBy(_B)).alias("_carry"),
        )
    )
    out = b.withColumn("_lag", F.lag(packed).over(in_bucket)).join(last, keys + [_B], "left")
    for c in carry:
        out = out.withColumn(
            prefix + c, F.when(F.col("_lag").isNotNull(), F.col("_lag")[c]).otherwise(F.col("_carry")[c])
        )
    return out.drop(_B, "_lag", "_carry")


def running_max_before(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    bucket: Column,
    value: str,
    name: str,
) -> DataFrame:
    """Add ``name``: the largest ``value`` among rows of the same key with a smaller
    ``order`` (null when there is none)."""
    keys = list(keys)
    b = df.withColumn(_B, bucket)
    within = F.max(value).over(
        Window.partitionBy(*keys, _B).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    )
    prior = (
        b.groupBy(*keys, _B)
        .agg(F.max(value).alias("_m"))
        .select(
            *keys,
            _B,
            F.max("_m")
            .over(Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1))
            .alias("_prior"),
        )
    )
    return (
        b.withColumn("_within", within)
        .join(prior, keys + [_B], "left")
        .withColumn(name, F.greatest("_within", "_prior"))
        .drop(_B, "_within", "_prior")
    )


def next_in_sequence(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    bucket: Column,
    carry: Sequence[str],
    prefix: str = "next_",
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the next row of the same
    key in ``order``, unique per key (null on the last row)."""
    keys, carry = list(keys), list(carry)
    b = df.withColumn(_B, bucket)
    packed = F.struct(order, *carry)
    following = (
        b.groupBy(*keys, _B)
        .agg(F.min(packed).alias("_first"))
        .select(*keys, _B, F.lead("_first").over(Window.partitionBy(*keys).orderBy(_B)).alias("_carry"))
    )
    lead = F.lead(packed).over(Window.partitionBy(*keys, _B).orderBy(order))
    out = b.withColumn("_lead", lead).join(following, keys + [_B])
    for c in carry:
        out = out.withColumn(prefix + c, F.coalesce("_lead", "_carry")[c])
    return out.drop(_B, "_lead", "_carry")


def latest_until(df: DataFrame, keys: Sequence[str], order: str, bucket: Column, values: Sequence[str]) -> DataFrame:
    """Replace each column of ``values`` by its greatest value among the rows of the same key
    whose ``order`` is not greater; rows of equal ``order`` see each other.  With structs that
    begin with ``order`` this is the latest value so far, as in an as-of join, and null values
    are passed over."""
    keys = list(keys)
    b = df.withColumn(_B, bucket)
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    prior = (
        b.groupBy(*keys, _B)
        .agg(*[F.max(v).alias(f"_{i}") for i, v in enumerate(values)])
        .select(*keys, _B, *[F.max(f"_{i}").over(before).alias(f"_{i}") for i in range(len(values))])
    )
    within = Window.partitionBy(*keys, _B).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    out = b.withColumns({v: F.max(v).over(within) for v in values}).join(prior, keys + [_B])
    return out.withColumns({v: F.coalesce(v, f"_{i}") for i, v in enumerate(values)}).drop(_B, *[f"_{i}" for i in range(len(values))])
