"""Vectors as whole numbers, so that sums and comparisons of them are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Scaled components stay below this, which keeps sums of up to 500 products exact in doubles.
LIMIT = 1 << 22


def whole_vectors(vectors: DataFrame, vector_column: str, scale: int = 256, multiple: int = 1) -> DataFrame:
    """``vectors`` with each component x of ``vector_column`` replaced by floor(scale * x).

    Rows whose vector is null, holds null, NaN or infinite components, or a component of
    LIMIT or more after scaling, are left out.  Shorter vectors are filled up with zeros to
    the length of the longest, and that to a multiple of ``multiple``."""
    x = F.col(vector_column)
    usable = F.forall(x, lambda c: c.isNotNull() & (F.abs(c.cast("double") * scale) < LIMIT))
    longest = vectors.where(usable).agg(F.max(F.size(x))).first()[0] or 1
    length = -(-longest // multiple) * multiple
    whole = F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("int"))
    filled = F.concat(whole, F.array_repeat(F.lit(0), F.lit(length) - F.size(x)))
    return vectors.where(usable).withColumn(vector_column, filled)


def matrix(column: pa.Array, dtype: type = np.float64) -> np.ndarray:
    """A list column whose lists are equally long, as a matrix with a row for each."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def one_list(values: np.ndarray | pa.Array) -> pa.ListArray:
    """A list column of one row that holds all ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of ``size`` numbers each, one range after the other."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
