"""Pairs of a 64-bit hash and an id, packed for comparison across the corpus.

Comparing hundreds of hashes per document by plain rows would shuffle several times the
corpus.  Here a task sorts its pairs by hash, cuts them into buckets, delta-codes and
compresses them, so that a pair takes some 8 bytes.  All pairs of one hash meet in one bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_U = np.uint64
SCHEMA = "bucket int, hashes binary, ids binary"


def _planes(values: np.ndarray) -> bytes:
    """Numbers as bytes of equal rank side by side, which compress best."""
    raw = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(raw.tobytes(), codec="zstd", asbytes=True)


def _from_planes(packed: bytes, dtype: type) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    raw = pa.decompress(packed[8:], decompressed_size=n * 8, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, dtype=np.uint8).reshape(8, n).T).view(dtype).ravel()


def pack_pairs(value: np.ndarray, owner: np.ndarray, buckets: int, spread: np.ndarray | None = None) -> pa.RecordBatch:
    """Distinct pairs as one row per bucket, in the columns of SCHEMA.

    The bucket follows from the value, which must be spread over all 64-bit numbers, or from
    ``spread``, a hash of it."""
    bucket = (((value if spread is None else spread) >> _U(32)) * _U(buckets)) >> _U(32)
    order = np.lexsort((owner, value, bucket))
    value, owner, bucket = value[order], owner[order], bucket[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    value, owner, bucket = value[new], owner[new], bucket[new]
    numbers, starts = np.unique(bucket, return_index=True)
    parts = list(zip(starts, np.append(starts[1:], len(value))))
    deltas = [_planes(np.diff(value[a:b], prepend=_U(0))) for a, b in parts]
    owners = [_planes(owner[a:b]) for a, b in parts]
    return pa.record_batch(
        [pa.array(numbers.astype(np.int32)), pa.array(deltas, pa.binary()), pa.array(owners, pa.binary())],
        ["bucket", "hashes", "ids"],
    )


def unpack_pairs(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and ids of all rows of a table, as they were packed."""
    hashes = [np.cumsum(_from_planes(x.as_py(), np.uint64), dtype=_U) for x in table.column("hashes")]
    ids = [_from_planes(x.as_py(), np.int64) for x in table.column("ids")]
    return np.concatenate(hashes), np.concatenate(ids)
