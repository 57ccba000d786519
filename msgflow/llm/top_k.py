"""Exact search for the rows with the highest inner products, a block of rows at a time.

Rows are indexed in blocks of neighbouring rows.  A block has a forward index, its rows'
vectors, and for each term (a component of the vectors) the highest and the lowest value that
any of its rows has.  Summed over a query's terms, these maxima bound the score of every row in
the block.  Each query visits blocks in descending order of that sum and stops at the first
whose bound is below its k-th best score so far, as no later block can change its result.

Blocks are kept in ranges, and queries in groups.  Each range meets each group once, as one
row with another; no pairs of single rows arise.  A task carries a group's best rows from one
range to the next and returns only those, so results grow with the number of queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from msgflow.llm.tables import Workspace, map_arrow
from msgflow.llm.vectors import matrix, one_list, whole_vectors

#: Rows of a block.
BLOCK_ROWS = 128
#: Groups of queries whose best rows a task holds at once.
_GROUPS_HELD = 64


class BestRows:
    """The k best rows so far for each query of a group; free places have the id -1."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.k = queries, query_ids, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.full((len(queries), k), -1)

    def visit(self, vectors: np.ndarray, ids: np.ndarray, highest: np.ndarray, lowest: np.ndarray) -> None:
        """Search a range of blocks: its rows and its blocks' highest and lowest values."""
        bounds = np.maximum(self.queries, 0) @ highest.T + np.minimum(self.queries, 0) @ lowest.T
        order = np.argsort(-bounds, axis=1)
        active = np.arange(len(self.queries))
        for step in range(bounds.shape[1]):
            block = order[active, step]
            open_ = bounds[active, block] >= self.scores[active, -1]
            active, block = active[open_], block[open_]
            if not len(active):
                break
            together = np.argsort(block, kind="stable")
            starts = np.flatnonzero(np.diff(block[together], prepend=-1))
            for some in np.split(active[together], starts[1:]):
                first = order[some[0], step] * BLOCK_ROWS
                self._score(some, vectors[first : first + BLOCK_ROWS], ids[first : first + BLOCK_ROWS])

    def _score(self, some: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> None:
        scores = (self.queries[some] @ vectors.T).astype(np.float64)
        scores[self.query_ids[some][:, None] == ids] = -np.inf
        better = (scores >= self.scores[some, -1:]).any(axis=1)
        some, scores = some[better], scores[better]
        scores = np.concatenate((self.scores[some], scores), axis=1)
        ids = np.concatenate((self.ids[some], np.broadcast_to(ids, (len(some), len(ids)))), axis=1)
        best = np.lexsort((ids, -scores))[:, : self.k]
        self.scores[some] = np.take_along_axis(scores, best, axis=1)
        self.ids[some] = np.take_along_axis(ids, best, axis=1)

    def rows(self) -> pa.RecordBatch:
        found = self.scores > -np.inf
        query = np.repeat(self.query_ids, found.sum(axis=1))
        return pa.record_batch([query, self.ids[found], self.scores[found].astype(np.int64)], ["query_id", "id", "score"])


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = 256
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of
    ``queries``: query_id, rank (from 1), ``id_column`` and score.

    Both tables have ``id_column``, a long, and ``vector_column``.  A query never finds rows
    with its own id.  Equal scores rank by smaller id, and with fewer rows than ``k`` all are
    returned.  Components are taken as floor(``scale`` * x), so scores are exact whole numbers.

    Vectors that ``whole_vectors`` leaves out and rows without id take no part.  Queries that
    share an id are one query, with the smallest of their vectors; each repeated row of
    ``vectors`` takes a place of its own.  Empty tables give no rows; other columns are ignored."""
    work = Workspace(vectors, "top_k")
    both = vectors.select(id_column, vector_column, F.lit(False).alias("asks"))
    both = both.unionAll(queries.select(id_column, vector_column, F.lit(True))).toDF("id", "vector", "asks")
    both = whole_vectors(both.where("id IS NOT NULL"), "vector", scale)

    def ranges(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if batch.num_rows:
            rows = matrix(batch.column(1), np.int32)
            starts = np.arange(0, len(rows), BLOCK_ROWS)
            parts = [rows, np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)]
            yield pa.record_batch([one_list(batch.column(0)), *(one_list(p.ravel()) for p in parts)], ["ids", "rows", "highest", "lowest"])

    def groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if batch.num_rows:
            yield pa.record_batch([one_list(batch.column(0)), one_list(matrix(batch.column(1), np.int32).ravel())], ["query_ids", "queries"])

    indexed = map_arrow(both.where("NOT asks").select("id", "vector"), ranges, "ids array<long>, rows array<int>, highest array<int>, lowest array<int>")
    asked = both.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    asked = map_arrow(asked, groups, "query_ids array<long>, queries array<int>")
    met = work.save(asked, "groups").crossJoin(work.save(indexed, "ranges"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, BestRows] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                query_ids, queries, ids, *parts = (column[row].values.to_numpy() for column in batch.columns)
                group = int(query_ids[0])
                # Products and their sums stay whole in single precision below 2^24.
                most = max(1, *(int(np.abs(p).max(initial=0)) for p in (queries, parts[0])))
                width = len(queries) // len(query_ids)
                exact = np.float32 if most * most * width < 1 << 24 else np.float64
                if group not in held:
                    if len(held) == _GROUPS_HELD:
                        yield held.pop(next(iter(held))).rows()
                    held[group] = BestRows(queries.reshape(-1, width).astype(exact), query_ids, k)
                best = held[group]
                best.queries = best.queries.astype(exact, copy=False)
                vectors, highest, lowest = (p.reshape(-1, width).astype(exact) for p in parts)
                best.visit(vectors, ids, highest, lowest)
        for best in held.values():
            yield best.rows()

    found = met.select("query_ids", "queries", "ids", "rows", "highest", "lowest").mapInArrow(search, "query_id long, id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")
