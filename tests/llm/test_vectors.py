"""Vector compression and exact search against plain Python on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from msgflow.llm import queries
from msgflow.llm.top_k import top_k
from msgflow.llm.vector_codes import assign, build_trees, compress_vectors
from tests.conftest import data_root

SCHEMA = "vec_id long, label int, embedding array<float>"


@pytest.fixture(scope="module")
def vectors():
    """Clustered vectors with copies and ties, and rows that cannot be used."""
    draw = np.random.default_rng(2)
    rows = draw.normal(size=(1200, 8)) * 0.05 + draw.normal(size=(6, 8))[draw.integers(0, 6, 1200)]
    rows[300:420] = rows[7]
    rows = [(i, i % 3 or None, v.tolist()) for i, v in enumerate(np.round(rows, 2))]
    bad = [None, [None] * 8, [float("nan")] * 8, [float("inf")] * 8, [1e30] * 8]
    return rows + [(2000 + i, 1, v) for i, v in enumerate(bad)]


def _whole(rows):
    usable = [(i, v) for i, _, v in rows if v and None not in v and np.isfinite(v).all() and max(map(abs, v)) < 1e4]
    return [i for i, _ in usable], np.floor(np.array([v for _, v in usable], dtype=np.float32).astype(float) * 256).astype(int)


def _compress(ids, x, parts, entries, rounds):
    x = x[np.argsort(ids)].reshape(len(x), parts, -1)
    books = x[:entries].copy()
    near = lambda: ((x[:, None] - books[None]) ** 2).sum(axis=3).argmin(axis=1)
    for _ in range(rounds):
        code = near()
        for p in range(parts):
            for e in set(code[:, p]):
                books[e, p] = x[code[:, p] == e, p].sum(axis=0) // (code[:, p] == e).sum()
    code = near()
    error = sum(((x[:, p] - books[code[:, p], p]) ** 2).sum(axis=1) for p in range(parts))
    return {i: (bytes(c), e) for i, c, e in zip(sorted(ids), code.astype(np.uint8), error)}, books.transpose(1, 0, 2)


@pytest.mark.parametrize("entries,rounds", [(16, 2), (1, 1), (40, 0)])
def test_codes_match_plain_assignment(spark, vectors, entries, rounds):
    wanted, books = _compress(*_whole(vectors), 4, entries, rounds)
    codes, codebooks = compress_vectors(spark.createDataFrame(vectors, SCHEMA), parts=4, entries=entries, rounds=rounds)
    assert {r.vec_id: (bytes(r._code), r._error) for r in codes.collect()} == wanted and (codebooks == books).all()


def test_cover_trees_cover_and_settle_whole_subtrees():
    draw = np.random.default_rng(4)
    x = np.floor(draw.normal(size=(5000, 4)) * 5 + draw.normal(size=(5, 4))[draw.integers(0, 5, 5000)] * 400)
    trees = build_trees(x.copy(), 2)
    for a, b, radius, child, n in zip(trees.start, trees.end, trees.radius, trees.child, trees.children):
        assert np.sqrt(((trees.points[a:b] - trees.points[a]) ** 2).sum(axis=1)).max() <= radius + 1e-9
        assert not n or (trees.start[child], trees.end[child + n - 1]) == (a, b)
    start, end, _ = assign(trees, x[:5].reshape(5, 2, 2).transpose(1, 0, 2))
    assert (start[1:] == end[:-1]).all() and end[-1] == 10_000 and len(start) < 5000


def test_vectors_of_any_shape_are_compressed(spark):
    rows = [(1, 1, [1.0] * 5), (1, 1, [1.0] * 5), (2, None, [2.0]), (None, 3, []), (4, 1, None)]
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("c0", F.lit("kept"))
    codes, codebooks = compress_vectors(frame, parts=4, entries=8)
    assert codes.columns == ["vec_id", "label", "c0", "_code", "_error"] and codebooks.shape == (4, 4, 2)
    assert codes.count() == 4 and codes.where("_error = 0 AND c0 = 'kept'").count() == 4
    empty, codebooks = compress_vectors(frame.limit(0))
    assert empty.isEmpty() and codebooks.size == 0


@pytest.mark.parametrize("k", [1, 5, 2000])
def test_search_matches_all_products(spark, vectors, k):
    ids, x = _whole(vectors)
    wanted = set()
    for i, q in zip(ids, x):
        if i % 50 == 0:
            scores = sorted((-int(s), j) for j, s in zip(ids, x @ q) if j != i)
            wanted |= {(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:k], 1)}
    frame = spark.createDataFrame(vectors, SCHEMA).repartition(3)
    assert set(map(tuple, top_k(frame, frame.where("vec_id % 50 = 0"), k).collect())) == wanted


def test_search_in_odd_tables(spark):
    frame = spark.createDataFrame([(1, 0, [1.0, 0.5]), (2, 0, [1.0]), (2, 0, [1.0]), (None, 0, [9.0, 9.0]), (3, 0, [])], SCHEMA)
    found = top_k(frame, frame, k=2).where("query_id < 3").collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2, 65536), (1, 2, 2, 65536), (2, 1, 1, 65536), (2, 2, 3, 0)]
    assert top_k(frame.limit(0), frame).isEmpty() and top_k(frame, frame.limit(0)).isEmpty()


@pytest.mark.parametrize("ds", ["sf0.01", "odd"])
def test_queries_over_whole_tables(spark, ds):
    root = f"{data_root()}/{ds}"
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "label", "embedding").collect()]
    wanted, _ = _compress(*_whole(rows), 16, 64, 2)
    label, sums = {i: l for i, l, _ in rows}, {}
    for i, (_, error) in wanted.items():
        sums[label[i]] = sums.get(label[i], 0) + error
    got = {r.vec_id: (r.code, r.error, r.label_error) for r in queries.vector_codes(spark, root).collect()}
    assert got == {i: (code.hex(), error, sums[label[i]]) for i, (code, error) in wanted.items()}
    ids, x = _whole(rows)
    best = {(i, r, j, -s) for i, q in zip(ids, x) if i % 50 == 0
            for r, (s, j) in enumerate(sorted((-int(s), j) for j, s in zip(ids, x @ q) if j != i)[:5], 1)}
    assert set(map(tuple, queries.nearest_vectors(spark, root).collect())) == best
