"""Compress vectors to short codes: product quantisation with codebooks fitted over cover trees.

Vectors are cut into parts, and each part is replaced by the number of the nearest entry in
that part's codebook.  Codebooks are fitted by Lloyd's method: assign every part to its nearest
entry, move each entry to the mean of its parts, and repeat.

Assignment works on cover trees, which each task builds once over the rows it holds.  A node
covers the points within its radius, and its children cover them with half of it.  Where the
nearest entry of a node's centre is nearer than the next one by more than twice the radius, the
triangle inequality settles all points below the node at once, and running totals over the
points in tree order give their sum.  Only nodes that this leaves open are entered, down to
points that are compared exactly.  Each round reads the written trees and returns sums by
entry, so what reaches the driver has the size of the codebooks, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.llm.tables import Workspace, map_arrow
from msgflow.llm.vectors import matrix, one_list, ranges, whole_vectors

#: Nodes of no more points are not split, nor is anything below so many levels.
_LEAF_POINTS = 8
_LEVELS = 12
#: Children that are cut out of a node one by one; what they leave over is a child of its own.
_CHILDREN = 48


@dataclass
class Trees:
    """The cover trees of all parts of some vectors.

    ``points`` are the parts in tree order and ``order`` their places before.  Node i covers
    ``points[start[i]:end[i]]``, the first of which is its centre, within ``radius[i]``; its
    children are the ``children[i]`` nodes from ``child[i]`` on.  The first nodes are roots,
    one for each part."""

    points: np.ndarray
    order: np.ndarray
    start: np.ndarray
    end: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    children: np.ndarray


def build_trees(vectors: np.ndarray, parts: int) -> Trees:
    """Cover trees over the parts of ``vectors``, a level of all trees at a time."""
    n = len(vectors)
    points = vectors.reshape(n, parts, -1).transpose(1, 0, 2).reshape(n * parts, -1)
    order = np.arange(n * parts)
    at = order.copy()
    start, size = np.arange(parts) * n, np.full(parts, n)
    levels, made = [], 0
    for level in range(_LEVELS):
        squared = ((points[at] - np.repeat(points[start], size, axis=0)) ** 2).sum(axis=1)
        radius = np.sqrt(np.maximum.reduceat(squared, np.cumsum(size) - size))
        split = (size > _LEAF_POINTS) & (radius > 0) & (level < _LEVELS - 1)
        at, owner = ranges(start[split], size[split]), np.repeat(np.arange(split.sum()), size[split])
        ball = _cover(points[at], owner, radius[split] / 2)
        moved = np.argsort(ball, kind="stable")
        points[at], order[at], ball = points[at][moved], order[at][moved], ball[moved]
        new = np.flatnonzero(np.diff(ball, prepend=-1))
        children = np.zeros(len(start), dtype=np.int64)
        children[split] = np.bincount(owner[new], minlength=split.sum())
        made += len(start)
        levels.append((start, start + size, radius, made + np.cumsum(children) - children, children))
        if not len(new):
            break
        start, size = at[new], np.diff(np.append(new, len(ball)))
    return Trees(points, order, *(np.concatenate(column) for column in zip(*levels, strict=True)))


def _cover(points: np.ndarray, owner: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """Deal the points of each owner to balls of its ``reach``, each around the first point
    that no earlier ball covers.  Returns the ball of each point; balls of one owner are
    numbered together, and owners in order."""
    ball = np.full(len(points), _CHILDREN)
    left = np.arange(len(points))
    for number in range(_CHILDREN):
        if not len(left):
            break
        own = owner[left]
        first = np.diff(own, prepend=-1) > 0
        centre = points[left[first]][np.cumsum(first) - 1]
        covered = ((points[left] - centre) ** 2).sum(axis=1) <= reach[own] ** 2
        ball[left[covered]] = number
        left = left[~covered]
    return owner * (_CHILDREN + 1) + ball


def _nearest(points: np.ndarray, part: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each point's codebook, its distance and that of the next one.
    ``part`` ascends; of equally near entries the first counts."""
    entry = np.empty(len(points), dtype=np.int64)
    near, next_near = np.empty(len(points)), np.full(len(points), np.inf)
    bounds = np.searchsorted(part, np.arange(len(codebooks) + 1))
    for codebook, a, b in zip(codebooks, bounds[:-1], bounds[1:], strict=True):
        if a < b:
            some = points[a:b]
            squared = (some**2).sum(axis=1)[:, None] - 2 * some @ codebook.T + (codebook**2).sum(axis=1)
            entry[a:b] = squared.argmin(axis=1)
            if len(codebook) > 1:
                squared.partition(1, axis=1)
                next_near[a:b] = np.sqrt(squared[:, 1])
            near[a:b] = np.sqrt(squared[:, 0] if len(codebook) > 1 else squared.min(axis=1))
    return entry, near, next_near


def assign(trees: Trees, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entries of all points, as runs: first point, end and entry of each run."""
    n = len(trees.points) // len(codebooks)
    runs = []
    nodes = np.arange(len(codebooks))
    while len(nodes):
        start, end = trees.start[nodes], trees.end[nodes]
        entry, near, next_near = _nearest(trees.points[start], start // n, codebooks)
        # The margin is wider than the rounding of the square roots.
        settled = next_near - near > 2 * trees.radius[nodes] + 1e-3
        settled |= end - start == 1
        runs.append((start[settled], end[settled], entry[settled]))
        children = trees.children[nodes]
        leaf = ~settled & (children == 0)
        size = (end - start)[leaf]
        single = ranges(start[leaf], size)
        runs.append((single, single + 1, _nearest(trees.points[single], single // n, codebooks)[0]))
        entered = ~settled & ~leaf
        nodes = ranges(trees.child[nodes][entered], children[entered])
    start, end, entry = (np.concatenate(column) for column in zip(*runs, strict=True))
    order = np.argsort(start)
    return start[order], end[order], entry[order]


_TREE_FIELDS = {"points": "int", "order_": "int", "start": "int", "end_": "int", "radius": "double", "child": "int", "children": "int"}


def _stored_trees(batch: pa.RecordBatch, width: int) -> Iterator[Trees]:
    for row in range(batch.num_rows):
        points, *rest = (batch.column(name)[row].values.to_numpy() for name in _TREE_FIELDS)
        yield Trees(points.astype(np.float64).reshape(-1, width), *rest)


def compress_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
    parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
) -> tuple[DataFrame, np.ndarray]:
    """Codes for ``vectors``, and the codebooks that read them.

    The first result has the columns of ``vectors`` without ``vector_column``, and _code (a
    byte per part, the number of the nearest entry) and _error (the squared distance between
    the vector and what its code stands for).  The second is an array by part, entry and
    component.  Codebooks hold up to 256 ``entries``; they start as the vectors with the
    smallest ids (equal ids: by vector) and are fitted to all vectors in ``rounds`` rounds.
    Entries that no vector uses stay as they are.

    Components are taken as floor(``scale`` * x), and all arithmetic is exact.  Vectors that
    ``whole_vectors`` leaves out get no row; see there for vectors of unequal length.  Repeated
    rows each count and get a row.  An empty table gives no rows and empty codebooks."""
    if not 1 <= entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    work = Workspace(vectors, "vector_codes")
    whole = whole_vectors(vectors, vector_column, scale, multiple=parts)
    first = whole.select(id_column, vector_column).orderBy(id_column, vector_column).limit(entries).collect()
    width = len(first[0][1]) // parts if first else 0
    codebooks = np.array([row[1] for row in first], dtype=np.float64).reshape(len(first), parts, width).transpose(1, 0, 2)

    others = [(name, kind) for name, kind in whole.dtypes if name != vector_column]
    kept = [f"c{i}" for i in range(len(others))]

    def plant(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if batch.num_rows:
            trees = build_trees(matrix(batch.column(len(kept))), parts)
            trees.points = trees.points.astype(np.int32).ravel()
            fields = [one_list(v if v.dtype == np.float64 else v.astype(np.int32)) for v in vars(trees).values()]
            yield pa.record_batch([*map(one_list, batch.columns[:-1]), *fields], [*kept, *_TREE_FIELDS])

    named = whole.select(*(n for n, _ in others), vector_column).toDF(*kept, "vector")
    schema = [f"{c} array<{kind}>" for c, (_, kind) in zip(kept, others)]
    forest = work.save(map_arrow(named, plant, ", ".join(schema + [f"{n} array<{k}>" for n, k in _TREE_FIELDS.items()])), "trees")

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * entries, width + 1), dtype=np.int64)
        for batch in batches:
            for trees in _stored_trees(batch, width):
                start, end, entry = assign(trees, codebooks)
                running = np.zeros((len(trees.points) + 1, width + 1), dtype=np.int64)
                running[1:, :width] = np.cumsum(trees.points, axis=0)
                running[1:, width] = np.arange(1, len(running))
                part = start // (len(trees.points) // parts)
                np.add.at(sums, part * entries + entry, running[end] - running[start])
        place = np.flatnonzero(sums.any(axis=1).repeat(width + 1))
        yield pa.record_batch([pa.array(place), pa.array(sums.ravel()[place])], ["place", "total"])

    for _ in range(rounds if len(first) else 0):
        found = forest.select(*_TREE_FIELDS).mapInArrow(totals, "place long, total long").groupBy("place").agg(F.sum("total"))
        sums = np.zeros(parts * entries * (width + 1), dtype=np.int64)
        for place, total in found.collect():
            sums[place] = total
        sums = sums.reshape(parts, entries, width + 1)[:, : len(first)]
        used = sums[:, :, width] > 0
        codebooks = codebooks.copy()
        codebooks[used] = sums[used][:, :width] // sums[used][:, width:]

    def encode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row, trees in enumerate(_stored_trees(batch, width)):
            start, end, entry = assign(trees, codebooks)
            n = len(trees.points) // parts
            entry = np.repeat(entry, end - start)
            error = ((trees.points - codebooks[np.arange(len(entry)) // n, entry]) ** 2).sum(axis=1)
            codes, errors = np.empty(len(entry), dtype=np.uint8), np.empty(len(entry))
            codes[trees.order], errors[trees.order] = entry, error
            codes = np.ascontiguousarray(codes.reshape(parts, n).T)
            code = pa.FixedSizeBinaryArray.from_buffers(pa.binary(parts), n, [None, pa.py_buffer(codes)]).cast(pa.binary())
            error = pa.array(errors.reshape(parts, n).sum(axis=0).astype(np.int64))
            yield pa.record_batch([*(batch.column(c)[row].values for c in kept), code, error], [*kept, "_code", "_error"])

    schema = [f"{c} {kind}" for c, (_, kind) in zip(kept, others)] + ["_code binary", "_error long"]
    coded = map_arrow(forest, encode, ", ".join(schema)).toDF(*(n for n, _ in others), "_code", "_error")
    return coded, codebooks.astype(np.int64)
