"""Join documents whose sets of word n-grams overlap: exact Jaccard similarity.

The join is the product of the sparse document by n-gram incidence matrix with its own
transpose: cell (x, y) counts the n-grams that x and y share.  The product is blocked so
that only cells that can reach the threshold are ever computed:

1. Documents with equal n-gram sets are one row of the matrix.
2. Rows are brought together by slice keys (see ``slices``), whose number follows from
   the rows' sizes; rows in no common group cannot reach the threshold.  N-grams found in
   very many documents are left out of the first slices, so that a passage which a third
   of all documents quotes does not bring those documents together.  A few keys of each row
   already group nearly all near copies; all keys are then compared between groups, so that
   rows which share hundreds of keys are not reported once for each part of the keys.
3. Within a group, blocks of at most a few hundred rows are multiplied column block by
   column block.  Counts accumulate, and pairs that can no longer reach the bound that
   follows from their sizes are discarded on the way.

A large group of near copies is first multiplied in two random divisions into blocks,
which joins nearly all of it; after that only blocks of rows that are not yet joined are
multiplied with the rest.  Links inside a joined part would change nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgflow.llm.components import connected_components
from msgflow.llm.packed import SCHEMA, pack_pairs, unpack_pairs
from msgflow.llm.slices import slice_keys
from msgflow.llm.tables import Workspace, map_arrow, possible_matches
from msgflow.llm.words import distinct_per_text, hash_words, mix

_U = np.uint64

#: Most n-grams set aside as widespread: 2 MB as an array of hashes, whatever the corpus.
WIDESPREAD_NGRAMS = 1 << 18
#: Documents that must hold an n-gram before it can be set aside.
WIDESPREAD_DOCUMENTS = 64
#: Rows of the matrix in a block.
BLOCK_ROWS = 256
_BLOCK_COLUMNS = 4096
#: Keys per bucket when rows of different tasks meet.
BUCKET_KEYS = 1_000_000
#: Keys of a task's rows that are compared at once.
_STEP_KEYS = 500_000
#: Keys of each row that are compared first.
_FIRST_KEYS = 8
#: Bits of a key that are compared.  The fewer there are, the less room packed keys take; two
#: keys that differ only in the rest bring rows together that need not be, at no loss.
_COMPARED_BITS = _U((1 << 64) - (1 << 12))


def similar_components(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: ``id_column``, n_shingles (distinct n-grams of ``words``
    lower-cased words) and component_id, the smallest id reachable over links between
    documents whose n-gram sets have a Jaccard similarity of ``percent`` hundredths.

    A text with fewer words is one n-gram of them all.  Null, empty and blank texts have
    no n-grams and are linked with nothing.  Ids are long and expected to be unique; a
    row without id gets the component of its text's copies, or null.  Other columns are
    ignored, whatever their names."""
    work = Workspace(documents, "overlap_join")
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    widespread = _widespread_ngrams(rows, words)
    sets = work.save(_sets(rows, words, percent, widespread), "sets")
    same = ["n", "digest", "digest2"]
    classes = work.save(sets.where("n > 0").groupBy(same).agg(F.min("id").alias("row")), "classes")
    groups = _groups(rows, sets, work, words, percent, widespread).withColumnRenamed("node", "row")
    groups = groups.join(classes.select("row"), "row", "left_semi")
    links = _products(rows, groups, work, words, percent)
    joined = connected_components(links, work, "joined")
    work.drop("members", "large", "across")
    components = classes.join(joined, classes["row"] == joined["node"], "left").select(
        *same, F.coalesce("component", "row").alias("component")
    )
    return sets.select("id", *same).join(components, same, "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def _widespread_ngrams(rows: DataFrame, words: int) -> np.ndarray:
    """Hashes of the most widespread n-grams, sorted.  They only steer which rows meet;
    links are the same with any choice.  Each batch reports n-grams that it holds more
    than twice, and their sums are ranked."""

    def frequent(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in hash_words(batch.column(0), lower=True):
            found, _ = distinct_per_text(*part.windows(words, short_as_one=True))
            ngram, count = np.unique(found, return_counts=True)
            often = count > 2
            yield pa.record_batch([pa.array(ngram[often].view(np.int64)), pa.array(count[often])], ["ngram", "n"])

    counted = map_arrow(rows.select("text"), frequent, "ngram long, n long").groupBy("ngram").agg(F.sum("n").alias("n"))
    top = counted.where(F.col("n") >= WIDESPREAD_DOCUMENTS).orderBy(F.desc("n"), "ngram").limit(WIDESPREAD_NGRAMS)
    return np.sort(top.select("ngram").toPandas()["ngram"].to_numpy(dtype=np.int64).view(_U))


def _sets(rows: DataFrame, words: int, percent: int, widespread: np.ndarray) -> DataFrame:
    """Size and digests of each row's n-gram set, the number of its keys and the smallest few."""
    shared = rows.sparkSession.sparkContext.broadcast(widespread)

    def build(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in hash_words(batch.column(1), lower=True):
            ngram, text = distinct_per_text(*part.windows(words, short_as_one=True))
            n_texts = len(part.counts)
            n = np.bincount(text, minlength=n_texts)
            ends = np.cumsum(n)
            digests = []
            for salt in (0, 0x5851F42D4C957F2D):
                sums = np.concatenate((np.zeros(1, _U), np.cumsum(mix(ngram ^ _U(salt)))))
                digests.append((sums[ends] - sums[ends - n]).view(np.int64))
            keys, owner = slice_keys(ngram, text, n, percent, common=shared.value)
            order = np.lexsort((keys, owner))
            keys, owner = keys[order], owner[order]
            starts = np.searchsorted(owner, np.arange(n_texts + 1))
            first = np.arange(len(keys)) - starts[owner] < _FIRST_KEYS
            offsets = np.searchsorted(owner[first], np.arange(n_texts + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[first].view(np.int64)))
            ids = batch.column(0).slice(part.first_row, n_texts)
            yield pa.record_batch(
                [ids, pa.array(n), pa.array(digests[0]), pa.array(digests[1]), pa.array(np.diff(starts)), lists],
                ["id", "n", "digest", "digest2", "n_keys", "first_keys"],
            )

    return map_arrow(rows, build, "id long, n long, digest long, digest2 long, n_keys long, first_keys array<long>")


def _groups(rows: DataFrame, sets: DataFrame, work: Workspace, words: int, percent: int, widespread: np.ndarray) -> DataFrame:
    """Connected components of rows that share keys.

    All keys together take more room than the texts, so they are made from the texts again
    where they are compared, and never stored."""
    rows, sets = rows.where("id IS NOT NULL"), sets.where("id IS NOT NULL")
    shared = rows.sparkSession.sparkContext.broadcast(widespread)

    def stored_keys(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        keys = batch.column(1)
        owner = np.repeat(np.arange(len(keys)), np.diff(keys.offsets.to_numpy()))
        yield keys.flatten().to_numpy().view(_U), owner

    def all_keys(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for part in hash_words(batch.column(1), lower=True):
            ngram, text = distinct_per_text(*part.windows(words, short_as_one=True))
            keys, owner = slice_keys(ngram, text, np.bincount(text, minlength=len(part.counts)), percent, common=shared.value)
            yield keys, owner + part.first_row

    n_first, n_all = sets.agg(F.sum(F.size("first_keys")), F.sum("n_keys")).first()
    near = connected_components(_neighbours(sets.select("id", "first_keys"), stored_keys, n_first or 0), work, "near")
    moved = near.where("node <> component")
    maybe, others = possible_matches(rows, "id", moved.select(F.col("node").alias("id")))
    # Near copies grow with the corpus, so they are never broadcast, however few they are here.
    maybe = maybe.join(moved.hint("merge"), F.col("id") == F.col("node"), "left").select(F.coalesce("component", "id").alias("id"), "text")
    links = _neighbours(others.select("id", "text").union(maybe), all_keys, n_all or 0)
    return connected_components(links.union(moved.select("component", "node")), work, "groups")


def _neighbours(
    rows: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]], n_keys: int
) -> DataFrame:
    """Each id with the smallest id that shares one of its keys: enough to group all that
    share keys, and linear in the number of keys.  ``keys_of`` gives the keys of a batch, each
    with its row's place in the batch; ``n_keys`` is about how many there are in all.

    Rows that meet within a task are linked there, and only the smallest goes on to meet
    those of other tasks, so a key that very many rows share does not fill one task."""
    buckets = max(16, n_keys // BUCKET_KEYS)

    def first_holders(key: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        order = np.lexsort((row, key))
        key, row = key[order], row[order]
        new = np.ones(len(key), dtype=bool)
        new[1:] = key[1:] != key[:-1]
        first = row[new][np.cumsum(new) - 1]
        return key[new], row[new], *np.unique(np.stack((first, row))[:, row != first], axis=1)

    def within(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, waiting, n = batch.column(0).to_numpy(), [], 0
        for keys, owner in keys_of(batch):
            waiting.append((keys & _COMPARED_BITS, ids[owner]))
            n += len(keys)
            if n >= _STEP_KEYS:
                yield from within_step(waiting)
                waiting, n = [], 0
        if n:
            yield from within_step(waiting)

    def within_step(pairs: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        key, row, a, b = first_holders(*(np.concatenate(x) for x in zip(*pairs, strict=True)))
        if len(key):
            # Links go along in buckets of their own, with negative numbers.
            own = pa.array([-1 - int(row[0]) % buckets], pa.int32())
            yield pa.record_batch([own, *(pa.array([x.tobytes()], pa.binary()) for x in (a, b))], ["bucket", "hashes", "ids"])
            yield pack_pairs(key, row, buckets)

    def across(table: pa.Table) -> pa.Table:
        if table.column("bucket")[0].as_py() < 0:
            a, b = (np.frombuffer(b"".join(table.column(c).to_pylist()), dtype=np.int64) for c in ("hashes", "ids"))
        else:
            _, _, a, b = first_holders(*unpack_pairs(table))
        return pa.table({"a": a, "b": b})

    return map_arrow(rows, within, SCHEMA).groupBy("bucket").applyInArrow(across, "a long, b long")


def _block(seed: int, blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id", F.lit(seed)), blocks)


def _products(rows: DataFrame, groups: DataFrame, work: Workspace, words: int, percent: int) -> DataFrame:
    """Links that connect all similar rows of each group."""
    sizes = groups.groupBy("component").agg(F.count("*").alias("n")).where("n > 1")
    sizes = sizes.select("component", F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks"))
    members = groups.join(sizes, "component").select(F.col("row").alias("id"), F.col("component").alias("grp"), "blocks")
    # Members grow with the corpus, so they are never broadcast, however few they are here.
    maybe, _ = possible_matches(rows.where("id is not null"), "id", members)
    members = work.save(maybe.join(members.hint("merge"), "id"), "members")
    divided = members.select(
        "*", F.explode(F.when(F.col("blocks") > 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))).alias("seed")
    )
    divided = divided.select("grp", "seed", F.pmod(F.xxhash64("id", "seed"), "blocks").alias("block"), "id", "text")
    links = work.save(_multiply(divided, ["grp", "seed", "block"], words, percent), "links_within")
    large = members.where("blocks > 1")
    if large.isEmpty():
        return links
    parts = connected_components(links, work, "parts").withColumnRenamed("node", "id")
    large = large.select("grp", "blocks", "id").join(parts, "id", "left")
    large = large.select("grp", "blocks", "id", F.coalesce("component", "id").alias("part"))
    # A part that fills blocks of its own needs no product with itself; small parts share blocks.
    part_blocks = large.groupBy("grp", "part").agg(F.floor(F.count("*") / (BLOCK_ROWS // 2)).alias("own"))
    large = large.join(part_blocks, ["grp", "part"]).select(
        "grp", "id",
        F.when(F.col("own") > 0, F.col("part")).alias("part"),
        F.when(F.col("own") > 0, _block(2, F.col("own"))).otherwise(_block(3, F.col("blocks"))).alias("block"),
    )
    large = work.save(large, "large")
    blocks = large.select("grp", "part", "block").distinct()
    name = lambda side: F.struct(F.coalesce(f"{side}.part", F.lit(-1)).alias("part"), f"{side}.block")
    pairs = (
        blocks.alias("x").join(blocks.alias("y"), "grp")
        .where((name("x") <= name("y")) & (F.col("x.part").isNull() | ~F.col("x.part").eqNullSafe(F.col("y.part"))))
        .select("grp", name("x").alias("x"), name("y").alias("y"))
    )
    placed = pairs.select("grp", "x", "y", F.explode(F.array_distinct(F.array("x", "y"))).alias("at"))
    placed = placed.select("grp", "x", "y", F.col("at.part").alias("part"), F.col("at.block").alias("block"))
    across = large.withColumn("part", F.coalesce("part", F.lit(-1))).join(placed, ["grp", "part", "block"])
    across = work.save(across.select("id", "grp", "x", "y"), "across")
    # Few rows of a large group are not joined by now, so most texts need not be shuffled again.
    maybe, _ = possible_matches(members.select("id", "text"), "id", across)
    across = maybe.join(across.hint("merge"), "id")
    return links.union(_multiply(across, ["grp", "x", "y"], words, percent))


def _multiply(members: DataFrame, block: list[str], words: int, percent: int) -> DataFrame:
    """Multiply each block with its transpose; returns links (a, b) that connect every
    row of the block with all rows it is linked with, directly or not."""

    def product(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        ngrams, owners = [], []
        for part in hash_words(table.column("text").combine_chunks(), lower=True):
            found, text = distinct_per_text(*part.windows(words, short_as_one=True))
            ngrams.append(found)
            owners.append(text + part.first_row)
        similar = similar_rows(np.concatenate(ngrams), np.concatenate(owners), len(ids), percent)
        first = np.arange(len(ids))
        while True:
            lower = np.where(similar, first, len(ids)).min(axis=1)
            if (lower == first).all():
                break
            first = lower
        linked = first != np.arange(len(ids))
        return pa.table({"a": ids[first[linked]], "b": ids[linked]})

    return members.select(*block, "id", "text").groupBy(*block).applyInArrow(product, "a long, b long")


def similar_rows(ngrams: np.ndarray, rows: np.ndarray, n_rows: int, percent: int) -> np.ndarray:
    """Which rows of an incidence matrix are similar, as a square matrix of truth values.

    ``ngrams`` and ``rows`` are the matrix's filled cells.  Columns are multiplied a block
    at a time, and the work ends early when no undecided pair can reach its bound."""
    n = np.bincount(rows, minlength=n_rows)
    _, column, held_by = np.unique(ngrams, return_inverse=True, return_counts=True)
    shared = held_by[column] > 1
    rows, column = rows[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    needed = -(-percent * (n[:, None] + n[None, :]) // (100 + percent))
    overlap = np.zeros((n_rows, n_rows), dtype=np.float32)
    left = np.bincount(rows, minlength=n_rows)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _BLOCK_COLUMNS):
        low, high = np.searchsorted(column, (start, start + _BLOCK_COLUMNS))
        cells = np.zeros((n_rows, _BLOCK_COLUMNS), dtype=np.float32)
        cells[rows[low:high], column[low:high] - start] = 1
        overlap += cells @ cells.T
        left -= np.bincount(rows[low:high], minlength=n_rows)
        possible = overlap + np.minimum(left[:, None], left[None, :]) >= needed
        np.fill_diagonal(possible, False)
        if not possible.any():
            break
    similar = (overlap >= needed) & (n[:, None] > 0)
    np.fill_diagonal(similar, True)
    return similar
