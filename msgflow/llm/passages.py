"""Remove passages that already stand in an earlier document.

A window is a run of consecutive words of one document.  Every word covered by a window
whose word sequence also starts in a document with a smaller id is removed, so the first
document keeps the passage and all later ones lose it, whatever stands around it.

Windows are compared by 64-bit fingerprints that are dealt to buckets.  Within a task,
fingerprints are sorted, delta-coded and packed, so that comparing every window of the
corpus shuffles about as much data as the corpus itself.  Windows that very many documents
hold would all meet in one bucket; they are found first, and their first document is taken
by a sum per task instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.llm.packed import SCHEMA, pack_pairs, unpack_pairs
from msgflow.llm.tables import Workspace, map_arrow
from msgflow.llm.words import Words, hash_words, mix

_U = np.uint64
#: Most windows whose first document is broadcast: 4 MB, whatever the corpus.
WIDESPREAD_WINDOWS = 1 << 18
#: Text per bucket, in characters: some 2.5 million windows, which a task sorts in memory.
BUCKET_CHARS = 16_000_000
_PACK_WINDOWS = 2_000_000


def remove_repeated_passages(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 13
) -> DataFrame:
    """One row per document: ``id_column``, n_words, n_removed, kept_sha256 (lowercase hex)
    and kept_text, the words that stay joined by one space.

    Words are separated by white space and compared as they are.  Null, empty and blank
    texts have no words; texts of fewer than ``words`` words lose none, nor do rows without
    an id, which nothing can precede.  Ids are long; rows that share one never remove each
    other's words.  Other columns are ignored, whatever their names."""
    work = Workspace(documents, "passages")
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    known = rows.where("id is not null and text is not null")
    widespread, owners = _first_holders(known, words)
    shared = rows.sparkSession.sparkContext.broadcast((widespread, owners))
    chars = known.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = max(16, chars // BUCKET_CHARS)

    def pack(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids = batch.column(0).to_numpy()
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0
        for part in hash_words(batch.column(1)):
            window, text = part.windows(words)
            local = ~_look_up(window, shared.value[0])[0]
            held.append((window[local], ids[text[local] + part.first_row]))
            size += len(held[-1][0])
            if size >= _PACK_WINDOWS:
                yield pack_pairs(*map(np.concatenate, zip(*held)), buckets)
                held, size = [], 0
        if size:
            yield pack_pairs(*map(np.concatenate, zip(*held)), buckets)

    def repeated(table: pa.Table) -> pa.Table:
        window, holder = unpack_pairs(table)
        order = np.lexsort((holder, window))
        window, holder = window[order], holder[order]
        new = np.ones(len(window), dtype=bool)
        new[1:] = window[1:] != window[:-1]
        first = holder[np.flatnonzero(new)][np.cumsum(new) - 1]
        later = holder > first
        # Back to their documents in as many parts as there are buckets, not a row for each.
        return pa.Table.from_batches([pack_pairs(holder[later].view(_U), window[later].view(np.int64), buckets, mix(holder[later].view(_U)))])

    def gathered(table: pa.Table) -> pa.Table:
        holder, window = unpack_pairs(table)
        order = np.argsort(holder.view(np.int64), kind="stable")
        ids, starts = np.unique(holder.view(np.int64)[order], return_index=True)
        ends = np.append(starts, len(holder)).astype(np.int32)
        return pa.table({"id": ids, "repeated": pa.ListArray.from_arrays(pa.array(ends), pa.array(window[order]))})

    packed = map_arrow(known, pack, SCHEMA)
    found = packed.groupBy("bucket").applyInArrow(repeated, SCHEMA)
    found = found.groupBy("bucket").applyInArrow(gathered, "id long, repeated array<long>")
    found = work.save(found, "repeated")

    def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts, ids, repeats = batch.column("text"), batch.column("id"), batch.column("repeated")
        for part in hash_words(texts):
            yield _cut_words(part, texts, ids, repeats, words, shared.value)

    schema = "id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    return map_arrow(rows.join(found, "id", "left"), cut, schema).withColumnRenamed("id", id_column)


def _first_holders(known: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The most widespread windows, sorted, and the smallest id that holds each."""

    def frequent(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in hash_words(batch.column(0)):
            window, count = np.unique(part.windows(words)[0], return_counts=True)
            often = count > 2
            yield pa.record_batch([pa.array(window[often].view(np.int64)), pa.array(count[often])], ["window", "n"])

    counted = map_arrow(known.select("text"), frequent, "window long, n long").groupBy("window").agg(F.sum("n").alias("n"))
    top = counted.where("n >= 64").orderBy(F.desc("n"), "window").limit(WIDESPREAD_WINDOWS)
    chosen = np.sort(top.select("window").toPandas()["window"].to_numpy(dtype=np.int64).view(_U))
    if not len(chosen):
        return chosen, np.empty(0, dtype=np.int64)
    shared = known.sparkSession.sparkContext.broadcast(chosen)

    def held(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids = batch.column(0).to_numpy()
        first = np.full(len(shared.value), np.iinfo(np.int64).max)
        for part in hash_words(batch.column(1)):
            window, text = part.windows(words)
            found, place = _look_up(window, shared.value)
            np.minimum.at(first, place, ids[text[found] + part.first_row])
        some = np.flatnonzero(first < np.iinfo(np.int64).max)
        yield pa.record_batch([pa.array(some), pa.array(first[some])], ["place", "holder"])

    holders = map_arrow(known, held, "place long, holder long").groupBy("place").agg(F.min("holder").alias("holder"))
    return chosen, holders.toPandas().sort_values("place")["holder"].to_numpy(dtype=np.int64)


def _look_up(values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values the sorted table holds, and the places of those."""
    if not len(table):
        return np.zeros(len(values), dtype=bool), np.empty(0, dtype=np.int64)
    low = _U((1 << 22) - 1)
    seen = np.zeros(1 << 22, dtype=bool)
    seen[table & low] = True
    found = seen[values & low]
    maybe = values[found]
    place = np.minimum(np.searchsorted(table, maybe), len(table) - 1)
    right = table[place] == maybe
    found[found] = right
    return found, place[right]


def _cut_words(part: Words, texts: pa.Array, ids: pa.Array, repeats: pa.Array, words: int, shared: tuple) -> pa.RecordBatch:
    window, text = part.windows(words)
    n_texts = len(part.counts)
    own_ids = ids.slice(part.first_row, n_texts)
    id_values = own_ids.fill_null(np.iinfo(np.int64).min).to_numpy()
    found, place = _look_up(window, shared[0])
    gone = np.zeros(len(window), dtype=bool)
    gone[found] = shared[1][place] < id_values[text[found]]
    bounds = np.searchsorted(text, np.arange(n_texts + 1))
    starts = part.offsets[:-1]
    edges = np.zeros(len(part.hashes) + 1, dtype=np.int64)
    columns: list[list] = [[], [], [], []]
    for i in range(n_texts):
        row = part.first_row + i
        of_text = slice(bounds[i], bounds[i + 1])
        if repeats[row].is_valid:
            gone[of_text] |= np.isin(window[of_text], repeats[row].values.to_numpy().view(_U))
        at = starts[i] + np.flatnonzero(gone[of_text])
        np.add.at(edges, at, 1)
        np.add.at(edges, at + words, -1)
    removed = np.cumsum(edges)[:-1] > 0
    for i in range(n_texts):
        all_words = (texts[part.first_row + i].as_py() or "").encode().split()
        drop = removed[part.offsets[i] : part.offsets[i + 1]]
        kept = [w for w, d in zip(all_words, drop.tolist(), strict=True) if not d] if drop.any() else all_words
        joined = b" ".join(kept)
        for column, value in zip(columns, (len(all_words), int(drop.sum()), hashlib.sha256(joined).hexdigest(), joined.decode())):
            column.append(value)
    return pa.record_batch([own_ids, *map(pa.array, columns[:2]), *(pa.array(c, pa.string()) for c in columns[2:])],
                           ["id", "n_words", "n_removed", "kept_sha256", "kept_text"])
