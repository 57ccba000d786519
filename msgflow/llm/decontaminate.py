"""Find test items inside documents: MinHash containment search.

A short item inside a long document leaves the two sets of word shingles almost disjoint, so
a signature of the whole document is of no use.  Containment is searched from the item's
side: its sketch is the shingles with the smallest hashes, and each is looked up in the whole
document.  Items are partitioned by size, and each partition's sketch is just so long that a
document which holds the required share of an item holds at least one shingle of its sketch.
Candidates are then verified by exact shingle containment.

Documents are read once and never shuffled.  The items' shingles are broadcast; a large item
table is cut into blocks of bounded size, each of which is searched for in turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.llm.tables import map_arrow
from msgflow.llm.words import NOT_ALPHANUMERIC, distinct_per_text, hash_words

_U = np.uint64
#: Characters of items that are broadcast at once: about 1.5 bytes of shingles for each.
BLOCK_CHARS = 32_000_000
_BITS = 22


def contained_items(
    documents: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Pairs of ``id_column`` and ``item_id_column`` where the document holds at least
    ``percent`` hundredths of the item's distinct shingles, with n_shared and n_shingles.

    Shingles are runs of ``words`` words; a word is a run of letters and digits in lower
    case.  Items or documents that are null or have fewer words have no shingles and match
    nothing.  Repeated rows give repeated pairs.  Other columns are ignored."""
    items = items.select(F.col(item_id_column).cast("long").alias("item"), F.col(item_text_column).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        found.append(_search(documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")), part, words, percent))
    pairs = reduce(DataFrame.unionAll, found)
    return pairs.withColumnsRenamed({"id": id_column, "item": item_id_column})


def _shingles(texts: pa.Array, words: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    for part in hash_words(pc.utf8_lower(texts), NOT_ALPHANUMERIC):
        yield *distinct_per_text(*part.windows(words)), part.first_row


def _search(documents: DataFrame, items: DataFrame, words: int, percent: int) -> DataFrame:
    table = items.where("text is not null").toArrow().combine_chunks()
    texts = table.column("text").combine_chunks()
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    parts = [(s, i + row) for s, i, row in _shingles(texts, words)] if len(table) else []
    shingles = np.concatenate([s for s, _ in parts]) if parts else np.empty(0, dtype=_U)
    item = np.concatenate([i for _, i in parts]) if parts else np.empty(0, dtype=np.int64)
    n = np.bincount(item, minlength=len(table))
    starts = np.concatenate(([0], np.cumsum(n)))
    # Shingles of an item are in hash order, so its sketch is the first few of them.
    sketch_size = n - -(-n * percent // 100) + 1
    in_sketch = np.arange(len(item)) - starts[item] < sketch_size[item]
    order = np.argsort(shingles[in_sketch], kind="stable")
    sketch, sketch_item = shingles[in_sketch][order], item[in_sketch][order]
    ids = pa.array(table.column("item"))
    ids = ids.combine_chunks() if isinstance(ids, pa.ChunkedArray) else ids
    shared = documents.sparkSession.sparkContext.broadcast((shingles, starts, sketch, sketch_item, ids))

    def search(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shingles, starts, sketch, sketch_item, ids = shared.value
        seen = np.zeros(1 << _BITS, dtype=bool)
        seen[sketch & _U((1 << _BITS) - 1)] = True
        rows, items, overlaps = [], [], []
        for found, text, first_row in _shingles(batch.column(1), words) if len(sketch) else ():
            maybe = np.flatnonzero(seen[found & _U((1 << _BITS) - 1)])
            low, high = (np.searchsorted(sketch, found[maybe], side=side) for side in ("left", "right"))
            hits = np.repeat(np.arange(len(maybe)), high - low)
            place = low[hits] + np.arange(len(hits)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
            pairs = np.unique(text[maybe[hits]] * len(ids) + sketch_item[place]) if len(hits) else ()
            for pair in pairs:
                document, at = divmod(int(pair), len(ids))
                held = found[slice(*np.searchsorted(text, (document, document + 1)))]
                wanted = shingles[starts[at] : starts[at + 1]]
                place_in = np.minimum(np.searchsorted(held, wanted), len(held) - 1)
                overlap = int((held[place_in] == wanted).sum())
                if overlap * 100 >= percent * len(wanted):
                    rows.append(document + first_row)
                    items.append(at)
                    overlaps.append(overlap)
        at = pa.array(items, pa.int64())
        yield pa.record_batch(
            [batch.column(0).take(pa.array(rows, pa.int64())), ids.take(at), pa.array(overlaps, pa.int64()),
             pa.array(np.diff(starts)).take(at)],
            ["id", "item", "n_shared", "n_shingles"],
        )

    return map_arrow(documents, search, "id long, item long, n_shared long, n_shingles long")
