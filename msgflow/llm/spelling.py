"""Group the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter turns one into the other.  Each
word's form is its most frequent near word, if that is clearly more frequent, and following
forms leads to the root of the group.

Near words are found with a bit-sliced position index.  For every position and letter it holds
a bit set over the vocabulary: the words that have that letter there.  A word is looked up
letter by letter, for all words of the vocabulary at once.  One bit set tracks the words that
agree so far without an error; three more track those with one error, by its kind, as letters
after an inserted or deleted one stand a position later or earlier.

The vocabulary is cut into blocks that share the first or the last half of their letters, since
one error leaves one of the halves intact.  A block with very many words is cut into slices,
each with an index of its own in which all words of the block are looked up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.llm.tables import Workspace, map_arrow

_U = np.uint64
#: About as many words share a block; a block of over twice as many is cut into slices.
BLOCK_WORDS = 4096
#: Words that are looked up together.
_LOOKED_UP = 256

#: Bytes of A-Z, a-z and, after the byte C3, of the letters U+00C0 to U+00FF in UTF-8.
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_SLICE_BYTES = 1 << 20


def letter_runs(texts: pa.Array) -> Iterator[tuple[pa.StringArray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of letters (A-Z, a-z, U+00C0 to U+00FF) in a string column, some rows at a time:
    the runs with A-Z in lower case, the row of each, and where it starts and ends in the
    bytes of its row.  Null texts have none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, raw_offsets, raw = texts.buffers()
    offsets = np.frombuffer(raw_offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.empty(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = min(len(texts), max(row + 1, int(np.searchsorted(offsets, offsets[row] + _SLICE_BYTES, side="right")) - 1))
        bounds = offsets[row : end + 1] - offsets[row]
        part = data[offsets[row] : offsets[end]]
        inside = np.zeros(len(part) + 2, dtype=bool)
        letter = inside[1:-1]
        letter[:] = _LETTER[part]
        lead = np.flatnonzero(part == 0xC3)
        letter[lead] = letter[lead + 1] = True
        change = inside[1:] != inside[:-1]
        # A text that ends with a letter ends the run, also where the next begins with one.
        joined = bounds[1:-1]
        joined = np.unique(joined[inside[joined] & inside[joined + 1]])
        starts, ends = np.flatnonzero(change & inside[1:]), np.flatnonzero(change & inside[:-1])
        starts, ends = np.sort(np.concatenate((starts, joined))), np.sort(np.concatenate((ends, joined)))
        letters = part[letter]
        letters = letters + np.where((letters >= 65) & (letters <= 90), np.uint8(32), np.uint8(0))
        lengths = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int64)
        runs = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(lengths), pa.py_buffer(letters))
        owner = np.searchsorted(bounds, starts, side="right") - 1
        yield runs, owner + row, starts - bounds[owner], ends - bounds[owner]
        row = end


def count_words(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """How often each run of letters occurs in whole texts: word and n."""

    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for runs, *_ in letter_runs(batch.column(0)):
            counted = runs.value_counts()
            yield pa.record_batch([counted.field("values").cast(pa.string()), counted.field("counts")], ["word", "n"])

    return map_arrow(documents.select(text_column), count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class PositionIndex:
    """Bit sets over ``words``, a list of strings, by position and letter."""

    def __init__(self, words: list[str], letters: np.ndarray):
        self.codes, self.lengths = letter_codes(words, letters)
        self.width = -(-len(words) // 64)
        positions = int(self.lengths.max(initial=0)) + 2
        # One position before the first letter and one after the last hold no letter.
        self.sets = np.zeros((positions, len(letters) + 1, self.width), dtype=_U)
        bit = _U(1) << (np.arange(len(words)) % 64).astype(_U)
        for p in range(self.codes.shape[1]):
            has = np.flatnonzero(self.lengths > p)
            np.bitwise_or.at(self.sets[p + 1], (self.codes[has, p], has // 64), bit[has])
        self.of_length = np.zeros((positions + 2, self.width), dtype=_U)
        np.bitwise_or.at(self.of_length, (self.lengths, np.arange(len(words)) // 64), bit)

    def near(self, codes: np.ndarray, length: int, half: int) -> tuple[np.ndarray, np.ndarray]:
        """Look up words of one ``length``, given as rows of letter codes.  Returns a bit set
        for each: the indexed words that are one error away, and those of all indexed words
        that share the first ``half`` letters."""
        none = np.zeros((len(codes), self.width), dtype=_U)
        exact, replaced, longer, shorter = ~none, none, none, none
        same_half = exact
        for i in range(length):
            here, after, before = (self._set(i + shift, codes[:, i]) for shift in (1, 2, 0))
            # A longer word has its extra letter before this one, a shorter one lacks this one.
            longer = (longer | exact) & after
            shorter = (shorter & before) | exact
            replaced = (replaced & here) | (exact & ~here)
            exact = exact & here
            if i + 1 == half:
                same_half = exact
        longer = longer | exact
        found = replaced & self.words_of(length) | longer & self.words_of(length + 1) | shorter & self.words_of(length - 1)
        return found, same_half

    def _set(self, position: int, letters: np.ndarray) -> np.ndarray:
        if position >= len(self.sets):
            return np.zeros((len(letters), self.width), dtype=_U)
        return self.sets[position, letters]

    def words_of(self, length: int) -> np.ndarray:
        return self.of_length[length] if length < len(self.of_length) else np.zeros(self.width, dtype=_U)


def letter_codes(words: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words as rows of numbers, the places of their letters in the sorted ``letters``."""
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    characters = np.array(words, dtype=f"U{max(1, int(lengths.max(initial=0)))}").view(np.uint32).reshape(len(words), -1)
    return np.searchsorted(letters, characters), lengths


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Each word's place among its spelling variants.

    ``words`` has distinct strings in ``word`` and their frequency ``n``, as ``count_words``
    returns.  Returned are word, form, root, n, n_near and form_n.  n_near counts the words
    one inserted, deleted or replaced letter away.  The most frequent of them (equal ones: the
    first in code-point order) is the form, if it occurs at least ``ratio`` (over 1) times as
    often, and form_n its frequency; else both are null.  root is the last word that following
    forms leads to, and the word itself where it has no form.

    Null words are left out.  An empty table gives no rows; other columns are ignored."""
    work = Workspace(words, "spelling")
    words = work.save(words.where("word IS NOT NULL").select("word", F.col("n").cast("long").alias("n")), "words")
    near = _near_words(words, work)
    has_form = F.col("best.n") * -1 >= F.col("n") * ratio
    formed = near.select(
        "word", F.when(has_form, F.col("best.word")).alias("form"), "n", "n_near", F.when(has_form, -F.col("best.n")).alias("form_n")
    )
    formed = work.save(formed, "forms")
    roots = work.save(formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots_0")
    step = 0
    # Each step doubles how far every word has followed its forms.
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            break
        step += 1
        roots = work.save(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), f"roots_{step}")
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _near_words(words: DataFrame, work: Workspace) -> DataFrame:
    """word, n, n_near and best, the near word with the smallest (-n, word).

    A pair of near words meets in the blocks of the shorter one's length: where they share
    the first half of that length, in a block by first halves, and else in one by last halves."""
    buckets = words.count() // (4 * BLOCK_WORDS) + 1
    shorter = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("shorter")
    sided = words.select("word", "n", shorter).select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("first"))
    sided = sided.where("shorter >= 0").withColumn("half", F.floor(F.col("shorter") / 2).cast("int"))
    shared = F.when(F.col("first"), F.left("word", "half")).otherwise(F.right("word", F.col("shorter") - F.col("half")))
    blocked = sided.withColumn("bucket", F.pmod(F.xxhash64(shared), F.lit(buckets)))
    block = ["shorter", "first", "bucket"]
    blocked = work.save(blocked, "blocked")
    slices = blocked.groupBy(*block).agg(F.floor(F.count("*") / (2 * BLOCK_WORDS)).alias("more"))
    placed = blocked.join(slices, block).select("*", F.explode(F.sequence(F.lit(0), F.col("more"))).alias("slice"))
    placed = placed.withColumn("indexed", F.pmod(F.xxhash64("word", F.lit(1)), F.col("more") + 1) == F.col("slice"))

    def look_up(table: pa.Table) -> pa.Table:
        shorter, first, half = (table.column(c)[0].as_py() for c in ("shorter", "first", "half"))
        table = table.sort_by([("n", "descending"), ("word", "ascending")])
        texts, n = table.column("word").to_pylist(), table.column("n").to_numpy()
        letters = np.unique(np.array(["".join(texts)]).view(np.uint32)) if any(texts) else np.empty(0, np.uint32)
        indexed = np.flatnonzero(table.column("indexed").to_numpy())
        index = PositionIndex([texts[i] for i in indexed], letters)
        codes, lengths = letter_codes(texts, letters)
        n_near, best = np.zeros(len(texts), dtype=np.int64), np.full(len(texts), -1)
        for length in (shorter, shorter + 1):
            asked = np.flatnonzero(lengths == length)
            for at in range(0, len(asked), _LOOKED_UP):
                some = asked[at : at + _LOOKED_UP]
                found, same_half = index.near(codes[some], length, half)
                found &= same_half if first else ~same_half
                if length > shorter:
                    found &= index.words_of(shorter)
                row, word = np.nonzero(found)
                bits = np.unpackbits(found[row, word].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                hit, bit = np.nonzero(bits)
                np.add.at(n_near, some[row[hit]], 1)
                # Hits ascend in each row, and words by frequency, so the first is the best.
                rows, first_hit = np.unique(row[hit], return_index=True)
                best[some[rows]] = indexed[word[hit[first_hit]] * 64 + bit[first_hit]]
        chosen = pa.array(best, mask=best < 0)
        return pa.table({"word": table.column("word"), "n": table.column("n"), "near": n_near,
                         "best_n": pa.array(-n).take(chosen), "best_word": table.column("word").take(chosen)})

    found = placed.groupBy(*block, "slice").applyInArrow(look_up, "word string, n long, near long, best_n long, best_word string")
    best = F.min(F.when(F.col("best_n").isNotNull(), F.struct(F.col("best_n").alias("n"), F.col("best_word").alias("word"))))
    return found.groupBy("word", "n").agg(F.sum("near").alias("n_near"), best.alias("best"))
