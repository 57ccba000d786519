"""Language identification that scores words first and backs off to character n-grams.

A known word counts with the logarithm of its frequency in each language.  An unseen word is
scored by its character n-grams, the longest length of which any is known; only where none
is does the next shorter length count.  The language with the highest sum wins.

All distinct words of some texts are scored at once, as arrays: n-grams are hashed to 64 bits
and looked up in sorted tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from msgflow.llm.tables import map_arrow, text_slices
from msgflow.llm.words import mix

_U = np.uint64
#: A word is a letter and the letters and combining marks that follow; all else separates.
_WORD = r"\p{L}[\p{L}\p{M}]*"
_NO_WORD = r"(?:[^\pL\pM]+|^)\pM*"
LONGEST_NGRAM = 5
#: A model holds a column for each language.
MOST_LANGUAGES = 4096
_SLICE_BYTES = 1 << 23
_WORDS_AT_ONCE = 1 << 15


class _Characters:
    """The characters of marked words in a row, and the n-grams in them."""

    def __init__(self, words: list[str]):
        text = "".join(f"^{word}$" for word in words)
        self.code = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(_U)
        length = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 2
        self.word = np.repeat(np.arange(len(words)), length)
        self.left = np.cumsum(length)[self.word] - np.arange(len(self.code))

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all n-grams of ``size`` characters, and the word that each is in."""
        at = np.flatnonzero(self.left >= size)
        total = np.full(len(at), size, dtype=_U)
        for k in range(size):
            total = (total + self.code[at + k]) * _U(0xD1342543DE82EF95)
        return mix(total), self.word[at]


@dataclass
class LanguageModel:
    """Log frequencies by language: of ``words``, and of n-grams of 1, 2, ... characters, each
    a sorted table of hashes with a row of values for each."""

    languages: list[str]
    words: pa.Array
    word_scores: np.ndarray
    ngrams: list[tuple[np.ndarray, np.ndarray]]

    def score(self, words: pa.Array) -> np.ndarray:
        """A row for each word, with a value for each language."""
        place = pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy()
        scores = np.zeros((len(words), len(self.languages)))
        scores[place >= 0] = self.word_scores[place[place >= 0]]
        unseen = np.flatnonzero(place < 0)
        for at in range(0, len(unseen), _WORDS_AT_ONCE):
            some = unseen[at : at + _WORDS_AT_ONCE]
            scores[some] = self._back_off(words.take(pa.array(some)).to_pylist())
        return scores

    def _back_off(self, words: list[str]) -> np.ndarray:
        characters = _Characters(words)
        scores = np.zeros((len(words), len(self.languages)))
        open_ = np.ones(len(words), dtype=bool)
        for size in range(LONGEST_NGRAM, 0, -1):
            known, values = self.ngrams[size - 1]
            ngram, word = characters.ngrams(size)
            ngram, word = ngram[open_[word]], word[open_[word]]
            place = np.minimum(np.searchsorted(known, ngram), len(known) - 1)
            found = known[place] == ngram
            place, word = place[found], word[found]
            n = np.bincount(word, minlength=len(words))
            for language in range(len(self.languages)):
                total = np.bincount(word, weights=values[place, language], minlength=len(words))
                scores[:, language] += np.divide(total, n, out=np.zeros(len(words)), where=n > 0)
            open_ &= n == 0
        return scores


def learn_languages(
    labelled: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    documents_per_language: int = 5000,
    words_per_language: int = 30_000,
) -> LanguageModel:
    """Fit a model to a sample of labelled texts.

    At most about ``documents_per_language`` texts of each language are read, chosen by a
    hash of the text, and the most frequent ``words_per_language`` words of each are kept,
    which bounds the model.  Rows without text or language teach nothing, and an empty table
    gives a model without languages.  Texts are read whole, and words may be of any length.
    More than MOST_LANGUAGES languages are an error."""
    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).dropna()
    counts = rows.groupBy("lang").agg(F.count("*").alias("n")).limit(MOST_LANGUAGES + 1).collect()
    if len(counts) > MOST_LANGUAGES:
        raise ValueError(f"a model holds at most {MOST_LANGUAGES} languages")
    chances = [(row.lang, min(1.0, documents_per_language / row.n)) for row in counts]
    # One row a language, at most MOST_LANGUAGES, so the texts stay where they are.
    chances = F.broadcast(rows.sparkSession.createDataFrame(chances, "lang string, chance double"))
    sample = rows.join(chances, "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.col("chance") * (1 << 30))
    words = sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(0))).alias("word"))
    words = words.groupBy("lang", "word").count()
    ranked = words.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word")))
    table = ranked.where(F.col("rank") <= words_per_language).select("lang", "word", "count").toPandas()
    languages = sorted(table["lang"].unique())
    language = np.searchsorted(np.array(languages, dtype=object), table["lang"].to_numpy()) if languages else np.empty(0, np.int64)
    count = table["count"].to_numpy(dtype=np.int64)
    known = pa.array(table["word"], pa.string()).dictionary_encode()
    characters = _Characters(table["word"].tolist())
    ngrams = []
    for size in range(1, LONGEST_NGRAM + 1):
        ngram, word = characters.ngrams(size)
        hashes, place = np.unique(ngram, return_inverse=True)
        ngrams.append((hashes, _log_shares(place, language[word], count[word], len(hashes), len(languages))))
    scores = _log_shares(known.indices.to_numpy(), language, count, len(known.dictionary), len(languages))
    return LanguageModel(languages, known.dictionary, scores, ngrams)


def _log_shares(row: np.ndarray, language: np.ndarray, count: np.ndarray, n_rows: int, n_languages: int) -> np.ndarray:
    """Counts as log frequencies within each language; half a count stands for none."""
    table = np.full((n_rows, n_languages), 0.5)
    np.add.at(table, (row, language), count)
    return np.log(table / table.sum(axis=0))


def predict_language(documents: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``documents`` with lang_pred and score, the language's share of the probability.

    Texts that are null or have no letter get ``und`` and score 0, as do all texts if the
    model has learned nothing.  Whole texts count, however long.  Existing columns of these
    names are replaced; an empty table gives no rows."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    documents = documents.drop(*({"lang_pred", "score"} & set(documents.columns)))
    names = documents.columns
    fields = ", ".join(f"c{i} {kind}" for i, (_, kind) in enumerate(documents.dtypes))
    text_at = names.index(text_column)

    def predict(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batch, text_at, _SLICE_BYTES):
            languages, scores = _predict(part.column(text_at), shared.value)
            yield pa.record_batch([*part.columns, languages, scores], [*(f"c{i}" for i in range(len(names))), "lang_pred", "score"])

    predicted = map_arrow(documents.toDF(*(f"c{i}" for i in range(len(names)))), predict, f"{fields}, lang_pred string, score double")
    return predicted.toDF(*names, "lang_pred", "score")


def _predict(texts: pa.Array, model: LanguageModel) -> tuple[pa.Array, pa.Array]:
    plain = pc.replace_substring_regex(pc.utf8_lower(texts.cast(pa.large_string()).fill_null("")), _NO_WORD, " ")
    split = pc.ascii_split_whitespace(plain)
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    words = split.flatten().dictionary_encode()
    word = words.indices.to_numpy()
    # Splitting leaves empty strings before and after white space.
    real = pc.greater(pc.binary_length(words.dictionary), 0).to_numpy(zero_copy_only=False)[word]
    text, word = text[real], word[real]
    found = np.bincount(text, minlength=len(texts)) > 0
    if not model.languages or not found.any():
        return pa.array(["und"] * len(texts), pa.string()), pa.array(np.zeros(len(texts)))
    scores = model.score(words.dictionary.cast(pa.string()))
    total = np.stack([np.bincount(text, weights=column[word], minlength=len(texts)) for column in scores.T], axis=1)
    best = total.argmax(axis=1)
    share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
    languages = pa.array(["und", *model.languages], pa.string()).take(pa.array(np.where(found, best + 1, 0)))
    return languages, pa.array(np.where(found, share, 0.0))
