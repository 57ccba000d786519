"""Spelling variants against comparisons of all pairs; the words are made up."""

import collections
import random
import re

import pyarrow as pa
import pytest

from msgflow.llm import spelling


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _variants(counts):
    out = {}
    for word, n in counts.items():
        near = [w for w in counts if _near(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        out[word] = (best if best is not None and counts[best] >= 2 * n else None, n, len(near))
    root = lambda w: w if out[w][0] is None else root(out[w][0])
    return {(w, form, root(w), n, near, counts.get(form)) for w, (form, n, near) in out.items()}


@pytest.mark.parametrize("block_words", [4096, 40])
def test_variants_match_all_pairs(spark, monkeypatch, block_words):
    """Small blocks make several buckets, and slices where many words share a half."""
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    draw = random.Random(5)
    counts = {"": 4, "a": 1, "b": 9, "ab": 50, "été": 3, "x" * 70: 2, "x" * 71: 8}
    for _ in range(500):
        counts["".join(draw.choices("abß", k=draw.randrange(1, 9)))] = draw.randrange(1, 200)
        counts["prefix" + "".join(draw.choices("abcd", k=4))] = draw.choice([1, 2, 4, 8, 16])
    frame = spark.createDataFrame([*counts.items(), (None, 5)], "word string, n long")
    assert set(map(tuple, spelling.spelling_variants(frame).collect())) == _variants(counts)
    assert spelling.spelling_variants(frame.limit(0)).isEmpty()


def test_words_of_whole_texts(spark):
    texts = ["Café CAFÉ x", None, "", "a", "b", "Ń ×÷€中-ab", "1 2", "so " * 300_000, "end"]
    found = spelling.count_words(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1))
    wanted = collections.Counter(
        re.sub("[A-Z]", lambda m: m[0].lower(), run) for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert {r.word: r.n for r in found.collect()} == wanted
    texts = ["ab", "", "", "Cd e", None, "f"]
    (runs, row, start, end), = spelling.letter_runs(pa.array(["skipped", *texts]).slice(1))
    assert list(zip(runs.to_pylist(), row, start, end)) == [("ab", 0, 0, 2), ("cd", 3, 0, 2), ("e", 3, 3, 4), ("f", 5, 0, 1)]
