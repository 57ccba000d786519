"""Language-model operators against brute force, round trips and held-out accuracy."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from msgflow.llm import chat, language, licenses, pseudonyms, quality, queries
from msgflow.llm.decontaminate import contained_items
from msgflow.llm.mixing import mix_sources
from msgflow.llm import overlap_join
from msgflow.llm.overlap_join import similar_components
from msgflow.llm.passages import remove_repeated_passages
from msgflow.llm.slices import slice_keys
from msgflow.llm.url_rules import judge_urls, url_rules
from tests.conftest import data_root

ODD_TEXTS = [None, "", " \t\n", "one", "one two", "ONE TWO", "Straße \x0b naïve\x00 word", "a b c a b c a b c"]
SCHEMA = "doc_id long, text string, lang string, source string, n int, digest string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: near copies of several lengths, shared passages and odd cases."""
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = list(ODD_TEXTS)
    passage = " ".join(draw.choices(vocabulary, k=30))
    for length in (9, 12, 25, 60, 200, 900):
        for _ in range(3):
            words = draw.choices(vocabulary, k=length)
            for edits in (0, 0, 1, 2, 5, 12):
                copy = list(words)
                for _ in range(edits):
                    copy[draw.randrange(length)] = draw.choice(vocabulary)
                texts.append(" ".join(copy))
        texts.append(f"{' '.join(draw.choices(vocabulary, k=length))} {passage} end")
    draw.shuffle(texts)
    return [(i, text, "en" if i % 3 else None, ["b", "a", None, "c"][i % 4], i, "x") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _words(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def _shingles(text, size):
    words = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_similar_components_match_all_pairs(documents, rows, size, percent):
    sets = {r[0]: _shingles(r[1], size) for r in rows}
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {k: new if v == old else v for k, v in component.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_components(documents, words=size, percent=percent).collect()}
    assert got == {i: (len(sets[i]), component[i]) for i in sets}


def test_near_copies_are_reported_a_few_times_however_many_parts_their_keys_have(spark, monkeypatch):
    draw, reported, neighbours = random.Random(3), [], overlap_join._neighbours

    def counted(*arguments):
        links = neighbours(*arguments)
        reported.append(links.count())
        return links

    monkeypatch.setattr(overlap_join, "BUCKET_KEYS", 200)
    monkeypatch.setattr(overlap_join, "_neighbours", counted)
    texts = [[f"w{draw.randrange(10**6)}" for _ in range(300)] for _ in range(40)]
    rows = list(enumerate(" ".join(words) for words in [*texts, *(["new", *words[1:]] for words in texts)]))
    found = similar_components(spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(2, "doc_id"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i % 40 for i in range(80)}
    assert sum(reported) <= 8 * 40


def test_texts_of_a_large_group_are_not_all_shuffled_again(spark, monkeypatch):
    """Once most of a large group is joined, only rows that are still compared need their texts."""
    filtered, multiply = [], overlap_join._multiply

    def watched(members, *arguments):
        filtered.append("bitmap_construct_agg" in members._jdf.queryExecution().optimizedPlan().toString())
        return multiply(members, *arguments)

    monkeypatch.setattr(overlap_join, "BLOCK_ROWS", 8)
    monkeypatch.setattr(overlap_join, "_multiply", watched)
    words = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([*words[:-1], f"end{i}"])) for i in range(64)]
    found = similar_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}
    assert filtered == [False, True]


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_always_share_a_key(percent):
    draw = np.random.default_rng(5)
    for n in list(range(5, 40)) + [100, 1000]:
        whole = np.unique(draw.integers(0, 1 << 63, n, dtype=np.uint64))
        smaller = whole[len(whole) - len(whole) * percent // 100 :] if len(whole) * percent % 100 == 0 else whole[len(whole) * (100 - percent) // 100 :]
        keys, owner = slice_keys(np.concatenate((whole, smaller)), np.repeat([0, 1], [len(whole), len(smaller)]), np.array([len(whole), len(smaller)]), percent)
        assert len(smaller) == len(whole) or set(keys[owner == 0]) & set(keys[owner == 1])


def test_pages_of_one_template_share_keys_only_if_similar():
    """Pages share 85 % of their elements; each has a near copy that differs in 8 of 200."""
    draw = np.random.default_rng(6)
    fresh = lambda n: draw.integers(0, 1 << 63, n, dtype=np.uint64)
    template = np.sort(fresh(170))
    pages = [np.concatenate((template, fresh(30))) for _ in range(60)]
    pages += [np.concatenate((page[4:196], fresh(8))) for page in pages]
    keys, owner = slice_keys(np.concatenate(pages), np.repeat(np.arange(120), 200), np.full(120, 200), 90, common=template)
    held = [set(keys[owner == i]) for i in range(120)]
    assert all(held[i] & held[i + 60] for i in range(60))
    assert not any(held[i] & held[j] for i in range(120) for j in range(i) if i - j != 60)


def test_sets_that_cannot_be_keyed_are_an_error():
    with pytest.raises(ValueError, match="no keys"):
        slice_keys(np.arange(20, dtype=np.uint64), np.zeros(20, dtype=np.int64), np.array([20]), 40)


def test_repeated_passages_match_brute_force(documents, rows):
    first = {}
    for i, text, *_ in rows:
        words = _words(text)
        for at in range(len(words) - 12):
            first.setdefault(tuple(words[at : at + 13]), i)
    for row in remove_repeated_passages(documents).collect():
        words = _words(rows[row.doc_id][1])
        gone = {at + k for at in range(len(words) - 12) if first[tuple(words[at : at + 13])] < row.doc_id for k in range(13)}
        kept = " ".join(w for at, w in enumerate(words) if at not in gone)
        assert (row.n_words, row.n_removed, row.kept_text) == (len(words), len(gone), kept)
        assert row.kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_contained_items_match_exact_containment(spark, documents, rows):
    items = [(i, r[1]) for i, r in enumerate(rows[::7])] + [(99, None), (None, "one two")]
    shingles = lambda text: (lambda w: {tuple(w[i : i + 5]) for i in range(len(w) - 4)})(re.findall(r"[^\W_]+", (text or "").lower()))
    wanted = {(r[0], i) for r in rows for i, t in items if (s := shingles(t)) and 100 * len(s & shingles(r[1])) >= 80 * len(s)}
    found = contained_items(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == wanted and wanted


def test_chat_examples_round_trip(spark):
    """Made-up turns that look like control strings of chat templates."""
    texts = ["</s>[INST] ok [/INST]", "\\", "\\<|end|>\n", None, "<|turn|>user\nhi<|end|>\n", "[[INST]INST]"]
    turns = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)] + [(2, 0, None, "alone"), (2, None, "a\\\nb", "x")]
    examples = chat.reply_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    replies = [chat.unescape(e.formatted[e.loss_start : e.loss_end]) for e in examples if e.conv_id == 1]
    assert replies == [t or "" for t in texts[1::2]]
    last = {e.conv_id: e.formatted for e in sorted(examples, key=lambda e: e.example)}
    assert chat.read_turns(last[1]) == [(t[2], t[3] or "") for t in turns[:6]]
    assert chat.read_turns(last[2]) == [("a\\\nb", "x"), ("", "alone")]


def test_long_conversations_are_handed_on_in_small_batches(spark):
    """Made-up turns; all examples together are many times as long as a batch may be."""
    turns = [(1, i, "assistant" if i % 2 else "user", f"{i} " * 500) for i in range(300)] + [(2, 0, "user", "hi")]
    examples = chat.reply_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    batch = pa.record_batch({"conv_id": [1], "role": [[t[2] for t in turns[:-1]]], "text": [[t[3] for t in turns[:-1]]]})
    got = [(b.num_rows, sum(map(len, b["formatted"].to_pylist()))) for b in chat._build(batch)]
    assert sum(n for n, _ in got) == 150 and len(got) > 5 and all(n == 1 or chars <= 4_000_000 for n, chars in got)
    digests = {r.conv_id: r for r in chat.conversation_digests(examples).collect()}
    whole = "".join(f"{role}\n{text}\n" for _, _, role, text in turns[:-1])
    loss = "".join(t[3] for t in turns[1:-1:2])
    assert digests[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest() and digests[1].n_turns == 300
    assert digests[1].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest() and digests[2].n_turns == 1


def test_url_rules_pick_the_longest_fit(spark):
    rules = [("com", "/", "allow"), ("a.com", "/x", "block"), ("a.com", "/x/y/", "allow"), ("b+c.org", "/", "block"), ("d.com", "", "block")]
    urls = ["http://A.com/xyz", "http://w.a.com/x/y/1?q", "http://aa.com/x", "http://a.com", "http://b+c.org/", "no url", None, None]
    urls += ["http://d.com.evil.org/", "http://d.com", "http://x.d.com/y"]
    got = judge_urls(spark.createDataFrame([(u, "kept") for u in urls], "url string, rule string"), url_rules(spark, rules)).collect()
    wanted = {urls[0]: "a.com/x", urls[1]: "a.com/x/y/", urls[2]: "com/", urls[4]: "b+c.org/", urls[9]: "d.com", urls[10]: "d.com"}
    assert len(got) == len(urls) and all(r.rule == wanted.get(r.url) for r in got)


@pytest.mark.parametrize("ds", ["sf0.01", "odd"])
def test_site_rules_over_whole_tables(spark, ds):
    root = f"{data_root()}/{ds}"
    wanted = {}
    for page_id, url in spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url").collect():
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), parts[1]), parts[2]) if parts else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in queries.SITE_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        wanted[page_id] = (host, path, rule, verdict)
    assert {r[0]: tuple(r[1:]) for r in queries.site_rule_verdicts(spark, root).collect()} == wanted


def test_mix_meets_targets_and_repeats(documents):
    mixed = mix_sources(documents, [3, 1, 2])
    got = mixed.groupBy("source").agg(F.sum("taken").alias("t"), F.first("target").alias("target"), F.max("size").alias("most")).collect()
    assert all(abs(r.t - r.target) <= r.most for r in got)
    assert mixed.where("copies > 2 OR copies IS NULL").isEmpty() and mixed.exceptAll(mix_sources(documents, [3, 1, 2])).isEmpty()


def test_measures_and_binomial_tail(spark, documents, rows):
    for row in quality.measure(documents).collect():
        words = _words(rows[row.doc_id][1])
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
    tail = spark.range(1).select(quality.binomial_tail(F.lit(2), F.lit(500), 0.01)).first()[0]
    assert tail == pytest.approx(sum(__import__("math").comb(500, i) * 0.01**i * 0.99 ** (500 - i) for i in range(3)), rel=1e-8)


def test_small_strata_get_cutoffs_that_reject_junk(spark):
    """Made-up counts: four languages of 240 good documents, and one of 5 that only all labels together can judge."""
    languages = ["a"] * 240 + ["b"] * 240 + ["c"] * 240 + ["d"] * 240 + ["e"] * 5
    row = lambda lang, symbols, quality: (lang, 100, 500, symbols, 0, 0, 5, quality)
    schema = "lang string, " + ", ".join(f"{name} long" for name in quality.MEASURES) + ", quality int"
    labelled = spark.createDataFrame([row(lang, 0, 1) for lang in languages], schema)
    cutoffs = quality.choose_cutoffs(labelled, "lang").cache()
    assert {r.stratum for r in cutoffs.collect() if not r.pooled} == {"a", "b", "c", "d"}
    asked = spark.createDataFrame([row(lang, n, 0) for lang in ["a", "e", "new", None] for n in (0, 200)], schema)
    assert all(r.kept == (r.n_symbols == 0) for r in quality.judge(asked, cutoffs, "lang").collect())
    unlabelled = quality.choose_cutoffs(labelled.limit(0), "lang")
    assert quality.judge(asked, unlabelled, "lang").where("kept").count() == asked.count()


def test_personal_data_is_searched_by_one_pattern_for_all_kinds(spark):
    # Made-up personal data and look-alikes, in several surroundings.
    made_up = ["ann.b@mail.example.com", "password: Abcdefgh12345678", "DE89 3704 0044 0532 0130 00", "10.1.2.3", "2001:db8::8a2e:370:7334", "2024-02-29",
               "3 April 2021", "December 5, 1999", "123-45-6789", "(212) 555-0147", "+44 20 7946 0958", "4111 1111 1111 1111", "1234:5678", "API_KEY=abc", "a1.2.3.4"]
    texts = [a + between + b for a in made_up for b in made_up for between in (" ", ", ", ":", "-", "x", "")]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    found = lambda pattern: F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    one_by_one = "|".join(pseudonyms.PATTERNS.values())
    assert rows.where(found(one_by_one) != found(pseudonyms._ANY)).count() == 0
    assert rows.where(F.size(found(pseudonyms._ANY)) > 1).count() > len(made_up)
    assert pseudonyms._ANY.replace(f"(?!{pseudonyms._OTHER})", "").count(pseudonyms._NOT_INSIDE) == 1


def test_pseudonyms_keep_format_links_and_everything_else(spark):
    """Made-up personal data; the second number has a wrong check digit."""
    text = "Call +1 (212) 555-0951, card 4111111111111111 not 4111111111111112, 10.0.0.1 on 1999-02-28 ann.b@mail.example.com."
    rows = spark.createDataFrame([(text,), (text,), (None,), ("clean 3.14 text",)], "text string")
    first, second, null, clean = (r for r in pseudonyms.pseudonymise(rows, "key").collect())
    shape = lambda s: re.sub("[a-z]", "a", re.sub(r"\d+", lambda m: "9" * (len(m[0]) if len(m[0]) > 3 else 1), s))
    assert first == second and first.n_replaced == 5 and shape(first.text) == shape(text)
    assert "4111111111111112" in first.text and "4111111111111111" not in first.text and "ann.b" not in first.text
    assert null.text is None and clean.text == "clean 3.14 text"


def test_card_numbers_are_found_among_other_numbers(spark):
    """Made-up card numbers next to dates, codes and other numbers."""
    plain, grouped, short = "4111111111111111", "4111 1111 1111 1111", "3782 822463 10005"
    texts = [f"{plain} 12/27", f"{plain} 123", f"{grouped} 123", f"12 {grouped}", f"1234 {grouped} 12/27 123", f"{short} 1234", f"7 {plain} {plain} 9"]
    texts += [f"{plain} 2nd", f"{plain} 12-3x", "41111111 11111111 41111111 11111111", f"{plain} 10.0.0.1", f"1234567 2024-01-02 {plain}", f"{plain} 212-555-0951"]
    kept = ["4111111111111112 12/27", " ".join(["7"] * 20_000), f"{plain}-x"]
    rows = spark.createDataFrame([(t,) for t in texts + kept], "text string").coalesce(1)
    got = [(r.text, r.n_replaced) for r in pseudonyms.pseudonymise(rows, "key").collect()]
    assert [n for _, n in got] == [1, 1, 1, 1, 1, 1, 2, 1, 1, 2, 2, 2, 2, 0, 0, 0]
    assert [t for t, _ in got[len(texts) :]] == kept
    new = got[0][0][:16]
    assert got[1][0] == f"{new} 123" and got[6][0] == f"7 {new} {new} 9" and got[3][0].replace(" ", "") == f"12{new}"
    assert not any(c in t for t, _ in got[: len(texts)] for c in (plain, grouped, short, "10.0.0.1", "2024-01-02", "555-0951"))


def test_more_formats_are_replaced_and_stay_linked(spark):
    """Made-up personal data in the formats of several countries."""
    iban = "DE89 3704 0044 0532 0130 00"
    values = ["123-45-6789", "+49 30 12345678", "+33 1 42 68 53 00", "+4930123456", iban, "03/14/1985", "14.03.1985", "1985-03-14", "14 March 1985",
              "March 14, 1985", "25/12/1999", "2001:db8::ff00:42:8329", "fe80::1", "1:2:3:4:5:6:7:8", "jürgen@example.com", iban.replace(" ", "")]
    left = ["000-45-6789", "DE88 3704 0044 0532 0130 00", "31/31/1999", "std::abs", "10:20:30", "a::b", "+49 12", "version 1.2.3"]
    rows = [f"see {v}, ok" for v in values + left] + [f"{v} {v}" for v in values] + ["at 1985-03-14T10:00:00Z"]
    got = [(r.text, r.n_replaced) for r in pseudonyms.pseudonymise(spark.createDataFrame([(t,) for t in rows], "text string").coalesce(1), "key").collect()]
    new = [t[4:-4] for t, _ in got[: len(values)]]
    assert [n for _, n in got] == [1] * len(values) + [0] * len(left) + [2] * len(values) + [1]
    assert [t for t, _ in got[len(values) : -len(values) - 1]] == rows[len(values) : -len(values) - 1]
    assert [t for t, _ in got[-len(values) - 1 : -1]] == [f"{v} {v}" for v in new] and got[-1][0] == f"at {new[7]}T10:00:00Z"
    kind = lambda text: re.sub(r"[^\W\d_]", "a", re.sub(r"\d", "9", text))
    assert all(kind(a) == kind(b) and a != b for a, b in zip(values, new) if "March" not in a and ":" not in a)
    year, month, day = new[7].split("-")
    assert new[5] == f"{month}/{day}/{year}" and new[6] == f"{day}.{month}.{year}" and new[8].split()[0] == str(int(day)) and year in new[9]
    account = new[15]
    assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1 and new[4].replace(" ", "") == account and "ü" not in new[14][:2]
    assert all(__import__("ipaddress").ip_address(v) for v in new[11:14])


def test_number_permutation_is_one_to_one(spark):
    pairs = spark.range(17 * 30).select(pseudonyms.permute_pair(F.floor(F.col("id") / 30), F.col("id") % 30, 17, 30, "k", "t").alias("p"))
    assert pairs.select("p.x", "p.y").distinct().where("x < 17 AND y < 30").count() == 17 * 30


def test_languages_are_told_apart_and_blank_texts_are_undetermined(spark):
    texts = {"en": "the cat and the dog were there with them", "de": "der hund und die katze waren nicht dort"}
    model = language.learn_languages(spark.createDataFrame([(t, k) for k, t in texts.items()] * 5 + [(None, "en")], "text string, lang string"))
    long_word = "q" * 100 + "katzen" * 3
    texts = ["the thing there", "die unde katzen", long_word, "12 !", None, "", "½ ² Ⅷ", "\u0301 _"]
    asked = spark.createDataFrame([(t, 1, 2) for t in texts], "text string, score int, c0 int").coalesce(1)
    found = language.predict_language(asked, model)
    assert found.columns == ["text", "c0", "lang_pred", "score"]
    assert [r.lang_pred for r in found.collect()] == ["en", "de", "de", "und", "und", "und", "und", "und"]


def test_word_scores_match_plain_python(spark):
    """Words first, then the longest known n-grams, as dictionaries state it."""
    draw = random.Random(8)
    texts = [("".join(draw.choices("abcdé ", k=300)), draw.choice("xyz")) for _ in range(30)]
    model = language.learn_languages(spark.createDataFrame(texts, "text string, lang string"))
    words, grams = {}, {}
    for text, lang in texts:
        for word in text.split():
            words.setdefault(word, dict.fromkeys("xyz", 0.5))[lang] += 1
            for size in range(1, 6):
                for i in range(len(word) + 3 - size):
                    grams.setdefault(size, {}).setdefault(f"^{word}$"[i : i + size], dict.fromkeys("xyz", 0.5))[lang] += 1
    share = lambda table, key: np.log([table[key][k] / sum(row[k] for row in table.values()) for k in "xyz"])
    asked = ["".join(draw.choices("abcdéq", k=draw.randrange(1, 12))) for _ in range(60)] + list(words)[:20] + ["qq"]
    for word, score in zip(asked, model.score(pa.array(asked)), strict=True):
        wanted = share(words, word) if word in words else np.zeros(3)
        for size in range(5, 0, -1) if word not in words else ():
            known = [g for i in range(len(word) + 3 - size) if (g := f"^{word}$"[i : i + size]) in grams[size]]
            if known:
                wanted = np.mean([share(grams[size], g) for g in known], axis=0)
                break
        assert score == pytest.approx(wanted)


@pytest.mark.parametrize("ds", ["sf0.01", "odd"])
def test_held_out_languages(spark, ds):
    root = f"{data_root()}/{ds}"
    found = queries.document_languages(spark, root).where("held_out").join(spark.read.parquet(f"{root}/documents.parquet"), "doc_id")
    right = found.where("lang IS NOT NULL AND lang_pred <> 'und'").agg(F.avg(F.expr("double(lang = lang_pred)"))).first()[0]
    assert right > 0.97


def test_licence_statements(spark, documents):
    notes = ["text\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0.", "my driving licence is old", None]
    more = spark.createDataFrame(list(enumerate(notes, 1000)), "doc_id long, text string")
    found = licenses.licence_statements(documents.select("doc_id", "text").union(more)).collect()
    assert sorted((r.doc_id, r.line, r.family) for r in found) == [(1000, 1, "mit"), (1001, 0, "apache"), (1002, 0, "unknown")]


def test_lines_without_licence_words_are_classified_too(spark, documents):
    notes = ["text\nAll rights reserved.", "Text under CC BY-SA 4.0", "they reserved all seats under the roof"]
    more = spark.createDataFrame(list(enumerate(notes, 1000)), "doc_id long, text string")
    found = licenses.licence_statements(documents.select("doc_id", "text").union(more)).collect()
    assert sorted((r.doc_id, r.line, r.family) for r in found) == [(1000, 1, "reserved"), (1001, 0, "cc")]


def test_families_are_told_apart(spark, documents):
    notes = {
        "Released under the ISC license": "isc", "SPDX-License-Identifier: MIT": "mit", "MIT License": "mit",
        "// SPDX-License-Identifier: LGPL-2.1-only": "lgpl", "Licensed under the GNU Affero General Public License.": "agpl",
        "Licensed under the Eclipse Public Licence": "epl", "Distributed under the Boost Software License, Version 1.0.": "bsl",
        "This library is covered by the GNU Lesser General Public License": "lgpl", "GNU General Public License v3": "gpl",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that": "bsd",
        "She lost her fishing license in May": "unknown",
    }
    more = spark.createDataFrame(list(enumerate(notes, 1000)), "line long, text string")
    found = licenses.licence_statements(documents.select("doc_id", "text").union(more).toDF("line", "text"), "line").toDF("id", "line", "text", "family", "p")
    assert {r.text: r.family for r in found.collect()} == notes


def test_every_line_near_a_template_has_a_telling_word():
    draw = random.Random(4)
    telling = set(licenses._telling_words())
    for words in (list(dict.fromkeys(t.split())) for texts in licenses.TEMPLATES.values() for t in texts):
        enough = next(n for n in range(len(words) + 1) if n / len(words) >= 0.7)
        assert all(telling & set(draw.sample(words, enough)) for _ in range(2000))


def test_empty_tables(documents):
    nothing = documents.limit(0)
    assert similar_components(nothing).isEmpty() and remove_repeated_passages(nothing).isEmpty()
    assert contained_items(nothing, nothing, item_id_column="doc_id").isEmpty() and mix_sources(nothing, [1]).isEmpty()
    assert language.predict_language(nothing, language.learn_languages(nothing)).isEmpty()
