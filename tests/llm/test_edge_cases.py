"""Every operator on empty tables, clashing column names and very long texts."""

import pytest
from pyspark.sql import functions as F

from msgflow.llm import chat, language, licenses, quality
from msgflow.llm.decontaminate import contained_items
from msgflow.llm.mixing import mix_sources
from msgflow.llm.overlap_join import similar_components
from msgflow.llm.passages import remove_repeated_passages
from msgflow.llm.pseudonyms import pseudonymise
from msgflow.llm.url_rules import judge_urls, url_rules

NAMES = """id line words terms features prediction probability paragraph family p label guess agreement key turns alone item
n_shingles component_id host path address token rule verdict rule_verdict pattern best stratum pooled kept size source_size target
copies taken s draw fullness whole rest cut at bin chosen lang_pred score n_replaced n_words _words _lines _windows _found _new""".split()
#: Columns that an operator documents as its own; others stay as they were.
OWN = {
    "pseudonyms": {"n_replaced"},
    "urls": {"host", "path", "rule", "verdict"},
    "quality": {*quality.MEASURES, "kept", "base_failed"},
    "mix": {"size", "source_size", "target", "copies", "taken"},
    "language": {"lang_pred", "score"},
}


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up documents, some with a made-up address or a licence line."""
    rows = [(i, f"the cat {i} and the dog sat on mat {i % 7} of a.b{i}@mail.example.com\nReleased under the MIT License.", "en", "ab"[i % 2]) for i in range(40)]
    return spark.createDataFrame([*rows, (40, None, None, None), (41, "", "en", "a")], "doc_id long, text string, lang string, source string").coalesce(2)


def _judged(rows):
    labelled = quality.measure(rows).withColumn("quality", F.lit(1))
    return quality.judge(quality.measure(rows), quality.choose_cutoffs(labelled, "lang"), "lang")


def _examples(rows):
    return chat.reply_examples(rows.withColumns({"conv_id": F.col("doc_id") % 5, "turn": F.col("doc_id"), "role": F.lit("assistant")}))


OPERATORS = {
    "pseudonyms": lambda rows: pseudonymise(rows, "key"),
    "similar": similar_components,
    "urls": lambda rows: judge_urls(rows.withColumn("url", F.concat(F.lit("http://a.com/"), "doc_id")), url_rules(rows.sparkSession, [("com", "/", "block")])),
    "chat": _examples,
    "quality": _judged,
    "mix": lambda rows: mix_sources(rows, [3, 1, 2]),
    "leaks": lambda rows: contained_items(rows, rows.where("doc_id < 3"), item_id_column="doc_id").toDF("doc", "item", "n", "of"),
    "language": lambda rows: language.predict_language(rows, language.learn_languages(rows)),
    "licences": licenses.licence_statements,
    "passages": remove_repeated_passages,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_give_no_rows(documents, name):
    rows = documents.limit(0)
    if name == "leaks":
        assert contained_items(rows, documents.withColumnRenamed("doc_id", "item_id")).isEmpty()
    else:
        assert OPERATORS[name](rows).isEmpty()


@pytest.mark.parametrize("name", OPERATORS)
def test_columns_of_any_name_change_nothing(documents, name):
    plain = OPERATORS[name](documents)
    more = OPERATORS[name](documents.withColumns({column: F.lit("extra") for column in NAMES}))
    own = OWN.get(name)
    if own is not None:
        kept = [c for c in NAMES if c not in own]
        assert set(kept) <= set(more.columns) and more.where(" AND ".join(f"`{c}` = 'extra'" for c in kept)).count() == 42
    columns = [F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in plain.dtypes]
    assert sorted(map(str, more.select(columns).collect())) == sorted(map(str, plain.select(columns).collect()))


def test_very_long_texts_count_to_their_end(spark):
    """Two copies of a made-up text of 400,000 characters whose last lines matter."""
    n = 50_000
    text = " ".join(f"w{i:06d}" for i in range(n)) + "\nthe very last words of this text are here\nReleased under the MIT License.\nann.b@mail.example.com"
    rows = spark.createDataFrame([(1, text), (2, text), (3, "a short text of the same table")], "doc_id long, text string").repartition(3).cache()
    total = n + 15
    of = lambda found: {r.doc_id: r for r in found.collect()}
    assert of(quality.measure(rows).drop("text"))[1].n_words == total
    groups, removed = of(similar_components(rows)), of(remove_repeated_passages(rows).drop("kept_text"))
    assert groups[2].component_id == 1 and groups[2].n_shingles == total - 4 and removed[2].n_removed == total and removed[1].n_removed == 0
    item = spark.createDataFrame([(9, "very last words of this text are here")], "item_id long, text string")
    assert {r.doc_id for r in contained_items(rows, item).collect()} == {1, 2}
    hidden = pseudonymise(rows, "key").where("n_replaced > 0 AND text NOT LIKE '%ann.b@%'")
    assert hidden.count() == 2
    assert {(r.doc_id, r.line, r.family) for r in licenses.licence_statements(rows).collect()} == {(1, 2, "mit"), (2, 2, "mit")}
    mixed = of(mix_sources(rows.withColumn("source", F.lit("a")), [1]).drop("text"))
    assert mixed[1].size == total and abs(sum(r.taken for r in mixed.values()) - mixed[1].target) <= total
    model = language.learn_languages(spark.createDataFrame([("the very last words here", "en")] * 3 + [("der hund", "de")], "text string, lang string"))
    assert of(language.predict_language(rows, model).drop("text"))[1].lang_pred == "en"
