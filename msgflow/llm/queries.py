"""Ready-to-run jobs of the language-model operators: ``job(spark, tables_folder)``."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.llm.decontaminate import contained_items
from msgflow.llm.language import learn_languages, predict_language
from msgflow.llm.licenses import licence_statements
from msgflow.llm.mixing import mix_sources
from msgflow.llm.overlap_join import similar_components
from msgflow.llm.passages import remove_repeated_passages
from msgflow.llm.pseudonyms import pseudonymise
from msgflow.llm.quality import MEASURES, choose_cutoffs, judge, measure
from msgflow.llm.tables import Workspace
from msgflow.llm.top_k import top_k
from msgflow.llm.url_rules import judge_urls, url_rules
from msgflow.llm.vector_codes import compress_vectors
from msgflow.workspace import load

#: Hosts, paths and verdicts of the crawl's site list.
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def ngram_similarity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 90 %."""
    return similar_components(load(spark, root, "documents"), words=3, percent=90)


def site_rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages the site list admits to the crawl."""
    judged = judge_urls(load(spark, root, "pages").select("page_id", "url"), url_rules(spark, SITE_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often a mix of one and a half times the corpus takes each document."""
    mixed = mix_sources(load(spark, root, "documents").select("doc_id", "text", "source"), weights=[3, 1, 2])
    return mixed.select("doc_id", F.col("size"), "source_size", "target", "taken", "copies")


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of earlier ones."""
    return remove_repeated_passages(load(spark, root, "documents")).drop("kept_text")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain items of the benchmark, with the items."""
    return contained_items(load(spark, root, "documents"), load(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a third of them is never learned from."""
    documents = load(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = learn_languages(documents.where(~held_out).select("text", "lang"))
    predicted = predict_language(documents.select("doc_id", "text"), model)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document, and whether the quality rules keep it."""
    documents = load(spark, root, "documents")
    work = Workspace(documents, "quality")
    measured = work.save(measure(documents.select("doc_id", "lang", "text")).drop("text"), "measured")
    labels = load(spark, root, "labels").select("doc_id", "quality")
    cutoffs = work.save(choose_cutoffs(measured.join(labels, "doc_id"), "lang"), "cutoffs")
    return judge(measured, cutoffs, "lang").select("doc_id", *MEASURES[:5], "base_failed", "kept")


def pseudonymised_documents(spark: SparkSession, root: str, key: str = "trial key, pass your own") -> DataFrame:
    """Every document with personal data replaced by pseudonyms under ``key``."""
    return pseudonymise(load(spark, root, "documents").select("doc_id", "text"), key)


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements in the documents, with their family."""
    return licence_statements(load(spark, root, "documents"))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every vector as a code of 16 bytes, with its error and the sum of errors of its label.

    Error sums are one row a label.  They are written first, so that Spark knows their size
    when it chooses how to join them with the codes."""
    vectors = load(spark, root, "embeddings").select("vec_id", "label", "embedding")
    codes, codebooks = compress_vectors(vectors)
    work = Workspace(vectors, "vector_codes")
    codes = work.save(codes, "codes")
    errors = work.save(codes.groupBy(F.col("label").alias("of")).agg(F.sum("_error").alias("label_error")), "errors")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    return codes.join(errors, codes["label"].eqNullSafe(errors["of"])).select(
        "vec_id", F.lower(F.hex("_code")).alias("code"), F.col("_error").alias("error"), "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = load(spark, root, "embeddings").select("vec_id", "embedding")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)
