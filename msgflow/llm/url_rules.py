"""Judge URLs by rules for hosts and paths.

A rule holds for its host and all subdomains, for paths that start with the rule's.  As a
pattern over host and path it is a regular expression, and running thousands of those on
every URL would be hopeless.  Each rule is therefore indexed by one literal token, the one
that the fewest URLs contain; a URL's own tokens fetch its candidate rules, and only their
expressions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NOT_TOKEN = "[^a-z0-9]+"


def url_rules(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A rule table from (host, path, verdict) tuples, verdict being allow or block."""
    rows = F.array(*(F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in rules))
    return spark.range(1).select(F.inline(rows))


def url_host(url: str | Column) -> Column:
    """Host of a URL: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z
    lower-cased.  Null and texts without ``://`` give an empty host."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, _UPPER, _UPPER.lower()), F.lit(""))


def url_path(url: str | Column) -> Column:
    """Path of a URL: after the host up to ``?``, ``#`` or the end, as written."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule (host and path of the longest fitting rule, or null)
    and verdict (that rule's, or ``otherwise``).  Columns of these names are replaced.

    Every row is kept, whatever repeats or is null.  Of rules that are equally long, a
    blocking one wins.  Rules with a null host, path or verdict are ignored.  A table of
    rules may be large: it is joined by token, and broadcast only where it is small."""
    pages = pages.withColumns({"host": url_host(url_column), "path": url_path(url_column)})
    urls = pages.select("host", "path").distinct().withColumn("address", F.concat("host", "path"))
    tokens = urls.select("host", "path", "address", F.explode(F.array_distinct(_tokens(F.lower("address")))).alias("token"))
    indexed = _by_rarest_token(rules.dropna(subset=["host", "path", "verdict"]), tokens)
    weight = F.struct(F.length("rule"), F.col("rule_verdict") == "block", "rule", "rule_verdict")
    fitting = (
        tokens.join(indexed, "token")
        .where(F.expr("address RLIKE pattern"))
        .groupBy("host", "path")
        .agg(F.max(weight).alias("best"))
    )
    found = fitting.select("host", "path", F.col("best.rule").alias("rule"), F.col("best.rule_verdict").alias("verdict"))
    pages = pages.drop(*({"rule", "verdict"} & set(pages.columns)))
    return pages.join(found, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(otherwise)))


def _tokens(text: Column) -> Column:
    """Runs of letters and digits, and an empty token, which indexes rules without any."""
    return F.split(F.concat(F.lit("/"), text, F.lit("/")), _NOT_TOKEN)


def _by_rarest_token(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Rules as patterns, each under its rarest token."""
    quoted = lambda c: F.concat(F.lit(r"\Q"), F.replace(c, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    rules = rules.select(
        F.concat("host", "path").alias("rule"),
        F.col("verdict").alias("rule_verdict"),
        F.concat(F.lit(r"^(?:[^/]*\.)?"), quoted("host"), F.lit("(?=/|$)"), quoted("path")).alias("pattern"),
    ).distinct()
    # A path's last token may go on in the URL, so only what a separator follows is whole.
    whole = F.regexp_replace(F.lower("rule"), r"(/.*?)[a-z0-9]+$", "$1")
    listed = rules.select("*", F.explode(F.array_distinct(_tokens(whole))).alias("token"))
    seen = url_tokens.join(listed.select("token").distinct(), "token", "left_semi").groupBy("token").agg(F.count("*").alias("urls"))
    rarity = F.struct(F.col("token") == "", F.coalesce("urls", F.lit(0)), "token")
    return (
        listed.join(seen, "token", "left")
        .groupBy("rule", "rule_verdict", "pattern")
        .agg(F.min(rarity)["token"].alias("token"))
    )
