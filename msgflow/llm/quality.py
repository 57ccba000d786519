"""Quality rules whose thresholds are chosen under control of their risk.

Every document is measured by a few rates that are high in junk: signs per character,
repeated lines, repeated word sequences, unusually short or long words.  How high is too high
is decided by labelled documents.  The cutoffs form one fixed order, loosest first, in which
each step adds or tightens one.  For each stratum, as many steps are taken as the exact binomial
test allows: all cutoffs together must reject no more than a stated share of good documents.
Later steps never reject less, so the first step that fails ends the order, and the test's level
is shared only among the strata.  A stratum with too few labels to pass even without a rejected
document takes the cutoffs that hold for all labels together; the promise is then one about all
strata as a whole.

All of it is built-in column functions; texts never leave the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgflow.llm.tables import put_back, set_aside

_SPACE = r"[\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"

#: Rates, each from 0, and the cutoffs that are tried, strictest first.  A document is rejected above a cutoff.
RULES = {
    "symbols": ("n_symbols / greatest(word_chars, 1)", [0.01, 0.02, 0.05, 0.1, 0.2]),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 1)", [0.1, 0.2, 0.3, 0.5]),
    "repeated_words": ("n_repeat_words / greatest(n_words, 1)", [0.1, 0.2, 0.3, 0.4]),
    "long_words": ("word_chars / greatest(n_words, 1)", [6.0, 7.0, 8.0, 10.0, 15.0]),
    "short_words": ("n_words / greatest(word_chars, 1)", [0.25, 0.3, 0.4, 0.5]),
}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]


def measure(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``documents`` with the counts in MEASURES, all long; columns of these names are replaced.

    Words are separated by white space.  word_chars: characters in words.  n_symbols: signs
    such as ``#`` and ``|``.  n_lines: lines with a word; n_dup_lines: those equal to an
    earlier one.  n_repeat_words: words inside three-word windows that the text holds more
    than once.  Null and blank texts have 0 of everything."""
    documents, names = set_aside(documents.drop(*MEASURES), [text_column])
    text = F.coalesce(text_column, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\x0b\x0c\r"))) > 0)
    prepared = documents.withColumns({"_words": F.array_remove(F.split(text, _SPACE), ""), "_lines": lines})
    n = F.size("_words")
    windows = F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(3))))
    prepared = prepared.withColumn("_windows", F.when(n >= 3, windows))
    # Windows in order of their hash, whose low bits give way to the window's position.
    room = F.pow(F.lit(2), F.length(F.bin(n))).cast("long") - 1
    placed = F.transform("_windows", lambda h, i: h.bitwiseAND(F.bitwise_not(F.col("_room"))).bitwiseOR(i.cast("long")))
    prepared = prepared.withColumn("_room", room).withColumn("_sorted", F.sort_array(placed))
    window_at = lambda x: F.get("_windows", x.bitwiseAND(F.col("_room")).cast("int"))
    close = lambda x, y: F.coalesce(x.bitwiseXOR(y).between(F.lit(0), F.col("_room")) & (window_at(x) == window_at(y)), F.lit(False))
    repeated = F.filter("_sorted", lambda x, i: close(x, F.get("_sorted", i + 1)) | close(x, F.get("_sorted", i - 1)))
    starts = F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(F.col("_room"))))
    prepared = prepared.withColumn("_starts", starts)
    covered = F.aggregate(
        "_starts",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("last")),
        lambda total, at: F.struct((total["n"] + F.least(at - total["last"], F.lit(3))).alias("n"), at.alias("last")),
    )["n"]
    counts = {
        "n_words": n,
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_lines": F.size("_lines"),
    }
    return put_back(prepared.select(*documents.columns, *(value.cast("long").alias(name) for name, value in counts.items())), names)


def base_failed() -> Column:
    """Too short to judge, or mostly repetition."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _steps() -> list[tuple[str, float]]:
    """Rule and cutoff of each step: the loosest cutoff of every rule, then the next ones."""
    longest = max(len(cutoffs) for _, cutoffs in RULES.values())
    return [(rule, cutoffs[-i]) for i in range(1, longest + 1) for rule, (_, cutoffs) in RULES.items() if i <= len(cutoffs)]


def choose_cutoffs(labelled: DataFrame, stratum: str, most_rejected: float = 0.02, error: float = 0.05) -> DataFrame:
    """Cutoffs per stratum: columns stratum, pooled and one for each rule, null where none is safe.

    ``labelled`` holds measured documents with a column quality, 1 for good ones.  With
    confidence 1 - ``error`` in all rows together, the rules reject at most ``most_rejected``
    of each stratum's good documents.  The row with pooled set says the same of all labelled
    documents as a whole; it is for strata that have no row, as their labels are too few."""
    good = labelled.where((F.col("quality") == 1) & ~base_failed()).withColumn("stratum", F.col(stratum).cast("string"))
    steps = _steps()
    first = F.least(F.lit(len(steps)), *(F.when(F.expr(RULES[rule][0]) > cutoff, i) for i, (rule, cutoff) in enumerate(steps)))
    rejected = F.array(*(F.count_if(F.col("first") <= i) for i in range(len(steps))))
    each = good.select("stratum", first.alias("first")).groupBy("stratum").agg(F.count("*").alias("n"), rejected.alias("rejected"))
    each = each.select("stratum", F.lit(False).alias("pooled"), "n", "rejected")
    sums = F.array(*(F.coalesce(F.sum(F.get("rejected", F.lit(i))), F.lit(0)) for i in range(len(steps))))
    pooled = each.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), sums.alias("rejected"))
    rows = each.union(pooled.select(F.lit(None).cast("string"), F.lit(True), "n", "rejected"))
    level = F.lit(error) / F.col("tests")
    rows = rows.join(each.agg((F.count("*") + 1).alias("tests")), F.lit(True))
    rows = rows.where(F.col("pooled") | (F.pow(F.lit(1 - most_rejected), F.col("n")) <= level))
    safe = F.filter("rejected", lambda k: binomial_tail(k, F.col("n"), most_rejected) <= level)
    rows = rows.withColumn("taken", F.size(safe))
    strictest = lambda rule: F.least(F.lit(None).cast("double"), *(F.when(F.col("taken") > i, c) for i, (r, c) in enumerate(steps) if r == rule))
    return rows.select("stratum", "pooled", *(strictest(rule).alias(rule) for rule in RULES))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Probability of at most ``k`` successes in ``n`` trials of chance ``p``; 1 where k is not
    below the mean, where no test could reject.  Terms that cannot matter are left out."""
    first = F.greatest(F.lit(0), (k - 50 - 40 * F.sqrt(n * p)).cast("long"))
    term = lambda i: F.exp(
        _log_factorial(n) - _log_factorial(i) - _log_factorial(n - i) + i * math.log(p) + (n - i) * math.log1p(-p)
    )
    total = F.aggregate(F.sequence(first, k), F.lit(0.0), lambda total, i: total + term(i))
    return F.when(k < n * p, total).otherwise(1.0)


def _log_factorial(x: Column) -> Column:
    """Stirling's series, moved up by 8 to be exact to 12 digits for small numbers too."""
    y = x.cast("double") + 9
    series = (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y) + 1 / (1260 * F.pow(y, 5))
    below = F.lit(1.0)
    for step in range(1, 9):
        below = below * (x + step)
    return series - F.log(below)


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """``measured`` with base_failed and kept; columns of these names are replaced.  Documents of a stratum without a row in
    ``cutoffs``, a null one included, are judged by the pooled cutoffs.  ``cutoffs`` should be
    read from a written table, so that Spark knows its size and joins it without moving the
    documents."""
    measured, names = set_aside(measured.drop("base_failed", "kept"), [*MEASURES, stratum])
    limits = F.struct(*RULES)
    own = cutoffs.where(~F.col("pooled")).select(F.col("stratum").alias("_stratum"), limits.alias("_own"))
    joined = measured.join(own, F.col(stratum).cast("string").eqNullSafe(F.col("_stratum")), "left")
    joined = joined.join(F.broadcast(cutoffs.where("pooled").select(limits.alias("_pooled"))), F.lit(True), "left")
    joined = joined.withColumn("_limits", F.coalesce("_own", "_pooled"))
    rejected = F.lit(False)
    for rule, (rate, _) in RULES.items():
        rejected = rejected | F.coalesce(F.expr(rate) > F.col("_limits")[rule], F.lit(False))
    judged = joined.withColumns({"base_failed": base_failed(), "kept": ~base_failed() & ~rejected})
    return put_back(judged.drop("_stratum", "_own", "_pooled", "_limits"), names)
