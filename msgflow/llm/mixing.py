"""Mix sources to target weights by Pareto order sampling.

Each source gets a target in words.  Where the target exceeds the source, every document is
taken whole as often as it fits; the rest is a sample of fixed size.  For the sample each
document draws random odds, which are divided by the odds of its inclusion, and documents
are taken in that order until the words are reached.  The sample's size is thus exact but
for one document, while fuller documents are more likely to be in it.

The draw depends only on the seed and the row, so reruns agree.  Where the order is cut is
found by two histograms and a look at the few rows of the last bin, so no source, however
large, is sorted or collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from msgflow.llm.tables import Workspace, put_back, set_aside

_BINS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Columns source, source_size and target from a table of source and source_size.

    Sources in ascending order, null last, have ``weights`` in turn, over and over.  All
    targets together are ``share`` times all sizes; none exceeds ``most`` times its source,
    and what a source cannot take goes to the others by weight."""
    in_order = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    table = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    # Sources reach their limits in the order of limit by weight; before is all that did earlier.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    zero = lambda c: F.coalesce(c, F.lit(0.0))
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - zero(F.sum("limit").over(before))) / (
        F.sum("weight").over(everything) - zero(F.sum("weight").over(before))
    )
    table = table.withColumn("level", level)
    reached = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))
    table = table.withColumn("level", F.min(reached).over(everything)["level"])
    target = F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return table.select("source", "source_size", target.alias("target"))


def mix_sources(
    documents: DataFrame,
    weights: list[float],
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """``documents`` with size (words), source_size, target (words for its source), copies
    (how often the mix takes the document) and taken (size times copies).

    A null source is a source of its own.  Null and blank texts have size 0; the mix takes
    them as it takes others, which adds no words.  Rows that are equal in id, source
    and text share their draw and are taken together.  Columns with the names of the new
    ones are replaced."""
    added = ["size", "source_size", "target", "copies", "taken"]
    documents = documents.drop(*(set(added) & set(documents.columns)))
    documents, names = set_aside(documents, [id_column, source_column, text_column])
    draw = (F.pmod(F.xxhash64(F.lit(seed), id_column, source_column, text_column), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    documents = documents.withColumn("size", word_count(text_column))
    work = Workspace(documents, "mixing")
    rows = work.save(documents.select(F.col(source_column).alias("source"), "size", draw.alias("draw")), "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * _fullness()).alias("fullness"))
    targets = source_targets(sizes.select("source", "source_size"), weights, share, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    plan = targets.join(sizes.select(F.col("source").alias("s"), "fullness"), F.expr("source <=> s")).drop("s")
    plan = plan.withColumn("whole", whole).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    plan = work.save(plan, "plan")
    plan = work.save(_with_cut(rows, plan), "cuts").withColumnRenamed("source", "s")
    mixed = documents.withColumn("draw", draw).join(plan, F.col(source_column).eqNullSafe(F.col("s")), "left")
    copies = (F.col("whole") + (_order() < F.col("cut")).cast("long")).cast("long")
    mixed = mixed.withColumn("copies", copies).withColumn("taken", F.col("copies") * F.col("size"))
    return put_back(mixed.drop("s", "draw", "fullness", "whole", "rest", "cut"), names)


def _fullness() -> Column:
    return F.log2(F.col("size") + 2)


def _order() -> Column:
    """Random odds by inclusion odds, as a number between 0 and 1 in the same order."""
    chance = F.col("rest") * _fullness() / F.greatest("fullness", F.lit(1e-9))
    chance = F.least(F.greatest(chance, F.lit(1e-12)), F.lit(1 - 1e-9))
    odds = F.col("draw") / (1 - F.col("draw")) * (1 - chance) / chance
    return odds / (1 + odds)


def _with_cut(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Each source's place in the order up to which its documents are taken."""
    ordered = rows.join(plan.withColumnRenamed("source", "s"), F.expr("source <=> s")).drop("s")
    ordered = ordered.select("source", "size", "rest", _order().alias("at"), F.lit(0).cast("long").alias("bin"))
    by_source = Window.partitionBy("source")
    done = plan.select(F.col("source").alias("s"), F.lit(0).cast("long").alias("chosen"), F.lit(0).cast("long").alias("passed"))
    for bins in (_BINS, _BINS * _BINS):
        place = F.least(F.floor(F.col("at") * bins), F.lit(bins - 1))
        inside = ordered.join(done, F.expr("source <=> s AND bin = chosen"), "left_semi").withColumn("bin", place)
        counted = inside.groupBy("source", "rest", "bin").agg(F.sum("size").alias("words"))
        counted = counted.join(done.drop("chosen"), F.expr("source <=> s")).drop("s")
        until = F.sum("words").over(by_source.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0))
        counted = counted.withColumn("until", until + F.col("passed"))
        # The bin in which the words are reached, or the last one.
        last = F.struct((F.col("until") < F.col("rest")).cast("int"), F.when(F.col("until") < F.col("rest"), -F.col("bin")).otherwise(F.col("bin")), "bin", F.col("until") - F.col("words"))
        done = counted.groupBy(F.col("source").alias("s")).agg(F.min(last).alias("m"))
        done = done.select("s", F.col("m.bin").alias("chosen"), F.col("m.col4").alias("passed"))
        ordered = ordered.withColumn("bin", place)
    final = ordered.join(done, F.expr("source <=> s AND bin = chosen"))
    until = F.sum("size").over(by_source.orderBy("at", "size").rowsBetween(Window.unboundedPreceding, 0)) + F.col("passed")
    final = final.withColumn("fits", until - F.col("size") / 2 <= F.col("rest"))
    cut = F.coalesce(F.min(F.when(~F.col("fits"), F.col("at"))), F.max("at") + 1e-15)
    cuts = final.groupBy(F.col("source").alias("s")).agg(cut.alias("cut"))
    return plan.join(cuts, F.expr("source <=> s"), "left").drop("s").withColumn("cut", F.when(F.col("rest") > 0, F.coalesce("cut", F.lit(0.0))).otherwise(0.0))
