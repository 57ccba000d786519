"""Connected components of a link table, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.llm.tables import Workspace


def connected_components(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """Columns node and component (the smallest node that it is linked with, over any
    number of links) for every node of ``links``, a table of two long columns a and b.

    Each round lets every node follow the neighbour that comes first in a random but
    fixed order, and then replaces both ends of each link by the nodes they follow.  That
    removes a constant share of the nodes a round, also along chains, and each round is
    a few joins whose lineage ends in a written table.  Null ends and links from a node
    to itself are ignored."""
    links = work.save(
        links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(),
        f"{name}_links_0",
    )
    roots = None
    step = 0
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        order = lambda c: F.struct(F.xxhash64(c).alias("rank"), F.col(c).alias("node"))
        follows = both.groupBy(F.col("a").alias("node")).agg(F.min(order("b")).alias("first"))
        follows = work.save(
            follows.select("node", F.least(order("node"), "first")["node"].alias("root")), f"{name}_follows_{step}"
        )
        links = (
            links.join(follows.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a")
            .join(follows.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b")
            .where("ra <> rb")
            .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b"))
            .distinct()
        )
        links = work.save(links, f"{name}_links_{step + 1}")
        if roots is None:
            roots = follows
        else:
            later = follows.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = work.save(
                roots.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root")),
                f"{name}_roots_{step}",
            )
        step += 1
    if roots is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(smallest, "root").select("node", "component")
