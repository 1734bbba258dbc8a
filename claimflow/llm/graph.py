"""Connected components over a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.tables import stored


def _hook(links: DataFrame, upward: bool) -> DataFrame:
    """Tie each node's neighbours above it (or the others and itself) to its smallest neighbour."""
    if upward:
        links = links.union(links.select("b", "a"))
    least = stored(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")), "graph-least")
    least = least.select("node", F.least("node", "least").alias("least"))
    joined = links.join(least, F.col("a") == F.col("node"))
    if upward:
        tied = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        tied = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("node", "least"))
    return tied.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each linked node can reach.

    ``links`` has two columns of the same orderable type.  Alternates large-star
    and small-star steps, each a grouped minimum and a join, until every node
    hangs on its root; the number of rounds grows with the logarithm of the
    number of nodes.  Each round is written to the checkpoint folder.
    """
    a, b = (links[c] for c in links.columns)
    now = stored(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "graph-links")
    state = None
    while True:
        now = stored(_hook(stored(_hook(now, True), "graph-large"), False), "graph-small")
        before, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
