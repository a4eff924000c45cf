"""Connected components of a graph of links, as Spark joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.stored import stored


def _to_smallest(links: DataFrame, only_smaller: bool) -> DataFrame:
    """Ties the neighbours of every node to the smallest of them; which neighbours depends on ``only_smaller``."""
    if only_smaller:
        smallest = links.groupBy("a").agg(F.min("b").alias("least"))
        tied = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(smallest)
    else:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        tied = both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return tied.filter("a > b").distinct()


def components(links: DataFrame, most_rounds: int = 60) -> DataFrame:
    """(node, component) of all nodes of ``links`` (a, b), where a component is its smallest node.

    Each round ties larger neighbours, then smaller ones, to the smallest
    known node, which about halves the distances; it ends when a round changes
    nothing.  A round is written to the shared folder, so that lost executors
    cost one round at most.
    """
    now = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "links")
    mark = lambda table: tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    known = mark(now)
    for _ in range(most_rounds):
        if not known[0]:
            break
        now = stored(_to_smallest(_to_smallest(now, False), True), "links")
        before, known = known, mark(now)
        if known == before:
            break
    else:
        raise RuntimeError(f"components did not settle in {most_rounds} rounds")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
