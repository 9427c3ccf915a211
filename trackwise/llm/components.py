"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackwise.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in ``links`` (a, b).

    In each round every node joins the neighbour (or itself) that a hash of
    that round puts first, and the links are redrawn between the joined nodes.
    A round leaves a fixed share of the nodes at most, on long chains too, so
    the rounds grow with the logarithm of the graph. All steps are grouped
    minima and joins of written tables, so a node with very many links is
    pre-aggregated and its joins can be split.
    """
    links = written(links.select("a", "b").where("a <> b").distinct(), "links")
    levels = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = F.xxhash64("b", F.lit(len(levels)))
        own = F.xxhash64("a", F.lit(len(levels)))
        first = F.min(F.struct(order.alias("h"), F.col("b").alias("to")))
        joined = written(
            both.groupBy("a").agg(first.alias("first"))
            .select("a", F.when(own <= F.col("first.h"), F.col("a"))
                    .otherwise(F.col("first.to")).alias("to")), "joined")
        levels.append(joined)
        links = written(
            links.join(joined, "a").select(F.col("to").alias("x"), F.col("b").alias("a"))
            .join(joined, "a").select(F.least("x", "to").alias("a"), F.greatest("x", "to").alias("b"))
            .where("a <> b").distinct(), "links")
    if not levels:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = levels[0].select(F.col("a").alias("node"), F.col("to").alias("root"))
    for level in levels[1:]:
        found = (found.join(level.select(F.col("a").alias("root"), "to"), "root", "left")
                 .select("node", F.coalesce("to", "root").alias("root")))
    found = written(found, "roots")
    smallest = written(found.groupBy("root").agg(F.min("node").alias("component")), "smallest")
    return found.join(smallest, "root").select("node", "component")
