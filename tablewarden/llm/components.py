"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.tables import checkpointed


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its least node.

    Alternates two steps until nothing changes: every node links its greater neighbours to its
    least one, then its smaller ones. Each keeps components whole and shortens all paths, so the
    number of rounds grows with the logarithm of the longest path. Least neighbours are found by
    partial aggregates and joined back, so a node with very many links isn't gathered in one task.
    """
    edges = checkpointed(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    )
    content = _content(edges)
    while content[0]:
        # Greater neighbours of every node, and the node itself, link to the node's least neighbour.
        both = edges.union(edges.select("b", "a")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("low"))
        large = (
            both.where("other > node").join(least, "node").select(F.col("other").alias("a"), F.col("low").alias("b")).distinct()
        )
        # Smaller neighbours of every node, and the node itself, link to the least of them.
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges, before = checkpointed(small.where("a != b").distinct()), content
        content = _content(edges)
        if content == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct().toDF("node", "component")
    )


def _content(edges: DataFrame) -> tuple:
    """Number of edges and the sum of their hashes, which tells whether a round changed them."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
