"""Connected components of a table of links, by alternating stars.

Every step links nodes to the smallest neighbour seen, in two forms that keep
components whole; the links end as one star per component. Links stay in
tables throughout: a hub is a join key that Spark can split, never a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.llm.storage import stored


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them (and the node)."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("node", "m").alias("m"))
    near = links.join(smallest, F.col("a") == F.col("node"))
    moved = near.where(F.col("b") > F.col("a")) if larger_only else near
    out = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger_only:
        out = out.union(smallest.select("node", "m"))
    return out.where(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root): every linked node but the roots, with its component's smallest node.

    ``links`` has two columns of one orderable type; direction, repetition and
    self-links don't matter. An empty table gives an empty result.
    """
    a, b = links.columns
    links = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col("a") != F.col("b")).distinct(), "component-links")
    state = lambda t: t.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
    seen = state(links)
    while True:
        both_ways = links.union(links.select("b", "a"))
        links = stored(_towards_smallest(_towards_smallest(both_ways, True), False), "component-links")
        last, seen = seen, state(links)
        if seen == last:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
