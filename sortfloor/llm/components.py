"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sortfloor.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (``a``, ``b``); nodes have the same root if links connect them.

    Each round merges every node into the neighbour that comes first in a
    fresh random order and keeps the links between merged nodes, which are
    fewer by a constant factor.  Neighbours are only aggregated, never
    gathered, so a node may have any number of links.
    """
    rounds = []
    links = stored(links.where("a != b").select("a", "b").distinct(), "links")
    while not links.isEmpty():
        order = lambda c: F.struct(F.xxhash64(c, F.lit(len(rounds))).alias("rank"), F.col(c).alias("id"))
        both = links.select("a", order("b").alias("other")).union(links.select("b", order("a")))
        nearest = both.groupBy(F.col("a").alias("node")).agg(F.min("other").alias("other"))
        merged = stored(nearest.select("node", F.least("other", order("node"))["id"].alias("root")), "merged-nodes")
        rounds.append(merged)
        a, b = (merged.withColumnsRenamed({"node": c, "root": f"{c}_root"}) for c in "ab")
        moved = links.join(a, "a").join(b, "b").where("a_root != b_root")
        links = stored(moved.select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b")).distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = rounds[0]
    for merged in rounds[1:]:
        later = merged.select(F.col("node").alias("root"), F.col("root").alias("next"))
        roots = roots.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return roots
