"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.documents import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to its component: ``node``, ``component`` (the smallest node reachable).

    ``links`` has the columns ``a`` and ``b``; direction, repeats and self-links
    don't matter. Alternates two steps until nothing changes: every node hands its
    smallest neighbour to its larger neighbours, then to its smaller ones, which
    turns each component into a star around its smallest node in a number of
    rounds that grows with the logarithm of its size. Every round is an aggregate
    per node and a join that adaptive execution can split, so a hub with very many
    links doesn't meet in one task; links never leave the cluster, not even for a broadcast.
    """
    links = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        both = links.union(links.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.filter("v > u").join(least.hint("merge"), "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least.hint("merge"), "a").select(F.col("b").alias("u"), F.col("m").alias("v")).filter("u <> v")
        links = stored(smaller.union(least).distinct().toDF("a", "b"), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.toDF("node", "component").union(roots)


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
