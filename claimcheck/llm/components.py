"""Connected components of a graph given as rows of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcheck.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node of ``links`` (``a``, ``b``) but the least ones.

    Alternates two steps until nothing changes: link each node's larger neighbours to its
    least neighbour, then its smaller ones. Both keep components whole, and the depth of the
    graph shrinks quickly. Neighbours are never gathered in one place.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct()
    edges, before = stage(edges, "components"), None
    while before != (state := _fingerprint(edges)):
        before = state
        both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("least"))
        large = edges.select(F.col("u").alias("v"), F.col("v").alias("larger")).join(least, "v")
        edges = large.select(F.col("larger").alias("v"), F.col("least").alias("u")).distinct()
        least = edges.groupBy("v").agg(F.min("u").alias("least"))
        small = edges.join(least, "v")
        small = small.select(F.col("u").alias("v"), F.col("least").alias("u")).unionByName(least.withColumnRenamed("least", "u"))
        edges = stage(small.where("u <> v").distinct(), "components")
    return edges.select(F.col("v").alias("node"), F.col("u").alias("component"))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("v", "u"))).first())
