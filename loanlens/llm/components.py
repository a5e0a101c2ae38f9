"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.scratch import stored


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Per linked node the smallest node it reaches: columns ``node`` and ``component``.

    Alternates two steps until nothing changes: every node's larger neighbours
    move to its smallest neighbour, then its smaller ones do. Paths shrink by a
    constant factor each time, and the table never outgrows the links given.
    Minima are combined before the shuffle and joined back as one row per node,
    so a node with very many links is split like any skewed join. Nodes may be
    of any orderable type; links with a null end, or from a node to itself, are
    ignored, and nodes without links are absent.
    """
    high, low = F.greatest(F.col(a), F.col(b)), F.least(F.col(a), F.col(b))
    edges = stored(
        links.where(F.col(a) != F.col(b)).select(high.alias("u"), low.alias("v")).distinct(), "links"
    )
    state = _fingerprint(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        outward = (
            both.where(F.col("v") > F.col("u")).join(smallest, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        )
        smallest = outward.groupBy("u").agg(F.min("v").alias("m"))
        inward = outward.join(smallest, "u").select(
            F.explode(F.array(F.struct(F.col("u"), F.col("m").alias("v")),
                              F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")
        )
        edges = stored(inward.select("e.u", "e.v").where(F.col("u") != F.col("v")).distinct(), "links")
        previous, state = state, _fingerprint(edges)
        if state == previous:
            break
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free sum of row hashes: equal when the links are the same."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())
