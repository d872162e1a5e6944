"""Connected components of a graph by alternating star contractions.

Each round first links every node's larger neighbours to its smallest
neighbour, then every node and its smaller neighbours to the smallest of them.
Both steps keep the components and shorten every path, so the edges become one
star per component around its smallest node after a number of rounds that
grows with the logarithm of the longest path.  Minima are aggregations with
map-side partial results, and the join back to a node with very many
neighbours is one that adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from snapfold.sources.spool import Spool


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` has columns ``a`` and ``b`` of one orderable type; direction does not matter.

    Returns ``node`` and ``label``, the smallest node of its component, for
    every node on an edge.  A node's edge to itself keeps the node.  Rows with
    a NULL end are ignored.
    """
    spool = Spool(edges.sparkSession)
    edges = spool.write(
        edges.filter(F.col("a").isNotNull() & F.col("b").isNotNull())
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    nodes = edges.filter("a = b").select(F.col("a").alias("node"))
    links, seen = edges.filter("a > b"), None
    while (state := _summary(links)) != seen:
        seen = state
        links = spool.write(_to_smallest(_larger_to_smallest(links)))
    roots = links.select(F.col("b").alias("node")).unionByName(nodes).distinct()
    own = roots.join(links.select(F.col("a").alias("node")), "node", "left_anti").withColumn("label", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(own)


def _summary(links: DataFrame):
    """Equal for equal sets of links: their number and the sum of their hashes."""
    return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        links.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return both.filter("v > u").join(low, "u").select(F.col("v").alias("a"), F.col("low").alias("b")).distinct()


def _to_smallest(links: DataFrame) -> DataFrame:
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    between = links.join(low, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return between.unionByName(low.select("a", F.col("low").alias("b"))).distinct()
