"""Connected components of a graph given as an edge table.

Each round replaces edges by stars: first every vertex hands the smallest
vertex around it to its larger neighbours, then it ties its smaller neighbours
to the smallest of them. Labels close in on the smallest vertex in a number of
rounds that grows with the logarithm of the graph, not with its longest path.
A vertex with a great many neighbours only takes part in partial minima and in
joins that adaptive execution can split, so no task gathers a neighbourhood.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemart.sinks.scratch import Scratch


def _linked(edges: DataFrame) -> DataFrame:
    """The edges in both directions."""
    back = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    return edges.unionByName(back)


def _to_larger(edges: DataFrame) -> DataFrame:
    """Tie each vertex's larger neighbours to the smallest vertex around it."""
    both = _linked(edges)
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return both.where("b > a").join(least, "a").select(
        F.col("b").alias("a"), F.least("a", "least").alias("b")
    )


def _to_smaller(edges: DataFrame) -> DataFrame:
    """Tie each vertex and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    between = edges.join(least, "a").where("b > least").select("b", "least")
    return least.select("a", F.col("least").alias("b")).unionByName(
        between.select(F.col("b").alias("a"), F.col("least").alias("b"))
    )


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label every vertex that has an edge with the smallest vertex it reaches.

    ``edges`` has two columns of one orderable type, in any direction; null
    ends, loops and repeated edges are ignored. Returns ``vertex`` and
    ``component``; vertices without an edge are not listed. An empty edge table
    gives an empty result.
    """
    a, b = edges.columns
    edges = scratch.save(
        edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where("a > b").distinct()
    )
    before = None
    while True:
        now = scratch.save(_to_smaller(_to_larger(edges)).distinct())
        scratch.drop(edges)
        edges = now
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("vertex")).distinct()
    return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(
        roots.withColumn("component", F.col("vertex"))
    )
