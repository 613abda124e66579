"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.tables import stored


def _stars(edges: DataFrame, name: str) -> DataFrame:
    """Links each node's larger neighbours to the smallest node around it."""
    least = stored(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), f"{name}-minima")
    return edges.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """``(node, component)`` for every node with an edge; the component is its smallest node.

    ``edges`` has two columns of one ordered type; direction, repeats and loops do
    not matter. Each round turns the graph into flatter stars around smaller
    centres, so the number of rounds grows with the logarithm of the longest
    path. Every round's edges are a stored table. A centre with very many
    neighbours is an ordinary skewed join, whose sides are both read from storage,
    so that adaptive execution can split it.
    """
    a, b = edges.columns
    now = stored(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct(), name)
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 2**31)).first()
        if state == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b")).distinct()
        seen = state
        both = now.union(now.select("b", "a"))
        wide = stored(_stars(both, name).where("a > b").distinct(), name)
        low = stored(wide.groupBy("a").agg(F.min("b").alias("low")), f"{name}-minima")
        now = stored(wide.join(low, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))))
            .select("col.*").where("a > b").distinct(), name)
