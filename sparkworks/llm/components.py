"""Connected components of a graph that is stored as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for every node in
    ``edges`` (a, b: any type that can be ordered).

    Each round points every node's larger neighbours at its smallest one, then
    does the same for its smaller neighbours, until all edges form stars.
    Rounds grow with the logarithm of the graph's longest path.  Minima are
    aggregated before the shuffle, so a hub's edges never meet in one task.
    Loops and repeated edges are allowed; an empty table gives none."""
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))

    edges = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
        before = state
        both = edges.union(edges.select("v", "u"))
        larger = both.join(smallest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = materialize(larger.where("u != v").distinct())
        small = smallest(larger)
        smaller = larger.join(small, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", "m"))
        edges = materialize(smaller.where("u != v").distinct())
