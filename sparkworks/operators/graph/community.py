"""Community structure: label propagation and per-vertex triangle counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.operators.graph.layout import EDGES_PER_PARTITION, lay_out, send
from sparkworks.session import RoundKeeper, materialize


def label_propagation(vertices: DataFrame, routes: DataFrame, rounds: int = 5,
                      checkpoint_every: int = 4, edges_per_partition: int = EDGES_PER_PARTITION) -> DataFrame:
    """Synchronous label propagation (Raghavan et al., 2007).

    Every vertex starts with its own id as label.  Each round every edge
    u->v gives v a vote for u's label and u a vote for v's label; a vertex
    takes its most voted label, ties to the smallest, and keeps its label
    when it gets no vote.  Votes are counted per (vertex, label) with a
    partial aggregation, so a hub's votes are reduced before the shuffle."""
    # Votes go both ways, so each edge is laid out from both of its ends.
    both = routes.select(F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))).alias("e"))
    ids, edges = lay_out(vertices, both.select("e.src", "e.dst"), edges_per_partition)
    keeper = RoundKeeper(checkpoint_every)
    labels = ids.withColumn("label", F.col("id"))
    for _ in range(rounds):
        votes = send(labels, edges).groupBy(F.col("dst").alias("id"), "label").agg(F.count(F.lit(1)).alias("n"))
        best = votes.groupBy("id").agg(F.min_by("label", F.struct((-F.col("n")).alias("k"), F.col("label"))).alias("new"))
        # Each round reads the labels twice, so they are kept between rounds.
        labels = keeper.keep(labels.join(best, "id", "left").select("id", "parts", F.coalesce("new", "label").alias("label")))
    out = materialize(labels.select("id", "label"))
    keeper.release()
    edges.unpersist()
    ids.unpersist()
    return out


def triangle_count(vertices: DataFrame, routes: DataFrame) -> DataFrame:
    """Triangles through each vertex of the undirected simple graph behind
    ``routes`` (direction, loops and repeats ignored); 0 when none.

    Each undirected edge is oriented from its lower-degree end to its
    higher-degree end (ties by id).  A triangle is then found exactly once,
    as a path a->b->c closed by the edge a->c.  The orientation bounds every
    vertex's out-degree by about sqrt(2m), which bounds the paths a hub can
    produce; all steps are equi-joins."""
    und = (routes.where(F.col("src") != F.col("dst"))
           .select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).distinct())
    und = materialize(und)
    deg = und.select(F.explode(F.array("u", "v")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("d"))
    du = deg.select(F.col("id").alias("u"), F.col("d").alias("du"))
    dv = deg.select(F.col("id").alias("v"), F.col("d").alias("dv"))
    lower_first = (F.col("du") < F.col("dv")) | ((F.col("du") == F.col("dv")) & (F.col("u") < F.col("v")))
    oriented = materialize(und.join(du, "u").join(dv, "v").select(
        F.when(lower_first, F.col("u")).otherwise(F.col("v")).alias("a"),
        F.when(lower_first, F.col("v")).otherwise(F.col("u")).alias("b")))
    first = oriented.select(F.col("a"), F.col("b"))
    second = oriented.select(F.col("a").alias("b"), F.col("b").alias("c"))
    closing = oriented.select(F.col("a"), F.col("b").alias("c"))
    tri = first.join(second, "b").join(closing, ["a", "c"])
    per_vertex = (tri.select(F.explode(F.array("a", "b", "c")).alias("id"))
                  .groupBy("id").agg(F.count(F.lit(1)).alias("n")))
    return (vertices.select("id").join(per_vertex, "id", "left")
            .select("id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))
