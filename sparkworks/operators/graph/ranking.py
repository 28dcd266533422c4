"""PageRank in its tolerance form, personalised PageRank with fixed rounds,
and the transition weights both use.

The edges are laid out once by their source, with very busy sources split.
Each round joins the rank table to them (broadcast while it is under the
planner's size threshold, otherwise shuffled to the cached edges) and shuffles
only per-destination partial sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.operators.graph.layout import EDGES_PER_PARTITION, lay_out, send
from sparkworks.session import RoundKeeper, materialize


class ConvergenceError(RuntimeError):
    """An iteration did not reach its tolerance within its round limit."""


def transition_weights(routes: DataFrame) -> DataFrame:
    """``src, dst, weight = 1 / out(src)`` over distinct routes."""
    out = routes.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
    return routes.join(out, "src").select("src", "dst", (F.lit(1.0) / F.col("_out")).alias("weight"))


def _spread(ranks: DataFrame, edges: DataFrame) -> DataFrame:
    """Rank each vertex receives along edges in one round: ``id, inflow``."""
    return send(ranks, edges).groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("r") / F.col("degree")).alias("inflow"))


def pagerank(vertices: DataFrame, routes: DataFrame, reset: float = 0.15, tol: float = 0.01,
             max_iter: int = 200, checkpoint_every: int = 4,
             edges_per_partition: int = EDGES_PER_PARTITION) -> DataFrame:
    """Iterate ``r(v) = reset + (1 - reset) * sum r(u) / out(u)`` from r = 1
    until the largest change of any vertex is below ``tol``, then scale so
    the ranks sum to the vertex count.  Rank reaching a sink is not
    redistributed.  Returns ``id, pagerank``."""
    ids, edges = lay_out(vertices, routes, edges_per_partition)
    keeper = RoundKeeper(checkpoint_every)
    ranks = keeper.keep(ids.withColumn("r", F.lit(1.0)), force=True)
    try:
        for _ in range(max_iter):
            new = (ids.join(_spread(ranks, edges), "id", "left")
                   .select("id", "parts", (F.lit(reset) + F.lit(1.0 - reset) * F.coalesce("inflow", F.lit(0.0))).alias("r")))
            # The change is measured in the same job that computes the round.
            new = new.join(ranks.select("id", F.col("r").alias("_old")), "id") \
                .select("id", "parts", "r", F.abs(F.col("r") - F.col("_old")).alias("_delta"))
            new = keeper.keep(new, run=False)
            delta = new.agg(F.max("_delta")).first()[0]
            ranks = new.select("id", "parts", "r")
            if delta is None or delta < tol:
                break
        else:
            raise ConvergenceError(f"PageRank did not reach tolerance {tol} in {max_iter} rounds")
        final = materialize(ranks)
        total = final.agg(F.sum("r"), F.count(F.lit(1))).first()
        scale = float(total[1]) / float(total[0]) if total[0] else 0.0
        return final.select("id", (F.col("r") * F.lit(scale)).alias("pagerank"))
    finally:
        keeper.release()
        edges.unpersist()
        ids.unpersist()


def personalized_pagerank(vertices: DataFrame, routes: DataFrame, source, reset: float = 0.1,
                          rounds: int = 20, checkpoint_every: int = 5,
                          edges_per_partition: int = EDGES_PER_PARTITION) -> DataFrame:
    """Rank starting at, and resetting only to, ``source``: each round
    ``r'(v) = reset * [v = source] + (1 - reset) * sum r(u) / out(u)``, all
    vertices together; after ``rounds`` the ranks are divided by their sum.
    Returns ``id, rank`` (0 for vertices never reached)."""
    ids, edges = lay_out(vertices, routes, edges_per_partition)
    is_source = F.col("id") == F.lit(source)
    ranks = materialize(ids.withColumn("r", F.when(is_source, 1.0).otherwise(0.0)))
    try:
        for i in range(1, rounds + 1):
            ranks = (ids.join(_spread(ranks, edges), "id", "left")
                     .select("id", "parts", (F.when(is_source, reset).otherwise(0.0)
                                    + F.lit(1.0 - reset) * F.coalesce("inflow", F.lit(0.0))).alias("r")))
            # No action is needed between rounds; every few rounds the state
            # is checkpointed, which runs them and bounds the lineage.
            if i % checkpoint_every == 0 or i == rounds:
                ranks = materialize(ranks)
        total = ranks.agg(F.sum("r")).first()[0] or 0.0
        scale = 1.0 / total if total else 0.0
        return ranks.select("id", (F.col("r") * F.lit(scale)).alias("rank"))
    finally:
        edges.unpersist()
        ids.unpersist()
