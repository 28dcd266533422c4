"""Breadth-first traversals: levels from one start, hop distances to a set
of landmarks, and all shortest paths between two vertices.

Each round joins the current frontier to the edges, removes vertices
already reached (an anti-join) and checkpoints the new frontier, so the
plan of a round stays small and a lost executor never replays earlier
rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkworks.session import materialize


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def multi_source_levels(edges: DataFrame, sources: DataFrame, reverse: bool = False,
                        max_rounds: int | None = None, level_col: str = "level",
                        compact_every: int = 16) -> DataFrame:
    """Least hop counts from each source, following edge direction (or
    against it with ``reverse``).

    ``sources`` has columns ``id`` and ``source`` (the label a reached vertex
    carries, usually the source's own id).  Result: ``id, source, level`` for
    every vertex reachable from a source, the source itself at level 0.
    Stops when no new vertex is found; with ``max_rounds`` it stops there
    (vertices further away are omitted).

    Each level is checkpointed once; the set already reached is the union of
    the levels, compacted into one checkpoint every ``compact_every`` levels,
    so no round rewrites everything reached before it."""
    a, b = ("dst", "src") if reverse else ("src", "dst")
    hop = materialize(edges.select(F.col(a).alias("_from"), F.col(b).alias("_to"))
                      .where(F.col("_from").isNotNull() & F.col("_to").isNotNull()).distinct())
    frontier = materialize(sources.select("id", "source").distinct().withColumn(level_col, F.lit(0)))
    parts = [frontier]
    level = 0
    while max_rounds is None or level < max_rounds:
        level += 1
        seen = _union_all(parts).select("id", "source")
        step = (frontier.join(hop, frontier["id"] == hop["_from"])
                .select(F.col("_to").alias("id"), "source").distinct()
                .join(seen, ["id", "source"], "left_anti")
                .withColumn(level_col, F.lit(level)))
        frontier = materialize(step)
        if frontier.isEmpty():
            break
        parts.append(frontier)
        if len(parts) > compact_every:
            parts = [materialize(_union_all(parts))]
    return _union_all(parts).withColumn(level_col, F.col(level_col).cast("int"))


def bfs_levels(edges: DataFrame, start, max_rounds: int | None = None) -> DataFrame:
    """Vertices reachable from ``start`` along edge direction with their least
    hop count (``id, level``); ``start`` is at level 0."""
    spark = edges.sparkSession
    src = spark.range(1).select(F.lit(start).cast("bigint").alias("id"), F.lit(start).cast("bigint").alias("source"))
    return multi_source_levels(edges, src, max_rounds=max_rounds).select("id", "level")


def landmark_distances(vertices: DataFrame, edges: DataFrame, landmarks) -> DataFrame:
    """Least hops from every vertex *to* each landmark along edge direction
    (``id, landmark, hops``); unreachable pairs are omitted.  Runs one
    traversal over reversed edges from all landmarks at once.  Landmarks
    that are not vertices are ignored."""
    spark = edges.sparkSession
    marks = spark.createDataFrame([(int(x),) for x in landmarks], "id bigint") \
        .join(vertices.select("id"), "id").select("id", F.col("id").alias("source"))
    out = multi_source_levels(edges, marks, reverse=True, level_col="hops")
    return out.select("id", F.col("source").alias("landmark"), "hops")


def shortest_paths(edges: DataFrame, from_id, to_id, max_len: int = 10, loops: bool = False) -> DataFrame:
    """Every distinct shortest directed path from ``from_id`` to ``to_id`` of
    at most ``max_len`` edges, as ``path`` (vertex ids, ends included) and
    ``len``.  Empty when the target is not reached within ``max_len``.

    Levels are found forward from the source until the target appears; the
    level graph is then pruned backwards from the target, so only edges on
    some shortest path are used when the paths are spelled out."""
    spark = edges.sparkSession
    schema = T.StructType([T.StructField("path", T.ArrayType(T.LongType())), T.StructField("len", T.IntegerType())])
    hop = edges.select(F.col("src").cast("bigint").alias("src"), F.col("dst").cast("bigint").alias("dst"))
    if not loops:
        hop = hop.where(F.col("src") != F.col("dst"))
    hop = materialize(hop.distinct())
    if from_id == to_id:
        return spark.createDataFrame([([int(from_id)], 0)], schema)
    levels = [materialize(spark.range(1).select(F.lit(int(from_id)).cast("bigint").alias("id")))]
    found = False
    for _ in range(max_len):
        nxt = (levels[-1].join(hop, levels[-1]["id"] == hop["src"]).select(F.col("dst").alias("id")).distinct()
               .join(_union_all(levels), "id", "left_anti"))
        nxt = materialize(nxt)
        if nxt.isEmpty():
            break
        levels.append(nxt)
        if not nxt.where(F.col("id") == F.lit(int(to_id))).isEmpty():
            found = True
            break
    if not found:
        return spark.createDataFrame([], schema)
    d = len(levels) - 1
    # Backward pruning: keep level-k vertices with an edge into kept level-(k+1) ones.
    keep = [None] * (d + 1)
    keep[d] = materialize(spark.range(1).select(F.lit(int(to_id)).cast("bigint").alias("id")))
    steps = [None] * d
    for k in range(d - 1, -1, -1):
        step = (hop.join(levels[k].select(F.col("id").alias("src")), "src")
                .join(keep[k + 1].select(F.col("id").alias("dst")), "dst").select("src", "dst"))
        steps[k] = materialize(step)
        keep[k] = materialize(steps[k].select(F.col("src").alias("id")).distinct())
    paths = spark.range(1).select(F.array(F.lit(int(from_id)).cast("bigint")).alias("path"))
    for k in range(d):
        paths = materialize(paths.join(steps[k], F.element_at("path", -1) == steps[k]["src"])
                            .select(F.concat("path", F.array("dst")).alias("path")))
    return paths.select("path", F.lit(d).cast("int").alias("len"))
