"""Graphs laid out for jobs that send values along the edges in every round.

Edges are cached in partitions by their source, so that a round moves values
to the edges and never the edges themselves.  A source with very many edges is
split into parts that lie in different partitions; its value is copied to each.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Edges in a partition of the cached layout, and parts that a source with so many edges is split into.
EDGES_PER_PARTITION = 1_000_000
PARTS_PER_PARTITION = 4


def lay_out(vertices: DataFrame, edges: DataFrame,
            edges_per_partition: int = EDGES_PER_PARTITION) -> tuple[DataFrame, DataFrame]:
    """``(vertices, edges)``, both cached: ``id, parts`` and ``src, dst,
    degree, part``, where degree is the number of edges of ``src``.

    ``parts`` is 0 for a vertex without outgoing edges.  The caller unpersists
    both when it is done."""
    partitions = max(1, -(-edges.count() // edges_per_partition))
    degrees = (edges.groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
               .withColumn("parts", F.ceil(F.col("degree") * PARTS_PER_PARTITION / edges_per_partition)))
    laid = (edges.select("src", "dst").join(degrees, "src")
            .select("src", "dst", "degree", F.pmod(F.xxhash64("dst"), "parts").alias("part"))
            .repartition(partitions, "src", "part").persist(StorageLevel.MEMORY_AND_DISK))
    ids = (vertices.select("id").join(degrees.select(F.col("src").alias("id"), "parts"), "id", "left")
           .select("id", F.coalesce("parts", F.lit(0)).cast("long").alias("parts"))
           .repartition(partitions, "id").persist(StorageLevel.MEMORY_AND_DISK))
    return ids, laid


def send(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Every edge with the other columns of ``state`` for its source;
    ``state`` holds ``id, parts`` as :func:`lay_out` gives them."""
    copies = (state.where("parts > 0").withColumnRenamed("id", "src")
              .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts"))
    return edges.join(copies, ["src", "part"])
