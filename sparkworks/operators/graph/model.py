"""Building a graph from tables, and the one-pass measures over it:
sizes, collapsed routes, degrees, degree ratios, reciprocal motifs,
triplets and top routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.operators.ordering import top_k
from sparkworks.session import materialize


def edges_from_rows(rows: DataFrame, edge_id: str, src: str, dst: str) -> DataFrame:
    """One edge per distinct ``edge_id`` (repeated rows with one id are
    copies and count once), with ``src`` and ``dst`` renamed; other columns
    are kept.  Parallel edges and loops stay."""
    return (rows.dropDuplicates([edge_id])
            .withColumnRenamed(src, "src").withColumnRenamed(dst, "dst"))


def vertex_ids(vertex_rows: DataFrame, id_col: str, edge_rows: DataFrame, src: str, dst: str) -> DataFrame:
    """Distinct vertex ids: those of the vertex table together with every edge
    end, so no edge dangles."""
    return (vertex_rows.select(F.col(id_col).alias("id"))
            .unionByName(edge_rows.select(F.col(src).alias("id")))
            .unionByName(edge_rows.select(F.col(dst).alias("id")))
            .where(F.col("id").isNotNull()).distinct())


def distinct_routes(edge_rows: DataFrame, src: str = "src", dst: str = "dst", loops: bool = True) -> DataFrame:
    """Distinct directed (src, dst) pairs; optionally without loops."""
    routes = edge_rows.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    if not loops:
        routes = routes.where(F.col("src") != F.col("dst"))
    return routes.distinct()


def graph_size(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertex count, edge count and the number of distinct vertices used by
    edges, in one row.  Edge ends are exploded once: the edge count is half
    the number of ends, so both edge figures come from one aggregation."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    edge_stats = ends.agg((F.count(F.lit(1)) / 2).cast("bigint").alias("n_edges"),
                          F.count_distinct("id").cast("bigint").alias("n_edge_vertices"))
    n_vertices = vertices.agg(F.count_distinct("id").cast("bigint").alias("n_vertices"))
    return n_vertices.select("n_vertices", edge_stats.select("n_edges").scalar().alias("n_edges"),
                             edge_stats.select("n_edge_vertices").scalar().alias("n_edge_vertices"))


def collapse_edges(edges: DataFrame) -> DataFrame:
    """Parallel edges merged: one row per (src, dst) with its edge count."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def in_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def degrees(edges: DataFrame) -> DataFrame:
    """In-degree plus out-degree; a loop counts twice at its vertex."""
    return (edges.select(F.explode(F.array("src", "dst")).alias("id"))
            .groupBy("id").agg(F.count(F.lit(1)).alias("degree")))


def degree_ratio(edges: DataFrame) -> DataFrame:
    """In-degree over out-degree for vertices having both; pure sources and
    sinks drop out.  Both ends of an edge are counted in one pass."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("src").alias("id"), F.lit(True).alias("leaves")),
                                          F.struct(F.col("dst").alias("id"), F.lit(False).alias("leaves")))).alias("end"))
    sides = ends.where("end.id is not null").groupBy("end.id").agg(
        F.count_if("end.leaves").alias("leaving"), F.count_if(~F.col("end.leaves")).alias("arriving"))
    return (sides.where("leaving > 0 and arriving > 0")
            .select("id", (F.col("arriving") / F.col("leaving")).cast("double").alias("ratio")))


def reciprocal_edges(edges: DataFrame) -> DataFrame:
    """Motif a->b, b->a counted without listing edge pairs: per ordered pair,
    ``n_ab`` and ``n_ba`` edge counts and ``pairs = n_ab * n_ba``.  Both
    orientations appear; a loop vertex pairs with itself."""
    routes = collapse_edges(edges)
    back = routes.select(F.col("src").alias("b"), F.col("dst").alias("a"), F.col("n").alias("n_ba"))
    return (routes.select(F.col("src").alias("a"), F.col("dst").alias("b"), F.col("n").alias("n_ab"))
            .join(back, ["a", "b"])
            .select("a", "b", "n_ab", "n_ba", (F.col("n_ab") * F.col("n_ba")).alias("pairs")))


def edge_triplets(edges: DataFrame, vertices: DataFrame, src_id=None, dst_id=None) -> DataFrame:
    """Each edge beside the records of both its ends (``src_*`` and ``dst_*``
    columns); edges with an end missing from ``vertices`` are dropped.
    Optional ``src_id`` / ``dst_id`` keep only edges with those ends, and are
    applied before the joins."""
    if src_id is not None:
        edges = edges.where(F.col("src") == F.lit(src_id))
    if dst_id is not None:
        edges = edges.where(F.col("dst") == F.lit(dst_id))
    vcols = [c for c in vertices.columns if c != "id"]
    sv = vertices.select(F.col("id").alias("src"), *[F.col(c).alias(f"src_{c}") for c in vcols])
    dv = vertices.select(F.col("id").alias("dst"), *[F.col(c).alias(f"dst_{c}") for c in vcols])
    return edges.join(sv, "src").join(dv, "dst")


def top_routes(edges: DataFrame, vertices: DataFrame, k: int = 10, name_col: str = "name") -> DataFrame:
    """The k most frequent (src, dst) pairs, ties by src then dst, with both
    ends' names (null for unknown ends).

    Only the winners meet the vertex table: their at most 2k end ids are
    broadcast to cut the vertex table down first (vertex ids are unique, so
    the cut table has at most 2k rows and is broadcast in turn)."""
    # The k winners are computed once and kept, as both joins read them.
    best = materialize(top_k(collapse_edges(edges), [F.col("n").desc(), F.col("src"), F.col("dst")], k, "rank"))
    ends = best.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    names = vertices.select("id", name_col).join(F.broadcast(ends), "id", "left_semi")
    src_names = F.broadcast(names.select(F.col("id").alias("src"), F.col(name_col).alias("src_name")))
    dst_names = F.broadcast(names.select(F.col("id").alias("dst"), F.col(name_col).alias("dst_name")))
    return (best.join(src_names, "src", "left").join(dst_names, "dst", "left")
            .select(F.col("rank").cast("int"), "src", "dst", "n", "src_name", "dst_name"))


def save_graph(vertices: DataFrame, edges: DataFrame, path: str) -> None:
    """Store a graph as two Parquet datasets, ``<path>/vertices`` and
    ``<path>/edges``; fails when they exist."""
    vertices.write.mode("errorifexists").parquet(f"{path}/vertices")
    edges.write.mode("errorifexists").parquet(f"{path}/edges")


def load_graph(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """The ``(vertices, edges)`` stored by :func:`save_graph`."""
    return spark.read.parquet(f"{path}/vertices"), spark.read.parquet(f"{path}/edges")
