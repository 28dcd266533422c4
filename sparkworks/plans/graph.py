"""Jobs over the station graph: stations are vertices and trips are
edges from the start terminal to the end terminal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.operators.graph import community, model, ranking, traversal
from sparkworks.operators.ordering import with_position
from sparkworks.session import fresh_path, materialize
from sparkworks.sources.tables import read_table


def _stations(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "stations")


def _trips(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "trips")


def trip_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """One edge per distinct trip id, start terminal to end terminal."""
    return model.edges_from_rows(_trips(spark, base_dir), "trip_id", "start_terminal", "end_terminal")


def station_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station ids together with every terminal that trips use.  Built from
    the distinct routes, so a job that also reads the routes shares their
    aggregation of the trips."""
    return model.vertex_ids(_stations(spark, base_dir), "station_id", station_routes(spark, base_dir),
                            "src", "dst")


def station_routes(spark: SparkSession, base_dir: str, loops: bool = True) -> DataFrame:
    """Distinct (start terminal, end terminal) pairs."""
    return model.distinct_routes(_trips(spark, base_dir), "start_terminal", "end_terminal", loops=loops)


def _stored_graph(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Vertices and routes for jobs that read them several times: the trips
    are aggregated once and the routes written."""
    routes = materialize(station_routes(spark, base_dir))
    return model.vertex_ids(_stations(spark, base_dir), "station_id", routes, "src", "dst"), routes


# Shared SQL pieces: edges one per trip id, distinct routes and vertices.
_EDGES = "(SELECT DISTINCT trip_id, start_terminal AS src, end_terminal AS dst FROM trips)"
_ROUTES = "(SELECT DISTINCT start_terminal AS src, end_terminal AS dst FROM trips)"
_VERTICES = ("(SELECT station_id AS id FROM stations UNION SELECT start_terminal FROM trips "
             "UNION SELECT end_terminal FROM trips)")


def trip_graph_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vertex count (distinct station ids), edge count (distinct trip ids)
    and the number of terminals used by edges."""
    vertices = _stations(spark, base_dir).select(F.col("station_id").alias("id"))
    return model.graph_size(vertices, trip_edges(spark, base_dir).select("src", "dst"))


TRIP_GRAPH_SIZE_SQL = f"""
SELECT (SELECT count(DISTINCT station_id) FROM stations)::BIGINT AS n_vertices,
       (SELECT count(*) FROM {_EDGES})::BIGINT AS n_edges,
       (SELECT count(*) FROM (SELECT src FROM {_EDGES} UNION SELECT dst FROM {_EDGES}))::BIGINT AS n_edge_vertices
"""


def collapsed_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parallel trip edges merged into routes with their trip counts."""
    return model.collapse_edges(trip_edges(spark, base_dir).select("src", "dst"))


COLLAPSED_ROUTES_SQL = f"SELECT src, dst, count(*)::BIGINT AS n FROM {_EDGES} GROUP BY src, dst"


def station_in_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incoming trip count per terminal (one edge per trip id); terminals with none are omitted."""
    return model.in_degrees(trip_edges(spark, base_dir).select("src", "dst"))


STATION_IN_DEGREES_SQL = f"SELECT dst AS id, count(*)::BIGINT AS in_degree FROM {_EDGES} GROUP BY dst"


def station_out_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outgoing trip count per terminal (one edge per trip id); terminals with none are omitted."""
    return model.out_degrees(trip_edges(spark, base_dir).select("src", "dst"))


STATION_OUT_DEGREES_SQL = f"SELECT src AS id, count(*)::BIGINT AS out_degree FROM {_EDGES} GROUP BY src"


def station_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total degree per terminal with its rank (degree descending, id)."""
    deg = model.degrees(trip_edges(spark, base_dir).select("src", "dst"))
    return with_position(deg, [F.col("degree").desc(), F.col("id")], "rank").select("id", "degree", "rank")


STATION_DEGREES_SQL = f"""
SELECT id, degree, row_number() OVER (ORDER BY degree DESC, id)::BIGINT AS rank
FROM (SELECT id, count(*)::BIGINT AS degree
      FROM (SELECT src AS id FROM {_EDGES} UNION ALL SELECT dst FROM {_EDGES}) GROUP BY id)
"""


def top_routes(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k busiest (start, end) pairs with both stations' names."""
    vertices = _stations(spark, base_dir).select(F.col("station_id").alias("id"), "name")
    return model.top_routes(trip_edges(spark, base_dir).select("src", "dst"), vertices, k)


TOP_ROUTES_SQL = f"""
SELECT rank::INTEGER AS rank, r.src, r.dst, r.n, a.name AS src_name, b.name AS dst_name
FROM (SELECT src, dst, n, row_number() OVER (ORDER BY n DESC, src, dst) AS rank
      FROM (SELECT src, dst, count(*)::BIGINT AS n FROM {_EDGES} GROUP BY src, dst)) r
LEFT JOIN stations a ON a.station_id = r.src
LEFT JOIN stations b ON b.station_id = r.dst
WHERE rank <= 10
"""


def degree_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-degree over out-degree for terminals that both start and end trips."""
    return model.degree_ratio(trip_edges(spark, base_dir).select("src", "dst"))


DEGREE_RATIO_SQL = f"""
SELECT i.id, i.n::DOUBLE / o.n AS ratio
FROM (SELECT dst AS id, count(*) AS n FROM {_EDGES} GROUP BY dst) i
JOIN (SELECT src AS id, count(*) AS n FROM {_EDGES} GROUP BY src) o ON i.id = o.id
"""


def reciprocal_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station pairs with trips both ways, with both edge counts and the number of matched edge pairs."""
    return model.reciprocal_edges(trip_edges(spark, base_dir).select("src", "dst"))


RECIPROCAL_ROUTES_SQL = f"""
WITH r AS (SELECT src, dst, count(*)::BIGINT AS n FROM {_EDGES} GROUP BY src, dst)
SELECT x.src AS a, x.dst AS b, x.n AS n_ab, y.n AS n_ba, x.n * y.n AS pairs
FROM r x JOIN r y ON x.src = y.dst AND x.dst = y.src
"""


def trip_triplets(spark: SparkSession, base_dir: str, src_id=None, dst_id=None) -> DataFrame:
    """Every trip edge with the name and city of both end stations."""
    vertices = _stations(spark, base_dir).select(F.col("station_id").alias("id"), "name", "landmark")
    edges = trip_edges(spark, base_dir).select("trip_id", "src", "dst")
    return model.edge_triplets(edges, vertices, src_id, dst_id).select(
        "trip_id", "src", "dst", "src_name", "src_landmark", "dst_name", "dst_landmark")


TRIP_TRIPLETS_SQL = f"""
SELECT e.trip_id, e.src, e.dst, a.name AS src_name, a.landmark AS src_landmark,
       b.name AS dst_name, b.landmark AS dst_landmark
FROM {_EDGES} e JOIN stations a ON a.station_id = e.src JOIN stations b ON b.station_id = e.dst
"""


def save_graph(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Write vertices (stations, ``id``) and edges (one per trip id) as two
    Parquet datasets; return the edges as read back."""
    output = output or fresh_path(spark, "station_graph")
    vertices = _stations(spark, base_dir).withColumnRenamed("station_id", "id")
    model.save_graph(vertices, trip_edges(spark, base_dir), output)
    _, edges = model.load_graph(spark, output)
    return edges.select("trip_id", "src", "dst", "duration", "start_date")


SAVE_GRAPH_SQL = """
SELECT DISTINCT trip_id, start_terminal AS src, end_terminal AS dst, duration, start_date FROM trips
"""


def triangle_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Triangles through each station of the undirected, loop-free trip graph (0 when none)."""
    return community.triangle_count(station_vertices(spark, base_dir), station_routes(spark, base_dir))


TRIANGLE_COUNT_SQL = f"""
WITH u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM {_ROUTES} WHERE src <> dst),
t AS (SELECT x.a, x.b, y.b AS c FROM u x JOIN u y ON x.b = y.a JOIN u z ON z.a = x.a AND z.b = y.b),
p AS (SELECT a AS id FROM t UNION ALL SELECT b FROM t UNION ALL SELECT c FROM t)
SELECT v.id, (SELECT count(*) FROM p WHERE p.id = v.id)::BIGINT AS n FROM {_VERTICES} v
"""


def landmark_distances(spark: SparkSession, base_dir: str, landmarks=(2, 3)) -> DataFrame:
    """Least hops from every station to each landmark station along trip direction."""
    return traversal.landmark_distances(station_vertices(spark, base_dir), station_routes(spark, base_dir),
                                        landmarks)


LANDMARK_DISTANCES_SQL = f"""
WITH RECURSIVE e AS {_ROUTES},
n AS (SELECT count(*) AS c FROM {_VERTICES}),
r(id, landmark, hops) AS (
  SELECT id, id, 0 FROM {_VERTICES} WHERE id IN (2, 3)
  UNION
  SELECT e.src, r.landmark, r.hops + 1 FROM r JOIN e ON e.dst = r.id WHERE r.hops < (SELECT c FROM n))
SELECT id, landmark, min(hops)::INTEGER AS hops FROM r GROUP BY id, landmark
"""


def pagerank(spark: SparkSession, base_dir: str, reset: float = 0.15, tol: float = 0.01) -> DataFrame:
    """PageRank over distinct routes, iterated to a tolerance and scaled to sum to the vertex count."""
    return ranking.pagerank(*_stored_graph(spark, base_dir), reset, tol)


def transition_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank's edge weights: one over the source's number of distinct routes."""
    return ranking.transition_weights(station_routes(spark, base_dir))


TRANSITION_WEIGHTS_SQL = f"""
SELECT r.src, r.dst, 1.0 / o.n AS weight
FROM {_ROUTES} r JOIN (SELECT src, count(*) AS n FROM {_ROUTES} GROUP BY src) o ON r.src = o.src
"""


def personalized_pagerank(spark: SparkSession, base_dir: str, source: int = 2, reset: float = 0.1,
                          rounds: int = 20) -> DataFrame:
    """PageRank restarting only at one source station, fixed rounds, scaled to sum to one."""
    return ranking.personalized_pagerank(*_stored_graph(spark, base_dir), source, reset, rounds)


def label_propagation(spark: SparkSession, base_dir: str, rounds: int = 5) -> DataFrame:
    """Community labels of stations after synchronous label-propagation rounds."""
    return community.label_propagation(*_stored_graph(spark, base_dir), rounds)


def shortest_paths(spark: SparkSession, base_dir: str, from_id: int = 21, to_id: int = 2,
                   max_len: int = 10) -> DataFrame:
    """Every shortest directed route between two stations, up to a length limit."""
    return traversal.shortest_paths(station_routes(spark, base_dir, loops=False), from_id, to_id, max_len)


SHORTEST_PATHS_SQL = f"""
WITH RECURSIVE e AS (SELECT * FROM {_ROUTES} WHERE src <> dst),
lv(id, level) AS (
  SELECT 21::BIGINT, 0 UNION SELECT e.dst, lv.level + 1 FROM lv JOIN e ON e.src = lv.id WHERE lv.level < 10),
l AS (SELECT id, min(level) AS level FROM lv GROUP BY id),
d AS (SELECT level FROM l WHERE id = 2),
p(path, last, len) AS (
  SELECT [21::BIGINT], 21::BIGINT, 0
  UNION ALL
  SELECT list_append(p.path, e.dst), e.dst, p.len + 1
  FROM p JOIN e ON e.src = p.last JOIN l ON l.id = e.dst AND l.level = p.len + 1
  WHERE p.len < (SELECT level FROM d))
SELECT path, len::INTEGER AS len FROM p WHERE last = 2 AND len = (SELECT level FROM d)
"""


def bfs_levels(spark: SparkSession, base_dir: str, start: int = 2) -> DataFrame:
    """Stations reachable from a start station with their hop distance."""
    return traversal.bfs_levels(station_routes(spark, base_dir), start)


BFS_LEVELS_SQL = f"""
WITH RECURSIVE e AS {_ROUTES},
n AS (SELECT count(*) AS c FROM {_VERTICES}),
r(id, level) AS (
  SELECT 2::BIGINT, 0 UNION SELECT e.dst, r.level + 1 FROM r JOIN e ON e.src = r.id WHERE r.level < (SELECT c FROM n))
SELECT id, min(level)::INTEGER AS level FROM r GROUP BY id
"""
