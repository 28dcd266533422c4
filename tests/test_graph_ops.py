import itertools
from collections import Counter, defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkworks.operators.graph import community, layout, model, ranking, traversal

# A small directed graph with a loop (3->3), a two-way pair (1<->2), a sink
# (6), a vertex without edges (9) and a hub (5).
EDGES = [(1, 2), (2, 1), (2, 3), (3, 3), (3, 5), (4, 5), (1, 5), (5, 1), (5, 6), (7, 5), (2, 5), (4, 1), (6, 6)]
VERTICES = [1, 2, 3, 4, 5, 6, 7, 9]


@pytest.fixture()
def graph(spark):
    v = spark.createDataFrame([(x,) for x in VERTICES], "id long")
    e = spark.createDataFrame(EDGES, "src long, dst long")
    return v, e


def exact_pagerank(reset=0.15):
    idx = {v: i for i, v in enumerate(VERTICES)}
    n = len(VERTICES)
    out = Counter(s for s, _ in EDGES)
    m = np.zeros((n, n))
    for s, d in EDGES:
        m[idx[d], idx[s]] += 1.0 / out[s]
    r = np.linalg.solve(np.eye(n) - (1 - reset) * m, np.full(n, reset))
    return {v: r[idx[v]] * n / r.sum() for v in VERTICES}


def test_pagerank_matches_fixed_point(spark, graph):
    v, e = graph
    got = {r.id: r.pagerank for r in ranking.pagerank(v, e, tol=1e-4).collect()}
    want = exact_pagerank()
    for k in VERTICES:
        assert abs(got[k] - want[k]) < 1e-3
    loose = {r.id: r.pagerank for r in ranking.pagerank(v, e, tol=0.01).collect()}
    assert abs(sum(loose.values()) - len(VERTICES)) < 1e-6
    for k in VERTICES:
        assert abs(loose[k] - want[k]) <= max(0.1, 0.05 * want[k])


def test_personalized_pagerank_matches_rounds(spark, graph):
    v, e = graph
    out = Counter(s for s, _ in EDGES)
    r = {x: (1.0 if x == 2 else 0.0) for x in VERTICES}
    for _ in range(20):
        nxt = {x: (0.1 if x == 2 else 0.0) for x in VERTICES}
        for s, d in EDGES:
            nxt[d] += 0.9 * r[s] / out[s]
        r = nxt
    total = sum(r.values())
    got = {row.id: row.rank for row in ranking.personalized_pagerank(v, e, 2).collect()}
    for x in VERTICES:
        assert abs(got[x] - r[x] / total) < 1e-9
    assert got[9] == 0.0


def test_busy_source_is_split(spark):
    # Vertex 0 leads to all others, which lead back to it.
    others = list(range(1, 201))
    v = spark.range(201)
    e = spark.createDataFrame([(0, x) for x in others] + [(x, 0) for x in others], "src long, dst long")
    ids, edges = layout.lay_out(v, e, edges_per_partition=40)
    places = {r.place for r in edges.where("src = 0").select(F.spark_partition_id().alias("place")).distinct().collect()}
    assert len(places) > 3
    assert edges.count() == 400 and layout.send(ids, edges).count() == 400
    edges.unpersist()
    ids.unpersist()
    hub, leaf = 1.0, 0.0
    for _ in range(3):
        hub, leaf = 0.1 + 0.9 * 200 * leaf, 0.9 * hub / 200
    got = {r.id: r.rank for r in ranking.personalized_pagerank(v, e, 0, rounds=3, edges_per_partition=40).collect()}
    total = hub + 200 * leaf
    assert abs(got[0] - hub / total) < 1e-9
    assert all(abs(got[x] - leaf / total) < 1e-9 for x in others)


def test_transition_weights_sum_to_one(spark, graph):
    _, e = graph
    sums = Counter()
    for r in ranking.transition_weights(e).collect():
        sums[r.src] += r.weight
    assert all(abs(s - 1.0) < 1e-12 for s in sums.values())


def test_label_propagation_matches_rounds(spark, graph):
    v, e = graph
    labels = {x: x for x in VERTICES}
    for _ in range(5):
        votes = defaultdict(Counter)
        for s, d in EDGES:
            votes[d][labels[s]] += 1
            votes[s][labels[d]] += 1
        labels = {x: (min(votes[x].items(), key=lambda kv: (-kv[1], kv[0]))[0] if votes[x] else labels[x])
                  for x in VERTICES}
    got = {r.id: r.label for r in community.label_propagation(v, e, 5).collect()}
    assert got == labels


def test_triangle_count_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    edges = [(int(a), int(b)) for a, b in rng.integers(0, 25, size=(160, 2))] + [(0, 0), (1, 2), (2, 1)]
    verts = list(range(30))
    und = {(min(a, b), max(a, b)) for a, b in edges if a != b}
    want = Counter()
    for a, b, c in itertools.combinations(verts, 3):
        if (a, b) in und and (b, c) in und and (a, c) in und:
            want.update([a, b, c])
    v = spark.createDataFrame([(x,) for x in verts], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r.id: r.n for r in community.triangle_count(v, e).collect()}
    assert got == {x: want.get(x, 0) for x in verts}


def bfs(adj, start):
    level = {start: 0}
    q = deque([start])
    while q:
        u = q.popleft()
        for w in adj[u]:
            if w not in level:
                level[w] = level[u] + 1
                q.append(w)
    return level


def test_bfs_and_landmarks(spark, graph):
    v, e = graph
    adj, radj = defaultdict(set), defaultdict(set)
    for s, d in EDGES:
        adj[s].add(d)
        radj[d].add(s)
    got = {r.id: r.level for r in traversal.bfs_levels(e, 4).collect()}
    assert got == bfs(adj, 4)
    marks = {(r.id, r.landmark): r.hops for r in traversal.landmark_distances(v, e, [5, 6, 42]).collect()}
    want = {(x, m): h for m in (5, 6) for x, h in bfs(radj, m).items()}
    assert marks == want


def all_shortest(adj, a, b):
    lv = bfs(adj, a)
    if b not in lv:
        return []
    paths = [[a]]
    for _ in range(lv[b]):
        paths = [p + [w] for p in paths for w in adj[p[-1]] if lv.get(w) == len(p)]
    return sorted(p for p in paths if p[-1] == b)


def test_shortest_paths_lists_every_shortest_route(spark):
    edges = [(1, 2), (1, 3), (2, 4), (3, 4), (4, 5), (2, 5), (3, 6), (6, 5), (5, 5), (7, 1)]
    adj = defaultdict(set)
    for s, d in edges:
        if s != d:
            adj[s].add(d)
    e = spark.createDataFrame(edges, "src long, dst long")
    got = sorted(r.path for r in traversal.shortest_paths(e, 1, 5, 10).collect())
    assert got == all_shortest(adj, 1, 5)
    assert traversal.shortest_paths(e, 5, 1, 10).count() == 0
    assert traversal.shortest_paths(e, 7, 5, 2).count() == 0


def test_degrees_motifs_and_size(spark):
    rows = [(1, 1, 2), (2, 1, 2), (3, 2, 1), (4, 3, 3), (5, 3, 3), (5, 3, 3), (6, 4, 1)]
    trips = spark.createDataFrame(rows, "trip_id long, s long, d long")
    edges = model.edges_from_rows(trips, "trip_id", "s", "d")
    assert edges.count() == 6
    deg = {r.id: r.degree for r in model.degrees(edges).collect()}
    assert deg == {1: 4, 2: 3, 3: 4, 4: 1} and sum(deg.values()) == 2 * 6
    rec = {(r.a, r.b): (r.n_ab, r.n_ba, r.pairs) for r in model.reciprocal_edges(edges).collect()}
    assert rec == {(1, 2): (2, 1, 2), (2, 1): (1, 2, 2), (3, 3): (2, 2, 4)}
    ratio = {r.id: r.ratio for r in model.degree_ratio(edges).collect()}
    assert ratio == {1: 1.0, 2: 2.0, 3: 1.0}


def test_long_chain_compacts_levels(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)], "src long, dst long")
    got = {r.id: r.level for r in traversal.multi_source_levels(
        edges, spark.createDataFrame([(0, 0)], "id long, source long"), compact_every=5).collect()}
    assert got == {i: i for i in range(41)}
