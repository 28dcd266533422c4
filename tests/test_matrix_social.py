import numpy as np

from sparkworks.operators import matrix


def test_sparse_matmul_matches_dense(spark):
    rng = np.random.default_rng(7)
    a = {(int(i), int(j)): float(v) for i, j, v in zip(rng.integers(0, 6, 25), rng.integers(0, 5, 25),
                                                         rng.integers(-3, 4, 25))}
    b = {(int(i), int(j)): float(v) for i, j, v in zip(rng.integers(0, 5, 25), rng.integers(0, 7, 25),
                                                         rng.integers(-3, 4, 25))}
    # A pair of cells whose products cancel, and a repeated identical cell.
    a[(9, 0)], a[(9, 1)] = 1.0, 1.0
    b[(0, 9)], b[(1, 9)] = 2.0, -2.0
    cells = [("m", i, j, v) for (i, j), v in a.items()] + [("n", i, j, v) for (i, j), v in b.items()]
    cells.append(cells[0])
    df = spark.createDataFrame(cells, "tag string, i long, j long, v float")
    left, right = matrix.split_tagged_cells(df)
    got = {(r.i, r.k): r.v for r in matrix.sparse_matmul(left, right).collect()}
    da, db = np.zeros((10, 10)), np.zeros((10, 10))
    for (i, j), v in a.items():
        da[i, j] = v
    for (i, j), v in b.items():
        db[i, j] = v
    dc = da @ db
    want = {(i, k): dc[i, k] for i in range(10) for k in range(10) if dc[i, k] != 0}
    assert got == want
    assert (9, 9) not in got


def test_sparse_matmul_splits_a_dense_inner_index(spark):
    rng = np.random.default_rng(8)
    a, b = np.zeros((60, 3)), np.zeros((3, 50))
    a[:, 1], b[1, :] = rng.integers(1, 9, 60), rng.integers(1, 9, 50)
    a[5, 0], b[0, 7], a[6, 2] = 4, 5, 3
    cells = [spark.createDataFrame([(int(i), int(j), float(m[i, j])) for i, j in zip(*np.nonzero(m))], "i long, j long, v double")
             for m in (a, b)]
    got = np.zeros((60, 50))
    rows = matrix.sparse_matmul(*cells, block_cells=7).collect()
    for r in rows:
        got[r.i, r.k] = r.v
    assert len(rows) == 60 * 50
    assert (got == a @ b).all()


def brute_mutual(lists):
    people = set(lists)
    pairs = set()
    for p, fs in lists.items():
        for f in fs:
            if f != p:
                pairs.add((min(p, f), max(p, f)))
    return {(a, b): sorted(set(lists.get(a, [])) & set(lists.get(b, []))) for a, b in pairs}, people


def test_product_with_identity_is_the_matrix(spark):
    rng = np.random.default_rng(9)
    cells = {(int(i), int(j)): float(v) for i, j, v in zip(rng.integers(0, 30, 80), rng.integers(0, 20, 80),
                                                            rng.integers(-5, 6, 80)) if v != 0}
    a = spark.createDataFrame([(i, j, v) for (i, j), v in cells.items()], "i long, j long, v double")
    ident = spark.createDataFrame([(j, j, 1.0) for j in range(20)], "i long, j long, v double")
    got = {(r.i, r.k): r.v for r in matrix.sparse_matmul(a, ident).collect()}
    assert got == cells
