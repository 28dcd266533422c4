import datetime

from pyspark.sql import functions as F

from sparkworks.operators import relational as rel
from sparkworks.operators.keyed import upsert_by_key
from sparkworks.operators.ordering import row_at, top_k, with_position


def test_with_position_is_a_dense_global_order(spark):
    rows = [(i % 7, f"w{i % 13}") for i in range(500)]
    df = spark.createDataFrame(rows, "k int, w string").repartition(9)
    got = with_position(df, ["w", "k"]).collect()
    assert sorted(r.pos for r in got) == list(range(1, 501))
    by_pos = [(r.w, r.k) for r in sorted(got, key=lambda r: r.pos)]
    assert by_pos == sorted((w, k) for k, w in rows)


def test_top_k_and_row_at(spark):
    df = spark.createDataFrame([(i, i % 5) for i in range(100)], "id int, g int")
    top = top_k(df, [F.col("g").desc(), F.col("id")], 3).collect()
    assert [(r.id, r.rank) for r in top] == [(4, 1), (9, 2), (14, 3)]
    assert row_at(df, ["id"], 13).first().id == 12
    assert row_at(df, ["id"], 101).count() == 0


def test_nth_highest_compares_numbers_not_text(spark):
    df = spark.createDataFrame([(9,), (100,), (100,), (50,), (None,)], "v int")
    assert sorted(r.v for r in rel.rows_at_nth_highest(df, "v", 1).collect()) == [100, 100]
    assert [r.v for r in rel.rows_at_nth_highest(df, "v", 3).collect()] == [9]
    assert rel.rows_at_nth_highest(df, "v", 4).count() == 0


def test_extremes_duplicates_and_value_counts(spark):
    df = spark.createDataFrame([(1, "a"), (5, None), (1, "a"), (3, None), (5, "b")], "x int, s string")
    assert sorted(r.x for r in rel.rows_at_extremes(df, "x").collect()) == [1, 1, 5, 5]
    dup = {(r.x, r.s): r.n for r in rel.duplicate_keys(df, ["x", "s"]).collect()}
    assert dup == {(1, "a"): 2}
    vc = {r.s: r.n for r in rel.value_counts(df, "s").collect()}
    assert vc == {"a": 2, "b": 1, None: 0}


def test_describe_numeric_is_typed(spark):
    df = spark.createDataFrame([(1, 10, "x"), (3, None, "y")], "a long, b int, c string")
    got = {r.column_name: r for r in rel.describe_numeric(df).collect()}
    assert set(got) == {"a", "b"}
    assert got["a"].n == 2 and got["a"].mean == 2.0 and abs(got["a"].stddev - 2 ** 0.5) < 1e-12
    assert got["b"].n == 1 and got["b"].stddev is None and got["b"].max_value == 10.0


def test_assign_split_laws(spark):
    df = spark.range(20000).withColumn("x", F.col("id") % 97)
    a = rel.assign_split(df, [1, 1], 42).cache()
    assert a.count() == 20000
    share = a.where("part = 0").count() / 20000
    assert abs(share - 0.5) < 0.03
    b = rel.assign_split(df.repartition(7), [1, 1], 42)
    assert a.exceptAll(b).count() == 0
    parts = rel.split_rows(df, [0.7, 0.3], 1)
    assert parts[0].count() + parts[1].count() == 20000
    assert parts[0].intersect(parts[1]).count() == 0
    assert abs(parts[0].count() / 20000 - 0.7) < 0.03


def test_latest_by_key_overwrites_with_nulls_and_is_idempotent(spark):
    rows = [(1, "a", "f0", 1), (1, None, "f1", 5), (2, "b", "f0", 2), (2, "c", "f0", 9), (3, "d", "f1", 1)]
    df = spark.createDataFrame(rows, "k long, v string, f string, line int")
    once = upsert_by_key(None, df, ["k"], ["f", "line"])
    got = {r.k: r.v for r in once.collect()}
    assert got == {1: None, 2: "c", 3: "d"}
    twice = upsert_by_key(once, df, ["k"], ["f", "line"])
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_secondary_sort_numeric_and_empty_groups(spark):
    df = spark.createDataFrame([("x", 1, 100), ("x", 1, 9), ("x", 1, 9), ("y", 2, None)], "k string, y int, v int")
    got = {(r.k, r.y): r.vals for r in rel.secondary_sort(df, ["k", "y"], "v", "vals").collect()}
    assert got == {("x", 1): [9, 9, 100], ("y", 2): []}


def test_inner_join_prefixes_clashing_names(spark):
    left = spark.createDataFrame([(1, "t")], "id int, name string")
    right = spark.createDataFrame([(1, "s", datetime.date(2024, 1, 1))], "id int, name string, d date")
    out = rel.inner_join(left, right, [("id", "id")], "right_")
    assert out.columns == ["id", "name", "right_id", "right_name", "d"]
