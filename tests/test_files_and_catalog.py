import datetime
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T
from sparkworks.sources import catalog, files


def test_records_round_trip(spark, scratch):
    # Words with tabs, commas, parentheses and a carriage return.
    rows = [("a\tb", 3), ("x,(y)", 1), ("", 7), ("c\rd", 2)]
    df = spark.createDataFrame(rows, "word string, n long")
    files.write_lines(df, os.path.join(scratch, "tab"), files.tab_record("word", "n"))
    files.write_lines(df, os.path.join(scratch, "tup"), files.tuple_record("word", "n"))
    tab = files.parse_tab_records(files.read_lines(spark, os.path.join(scratch, "tab"), exact_newlines=True))
    tup = files.parse_tuple_records(files.read_lines(spark, os.path.join(scratch, "tup"), exact_newlines=True))
    assert sorted(map(tuple, tab.collect())) == sorted(rows)
    assert sorted(map(tuple, tup.collect())) == sorted(rows)


def test_single_file_output_keeps_order(spark, scratch):
    df = spark.range(1000).repartition(5).orderBy(F.col("id").desc())
    path = os.path.join(scratch, "one")
    files.write_lines(df, path, F.col("id").cast("string"), single_file=True)
    parts = [p for p in os.listdir(path) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(path, parts[0])) as fh:
        assert [int(x) for x in fh.read().split()] == list(range(999, -1, -1))


def test_csv_round_trips_keep_spaces_quotes_and_nulls(spark, scratch):
    rows = [(1, " lead", "a,b", None, datetime.datetime(2024, 1, 2, 3, 4, 5, 6)),
            (2, "q\"uote", "line\nbreak", "x", datetime.datetime(2023, 5, 6, 7, 8, 9, 123456))]
    df = spark.createDataFrame(rows, "id long, s string, t string, u string, ts timestamp_ntz")
    path = os.path.join(scratch, "csv")
    files.write_csv(df, path, header=False, timestamp_format="yyyy-MM-dd HH:mm:ss.SSSSSS")
    back = files.read_csv_positional(spark, path).orderBy("_c0").collect()
    assert [tuple(r) for r in back] == [
        ("1", " lead", "a,b", None, "2024-01-02 03:04:05.000006"),
        ("2", "q\"uote", "line\nbreak", "x", "2023-05-06 07:08:09.123456")]
    hpath = os.path.join(scratch, "hcsv")
    files.write_csv(df.drop("ts", "t"), hpath, header=True, null_value="?")
    inferred = files.read_csv_inferred(spark, hpath, null_value="?")
    assert dict(inferred.dtypes)["id"] == "int"
    assert inferred.orderBy("id").first().u is None


def test_nested_delimited_round_trip(spark):
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("pay", T.LongType()),
                           T.StructField("subs", T.ArrayType(T.StringType())),
                           T.StructField("addr", T.StructType([T.StructField("street", T.StringType()),
                                                               T.StructField("zip", T.IntegerType())])),
                           T.StructField("ded", T.MapType(T.StringType(), T.FloatType()))])
    rows = [("Ann", 10, ["b", "c"], ("1 Main", 123), {"tax": 0.5}), ("Bo", None, [], None, None),
            ("Cy", 3, ["x"], (None, None), {})]
    df = spark.createDataFrame(rows, schema)
    lines = df.select(files.nested_delimited_line(df, schema).alias("value"))
    back = {r.name: r for r in files.parse_nested_delimited(lines, schema).collect()}
    assert back["Ann"].subs == ["b", "c"] and back["Ann"].addr.zip == 123 and back["Ann"].ded == {"tax": 0.5}
    assert back["Bo"].pay is None and back["Bo"].subs == [] and back["Bo"].addr.street is None
    assert back["Cy"].addr.street is None and back["Cy"].addr.zip is None


def test_catalog_append_and_profile(spark, scratch):
    name = "stations_test_table"
    df = spark.createDataFrame([(1, "a", 1.5)], "id long, name string, x double")
    catalog.save_table(df, name, os.path.join(scratch, name))
    catalog.append_rows(spark, name, [(2, None, 2.5)])
    assert sorted(map(tuple, spark.table(name).collect())) == [(1, "a", 1.5), (2, None, 2.5)]
    prof = catalog.table_profile(spark, {"s": name}).first()
    assert (prof.table_name, prof.n_rows, prof.n_columns, prof.columns) == ("s", 2, 3, ["id", "name", "x"])
    assert prof.size_bytes > 0


def test_parse_records_by_position_and_arity(spark):
    lines = spark.createDataFrame([("1,a,x",), ("2,b",), ("3,c,y,z",)], "value string")
    got = files.parse_records(lines, ",", {"id": 0, "third": 2}, arity=3).collect()
    assert [tuple(r) for r in got] == [("1", "x")]
    loose = files.parse_records(lines, ",", {"id": 0, "third": 2}).orderBy("id").collect()
    assert [tuple(r) for r in loose] == [("1", "x"), ("2", None), ("3", "y")]


def test_sql_over_views_leaves_callers_views_alone(spark):
    mine = spark.createDataFrame([(9,)], "x int")
    mine.createOrReplaceTempView("t")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    out = catalog.sql_over_views(spark, "SELECT sum(x) AS s FROM {t}", t=df)
    assert out.first().s == 3
    assert spark.table("t").first().x == 9
