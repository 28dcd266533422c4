"""Compare a Spark result with a DuckDB statement over the same tables."""

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("stations", "trips", "text_lines", "posts", "movies", "ratings", "fuel_records",
          "employee_loads", "survey_responses", "census", "matrix_cells", "friend_lists")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def duck_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.sql(sql).fetchall(), [d[0] for d in con.sql(sql).description]


def assert_same(df, base_dir: str, sql: str):
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    want, cols = duck_rows(base_dir, sql)
    want = [tuple(_norm(x) for x in r) for r in want]
    assert df.columns == cols, (df.columns, cols)
    cg, cw = Counter(got), Counter(want)
    missing = list((cw - cg).elements())[:5]
    extra = list((cg - cw).elements())[:5]
    assert cg == cw, f"rows differ: {len(got)} vs {len(want)}; missing {missing}; extra {extra}"
