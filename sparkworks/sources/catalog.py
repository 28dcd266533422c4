"""Warehouse tables: create with a declared schema, save, append literal or
loaded rows, compute statistics and profile tables."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def save_table(df: DataFrame, name: str, path: str | None = None, mode: str = "errorifexists") -> None:
    """Save ``df`` as a Parquet warehouse table; with ``path`` the data lives
    there (an external table)."""
    w = df.write.mode(mode).format("parquet")
    if path:
        w = w.option("path", path)
    w.saveAsTable(_check_name(name))


def create_table(spark: SparkSession, name: str, schema: T.StructType, path: str | None = None) -> None:
    """Create an empty Parquet table with a declared schema, once."""
    spark.catalog.createTable(_check_name(name), path=path, source="parquet", schema=schema)


def append(df: DataFrame, name: str) -> None:
    """Append rows into an existing table by column position, keeping the
    table's schema (values are cast to the table's types)."""
    target = df.sparkSession.table(_check_name(name)).schema
    aligned = df.select(*[F.col(f"`{src}`").cast(dst.dataType).alias(dst.name)
                          for src, dst in zip(df.columns, target.fields)])
    aligned.write.insertInto(name)


def append_rows(spark: SparkSession, name: str, rows: Sequence[tuple]) -> None:
    """Insert literal rows into an existing table, typed by its schema."""
    schema = spark.table(_check_name(name)).schema
    spark.createDataFrame(list(rows), schema=schema).write.insertInto(name)


def analyze(spark: SparkSession, name: str) -> None:
    """Compute and store row and size statistics of a table."""
    spark.sql(f"ANALYZE TABLE {_check_name(name)} COMPUTE STATISTICS")


def stored_statistics(spark: SparkSession, name: str) -> DataFrame:
    """The statistics stored for a table: ``size_bytes`` and ``n_rows``
    (null before :func:`analyze`)."""
    desc = spark.sql(f"DESCRIBE TABLE EXTENDED {_check_name(name)}").where(F.col("col_name") == "Statistics")
    text = F.col("data_type")
    return desc.select(F.regexp_extract(text, r"([0-9]+) bytes", 1).try_cast("bigint").alias("size_bytes"),
                       F.regexp_extract(text, r"([0-9]+) rows", 1).try_cast("bigint").alias("n_rows"))


def sql_over_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run ``sql`` with each keyword DataFrame available as a view.  The SQL
    names a view as ``{name}``; views are registered under unique names so
    that a caller's own views are never replaced."""
    names = {}
    for key, df in tables.items():
        view = f"{_check_name(key)}_{uuid.uuid4().hex[:12]}"
        df.createOrReplaceTempView(view)
        names[key] = view
    return spark.sql(sql.format(**names))


def register_parquet(spark: SparkSession, name: str, path: str) -> None:
    """Catalog table over existing Parquet data, without copying it."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_check_name(name)} USING parquet LOCATION '{path}'")


def forget_table(spark: SparkSession, name: str) -> None:
    """Take a table made by :func:`register_parquet` out of the catalog; its
    files stay."""
    spark.sql(f"DROP TABLE {_check_name(name)}")


def table_profile(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Row count, column count, stored size and column list of each table.

    ``tables`` maps a reported name to a catalog table.  Statistics are
    computed and stored in the catalog; the row count and size shown are
    the stored ones.  Columns come from the schema (metadata only)."""
    parts = []
    for shown, name in tables.items():
        analyze(spark, name)
        cols = spark.table(name).columns
        stats = stored_statistics(spark, name)
        parts.append(stats.select(
            F.lit(shown).alias("table_name"), F.col("n_rows"), F.lit(len(cols)).alias("n_columns"),
            F.array(*[F.lit(c) for c in cols]).alias("columns"), F.col("size_bytes")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
