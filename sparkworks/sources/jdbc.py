"""Transfers between DataFrames and relational database tables over JDBC.

Reads are split into parallel range queries on a numeric column, so a
large table is not pulled through one connection.  Exports append; with a
key they first drop rows whose key is already in the database table, so
exporting the same rows twice leaves the table unchanged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.sources import catalog, files


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
               partition_column: str | None = None, num_partitions: int = 8) -> DataFrame:
    """Read a database table.  With ``partition_column`` the read is split
    into ``num_partitions`` range queries between the column's minimum and
    maximum (found with one small query)."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
        properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions, properties=props)


def export_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                 key: Sequence[str] | None = None, column_types: str | None = None) -> None:
    """Append ``df`` to a database table, creating it when missing.  With
    ``key``, rows whose key already exists there are not written again."""
    props = dict(properties or {})
    if column_types:
        props["createTableColumnTypes"] = column_types
    out = df
    if key and table_exists(df.sparkSession, url, table, properties):
        existing = df.sparkSession.read.jdbc(url, table, properties=dict(properties or {})).select(*key)
        out = df.join(existing, list(key), "left_anti")
    out.write.jdbc(url, table, mode="append", properties=props)


def table_exists(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> bool:
    """Whether the database answers a schema-only query on ``table``."""
    try:
        spark.read.jdbc(url, f"(SELECT * FROM {table} WHERE 1 = 0) probe", properties=dict(properties or {})).schema
    except Exception:
        return False
    return True


def table_to_files(spark: SparkSession, url: str, table: str, path: str, sep: str = ",",
                   properties: dict[str, str] | None = None, partition_column: str | None = None) -> DataFrame:
    """Copy a database table to delimited text files (no header, nulls as
    empty fields); returns the rows read."""
    rows = read_table(spark, url, table, properties, partition_column)
    rows.write.mode("errorifexists").option("sep", sep).option("escape", '"') \
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path)
    return rows


def table_to_warehouse(spark: SparkSession, url: str, table: str, target: str, path: str | None = None,
                       properties: dict[str, str] | None = None, partition_column: str | None = None,
                       mode: str = "errorifexists") -> DataFrame:
    """Copy a database table into a warehouse table, failing when the target
    exists (or appending with ``mode='append'``)."""
    rows = read_table(spark, url, table, properties, partition_column)
    catalog.save_table(rows, target, path, mode=mode)
    return spark.table(target)


def files_to_table(spark: SparkSession, path: str, schema, url: str, table: str, sep: str = ",",
                   properties: dict[str, str] | None = None, key: Sequence[str] | None = None) -> None:
    """Append delimited text files, read under ``schema``, to a database table."""
    export_table(files.read_delimited(spark, path, schema, sep=sep), url, table, properties, key)


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(c) for c in cols])
