"""Catalog job: profile the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkworks.session import fresh_name
from sparkworks.sources import catalog
from sparkworks.sources.tables import SOURCE_TABLES, table_path


def table_profile(spark: SparkSession, base_dir: str, tables=SOURCE_TABLES) -> DataFrame:
    """Register each raw table in the catalog (over its files, no copy),
    compute and store its statistics, and report rows, columns and size."""
    names = {}
    for t in tables:
        name = fresh_name(t)
        catalog.register_parquet(spark, name, table_path(base_dir, t))
        names[t] = name
    profile = catalog.table_profile(spark, names).select("table_name", "n_rows", "n_columns", "columns")
    # The statistics are read by now; the files stay where they are.
    for name in names.values():
        catalog.forget_table(spark, name)
    return profile
