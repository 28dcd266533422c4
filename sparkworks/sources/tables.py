"""Loading the named Parquet tables that the jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw tables of the bike-share, text, post, movie, fuel, employee,
# survey, census, matrix and friendship jobs.
SOURCE_TABLES = (
    "stations", "trips", "text_lines", "posts", "movies", "ratings",
    "fuel_records", "employee_loads", "survey_responses", "census",
    "matrix_cells", "friend_lists",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))
