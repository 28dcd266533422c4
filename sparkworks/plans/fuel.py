"""Jobs over ``fuel_records``: totals per distributor and year, top and
bottom records, threshold filters, n-th highest volume, money parsing and
per-group sorted volume lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.functions.numbers import money
from sparkworks.operators import relational as rel
from sparkworks.operators.ordering import top_k, with_position
from sparkworks.sources.tables import read_table


def _fuel(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "fuel_records")


def out_by_distributor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total outgoing volume per distributor name as stored."""
    return _fuel(spark, base_dir).groupBy("distributer_name").agg(
        F.sum("vol_out").cast("bigint").alias("total_out"))


OUT_BY_DISTRIBUTOR_SQL = """
SELECT distributer_name, sum(vol_out)::BIGINT AS total_out FROM fuel_records GROUP BY distributer_name
"""

# Tie-breaking order of whole fuel records after the outgoing volume.
_RECORD_ORDER = ["distributer_id", "year", "vol_in", "distributer_name", "amt_in", "amt_out"]


def top_out(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k records with the largest outgoing volume (nulls excluded)."""
    f = _fuel(spark, base_dir).where(F.col("vol_out").isNotNull())
    order = [F.col("vol_out").desc()] + [F.col(c).asc_nulls_first() for c in _RECORD_ORDER]
    return top_k(f, order, k, "rank").select(F.col("rank").cast("int"), "distributer_id", "vol_out", "year")


TOP_OUT_SQL = """
SELECT rank::INTEGER AS rank, distributer_id, vol_out, year FROM (
  SELECT *, row_number() OVER (ORDER BY vol_out DESC, distributer_id ASC NULLS FIRST, year ASC NULLS FIRST,
         vol_in ASC NULLS FIRST, distributer_name ASC NULLS FIRST, amt_in ASC NULLS FIRST,
         amt_out ASC NULLS FIRST) AS rank
  FROM fuel_records WHERE vol_out IS NOT NULL)
WHERE rank <= 10
"""


def bottom_out(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k records with the smallest outgoing volume, nulls first."""
    order = [F.col("vol_out").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in _RECORD_ORDER]
    return top_k(_fuel(spark, base_dir), order, k, "rank").select(
        F.col("rank").cast("int"), "distributer_id", "vol_out", "year")


BOTTOM_OUT_SQL = """
SELECT rank::INTEGER AS rank, distributer_id, vol_out, year FROM (
  SELECT *, row_number() OVER (ORDER BY vol_out ASC NULLS FIRST, distributer_id ASC NULLS FIRST,
         year ASC NULLS FIRST, vol_in ASC NULLS FIRST, distributer_name ASC NULLS FIRST,
         amt_in ASC NULLS FIRST, amt_out ASC NULLS FIRST) AS rank
  FROM fuel_records)
WHERE rank <= 10
"""


def net_gain_over(spark: SparkSession, base_dir: str, threshold: int = 250) -> DataFrame:
    """Records whose incoming minus outgoing volume exceeds ``threshold``,
    numbered by distributor name, year, difference and id."""
    f = _fuel(spark, base_dir).select("distributer_id", "distributer_name", "year",
                                      (F.col("vol_in") - F.col("vol_out")).alias("diff"))
    kept = f.where(F.col("diff") > threshold)
    return with_position(kept, [F.col(c).asc_nulls_first() for c in
                                ("distributer_name", "year", "diff", "distributer_id")]) \
        .select("pos", "year", "distributer_name", "diff")


NET_GAIN_OVER_SQL = """
SELECT row_number() OVER (ORDER BY distributer_name ASC NULLS FIRST, year ASC NULLS FIRST,
                          diff ASC NULLS FIRST, distributer_id ASC NULLS FIRST)::BIGINT AS pos,
       year, distributer_name, diff
FROM (SELECT *, vol_in - vol_out AS diff FROM fuel_records) WHERE diff > 250
"""


def out_by_name_in_year(spark: SparkSession, base_dir: str, year: int = 2020) -> DataFrame:
    """Filter to one year, then total outgoing volume per distributor name."""
    return _fuel(spark, base_dir).where(F.col("year") == year).groupBy("distributer_name") \
        .agg(F.sum("vol_out").cast("bigint").alias("total_out"))


OUT_BY_NAME_IN_YEAR_SQL = """
SELECT distributer_name, sum(vol_out)::BIGINT AS total_out FROM fuel_records WHERE year = 2020
GROUP BY distributer_name
"""


def out_by_name_and_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total outgoing volume per distributor name and year."""
    return _fuel(spark, base_dir).groupBy("distributer_name", "year") \
        .agg(F.sum("vol_out").cast("bigint").alias("total_out"))


OUT_BY_NAME_AND_YEAR_SQL = """
SELECT distributer_name, year, sum(vol_out)::BIGINT AS total_out FROM fuel_records
GROUP BY distributer_name, year
"""


def amounts_as_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Money text of each record read as numbers beside the original text."""
    f = _fuel(spark, base_dir)
    return f.select("distributer_id", "year", "amt_in", "amt_out",
                    money("amt_in").alias("in_value"), money("amt_out").alias("out_value"))


AMOUNTS_AS_NUMBERS_SQL = r"""
SELECT distributer_id, year, amt_in, amt_out,
       TRY_CAST(NULLIF(trim(replace(regexp_replace(amt_in, '^\$', ''), ',', '')), '') AS DOUBLE) AS in_value,
       TRY_CAST(NULLIF(trim(replace(regexp_replace(amt_out, '^\$', ''), ',', '')), '') AS DOUBLE) AS out_value
FROM fuel_records
"""


def second_highest_out(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """Records holding the n-th largest distinct outgoing volume."""
    f = _fuel(spark, base_dir).select("distributer_id", "distributer_name", "vol_out", "year")
    return rel.rows_at_nth_highest(f, "vol_out", n)


SECOND_HIGHEST_OUT_SQL = """
SELECT distributer_id, distributer_name, vol_out, year FROM fuel_records
WHERE vol_out = (SELECT DISTINCT vol_out FROM fuel_records WHERE vol_out IS NOT NULL
                 ORDER BY vol_out DESC LIMIT 1 OFFSET 1)
"""


def volume_secondary_sort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outgoing volumes of each (distributor id, year), ascending."""
    return rel.secondary_sort(_fuel(spark, base_dir), ["distributer_id", "year"], "vol_out", "vols")


VOLUME_SECONDARY_SORT_SQL = """
SELECT distributer_id, year,
       coalesce(list_sort(list(vol_out) FILTER (WHERE vol_out IS NOT NULL)), []::INTEGER[]) AS vols
FROM fuel_records GROUP BY distributer_id, year
"""
