"""Jobs over ``survey_responses``: seeded split and union, value counts,
repeated answers, age statistics, the n-th answer under an explicit order,
a sorted export and group counts."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.operators import relational as rel
from sparkworks.operators.ordering import row_at, with_position
from sparkworks.session import fresh_path
from sparkworks.sources import files
from sparkworks.sources.tables import read_table

# Column order of a survey answer.
SURVEY_COLUMNS = ("submitted_at", "age", "gender", "country", "state", "self_employed", "family_history",
                  "treatment", "work_interfere", "no_employees", "comments")


def _survey(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "survey_responses")


def split_union(spark: SparkSession, base_dir: str, weights=(1, 1), seed: int = 42) -> DataFrame:
    """Every answer in exactly one of two seeded pseudo-random parts, the
    parts unioned back with their part number.  One pass: the union of the
    parts is the tagged input."""
    tagged = rel.assign_split(_survey(spark, base_dir), list(weights), seed, "part", key=list(SURVEY_COLUMNS))
    return tagged.select("part", "submitted_at", "age", "gender", "country", "treatment")


def work_interfere_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-null answers per value of work_interfere; the null group shows 0."""
    return rel.value_counts(_survey(spark, base_dir), "work_interfere", "n")


WORK_INTERFERE_COUNTS_SQL = """
SELECT work_interfere, count(work_interfere)::BIGINT AS n FROM survey_responses GROUP BY work_interfere
"""


def repeated_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer keys (time, age, gender, country) found on two or more rows."""
    keys = ["submitted_at", "age", "gender", "country"]
    return rel.duplicate_keys(_survey(spark, base_dir).select(*keys), keys, "n")


REPEATED_ANSWERS_SQL = """
SELECT submitted_at, age, gender, country, count(*)::BIGINT AS n FROM survey_responses
GROUP BY submitted_at, age, gender, country HAVING count(*) > 1
"""


def age_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average, minimum and maximum stated age and the row count, with no cleaning."""
    s = rel.column_stats(_survey(spark, base_dir), "age")
    return s.select(F.col("avg").alias("avg_age"), F.col("min").alias("min_age"),
                    F.col("max").alias("max_age"), "n")


AGE_STATS_SQL = """
SELECT avg(age::DOUBLE) AS avg_age, min(age) AS min_age, max(age) AS max_age, count(*)::BIGINT AS n
FROM survey_responses
"""


def nth_row(spark: SparkSession, base_dir: str, n: int = 13) -> DataFrame:
    """The answer at 1-based position ``n`` when all columns are sorted
    ascending, nulls first."""
    order = [F.col(c).asc_nulls_first() for c in SURVEY_COLUMNS]
    return row_at(_survey(spark, base_dir), order, n).select(
        "submitted_at", "age", "gender", "country", "treatment")


NTH_ROW_SQL = """
SELECT submitted_at, age, gender, country, treatment FROM survey_responses
ORDER BY submitted_at NULLS FIRST, age NULLS FIRST, gender NULLS FIRST, country NULLS FIRST,
         state NULLS FIRST, self_employed NULLS FIRST, family_history NULLS FIRST, treatment NULLS FIRST,
         work_interfere NULLS FIRST, no_employees NULLS FIRST, comments NULLS FIRST
LIMIT 1 OFFSET 12
"""


def sorted_export(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Answers ordered by country, treatment and time, numbered, written as
    Parquet (failing if the path exists) and as headerless CSV; returned as
    read back from the Parquet output."""
    output = output or fresh_path(spark, "survey_sorted")
    # Ties in the three sort keys are broken by the remaining columns so that
    # positions are reproducible.
    keys = ("country", "treatment", "submitted_at", "age", "gender", "state", "self_employed",
            "family_history", "work_interfere", "no_employees", "comments")
    order = [F.col(c).asc_nulls_first() for c in keys]
    ranked = with_position(_survey(spark, base_dir), order).orderBy("pos").persist(StorageLevel.MEMORY_AND_DISK)
    files.write_parquet(ranked, f"{output}/parquet")
    files.write_csv(ranked, f"{output}/csv", header=False)
    ranked.unpersist()
    return spark.read.parquet(f"{output}/parquet").select("pos", "submitted_at", "age", "gender", "country", "treatment", "comments")


SORTED_EXPORT_SQL = """
SELECT row_number() OVER (ORDER BY country NULLS FIRST, treatment NULLS FIRST, submitted_at NULLS FIRST,
         age NULLS FIRST, gender NULLS FIRST, state NULLS FIRST, self_employed NULLS FIRST,
         family_history NULLS FIRST, work_interfere NULLS FIRST, no_employees NULLS FIRST,
         comments NULLS FIRST)::BIGINT AS pos, submitted_at, age, gender, country, treatment, comments
FROM survey_responses
"""


def treatment_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer count per country and treatment answer."""
    return _survey(spark, base_dir).groupBy("country", "treatment").agg(F.count(F.lit(1)).alias("n"))


TREATMENT_BY_COUNTRY_SQL = """
SELECT country, treatment, count(*)::BIGINT AS n FROM survey_responses GROUP BY country, treatment
"""


FACTORS = ("gender", "country", "state", "self_employed", "family_history", "work_interfere", "no_employees")


def treatment_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """How strongly each answer goes along with seeking treatment; a submission repeated in full counts once."""
    return rel.association(_survey(spark, base_dir).distinct(), list(FACTORS), "treatment")


TREATMENT_FACTORS_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM survey_responses),
a AS ({" UNION ALL ".join(f"SELECT '{q}' AS question, {q}::VARCHAR AS answer, treatment FROM s" for q in FACTORS)}),
k AS (SELECT * FROM a WHERE answer IS NOT NULL),
c AS (SELECT question, answer, treatment, count(*) AS o FROM k GROUP BY ALL),
r AS (SELECT question, answer, count(*) AS r FROM k GROUP BY ALL),
t AS (SELECT question, treatment, count(*) AS c FROM k GROUP BY ALL),
g AS (SELECT question, count(*) AS n FROM k GROUP BY question),
e AS (SELECT r.question, r * c / n AS e, coalesce(o, 0) AS o FROM r JOIN t USING (question) JOIN g USING (question)
      LEFT JOIN c ON c.question = r.question AND c.answer = r.answer AND c.treatment IS NOT DISTINCT FROM t.treatment),
x AS (SELECT question, sum((o - e) * (o - e) / e) AS chi2 FROM e GROUP BY question),
d AS (SELECT question, (SELECT count(*) FROM r WHERE r.question = g.question) - 1 AS i, (SELECT count(*) FROM t WHERE t.question = g.question) - 1 AS j, n FROM g)
SELECT question, n::BIGINT AS n, (i * j)::BIGINT AS df, CASE WHEN least(i, j) > 0 THEN chi2 ELSE 0 END AS chi2,
       CASE WHEN least(i, j) > 0 THEN sqrt(chi2 / (n * least(i, j))) END AS cramers_v
FROM d JOIN x USING (question)
"""
