"""Learned jobs over ``census``: typed summaries, a category index, the
feature table with its high-income label, classifiers trained on a seeded
70:30 split, k-means, and elastic-net linear and logistic regression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.operators import ml
from sparkworks.operators import relational as rel
from sparkworks.sources.tables import read_table

# Feature columns of the classifiers, in vector order.
FEATURES = ("age", "education_num", "capital_gain", "capital_loss", "hours_per_week")
# Unscaled integer columns clustered by k-means, in vector order.
CLUSTER_FEATURES = ("age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week")


def _census(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "census")


def high_income(income: str = "income"):
    """1.0 when the income text, without surrounding spaces and one trailing
    full stop, is ``>50K``; otherwise 0.0."""
    cleaned = F.regexp_replace(F.trim(F.col(income)), r"\.$", "")
    return F.when(cleaned == ">50K", 1.0).otherwise(0.0)


def describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of every integer
    column, chosen by type."""
    return rel.describe_numeric(_census(spark, base_dir))


DESCRIBE_SQL = """
WITH s AS (
  SELECT 'age' AS column_name, count(age) AS n, avg(age) AS mean, stddev_samp(age) AS stddev,
         min(age)::DOUBLE AS min_value, max(age)::DOUBLE AS max_value FROM census
  UNION ALL SELECT 'fnlwgt', count(fnlwgt), avg(fnlwgt), stddev_samp(fnlwgt), min(fnlwgt), max(fnlwgt) FROM census
  UNION ALL SELECT 'education_num', count(education_num), avg(education_num), stddev_samp(education_num),
                   min(education_num), max(education_num) FROM census
  UNION ALL SELECT 'capital_gain', count(capital_gain), avg(capital_gain), stddev_samp(capital_gain),
                   min(capital_gain), max(capital_gain) FROM census
  UNION ALL SELECT 'capital_loss', count(capital_loss), avg(capital_loss), stddev_samp(capital_loss),
                   min(capital_loss), max(capital_loss) FROM census
  UNION ALL SELECT 'hours_per_week', count(hours_per_week), avg(hours_per_week), stddev_samp(hours_per_week),
                   min(hours_per_week), max(hours_per_week) FROM census)
SELECT column_name, n::BIGINT AS n, mean::DOUBLE AS mean, stddev::DOUBLE AS stddev,
       min_value::DOUBLE AS min_value, max_value::DOUBLE AS max_value FROM s
"""


def label_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occupation categories with their row counts and indexes (most
    frequent first, equal counts by value)."""
    return ml.index_labels(_census(spark, base_dir), "occupation")


LABEL_INDEX_SQL = """
SELECT occupation, n, (row_number() OVER (ORDER BY n DESC, occupation) - 1)::DOUBLE AS index
FROM (SELECT occupation, count(*)::BIGINT AS n FROM census GROUP BY occupation)
"""


def feature_table(spark: SparkSession, base_dir: str, keep=()) -> DataFrame:
    """Feature vectors (as ``pyspark.ml`` vectors) and the high-income label."""
    census = _census(spark, base_dir)
    return ml.assemble_features(census.withColumn("label", high_income()), FEATURES, keep=("label", *keep))


def features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table with the vector shown as an array of doubles."""
    return feature_table(spark, base_dir).select(ml.as_array("features"), "label")


FEATURES_SQL = r"""
SELECT [age::DOUBLE, education_num::DOUBLE, capital_gain::DOUBLE, capital_loss::DOUBLE,
        hours_per_week::DOUBLE] AS features,
       CASE WHEN regexp_replace(trim(income), '\.$', '') = '>50K' THEN 1.0 ELSE 0.0 END::DOUBLE AS label
FROM census
"""


def _split(spark, base_dir, seed: int = 42):
    """Seeded 70:30 split of the feature table.  The draw hashes every census
    column, so it does not depend on partitioning."""
    census = _census(spark, base_dir)
    tagged = rel.assign_split(census.withColumn("label", high_income()), [0.7, 0.3], seed, "_part",
                              key=census.columns)
    table = ml.assemble_features(tagged, FEATURES, keep=("label", "_part"))
    train = table.where(F.col("_part") == 0).select("features", "label")
    test = table.where(F.col("_part") == 1).select("features", "label")
    return train, test


def naive_bayes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multinomial naive Bayes (smoothing 1) on the 70% part, scored on the 30%."""
    train, test = _split(spark, base_dir)
    pred = ml.naive_bayes(train, test, 1.0)
    return pred.select(ml.as_array("features"), "label", "prediction", ml.as_array("probability"))


def decision_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gini decision tree (depth 5, 32 bins) on the 70% part, scored on the 30%."""
    train, test = _split(spark, base_dir)
    return ml.decision_tree(train, test).select(ml.as_array("features"), "label", "prediction")


def random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """20-tree gini forest (depth 5) on the 70% part, scored on the 30%."""
    train, test = _split(spark, base_dir)
    return ml.random_forest(train, test).select(ml.as_array("features"), "label", "prediction")


def threshold_rule_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of predicting high income from
    ``education_num >= 13``."""
    census = _census(spark, base_dir)
    pred = census.select(high_income().alias("label"),
                         F.when(F.col("education_num") >= 13, 1.0).otherwise(0.0).alias("prediction"))
    return ml.classification_metrics(pred)


THRESHOLD_RULE_METRICS_SQL = r"""
WITH p AS (SELECT CASE WHEN regexp_replace(trim(income), '\.$', '') = '>50K' THEN 1.0 ELSE 0.0 END AS l,
                  CASE WHEN education_num >= 13 THEN 1.0 ELSE 0.0 END AS p FROM census),
k AS (SELECT l AS k FROM p UNION SELECT p FROM p),
c AS (SELECT k.k, (SELECT count(*) FROM p WHERE l = k.k) AS actual,
             (SELECT count(*) FROM p WHERE p = k.k) AS predicted,
             (SELECT count(*) FROM p WHERE l = k.k AND p = k.k) AS tp FROM k),
f AS (SELECT *, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS pr,
                CASE WHEN actual > 0 THEN tp / actual ELSE 0 END AS rc FROM c)
SELECT (sum(tp) / sum(actual))::DOUBLE AS accuracy,
       (sum(actual * CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END) / sum(actual))::DOUBLE
       AS weighted_f1
FROM f
"""


def kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two clusters of the unscaled integer columns (seed 1, 20 rounds)."""
    table = ml.assemble_features(_census(spark, base_dir), CLUSTER_FEATURES)
    _, out = ml.kmeans(table, k=2, seed=1, max_iter=20)
    return out.select(ml.as_array("features"), "cluster", "center")


def _regression_table(spark, base_dir) -> DataFrame:
    census = _census(spark, base_dir).withColumn("label", F.col("hours_per_week").cast("double"))
    return ml.assemble_features(census, ("age", "education_num"), keep=("label",))


def linear_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Elastic-net regression of weekly hours on age and education years."""
    model = ml.linear_regression(_regression_table(spark, base_dir))
    return spark.range(1).select(
        F.array(*[F.lit(float(x)) for x in model.coefficients]).alias("coefficients"),
        F.lit(float(model.intercept)).alias("intercept"),
        F.lit(int(model.summary.totalIterations)).cast("int").alias("n_iter"))


def regression_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training RMSE, R², row count and objective history of that regression."""
    data = _regression_table(spark, base_dir)
    return ml.regression_summary(ml.linear_regression(data), data)


def logistic_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Elastic-net logistic regression of high income on the feature table."""
    model = ml.logistic_regression(feature_table(spark, base_dir))
    return spark.range(1).select(
        F.array(*[F.lit(float(x)) for x in model.coefficients]).alias("coefficients"),
        F.lit(float(model.intercept)).alias("intercept"),
        F.lit(int(model.summary.totalIterations)).cast("int").alias("n_iter"))
