"""Machine learning with ``pyspark.ml``: label indexing, feature vectors,
naive Bayes, trees, forests, k-means, linear and logistic regression, and
classification metrics computed as one DataFrame aggregation.

Fits run distributed; only the fitted model (coefficients, centres,
trees) lives on the driver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression, NaiveBayes,
                                       RandomForestClassifier)
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkworks.operators.ordering import with_position


def index_labels(df: DataFrame, col: str, out: str = "index") -> DataFrame:
    """Each value of ``col`` with its number of rows ``n`` and its index from
    0: most frequent first, equal counts in ascending order of the value, a
    null after all others."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return (with_position(counts, [F.col(col).isNull(), F.desc("n"), F.asc(col)], out)
            .withColumn(out, (F.col(out) - 1).cast("double")))


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features",
                      keep: Sequence[str | Column] = ()) -> DataFrame:
    """Numeric columns as one ``double`` vector; a null is an error."""
    casted = df.select(*keep, *[F.col(c).cast("double").alias(c) for c in cols])
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(casted)


def as_array(col: str) -> Column:
    return vector_to_array(F.col(col)).alias(col)


def naive_bayes(train: DataFrame, test: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Multinomial naive Bayes fitted on ``train`` and applied to ``test``;
    features must not be negative."""
    model = NaiveBayes(modelType="multinomial", smoothing=smoothing).fit(train)
    return model.transform(test)


def decision_tree(train: DataFrame, test: DataFrame, max_depth: int = 5, max_bins: int = 32,
                  seed: int = 42) -> DataFrame:
    model = DecisionTreeClassifier(impurity="gini", maxDepth=max_depth, maxBins=max_bins, seed=seed).fit(train)
    return model.transform(test)


def random_forest(train: DataFrame, test: DataFrame, trees: int = 20, max_depth: int = 5,
                  seed: int = 42) -> DataFrame:
    model = RandomForestClassifier(numTrees=trees, maxDepth=max_depth, impurity="gini", seed=seed).fit(train)
    return model.transform(test)


def classification_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Accuracy and label-weighted F1 in one row.

    Built from the (label, prediction) confusion counts, so the work is one
    partial aggregation; F1 of a class is 0 when its precision and recall
    are both 0."""
    cm = pred.groupBy(F.col(label).alias("l"), F.col(prediction).alias("p")).agg(F.count(F.lit(1)).alias("c"))
    per_label = cm.groupBy(F.col("l").alias("k")).agg(F.sum("c").alias("actual"),
                                                     F.sum(F.when(F.col("l") == F.col("p"), F.col("c"))).alias("tp"))
    per_pred = cm.groupBy(F.col("p").alias("k")).agg(F.sum("c").alias("predicted"))
    classes = per_label.join(per_pred, "k", "full").na.fill(0, ["actual", "tp", "predicted"])
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    recall = F.when(F.col("actual") > 0, F.col("tp") / F.col("actual")).otherwise(0.0)
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    scored = classes.select("actual", "tp", f1.alias("f1"))
    total = F.sum("actual")
    return scored.agg((F.sum("tp") / total).cast("double").alias("accuracy"),
                      (F.sum(F.col("actual") * F.col("f1")) / total).cast("double").alias("weighted_f1"))


def kmeans(df: DataFrame, k: int = 2, seed: int = 1, max_iter: int = 20, features: str = "features"):
    """k-means (k-means|| start, Euclidean) returning ``(model, df with
    cluster and the centre of its cluster)``."""
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol=features, predictionCol="cluster").fit(df)
    centers = model.clusterCenters()
    center = F.lit(None).cast("array<double>")
    for i, c in enumerate(centers):
        center = F.when(F.col("cluster") == i, F.array(*[F.lit(float(x)) for x in c])).otherwise(center)
    out = model.transform(df).withColumn("cluster", F.col("cluster").cast("int")).withColumn("center", center)
    return model, out


def linear_regression(df: DataFrame, max_iter: int = 10, reg: float = 0.3, elastic_net: float = 0.8):
    """Elastic-net linear regression with standardised features and a
    fitted intercept."""
    return LinearRegression(maxIter=max_iter, regParam=reg, elasticNetParam=elastic_net,
                            standardization=True, fitIntercept=True).fit(df)


def logistic_regression(df: DataFrame, max_iter: int = 10, reg: float = 0.3, elastic_net: float = 0.8):
    """Binary elastic-net logistic regression with standardised features."""
    return LogisticRegression(maxIter=max_iter, regParam=reg, elasticNetParam=elastic_net, family="binomial",
                              standardization=True, fitIntercept=True).fit(df)


def regression_summary(model, data: DataFrame, label: str = "label") -> DataFrame:
    """RMSE, R² and row count recomputed from the model's predictions in one
    aggregation, beside the fit's objective history.  R² is null where the
    label is constant."""
    pred = model.transform(data)
    resid = F.col(label) - F.col("prediction")
    stats = pred.agg(F.count(F.lit(1)).alias("n"), F.sum(resid * resid).alias("sse"),
                     F.var_pop(F.col(label)).alias("var"))
    history = [float(x) for x in model.summary.objectiveHistory]
    return stats.select(F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
                        (F.lit(1.0) - F.try_divide("sse", F.col("var") * F.col("n"))).alias("r2"),
                        F.col("n").cast("bigint").alias("n"),
                        F.array(*[F.lit(x) for x in history]).cast("array<double>").alias("objective_history"))
