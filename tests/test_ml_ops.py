import math

import numpy as np
from pyspark.sql import functions as F

from sparkworks.operators import ml


def frame(spark, x, y):
    rows = [(float(label), *map(float, feats)) for feats, label in zip(x, y)]
    cols = [f"f{i}" for i in range(x.shape[1])]
    df = spark.createDataFrame(rows, "label double, " + ", ".join(f"{c} double" for c in cols))
    return ml.assemble_features(df, cols, keep=("label",)), cols


def test_naive_bayes_matches_closed_form(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(0, 6, size=(200, 3)).astype(float)
    y = (x[:, 0] + rng.integers(0, 3, 200) > 4).astype(float)
    df, _ = frame(spark, x, y)
    pred = ml.naive_bayes(df, df, 1.0).select(ml.as_array("features"), "label", "prediction",
                                               ml.as_array("probability")).collect()
    prior = np.array([(np.sum(y == c) + 1.0) / (len(y) + 2.0) for c in (0, 1)])
    theta = np.array([(x[y == c].sum(0) + 1.0) / (x[y == c].sum() + 3.0) for c in (0, 1)])
    for r in pred:
        logp = np.log(prior) + np.array(r.features) @ np.log(theta).T
        p = np.exp(logp - logp.max())
        p /= p.sum()
        assert np.allclose(r.probability, p, atol=1e-9)
        assert r.prediction == float(np.argmax(r.probability))


def test_trees_learn_a_separable_rule(spark):
    rng = np.random.default_rng(2)
    x = rng.uniform(0, 10, size=(400, 2))
    y = (x[:, 0] > 5).astype(float)
    df, _ = frame(spark, x, y)
    for fit in (ml.decision_tree, ml.random_forest):
        out = fit(df, df)
        acc = out.where(F.col("label") == F.col("prediction")).count() / 400
        assert acc > 0.97
        same = out.groupBy(ml.as_array("features")).agg(F.countDistinct("prediction").alias("k"))
        assert same.where("k > 1").count() == 0


def test_kmeans_recovers_planted_clusters(spark):
    rng = np.random.default_rng(3)
    x = np.vstack([rng.normal(0, 0.5, (100, 2)), rng.normal(10, 0.5, (100, 2))])
    df, _ = frame(spark, x, np.zeros(200))
    _, out = ml.kmeans(df, k=2, seed=1)
    rows = out.select(ml.as_array("features"), "cluster", "center").collect()
    groups = {}
    for i, r in enumerate(rows):
        groups.setdefault(r.cluster, set()).add(i < 100)
    assert all(len(v) == 1 for v in groups.values()) and len(groups) == 2
    for r in rows:
        d = [np.linalg.norm(np.array(r.features) - np.array(c)) for c in {tuple(q.center) for q in rows}]
        assert np.linalg.norm(np.array(r.features) - np.array(r.center)) <= min(d) + 1e-9


def test_linear_regression_one_feature_closed_form(spark):
    rng = np.random.default_rng(4)
    xs = rng.uniform(0, 10, 300)
    ys = 3.0 * xs + 2.0 + rng.normal(0, 1, 300)
    df, _ = frame(spark, xs.reshape(-1, 1), ys)
    model = ml.linear_regression(df, max_iter=100)
    r = np.corrcoef(xs, ys)[0, 1]
    lam, alpha = 0.3 / ys.std(), 0.8
    slope = np.sign(r) * max(abs(r) - lam * alpha, 0) / (1 + lam * (1 - alpha)) * ys.std() / xs.std()
    assert abs(model.coefficients[0] - slope) < 1e-3
    assert abs(model.intercept - (ys.mean() - slope * xs.mean())) < 1e-2
    summary = ml.regression_summary(model, df).first()
    pred = model.coefficients[0] * xs + model.intercept
    assert abs(summary.rmse - math.sqrt(np.mean((ys - pred) ** 2))) < 1e-6
    assert abs(summary.r2 - (1 - np.sum((ys - pred) ** 2) / np.sum((ys - ys.mean()) ** 2))) < 1e-6
    assert summary.n == 300 and len(summary.objective_history) >= 1


def test_logistic_regression_beats_the_constant_model(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(0, 1, (500, 3))
    y = (x[:, 0] + 0.5 * x[:, 1] + rng.normal(0, 0.5, 500) > 0).astype(float)
    df, _ = frame(spark, x, y)
    model = ml.logistic_regression(df)
    sd = x.std(0, ddof=1)

    def objective(w, b):
        z = x @ w + b
        loss = np.mean(np.log1p(np.exp(-np.abs(z))) + np.maximum(z, 0) - y * z)
        ws = w * sd
        return loss + 0.3 * (0.8 * np.abs(ws).sum() + 0.2 / 2 * (ws ** 2).sum())

    p = y.mean()
    assert objective(np.array(model.coefficients), model.intercept) <= objective(np.zeros(3), math.log(p / (1 - p))) + 1e-9


def test_classification_metrics_match_definition(spark):
    pairs = [(1.0, 1.0)] * 5 + [(1.0, 0.0)] * 3 + [(0.0, 0.0)] * 7 + [(0.0, 1.0)] * 2 + [(2.0, 0.0)] * 2
    df = spark.createDataFrame(pairs, "label double, prediction double")
    got = ml.classification_metrics(df).first()
    labels = sorted({p[0] for p in pairs})
    n = len(pairs)
    f1s = 0.0
    for c in labels:
        tp = sum(1 for a, b in pairs if a == c and b == c)
        pp = sum(1 for _, b in pairs if b == c)
        ap = sum(1 for a, _ in pairs if a == c)
        prec = tp / pp if pp else 0.0
        rec = tp / ap if ap else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        f1s += ap / n * f1
    assert abs(got.accuracy - sum(a == b for a, b in pairs) / n) < 1e-12
    assert abs(got.weighted_f1 - f1s) < 1e-12


def test_index_labels_orders_by_frequency_then_value(spark):
    values = ["b", "b", "a", "a", "c", "c", "c", "", None, None, None, None]
    df = spark.createDataFrame([(v,) for v in values], "kind string")
    got = {r["kind"]: (r["n"], r["index"]) for r in ml.index_labels(df, "kind").collect()}
    assert got == {"c": (3, 0.0), "a": (2, 1.0), "b": (2, 2.0), "": (1, 3.0), None: (4, 4.0)}
