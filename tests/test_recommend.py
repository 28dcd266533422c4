import os
import random

import numpy as np
from pyspark.sql import functions as F

from sparkworks.operators.recommend import best_unrated, factor_model


def held_out_errors(spark, ratings):
    """Root mean squared errors on every seventh rating: of the model, and of each item's mean."""
    part = F.pmod(F.xxhash64("user", "item"), F.lit(7))
    train, test = ratings.where(part != 0), ratings.where(part == 0)
    users, items = factor_model(train)
    means = train.groupBy("item").agg(F.avg("rating").alias("mean"))
    factors = test.join(users, "user").join(items.withColumnRenamed("factors", "others"), "item").join(means, "item")
    rows = factors.select("rating", "factors", "others", "mean").collect()
    assert len(rows) > 100
    return (np.sqrt(np.mean([(np.dot(r.factors, r.others) - r.rating) ** 2 for r in rows])), np.sqrt(np.mean([(r["mean"] - r.rating) ** 2 for r in rows])))


def test_best_unrated_matches_brute_force(spark):
    draw = np.random.default_rng(2)
    u, v = draw.normal(size=(30, 4)).astype(np.float32), draw.normal(size=(23, 4)).astype(np.float32)
    rated = {(a, b) for a in range(29) for b in range(23) if draw.random() < 0.3} | {(28, b) for b in range(20)}
    users = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(u)], "user long, factors array<float>")
    items = spark.createDataFrame([(100 + i, i, x.tolist()) for i, x in enumerate(v)], "item long, place int, factors array<float>")
    ratings = spark.createDataFrame([(a, 100 + b, 1.0) for a, b in rated], "user long, item long, rating double")
    got = {}
    for r in best_unrated(users, items, ratings, 5, block_items=8).orderBy("user", "rank").collect():
        got.setdefault(r.user, []).append(r.item)
    for a in range(30):
        scores = sorted((-float(u[a] @ v[b]), 100 + b) for b in range(23) if (a, b) not in rated)
        assert got.get(a, []) == [item for _, item in scores[:5]]
