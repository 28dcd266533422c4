"""Recommendations from a factor model of ratings.

A rating is expected to be the overall mean, plus what the user and the item
usually add to it, plus the match of their factors.  All of that is one dot
product, so items are scored in blocks against users where these lie: no pair
of user and item is ever a row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkworks.operators.ordering import with_position
from sparkworks.session import checkpoint_root, materialize

#: Items that are scored at once; their factors are a few megabytes, which every task gets.
BLOCK_ITEMS = 50_000
#: Users that are scored at once.
BLOCK_USERS = 128
#: Ratings' worth of doubt that a user's or an item's own mean says anything.
DAMPING = 40


def factor_model(ratings: DataFrame, rank: int = 8, regularization: float = 0.5, iterations: int = 10, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Learn from ``ratings`` (user, item, rating; each pair once).

    Returns ``(users, items)`` with their ``factors``; the dot product of two
    is the expected rating.  Items also have ``place``, a number from 0."""
    checkpoint_root(ratings.sparkSession)
    ratings = materialize(ratings.select("user", "item", F.col("rating").cast("double").alias("rating")))
    mean = ratings.select(F.avg("rating")).scalar()
    items = ratings.groupBy("item").agg((F.sum(F.col("rating") - mean) / (F.count(F.lit(1)) + DAMPING)).alias("item_bias"))
    # The trainer takes 32-bit ids, so both sides are numbered.
    items = materialize(with_position(items, ["item"], "place").withColumn("place", (F.col("place") - 1).cast("int")))
    rest = ratings.join(items, "item").withColumn("rest", F.col("rating") - mean - F.col("item_bias"))
    users = rest.groupBy("user").agg((F.sum("rest") / (F.count(F.lit(1)) + DAMPING)).alias("user_bias"))
    users = materialize(with_position(users, ["user"], "number").withColumn("number", F.col("number").cast("int")))
    left = rest.join(users, "user").select("number", "place", (F.col("rest") - F.col("user_bias")).cast("float").alias("left"))
    model = ALS(rank=rank, regParam=regularization, maxIter=iterations, seed=seed, userCol="number", itemCol="place", ratingCol="left").fit(left)

    def with_factors(side: DataFrame, key: str, factors: DataFrame, first, second) -> DataFrame:
        return side.join(factors.withColumnRenamed("id", key), key).withColumn("factors", F.concat(F.array(first.cast("float"), second.cast("float")), "features"))

    one = F.lit(1.0)
    return (with_factors(users, "number", model.userFactors, F.col("user_bias") + mean, one).select("user", "factors"),
            with_factors(items, "place", model.itemFactors, one, F.col("item_bias")).select("item", "place", "factors"))


def best_unrated(users: DataFrame, items: DataFrame, ratings: DataFrame, k: int = 10, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``user, rank, item, expected``: each user's ``k`` items with the highest
    expected rating among those that they haven't rated, or all if there are
    fewer.  ``users`` and ``items`` are as :func:`factor_model` returns them."""
    items = materialize(items)
    rated = ratings.join(items.select("item", "place"), "item").groupBy("user").agg(F.collect_set("place").alias("rated"))
    users = materialize(users.join(rated, "user", "left"))
    schema = "user long, item long, expected double"
    found = None
    for start in range(0, items.count(), block_items):
        block = items.where(F.col("place").between(start, start + block_items - 1)).select("item", "place", "factors").toArrow()
        order = np.argsort(block["place"].to_numpy())
        ids, factors = block["item"].to_numpy()[order], np.array(block["factors"].to_pylist(), np.float32)[order]
        shared = users.sparkSession.sparkContext.broadcast((start, ids, factors))

        def score(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            start, ids, factors = shared.value
            for batch in batches:
                for at in range(0, batch.num_rows, BLOCK_USERS):
                    part = batch.slice(at, BLOCK_USERS)
                    expected = np.array(part["factors"].to_pylist(), np.float32) @ factors.T
                    for row, places in enumerate(part["rated"]):
                        if places.is_valid:
                            places = places.values.to_numpy() - start
                            expected[row, places[(places >= 0) & (places < len(ids))]] = -np.inf
                    top = np.argpartition(-expected, min(k, len(ids)) - 1, axis=1)[:, :k]
                    values = np.take_along_axis(expected, top, 1)
                    row, column = np.nonzero(np.isfinite(values))
                    yield pa.RecordBatch.from_arrays([part["user"].take(pa.array(row)), pa.array(ids[top[row, column]]), pa.array(values[row, column].astype(float))],
                                                     names=["user", "item", "expected"])

        scored = users.select("user", "factors", "rated").mapInArrow(score, schema)
        found = scored if found is None else found.unionByName(scored)
    if found is None:
        found = users.sparkSession.createDataFrame([], schema)
    rank = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("expected"), "item"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("user", "rank", "item", "expected")
