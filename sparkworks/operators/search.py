"""Ranked full-text search of stored texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: How soon repeats of a word stop counting, and how much long texts are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def search_words(text: str | Column) -> Column:
    """Maximal runs of Unicode letters and decimal digits, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0), F.lower)


def best_matches(texts: DataFrame, queries: list[str], key: str = "id", k: int = 10) -> DataFrame:
    """The ``k`` texts that best match each query, by Okapi BM25.

    ``texts`` needs ``key`` and text.  Returns query, rank, ``key``, score
    (6 decimals) and text; ties go to the smaller key.  A word repeated in a
    query counts once; texts without any of its words are left out.

    All texts are read once to count words and once to score them.  Only the
    queries' own words are counted, within each row, so nothing of the size of
    the corpus is shuffled."""
    spark = texts.sparkSession
    asked = (spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
             .select("query", F.array_distinct(search_words("query")).alias("words")).collect())
    vocabulary = sorted({w for q in asked for w in q.words})
    if not vocabulary:
        return texts.select(F.lit("").alias("query"), F.lit(0).alias("rank"), key, F.lit(0.0).alias("score"), "text").where("false")

    words = search_words("text")
    counts = F.array(*[F.size("words") - F.size(F.array_remove("words", w)) for w in vocabulary])
    counted = texts.select(key, "text", words.alias("words")).select(key, "text", F.size("words").alias("length"), counts.alias("counts"))
    totals = counted.agg(F.count(F.lit(1)).alias("n"), F.avg("length").alias("mean"),
                         *[F.count_if(F.col("counts")[i] > 0).alias(f"w{i}") for i in range(len(vocabulary))]).first()

    def score(query) -> Column:
        total = F.lit(0.0)
        for word in query.words:
            i = vocabulary.index(word)
            held, times = totals[f"w{i}"], F.col("counts")[i]
            rarity = F.log(F.lit(1 + (totals.n - held + 0.5) / (held + 0.5)))
            damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(totals.mean or 1.0))
            total = total + rarity * (SATURATION + 1) * times / (times + damping)
        return F.round(total, 6)

    found = counted.where(F.exists("counts", lambda n: n > 0))
    scored = found.select(key, "text", F.inline(F.array(*[F.struct(F.lit(q.query).alias("query"), score(q).alias("score")) for q in asked]))).where("score > 0")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), key))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "rank", key, "score", "text")
