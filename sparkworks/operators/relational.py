"""Relational building blocks that are more than one Spark call: n-th
highest and extreme rows, duplicate keys, value counts, typed numeric
summaries, keyed random splits, suffixing joins, secondary sort and
keyed latest-record selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def rows_at_nth_highest(df: DataFrame, col: str, n: int = 2) -> DataFrame:
    """All rows whose ``col`` equals the n-th largest distinct non-null value
    (compared as the column's type); empty when there are fewer values.

    The distinct values are reduced to the top n by a partial top-k, and the
    chosen value reaches the scan as a scalar subquery."""
    if n < 1:
        raise ValueError("n is 1-based")
    nth = (df.select(col).where(F.col(col).isNotNull()).distinct()
           .orderBy(F.col(col).desc()).offset(n - 1).limit(1))
    return df.where(F.col(col) == nth.scalar())


def rows_at_extremes(df: DataFrame, col: str) -> DataFrame:
    """All rows holding the minimum or the maximum of ``col``; both come from
    one aggregation pass."""
    stats = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    return df.where((F.col(col) == stats.select("lo").scalar()) | (F.col(col) == stats.select("hi").scalar()))


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "n") -> DataFrame:
    """Keys that occur more than once, with their row counts.  Null key parts
    compare equal, as in GROUP BY."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def value_counts(df: DataFrame, col: str, count_col: str = "n") -> DataFrame:
    """``count(col)`` per value of ``col``: the null group reports 0."""
    return df.groupBy(col).agg(F.count(F.col(col)).alias(count_col))


def column_stats(df: DataFrame, col: str) -> DataFrame:
    """Average (as double), minimum, maximum and row count in one pass."""
    return df.agg(F.avg(F.col(col).cast("double")).alias("avg"), F.min(col).alias("min"),
                  F.max(col).alias("max"), F.count(F.lit(1)).alias("n"))


def integer_columns(df: DataFrame) -> list[str]:
    """Top-level columns of an integer type, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, INTEGER_TYPES)]


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Typed summary, one row per column: ``column_name, n, mean, stddev
    (sample; null below two values), min_value, max_value``.  One
    aggregation pass over all columns, reshaped with ``inline``."""
    cols = list(cols) if cols is not None else integer_columns(df)
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__sd"), F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"),
                              F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("stddev"),
                              F.col(f"{c}__min").alias("min_value"), F.col(f"{c}__max").alias("max_value"))
                     for c in cols])
    return wide.select(F.inline(rows))


def assign_split(df: DataFrame, weights: Sequence[float], seed: int, part_col: str = "part",
                 key: Sequence[str] | None = None) -> DataFrame:
    """Tag each row with a part 0..len(weights)-1, chosen pseudo-randomly with
    probabilities proportional to ``weights``.

    The draw is a hash of the seed and the row's ``key`` columns (all columns
    by default), so the split is repeatable for the same seed and input
    whatever the partitioning, unlike ``randomSplit``.  Identical rows share
    a part."""
    total = float(sum(weights))
    if total <= 0 or any(w < 0 for w in weights):
        raise ValueError("weights must be non-negative with a positive sum")
    key_cols = [F.col(f"`{c}`") for c in (key or df.columns)]
    u = (F.pmod(F.xxhash64(F.lit(seed), *key_cols), F.lit(1 << 53)).cast("double") / float(1 << 53))
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    part = F.lit(len(weights) - 1)
    for i in reversed(range(len(bounds))):
        part = F.when(u < bounds[i], F.lit(i)).otherwise(part)
    return df.withColumn(part_col, part.cast("int"))


def split_rows(df: DataFrame, weights: Sequence[float], seed: int,
               key: Sequence[str] | None = None) -> list[DataFrame]:
    """Disjoint, complete parts of ``df`` (see :func:`assign_split`)."""
    tagged = assign_split(df, weights, seed, "_sw_part", key)
    return [tagged.where(F.col("_sw_part") == i).drop("_sw_part") for i in range(len(weights))]


def inner_join(left: DataFrame, right: DataFrame, on: Sequence[tuple[str, str]],
               right_prefix: str = "right_") -> DataFrame:
    """Equi-join keeping every column of both sides; right-side names that
    clash with left-side names get ``right_prefix``.  The algorithm is left
    to the planner (broadcast when the optimizer has a size estimate under
    its threshold, sort-merge otherwise)."""
    clashes = set(left.columns)
    r = right.select(*[F.col(f"`{c}`").alias(right_prefix + c if c in clashes else c) for c in right.columns])
    rename = {c: (right_prefix + c if c in clashes else c) for c in right.columns}
    cond = None
    for lk, rk in on:
        term = left[lk] == r[rename[rk]]
        cond = term if cond is None else cond & term
    return left.join(r, cond, "inner")


def secondary_sort(df: DataFrame, keys: Sequence[str], value: str, out: str = "values") -> DataFrame:
    """Each group's non-null values as one ascending list, duplicates kept; an
    all-null group gives an empty list.  The list is the result, so a group
    must fit one row."""
    return df.groupBy(*keys).agg(F.array_sort(F.collect_list(F.col(value))).alias(out))


def latest_by_key(df: DataFrame, key: Sequence[str], order: Sequence[str],
                  drop_order: bool = True) -> DataFrame:
    """Keep, for each key, the whole row that is last under ``order``
    (later rows overwrite earlier ones, nulls included).

    A ``max_by`` aggregation: partial results are combined on each
    partition before the shuffle, so a hot key is reduced early."""
    value_cols = [c for c in df.columns if c not in key]
    rec = F.struct(*[F.col(f"`{c}`") for c in value_cols])
    ordering = F.struct(*[F.col(f"`{c}`") for c in order])
    latest = df.groupBy(*key).agg(F.max_by(rec, ordering).alias("_sw_rec"))
    out = latest.select(*key, "_sw_rec.*")
    if drop_order:
        out = out.drop(*order)
    return out.select(*[c for c in df.columns if c in out.columns])


def pack_struct(cols: Sequence[str], name: str) -> Column:
    """Columns combined into one struct column, fields named after them."""
    return F.struct(*[F.col(c) for c in cols]).alias(name)


def pack_array(cols: Sequence[str], name: str) -> Column:
    """Columns of one type combined into one array column, in order."""
    return F.array(*[F.col(c) for c in cols]).alias(name)


def secondary_sort_rows(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The same order as :func:`secondary_sort` without building lists: rows
    hash-partitioned by the keys and sorted within each partition by keys and
    value, for groups too large for one row.  Spills like any sort."""
    return df.repartition(*keys).sortWithinPartitions(*keys, value)


def common_elements(a: str | Column, b: str | Column) -> Column:
    """Sorted set of the values present in both lists."""
    ca = F.col(a) if isinstance(a, str) else a
    cb = F.col(b) if isinstance(b, str) else b
    return F.array_sort(F.array_intersect(ca, cb))


def association(rows: DataFrame, questions: list[str], outcome: str) -> DataFrame:
    """How strongly each column of ``questions`` goes along with ``outcome``.

    Returns question, n (rows with an answer), df, chi2 (Pearson's statistic
    of answers by outcomes, uncorrected) and cramers_v, which runs from 0 to 1
    and is null with fewer than two answers or outcomes.  A null outcome is an
    outcome of its own; answers are compared exactly.

    Rows are counted once into cells; the tables' margins come from those."""
    answers = F.array(*[F.struct(F.lit(q).alias("question"), F.col(q).cast("string").alias("answer")) for q in questions])
    cells = (rows.select(F.col(outcome).alias("outcome"), F.inline(answers))
             .groupBy("question", "answer", "outcome").agg(F.count(F.lit(1)).alias("cell")).where("answer is not null"))
    by_answer = cells.groupBy("question", "answer").agg(F.sum("cell").alias("row_total"), F.collect_list(F.struct("outcome", "cell")).alias("cells"))
    by_outcome = (cells.groupBy("question", "outcome").agg(F.sum("cell").alias("column_total"))
                  .select("question", F.col("outcome").alias("to"), "column_total"))
    answered = by_answer.groupBy("question").agg(F.sum("row_total").alias("n"), F.count(F.lit(1)).alias("answers"))
    # Differences are taken between whole numbers, so that independent answers give exactly 0.  An empty cell adds what was expected of it.
    expected = F.col("row_total") * F.col("column_total")
    apart = (F.col("cell") * F.col("n") - expected).cast("double")
    parts = (by_answer.select("question", "row_total", F.inline("cells")).join(by_outcome, ["question"]).where(F.col("outcome").eqNullSafe(F.col("to")))
             .join(answered.select("question", "n"), "question")
             .groupBy("question").agg((F.sum(apart * apart / expected / F.col("n")) + (F.first("n") * F.first("n") - F.sum(expected)) / F.first("n")).alias("distance")))
    outcomes = by_outcome.groupBy("question").agg(F.count(F.lit(1)).alias("outcomes"))
    least = F.least("answers", "outcomes") - 1
    names = rows.sparkSession.createDataFrame([(q,) for q in questions], "question string")
    found = names.join(answered, "question", "left").join(outcomes, "question", "left").join(parts, "question", "left")
    chi2 = F.when(least > 0, F.col("distance")).otherwise(0.0)
    return found.select("question", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                        F.when(least > 0, (F.col("answers") - 1) * (F.col("outcomes") - 1)).otherwise(0).cast("long").alias("df"),
                        chi2.alias("chi2"), F.when(least > 0, F.least(F.sqrt(chi2 / (F.col("n") * least)), F.lit(1.0))).alias("cramers_v"))
