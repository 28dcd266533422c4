"""Global order without funnelling rows through one task.

``with_position`` numbers rows 1..n under a total order.  Spark's
``row_number()`` over an unpartitioned window moves every row into a single
partition; here the sort stays range-partitioned and only one small row per
partition (its row count) is combined into offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkworks.session import materialize


def with_position(df: DataFrame, order: Sequence[str | Column], name: str = "pos") -> DataFrame:
    """Add ``name``: the 1-based position of each row when ``df`` is sorted by
    ``order``.  Rows that tie in ``order`` get consecutive positions in an
    unspecified order.

    The sorted rows are checkpointed once so that the partition counts and
    the rows they number come from the same evaluation.
    """
    ordered = (df.orderBy(*order)
               .withColumn("_sw_part", F.spark_partition_id())
               .withColumn("_sw_id", F.monotonically_increasing_id()))
    ordered = materialize(ordered)
    # One row per partition: bounded by the partition count, so it is broadcast.
    offsets = (ordered.groupBy("_sw_part")
               .agg(F.count(F.lit(1)).alias("_sw_n"), F.min("_sw_id").alias("_sw_first"))
               .withColumn("_sw_before",
                           F.coalesce(F.sum("_sw_n").over(
                               Window.orderBy("_sw_part").rowsBetween(Window.unboundedPreceding, -1)),
                               F.lit(0))))
    return (ordered.join(F.broadcast(offsets.select("_sw_part", "_sw_first", "_sw_before")), "_sw_part")
            .withColumn(name, (F.col("_sw_before") + F.col("_sw_id") - F.col("_sw_first") + 1).cast("bigint"))
            .drop("_sw_part", "_sw_id", "_sw_first", "_sw_before"))


def top_k(df: DataFrame, order: Sequence[str | Column], k: int, rank: str | None = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` (a total order is the caller's
    duty), numbered 1..k in ``rank``.  Planned as a partial top-k per
    partition followed by a merge of at most k rows from each."""
    head = df.orderBy(*order).limit(k)
    if rank is None:
        return head
    # The window sees at most k rows, so its single partition is bounded.
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def row_at(df: DataFrame, order: Sequence[str | Column], position: int) -> DataFrame:
    """The row at 1-based ``position`` under ``order``; empty when there are
    fewer rows."""
    if position < 1:
        raise ValueError("position is 1-based")
    return df.orderBy(*order).offset(position - 1).limit(1)


def sort_rows(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Total order, range-partitioned so that it stays parallel."""
    return df.orderBy(*order)
