"""Sparse matrix product over cell tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Cells of one inner index that meet in one block, on either side.
BLOCK_CELLS = 1_000


def meeting_cells(a: DataFrame, b: DataFrame, block_cells: int = BLOCK_CELLS) -> DataFrame:
    """``i, k, av, bv`` for all cells ``A[i, j]`` and ``B[j, k]`` that share an
    inner index ``j``.

    The cells of an inner index are cut into blocks of about ``block_cells``
    on both sides, and each pair of blocks is a join key of its own.  A dense
    index is thereby spread over many tasks, each cell being copied once for
    every block that it meets."""
    left = a.select(F.col("i"), F.col("j"), F.col("v").cast("double").alias("av"))
    right = b.select(F.col("i").alias("j"), F.col("j").alias("k"), F.col("v").cast("double").alias("bv"))
    blocks = (left.groupBy("j").agg(F.ceil(F.count(F.lit(1)) / block_cells).alias("a_blocks"))
              .join(right.groupBy("j").agg(F.ceil(F.count(F.lit(1)) / block_cells).alias("b_blocks")), "j"))

    def dealt(side: DataFrame, own: str, other: str, key: str) -> DataFrame:
        return (side.join(blocks, "j")
                .withColumn(own, F.pmod(F.xxhash64(key), f"{own}s"))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1)))
                .drop("a_blocks", "b_blocks"))

    return (dealt(left, "a_block", "b_block", "i").join(dealt(right, "b_block", "a_block", "k"), ["j", "a_block", "b_block"])
            .select("i", "k", "av", "bv"))


def sparse_matmul(a: DataFrame, b: DataFrame, block_cells: int = BLOCK_CELLS) -> DataFrame:
    """``C[i, k] = sum_j A[i, j] * B[j, k]`` over cells ``(i, j, v)``.

    Missing cells are 0 and there are no size limits.  The product is one
    join on the inner index followed by a partially aggregated sum per
    output cell, in double precision; cells whose sum is exactly 0 are
    dropped.  Dense inner indexes are spread over many tasks."""
    return (meeting_cells(a, b, block_cells).groupBy("i", "k").agg(F.sum(F.col("av") * F.col("bv")).alias("v"))
            .where(F.col("v") != 0.0))


def split_tagged_cells(cells: DataFrame, left_tag: str = "m"):
    """Split a tagged cell table into (A, B): ``tag = left_tag`` marks A and
    any other tag marks B.  Repeated identical cells count once."""
    unique = cells.dropDuplicates(["tag", "i", "j"])
    return (unique.where(F.col("tag") == left_tag).select("i", "j", "v"),
            unique.where(F.col("tag") != left_tag).select("i", "j", "v"))
