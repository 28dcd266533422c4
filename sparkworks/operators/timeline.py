"""Running states along time for keys of any size.

Events are sorted by key and time and cut into blocks of about equal size.
Each block is worked on by itself, and a small row a block carries its result
on to the next, so one key with most of the events uses many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkworks.operators.ordering import with_position

#: Events of one key that one task works on.
BLOCK_EVENTS = 1_000_000


def _in_blocks(events: DataFrame, order: list[str | Column], block_events: int) -> DataFrame:
    return with_position(events, order, "at_row").withColumn("block", F.floor(F.col("at_row") / block_events))


def running_extremes(events: DataFrame, block_events: int = BLOCK_EVENTS) -> DataFrame:
    """How low and high the running sum of ``change`` goes for each ``key`` of
    ``events`` (key, at, change): ``key, low, high, low_at, net``.

    The sum starts at 0, which counts for both extremes.  Changes at the same
    moment count together.  ``low_at`` is the first moment of the lowest sum,
    null where that is the 0 at the start."""
    moments = _in_blocks(events.groupBy("key", "at").agg(F.sum("change").alias("change")), ["key", "at"], block_events)
    level = F.sum("change").over(Window.partitionBy("key", "block").orderBy("at"))
    blocks = (moments.withColumn("level", level).groupBy("key", "block")
              .agg(F.sum("change").alias("net"), F.max("level").alias("high"), F.min(F.struct("level", "at")).alias("low")))
    before = F.coalesce(F.sum("net").over(Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    keys = (blocks.withColumn("before", before).groupBy("key")
            .agg(F.min(F.struct((F.col("before") + F.col("low.level")).alias("level"), "low.at")).alias("low"), F.max(F.col("before") + F.col("high")).alias("high"), F.sum("net").alias("net")))
    zero = F.lit(0).cast("long")
    return keys.select("key", F.least("low.level", zero).alias("low"), F.greatest("high", zero).alias("high"),
                       F.when(F.col("low.level") < 0, F.col("low.at")).alias("low_at"), "net")


def last_before(probes: DataFrame, events: DataFrame, block_events: int = BLOCK_EVENTS) -> DataFrame:
    """Each row of ``probes`` (key, at, tie, probe) with ``found``, the
    ``event`` of the last of ``events`` (key, at, tie, event) before it, or null.

    Rows of a key are in order of ``at``, then ``tie``; an event equal to a
    probe in both is not before it.  ``event`` is never null."""
    rows = probes.unionByName(events, allowMissingColumns=True)
    laid = _in_blocks(rows, ["key", "at", "tie", F.asc_nulls_first("event")], block_events)
    last = F.last("event", ignorenulls=True)
    latest = F.max_by("event", F.when(F.col("event").isNotNull(), F.col("at_row")))
    # A block without an event passes on what came before it.
    borders = (laid.groupBy("key", "block").agg(latest.alias("event"))
               .select("key", "block", last.over(Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier")))
    here = last.over(Window.partitionBy("key", "block").orderBy("at_row"))
    return (laid.withColumn("here", here).where("event is null").join(borders, ["key", "block"], "left")
            .select("key", "at", "probe", F.coalesce("here", "earlier").alias("found")))
