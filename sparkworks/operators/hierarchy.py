"""Totals over everyone below each node of a hierarchy, loops included.

Each node has at most one parent.  Instead of walking up step by step, every
round doubles the distance that a node sees, so an organisation twenty levels
deep takes five rounds, and no round holds a list of anyone's superiors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.session import materialize


def loop_heads(links: DataFrame) -> DataFrame:
    """``id, head`` of every node on a loop of ``links`` (id, parent): the
    smallest id of its loop.  Both columns are non-null, ids are unique."""
    hops, n_before = links.select("id", F.col("parent").alias("up")), -1
    while True:  # where so many steps end; when doubling them ends nowhere else, only loops are left
        ends = hops.select(F.col("up").alias("id")).distinct()
        n = ends.count()
        if n in (0, n_before):
            break
        n_before = n
        hops = materialize(hops.join(hops.select(F.col("id").alias("up"), F.col("up").alias("further")), "up").select("id", F.col("further").alias("up")))
    ring = materialize(links.join(ends, "id").select("id", F.col("parent").alias("up"), F.col("id").alias("head")))
    while n:
        ahead = ring.select(F.col("id").alias("up"), F.col("up").alias("further"), F.col("head").alias("other"))
        ring = materialize(ring.join(ahead, "up").select("id", F.col("further").alias("up"), F.least("head", "other").alias("head"), (F.col("other") < F.col("head")).alias("moved")))
        if ring.where("moved").isEmpty():
            break
    return ring.select("id", "head")


def totals_below(nodes: DataFrame) -> DataFrame:
    """For each of ``nodes`` (id, parent, value) with another node below it:
    ``id, direct, total, value_below``.

    ``direct`` counts the nodes whose parent it is, ``total`` those at any
    depth, and ``value_below`` is the sum of their values; the node itself is
    left out.  On a loop everyone is below everyone, and so is all that hangs
    on the loop.  A parent that is null, unknown or the node itself is none."""
    nodes = materialize(nodes.select("id", "parent", "value"))
    links = materialize(nodes.where("parent != id").join(nodes.select(F.col("id").alias("parent")), "parent").select("id", "parent"))
    heads = materialize(loop_heads(links))
    groups = nodes.join(heads, "id", "left").select("id", F.coalesce("head", "id").alias("group"), "value")
    above = links.join(heads, "id", "left_anti").join(heads.select(F.col("id").alias("parent"), "head"), "parent", "left") \
        .select(F.col("id").alias("group"), F.coalesce("head", "parent").alias("up"))
    sums = groups.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("sum")).join(above, "group", "left")
    while True:  # n and sum cover all nodes less than 2**round steps below; up is that many steps above
        sums = materialize(sums.select("group", "up", "n", "sum"))
        if sums.where("up is not null").isEmpty():
            break
        below = sums.where("up is not null").groupBy(F.col("up").alias("group")).agg(F.sum("n").alias("more"), F.sum("sum").alias("more_sum"))
        ahead = sums.where("up is not null").select(F.col("group").alias("up"), F.col("up").alias("further"))
        sums = (sums.join(below, "group", "left").join(ahead, "up", "left")
                .select("group", F.col("further").alias("up"), (F.col("n") + F.coalesce("more", F.lit(0))).alias("n"),
                        F.when(F.col("more_sum").isNull(), F.col("sum")).otherwise(F.coalesce("sum", F.lit(0)) + F.col("more_sum")).alias("sum")))
    direct = links.groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("direct"))
    return (direct.join(groups, "id").join(sums, "group")
            .select("id", "direct", (F.col("n") - 1).alias("total"), (F.coalesce("sum", F.lit(0)) - F.coalesce("value", F.lit(0))).alias("value_below")))
