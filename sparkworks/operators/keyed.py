"""Keyed tables loaded in batches, where a later record for a key replaces
the earlier one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.operators.ordering import with_position
from sparkworks.operators.relational import latest_by_key


def upsert_by_key(target: DataFrame | None, batch: DataFrame, key: Sequence[str],
                  version: Sequence[str]) -> DataFrame:
    """Apply ``batch`` to the keyed table ``target``.

    Both carry ``version`` columns that order records (for a file load: the
    file name, then the line number).  For every key the record with the
    greatest version wins and replaces the whole earlier record, nulls
    included.  Applying the same batch again leaves the table unchanged,
    because the surviving versions do not change."""
    rows = batch if target is None else target.unionByName(batch)
    return latest_by_key(rows, key, version, drop_order=False)


def record_versions(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Every version of each key's record: ``key, version, from_<order>,
    to_<order>`` and the other columns.

    Records follow each other by the columns of ``order``.  The first opens
    version 1, and one that differs from the record just before it in any
    other column (nulls being equal) opens the next; ``to_`` columns say what
    opened the next version and are null for the latest.

    Neighbours are found by their places in one global order, so a key with
    very many records is spread over many tasks."""
    content = [c for c in rows.columns if c not in (key, *order)]
    placed = with_position(rows.select(key, *order, F.struct(*content).alias("record")), [key, *order], "at")
    before = placed.select((F.col("at") + 1).alias("at"), F.col(key).alias("key_before"), F.col("record").alias("record_before"))
    same = F.col(key).eqNullSafe(F.col("key_before")) & F.col("record").eqNullSafe(F.col("record_before")) & F.col("key_before").isNotNull()
    opened = with_position(placed.join(before, "at", "left").where(~same).select(key, *order, "record"), [key, *order], "at")
    after = opened.select((F.col("at") - 1).alias("at"), F.col(key).alias("key_after"), F.struct(*order).alias("next"))
    first = opened.groupBy(F.col(key).alias("first_of")).agg(F.min("at").alias("first"))
    following = F.when(F.col(key) == F.col("key_after"), F.col("next"))
    return (opened.join(after, "at", "left").join(first, F.col(key) == F.col("first_of"))
            .select(key, (F.col("at") - F.col("first") + 1).cast("int").alias("version"), *[F.col(c).alias(f"from_{c}") for c in order],
                    *[following[c].alias(f"to_{c}") for c in order], "record.*"))
