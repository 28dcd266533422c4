"""Reading numbers held as text, never failing on bad input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(text: str | Column) -> Column:
    """Text read as a ``bigint`` when it is digits with an optional sign and
    surrounding spaces; null otherwise (empty, words, ZIP+4, decimals, or
    out of range)."""
    t = _col(text)
    return F.when(t.rlike(r"^ *[+-]?[0-9]+ *\z"), F.trim(t).try_cast("bigint"))


def money(text: str | Column) -> Column:
    """Money text as a double: one leading ``$`` and every ``,`` thousands
    separator removed; null when what remains is not a number."""
    cleaned = F.regexp_replace(F.regexp_replace(_col(text), r"^\$", ""), ",", "")
    return F.when(cleaned.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"),
                  cleaned.try_cast("double"))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from one ``timestamp_ntz`` to another as a decimal, the same in
    every session time zone."""
    return (_col(end) - _col(start)).cast("interval second").cast("decimal(20,6)")


def stated_time(text: str | Column) -> Column:
    """A time such as ``Sat Feb 17 00:23:41 +0000 2024`` as a
    ``timestamp_ntz`` in UTC, whatever the session's time zone; null where the
    text is no such time."""
    without_day = F.regexp_extract(_col(text), r"^[A-Za-z]{3} (.*)$", 1)
    micros = F.unix_micros(F.try_to_timestamp(without_day, F.lit("MMM d HH:mm:ss Z yyyy")))
    none = F.lit(0)
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(none, none, none, (micros / 1000000).cast("decimal(18,6)"))
