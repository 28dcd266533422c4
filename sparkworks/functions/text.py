"""Scalar text functions: sentence prefix, literal replacement and JSON
field extraction."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_sentence(text: str | Column) -> Column:
    """The longest prefix without a full stop (U+002E): the whole text when it
    has none, the empty string when it starts with one."""
    return F.substring_index(_col(text), ".", 1)


def replace_literal(text: str | Column, search: str, replacement: str) -> Column:
    """Replace every non-overlapping occurrence of ``search``, left to right,
    matched exactly and case-sensitively."""
    return F.replace(_col(text), F.lit(search), F.lit(replacement))


def replace_pattern(text: str | Column, pattern: str, replacement: str) -> Column:
    """Replace every match of the Java regular expression ``pattern``."""
    return F.regexp_replace(_col(text), pattern, replacement)


def parsed_json(raw: str | Column) -> Column:
    """The record parsed as a variant; null when it is not one complete,
    well-formed JSON document.  An object that repeats a key counts as
    malformed, unless the session allows it (see :func:`with_parsed_json`).

    The parser stops after the first document, so the record also has to be
    valid as the only element of a list and as the value of a field: text
    after the document breaks one or the other."""
    c = _col(raw)
    alone = [F.try_parse_json(F.concat(F.lit(a), c, F.lit(b))).isNotNull() for a, b in (("[", "]"), ('{"r":', "}"))]
    return F.when(alone[0] & alone[1], F.try_parse_json(c))


@contextmanager
def last_of_repeated_keys(spark: SparkSession) -> Iterator[None]:
    """JSON that is parsed in plans built meanwhile keeps the last value of a
    repeated key; the session's own setting comes back afterwards."""
    before = spark.conf.get(REPEATED_KEYS)
    spark.conf.set(REPEATED_KEYS, "true")
    try:
        yield
    finally:
        spark.conf.set(REPEATED_KEYS, before)


def with_parsed_json(df: DataFrame, raw: str, name: str) -> DataFrame:
    """``df`` with the variant ``name`` parsed from column ``raw``; a key
    repeated within an object takes its last value."""
    with last_of_repeated_keys(df.sparkSession):
        return df.withColumn(name, parsed_json(raw))


def json_string_field(raw: str | Column, field: str, parsed: Column | None = None) -> Column:
    """The decoded string held by top-level key ``field`` of a JSON object.

    Null when the record is malformed or truncated, is not an object, lacks
    the key, or holds a non-string value (number, null, object, ...) there.
    ``parsed`` may pass an already parsed variant of ``raw``.
    """
    v = parsed if parsed is not None else parsed_json(raw)
    path = f"$.{field}"
    is_object = F.startswith(F.schema_of_variant(v), F.lit("OBJECT"))
    is_string = F.schema_of_variant(F.variant_get(v, path, "variant")) == F.lit("STRING")
    return F.when(is_object & is_string, F.try_variant_get(v, path, "string"))


def json_integer(parsed: Column, path: str) -> Column:
    """The integer at ``path`` of a parsed record; null where there is none,
    or a number with a fraction, or one beyond 64 bits."""
    whole = F.schema_of_variant(F.try_variant_get(parsed, path, "variant")) == F.lit("BIGINT")
    return F.when(whole, F.try_variant_get(parsed, path, "bigint"))


def contains_any(text: str | Column, keywords: list[str]) -> Column:
    """True when the lower-cased text contains any lower-cased keyword."""
    lowered = F.lower(_col(text))
    cond = F.lit(False)
    for kw in keywords:
        cond = cond | F.contains(lowered, F.lit(kw.lower()))
    return cond
