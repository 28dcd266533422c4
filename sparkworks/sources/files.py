"""File readers and writers: text lines, key/value records, CSV in its
header, positional and inferred forms, typed delimited text, nested
delimited text and mixed JSON / CSV document sets.

Writers never overwrite: they fail when the target exists, as a data team
expects from an export.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NEWLINE = "\n"


# ---------------------------------------------------------------- text lines

def read_lines(spark: SparkSession, path: str | Sequence[str], exact_newlines: bool = False,
               recursive: bool = False) -> DataFrame:
    """One row (``value``) per line of every file under ``path``.

    By default LF, CR and CRLF all end a line.  With ``exact_newlines`` only
    LF does, which round-trips lines written by :func:`write_lines`."""
    reader = spark.read
    if exact_newlines:
        reader = reader.option("lineSep", NEWLINE)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.text(path if isinstance(path, str) else list(path))


def relative_path(folder: str) -> Column:
    """Path of the file a row was read from, relative to ``folder`` (from the
    ``_metadata.file_path`` column of file sources)."""
    root = folder.rstrip("/")
    if "://" in root:
        root = root.split("://", 1)[1]
        root = root[root.index("/"):] if "/" in root else ""
    elif root.startswith("file:"):
        root = root[len("file:"):]
    pattern = r"^.*?\Q" + root + r"\E/(.*)$"
    # The path is URI-encoded, which leaves '+' as is; URL decoding would
    # turn it into a space, so it is escaped first.
    decoded = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.regexp_extract(decoded, pattern, 1)


def write_lines(df: DataFrame, path: str, line: Column, single_file: bool = False) -> None:
    """Write one text line per row, built by the expression ``line``.

    ``single_file`` funnels the output through one writer while keeping the
    row order of ``df`` (for outputs that must be one ordered file)."""
    out = df.select(line.alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.option("lineSep", NEWLINE).mode("errorifexists").text(path)


def tab_record(key: str, value: str) -> Column:
    """``key<TAB>value``, the classic MapReduce text output."""
    return F.concat_ws("\t", F.col(key), F.col(value).cast("string"))


def tuple_record(key: str, value: str) -> Column:
    """``(key,value)``, the text form of a pair."""
    return F.concat(F.lit("("), F.col(key), F.lit(","), F.col(value).cast("string"), F.lit(")"))


def csv_record(*cols: str) -> Column:
    """Comma-joined fields, no quoting."""
    return F.concat_ws(",", *[F.col(c).cast("string") for c in cols])


def set_record(a: str, b: str, items: str) -> Column:
    """``a,b => i1,i2,...`` for a pair and the set it maps to."""
    return F.concat(F.col(a).cast("string"), F.lit(","), F.col(b).cast("string"), F.lit(" => "),
                    F.array_join(F.col(items).cast("array<string>"), ","))


def parse_tab_records(lines: DataFrame, key: str = "word", value: str = "n") -> DataFrame:
    """Inverse of :func:`tab_record` for a long value; the key may hold tabs."""
    m = r"^(?s)(.*)\t(-?[0-9]+)$"
    return lines.select(F.regexp_extract("value", m, 1).alias(key),
                        F.regexp_extract("value", m, 2).cast("bigint").alias(value))


def parse_tuple_records(lines: DataFrame, key: str = "word", value: str = "n") -> DataFrame:
    """Inverse of :func:`tuple_record` for a long value; the key may hold
    commas and parentheses."""
    m = r"^(?s)\((.*),(-?[0-9]+)\)$"
    return lines.select(F.regexp_extract("value", m, 1).alias(key),
                        F.regexp_extract("value", m, 2).cast("bigint").alias(value))


def parse_set_records(lines: DataFrame) -> DataFrame:
    """Inverse of :func:`set_record` for integer ids: ``a, b, common``."""
    m = r"^(-?[0-9]+),(-?[0-9]+) => (.*)$"
    items = F.regexp_extract("value", m, 3)
    return lines.select(
        F.regexp_extract("value", m, 1).cast("bigint").alias("a"),
        F.regexp_extract("value", m, 2).cast("bigint").alias("b"),
        F.when(items == "", F.array().cast("array<bigint>"))
         .otherwise(F.split(items, ",").cast("array<bigint>")).alias("common"))


def parse_records(lines: DataFrame, sep: str, fields: dict[str, int], arity: int | None = None,
                  text_col: str = "value") -> DataFrame:
    """Split each line at the regular expression ``sep`` and pick fields by
    0-based position (``fields`` maps an output name to a position).  With
    ``arity``, lines with another field count are dropped; otherwise a
    missing position reads as null."""
    parts = F.split(F.col(text_col), sep, -1)
    out = lines.select(parts.alias("_parts"))
    if arity is not None:
        out = out.where(F.size("_parts") == arity)
    return out.select(*[F.get(F.col("_parts"), pos).alias(name) for name, pos in fields.items()])


def write_parquet(df: DataFrame, path: str) -> None:
    """Columnar output; fails when the path exists."""
    df.write.mode("errorifexists").parquet(path)


# ---------------------------------------------------------------------- CSV

def write_csv(df: DataFrame, path: str, header: bool = False, null_value: str | None = None,
              timestamp_format: str | None = None) -> None:
    """CSV output that keeps leading and trailing spaces, quotes fields that
    need it (doubling inner quotes) and writes nulls as empty fields unless
    ``null_value`` is given."""
    w = (df.write.mode("errorifexists")
         .option("header", str(header).lower())
         .option("ignoreLeadingWhiteSpace", "false")
         .option("ignoreTrailingWhiteSpace", "false")
         .option("escape", '"'))
    if null_value is not None:
        w = w.option("nullValue", null_value)
    if timestamp_format:
        w = w.option("timestampNTZFormat", timestamp_format).option("timestampFormat", timestamp_format)
    w.csv(path)


def _csv_reader(spark: SparkSession, multi_line: bool):
    return (spark.read.option("escape", '"')
            .option("multiLine", str(multi_line).lower())
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false"))


def read_csv_header(spark: SparkSession, path: str, sep: str = ",", multi_line: bool = False) -> DataFrame:
    """CSV whose first line names the columns; every column is a string and
    empty fields read as null."""
    return _csv_reader(spark, multi_line).option("header", "true").option("sep", sep) \
        .option("inferSchema", "false").csv(path)


def read_csv_positional(spark: SparkSession, path: str, sep: str = ",", multi_line: bool = True) -> DataFrame:
    """Headerless CSV as string columns ``_c0``, ``_c1``, ...; quoted fields
    may span lines."""
    return _csv_reader(spark, multi_line).option("header", "false").option("sep", sep) \
        .option("inferSchema", "false").csv(path)


def read_csv_inferred(spark: SparkSession, path: str, null_value: str | None = None, sep: str = ",") -> DataFrame:
    """CSV with a header and column types inferred from the whole input; cells
    equal to ``null_value`` read as null.  Inference costs a full extra pass,
    so production loads should pass a schema instead."""
    r = _csv_reader(spark, False).option("header", "true").option("sep", sep).option("inferSchema", "true")
    if null_value is not None:
        r = r.option("nullValue", null_value)
    return r.csv(path)


# ------------------------------------------------------- typed delimited text

def read_delimited(spark: SparkSession, path: str | Sequence[str], schema: T.StructType | str,
                   sep: str = ",", header: bool = False, recursive: bool = False) -> DataFrame:
    """Delimited text under a declared schema.  Fields are neither quoted nor
    trimmed; a cell that does not parse as its declared type becomes null,
    extra fields are dropped and missing ones are null, so no line is lost."""
    return (spark.read.schema(schema)
            .option("sep", sep).option("header", str(header).lower())
            .option("quote", "").option("escape", "")
            .option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("recursiveFileLookup", str(recursive).lower())
            .csv(path if isinstance(path, str) else list(path)))


def read_delimited_complex(spark: SparkSession, path: str | Sequence[str], schema: T.StructType,
                           sep: str = "|", header: bool = True, recursive: bool = True,
                           source_col: str | None = None) -> DataFrame:
    """Delimited text with a header, where array, map and struct cells are
    written as JSON.  Scalar cells parse as in :func:`read_delimited`."""
    as_text = T.StructType([T.StructField(f.name, f.dataType if _is_scalar(f.dataType) else T.StringType())
                            for f in schema.fields])
    raw = read_delimited(spark, path, as_text, sep=sep, header=header, recursive=recursive)
    extra = [relative_path(path).alias(source_col)] if source_col and isinstance(path, str) else []
    cols = extra + [F.from_json(F.col(f.name), f.dataType).alias(f.name) if not _is_scalar(f.dataType) else F.col(f.name)
            for f in schema.fields]
    return raw.select(*cols)


def _is_scalar(dt: T.DataType) -> bool:
    return not isinstance(dt, (T.ArrayType, T.MapType, T.StructType))


# ---------------------------------------------------------- nested delimited

FIELD_SEP = "\u0001"
ITEM_SEP = "\u0002"
KEY_SEP = "\u0003"


def _null_if_empty(c: Column) -> Column:
    return F.when(c != "", c)


def parse_nested_delimited(lines: DataFrame, schema: T.StructType, text_col: str = "value",
                           field_sep: str = FIELD_SEP, item_sep: str = ITEM_SEP,
                           key_sep: str = KEY_SEP) -> DataFrame:
    """Parse control-character-delimited lines into the columns of ``schema``.

    Fields are separated by ``field_sep``; array items and struct fields by
    ``item_sep``; map keys from values by ``key_sep``.  An empty field is
    null, except for an array, where it is the empty list; an empty struct
    field is null.  Scalars that do not parse are null."""
    parts = F.split(F.col(text_col), field_sep, -1)
    out = []
    for i, f in enumerate(schema.fields):
        cell = F.get(parts, i)
        dt = f.dataType
        if isinstance(dt, T.ArrayType):
            col = F.when(cell.isNull(), F.lit(None)).when(cell == "", F.array().cast(dt)) \
                   .otherwise(F.split(cell, item_sep, -1).cast(dt))
        elif isinstance(dt, T.StructType):
            items = F.split(F.coalesce(cell, F.lit("")), item_sep, -1)
            col = F.struct(*[_null_if_empty(F.get(items, j)).try_cast(sf.dataType).alias(sf.name)
                             for j, sf in enumerate(dt.fields)])
        elif isinstance(dt, T.MapType):
            col = F.when(_null_if_empty(cell).isNotNull(),
                         F.str_to_map(cell, F.lit(item_sep), F.lit(key_sep)).cast(dt))
        else:
            col = _null_if_empty(cell).try_cast(dt)
        out.append(col.alias(f.name))
    return lines.select(*out)


def nested_delimited_line(df: DataFrame, schema: T.StructType, field_sep: str = FIELD_SEP,
                          item_sep: str = ITEM_SEP, key_sep: str = KEY_SEP) -> Column:
    """The line that :func:`parse_nested_delimited` reads back as the row:
    nulls as empty fields."""
    cells = []
    for f in schema.fields:
        c = F.col(f.name)
        dt = f.dataType
        if isinstance(dt, T.ArrayType):
            cell = F.array_join(c.cast("array<string>"), item_sep)
        elif isinstance(dt, T.StructType):
            cell = F.when(c.isNotNull(), F.concat_ws(item_sep, *[
                F.coalesce(c.getField(sf.name).cast("string"), F.lit("")) for sf in dt.fields]))
        elif isinstance(dt, T.MapType):
            cell = F.array_join(F.transform(F.map_entries(c), lambda e: F.concat(
                e["key"].cast("string"), F.lit(key_sep), e["value"].cast("string"))), item_sep)
        else:
            cell = c.cast("string")
        cells.append(F.coalesce(cell, F.lit("")))
    return F.concat_ws(field_sep, *cells)


# --------------------------------------------------------- mixed documents

def load_json_and_csv(spark: SparkSession, json_path: str, csv_path: str, schema: T.StructType,
                      list_columns: dict[str, str], json_multi_line: bool = False) -> DataFrame:
    """One table from a set delivered half as JSON arrays of objects and half
    as CSV with a header.  ``list_columns`` maps each column that is a JSON
    list but a joined string in the CSV to the separator it is joined with.
    Keys missing from a JSON object read as null.  JSON files hold one array
    (or object) per line; with ``json_multi_line`` each file is one JSON
    document that may span lines (each file is then read by one task)."""
    json_part = spark.read.schema(schema).option("multiLine", str(json_multi_line).lower()).json(json_path)
    csv_part = read_csv_header(spark, csv_path, multi_line=True)
    casted = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name in list_columns:
            sep = list_columns[f.name]
            pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
            c = F.split(c, pattern, -1)
        casted.append(c.try_cast(f.dataType).alias(f.name) if not isinstance(f.dataType, T.ArrayType)
                      else c.cast(f.dataType).alias(f.name))
    return json_part.unionByName(csv_part.select(*casted), allowMissingColumns=True)
