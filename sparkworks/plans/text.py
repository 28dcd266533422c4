"""Jobs over ``text_lines``: word counts in several token rules, a prefix
count, an ordered single-file count, a warehouse-backed count, an inverted
index, first sentences and per-line tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkworks.functions.text import first_sentence
from sparkworks.functions.tokens import tokens
from sparkworks.operators import text as textops
from sparkworks.operators.ordering import with_position
from sparkworks.sources import catalog, files
from sparkworks.sources.tables import read_table
from sparkworks.session import fresh_name, fresh_path, materialize


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines")


def word_counts_to_text(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Whitespace-token frequencies of every line, written as ``word<TAB>n``
    text and returned as read back from that output."""
    counts = textops.word_count(_lines(spark, base_dir), "value", "whitespace")
    output = output or fresh_path(spark, "word_count")
    files.write_lines(counts, output, files.tab_record("word", "n"))
    return files.parse_tab_records(files.read_lines(spark, output, exact_newlines=True))


def word_count_folder(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Whitespace-token frequencies of every line of every file under
    ``folder`` (sub-folders included), written as ``word<TAB>n`` text and
    returned as read back from that output."""
    lines = files.read_lines(spark, folder, exact_newlines=True, recursive=True)
    counts = textops.word_count(lines, "value", "whitespace")
    output = output or fresh_path(spark, "word_count")
    files.write_lines(counts, output, files.tab_record("word", "n"))
    return files.parse_tab_records(files.read_lines(spark, output, exact_newlines=True))


WORD_COUNT_SQL = r"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word
"""


def prefix_counts_to_text(spark: SparkSession, base_dir: str, prefix: str = "a",
                          output: str | None = None) -> DataFrame:
    """Whitespace tokens starting with ``prefix`` (case-sensitive), counted and
    written as ``word<TAB>n``."""
    counts = textops.prefix_word_count(_lines(spark, base_dir), "value", prefix)
    output = output or fresh_path(spark, "prefix_word_count")
    files.write_lines(counts, output, files.tab_record("word", "n"))
    return files.parse_tab_records(files.read_lines(spark, output, exact_newlines=True))


PREFIX_WORD_COUNT_SQL = r"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM text_lines)
WHERE starts_with(word, 'a')
GROUP BY word
"""


def space_counts_to_text(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Tokens from single-space splits after dropping trailing spaces (empty
    tokens kept), counted and written as ``(word,n)``."""
    counts = textops.word_count(_lines(spark, base_dir), "value", "space_trimmed")
    output = output or fresh_path(spark, "space_word_count")
    files.write_lines(counts, output, files.tuple_record("word", "n"))
    return files.parse_tuple_records(files.read_lines(spark, output, exact_newlines=True))


# Trailing spaces removed; an all-space line gives no token, an empty one a
# single empty token; then every single space separates.
_SPACE_TRIMMED_TOKENS = r"""
SELECT unnest(CASE WHEN rtrim(value, ' ') = '' AND value <> '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(value, ' '), ' ') END) AS word
FROM text_lines
"""

SPACE_WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS n FROM ({_SPACE_TRIMMED_TOKENS}) GROUP BY word
"""


def sorted_counts_to_file(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """The space-trimmed counts in binary order of the word with their 1-based
    position, written in that order as one file."""
    ranked = textops.sorted_word_count(_lines(spark, base_dir), "value", "space_trimmed")
    output = output or fresh_path(spark, "sorted_word_count")
    files.write_lines(ranked.orderBy("pos"), output, files.tuple_record("word", "n"), single_file=True)
    return ranked.select("pos", "word", "n")


SORTED_WORD_COUNT_SQL = f"""
SELECT row_number() OVER (ORDER BY word)::BIGINT AS pos, word, n
FROM (SELECT word, count(*)::BIGINT AS n FROM ({_SPACE_TRIMMED_TOKENS}) GROUP BY word)
"""


def warehouse_regex_counts(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Copy the lines into a warehouse table, compute its statistics, then count
    tokens split at each single whitespace character, ranked by word."""
    table = table or fresh_name("articles")
    catalog.save_table(_lines(spark, base_dir).select("value"), table, fresh_path(spark, table))
    catalog.analyze(spark, table)
    counts = textops.word_count(spark.table(table), "value", "regex")
    return with_position(counts, ["word"], "pos").select("pos", "word", "n")


REGEX_WORD_COUNT_SQL = r"""
SELECT row_number() OVER (ORDER BY word)::BIGINT AS pos, word, n
FROM (SELECT word, count(*)::BIGINT AS n
      FROM (SELECT unnest(regexp_split_to_array(value, '[ \t\n\x0B\f\r]')) AS word FROM text_lines)
      GROUP BY word)
"""


def inverted_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each whitespace token, the files it occurs in with its count there."""
    return textops.inverted_index(_lines(spark, base_dir), "value", "file_name")


INVERTED_INDEX_SQL = r"""
SELECT word, file_name, count(*)::BIGINT AS n
FROM (SELECT file_name, unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word, file_name
"""


def first_sentences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line's text before its first full stop."""
    return _lines(spark, base_dir).select("file_name", "line_no", first_sentence("value").alias("first_sentence"))


FIRST_SENTENCE_SQL = r"""
SELECT file_name, line_no, split_part(value, '.', 1) AS first_sentence FROM text_lines
"""


def tokenized_lines(spark: SparkSession, base_dir: str, mode: str = "whitespace") -> DataFrame:
    """One row per token of every line under tokenizer ``mode``, with its
    0-based index in the line."""
    return textops.tokenize(_lines(spark, base_dir), "value", mode, keep=("file_name", "line_no"),
                            token_col="token", index_col="idx").select("file_name", "line_no", "idx", "token")


TOKENIZE_LINES_SQL = r"""
SELECT file_name, line_no, (i - 1)::INTEGER AS idx, toks[i] AS token
FROM (SELECT file_name, line_no, regexp_extract_all(value, '[^ \t\n\r\f]+') AS toks FROM text_lines),
     LATERAL (SELECT unnest(range(1, len(toks) + 1)) AS i)
"""


def file_keywords(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words of each file that weigh most: their occurrences there
    times the logarithm of all files over the files that hold the word."""
    lines = _lines(spark, base_dir)
    n_files = lines.select(F.count_distinct("file_name").alias("n")).scalar()
    words = lines.select("file_name", F.explode(tokens("value")).alias("word")).groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("n"))
    words = materialize(words)
    holders = words.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    weighed = words.join(holders, "word").withColumn("weight", F.round(F.col("n") * F.log(n_files / F.col("files")), 6))
    rank = F.row_number().over(Window.partitionBy("file_name").orderBy(F.desc("weight"), "word"))
    return weighed.withColumn("rank", rank).where(F.col("rank") <= k).select("file_name", "rank", "word", "n", "weight")


FILE_KEYWORDS_SQL = r"""
WITH w AS (SELECT file_name, unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM text_lines),
c AS (SELECT file_name, word, count(*)::BIGINT AS n FROM w GROUP BY file_name, word),
s AS (SELECT *, round(n * ln((SELECT count(DISTINCT file_name) FROM text_lines) / count(*) OVER (PARTITION BY word)), 6) AS weight FROM c)
SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY weight DESC, word))::INT AS rank, word, n, weight
FROM s QUALIFY rank <= 10
"""
