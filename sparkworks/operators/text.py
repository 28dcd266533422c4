"""Text analytics: token streams, word counts, prefix counts and an
inverted index.  Counting is a partial aggregation on each partition
followed by one shuffle of distinct words, so a very frequent word never
concentrates raw tokens in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.functions.tokens import tokens
from sparkworks.operators.ordering import with_position


def tokenize(df: DataFrame, text_col: str, mode: str = "whitespace",
             keep: tuple[str, ...] = (), token_col: str = "token",
             index_col: str | None = None) -> DataFrame:
    """One row per token of ``text_col`` under ``mode``; ``keep`` columns are
    carried along and ``index_col`` (if given) is the 0-based position of
    the token within its line."""
    arr = tokens(text_col, mode)
    if index_col:
        return df.select(*keep, F.posexplode(arr).alias(index_col, token_col)) \
                 .withColumn(index_col, F.col(index_col).cast("int"))
    return df.select(*keep, F.explode(arr).alias(token_col))


def word_count(df: DataFrame, text_col: str = "value", mode: str = "whitespace",
               by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of each token: columns ``*by, word, n``."""
    words = tokenize(df, text_col, mode, keep=by, token_col="word")
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def prefix_word_count(df: DataFrame, text_col: str = "value", prefix: str = "a",
                      mode: str = "whitespace") -> DataFrame:
    """``word_count`` restricted to tokens that start with ``prefix``, compared
    byte for byte (case-sensitive, no folding).  The filter runs before the
    shuffle."""
    words = tokenize(df, text_col, mode, token_col="word")
    return (words.where(F.startswith(F.col("word"), F.lit(prefix)))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def sorted_word_count(df: DataFrame, text_col: str = "value", mode: str = "space_trimmed") -> DataFrame:
    """``word_count`` plus ``pos``: the row's place in binary (UTF-8 byte)
    order of ``word``."""
    return with_position(word_count(df, text_col, mode), ["word"], "pos")


def inverted_index(df: DataFrame, text_col: str = "value", id_col: str = "file_name",
                   mode: str = "whitespace") -> DataFrame:
    """One row per (word, posting id) where the word occurs, with its count
    there.  Kept as rows rather than one posting array per word, so no word
    can outgrow a task."""
    return word_count(df, text_col, mode, by=(id_col,)).select("word", id_col, "n")


def inverted_index_by_first_token(df: DataFrame, text_col: str = "value", mode: str = "whitespace") -> DataFrame:
    """Inverted index of lines whose first token names them: every later
    token of a line is posted under that name (``word, id, n``).  Lines with
    a single token post nothing."""
    toks = df.select(tokens(text_col, mode).alias("_t")).where(F.size("_t") > 1)
    rows = toks.select(F.get(F.col("_t"), 0).alias("id"),
                       F.explode(F.slice(F.col("_t"), 2, F.size(F.col("_t")) - 1)).alias("word"))
    return rows.groupBy("word", "id").agg(F.count(F.lit(1)).alias("n"))


def postings(index: DataFrame, id_col: str = "file_name") -> DataFrame:
    """The inverted index folded into one sorted posting list per word.  Use
    only where posting lists are known to be small."""
    return index.groupBy("word").agg(
        F.array_sort(F.collect_list(F.struct(F.col(id_col), F.col("n")))).alias("postings"))
