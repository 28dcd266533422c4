"""Jobs over the raw ``posts`` records: extracting post text, rewriting
links and loading a typed table of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.functions.numbers import stated_time
from sparkworks.functions.text import json_integer, json_string_field, replace_literal, with_parsed_json
from sparkworks.operators.search import best_matches
from sparkworks.session import fresh_path, materialize
from sparkworks.sources.tables import read_table


def post_texts_of(posts: DataFrame, metrics_name: str | None = None) -> DataFrame:
    """``seq, text`` for every record that is one complete JSON object with a
    string ``text``; everything else is skipped.

    With ``metrics_name``, the counts of records read, malformed records and
    records without a string text are published as named observed metrics
    while the job runs (no extra pass); query listeners receive them."""
    # Parse once; the later projection reuses the variant.
    parsed = with_parsed_json(posts, "raw", "_v").select("seq", "_v")
    extracted = parsed.select("seq", json_string_field("raw", "text", F.col("_v")).alias("text"),
                              F.col("_v").isNull().alias("_malformed"))
    if metrics_name is not None:
        extracted = extracted.observe(
            metrics_name, F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("_malformed")).alias("malformed"),
            F.count_if(~F.col("_malformed") & F.col("text").isNull()).alias("without_text"))
    return extracted.where(F.col("text").isNotNull()).select("seq", "text")


def skipped_post_counts(posts: DataFrame) -> DataFrame:
    """One row: records read, malformed records (not one complete JSON
    document) and well-formed records without a string text."""
    parsed = with_parsed_json(posts, "raw", "_v").select("_v")
    flags = parsed.select(F.col("_v").isNull().alias("malformed"),
                          json_string_field("raw", "text", F.col("_v")).isNull().alias("no_text"))
    return flags.agg(F.count(F.lit(1)).alias("records"), F.count_if("malformed").alias("malformed"),
                     F.count_if(~F.col("malformed") & F.col("no_text")).alias("without_text"))


def post_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text of each well-formed post; skipped-record counts are published as
    the observed metrics ``post_texts``."""
    return post_texts_of(read_table(spark, base_dir, "posts"), "post_texts")


def replace_http_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post texts with every ``http`` replaced by ``link`` (case-sensitive)."""
    texts = post_texts_of(read_table(spark, base_dir, "posts"))
    return texts.select("seq", replace_literal("text", "http", "link").alias("text"))


POST_TEXTS_SQL = """
SELECT seq, raw->>'$.text' AS text FROM posts
WHERE json_valid(raw) AND json_type(raw) = 'OBJECT' AND json_type(raw, '$.text') = 'VARCHAR'
"""

REPLACE_HTTP_LINKS_SQL = f"""
SELECT seq, replace(text, 'http', 'link') AS text FROM ({POST_TEXTS_SQL})
"""


def typed_posts(posts: DataFrame) -> DataFrame:
    """``posts`` with the fields of each record: id, created_at (UTC),
    user_id, lang, text and hashtags.

    ``text`` and ``id`` are null where the record holds no string text or no
    64-bit integer id, and in malformed records.  Other fields are null where
    they are missing or of another type; a post without hashtags has []."""
    parsed = with_parsed_json(posts, "raw", "_v")
    v = F.col("_v")
    tags = F.transform(F.try_variant_get(v, "$.entities.hashtags", "array<variant>"), lambda entry: json_string_field(entry, "text", entry))
    fields = {
        "id": json_integer(v, "$.id"),
        "created_at": stated_time(json_string_field("raw", "created_at", v)),
        "user_id": json_integer(v, "$.user.id"),
        "lang": json_string_field("raw", "lang", v),
        "text": json_string_field("raw", "text", v),
        "hashtags": F.coalesce(F.array_compact(tags), F.array().cast("array<string>")),
    }
    return parsed.select(*posts.columns, *[value.alias(name) for name, value in fields.items()])


POST_FIELDS = ("created_at", "user_id", "lang", "text", "hashtags")


def load_posts(posts: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Write one typed row per post to ``table`` and every record that is no
    post, unchanged, to ``quarantine``; returns the table.

    Records with equal ids are deliveries of one post; the first of them by
    ``seq`` gives the values.  Records are parsed once for both outputs."""
    typed = materialize(typed_posts(posts.select("seq", "raw")).withColumn("raw", F.when(F.col("text").isNull() | F.col("id").isNull(), F.col("raw"))))
    first = F.min_by(F.struct(*POST_FIELDS), "seq").alias("post")
    accepted = typed.where("text is not null and id is not null")
    (accepted.groupBy("id").agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("n_deliveries"), first)
     .select("id", "first_seq", "n_deliveries", "post.*").write.mode("errorifexists").parquet(table))
    typed.where("text is null or id is null").select("seq", "raw").write.mode("errorifexists").parquet(quarantine)
    return posts.sparkSession.read.parquet(table)


def post_table(spark: SparkSession, base_dir: str, table: str | None = None, quarantine: str | None = None) -> DataFrame:
    """The typed table of all posts, bad records set aside."""
    return load_posts(read_table(spark, base_dir, "posts"), table or fresh_path(spark, "posts"), quarantine or fresh_path(spark, "rejected_posts"))


SEARCHES = ("spark streaming", "hadoop hive", "bigdata")


def post_search(spark: SparkSession, base_dir: str, queries: tuple[str, ...] = SEARCHES) -> DataFrame:
    """The ten posts that best match each search phrase; each post is searched once, however often it was delivered."""
    posts = typed_posts(read_table(spark, base_dir, "posts").select("seq", "raw")).where("text is not null and id is not null")
    texts = materialize(posts.groupBy("id").agg(F.min_by("text", "seq").alias("text")))
    return best_matches(texts, list(queries))


POST_SEARCH_SQL = """
WITH t AS (SELECT (raw->>'$.id')::BIGINT AS id, arg_min(raw->>'$.text', seq) AS text FROM posts
           WHERE json_valid(raw) AND json_type(raw) = 'OBJECT' AND json_type(raw, '$.text') = 'VARCHAR' AND json_type(raw, '$.id') IN ('UBIGINT', 'BIGINT')
           GROUP BY 1),
w AS (SELECT id, text, list_transform(regexp_extract_all(text, '[\\p{L}\\p{Nd}]+'), lambda x: lower(x)) AS words FROM t),
a AS (SELECT count(*) AS n, avg(len(words)) AS mean FROM w),
q AS (SELECT unnest(['spark streaming', 'hadoop hive', 'bigdata']) AS query),
p AS (SELECT query, unnest(string_split(query, ' ')) AS word FROM q),
f AS (SELECT word, id, len(list_filter(words, lambda x: x = word)) AS f, len(words) AS l FROM w, (SELECT DISTINCT word FROM p) WHERE list_contains(words, word)),
d AS (SELECT word, count(*) AS d FROM f GROUP BY word),
s AS (SELECT query, id, round(sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / mean)), 6) AS score
      FROM p JOIN f USING (word) JOIN d USING (word), a GROUP BY query, id)
SELECT query, (row_number() OVER (PARTITION BY query ORDER BY score DESC, id))::INT AS rank, id, score, text
FROM s JOIN t USING (id) WHERE score > 0 QUALIFY rank <= 10
"""
