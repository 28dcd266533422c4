"""Sessions of users' activity, corrected as late posts arrive.

Each micro-batch first logs the posts that it delivers for the first time.
Their sessions are then merged with the stored ones of the same users, and
only what changed is written: new and grown sessions, and a row without posts
for each session that became part of another.  Every few batches all sessions
are written anew, so that reading them never takes more than those batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkworks.functions.numbers import seconds_between
from sparkworks.plans.posts import typed_posts
from sparkworks.streaming.micro_batch import folder_posts, run_batches, time_bucket_start, write_once

DAY = 24 * 60 * 60
#: Batches from one full table of sessions to the next.
FULL_EVERY = 16
SESSION = "user_id long, started_at timestamp_ntz, ended_at timestamp_ntz, n_posts long"


def bucket_sessions(posts: DataFrame, gap: int) -> DataFrame:
    """Parts of sessions: a user's posts (user_id, created_at) within one time
    bucket as wide as ``gap`` seconds.

    Such posts always belong together, so this is a plain aggregation that
    shrinks busy users' posts before they are shuffled."""
    return (posts.where("user_id is not null and created_at is not null")
            .groupBy("user_id", time_bucket_start("created_at", gap).alias("bucket"))
            .agg(F.min("created_at").alias("started_at"), F.max("created_at").alias("ended_at"), F.count(F.lit(1)).alias("n_posts"))
            .drop("bucket"))


def merge_sessions(parts: DataFrame, gap: int) -> DataFrame:
    """Join the parts of each user that lie less than ``gap`` seconds apart.

    ``parts`` has the columns of SESSION and ``stored``, which marks sessions
    written earlier.  Returns SESSION with ``changed`` (holds a new part) and
    ``replaced`` (starts of the stored sessions in it).  A user has at most
    two parts for each ``gap`` of time, however many the posts."""
    by_user = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    last_end = F.max("ended_at").over(by_user.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(seconds_between(last_end, "started_at") >= gap, F.lit(True)).cast("int")
    return (parts.withColumn("opens", opens)
            .withColumn("session", F.sum("opens").over(by_user.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("user_id", "session")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n_posts").alias("n_posts"),
                 F.bool_or(~F.col("stored")).alias("changed"), F.collect_list(F.when(F.col("stored"), F.col("started_at"))).alias("replaced"))
            .drop("session"))


def sessions_before(spark: SparkSession, output: str, batch_id: int) -> DataFrame:
    """The sessions as they stood when batch ``batch_id`` began."""
    if batch_id == 0:
        return spark.createDataFrame([], SESSION)
    full = (batch_id - 1) // FULL_EVERY * FULL_EVERY
    written = spark.read.option("basePath", f"{output}/sessions").parquet(*[f"{output}/sessions/batch_id={b}" for b in range(full, batch_id)])
    latest = F.max_by(F.struct("ended_at", "n_posts"), "batch_id").alias("latest")
    return written.groupBy("user_id", "started_at").agg(latest).select("user_id", "started_at", "latest.*").where("n_posts > 0")


def batch_posts(batch: DataFrame) -> DataFrame:
    """id, user_id and created_at of the posts in ``batch`` (seq, raw); of
    several deliveries the lowest seq counts.  Records that are no posts are
    passed over."""
    return (typed_posts(batch.select("seq", "raw")).where("text is not null and id is not null")
            .groupBy("id").agg(F.min_by(F.struct("user_id", "created_at"), "seq").alias("post")).select("id", "post.*"))


def first_deliveries(posts: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Those of ``posts`` that no ``earlier`` batch held."""
    if earlier is None:
        return posts
    # The long log is only probed with the batch's ids, so that it need not be shuffled for a small batch.
    repeated = earlier.select("id").join(posts.select("id"), "id", "left_semi").distinct()
    return posts.join(repeated, "id", "left_anti")


def update_sessions(batch: DataFrame, batch_id: int, output: str, gap: int) -> None:
    """Add one micro-batch of posts to the sessions below ``output``."""
    spark = batch.sparkSession
    log = f"{output}/posts"
    posts = batch_posts(batch).persist()  # used twice; parsing takes longest

    def delivered() -> DataFrame:
        earlier = [f"{log}/batch_id={b}" for b in range(batch_id)]
        return first_deliveries(posts, spark.read.parquet(*earlier) if earlier else None)

    def changes() -> DataFrame:
        new = bucket_sessions(spark.read.parquet(f"{log}/batch_id={batch_id}"), gap)
        stored, full = sessions_before(spark, output, batch_id), batch_id % FULL_EVERY == 0
        if not full:
            stored = stored.join(new.select("user_id").distinct(), "user_id", "left_semi")
        merged = merge_sessions(new.withColumn("stored", F.lit(False)).unionByName(stored.withColumn("stored", F.lit(True))), gap)
        if full:
            return merged.select("user_id", "started_at", "ended_at", "n_posts")
        gone = F.transform(F.array_remove("replaced", F.col("started_at")),
                           lambda start: F.struct(start.alias("started_at"), F.lit(None).cast("timestamp_ntz").alias("ended_at"), F.lit(0).cast("long").alias("n_posts")))
        return merged.where("changed").select("user_id", F.inline(F.concat(F.array(F.struct("started_at", "ended_at", "n_posts")), gone)))

    try:
        write_once(delivered, f"{log}/batch_id={batch_id}")
    finally:
        posts.unpersist()
    write_once(changes, f"{output}/sessions/batch_id={batch_id}")


def current_sessions(spark: SparkSession, output: str) -> DataFrame:
    """The sessions after the last batch written below ``output``."""
    last = spark.read.parquet(f"{output}/sessions").agg(F.max("batch_id")).first()[0]
    # Batches after the last one with rows changed nothing.
    return sessions_before(spark, output, 0 if last is None else last + 1)


def post_sessions(spark: SparkSession, folder: str, output: str, checkpoint: str, gap: int = DAY, files_per_batch: int = 1) -> DataFrame:
    """Sessions of each user's posts, read from the files that arrive in ``folder``.

    A post created less than ``gap`` seconds after the user's post before it
    continues that session, however late it comes in; it may also join two.
    A post delivered again counts once, with the values of its first delivery.
    A stopped stream goes on from ``checkpoint``; ``gap`` must then stay the
    same.  Returns user_id, started_at, ended_at and n_posts."""
    run_batches(folder_posts(spark, folder, files_per_batch), lambda batch, batch_id: update_sessions(batch, batch_id, output, gap), checkpoint)
    return current_sessions(spark, output)
