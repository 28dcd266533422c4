"""Mixing sources to target weights by pivotal dependent rounding.

A source that should give 1.3 times its words has each document expected 1.3
times.  Rounding every document by itself would miss the target at random.
Here documents are met in pairs: one hands expected words to the other until
one of them stands at a whole number of copies.  The direction is drawn so
that no expectation changes, and the source's sum never moves.  Pairs meet
inside small groups, what is left of each group meets again in larger ones,
and at the end one document a source is left, which is taken in part.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.operators.ordering import with_position
from sparkworks.session import materialize
from sparkworks.sources.tables import read_table

#: Words are what white space leaves.
WORD = r"[^\x20\x09-\x0D]+"
#: Documents, on average, that meet in one group of the reduction tree.
FAN_IN = 128

DOCUMENT = ("doc_id", "size", "rows", "words")


def source_targets(sizes: DataFrame, share: float, weights: Sequence[int], most: int) -> DataFrame:
    """Each source's ``source_size`` and ``target`` in words.

    All targets together are ``share`` times all words, dealt out by weight:
    sources take ``weights`` in turn, in order of their names, null last.  No
    target exceeds ``most`` times its source; the others share the excess."""
    sources = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    turn = F.pmod(F.col("pos") - 1, F.lit(len(weights))).cast("int")
    sources = materialize(with_position(sources, [F.asc_nulls_last("source")]).withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn)))
    level, n_full = 0.0, -1
    while True:  # the level only rises, so each round adds full sources or is the last
        full = F.col("weight") * level > F.col("source_size") * most
        sums = sources.agg(F.count_if(full).alias("n"), F.sum(F.when(full, F.col("source_size")).otherwise(0)).alias("held"),
                           F.sum(F.when(full, 0).otherwise(F.col("weight"))).alias("open"), F.sum("source_size").alias("all")).first()
        if sums.n == n_full or not sums.open:
            break
        level, n_full = (share * sums.all - most * sums.held) / sums.open, sums.n
    target = F.least(F.col("weight") * F.lit(level), (F.col("source_size") * most).cast("double"))
    return sources.select(F.col("source").alias("target_source"), "source_size", target.alias("target"))


def _draw(*parts: Column | str) -> Column:
    """A number from 0 up to 1 that depends on ``parts`` alone."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 53)) / float(1 << 53)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once; written out, an expression doubles with each use."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _meet(state: Column, other: Column) -> Column:
    """The document held so far meets another: one of them is settled, the other is held on."""
    held = state["held"]
    room = held["words"] - held["part"]
    limits = F.struct(F.least(room, other["part"]).alias("gain"), F.least(held["part"], other["words"] - other["part"]).alias("loss"))

    def move(limit: Column) -> Column:
        gains = other["draw"] * (limit["gain"] + limit["loss"]) < limit["loss"]
        return F.struct(gains.alias("gains"), F.when(gains, limit["gain"]).otherwise(-limit["loss"]).alias("by"),
                        F.when(gains, limit["gain"] == room).otherwise(limit["loss"] == held["part"]).alias("settled"))

    def after(moved: Column) -> Column:
        def having(document: Column, part: Column) -> Column:
            return F.struct(*[document[c].alias(c) for c in DOCUMENT], part.alias("part"))

        nothing = F.lit(0.0)
        kept = F.when(moved["settled"], having(other, other["part"] - moved["by"])).otherwise(having(held, held["part"] + moved["by"]))
        done = (F.when(moved["settled"], having(held, F.when(moved["gains"], held["words"]).otherwise(nothing)))
                .otherwise(having(other, F.when(moved["gains"], nothing).otherwise(other["words"]))))
        return F.struct(kept.alias("held"), F.concat(state["settled"], F.array(done)).alias("settled"))

    return _let(_let(limits, move), after)


def rounded(documents: DataFrame, seed: int, fan_in: int = FAN_IN) -> DataFrame:
    """Round ``part``, the expected words beyond whole copies, to none or all
    of a document's ``words``.

    ``documents`` holds source, doc_id, size, rows, words and part; the result
    has the same columns.  The parts of a source keep their sum; one document
    a source may stay in between."""
    place = F.xxhash64(F.lit(seed), "source", "doc_id", "size")
    groups = documents.groupBy(F.col("source").alias("of")).agg(F.ceil(F.count(F.lit(1)) / fan_in).alias("groups"))
    left = (documents.join(groups, F.col("source").eqNullSafe(F.col("of")))
            .select("source", *DOCUMENT, "part", F.pmod(place, "groups").alias("group"), "groups"))
    done, level = [], 0
    while True:
        draw = _draw(F.lit(seed), F.lit(level), "source", "size", "doc_id")
        items = F.array_sort(F.collect_list(F.struct(place.alias("place"), *DOCUMENT, "part", draw.alias("draw"))))
        first = F.get("items", F.lit(0))
        start = F.struct(*[first[c].alias(c) for c in (*DOCUMENT, "part")])
        met = F.aggregate(F.slice("items", 2, F.size("items")), F.struct(start.alias("held"), F.slice(F.array(start), 1, 0).alias("settled")), _meet)
        met = materialize(left.groupBy("source", "group", "groups").agg(items.alias("items")).select("source", "group", "groups", met.alias("met")))
        done.append(met.select("source", F.inline("met.settled")))
        level += 1
        left = met.select("source", "met.held.*", F.floor(F.col("group") / fan_in).alias("group"), F.ceil(F.col("groups") / fan_in).alias("groups"))
        if met.where("groups > 1").isEmpty():
            return reduce(DataFrame.unionByName, done, left.drop("group", "groups"))


def mixture(docs: DataFrame, share: float = 1.5, weights: Sequence[int] = (5, 2, 1), most: int = 2, seed: int = 1) -> DataFrame:
    """How many words the mix takes of each row of ``docs`` (doc_id, source,
    text): doc_id, source, size, source_size, target and taken.

    ``taken`` is a whole number of copies, at most ``most``, for all but one
    document a source; over a source it sums to the target, up to rounding to
    whole words.  The same rows give the same mix.  Rows that repeat a doc_id,
    source and size share one decision.  Null and blank texts have size 0 and
    give nothing; null sources are one source; an empty table gives none."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = materialize(docs.select("doc_id", "source", size.alias("size")).groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("rows")))
    targets = materialize(source_targets(sizes, share, weights, most))
    # A source without words expects nothing.
    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    words = (F.col("size") * F.col("rows")).cast("double")
    planned = (sizes.join(targets, F.col("source").eqNullSafe(F.col("target_source")))
               .select("source", "doc_id", "size", "rows", words.alias("words"), (words * (expected - F.floor(expected))).alias("part")))
    parts = rounded(planned.where("part > 0"), seed).unionByName(planned.where("part = 0"))
    taken = F.col("size") * F.floor(expected) + F.round(F.col("part") / F.col("rows")).cast("long")
    return (parts.join(targets, F.col("source").eqNullSafe(F.col("target_source")))
            .select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), F.explode(F.sequence(F.lit(1).cast("long"), "rows")).alias("row"))
            .drop("row"))


def mixed_texts(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as ``mix`` takes them.  A copy taken in
    part holds its first words, separated by single spaces."""
    found = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    takes = mix.where("taken > 0").select(F.col("doc_id").alias("mix_id"), F.col("source").alias("mix_source"), F.col("size").alias("mix_size"), "taken").distinct()
    packed = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), F.regexp_count("text", F.lit(WORD)).alias("n"))
    copies = (packed.join(takes, F.col("row.doc_id").eqNullSafe(F.col("mix_id")) & F.col("row.source").eqNullSafe(F.col("mix_source")) & (F.col("n") == F.col("mix_size")))
              .withColumn("before", F.explode(F.sequence(F.lit(0).cast("long"), F.col("taken") - 1, F.col("mix_size")))))
    words = (F.col("taken") - F.col("before")).cast("int")
    text = F.when(words >= F.col("n"), F.col("row.text")).otherwise(F.array_join(F.slice(F.regexp_extract_all("row.text", F.lit(WORD), F.lit(0)), F.lit(1), words), " "))
    return copies.select(*[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of 150% of all documents takes of each, by source."""
    return mixture(read_table(spark, base_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")
