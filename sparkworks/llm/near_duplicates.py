"""Near-duplicate documents by min-max hashing.

Each document is its set of five-word shingles.  A permutation of the hash
space gives two values at once, the smallest and the largest shingle under
it, and either agrees between two sets with a probability equal to their
similarity.  Bands of these values put similar sets into shared buckets.
Inside the buckets links are confirmed on the full sets, and linked sets form
groups of which one document stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.llm import words as W
from sparkworks.llm.components import connected_components
from sparkworks.session import materialize
from sparkworks.sources.tables import read_table

SHINGLE = 5
#: Links need a similarity of LINK / 100.
LINK = 75
#: Two sets at exactly that similarity miss each other once in 90,000 times: (1 - 0.75**4)**30.
BAND_ROWS, BANDS = 4, 30
PERMUTATIONS = BAND_ROWS * BANDS // 2
#: Shingles of a bucket that are compared in one place; larger buckets are dealt out in pairs of blocks.
BLOCK_SHINGLES = 2_000_000

_FACTORS = W.mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and where each text's begin."""
    words = W.find_words(data, offsets, fold=True)
    hashes, counts = words.hashes(), np.diff(words.first)
    at = W.whole_grams(words.first, SHINGLE)
    text, grams = words.text[at], W.gram_hashes(hashes, SHINGLE)[at]
    for size in range(1, SHINGLE):  # a text with fewer words is one shingle
        short = np.flatnonzero(counts == size)
        if len(short):
            text = np.concatenate([text, short])
            grams = np.concatenate([grams, W.gram_hashes(hashes, size)[words.first[short]]])
    order = np.lexsort((grams, text))
    text, grams = text[order], grams[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (grams[1:] != grams[:-1])
    return grams[new], np.searchsorted(text[new], np.arange(len(offsets)))


def signatures(docs: DataFrame) -> DataFrame:
    """row_key, doc_id, n_shingles, two hashes that identify the set, and the
    buckets of each text."""
    def start():
        def compute(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray):
            grams, first = shingle_sets(data, offsets)
            sizes = np.diff(first)
            full = np.flatnonzero(sizes)
            identity, buckets = np.zeros((2, rows.num_rows), np.uint64), [[]] * rows.num_rows
            if len(full):
                values = np.empty((BANDS * BAND_ROWS, len(full)), np.uint64)
                for i, factor in enumerate(_FACTORS):
                    mixed = grams * factor
                    values[i] = np.minimum.reduceat(mixed, first[full])
                    values[PERMUTATIONS + (i + 1) % PERMUTATIONS] = np.maximum.reduceat(mixed, first[full])
                keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(full), 1)
                for row in range(BAND_ROWS):  # a band's values come from different permutations
                    keys = W.mix(keys * np.uint64(31) + values[row * BANDS:(row + 1) * BANDS])
                for i, bands in zip(full.tolist(), keys.T.astype(np.int64), strict=True):
                    buckets[i] = bands
                for i, scrambled in enumerate((W.mix(grams), W.mix(~grams))):
                    identity[i, full] = np.add.reduceat(scrambled, first[full])
            return sizes, *identity.astype(np.int64), buckets

        return compute

    return W.map_texts(W.keyed(docs, "doc_id", "text"), start, "n_shingles long, set_a long, set_b long, buckets array<long>", ("row_key", "doc_id"))


def linked(sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that join all similar sets of a list into their groups.

    A search from set to set: whatever is linked is taken off the rest, so
    that copies are compared with what is still apart, not with each other.
    Shingles that no other set has bound the overlap from above, which rules
    most pairs out without a look at the sets."""
    sizes = np.array([len(s) for s in sets])
    _, ids, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    first = np.concatenate([[0], np.cumsum(sizes)])
    shared = W.per_text(times[ids] > 1, first)
    rest = np.flatnonzero(100 * shared >= LINK * sizes)
    mark, queue = np.zeros(len(times), bool), []
    while len(rest):
        if not queue:
            queue, rest = [int(rest[0])], rest[1:]
        one = queue.pop()
        most = np.minimum(shared[one], shared[rest])
        near = rest[100 * most >= LINK * (sizes[one] + sizes[rest] - most)]
        if not len(near):
            continue
        mark[ids[first[one]:first[one + 1]]] = True
        both = np.add.reduceat(mark[ids[W.ranges(first[near], sizes[near])]], np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
        mark[ids[first[one]:first[one + 1]]] = False
        found = near[100 * both >= LINK * (sizes[one] + sizes[near] - both)]
        yield from ((one, int(x)) for x in found)
        queue += found.tolist()
        rest = np.setdiff1d(rest, found, assume_unique=True)


def confirmed_links(members: DataFrame) -> DataFrame:
    """Links (a, b) between the texts that share a place: place, node, text."""
    def compare(batches):
        for rows in W.whole_groups(batches, "place"):
            places = rows.column("place").to_numpy()
            sets = []
            for _, data, offsets in W.text_slices(rows):
                grams, first = shingle_sets(data, offsets)
                sets += np.split(grams, first[1:-1])
            borders = [0, *(np.flatnonzero(np.diff(places)) + 1).tolist(), len(places)]
            links = [(a + x, a + y) for a, b in zip(borders[:-1], borders[1:], strict=True) for x, y in linked(sets[a:b])]
            yield pa.RecordBatch.from_arrays([rows.column("node").take(pa.array([x[i] for x in links], pa.int64())) for i in (0, 1)], names=["a", "b"])

    return members.repartition("place").sortWithinPartitions("place").select("place", "node", "text").mapInArrow(compare, "a binary, b binary")


def meeting_places(classes: DataFrame) -> DataFrame:
    """node and places: where a text is compared with the others of its
    buckets, for classes of equal sets (node, n shingles, buckets)."""
    in_bucket = classes.select("node", "n", F.explode("buckets").alias("bucket"))
    buckets = in_bucket.groupBy("bucket").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("node")).alias("who"), F.sum("n").alias("total")).where("members > 1")
    # Copies meet in many buckets; buckets with the same members are compared once.
    buckets = buckets.groupBy("members", "who", "total").agg(F.min("bucket").alias("bucket"))
    blocks, own = F.ceil(F.col("total") / BLOCK_SHINGLES), F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), F.col("own"))))
    members = (in_bucket.join(buckets.select("bucket", blocks.alias("blocks")), "bucket").withColumn("own", own).withColumn("other", other)
               .select("node", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("place")))
    return members.groupBy("node").agg(F.collect_list("place").alias("places"))


def texts_in_places(docs: DataFrame, places: DataFrame) -> DataFrame:
    """place, node and text; rows that repeat in ``docs`` come once."""
    texts = W.keyed(docs, "text").withColumnRenamed("row_key", "node")
    return texts.join(places, "node").dropDuplicates(["node"]).select(F.explode("places").alias("place"), "node", "text")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents linked by a similarity of 0.75 or more.

    ``docs`` needs doc_id and text.  Returns for each row row_key, doc_id,
    n_shingles, component_id (smallest doc_id of its group) and kept.  Equal
    sets count as one, whatever their number.  Texts without words are linked
    with nothing and stay; so does a group whose ids are all null."""
    stored = materialize(signatures(docs))
    full = stored.where("n_shingles > 0")
    classes = materialize(full.groupBy("set_a", "set_b").agg(
        F.min("row_key").alias("node"), F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("n"), F.any_value("buckets").alias("buckets")))
    links = confirmed_links(texts_in_places(docs, meeting_places(classes)))

    groups = materialize(connected_components(links))
    classes = classes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")).select("set_a", "set_b", "component", "first_id")
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = classes.join(smallest, "component").select("set_a", "set_b", "component_id")
    return (stored.drop("buckets").join(named, ["set_a", "set_b"], "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
            .select("row_key", "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group, all columns kept; of repeated
    rows one stays."""
    kept = near_duplicates(docs).where("kept").select(F.col("row_key").alias("kept_key")).distinct()
    keyed = W.pack(docs).withColumn("row_key", W.row_key(F.col("row.doc_id")))
    return W.unpack(keyed.join(kept, F.col("row_key") == F.col("kept_key")).dropDuplicates(["row_key"]), docs)


def duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's shingle count, its group, and whether it represents it."""
    return near_duplicates(read_table(spark, base_dir, "documents")).drop("row_key")
