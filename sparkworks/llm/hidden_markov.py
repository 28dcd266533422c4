"""Text likelihood under a hidden Markov language model.

Latent states pass from word to word and emit the corpus's frequent words, or
a token that stands for any rarer one; a rare word's own share comes from its
count.  Baum-Welch training runs over all training texts: tasks sum expected
counts for their texts, Spark adds them up by word, and the next round starts
from the sums.  The scaled forward recursion then gives each text's exact
likelihood.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sparkworks.llm import words as W
from sparkworks.session import materialize
from sparkworks.sources.tables import read_table

STATES = 8
ROUNDS = 5
#: Words with emissions of their own: the bound of the model that tasks share.
FREQUENT = 1 << 17
#: Bytes of text whose texts are walked side by side.
SLICE = 4 << 20

#: The end of a text counts as a word with this hash.
END = 0
RARE_ID, END_ID = 0, 1


def held_out(doc_id: F.Column) -> F.Column:
    """Whether a document is kept from training: one in seven, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each closed by END, and where texts begin."""
    words = W.find_words(data, offsets, fold=True)
    first = words.first + np.arange(len(words.first))
    out = np.full(first[-1], END, np.int64)
    inside = np.ones(len(out), bool)
    inside[first[1:] - 1] = False
    out[inside] = words.hashes().astype(np.int64)
    return out, first


def word_counts(docs: DataFrame) -> DataFrame:
    """word (hash) and n over all texts."""
    def count(batches):
        for batch in batches:
            for _, data, offsets in W.text_slices(batch, limit=SLICE):
                found, times = np.unique(tokens(data, offsets)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(times)], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Frequent words, sorted by hash, with their ids and counts."""

    words: np.ndarray
    ids: np.ndarray
    counts: np.ndarray  # by id
    total: int          # tokens in training
    distinct: int
    rare_total: int
    rare_distinct: int

    def encode(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, self.ids[at], RARE_ID)


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The words at or above the lowest count that keeps them within FREQUENT.

    Words seen once are always rare: their share of the text is what unseen
    words can expect, so these have their part of it in a corpus of any size."""
    sizes = np.array(sorted(map(tuple, counts.groupBy("n").agg(F.count("*")).collect()), reverse=True), np.int64).reshape(-1, 2)
    enough = sizes[np.cumsum(sizes[:, 1]) < FREQUENT, 0]
    least = int(enough[-1]) if len(enough) else (int(sizes[0, 0]) + 1 if len(sizes) else 1)
    least = max(least, 2)
    table = counts.where((F.col("n") >= least) | (F.col("word") == END)).orderBy("word").toArrow()
    words, times = (np.asarray(table[c].to_numpy(), np.int64) for c in ("word", "n"))
    if not len(words):
        words, times = np.array([END]), np.array([0])
    ids = np.where(words == END, END_ID, np.cumsum(words != END) + END_ID)
    by_id = np.zeros(len(words) + 1, np.int64)
    by_id[ids] = times
    total, distinct = int((sizes[:, 0] * sizes[:, 1]).sum()), int(sizes[:, 1].sum())
    return Vocabulary(words, ids, by_id, total, distinct, total - int(times.sum()), distinct - int((times > 0).sum()))


@dataclass
class Model:
    start: np.ndarray   # states
    move: np.ndarray    # states x states
    emit: np.ndarray    # ids x states

    @classmethod
    def first(cls, counts: np.ndarray, rare: int) -> Model:
        """States that differ from the words' frequencies by a fixed random factor."""
        draw = np.random.default_rng(0)
        counts = counts + 0.1
        counts[RARE_ID] += rare
        emit = counts[:, None] * draw.uniform(0.2, 1.8, (len(counts), STATES))
        return cls(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.2 / STATES) + 0.8 * np.eye(STATES), emit / emit.sum(0))

    @classmethod
    def from_counts(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> Model:
        start, move, emit = start + 0.1, move + 0.1, emit + 0.01
        return cls(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))


def side_by_side(ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, list[int], np.ndarray]:
    """Words in the order of a walk through all texts at once (the first of
    each, then the second of those that have one), where each step of it
    begins, and the texts' order, longest first."""
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    steps = int(length.max(initial=0))
    active = np.searchsorted(-length[order], -np.arange(steps), "left")
    walk = ids[np.repeat(np.arange(steps), active) + first[:-1][order][W.ranges(np.zeros(steps, np.int64), active)]]
    return walk, np.concatenate([[0], np.cumsum(active)]).tolist(), order


def expected_counts(model: Model, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, move and emission counts of the texts' words by state, from the
    scaled forward and backward recursions over whole texts, all side by side."""
    walk, borders, _ = side_by_side(ids, first)
    emit, move, add = model.emit.astype(np.float32), model.move.astype(np.float32), np.ones((STATES, STATES), np.float32)
    ahead, shares, before = emit[walk], np.empty((len(walk), STATES), np.float32), None
    for a, b in zip(borders[:-1], borders[1:], strict=True):
        now = shares[a:b]
        now[:] = model.start if before is None else before[:b - a] @ move
        now *= ahead[a:b]
        scale = now @ add
        now /= scale
        ahead[a:b] /= scale
        before = now
    # Back again: ``shares`` turn into those given the whole text, ``ahead`` into the weight of entering each state.
    moves, after = np.zeros((STATES, STATES)), ahead[:0]
    for a, b in zip(reversed(borders[:-1]), reversed(borders[1:]), strict=True):
        go_on = shares[a:a + len(after)]
        moves += go_on.T @ after
        backward = after @ move.T
        go_on *= backward
        total = go_on @ add
        go_on /= total
        after = ahead[a:b]
        after[:len(backward)] *= backward / total
    emitted = np.stack([np.bincount(walk, shares[:, state], len(emit)) for state in range(STATES)], 1)
    return shares[:borders[1] if len(walk) else 0].sum(0), moves * move, emitted


def word_ids(docs: DataFrame, words: Broadcast[Vocabulary]) -> DataFrame:
    """ids and first (where texts begin) of all texts, one row for each slice of them."""
    def encode(batches):
        for batch in batches:
            for _, data, offsets in W.text_slices(batch, limit=SLICE):
                hashes, first = tokens(data, offsets)
                columns = [pa.ListArray.from_arrays([0, len(c)], pa.array(c, pa.int32())) for c in (words.value.encode(hashes), first)]
                yield pa.RecordBatch.from_arrays(columns, names=["ids", "first"])

    return docs.select("text").mapInArrow(encode, "ids array<int>, first array<int>")


def train(docs: DataFrame, words: Broadcast[Vocabulary]) -> Model:
    """Baum-Welch over all ``docs``, which are read as ids written once.  Row k
    of the summed counts belongs to word k; starts and moves come after the words."""
    slices = materialize(word_ids(docs, words))
    size = len(words.value.counts)
    model = Model.first(words.value.counts, words.value.rare_total)
    columns = [f"s{i}" for i in range(STATES)]
    for _ in range(ROUNDS):
        shared = docs.sparkSession.sparkContext.broadcast(model)

        def expect(batches, shared=shared):
            total = np.zeros((size + STATES + 1, STATES))
            for batch in batches:
                for ids, first in zip(*batch.columns, strict=True):
                    start, move, emit = expected_counts(shared.value, ids.values.to_numpy(), first.values.to_numpy())
                    total[:size] += emit
                    total[size:-1] += move
                    total[-1] += start
            used = np.flatnonzero(total.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[used].T.copy())], names=["k", *columns])

        sums = (slices.mapInArrow(expect, f"k long, {', '.join(f'{c} double' for c in columns)}")
                .groupBy("k").agg(*[F.sum(c).alias(c) for c in columns]).toArrow())
        total = np.zeros((size + STATES + 1, STATES))
        total[sums["k"].to_numpy()] = np.stack([sums[c].to_numpy() for c in columns], 1)
        model = Model.from_counts(total[-1], total[size:-1], total[:size])
        shared.unpersist()
    return model


def log_likelihoods(model: Model, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Log10 probability of each text by the scaled forward recursion, all texts side by side."""
    walk, borders, order = side_by_side(ids, first)
    states, scales, add, before = model.emit[walk], np.empty((len(walk), STATES)), np.ones((STATES, STATES)), None
    for a, b in zip(borders[:-1], borders[1:], strict=True):
        now = states[a:b]
        now *= model.start if before is None else before[:b - a] @ model.move
        now /= np.matmul(now, add, out=scales[a:b])
        before = now
    # Back to each text's place.
    text = order[W.ranges(np.zeros(len(borders) - 1, np.int64), np.diff(borders))]
    return np.bincount(text, np.log10(scales[:, 0]), len(order))


def score_texts(docs: DataFrame, held: F.Column) -> DataFrame:
    """Likelihood of every text under models trained on those not ``held``.

    ``docs`` needs doc_id and text.  Returns doc_id, held_out, n_tokens (words
    and one end), n_known (seen in training), train_tokens, base_score (log10
    under smoothed word frequencies) and score (log10 under the hidden Markov
    model).  A null or empty text is its end alone; a null id counts as
    training; repeated rows count and score each.  With nothing to train on,
    all words are unknown and share one probability."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", held.alias("held_out"))
    training = docs.where("not held_out")
    counts = materialize(word_counts(training))
    known = spark.sparkContext.broadcast(vocabulary(counts))
    model = spark.sparkContext.broadcast(train(training, known))

    def frequent():
        words = known.value

        def compute(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray):
            hashes, first = tokens(data, offsets)
            ids = words.encode(hashes)
            rare = ids == RARE_ID
            logs = np.concatenate([[0], np.cumsum(np.where(rare, 0, np.log10(words.counts + 1.0)[ids]))])
            seen = ~rare & (words.counts[ids] > 0)
            return np.diff(first), W.per_text(seen, first), W.per_text(rare, first), np.diff(logs[first]), log_likelihoods(model.value, ids, first)

        return compute

    def rare_words(batches):
        words = known.value
        for batch in batches:
            for rows, data, offsets in W.text_slices(batch):
                hashes, first = tokens(data, offsets)
                rare = np.flatnonzero(words.encode(hashes) == RARE_ID)
                text = np.searchsorted(first, rare, "right") - 1
                yield pa.RecordBatch.from_arrays([pa.array(hashes[rare]), *(rows.column(c).take(pa.array(text)) for c in ("text_key", "rare_id"))], names=["word", "text_key", "rare_id"])

    # A text is known by its hash and id together: short keys, as there is a row for each rare word.
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    scored = W.map_texts(keyed, frequent, "n_tokens long, n_known long, n_rare long, logs double, forward double", ("text_key", "doc_id", "held_out"), limit=SLICE // 2)
    # Rare words are too many to share with every task: each looks its count up in a join.
    ids = keyed.select("text_key", F.col("doc_id").alias("rare_id"), "text")
    schema = StructType([StructField("word", LongType()), *ids.schema.fields[:2]])
    rare = (ids.mapInArrow(rare_words, schema).join(counts, "word", "left")
            .groupBy(F.col("text_key").alias("rare_key"), "rare_id").agg(F.count("*").alias("found"), F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_logs")))
    # Repeated rows share their key, so a row takes its part of the sums.
    part = F.col("n_rare") / F.col("found")
    rare_known, rare_logs = (F.coalesce(F.col(c) * part, F.lit(0.0)) for c in ("rare_known", "rare_logs"))
    v = known.value
    return scored.join(rare, (F.col("text_key") == F.col("rare_key")) & F.col("doc_id").eqNullSafe(F.col("rare_id")), "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.round(rare_known).cast("long")).alias("n_known"), F.lit(v.total).cast("long").alias("train_tokens"),
        (F.col("logs") + rare_logs - F.col("n_tokens") * float(np.log10(v.total + v.distinct + 1))).alias("base_score"),
        (F.col("forward") + rare_logs - F.col("n_rare") * float(np.log10(v.rare_total + v.rare_distinct + 1))).alias("score"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model scores of all documents, one in seven unseen in training."""
    return score_texts(read_table(spark, base_dir, "documents"), held_out(F.col("doc_id")))
