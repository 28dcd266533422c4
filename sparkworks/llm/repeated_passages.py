"""Passages that occur more than once in a corpus, found with FM-indexes.

A passage of ``window`` words is routed by its anchor, the smallest hash among
its five-word runs: equal passages have equal anchors, and neighbouring ones
mostly share theirs, so they travel as one stretch of text.  Stretches whose
anchor occurs only once hold nothing repeated and never leave their task.
The others are dealt into shards by anchor; each shard builds an FM-index of
its stretches and streams them through it by backward search, which gives the
length up to which every place matches text elsewhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.llm import words as W
from sparkworks.llm.fm_index import WordIndex
from sparkworks.session import materialize
from sparkworks.sources.tables import read_table

WINDOW = 35
ANCHOR = 5
#: Bytes of text in one index, and stretches of one anchor in it.
SHARD_BYTES = 1 << 20
SHARD_STRETCHES = 20_000


def _window_anchors(hashes: np.ndarray, window: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest hash of an ANCHOR-word run in the windows that start ``at``, and how often each window has it."""
    grams, span, reach = W.gram_hashes(hashes, min(ANCHOR, window)), 1, window - min(ANCHOR, window) + 1
    low = grams
    while 2 * span <= reach:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    low = np.minimum(low[:len(low) - (reach - span)], low[reach - span:])[at]
    times = np.zeros(len(at), np.uint8 if reach < 256 else np.int64)
    for step in range(reach):
        times += grams[at + step] == low
    return low, times


def stretches(keyed: DataFrame, window: int) -> DataFrame:
    """Runs of windows with one anchor: row_key, anchor, stretch (a hash of
    its words), first word and end, and whether the anchor comes again within
    the run."""
    def find(batches):
        for batch in batches:
            for rows, data, offsets in W.text_slices(batch):
                words = W.find_words(data, offsets)
                at, hashes = W.whole_grams(words.first, window), words.hashes()
                if not len(at):
                    continue
                (anchors, times), text = _window_anchors(hashes, window, at), words.text[at]
                new = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])]))
                begin, end = at[new], at[np.append(new[1:], len(at)) - 1] + window
                # One place of an anchor serves no more windows than it has places in them.
                again = (np.maximum.reduceat(times, new) > 1) | (end - begin > 2 * window - min(ANCHOR, window))
                columns = [anchors[new].astype(np.int64), W.run_hashes(hashes, begin, end).astype(np.int64), begin - words.first[text[new]], end - words.first[text[new]], again]
                yield pa.RecordBatch.from_arrays([rows.column("row_key").take(pa.array(text[new])), *map(pa.array, columns)], names=["row_key", "anchor", "stretch", "first", "end", "again"])

    return keyed.select("row_key", "text").mapInArrow(find, "row_key binary, anchor long, stretch long, first long, end long, again boolean")


def _cut_out(texts: DataFrame) -> DataFrame:
    """The words of each wanted stretch: shard, anchor, stretch, n, own and text."""
    names = ["shard", "anchor", "stretch", "n", "own"]

    def cut(batches):
        for batch in batches:
            for rows, data, offsets in W.text_slices(batch):
                words, wanted = W.find_words(data, offsets), rows.column("wanted")
                counts = np.diff(wanted.offsets.to_numpy()) if len(wanted) else np.zeros(0, np.int64)
                flat = wanted.flatten()
                base = np.repeat(words.first[:-1], counts)
                begin, end = (words.start[base + flat.field("first").to_numpy()], words.end[base + flat.field("end").to_numpy() - 1])
                raw = data.tobytes()
                text = pa.array([raw[a:b].decode() for a, b in zip(begin.tolist(), end.tolist(), strict=True)], pa.string())
                yield pa.RecordBatch.from_arrays([*(flat.field(c) for c in names), text], names=[*names, "text"])

    return texts.mapInArrow(cut, "shard long, anchor long, stretch long, n long, own boolean, text string")


def search_shards(pieces: DataFrame, window: int) -> DataFrame:
    """Repeated runs within each stretch: anchor, stretch, begin (first word) and stop."""
    def search(batches):
        for rows in W.whole_groups(batches, "shard", SHARD_BYTES):
            (_, data, offsets), = W.text_slices(rows, limit=1 << 40)
            words = W.find_words(data, offsets)
            known, ids = np.unique(words.hashes(), return_inverse=True)
            ids += 1
            own, times = np.asarray(rows.column("own").to_pylist(), bool), rows.column("n").to_numpy()
            kept = np.flatnonzero(own)
            sizes = np.diff(words.first)
            index = WordIndex(ids[W.ranges(words.first[kept], sizes[kept])], np.concatenate([[0], np.cumsum(sizes[kept])]), times[kept], len(known) + 1)
            # A stretch that is in this index finds itself, and needs another place; elsewhere one place is enough.
            stretch = rows.column("stretch").to_numpy()
            own = np.isin(stretch, stretch[own])
            least = np.where(own, 2, 1)
            at, text = W.whole_grams(words.first, window), np.repeat(np.arange(len(sizes)), sizes - window + 1)
            # Most windows match together, up to ``window`` of them in one search back
            # from the end of their last; those that this leaves are searched one by one.
            searches = -(-(sizes - window + 1) // window)
            begin = np.cumsum(searches) - searches
            of = np.repeat(np.arange(len(sizes)), searches)
            end = words.first[1:][of] - window * W.ranges(np.zeros(len(sizes), np.int64), searches)
            matched = end - index.match_lengths(ids, end, np.minimum(end - words.first[of], 2 * window - 1), least[of])
            repeated = at >= matched[begin[text] + (words.first[1:][text] - window - at) // window]
            left = np.flatnonzero(~repeated)
            repeated[left] = index.match_lengths(ids, at[left] + window, np.full(len(left), window), least[text[left]]) == window
            repeated = at[repeated]
            # Stretches touch each other, and each has a window: a run ends where its stretch does.
            covered = W.covered(repeated, window, len(ids))
            change = np.diff(np.concatenate([[0], covered, [0]]).astype(np.int8))
            inner = words.first[1:-1][covered[words.first[1:-1]] & covered[words.first[1:-1] - 1]]
            begin = np.sort(np.concatenate([np.flatnonzero(change == 1), inner]))
            end = np.sort(np.concatenate([np.flatnonzero(change == -1), inner]))
            text = np.searchsorted(words.first, begin, "right") - 1
            yield pa.RecordBatch.from_arrays([*(rows.column(c).take(pa.array(text)) for c in ("anchor", "stretch")), pa.array(begin - words.first[text]), pa.array(end - words.first[text])], names=["anchor", "stretch", "begin", "stop"])

    return pieces.repartition("shard").sortWithinPartitions("shard").mapInArrow(search, "anchor long, stretch long, begin long, stop long")


def repeated_words(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """row_key and runs: first word and end of every stretch of words of that
    text that lie in a passage of ``window`` words found anywhere else, the
    same text included.

    ``docs`` needs doc_id and text; texts shorter than a window, null or
    empty, have none.  Repeated rows are places of their own and share a
    row_key.  Identical stretches enter an index once, with their number as
    weight; an anchor with very many different ones is dealt out over several
    indexes, and each of its stretches is searched in all of them."""
    keyed = W.keyed(docs, "text")
    found = stretches(keyed, window)
    again = found.groupBy("anchor").agg((F.bool_or("again") | (F.count("*") > 1)).alias("repeated")).where("repeated")
    found = materialize(found.drop("again").join(again.select("anchor"), "anchor"))

    distinct = found.groupBy("anchor", "stretch").agg(F.count("*").alias("n"), F.min(F.struct("row_key", "first", "end")).alias("at"))
    shards = distinct.groupBy("anchor").agg(F.ceil(F.count("*") / SHARD_STRETCHES).alias("shards"))
    dealt = (distinct.join(shards, "anchor").withColumn("number", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)))
             .select("at.row_key", F.struct("at.first", "at.end", "anchor", "stretch", "n", F.xxhash64("anchor", "number").alias("shard"),
                                            (F.pmod("stretch", "shards") == F.col("number")).alias("own")).alias("one")))
    wanted = dealt.groupBy("row_key").agg(F.collect_list("one").alias("wanted"))
    pieces = _cut_out(keyed.join(wanted, "row_key").dropDuplicates(["row_key"]).select("text", "wanted"))
    runs = search_shards(pieces, window)
    return (found.join(runs, ["anchor", "stretch"]).groupBy("row_key")
            .agg(F.collect_set(F.struct((F.col("first") + F.col("begin")).alias("first"), (F.col("first") + F.col("stop")).alias("end"))).alias("runs")))


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_removed and kept (the other words, joined by one
    space) for every row of ``docs``."""
    runs = repeated_words(docs, window)

    def start():
        def compute(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray):
            words, removed, kept = W.find_words(data, offsets), [], []
            for i, runs in enumerate(rows.column("runs").to_pylist()):
                gone = np.zeros(words.first[i + 1] - words.first[i], bool)
                for run in runs or ():
                    gone[run["first"]:run["end"]] = True
                stay = words.first[i] + np.flatnonzero(~gone)
                raw, base = data[offsets[i]:offsets[i + 1]].tobytes(), offsets[i]
                kept.append(b" ".join([raw[a:b] for a, b in zip((words.start[stay] - base).tolist(), (words.end[stay] - base).tolist(), strict=True)]).decode())
                removed.append(int(gone.sum()))
            return np.diff(words.first), removed, kept

        return compute

    rows = W.keyed(docs, "doc_id", "text").join(runs, "row_key", "left")
    return W.map_texts(rows, start, "n_words long, n_removed long, kept string", ("doc_id",), ("runs",))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document lie in passages of 35 words that occur
    elsewhere, and a digest of the rest."""
    return without_repeats(read_table(spark, base_dir, "documents")).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
