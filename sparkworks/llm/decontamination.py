"""Benchmark passages in training texts, found with a suffix automaton.

All items of a benchmark form one generalised suffix automaton over words.
Training texts stream through it; after each word it knows the longest run,
ending there, that occurs in any item.  Wherever that run reaches the window
length, the window's words are marked as leaked.  Items shorter than a window
count when they occur whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.llm import words as W
from sparkworks.session import materialize
from sparkworks.sources.tables import read_table

#: Characters of benchmark text in one automaton, so that what a task holds is bounded.
BLOCK_CHARS = 1_000_000


class ItemAutomaton:
    """Generalised suffix automaton of word sequences.

    ``items[s]`` lists the items with a full window that ends in state ``s``;
    ``short[s]`` lists (length, item) of the whole short items that end there
    or in a suffix of it."""

    def __init__(self, sequences: list[tuple[str | None, list[int]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, sequence in sequences:
            last = 0
            for word in sequence:
                last = self._extend(last, word)
        self.items: dict[int, set] = {}
        whole: dict[int, set] = {}
        for item, sequence in sequences:
            state = 0
            for at, word in enumerate(sequence, 1):
                state = self.next[state][word]
                if at >= window:
                    self.items.setdefault(self.top(state), set()).add(item)
            if 0 < len(sequence) < window:
                whole.setdefault(state, set()).add((len(sequence), item))
        self.short: dict[int, list] = {}
        if whole:
            for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
                if found := [*self.short.get(self.link[state], ()), *whole.get(state, ())]:
                    self.short[state] = found

    def _new(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(edges)
        return len(self.link) - 1

    def _extend(self, last: int, word: int) -> int:
        """State of the longest sequence after one more word."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        state, at = self._new(self.length[last] + 1, 0, {}), last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at >= 0:
            known = self.next[at][word]
            self.link[state] = known if self.length[known] == self.length[at] + 1 else self._split(at, word, known)
        return state

    def _split(self, at: int, word: int, known: int) -> int:
        """Give the shorter runs of state ``known`` a state of their own."""
        copy = self._new(self.length[at] + 1, self.link[known], dict(self.next[known]))
        self.link[known] = copy
        while at >= 0 and self.next[at].get(word) == known:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def top(self, state: int) -> int:
        """The suffix state that holds the run of exactly one window."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def search(self, sequence: list[int]) -> tuple[list[tuple[int, int]], set]:
        """Leaked runs as (first word, end) and the items they come from."""
        state = matched = 0
        runs, found = [], set()
        for at, word in enumerate(sequence, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            if matched >= self.window:
                runs.append((at - self.window, at))
                found |= self.items[self.top(state)]
            for length, item in self.short.get(state, ()):
                if length <= matched:
                    runs.append((at - length, at))
                    found.add(item)
        return runs, found


class Matcher:
    """The automaton with the arrays that map hashed words to its alphabet.

    Only stretches whose every word pair occurs in some item can hold a leak
    of two words or more, so the automaton reads just those."""

    def __init__(self, rows: list[tuple[str | None, str | None]], window: int):
        words = W.find_words(*_joined([text or "" for _, text in rows]), W.ALNUM, fold=True)
        hashes = words.hashes()
        self.words = np.unique(hashes)
        ids = np.searchsorted(self.words, hashes).tolist()
        sequences = [(item, ids[a:b]) for (item, _), a, b in zip(rows, words.first[:-1], words.first[1:], strict=True)]
        self.pairs = np.unique(W.gram_hashes(hashes, 2)[W.whole_grams(words.first, 2)])
        self.shortest = min((min(len(s), window) for _, s in sequences if s), default=0)
        self.automaton = ItemAutomaton(sequences, window)

    def leaks(self, words: W.Words) -> dict[int, tuple[list[tuple[int, int]], set]]:
        """Leaked runs of the slice's words and their items, by text."""
        if not self.shortest:
            return {}
        hashes = words.hashes()
        ids = _lookup(self.words, hashes)
        joined = _lookup(self.pairs, W.gram_hashes(hashes, 2)) >= 0
        joined[words.first[1:-1][(words.first[1:-1] > 0) & (words.first[1:-1] < len(hashes))] - 1] = False
        start = np.flatnonzero((ids >= 0) & ~np.concatenate([[False], joined])[:len(ids)])
        end = np.flatnonzero((ids >= 0) & ~np.concatenate([joined, [False]])[:len(ids)]) + 1
        long = end - start >= self.shortest
        texts, out = np.searchsorted(words.first, start[long], "right") - 1, {}
        for text, a, b in zip(texts.tolist(), start[long].tolist(), end[long].tolist(), strict=True):
            runs, items = self.automaton.search(ids[a:b].tolist())
            if runs:
                all_runs, all_items = out.setdefault(text, ([], set()))
                all_runs += [(a + x, a + y) for x, y in runs]
                all_items |= items
        return out


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    raw = [t.encode() for t in texts]
    return np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])


def _lookup(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of each key in a sorted table, -1 where it is missing."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


def _blocks(benchmark: DataFrame) -> list[DataFrame]:
    """The benchmark in parts of bounded size."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where(F.col("text").isNotNull())
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = -(-chars // BLOCK_CHARS) or 1
    return [items.where(F.pmod(F.xxhash64("text"), F.lit(count)) == i) for i in range(count)]


def leaked_words(docs: DataFrame, benchmark: DataFrame, window: int = 10, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Words of each text that lie inside a benchmark passage.

    ``docs`` needs ``text``; ``benchmark`` needs ``item_id`` and ``text``.
    Returns the ``keep`` columns and n_words, leaked_runs (first word and end
    of each disjoint run, flat) and leaked_items (ids, sorted as strings).
    Null and empty texts have no words and no leaks.  An item without words is
    skipped, one without an id marks words but isn't listed, and repeated rows
    of either table change nothing.  Benchmarks too large for one automaton
    are searched block by block, with results kept between the blocks."""
    blocks = _blocks(benchmark)
    found = "leaked_runs array<long>, leaked_items array<string>"
    docs = docs.select(*dict.fromkeys([*keep, "text"])).withColumns({
        "leaked_runs": F.array().cast("array<long>"), "leaked_items": F.array().cast("array<string>")})
    for number, block in enumerate(blocks, 1):
        shared = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in block.collect()])

        def start(shared=shared):
            matcher = Matcher(shared.value, window)

            def compute(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray):
                words = W.find_words(data, offsets, W.ALNUM, fold=True)
                runs, items = rows.column("leaked_runs").to_pylist(), rows.column("leaked_items").to_pylist()
                for text, (new, ids) in matcher.leaks(words).items():
                    first = int(words.first[text])
                    old = zip(runs[text][::2], runs[text][1::2], strict=True)
                    runs[text] = _merged([*old, *((a - first, b - first) for a, b in new)])
                    items[text] = sorted({*items[text], *ids} - {None})
                return np.diff(words.first), runs, items

            return compute

        more = number < len(blocks)
        docs = W.map_texts(docs, start, f"n_words long, {found}", [*keep, *["text"] * more], ["leaked_runs", "leaked_items"])
        docs = materialize(docs) if more else docs
    return docs


def _merged(runs: list[tuple[int, int]]) -> list[int]:
    """Disjoint runs in order, as a flat list."""
    out: list[int] = []
    for a, b in sorted(runs):
        if out and a <= out[-1]:
            out[-1] = max(out[-1], b)
        else:
            out += [a, b]
    return out


def n_leaked() -> F.Column:
    """Number of words in ``leaked_runs``."""
    return F.aggregate(F.transform("leaked_runs", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)), F.lit(0).cast("long"), lambda a, x: a + x)


def remove_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_share: float = 0.5) -> DataFrame:
    """Cut benchmark passages out of the texts; drop texts that consist of
    them by more than ``max_share`` of the words.

    All columns of ``docs`` are kept; ``n_chars`` follows the text.  A passage goes from its first word's first byte to its last word's
    last byte.  Null and empty texts stay as they are."""
    marked = leaked_words(W.pack(docs), benchmark, window, ("row", "text"))
    marked = marked.where(n_leaked() <= F.col("n_words") * max_share)

    def start():
        def compute(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray):
            texts, runs = rows.column("text").to_pylist(), rows.column("leaked_runs").to_pylist()
            if any(runs):
                words = W.find_words(data, offsets, W.ALNUM)
                for i, flat in enumerate(runs):
                    if flat:
                        raw, base = texts[i].encode(), int(offsets[i])
                        cuts = [0]
                        for a, b in zip(flat[::2], flat[1::2], strict=True):
                            cuts += [int(words.start[words.first[i] + a]) - base, int(words.end[words.first[i] + b - 1]) - base]
                        cuts.append(len(raw))
                        texts[i] = b"".join(raw[x:y] for x, y in zip(cuts[::2], cuts[1::2], strict=True)).decode()
            return (texts,)

        return compute

    return W.unpack(W.map_texts(marked, start, "text string", ["row"], ["leaked_runs"]), docs)


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items:
    doc_id, n_words, n_hit, n_items, items_sha256 (of the comma-joined ids)
    and contaminated."""
    marked = leaked_words(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return marked.select("doc_id", "n_words", n_leaked().alias("n_hit"),
                         F.size("leaked_items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("leaked_items", ","), 256).alias("items_sha256"),
                         (n_leaked() > 0).alias("contaminated"))
