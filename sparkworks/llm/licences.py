"""Licence notices in texts, found by a trained paragraph classifier.

A multinomial logistic regression over hashed word n-grams tells licence
families from ordinary paragraphs.  It learns from notices built around the
licences' names and opening sentences, and from a bounded sample of
paragraphs of the corpus.  Its threshold for "no known licence" is set on
held-out ordinary paragraphs.  It reads every paragraph in windows of a few
words; where it predicts a licence, the wording must also repeat enough of a
template of that family, however line breaks wrap it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.llm import words as W
from sparkworks.sources.tables import read_table

#: Names and opening sentences by licence family, without version numbers.
TEMPLATES = {
    "apache": ("Apache License", "Apache Licence", "Apache Software License", "Apache-2.0", "Apache 2.0"),
    "mit": ("MIT License", "MIT Licence", "License: MIT", "License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    "gpl": ("GNU General Public License", "GNU General Public Licence", "GNU GPL", "GPL version", "GPL v2", "GPL v3", "GPL-2.0", "GPL-3.0"),
    "lgpl": ("GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL version", "LGPL v2", "LGPL v3", "LGPL-2.1", "LGPL-3.0"),
    "agpl": ("GNU Affero General Public License", "GNU AGPL", "AGPL version", "AGPL v3", "AGPL-3.0"),
    "bsd": ("BSD License", "BSD Licence", "BSD 3-Clause", "BSD 2-Clause", "BSD-style license",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    "mpl": ("Mozilla Public License", "Mozilla Public Licence", "MPL version", "MPL-2.0", "MPL 1.1"),
    "cc-by": ("CC BY", "Creative Commons Attribution"),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-ShareAlike", "Creative Commons Attribution-Share Alike"),
    "cc-by-nc": ("CC BY-NC", "Creative Commons Attribution-NonCommercial", "Creative Commons Attribution-Non-Commercial"),
    "cc0": ("CC0 1.0", "CC0 Universal", "Creative Commons Zero", "Creative Commons CC0"),
}
LEADS = ("", "Licensed under the", "Licensed under", "Released under the", "This work is licensed under the", "This work is licensed under a", "Distributed under the",
         "This file is available under", "redistribute it and/or modify it under the terms of the", "is subject to the terms of the")
#: What may follow a name.
VERSIONS = ("", ", version 3", ", Version 2.0", " v2.0", " 4.0 International License", " 3.0 Unported License", " as published by the Free Software Foundation")
FAMILIES = ("", *TEMPLATES)  # the first is no known licence

FEATURES = 1 << 14
GRAM = 3
#: Ordinary paragraphs that the classifier learns from; half as many more set its threshold.
SAMPLE = 4000
#: Share of ordinary paragraphs that may pass the threshold; the templates then rule them out.
FALSE_ALARMS = 0.01
#: Share of a template's word pairs that a notice has to repeat, close together.
OVERLAP = 0.8
#: Words that the classifier reads at a time; a short window for names within ordinary sentences.
WINDOWS = (8, 24)
#: Words whose windows are scored together.
CHUNK = 1 << 16
#: Runs of up to 60 words of one line, of which the sample of ordinary text is made.
PIECE = r"(?:\S{1,99}[^\S\n]*){1,60}"
#: Last bytes of a sentence: . ! ? : ; and the full-width stop, exclamation and question marks.
STOPS = np.array([*b".!?:;", *(int.from_bytes(c.encode()) for c in "。！？")])
UNQUOTED = W.NOT_SPACE & ~W.byte_set("\"')]*/#")


def _grams(words: W.Words, hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of the runs of words: run and hashed n-gram of up to GRAM words."""
    runs, found = [], []
    for size in range(1, GRAM + 1):
        counts = np.maximum(end - start - size + 1, 0)
        runs.append(np.repeat(np.arange(len(start)), counts))
        found.append(W.gram_hashes(hashes, size)[W.ranges(start, counts)])
    return np.concatenate(runs), (np.concatenate(found) % np.uint64(FEATURES)).astype(np.int64)


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[W.Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of the texts, the first word of every line that has any, and
    which of these lines follow a gap (a line without words, or the text's
    start) and which begin a paragraph.

    A paragraph ends at a gap or with a line that ends a sentence; other line
    breaks only wrap it.  Comment marks are no words."""
    words = W.find_words(data, offsets, W.ALNUM, fold=True)
    breaks = np.flatnonzero(data == 10)
    new = np.zeros(len(words.start) + 1, bool)
    new[words.first] = True
    new[np.searchsorted(words.start, breaks)] = True
    begin = np.flatnonzero(new[:-1])
    at = words.start[begin]
    row = np.searchsorted(breaks, at)  # line breaks before each line
    gap = np.ones(len(begin), bool)
    gap[1:] = np.diff(row) > 1
    gap |= np.isin(begin, words.first)
    seen = np.flatnonzero(UNQUOTED[data])
    ended = np.ones(len(begin), bool)
    if len(breaks):
        last = seen[np.maximum(np.searchsorted(seen, breaks[np.maximum(row - 1, 0)]) - 1, 0)] if len(seen) else np.zeros(len(begin), int)
        wide = sum(data[np.maximum(last - k, 0)].astype(np.int64) << 8 * k for k in range(3))
        ended = np.isin(data[last], STOPS) | np.isin(wide, STOPS)
    return words, begin, gap, gap | ended


def _features(texts: list[str]) -> list:
    """A sparse vector of n-gram counts for each text."""
    raw = [t.replace("\n", " ").encode() for t in texts]
    words = W.find_words(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]), W.ALNUM, fold=True)
    runs, grams = _grams(words, words.hashes(), words.first[:-1], words.first[1:])
    cells, times = np.unique(runs * FEATURES + grams, return_counts=True)
    borders = np.searchsorted(cells, np.arange(len(texts) + 1) * FEATURES)
    return [Vectors.sparse(FEATURES, (cells[a:b] % FEATURES).tolist(), times[a:b].tolist()) for a, b in zip(borders[:-1], borders[1:], strict=True)]


@dataclass
class Classifier:
    weights: np.ndarray  # features x families, less those of no licence
    bias: np.ndarray
    least: float         # log odds against no licence that a notice needs

    def odds(self, hashes: np.ndarray, block: np.ndarray) -> np.ndarray:
        """Log odds of each family but the first against none: for each word,
        the most likely window that begins there and stays in its block."""
        n = len(hashes)
        total = np.zeros((n + 1, len(self.bias) - 1))
        for size in range(1, min(GRAM, n) + 1):
            inside = block[:n - size + 1] == block[size - 1:]
            grams = (W.gram_hashes(hashes, size) % np.uint64(FEATURES)).astype(np.int64)
            total[1:n - size + 2][inside] += self.weights[grams[inside], 1:]
        np.cumsum(total, axis=0, out=total)
        at, end = np.arange(n), np.searchsorted(block, block, "right")
        return np.maximum.reduce([total[np.minimum(at + size, end)] - total[at] for size in WINDOWS]) + self.bias[1:]

    def predicted(self, hashes: np.ndarray, block: np.ndarray) -> np.ndarray:
        """Which words lie in a window that speaks of some licence."""
        marks, width = np.zeros(len(hashes) + 1, np.int64), max(WINDOWS)
        for a in range(0, len(hashes), CHUNK):
            b = a + CHUNK + width
            hits = a + np.flatnonzero((self.odds(hashes[a:b], block[a:b])[:CHUNK] > self.least).any(1))
            np.add.at(marks, hits, 1)
            np.add.at(marks, np.minimum(hits + width, len(hashes)), -1)
        return np.cumsum(marks[:-1]) > 0


def train(docs: DataFrame) -> Classifier:
    """Fit on notices and on paragraphs of a sample of ``docs``.

    It holds pieces of the whole texts with the smallest hashes, so it is the
    same in every run.  Pieces that speak of licences or repeat a template stay
    out of it."""
    spark = docs.sparkSession
    hashed = docs.where("text is not null").select(F.xxhash64("text").alias("hash"), "text")
    smallest = spark.createDataFrame(hashed.select("hash").distinct().orderBy("hash").limit(SAMPLE // 4).collect(), "hash long")
    pieces = hashed.join(F.broadcast(smallest), "hash").select(F.explode(F.regexp_extract_all("text", F.lit(PIECE), 0)).alias("piece")).distinct()
    texts = [r.piece for r in pieces.orderBy(F.xxhash64("piece"), "piece").limit(2 * SAMPLE).collect()]
    templates = Templates()
    plain = [t for t in texts if "licen" not in t.lower() and not templates.match(t)][:SAMPLE * 3 // 2] or ["no text"]
    kept, held = plain[:max(1, len(plain) * 2 // 3)], plain[len(plain) * 2 // 3:]
    notices = [(k, f"{lead} {t}{version}{tail}") for k, f in enumerate(FAMILIES) for t in TEMPLATES.get(f, ()) for n, lead in enumerate(LEADS)
               for version in (VERSIONS[n % len(VERSIONS)], VERSIONS[(n + 3) % len(VERSIONS)]) for tail in ("", ". " + " ".join(kept[len(t) % len(kept)].split()[:12]))]
    rows = [*zip([float(k) for k, _ in notices], _features([t for _, t in notices]), strict=True), *((0.0, v) for v in _features(kept))]
    model = LogisticRegression(family="multinomial", regParam=1e-5, maxIter=40, standardization=False).fit(spark.createDataFrame(rows, ["label", "features"]).coalesce(2))
    weights, bias = model.coefficientMatrix.toArray().T, model.interceptVector.toArray()
    fitted = Classifier((weights - weights[:, :1]).astype(np.float32), bias - bias[0], 0.0)
    highest = [odds.max() for t in held if len(odds := fitted.odds(h := _hashes(t), np.zeros(len(h), np.int64)))]
    if highest:
        fitted.least = max(0.0, float(np.quantile(highest, 1 - FALSE_ALARMS)))
    return fitted


def _hashes(text: str) -> np.ndarray:
    raw = text.encode()
    return W.find_words(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]), W.ALNUM, fold=True).hashes()


class Templates:
    """Word pairs of all templates, in one sorted table."""

    def __init__(self):
        texts = [(FAMILIES.index(f), t) for f, ts in TEMPLATES.items() for t in ts]
        self.family = [f for f, _ in texts]
        pairs = [np.unique(self._pairs(t)) for _, t in texts]
        self.sizes = [len(p) for p in pairs]
        self.table = np.unique(np.concatenate(pairs))
        self.members = [np.isin(self.table, p) for p in pairs]

    @staticmethod
    def _pairs(text: str) -> np.ndarray:
        return W.gram_hashes(_hashes(text), 2)

    def match(self, text: str) -> bool:
        """Whether a text repeats half of any template."""
        found = np.isin(self.table, self._pairs(text))
        return any(2 * (found & m).sum() >= n for m, n in zip(self.members, self.sizes, strict=True))

    def places(self, hashes: np.ndarray, block: np.ndarray) -> list[tuple[int, int, int]]:
        """First word, end and family of each stretch of words in one block
        that repeats enough of a template; a template's word may be missing or
        replaced, so a stretch may be a quarter longer than the template."""
        pairs = W.gram_hashes(hashes, 2)
        which = np.minimum(np.searchsorted(self.table, pairs), len(self.table) - 1)
        at = np.flatnonzero((self.table[which] == pairs) & (block[:-1] == block[1:])) if len(pairs) else np.zeros(0, int)
        which, found = which[at], []
        for family, member, size in zip(self.family, self.members, self.sizes, strict=True):
            mine = member[which]
            where, ids, need = at[mine], which[mine], int(np.ceil(OVERLAP * size))
            near = where[need - 1:] - where[:len(where) - need + 1] < size * 5 // 4 if len(where) >= need else np.zeros(0, bool)
            for i in np.flatnonzero(near).tolist():
                last = int(np.searchsorted(where, where[i] + size * 5 // 4))
                if len(set(ids[i:last].tolist())) >= need and block[where[i]] == block[where[last - 1]]:
                    found.append((int(where[i]), int(where[last - 1]) + 2, family))
        return sorted(found)


def find_licences(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of ``docs`` (text), n_paragraphs, and licences: family,
    first word and end of the lines that hold each notice, and the log odds
    for it.

    A notice may be wrapped over several lines, but holds no blank one.  Null
    and empty texts have none; repeated rows are answered alike.  Families are
    the keys of TEMPLATES."""
    model = docs.sparkSession.sparkContext.broadcast(train(docs))

    def start():
        templates = Templates()

        def compute(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray):
            words, begin, gap, new = lines(data, offsets)
            hashes, found = words.hashes(), [[] for _ in range(rows.num_rows)]
            block = np.repeat(np.cumsum(gap), np.diff(np.append(begin, len(hashes))))
            near = np.flatnonzero(model.value.predicted(hashes, block))
            # Each run of predicted words is compared with the templates by itself.
            runs = np.cumsum(np.diff(near, prepend=-2) > 1) + block[near]
            line_ends = np.append(begin, len(hashes))
            notices: list[list] = []  # first word, end, and log odds by family
            for first, end, family in templates.places(hashes[near], runs):
                first, end = int(near[first]), int(near[end - 1]) + 1
                low = max(first - max(WINDOWS), 0)
                odds = float(model.value.odds(hashes[low:end + max(WINDOWS)], block[low:end + max(WINDOWS)])[:first - low + 1, family - 1].max())
                if odds <= model.value.least:
                    continue
                if notices and first < notices[-1][1]:
                    notices[-1][1] = max(notices[-1][1], end)
                    notices[-1][2][family] = max(odds, notices[-1][2].get(family, odds))
                else:
                    notices.append([first, end, {family: odds}])
            for first, end, families in notices:
                best, text = max(families, key=families.get), int(np.searchsorted(words.first, first, "right")) - 1
                base, held = int(words.first[text]), found[text]
                line, after = int(np.searchsorted(begin, first, "right")) - 1, int(np.searchsorted(begin, end))
                notice = {"family": FAMILIES[best], "first": int(begin[line]) - base, "end": int(line_ends[after]) - base, "log_odds": families[best]}
                if not any(h["family"] == notice["family"] and h["end"] > notice["first"] for h in held):
                    held.append(notice)
            return np.bincount(np.searchsorted(words.first, begin[new], "right") - 1, minlength=rows.num_rows), found

        return compute

    return W.map_texts(docs, start, "n_paragraphs long, licences array<struct<family: string, first: long, end: long, log_odds: double>>", keep)


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices of each document."""
    return find_licences(read_table(spark, base_dir, "documents"))
