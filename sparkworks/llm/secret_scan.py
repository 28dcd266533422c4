"""Secrets in texts, found through a trigram index.

From every rule's regular expression a Boolean query over trigrams is
derived: text that lacks them cannot match.  Each slice of texts gets an
inverted index of the trigrams that the rules ask for; intersecting and
uniting its postings gives the texts worth reading, and only those are
searched with the expression.  A rule without mandatory trigrams reads every
text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.llm import words as W
from sparkworks.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  A match counts if ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
)
#: Public formats of issued credentials.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment_key", r"[sr]k_live_[A-Za-z0-9]{16,}"),
    Rule("maps_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)

#: Strings that one part of an expression is spelled out to at most.
MOST_STRINGS = 64

Clause = frozenset[frozenset[str]]


def trigram_query(pattern: str) -> list[Clause]:
    """Clauses that all hold for any text with a match.  A clause lists
    alternatives, each a set of lower-case trigrams that occur together."""
    clauses: list[Clause] = []

    def close(strings: set[str]) -> None:
        """Make a clause of what a stretch of the expression spells."""
        if all(len(s) >= 3 for s in strings):
            clauses.append(frozenset(frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings))

    def spelled(part: tuple) -> set[str] | None:
        """All strings that a part stands for, if they are few."""
        kind, value = part
        if kind is op.LITERAL:
            return {chr(value).lower()} if value < 128 else None
        if kind is op.IN and all(k is op.LITERAL and v < 128 for k, v in value):
            return {chr(v).lower() for _, v in value}
        if kind is op.SUBPATTERN:
            return joined(value[-1])
        if kind is op.BRANCH:
            found = [joined(x) for x in value[1]]
            return None if None in found else set().union(*found)
        if kind is op.MAX_REPEAT and value[0] >= 0 and value[1] <= 2:
            one = joined(value[2])
            return None if one is None else {"".join(x) for n in range(value[0], value[1] + 1) for x in product(one, repeat=n)}
        return None

    def joined(parts) -> set[str] | None:
        out = {""}
        for part in parts:
            more = spelled(part)
            if more is None or len(out) * len(more) > MOST_STRINGS:
                return None
            out = {a + b for a in out for b in more}
        return out

    def walk(parts) -> None:
        stretch = {""}
        for part in parts:
            more = spelled(part)
            if more is not None and len(stretch) * len(more) <= MOST_STRINGS:
                stretch = {a + b for a in stretch for b in more}
                continue
            close(stretch)
            stretch = more or {""}
            if more is None and part[0] is op.SUBPATTERN:
                walk(part[1][-1])
            elif more is None and part[0] is op.MAX_REPEAT and part[1][0] > 0:
                walk(part[1][2])
        close(stretch)

    walk(_parser.parse(pattern, re.ASCII))
    return clauses


class TrigramIndex:
    """Postings of the wanted trigrams, for one slice of texts after another."""

    def __init__(self, queries: list[list[Clause]]):
        self.wanted = sorted({t for query in queries for clause in query for strings in clause for t in strings})
        self.number = np.full(1 << 24, -1, np.int16)
        for i, (a, b, c) in enumerate(self.wanted):
            self.number[ord(a) << 16 | ord(b) << 8 | ord(c)] = i

    def read(self, data: np.ndarray, offsets: np.ndarray) -> None:
        low = W.FOLD_ASCII[data].astype(np.uint32)
        found = self.number[low[:-2] << 16 | low[1:-1] << 8 | low[2:]] if len(low) > 2 else np.zeros(0, np.int16)
        at = np.flatnonzero(found >= 0)
        texts = np.searchsorted(offsets, at, "right") - 1
        pairs = np.unique(found[at].astype(np.int64) << 32 | texts)
        borders = np.searchsorted(pairs, np.arange(len(self.wanted) + 1) << 32)
        self.postings = {t: pairs[a:b] & 0xFFFFFFFF for t, a, b in zip(self.wanted, borders[:-1], borders[1:], strict=True)}
        self.texts = np.arange(len(offsets) - 1)

    def candidates(self, query: list[Clause]) -> np.ndarray:
        """Texts for which every clause holds: all of them for an empty query."""
        both = lambda sets: reduce(lambda a, b: np.intersect1d(a, b, assume_unique=True), sets, self.texts)
        return both(reduce(np.union1d, [both(self.postings[t] for t in strings) for strings in clause]) for clause in query)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of ``docs`` (text) and ``secrets``: kind, start and end
    of every match in characters, by start and then in the rules' order.

    Each rule's matches are the leftmost ones that don't overlap; those with
    too short a group are dropped afterwards.  Rules may overlap each other.
    Null and empty texts have none; each repeated row gets its own list."""

    def start():
        queries = [trigram_query(r.pattern) for r in rules]
        index, compiled = TrigramIndex(queries), [re.compile(r.pattern, re.ASCII) for r in rules]

        def compute(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray):
            index.read(data, offsets)
            texts, found = rows.column("text"), [[] for _ in range(rows.num_rows)]
            for order, (rule, query, search) in enumerate(zip(rules, queries, compiled, strict=True)):
                some = index.candidates(query)
                for i, text in zip(some.tolist(), texts.take(pa.array(some)).to_pylist(), strict=True):
                    found[i] += [(m.start(), order, m.end()) for m in search.finditer(text or "") if len(m[rule.group]) >= rule.least]
            return ([[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(x)] for x in found],)

        return compute

    return W.map_texts(docs, start, "secrets array<struct<kind: string, start: long, end: long>>", keep)


def _joined(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of each document: counts and a digest of the three base kinds,
    and all spans as kind:start:end."""
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"].isin([r.kind for r in BASE_RULES]))
    return find_secrets(read_table(spark, base_dir, "documents")).select(
        "doc_id", *[count(r.kind) for r in BASE_RULES], F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans"))
