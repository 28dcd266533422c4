import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sparkworks.llm import near_duplicates as nd
from sparkworks.llm.components import connected_components
from sparkworks.llm.words import row_key

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(docs):
    """All pairs compared, with equal sets taken together."""
    by_set = defaultdict(list)
    for doc, text in docs:
        by_set[frozenset(shingles(text))].append(doc)
    sets = [s for s in by_set if s]
    root = {s: s for s in sets}

    def find(s):
        while root[s] != s:
            s = root[s]
        return s

    for i, a in enumerate(sets):
        for b in sets[:i]:
            if 3 * max(len(a), len(b)) <= 4 * min(len(a), len(b)) and 100 * len(a & b) >= 75 * len(a | b):
                root[find(a)] = find(b)
    smallest = defaultdict(list)
    for s in sets:
        smallest[find(s)] += [d for d in by_set[s] if d is not None]
    out = []
    for doc, text in docs:
        s = frozenset(shingles(text))
        component = min(smallest[find(s)], default=None) if s else doc
        out.append((doc, len(s), component, doc == component))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def made():
    """Made-up texts: groups of copies with more and more edits, chains of them, and odd rows."""
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(4))
    texts = []
    for _ in range(25):
        base = [word() for _ in range(draw.choice([3, 5, 20, 80, 300]))]
        for _ in range(draw.choice([1, 2, 3, 25])):
            copy = list(base)
            for _ in range(draw.randrange(1 + len(base) // 40)):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
            base = copy if draw.random() < 0.3 else base
    texts += [None, "", " \n", "a b", "A  b", "a b c", texts[0], texts[0].upper(), "x " * 3000]
    draw.shuffle(texts)
    return [*((i * 3 % 1009, t) for i, t in enumerate(texts)), (None, "only one"), (5, texts[4]), (5, texts[4])]


@pytest.mark.parametrize("block", [nd.BLOCK_SHINGLES, 900])
def test_groups_match_brute_force(spark, made, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", block)
    got = nd.near_duplicates(spark.createDataFrame(made, "doc_id long, text string").repartition(3)).drop("row_key").collect()
    assert sorted(map(tuple, got), key=str) == [(*r[:3], r[0] == r[2]) for r in brute(made)]


def test_one_of_each_group_stays(spark, made):
    docs = spark.createDataFrame(made, "doc_id long, text string").select("*", F.col("doc_id").alias("row_key"), F.lit("x").alias("kept"))
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted({r.doc_id for r in kept.collect()}, key=str) == sorted({r[0] for r in brute(made) if r[3]}, key=str)
    assert kept.count() == kept.distinct().count()


def test_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_repeated_rows_are_compared_once(spark):
    """Made-up texts: one row many times, and a near copy of it."""
    text = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame([(1, text)] * 500 + [(2, text + " more")], "doc_id long, text string")
    classes = docs.distinct().withColumns({"node": row_key(F.col("doc_id")), "n": F.lit(96), "buckets": F.array(F.lit(7).cast("long"))})
    assert nd.texts_in_places(docs, nd.meeting_places(classes)).count() == 2
    assert {tuple(r)[1:] for r in nd.near_duplicates(docs).collect()} == {(1, 96, 1, True), (2, 97, 1, False)}


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (301, 300), (300, 301), (5, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 300: 300, 301: 300}


def test_document_query(spark, small_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, nd.duplicate_groups(spark, small_dir).collect()), key=str) == brute(docs)
