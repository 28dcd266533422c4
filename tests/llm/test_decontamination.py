import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from sparkworks.llm import decontamination
from sparkworks.llm.decontamination import benchmark_overlap, leaked_words, n_leaked, remove_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def folded(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute(docs, items, window=10):
    out = []
    for doc, text in docs:
        words, hit, found = folded(text), set(), set()
        for item, body in items:
            body = folded(body)
            size = min(window, len(body))
            grams = {tuple(body[i:i + size]) for i in range(len(body) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in grams:
                    hit.update(range(i, i + size))
                    found.add(item)
        ids = sorted(str(i) for i in found if i is not None)
        out.append((doc, len(words), len(hit), ids))
    return sorted(out, key=str)


def rows(spark, docs, items, **how):
    table = leaked_words(spark.createDataFrame(docs, "doc_id long, text string"),
                         spark.createDataFrame(items, "item_id long, text string"), **how)
    return sorted([tuple(r) for r in table.select("doc_id", "n_words", n_leaked(), "leaked_items").collect()], key=str)


@pytest.fixture(scope="module")
def made():
    """Made-up texts over few words, so that partial matches are common."""
    draw = random.Random(5)
    word = lambda: draw.choice(["a", "b", "C", "é", "x1"])
    items = [(i, " ".join(word() for _ in range(draw.choice([0, 1, 4, 7, 10, 14, 30])))) for i in range(12)]
    items = [x for x in items if len(x[1].split()) != 1] + [(3, items[3][1]), (None, " ".join("abCabCabbbCa")), (40, None)]
    docs = [(i, "".join(word() + draw.choice([" ", "-", "\n", ", "]) for _ in range(draw.choice([0, 5, 60, 400])))) for i in range(40)]
    docs += [(100, items[5][1]), (100, items[5][1]), (None, "x " + items[-2][1]), (101, None), (102, "")]
    return docs, items


def test_matches_brute_force(spark, made):
    docs, items = made
    assert rows(spark, docs, items) == brute(docs, items)


def test_blocks_give_the_same_result(spark, made, monkeypatch):
    docs, items = made
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 60)
    assert rows(spark, docs, items) == brute(docs, items)


def test_empty_tables(spark):
    assert rows(spark, [], [(1, "a b")]) == []
    assert rows(spark, [(1, "a b")], []) == [(1, 2, 0, [])]


def test_passages_are_cut_and_covered_texts_dropped(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([
        (1, f"Kept before, {passage}! and kept after with quite enough words to stay above half", "en", "x"),
        (2, passage, "en", "x"), (3, None, "en", None), (4, "clean", None, "x")],
        "doc_id long, text string, lang string, n_words string")
    got = {r.doc_id: r for r in remove_leaks(docs, spark.createDataFrame([(7, passage)], "item_id long, text string")).collect()}
    assert sorted(got) == [1, 3, 4]
    assert got[1].text == "Kept before, ! and kept after with quite enough words to stay above half"
    assert got[4].text == "clean" and got[3].text is None and got[1].n_words == "x"


def test_document_query(spark, small_dir):
    got = benchmark_overlap(spark, small_dir)
    read = lambda name: [tuple(r) for r in spark.read.parquet(f"{small_dir}/{name}.parquet").select(F.col(got.columns[0] if name == "documents" else "item_id"), "text").collect()]
    want = [(d, n, h, len(i), hashlib.sha256(",".join(i).encode()).hexdigest(), h > 0) for d, n, h, i in brute(read("documents"), read("benchmark"))]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert any(r[-1] for r in want)
