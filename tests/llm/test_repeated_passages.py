import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from sparkworks.llm import repeated_passages as rp
from sparkworks.llm.fm_index import WordIndex

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(docs, window):
    split = [(doc, WORD.findall(text or "")) for doc, text in docs]
    seen = Counter(tuple(words[i:i + window]) for _, words in split for i in range(len(words) - window + 1))
    out = []
    for doc, words in split:
        gone = {i + k for i in range(len(words) - window + 1) if seen[tuple(words[i:i + window])] > 1 for k in range(window)}
        out.append((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=str)


def test_index_finds_longest_matches():
    draw = np.random.default_rng(4)
    sequences = [draw.integers(1, 4, draw.integers(0, 40)) for _ in range(20)]
    weights = draw.integers(1, 3, len(sequences))
    ids, first = np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
    index = WordIndex(ids, first, weights, 5)
    text = draw.integers(1, 5, 80)
    for least in (1, 2, 5):
        got = index.match_lengths(text, np.arange(9, 81), np.full(72, 9), np.full(72, least))
        for end, length in zip(range(9, 81), got.tolist(), strict=True):
            weight = lambda n: sum(w * sum(np.array_equal(s[i:i + n], text[end - n:end]) for i in range(len(s) - n + 1)) for s, w in zip(sequences, weights, strict=True))
            assert length == 9 or weight(length + 1) < least
            assert length == 0 or weight(length) >= least


@pytest.mark.parametrize(("window", "stretches"), [(35, rp.SHARD_STRETCHES), (7, 3), (3, 50)])
def test_matches_brute_force(spark, monkeypatch, window, stretches):
    """Made-up texts that share passages, with repeats inside one text, copies and odd rows."""
    monkeypatch.setattr(rp, "SHARD_STRETCHES", stretches)
    draw = random.Random(window)
    word = lambda: draw.choice(["a", "B", "b", "é", "cc", "日本", "d,", "e"])
    passages = [[word() for _ in range(draw.choice([20, 35, 36, 90]))] for _ in range(8)]
    texts = []
    for _ in range(60):
        words = []
        for _ in range(draw.randrange(5)):
            words += draw.choice(passages) if draw.random() < 0.4 else [word() for _ in range(draw.choice([1, 30, 100]))]
        texts.append("".join(w + draw.choice([" ", "\n", "  "]) for w in words))
    texts += [None, "", "x " * 200, texts[0], texts[0], " ".join(passages[0] * 2)]
    docs = [*enumerate(texts), (None, texts[1]), (3, texts[3]), (3, texts[3])]
    got = rp.without_repeats(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), window).collect()
    assert sorted(map(tuple, got), key=str) == brute(docs, window)


def test_stretches_with_one_hash_stay_apart(spark, monkeypatch):
    """Made-up texts; every stretch gets the same hash, so only anchors tell them apart."""
    monkeypatch.setattr(rp.W, "run_hashes", lambda words, start, end: np.zeros(len(start), np.uint64))
    words = lambda a, n: " ".join(f"{a}{i}" for i in range(n))
    docs = [(0, words("a", 5)), (1, words("a", 5)), (2, f"{words('b', 5)} {words('c', 9)}"), (3, words("b", 5)), (4, words("d", 5))]
    got = rp.without_repeats(spark.createDataFrame(docs, "doc_id long, text string"), 5).collect()
    assert sorted(map(tuple, got), key=str) == brute(docs, 5)


def test_empty_table(spark):
    assert rp.without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_document_query(spark, odd_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]
    want = [(*r[:3], hashlib.sha256(r[3].encode()).hexdigest()) for r in brute(docs, 35)]
    assert sorted(map(tuple, rp.repeated_passages(spark, odd_dir).collect()), key=str) == sorted(want, key=str)
