import math
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkworks.llm import hidden_markov as hm

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def model(ids, seed=1):
    draw = np.random.default_rng(seed)
    share = lambda *size: (x := draw.uniform(0.1, 1, size)) / x.sum(-1, keepdims=True)
    return hm.Model(share(hm.STATES), share(hm.STATES, hm.STATES), share(hm.STATES, ids).T)


def paths(m, text):
    """Probability of every path of states through a short text."""
    for path in product(range(hm.STATES), repeat=len(text)):
        p = m.start[path[0]] * m.emit[text[0], path[0]]
        for a, b, w in zip(path[:-1], path[1:], text[1:], strict=True):
            p *= m.move[a, b] * m.emit[w, b]
        yield path, p


TEXTS = [[2, 0, 3, 1], [1], [3, 3, 1]]


def flat():
    return np.concatenate(TEXTS), np.cumsum([0, *map(len, TEXTS)])


def test_forward_recursion_sums_all_paths():
    m = model(4)
    want = [math.log10(sum(p for _, p in paths(m, t))) for t in TEXTS]
    assert np.allclose(hm.log_likelihoods(m, *flat()), want)


def test_expected_counts_match_all_paths():
    m = model(4)
    start, move, emit = np.zeros(hm.STATES), np.zeros((hm.STATES,) * 2), np.zeros((4, hm.STATES))
    for text in TEXTS:
        found = list(paths(m, text))
        total = sum(p for _, p in found)
        for path, p in found:
            start[path[0]] += p / total
            for a, b in zip(path[:-1], path[1:], strict=True):
                move[a, b] += p / total
            for w, s in zip(text, path, strict=True):
                emit[w, s] += p / total
    for got, want in zip(hm.expected_counts(m, *flat()), (start, move, emit), strict=True):
        assert np.allclose(got, want, atol=1e-4)


def test_expected_counts_of_long_texts():
    """Plain recursions without scaling, over texts of hundreds of words."""
    m, draw = model(4), np.random.default_rng(0)
    texts = [draw.integers(0, 4, n) for n in (323, 1, 200, 65)]
    start, move, emit = np.zeros(hm.STATES), np.zeros((hm.STATES,) * 2), np.zeros((4, hm.STATES))
    for text in texts:
        forward, backward = [m.start * m.emit[text[0]]], [np.ones(hm.STATES)]
        for word in text[1:]:
            forward.append(forward[-1] @ m.move * m.emit[word])
        for word in text[:0:-1]:
            backward.insert(0, m.move @ (m.emit[word] * backward[0]))
        total = forward[-1].sum()
        start += forward[0] * backward[0] / total
        for t, word in enumerate(text):
            emit[word] += forward[t] * backward[t] / total
            if t:
                move += np.outer(forward[t - 1], m.emit[word] * backward[t]) * m.move / total
    for got, want in zip(hm.expected_counts(m, np.concatenate(texts), np.cumsum([0, *map(len, texts)])), (start, move, emit), strict=True):
        assert np.allclose(got, want, rtol=1e-4)


def test_unseen_words_have_a_share_in_small_corpora(spark):
    """Unseen words are likelier where the training texts hold more words seen once."""
    common = [(i, "a b c d a b") for i in range(60)]
    score = lambda rows: hm.score_texts(spark.createDataFrame([*rows, (-1, "zz")], "doc_id long, text string"), F.col("doc_id") == -1).where("doc_id = -1").first().score
    assert score(common + [(100 + i, f"w{i} a") for i in range(40)]) > score(common)


def base(docs):
    fold = lambda t: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]
    out = lambda d: d is not None and zlib.crc32(str(d).encode()) % 7 == 2
    counts = Counter(w for d, t in docs if not out(d) for w in fold(t))
    total, distinct = sum(counts.values()), len(counts)
    return sorted(((d, out(d), len(fold(t)), sum(counts[w] > 0 for w in fold(t)), total,
                    sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in fold(t))) for d, t in docs), key=str)


@pytest.mark.parametrize("frequent", [None, 50, 1])
def test_document_query(spark, odd_dir, monkeypatch, frequent):
    """Base figures match plain Python however few words are frequent, and the full model beats them on unseen texts."""
    if frequent:
        monkeypatch.setattr(hm, "FREQUENT", frequent)
        monkeypatch.setattr(hm, "ROUNDS", 1)
    docs = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]
    rows = sorted(map(tuple, hm.document_scores(spark, odd_dir).collect()), key=lambda r: str(r[:5]))
    want = sorted(base(docs), key=lambda r: str(r[:5]))
    assert [r[:5] for r in rows] == [r[:5] for r in want]
    assert np.allclose(sorted(r[5] for r in rows), sorted(r[5] for r in want), rtol=1e-9)
    if not frequent:
        unseen = [r for r in rows if r[1]]
        assert sum(r[6] for r in unseen) > sum(r[5] for r in unseen) + 0.1 * sum(r[2] for r in unseen)


def test_nothing_to_train_on(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    rows = sorted(map(tuple, hm.score_texts(docs, F.lit(True)).collect()))
    assert [r[:5] for r in rows] == [(1, True, 3, 0, 0), (2, True, 1, 0, 0)]
    assert all(r[5] == 0 and r[6] <= 0 for r in rows)
    assert hm.score_texts(docs.limit(0), F.lit(False)).collect() == []
