from collections import Counter, defaultdict

import pytest

from sparkworks.llm import mixing


def expected_targets(sizes, share=1.5, weights=(5, 2, 1), most=2):
    """Raise a common level in small steps' place: settle the sources that overflow, one at a time."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, full = share * sum(sizes.values()), {}
    while True:
        rest = [s for s in names if s not in full]
        over = [s for s in rest if weight[s] * left / sum(weight[r] for r in rest) > most * sizes[s]]
        if not over:
            return full | {s: weight[s] * left / sum(weight[r] for r in rest) for s in rest}
        worst = min(over, key=lambda s: sizes[s] / weight[s])
        full[worst] = most * sizes[worst]
        left -= full[worst]


def check(rows):
    """Every source meets its target to the word a document, and all but one document are whole copies."""
    sizes, taken, partial = Counter(), Counter(), defaultdict(set)
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size
        if r.size and r.taken % r.size:
            partial[r.source].add((r.doc_id, r.size))
    targets = expected_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 1 + sum(r.source == source and (r.doc_id, r.size) in partial[source] for r in rows) / 2
        assert len(partial[source]) <= 1


def test_sources_meet_their_targets(spark):
    rows = [(i, ["b", "a", "é", None][i % 97 % 4], "w " * (i * i % 83 + (5000 if i == 7 else 0)), "x") for i in range(3000)]
    rows += [(1, "b", "one two", "x")] * 40 + [(2, "c", None, None), (3, "c", " \n", None), (None, "a", "three", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, taken string")
    found = mixing.mixture(docs).collect()
    assert len(found) == len(rows)
    check(found)
    again = mixing.mixture(docs.repartition(5)).collect()
    assert Counter(found) == Counter(again)


def test_expectations_are_kept(spark):
    """Over many equal sources each document is settled at all its words as often as expected."""
    sizes, share, sources = [1, 5, 9, 20, 20], 0.3, 2000
    rows = [(f"s{s}", i, n, 1, float(n), n * share) for s in range(sources) for i, n in enumerate(sizes)]
    found = mixing.rounded(spark.createDataFrame(rows, "source string, doc_id long, size long, rows long, words double, part double"), 3, fan_in=2).collect()
    sums, times = Counter(), Counter()
    for r in found:
        sums[r.source] += r.part
        times[r.doc_id] += r.part / r.words / sources
    assert all(abs(s - share * sum(sizes)) < 1e-9 for s in sums.values()) and len(sums) == sources
    assert all(abs(t - share) < 0.05 for t in times.values())


def test_texts_are_repeated_and_cut(spark):
    docs = spark.createDataFrame([(i, "s" if i % 2 else None, f"a{i}  b\tc " * (i % 5), i) for i in range(50)], "doc_id long, source string, text string, before long")
    mix = mixing.mixture(docs)
    counts = Counter()
    for r in mixing.mixed_texts(docs, mix).collect():
        assert r.before == r.doc_id
        counts[r.doc_id] += len(r.text.split())
    assert counts == Counter({r.doc_id: r.taken for r in mix.collect() if r.taken})


def test_empty_table_and_tables_with_odd_rows(spark, odd_dir):
    assert mixing.mixture(spark.createDataFrame([], "doc_id long, source string, text string")).collect() == []
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    found = mixing.mixture(docs).collect()
    assert len(found) == docs.count()
    check(found)
    assert mixing.source_mixture(spark, odd_dir).columns == ["doc_id", "size", "source_size", "target", "taken"]
