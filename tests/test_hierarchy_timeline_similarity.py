import random
from collections import Counter
from itertools import combinations, groupby

import pytest

from sparkworks.operators import timeline
from sparkworks.operators.hierarchy import totals_below
from sparkworks.operators.keyed import record_versions


def walk_up(parents, node):
    above, at = [], parents.get(node)
    while at in parents and at not in above and at != node:
        above.append(at)
        at = parents[at]
    return above


def check_totals(spark, rows):
    parents, values = {i: p for i, p, _ in rows}, {i: v or 0 for i, _, v in rows}
    total, below, direct = Counter(), Counter(), Counter(p for i, p, _ in rows if p in parents and p != i)
    for node in parents:
        for boss in walk_up(parents, node):
            total[boss] += 1
            below[boss] += values[node]
    got = {r.id: (r.direct, r.total, r.value_below) for r in totals_below(spark.createDataFrame(rows, "id long, parent long, value long")).collect()}
    assert got == {i: (direct[i], total[i], below[i]) for i in total}


def test_totals_match_a_walk(spark):
    draw = random.Random(5)
    chain = [(i, i - 1, i) for i in range(1, 41)]  # parent 0 is unknown
    ring = [(100 + i, 100 + (i * 2 + 1) % 7, 1) for i in (0, 1, 3)] + [(102, 101, None), (104, 102, 5), (105, 105, 9), (106, 105, 2)]
    check_totals(spark, chain + ring + [(200 + i, 200 + (i + 1) % 11, i) for i in range(11)] + [(300 + i, 205, i) for i in range(30)])
    for n in (1, 12, 60):
        check_totals(spark, [(i, draw.choice([None, draw.randrange(n + 2), draw.randrange(n)]), draw.choice([None, draw.randrange(9)])) for i in range(n)])


def test_totals_of_no_nodes(spark):
    assert totals_below(spark.createDataFrame([], "id long, parent long, value long")).collect() == []


@pytest.mark.parametrize("block", [3, 1000])
def test_running_extremes_match_a_loop(spark, block):
    draw = random.Random(6)
    events = [(draw.choice([1, 1, 1, 2, None]), draw.randrange(40), draw.choice([-1, 1, -1, 2])) for _ in range(150)] + [(7, 3, 1), (8, 3, -1), (8, 3, 1)]
    want = set()
    for key in {k for k, *_ in events}:
        level, low, high, low_at = 0, 0, 0, None
        for at, moment in groupby(sorted(e[1:] for e in events if e[0] == key), key=lambda e: e[0]):
            level += sum(c for _, c in moment)
            if level < low:
                low, low_at = level, at
            high = max(high, level)
        want.add((key, low, high, low_at, level))
    got = timeline.running_extremes(spark.createDataFrame(events, "key long, at long, change long"), block)
    assert {tuple(r) for r in got.collect()} == want


@pytest.mark.parametrize("block", [4, 1000])
def test_last_before_matches_brute_force(spark, block):
    draw = random.Random(7)
    events = [(draw.randrange(3), draw.randrange(60), draw.randrange(3), i) for i in range(50)]
    events = list({e[:3]: e for e in events}.values())
    probes = [(draw.randrange(4), draw.randrange(60), draw.randrange(3), i) for i in range(120)]
    found = timeline.last_before(spark.createDataFrame(probes, "key long, at long, tie long, probe long"),
                                 spark.createDataFrame(events, "key long, at long, tie long, event long"), block)
    got = {r.probe: r.found for r in found.collect()}
    for key, at, tie, probe in probes:
        before = [e[1:] for e in events if e[0] == key and e[1:3] < (at, tie)]
        assert got[probe] == (max(before)[-1] if before else None)
    assert len(got) == len(probes)


def test_record_versions(spark):
    rows = [(1, "a", 1, "x", [1]), (1, "a", 2, "x", [1]), (1, "b", 1, None, [1]), (1, "b", 2, None, [1]), (1, "c", 1, "x", [1]), (2, "a", 3, "x", [1]), (2, "c", 2, "x", [2, None])]
    got = record_versions(spark.createDataFrame(rows, "id long, file string, line int, name string, items array<int>"), "id", ["file", "line"])
    assert got.columns == ["id", "version", "from_file", "from_line", "to_file", "to_line", "name", "items"]
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, 1, "a", 1, "b", 1, "x", [1]), (1, 2, "b", 1, "c", 1, None, [1]), (1, 3, "c", 1, None, None, "x", [1]),
        (2, 1, "a", 3, "c", 2, "x", [1]), (2, 2, "c", 2, None, None, "x", [2, None])]
