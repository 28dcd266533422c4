import math
import random
import re
from collections import Counter
from datetime import date, timedelta

import pytest
from sparkworks.operators.forecast import weekly_forecast
from sparkworks.operators.relational import association
from sparkworks.operators.search import best_matches
from sparkworks.plans import trips


def test_search_matches_plain_scores(spark):
    draw = random.Random(3)
    texts = {i: " ".join(draw.choice(["Spark", "hadoop,", "HIVE", "straße", "x1", "the"]) for _ in range(draw.choice([0, 3, 9, 40]))) for i in range(60)}
    texts[60] = texts[7]
    queries = ["hive spark Hive", "STRASSE", "straße!", "", "x1"]
    words = {i: [w.lower() for w in re.findall(r"[^\W_]+", t)] for i, t in texts.items()}
    n, mean = len(texts), sum(map(len, words.values())) / len(texts)
    want = []
    for q in queries:
        scores = {}
        for w in set(re.findall(r"\w+", q.lower())):
            d = sum(w in x for x in words.values())
            for i, x in words.items():
                f = Counter(x)[w]
                scores[i] = scores.get(i, 0) + math.log(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(x) / mean)
        best = sorted(((-round(s, 6), i) for i, s in scores.items() if s > 0))[:10]
        want += [(q, rank, i, -s, texts[i]) for rank, (s, i) in enumerate(best, 1)]
    docs = spark.createDataFrame(list(texts.items()), "id long, text string")
    got = [tuple(r) for r in best_matches(docs, queries).collect()]
    assert [r[:3] for r in sorted(got)] == [r[:3] for r in sorted(want)]
    assert [r[3] for r in sorted(got)] == pytest.approx([r[3] for r in sorted(want)], abs=2e-6)
    assert best_matches(docs.limit(0), queries).collect() == [] and best_matches(docs, ["!"]).collect() == []


def test_association(spark):
    rows = [("a", "x", None, "yes"), ("a", "y", None, "yes"), ("b", "x", None, "no"), ("b", "y", None, "no"), (None, "x", None, "no")]
    got = {r.question: r for r in association(spark.createDataFrame(rows, "p string, q string, r string, t string"), ["p", "q", "r"], "t").collect()}
    assert tuple(got["p"])[1:] == pytest.approx((4, 1, 4.0, 1.0))  # p settles the outcome
    assert got["q"].n == 5 and got["q"].chi2 == pytest.approx(5 / 36, rel=1e-6)
    assert tuple(got["r"]) == ("r", 0, 0, 0.0, None)


def within(pairs, hops):
    friends = {}
    for a, b in pairs:
        friends.setdefault(a, set()).add(b)
        friends.setdefault(b, set()).add(a)
    counts = [0] * hops
    for person in friends:
        seen, edge = {person}, {person}
        for h in range(hops):
            edge = {f for p in edge for f in friends[p]} - seen
            seen |= edge
            counts[h] += len(seen) - 1
    return [n / 2 for n in counts]


def test_forecasts_repeat_a_strict_week_and_shrink_noise(spark):
    first, start, draw = date(2023, 1, 4), date(2024, 1, 10), random.Random(2)
    days = [first + timedelta(d) for d in range((start - first).days + 28)]
    week = [5, 0, 7, 40, 1, 0, 2]
    rows = [("weekly", d, week[d.weekday()]) for d in days if week[d.weekday()]] + [("noise", d, draw.randrange(1, 20)) for d in days] + [("new", days[-1], 3)]
    daily = spark.createDataFrame(rows, "key string, day date, n long")
    got = weekly_forecast(daily, "key", first, start).collect()
    assert len(got) == 56 and {r.key for r in got} == {"weekly", "noise"}
    real = {(k, d): n for k, d, n in rows}
    assert all(r.n == real.get((r.key, r.day), 0) for r in got)
    assert all(abs(r.forecast - r.n) < 1e-6 for r in got if r.key == "weekly")
    past = [n for k, d, n in rows if k == "noise" and d < start]
    mean = sum(past) / len(past)
    noise = [r for r in got if r.key == "noise"]
    assert sum((r.forecast - r.n) ** 2 for r in noise) <= 1.05 * sum((mean - r.n) ** 2 for r in noise)
    changed = weekly_forecast(daily.where(daily.day < start), "key", first, start).collect()
    assert {(r.key, r.day): r.forecast for r in changed} == {(r.key, r.day): r.forecast for r in got}


def test_station_forecasts_beat_the_mean(spark, small_dir):
    rows = trips.station_demand_forecast(spark, small_dir).collect()
    assert len(rows) == 28 * len({r.start_terminal for r in rows}) and all(r.forecast >= 0 for r in rows)
    start, first = min(r.day for r in rows), trips.station_daily_trips(spark, small_dir).agg({"day": "min"}).first()[0]
    past = {r[0]: r[1] / (start - first).days for r in trips.station_daily_trips(spark, small_dir).where(f"day < '{start}'").groupBy("start_terminal").sum("n").collect()}
    assert sum((r.forecast - r.n) ** 2 for r in rows) <= 1.05 * sum((past[r.start_terminal] - r.n) ** 2 for r in rows)
