import json
import random
from datetime import datetime, timedelta

from sparkworks.streaming import sessions

START = datetime(2024, 2, 17)
GAP = 3600


def delivery(seq, post, user, minute, text="made up for the test"):
    at = None if minute is None else (START + timedelta(minutes=minute)).strftime("%a %b %d %H:%M:%S +0000 %Y")
    return seq, START, json.dumps({"id": post, "text": text, "user": {"id": user}, "created_at": at})


def expected(rows):
    """Sessions by a plain loop over all deliveries."""
    posts = {}
    for _, _, raw in sorted((r for r in rows if r[2] and r[2].endswith("}")), key=lambda r: r[0]):
        record = json.loads(raw)
        if isinstance(record.get("text"), str) and record.get("id") is not None:
            posts.setdefault(record["id"], record)
    times = {}
    for p in posts.values():
        if p["user"]["id"] is not None and p["created_at"]:
            times.setdefault(p["user"]["id"], []).append(datetime.strptime(p["created_at"], "%a %b %d %H:%M:%S +0000 %Y"))
    found = set()
    for user, moments in times.items():
        group = []
        for at in sorted(moments):
            if group and at - group[-1] >= timedelta(seconds=GAP):
                found.add((user, group[0], group[-1], len(group)))
                group = []
            group.append(at)
        found.add((user, group[0], group[-1], len(group)))
    return found


def feed(spark, folder, rows):
    spark.createDataFrame(rows, "seq long, received_at timestamp_ntz, raw string").coalesce(1).write.mode("append").parquet(folder)


def run(spark, scratch):
    rows = sessions.post_sessions(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt", gap=GAP).collect()
    assert len(rows) == len({tuple(r) for r in rows})
    return {tuple(r) for r in rows}


def test_late_posts_correct_written_sessions(spark, scratch):
    steps = [
        [delivery(1, 1, 7, 0), delivery(2, 2, 7, 100), delivery(3, 3, 8, 0), delivery(4, 4, 7, 160)],  # exactly one gap apart: two sessions
        [delivery(5, 5, 7, 50)],                              # joins the first two
        [delivery(6, 5, 7, 400), delivery(7, 6, 7, -30)],     # delivered again; an earlier start
        [(8, START, None), (9, START, '{"id": 9, "te'), delivery(10, 10, None, 5), delivery(11, 11, 8, None), delivery(12, 12, 8, 9, text=None)],
        [delivery(13, 10, 8, 5)],                             # its first delivery named no user
    ]
    seen = []
    for step in steps:
        feed(spark, f"{scratch}/in", step)
        seen += step
        assert run(spark, scratch) == expected(seen)
    assert run(spark, scratch) == expected(seen)  # nothing new


def test_any_cut_into_batches_gives_the_same_sessions(spark, scratch, monkeypatch):
    monkeypatch.setattr(sessions, "FULL_EVERY", 3)
    draw = random.Random(5)
    rows = [delivery(i, draw.randrange(250), draw.choice([1, 1, 1, 2, 3]), draw.randrange(9000)) for i in range(300)]
    for at in range(0, 300, 43):
        feed(spark, f"{scratch}/in", rows[at:at + 43])
    assert run(spark, scratch) == expected(rows)


def test_a_replayed_batch_adds_nothing(spark, scratch):
    rows = [delivery(1, 1, 7, 0), delivery(2, 2, 7, 10)]
    batch = spark.createDataFrame(rows, "seq long, received_at timestamp_ntz, raw string")
    for _ in range(2):
        sessions.update_sessions(batch, 0, f"{scratch}/out", GAP)
    assert {tuple(r) for r in sessions.current_sessions(spark, f"{scratch}/out").collect()} == expected(rows)


def test_a_batch_is_parsed_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(rows):
        for part in rows:
            read.add(part.num_rows)
            yield part

    for batch_id in range(2):
        posts = [delivery(10 * batch_id + i, 5 * batch_id + i, 7, i) for i in range(10)]
        batch = spark.createDataFrame(posts, "seq long, received_at timestamp_ntz, raw string")
        sessions.update_sessions(batch.mapInArrow(counted, batch.schema), batch_id, f"{scratch}/out", GAP)
    assert read.value == 20
    assert [tuple(r)[3] for r in sessions.current_sessions(spark, f"{scratch}/out").collect()] == [15]
