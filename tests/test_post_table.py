import json
from collections import Counter
from datetime import datetime, timezone

import pytest

from sparkworks.plans import posts


def expected(records):
    """The table and the rejected records, by Python's own parser (a repeated key keeps its last value)."""
    table, rejected = {}, []
    for seq, raw in sorted(records):
        try:
            post = json.loads(raw, parse_constant=float.fromhex)
        except (TypeError, ValueError):
            post = None
        if not isinstance(post, dict) or not isinstance(post.get("text"), str) or type(post.get("id")) is not int or abs(post["id"]) >= 1 << 63:
            rejected.append((seq, raw))
            continue
        if post["id"] in table:
            table[post["id"]][1] += 1
            continue
        try:
            created = datetime.strptime(post.get("created_at"), "%a %b %d %H:%M:%S %z %Y").astimezone(timezone.utc).replace(tzinfo=None)
        except (TypeError, ValueError):
            created = None
        user, entities = post.get("user"), post.get("entities")
        user_id = user.get("id") if isinstance(user, dict) else None
        tags = entities.get("hashtags") if isinstance(entities, dict) else None
        tags = [t["text"] for t in tags if isinstance(t, dict) and isinstance(t.get("text"), str)] if isinstance(tags, list) else []
        table[post["id"]] = [seq, 1, created, user_id if type(user_id) is int else None, post.get("lang") if isinstance(post.get("lang"), str) else None, post["text"], tags]
    return table, rejected


def check(spark, df, scratch):
    table = posts.load_posts(df, f"{scratch}/posts", f"{scratch}/rejected")
    want, rejected = expected([(r.seq, r.raw) for r in df.collect()])
    assert table.columns == ["id", "first_seq", "n_deliveries", "created_at", "user_id", "lang", "text", "hashtags"]
    assert {r.id: list(r)[1:] for r in table.collect()} == want
    assert Counter(tuple(r) for r in spark.read.parquet(f"{scratch}/rejected").collect()) == Counter(rejected)
    return want


@pytest.mark.parametrize("which", ["small", "odd"])
def test_tables_load(spark, small_dir, odd_dir, scratch, which):
    assert check(spark, spark.read.parquet(f"{small_dir if which == 'small' else odd_dir}/posts.parquet").select("seq", "raw"), scratch)


def test_unusual_records(spark, scratch):
    # Post records made up for the test, including broken ones.
    raws = [None, "", "[]", '{"id":1}', '{"id":"2","text":"a"}', '{"id":3.0,"text":"a"}', '{"id":4,"text":"a","text":"b","user":{"id":1,"id":2}}',
            '{"id":5,"text":"a","user":7,"entities":[1],"lang":3,"created_at":"yesterday"}', '{"id":99999999999999999999,"text":"a"}',
            '{"id":6,"text":"","created_at":"Sun Mar 31 02:30:00 +0530 2024","entities":{"hashtags":[{"text":"b"},{"text":"a"},{"text":1},5,null,{"text":"b"}]}}',
            '{"id":4,"text":"later"}', '{"id":7,"text":"a"} x', '{"id":8,"text":"a","created_at":"Sun Mar 31 02:30:00 +0000 2024","user":{"id":null}}']
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        want = check(spark, spark.createDataFrame(list(enumerate(raws)), "seq long, raw string"), scratch)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(want) == [4, 5, 6, 8] and want[4][:2] == [6, 2] and want[4][5] == "b"


def test_repeated_keys_take_the_last_value(spark):
    df = spark.createDataFrame([(1, '{"text":"a","text":"b http"}'), (2, '{"text":"a","text":5}')], "seq long, raw string")
    assert [tuple(r) for r in posts.post_texts_of(df).collect()] == [(1, "b http")]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
