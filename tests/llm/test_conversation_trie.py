import hashlib
import random

from sparkworks.llm import conversation_trie as trie


def brute_force(conversations):
    """Every beginning of the lists of (role, text), with sums over all that extend it."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for start, convs in members.items():
        below = [n for n in members if n[:len(start)] == start]
        childless = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below)]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(start))
        rows.add((min(convs), len(start), min(members[start[:-1]]) if start else None, len(convs), sum(len(n) == len(start) + 1 for n in below), len(childless),
                  sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def check(spark, conversations):
    rows = [(c, i if i else None, role or None, text or None, 3) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth long").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    found = [tuple(r) for r in trie.shared_beginnings(table, ids).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(conversations)


def test_matches_brute_force(spark):
    draw = random.Random(3)
    conversations = {}
    for conv in range(400):  # made-up turns: copies, extensions and branches of earlier conversations
        base = conversations[draw.choice(list(conversations))] if conversations and draw.random() < 0.8 else []
        more = [(draw.choice(["user", "assistant", ""]), "tönt"[:draw.randrange(5)] * draw.randrange(3)) for _ in range(draw.randrange(4))]
        conversations[conv * 7 % 401] = [*base[:draw.randrange(len(base) + 1)], *more]
    check(spark, conversations)


def test_small_trees_add_up(spark, monkeypatch):
    monkeypatch.setattr(trie, "TREE_BYTES", 50)
    check(spark, {c: [("user", "hi")] * (c % 5) + [("user", str(c % 3))] * (c % 2) for c in range(60)} | {99: [("a", "b")] * 700})


def test_branches_grow():
    """All layouts hold the same branches."""
    branches, nodes = trie.Branches(), {}
    for byte in random.Random(2).sample(range(256), 256):
        assert branches.get(byte) is None
        nodes[byte] = trie.Node(b"", trie.Branches(), None)
        branches.put(byte, nodes[byte])
        assert dict(branches.items()) == nodes
        assert all(branches.get(b) is n for b, n in nodes.items())


def test_empty_table(spark):
    assert trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
