import hashlib
import random
import re

from sparkworks.llm import conversation_repair as repair

PATTERN = re.compile("(s?(ua)+)?")


def faults_of(turns):
    found, seen = [], set()
    for role, text in turns:
        full = text.strip(" \t\n\v\f\r")
        found.append("blank" if not full else "duplicate" if (role, text) in seen else "truncated" if full[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def brute_force(turns):
    """Cheapest edits over all ways to edit the turns, by a search in order of cost and text."""
    faults = faults_of(turns)
    def better(table, key, way):
        if key not in table or way[:2] < table[key][:2]:
            table[key] = way

    def allowed(roles):
        return re.fullmatch("s?(ua)*u?", roles) is not None

    ways = {"": (0, "", ())}
    for n in range(len(turns) + 1):
        for _ in range(2):  # up to two insertions in a row
            for roles, (cost, audit, out) in list(ways.items()):
                for name in ("user", "assistant"):
                    if allowed(roles + name[0]):
                        better(ways, roles + name[0], (cost + 2, audit + "I", (*out, (name, ""))))
        if n == len(turns):
            break
        after, (role, text), fault = {}, turns[n], faults[n]
        for roles, (cost, audit, out) in ways.items():
            better(after, roles, (cost + 3, audit + "D", out))
            if fault in ("", "truncated"):
                for edit, name, price in (("K", role, 0), ("R", "user", 2), ("R", "assistant", 2)):
                    if name and allowed(roles + name[0]):
                        better(after, roles + name[0], (cost + price + (fault != ""), audit + edit, (*out, (name, text))))
        ways = after
    cost, audit, out = min(way for roles, way in ways.items() if PATTERN.fullmatch(roles))
    return cost, audit, out


def check(spark, conversations):
    """``conversations``: conv_id -> rows of (turn, role, text)."""
    rows = [(c, *row, "x") for c, turns in conversations.items() for row in turns]
    random.Random(4).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = {r.conv_id: r for r in repair.repair_report(table, ids).collect()}
    assert set(found) == set(conversations)
    for conv, rows in conversations.items():
        rows = sorted(((t, role or "", text or "") for t, role, text in rows), key=lambda r: (r[0] is not None, r))
        turns, got = [r[1:] for r in rows], found[conv]
        faults = faults_of(turns)
        assert (got.blank, got.duplicate, got.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        initials = [role[:1] for role, _ in turns]
        assert got.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        numbers = {t for t, *_ in rows if t is not None}
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        cost, audit, out = brute_force(turns)
        assert (got.cost, got.audit) == (cost, audit), (conv, turns)
        assert got.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


def made_up(draw, n):
    """Invented turns with every kind of fault."""
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why? ", "cut off", "", " \n", None, "Yes.\t"]
    return [(draw.choice([i, i, i, i + 1, None]), draw.choice(roles), draw.choice(texts) if draw.random() < .4 else f"Text {i}.") for i in range(n)]


def test_repairs_match_brute_force(spark):
    draw = random.Random(7)
    conversations = {c: made_up(draw, draw.choice([0, 1, 2, 3, 5, 8])) for c in range(300)}
    conversations[1000] = [(i, "user" if i % 2 else "assistant", f"{i % 7 or i}.") for i in range(60)]
    check(spark, conversations)


def test_long_conversations_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(repair, "BLOCK", 5)
    draw = random.Random(8)
    check(spark, {c: made_up(draw, 23) for c in range(8)})


def test_rules_cover_their_symbols():
    """A rule's matrix equals that of the symbols it stands for."""
    rules = ["eh", "ei", chr(repair.FIRST_RULE) + chr(repair.FIRST_RULE + 1)]
    matrices = repair.rule_matrices(rules)
    plain = matrices["e"]
    for symbol in "hei":
        plain = repair.product(plain, matrices[symbol])
    whole = matrices[chr(repair.FIRST_RULE + 2)]
    assert {k: (c, repair.spelled(e)) for k, (c, e) in whole.items()} == {k: (c, repair.spelled(e)) for k, (c, e) in plain.items()}


def test_empty_table(spark):
    rows = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    report, turns = repair.repair(rows)
    assert report.collect() == [] and turns.collect() == []
    ids = spark.createDataFrame([(5,), (5,)], "conv_id long")
    got = repair.repair_report(rows, ids).collect()
    assert [tuple(r) for r in got] == [(5, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())]
