"""Cheapest repairs of damaged conversations.

A sound conversation is an optional system turn and then turns of user and
assistant in pairs.  Each turn becomes a symbol for its role and fault.  Which
edits of a run of turns are cheapest depends only on where in that pattern
the run begins and ends, so a run is a small matrix of costs, and joining two
runs is a min-plus product.  The same runs come back all over a corpus:
frequent pairs of symbols become rules of a grammar, each rule's matrix is
worked out once from its two halves, and every conversation is then a short
product of such matrices.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkworks.operators.ordering import with_position
from sparkworks.session import materialize

SPACES = " \t\n\v\f\r"
ROLES, FAULTS = "sua", ("blank", "duplicate", "truncated")
#: One symbol for each role initial (others last) and fault (none first).
SYMBOLS = "abcdefghijklmnop"
#: Rules are written as characters from here on.
FIRST_RULE = 0x4E00
#: The grammar is built in rounds, each with up to so many of the most frequent pairs.
ROUNDS, PAIRS = 4, 48
#: Symbols of a conversation that are handled as one string.
BLOCK = 4096

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: Places in the pattern: nothing yet, after the system turn, after a user's turn, after an assistant's turn.
START, SYSTEM, USER, ASSISTANT = PLACES = range(4)
FOLLOWS = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}

#: Edits as text: a string, or two ropes one after the other.
Rope = str | tuple
#: The cheapest way from one place to another: its cost and its edits' initials.
Matrix = dict[tuple[int, int], tuple[int, Rope]]


@lru_cache(1 << 16)
def spelled(rope: Rope) -> str:
    """The text of a rope."""
    return rope if isinstance(rope, str) else spelled(rope[0]) + spelled(rope[1])


def cheapest(ways: Sequence[tuple[int, Rope]]) -> tuple[int, Rope]:
    """The way of least cost; of several, the first by its text."""
    least = min(cost for cost, _ in ways)
    best = [way for way in ways if way[0] == least]
    return best[0] if len(best) == 1 else min(best, key=lambda way: spelled(way[1]))


def product(left: Matrix, right: Matrix) -> Matrix:
    """The matrix of two runs, one after the other."""
    ways: dict[tuple[int, int], list[tuple[int, Rope]]] = {}
    for (i, k), (cost, edits) in left.items():
        for j in PLACES:
            if (k, j) in right:
                ways.setdefault((i, j), []).append((cost + right[k, j][0], (edits, right[k, j][1])))
    return {ends: cheapest(found) for ends, found in ways.items()}


def insertions() -> Matrix:
    """Turns put in between two others."""
    one = {(i, j): (COST[INSERT], INSERT) for i, j in FOLLOWS.items()}
    return product(one, {(USER, ASSISTANT): one[USER, ASSISTANT]}) | one | {(i, i): (0, "") for i in PLACES}


def turn_matrix(symbol: str) -> Matrix:
    """What can become of one turn, after any insertions."""
    role, fault = divmod(SYMBOLS.index(symbol), 4)
    edits: Matrix = {(i, i): (COST[DELETE], DELETE) for i in PLACES}
    if fault in (0, 3):
        extra = int(fault == 3)
        edits |= {(i, j): (COST[REROLE] + extra, REROLE) for i, j in FOLLOWS.items()}
        if role == 0:
            edits[START, SYSTEM] = (COST[KEEP] + extra, KEEP)
        elif role < 3:
            kept = USER if role == 1 else ASSISTANT
            edits |= {(i, j): (COST[KEEP] + extra, KEEP) for i, j in FOLLOWS.items() if j == kept}
    return product(insertions(), edits)


def rule_matrices(rules: Sequence[str]) -> dict[str, Matrix]:
    """The matrix of every symbol and, from the bottom up, of every rule."""
    found = {s: turn_matrix(s) for s in SYMBOLS}
    for k, pair in enumerate(rules):
        found[chr(FIRST_RULE + k)] = product(found[pair[0]], found[pair[1]])
    return found


def compressed(symbols: Column, rules: Sequence[str]) -> Column:
    """``symbols`` with each rule's pair replaced by its character, in order."""
    if not rules:
        return symbols
    steps = F.array(*[F.struct(F.lit(pair).alias("pair"), F.lit(chr(FIRST_RULE + k)).alias("rule")) for k, pair in enumerate(rules)])
    return F.aggregate(steps, symbols, lambda text, step: F.replace(text, step["pair"], step["rule"]))


def grammar(runs: DataFrame, rounds: int = ROUNDS, pairs: int = PAIRS) -> list[str]:
    """Pairs of characters that occur often in the ``symbols`` of all rows,
    each to be written as one rule; later pairs may hold earlier rules."""
    runs, rules = materialize(runs.groupBy("symbols").agg(F.count(F.lit(1)).alias("times"))), []
    for _ in range(rounds):
        text = compressed(F.col("symbols"), rules)
        found = (runs.select("times", text.alias("text")).where("length(text) > 1")
                 .select("times", F.explode(F.transform(F.sequence(F.lit(1), F.length("text") - 1), lambda i: F.substring("text", i, F.lit(2)))).alias("pair"))
                 .groupBy("pair").agg(F.sum("times").alias("n")).where("n > 1").orderBy(F.desc("n"), "pair").limit(pairs).collect())
        if not found:
            break
        rules += [r.pair for r in found]
    return rules


def positioned(rows: DataFrame) -> DataFrame:
    """conv_id, turn, role and text with ``at``, the place in conversation
    order over all rows: by turn, nulls first, then role and text."""
    text = F.coalesce("text", F.lit(""))
    rows = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), F.md5(text).alias("digest"))
    # The sort's range borders pass through the driver, so they hold the start of a text and not all of it.
    return materialize(with_position(rows, ["conv_id", F.asc_nulls_first("turn"), "role", F.left("text", F.lit(64)), "digest"], "at"))


def symbol_blocks(rows: DataFrame) -> DataFrame:
    """The symbols of positioned rows, in blocks of at most BLOCK: conv_id,
    block, symbols, and the least, greatest and number of different turns."""
    seen = rows.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("first"))
    initial = F.instr(F.lit(ROLES), F.left("role", F.lit(1)))
    role = F.when((F.col("role") == "") | (initial == 0), len(ROLES)).otherwise(initial - 1)
    full = F.rtrim("text", F.lit(SPACES))
    facts = rows.select("conv_id", "at", "turn", "role", "digest", role.alias("who"), (full == "").alias("blank"), (~F.right(full, F.lit(1)).isin(*".!?")).alias("cut"))
    fault = F.when(F.col("blank"), 1).when(F.col("at") > F.col("first"), 2).when(F.col("cut"), 3).otherwise(0)
    turn = F.struct("at", F.substring(F.lit(SYMBOLS), F.col("who") * 4 + fault + 1, F.lit(1)).alias("symbol"))
    in_order = F.array_join(F.transform(F.array_sort(F.collect_list(turn)), lambda t: t["symbol"]), "")
    return (facts.join(seen, ["conv_id", "role", "digest"])
            .groupBy("conv_id", F.floor(F.col("at") / BLOCK).alias("block"))
            .agg(in_order.alias("symbols"), F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("turns")))


class Repair:
    """The cheapest repair of one conversation, whose blocks arrive in order."""

    def __init__(self, matrices: dict[str, Matrix]):
        self.matrices, self.settled = matrices, []
        self.ways = {START: (0, "")}
        self.faults, self.illegal, self.role = [0, 0, 0, 0], 0, None
        self.low = self.high = None
        self.turns = 0

    def _step(self, matrix: Matrix) -> None:
        reached: dict[int, list[tuple[int, str]]] = {}
        for (i, j), (cost, edits) in matrix.items():
            if i in self.ways:
                reached.setdefault(j, []).append((self.ways[i][0] + cost, self.ways[i][1] + spelled(edits)))
        # What all ways share is settled, so only their short ends are carried on.
        ways = {j: cheapest(found) for j, found in reached.items()}
        shared = commonprefix([edits for _, edits in ways.values()])
        self.settled.append(shared)
        self.ways = {j: (cost, edits[len(shared):]) for j, (cost, edits) in ways.items()}

    def add(self, symbols: str, text: str, low: int | None, high: int | None, turns: int) -> None:
        """A block: its symbols, the same compressed, and its turns."""
        for symbol in symbols:
            role, fault = divmod(SYMBOLS.index(symbol), 4)
            self.faults[fault] += 1
            if self.role is not None:
                self.illegal += (self.role, role) not in ((0, 1), (1, 2), (2, 1))
            self.role = role
        for rule in text:
            self._step(self.matrices[rule])
        if low is not None:
            self.turns += turns - (low == self.high)
            self.low, self.high = low if self.low is None else self.low, high

    def result(self) -> tuple:
        """gaps, blank, duplicate, truncated, illegal, cost, audit."""
        self._step(insertions())
        cost, edits = cheapest([self.ways[place] for place in (START, ASSISTANT) if place in self.ways])
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.turns
        return gaps, *self.faults[1:], self.illegal, cost, "".join(self.settled) + edits


REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def repairs(blocks: DataFrame, rules: Sequence[str]) -> DataFrame:
    """The faults and the cheapest edits of each conversation."""
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices, repair, current = rule_matrices(rules), None, None
        names = [f.split()[0] for f in REPORT.split(", ")]
        for batch in batches:
            done = []
            for conv, *block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if repair is None or conv != current:
                    if repair is not None:
                        done.append((current, *repair.result()))
                    repair, current = Repair(matrices), conv
                repair.add(*block)
            yield _batch(done, names)
        if repair is not None:
            yield _batch([(current, *repair.result())], names)

    return (blocks.repartition("conv_id").sortWithinPartitions("conv_id", "block")
            .select("conv_id", "symbols", compressed(F.col("symbols"), rules).alias("text"), "low", "high", "turns").mapInArrow(fold, REPORT))


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    text = {"audit", "role", "text", "sha256"}
    columns = list(zip(*rows, strict=True)) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if n in text else pa.int64()) for c, n in zip(columns, names, strict=True)], names=names)


def edited(rows: DataFrame, report: DataFrame) -> DataFrame:
    """The turns that each conversation's audit leaves: conv_id, turn (from 0), role, text.

    A conversation's rows lie in order in one partition.  They are edited as
    they pass, so a long conversation needs no more memory than its audit."""
    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, place, turn = None, "", 0, START, 0
        for batch in batches:
            out: list[tuple] = []

            def put(role: str | None, text: str) -> None:
                nonlocal place, turn
                kept = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]] if role else FOLLOWS[place]
                out.append((conv, turn, role or NAMES[kept], text))
                place, turn = kept, turn + 1

            def insert() -> None:
                nonlocal at
                while audit[at:at + 1] == INSERT:
                    put(None, "")
                    at += 1

            for now, edits, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text")), strict=True):
                if edits is not None:  # the audit comes before its conversation's rows
                    conv, audit, at, place, turn = now, edits, 0, START, 0
                else:
                    if audit[at] != DELETE:
                        put(role if audit[at] == KEEP else None, text)
                    at += 1
                insert()
            yield _batch(out, ["conv_id", "turn", "role", "text"])

    none = F.lit(None).cast("string")
    both = (report.select("conv_id", F.lit(0).cast("long").alias("at"), "audit", none.alias("role"), none.alias("text"))
            .unionByName(rows.select("conv_id", "at", none.alias("audit"), "role", "text")))
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "at").mapInArrow(edit, "conv_id long, turn long, role string, text string")


def repair(rows: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Repair the conversations in ``rows`` (conv_id, turn, role, text).

    Returns a report with one row per conversation and the repaired turns.
    Keeping a turn is free, giving it the role user or assistant costs 2,
    deleting it 3, inserting an empty turn 2, and a truncated turn that stays
    costs 1 more; blank and repeated turns must go.  Of equally cheap repairs
    the one whose edits' initials sort first is taken.

    Turns count in order, nulls first, then by role and text; other columns
    are ignored.  Null roles and texts count as empty.  ``conversations``
    names further conv_ids, which may have no rows; they get a report of zeros."""
    rows = positioned(rows)
    blocks = symbol_blocks(rows)
    if conversations is not None:
        nothing = F.lit(None).cast("long")
        blocks = blocks.unionByName(conversations.select("conv_id", F.lit(-1).cast("long").alias("block"), F.lit("").alias("symbols"), nothing.alias("low"), nothing.alias("high"), F.lit(0).alias("turns")).distinct())
    blocks = materialize(blocks)
    report = materialize(repairs(blocks, grammar(blocks)))
    return report, edited(rows, report)


def turn_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text``, joined by line feeds;
    ``turns`` come as :func:`repair` leaves them, in order and unsplit."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state = None, None
        for batch in batches:
            done = []
            for now, turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text")), strict=True):
                if turn == 0:
                    if state:
                        done.append((conv, state.hexdigest()))
                    conv, state = now, hashlib.sha256()
                state.update(f"{chr(10) if turn else ''}{role}:{text}".encode())
            yield _batch(done, ["turns_of", "sha256"])
        if state:
            yield _batch([(conv, state.hexdigest())], ["turns_of", "sha256"])

    return turns.mapInArrow(digest, "turns_of long, sha256 string")


def repair_report(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and repair of every conversation, with a digest of the repaired turns."""
    report, turns = repair(rows, conversations)
    return (report.join(turn_digests(turns), F.col("conv_id") == F.col("turns_of"), "left")
            .select(*report.columns, F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")))
