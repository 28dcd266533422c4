"""What conversations share from their start on, as a trie of turns.

Each turn has an id of fixed width, so a conversation is a string of bytes,
and conversations that begin alike share a path in an adaptive radix tree.
The tree branches on bytes; only places where a whole turn ends are nodes of
the result.  Tasks build trees of the conversations they hold, and what the
trees say about a node adds up over all tasks, so a first turn that a third
of all conversations share is one row from each of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.session import materialize

#: Bytes of a turn's id.
WIDTH = 16
#: A task hands on its tree and starts another when it holds so many bytes of keys.
TREE_BYTES = 8 << 20
#: A depth that no conversation reaches.
NEVER = 1 << 62


class Branches:
    """The branches below a node by their first byte: a short list at first,
    then an index of slots, then a slot for every byte."""

    __slots__ = ("index", "slots")

    def __init__(self) -> None:
        self.index, self.slots = bytearray(), []

    def get(self, byte: int) -> Node | None:
        if self.index is None:
            return self.slots[byte]
        at = self.index[byte] - 1 if len(self.index) == 256 else self.index.find(byte)
        return self.slots[at] if at >= 0 else None

    def put(self, byte: int, node: Node) -> None:
        """Add a branch for a byte that has none."""
        if len(self.slots) == 16:
            listed, self.index = self.index, bytearray(256)
            for slot, known in enumerate(listed, 1):
                self.index[known] = slot
        elif len(self.slots) == 48:
            spread: list[Node | None] = [None] * 256
            for known, old in self.items():
                spread[known] = old
            self.index, self.slots = None, spread
        if self.index is None:
            self.slots[byte] = node
            return
        self.slots.append(node)
        if len(self.slots) > 16:
            self.index[byte] = len(self.slots)
        else:
            self.index.append(byte)

    def items(self) -> Iterator[tuple[int, Node]]:
        if self.index is None:
            return ((byte, node) for byte, node in enumerate(self.slots) if node is not None)
        if len(self.index) == 256:
            return ((byte, self.slots[slot - 1]) for byte, slot in enumerate(self.index) if slot)
        return zip(self.index, self.slots, strict=True)


class Node:
    """A path of bytes without a branch, and what lies at its end."""

    __slots__ = ("path", "branches", "ends")

    def __init__(self, path: bytes, branches: Branches, ends: Members | None):
        self.path, self.branches, self.ends = path, branches, ends


class Members:
    """What is known of some conversations with a common beginning."""

    __slots__ = ("count", "first", "owned", "leaves", "deepest", "lengths", "children", "saved")

    def __init__(self) -> None:
        self.count, self.first, self.owned, self.leaves, self.deepest = 0, NEVER, NEVER, 0, 0
        self.lengths: list[int] = []  # of the turns of one that goes deepest
        self.children = self.saved = 0

    def add(self, other: Members) -> None:
        self.count += other.count
        self.first, self.owned = min(self.first, other.first), min(self.owned, other.owned)
        self.leaves += other.leaves
        self.children += other.children
        self.saved += other.saved
        if other.deepest >= self.deepest:
            self.deepest, self.lengths = other.deepest, other.lengths


class RadixTree:
    """An adaptive radix tree over conversations' keys."""

    def __init__(self) -> None:
        self.root = Node(b"", Branches(), None)

    def add(self, key: bytes, member: Members) -> None:
        node, at = self.root, 0
        while True:
            if not key.startswith(node.path, at):
                same = len(commonprefix([node.path, key[at:at + len(node.path)]]))
                lower = Node(node.path[same + 1:], node.branches, node.ends)
                edge, node.path, node.branches, node.ends = node.path[same], node.path[:same], Branches(), None
                node.branches.put(edge, lower)
            at += len(node.path)
            if at == len(key):
                node.ends = node.ends or Members()
                node.ends.add(member)
                return
            below = node.branches.get(key[at])
            if below is None:
                node.branches.put(key[at], Node(key[at + 1:], Branches(), member))
                return
            node, at = below, at + 1

    def turns(self) -> Iterator[tuple[bytes, bytes | None, int, Members]]:
        """Every place where a turn ends: id, parent's id, depth, and its members."""
        visits, open_ = [], [(self.root, -1, b"", hashlib.md5(), None, None)]
        while open_:
            node, start, edge, state, above, parent = open_.pop()
            path, nodes = edge + node.path, []
            end, done = start + 1 + len(node.path), 0
            for depth in range(start // WIDTH + 1, end // WIDTH + 1):
                upto = depth * WIDTH - max(start, 0)
                state.update(path[done:upto])
                done = upto
                nodes.append((depth, state.digest(), parent))
                parent = nodes[-1][1]
            state.update(path[done:])
            members = Members()
            if node.ends:
                members.add(node.ends)
            visits.append((members, nodes, above))
            open_.extend((below, end, bytes([byte]), state.copy(), members, parent) for byte, below in node.branches.items())
        for members, nodes, above in reversed(visits):  # what lies below comes first
            for depth, name, parent in reversed(nodes):
                owns = members.owned <= depth
                if depth:
                    members.saved += (members.count - owns) * members.lengths[depth - 1]
                yield name, parent, depth, members
                members.children = int(owns)
            if above is not None:
                above.add(members)


def _tree_rows(conversations: DataFrame, schema: str, values) -> DataFrame:
    """``values`` of every node of trees built from ``conversations``: conv_id,
    key, lengths, owned (depth from which the conversation is its nodes'
    smallest member) and leaf."""
    names = [f.split()[0] for f in schema.split(", ")]
    types = [pa.binary() if f.endswith(" binary") else pa.int64() for f in schema.split(", ")]

    def rows(tree: RadixTree) -> Iterator[pa.RecordBatch]:
        held = []

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names=names)

        for node in tree.turns():
            held.append(values(*node))
            if len(held) == 1 << 14:
                yield batch()
                held = []
        if held:
            yield batch()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, size = None, 0
        for batch in batches:
            for conv, key, lengths, owned, leaf in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                member = Members()
                member.count, member.first, member.owned, member.leaves = 1, conv, owned, leaf
                member.deepest, member.lengths = len(key) // WIDTH, lengths
                tree = tree or RadixTree()
                tree.add(key, member)
                size += len(key) + WIDTH
                if size > TREE_BYTES:
                    yield from rows(tree)
                    tree, size = None, 0
        if tree:
            yield from rows(tree)

    return conversations.select("conv_id", "key", "lengths", "owned", "leaf").mapInArrow(build, schema)


def turn_keys(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, key (the turns' ids, joined) and lengths (code points) of each conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", role.alias("role"), F.left(text, F.lit(64)).alias("start"),
                    F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("id"), F.length(text).alias("length"))
    turns = rows.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        turns = turns.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    ids = F.transform("turns", lambda t: t["id"])
    return (turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.aggregate(ids, F.lit(b""), lambda key, part: F.concat(key, part)).alias("key"), F.transform("turns", lambda t: t["length"]).alias("lengths")))


def end_digests(keys: DataFrame) -> DataFrame:
    """SHA-256 of the ids, ascending and comma-joined, of the conversations that end at each node."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for now, conv in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if state and now == node:
                    state.update(b",%d" % conv)
                    continue
                if state:
                    done.append((node, state.hexdigest()))
                node, state = now, hashlib.sha256(b"%d" % conv)
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], names=["end", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], names=["end", "ends_sha256"])

    return (keys.select(F.unhex(F.md5("key")).alias("end"), "conv_id").repartition("end").sortWithinPartitions("end", "conv_id")
            .mapInArrow(digest, "end binary, ends_sha256 string"))


def prefix_trie(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in ``rows`` (conv_id,
    turn, role, text): conv_id (the smallest member), depth, parent_conv_id,
    n_convs, n_children, n_leaves, saved_tokens, ends_sha256, and the ids
    ``node`` and ``parent``.

    Turns are in order of their number, nulls first, then of role and text;
    null roles and texts count as empty, other columns are ignored.
    ``conversations`` names further conv_ids, which may have no turns and then
    end at the root.  Without any conversation there is no node.  One
    conversation's ids and lengths, about 24 bytes a turn, lie in one row;
    texts do not."""
    keys = materialize(turn_keys(rows, conversations))
    unknown = keys.select("*", F.lit(NEVER).alias("owned"), F.lit(0).cast("long").alias("leaf"))
    nodes = materialize(_tree_rows(unknown, "node binary, parent binary, depth long, n long, conv_id long, deepest long",
                                   lambda node, parent, depth, m: (node, parent, depth, m.count, m.first, m.deepest))
                        .groupBy("node", "parent", "depth").agg(F.sum("n").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("deepest").alias("deepest")))
    # A conversation is the smallest member of all its nodes from some depth on.
    owners = nodes.groupBy("conv_id").agg(F.min("depth").alias("owned"), F.max((F.col("depth") == F.col("deepest")).cast("long")).alias("leaf"))
    known = keys.join(owners, "conv_id", "left").na.fill({"owned": NEVER, "leaf": 0})
    sums = (_tree_rows(known, "at binary, children long, leaves long, saved long", lambda node, parent, depth, m: (node, m.children, m.leaves, m.saved))
            .groupBy("at").agg(F.sum("children").alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))
    parents = nodes.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return (nodes.join(sums, F.col("node") == F.col("at")).join(end_digests(keys), F.col("node") == F.col("end"), "left")
            .join(parents, F.col("parent") == F.col("above"), "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nothing).alias("ends_sha256"), "node", "parent"))


def shared_beginnings(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """The trie's nodes, named by their smallest member and depth."""
    return prefix_trie(rows, conversations).drop("node", "parent")
