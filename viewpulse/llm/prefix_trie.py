"""The trie of all conversation prefixes, to plan which beginnings are worth computing once.

Every turn gets an id of ``ID_BYTES`` bytes, so a conversation is a byte
string, and prefixes of conversations are prefixes of strings.  The distinct
strings are dealt out by ranges of their sorted order.  Each task puts its
strings in adaptive radix trees: nodes have room for 4, 16, 48 or 256 children
and change their layout as they fill up, and runs of bytes without a branch are
kept as one.  Only byte depths at which a turn ends are nodes of the result.

A node can have strings in several tasks.  All its figures are sums over its
strings, as each string knows how many turns it shares with the one before it
in sorted order: it counts the nodes that begin with it, and no others.  So a
beginning that a third of all conversations share is never gathered anywhere.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.session import run_folder
from viewpulse.sources.sinks import write_then_read

ID_BYTES = 16
TREE_TURNS = 200_000  # turns that one tree holds before it is written out
LAYOUTS = (4, 16, 48, 256)
_NODES = ("node string, parent string, depth long, conv_id long, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long")


class Node:
    """An inner node or leaf of an adaptive radix tree.

    Up to 16 children: ``keys`` lists their first bytes.  Up to 48: ``keys``
    has a place for each byte, holding the child's number from 1.  Up to 256:
    ``kids`` has a place for each byte.
    """

    __slots__ = ("prefix", "value", "layout", "keys", "kids")

    def __init__(self, prefix: bytes, value: object = None):
        self.prefix, self.value, self.layout, self.keys, self.kids = prefix, value, 4, bytearray(), []

    def child(self, byte: int) -> Node | None:
        if self.layout <= 16:
            at = self.keys.find(byte)
            return self.kids[at] if at >= 0 else None
        if self.layout == 48:
            return self.kids[self.keys[byte] - 1] if self.keys[byte] else None
        return self.kids[byte]

    def put(self, byte: int, node: Node) -> None:
        """Set the child for ``byte``; a full node gets the next larger layout."""
        if self.child(byte) is None and self.layout < 256 and len(self.kids) == self.layout:
            self._grow()
        if self.layout == 256:
            self.kids[byte] = node
            return
        at = self.keys.find(byte) if self.layout <= 16 else self.keys[byte] - 1
        if at >= 0:
            self.kids[at] = node
            return
        self.kids.append(node)
        if self.layout <= 16:
            self.keys.append(byte)
        else:
            self.keys[byte] = len(self.kids)

    def _grow(self) -> None:
        old = self.children()
        self.layout = LAYOUTS[LAYOUTS.index(self.layout) + 1]
        if self.layout == 48:
            self.keys = bytearray(256)
            for at, (byte, _) in enumerate(old):
                self.keys[byte] = at + 1
        elif self.layout == 256:
            self.keys, self.kids = bytearray(), [None] * 256
            for byte, node in old:
                self.kids[byte] = node

    def children(self) -> list[tuple[int, Node]]:
        if self.layout <= 16:
            return list(zip(self.keys, self.kids))
        if self.layout == 48:
            return [(byte, self.kids[at - 1]) for byte, at in enumerate(self.keys) if at]
        return [(byte, node) for byte, node in enumerate(self.kids) if node is not None]


class RadixTree:
    """Byte strings with a value each."""

    def __init__(self):
        self.top = Node(b"")

    def insert(self, key: bytes, value: object) -> None:
        above, node, at = None, self.top, 0
        while True:
            same = _shared(node.prefix, key[at:at + len(node.prefix)])
            if same < len(node.prefix):  # the key leaves the run of this node: split it
                upper = Node(node.prefix[:same])
                upper.put(node.prefix[same], node)
                node.prefix = node.prefix[same:]
                above.put(upper.prefix[0], upper)
                node = upper
            at += same
            if at == len(key):
                node.value = value
                return
            below = node.child(key[at])
            if below is None:
                node.put(key[at], Node(key[at:], value))
                return
            above, node = node, below


def _shared(a: bytes, b: bytes) -> int:
    """The number of bytes that two strings share at their start."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    x = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (x.bit_length() + 7) // 8


def trie_nodes(tree: RadixTree) -> Iterator[tuple]:
    """The nodes at depths where a turn ends, in the order of ``_NODES``.

    A value is (members, least id, turns shared with the string before it, 1
    if no longer string goes on from it, words of each turn).
    """
    order, stack = [], [(tree.top, None, 0, hashlib.md5().digest(), b"")]
    while stack:  # from the top: the names of the nodes that end inside each run of bytes
        node, above, start, name, rest = stack.pop()
        rest += node.prefix
        names = [name]
        for i in range(0, len(rest) - ID_BYTES + 1, ID_BYTES):
            names.append(hashlib.md5(names[-1] + rest[i:i + ID_BYTES]).digest())
        depth = start + len(names) - 1
        place = len(order)
        order.append((node, above, start, names))
        stack += [(kid, place, depth, names[-1], rest[(len(names) - 1) * ID_BYTES:]) for _, kid in node.children()]
    # Each place sums: members, least id, least number of shared turns, leaves, saved words, children that begin here.
    sums = [[0, None, 1 << 60, 0, 0, 0, None] for _ in order]
    for place in range(len(order) - 1, -1, -1):  # from the leaves
        node, above, start, names = order[place]
        total = sums[place]
        if node.value is not None:
            _add(total, (*node.value[:3], node.value[3], 0, 0, node.value[4]))
        n, low, shared, leaves, saved, children, words = total
        for step in range(len(names) - 1, 0, -1):
            depth = start + step
            begins = int(shared < depth)
            saved += (n - begins) * words[depth - 1]
            yield names[step].hex(), names[step - 1].hex(), depth, low, n, children, leaves, saved
            children = begins
        if above is None:
            yield names[0].hex(), None, 0, low, n, children, leaves, saved
        else:
            _add(sums[above], (n, low, shared, leaves, saved, children, words))


def _add(total: list, more: tuple) -> None:
    for i in (0, 3, 4, 5):
        total[i] += more[i]
    total[1] = more[1] if total[1] is None else total[1] if more[1] is None else min(total[1], more[1])
    total[2], total[6] = min(total[2], more[2]), more[6] if total[6] is None or len(more[6]) > len(total[6]) else total[6]


def turn_ids(turns: str | Column) -> Column:
    """The byte string of an array of turns (role, text); null roles and texts count as empty."""
    def one(turn: Column) -> Column:
        role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
        return F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))

    return F.unhex(F.array_join(F.transform(turns, one), ""))


def prefix_trie(chats: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and for each conversation the node at which it ends.

    ``chats`` has a conversation per row: an integer id and an array of turns
    (role, text).  A null array counts as one without turns, which ends at the
    root.  Rows that repeat an id are conversations of their own.

    Nodes: ``node``, ``parent`` (null for the root), ``depth`` in turns,
    ``conv_id`` (least id below), ``n_convs`` (conversations below),
    ``n_children``, ``n_leaves`` (childless nodes below, itself included) and
    ``saved_tokens``: words of prefixes at or below the node that need not be
    computed again, if each is computed once.  Ends: ``conv_id``, ``node``.
    An empty table has no nodes.
    """
    spark, folder = chats.sparkSession, run_folder(chats.sparkSession, "prefix-trie")
    turns = F.coalesce(F.col(turns_col), F.array())
    words = F.transform(turns, lambda t: F.regexp_count(F.coalesce(t["text"], F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")))
    keyed = write_then_read(chats.select(F.col(id_col).cast("long").alias("conv_id"), turn_ids(turns).alias("key"), words.alias("words")),
                            f"{folder}/keys")
    strings = keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("conv_id").alias("low"), F.first("words").alias("words"))
    stored = write_then_read(strings.repartitionByRange("key").withColumn("part", F.spark_partition_id()), f"{folder}/sorted")
    ends = stored.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last")).orderBy("part").collect()  # a row per task
    before = {b["part"]: bytes(a["last"]) for a, b in zip(ends, ends[1:])}
    after = {a["part"]: bytes(b["first"]) for a, b in zip(ends, ends[1:])}

    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, size = RadixTree(), 0
        for (key, n, low, words), last, following in _neighbours(batches, before, after):
            shared = -1 if last is None else _shared(last, key) // ID_BYTES
            goes_on = following is not None and following.startswith(key)
            tree.insert(key, (n, low, shared, int(not goes_on), words))
            size += 1 + len(words)
            if size >= TREE_TURNS:
                yield from _written(tree)
                tree, size = RadixTree(), 0
        if size:
            yield from _written(tree)

    parts = (stored.repartition("part").sortWithinPartitions("part", "key").select("part", "key", "n", "low", "words")
             .mapInArrow(grown, _NODES))
    nodes = write_then_read(parts.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]), f"{folder}/nodes")
    return nodes, keyed.select("conv_id", _name(F.col("key")).alias("node"))


def _name(key: Column) -> Column:
    """The name of the node at which a byte string ends: a chain of digests, one per turn."""
    size = (F.octet_length(key) / ID_BYTES).cast("int")
    turns = F.transform(F.filter(F.sequence(F.lit(0), size), lambda i: i < size), lambda i: F.substring(key, i * ID_BYTES + 1, F.lit(ID_BYTES)))
    return F.aggregate(turns, F.md5(F.lit(b"")), lambda name, turn: F.md5(F.concat(F.unhex(name), turn)))


def _neighbours(batches: Iterator[pa.RecordBatch], before: dict[int, bytes], after: dict[int, bytes]) -> Iterator[tuple]:
    """Each row with the string before it and that behind it in the order of all strings."""
    held = None  # part, row and the string before it
    for batch in batches:
        for part, *row in zip(*(column.to_pylist() for column in batch.columns)):
            last = before.get(part)
            if held is not None:
                same = held[0] == part
                yield held[1], held[2], row[0] if same else after.get(held[0])
                last = held[1][0] if same else last
            held = part, row, last
    if held is not None:
        yield held[1], held[2], after.get(held[0])


def _written(tree: RadixTree) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in _NODES.split(", ")]
    types = [pa.string(), pa.string(), *[pa.int64()] * 6]
    rows = []
    for row in trie_nodes(tree):
        rows.append(row)
        if len(rows) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
