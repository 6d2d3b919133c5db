"""Trie of the openings that conversations share, to find where tokens need to be computed only once.

Each distinct sequence of first turns is a node.  It tells how many conversations begin that way, how
the trie goes on below it, and how much text a cache of common prefixes would save.

1. A turn becomes a short code of its role and text, so no text is shuffled.  A conversation is the
   sequence of its codes; equal conversations are counted once, with their ids in slices of bounded length.
2. The sequences are range-partitioned in their own order.  Each shard numbers its turns, inserts its
   sequences into a ternary search tree, medians first, and sums members, leaves and savings up the tree.
3. Only nodes on the first and last sequence of a shard can go on in the next one.  These few are summed
   over the shards, less what two neighbours both count.

Null roles and texts are empty ones.  Turns with the same number stand in the order of their codes.  Rows
without a conv_id are left out; an empty table has no nodes.  One conversation's codes, 20 bytes a turn, are one value.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paidtrail.llm.storage import stored

_CODE_BYTES = 20
_IDS_IN_SLICE = 10_000
_NODE = pa.schema([
    ("key", pa.binary()), ("parent_key", pa.binary()), ("first_path", pa.binary()), ("last_path", pa.binary()),
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends", pa.binary())])
_NODE_TYPE = ", ".join(f"{f.name} {'binary' if pa.types.is_binary(f.type) else 'bigint'}" for f in _NODE)


def turn_code(role: Column, text: Column) -> Column:
    """Code of a turn in hexadecimal digits: 16 bytes of a digest, then 4 bytes with the text's length."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.concat(F.substring(digest, 1, 32), F.lpad(F.hex(F.char_length(text)), 8, "0"))


def conversation_codes(turns: DataFrame) -> DataFrame:
    """conv_id and codes, the codes of its turns in order, for rows with conv_id, turn, role and text."""
    return turns.where("conv_id is not null") \
        .select(F.col("conv_id").cast("bigint"), F.struct("turn", turn_code(F.col("role"), F.col("text")).alias("code")).alias("at")) \
        .groupBy("conv_id").agg(F.array_sort(F.collect_list("at"))["code"].alias("codes"))


class _Tree:
    """Ternary search tree of turn numbers; node 0 is the root.  A node comes after its parent in the lists."""

    def __init__(self) -> None:
        self.turn, self.lower, self.higher, self.below = [-1], [0], [0], [0]
        self.parent, self.depth, self.length = [-1], [0], [0]

    def _add(self, parent: int, turn: int, length: int) -> int:
        for values, value in ((self.turn, turn), (self.lower, 0), (self.higher, 0), (self.below, 0),
                              (self.parent, parent), (self.depth, self.depth[parent] + 1), (self.length, length)):
            values.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int], lengths: list[int]) -> int:
        """The node where a sequence ends, created with those above it where missing."""
        node = 0
        for turn in turns:
            links, at = self.below, node
            while (child := links[at]) and self.turn[child] != turn:
                links, at = (self.lower if turn < self.turn[child] else self.higher), child
            if not child:
                child = links[at] = self._add(node, turn, lengths[turn])
            node = child
        return node


def _medians_first(n: int) -> Iterator[int]:
    waiting = [(0, n)]
    while waiting:
        low, high = waiting.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            waiting += [(low, middle), (middle + 1, high)]


def _cut(path: bytes) -> list[bytes]:
    return [path[i:i + _CODE_BYTES] for i in range(0, len(path), _CODE_BYTES)]


def _prefix_keys(path: bytes) -> list[bytes]:
    """A name for each prefix of a path, the empty one first."""
    keys = [b""]
    for code in _cut(path):
        keys.append(hashlib.sha256(keys[-1] + code).digest()[:16])
    return keys


def _shard_nodes(paths: list[tuple[bytes, int, int, bytes]]) -> pa.RecordBatch:
    """Nodes of sorted, distinct paths, each with its number of conversations, smallest id and digest of ids.

    Nodes on the first and last path get a key, their children a parent_key instead of parent_conv_id.
    """
    codes = [_cut(path) for path, *_ in paths]
    found = sorted({code for path in codes for code in path})
    number = {code: i for i, code in enumerate(found)}
    lengths = [int.from_bytes(code[16:], "big") for code in found]
    tree, ends = _Tree(), [0] * len(paths)
    for i in _medians_first(len(paths)):
        ends[i] = tree.insert([number[code] for code in codes[i]], lengths)

    size = len(tree.turn)
    members, smallest, digest = [0] * size, [None] * size, [None] * size
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for (_, n, first, ids), end in zip(paths, ends):
        members[end], smallest[end], digest[end] = n, first, ids
    for node in range(size - 1, -1, -1):
        leaves[node] = leaves[node] or 1
        saved[node] += (members[node] - 1) * tree.length[node]
        if node:
            above = tree.parent[node]
            members[above] += members[node]
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]
            if smallest[above] is None or smallest[node] < smallest[above]:
                smallest[above] = smallest[node]

    keys: list[bytes | None] = [None] * size
    for i in (0, len(paths) - 1):
        node = ends[i]
        for key in reversed(_prefix_keys(paths[i][0])):
            keys[node], node = key, tree.parent[node]
    up = tree.parent
    parent_keys = [None, *(keys[p] for p in up[1:])]
    parents = [None, *(smallest[p] if keys[p] is None else None for p in up[1:])]
    only_root = [None] * (size - 1)
    columns = [keys, parent_keys, [paths[0][0], *only_root], [paths[-1][0], *only_root], smallest, tree.depth, parents,
               members, children, leaves, saved, digest]
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _NODE)], schema=_NODE)


def _shards(most_turns: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Nodes of the sorted paths of a task, taken in shards of about ``most_turns`` turns."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, int, int, str]]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, turns = [], 0
        for path, slices in groupby(rows(batches), key=lambda row: row[0]):
            ids, members, smallest = hashlib.sha256(), 0, None
            for _, n, first, text in slices:
                ids.update(f",{text}".encode() if members else text.encode())
                members, smallest = members + n, first if smallest is None else smallest
            shard.append((path, members, smallest, ids.digest()))
            turns += len(path) // _CODE_BYTES + 1
            if turns >= most_turns:
                yield _shard_nodes(shard)
                shard, turns = [], 0
        if shard:
            yield _shard_nodes(shard)
    return build


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What to add to the sums of nodes that the last path of a shard shares with the first of the next."""
    for batch in batches:
        keys, children, leaves, saved = [], [], [], []
        for last, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            codes = _cut(last)
            common = next((i for i, (a, b) in enumerate(zip(codes, _cut(first))) if a != b), min(len(codes), len(first) // _CODE_BYTES))
            text = 0
            for depth, key in reversed(list(enumerate(_prefix_keys(last[:common * _CODE_BYTES])))):
                text += int.from_bytes(codes[depth - 1][16:], "big") if depth else 0
                keys.append(key)
                children.append(-1 if depth < common else 0)
                leaves.append(-1 if common == len(codes) else 0)
                saved.append(text)
        yield pa.record_batch([pa.array(keys, pa.binary()), *(pa.array(c, pa.int64()) for c in (children, leaves, saved))],
                              names=["key", "n_children", "n_leaves", "saved_tokens"])


def prefix_nodes(conversations: DataFrame, shard_turns: int = 200_000) -> DataFrame:
    """Nodes of the trie of ``conversations`` (conv_id, unique, and codes).

    One row per distinct sequence of first turns, the empty one (depth 0) included: conv_id, the smallest of its
    conversations; depth; parent_conv_id; n_convs; n_children; n_leaves, nodes below or at it that no
    conversation continues; saved_tokens, characters below or at it that are repeated; ends_sha256, digest
    of the comma-joined ids of conversations that end here.
    """
    spark = conversations.sparkSession
    slices = conversations.where("conv_id is not null").select(
        F.unhex(F.array_join("codes", "")).alias("path"), "conv_id",
        F.floor(F.col("conv_id") / _IDS_IN_SLICE).alias("slice")).groupBy("path", "slice").agg(
        F.count("*").alias("n"), F.min("conv_id").alias("first"), F.array_sort(F.collect_list("conv_id")).alias("ids"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    nodes = stored(slices.repartitionByRange(parts, "path").sortWithinPartitions("path", "slice")
                   .select("path", "n", "first", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
                   .mapInArrow(_shards(shard_turns), _NODE_TYPE))

    # One row per shard.
    in_order = Window.orderBy("first_path")
    twice = nodes.where("depth = 0").select(F.lag("last_path").over(in_order).alias("last"), F.col("first_path").alias("first")) \
        .where("last is not null") \
        .mapInArrow(_counted_twice, "key binary, n_children bigint, n_leaves bigint, saved_tokens bigint")
    edges = nodes.where("key is not null").drop("first_path", "last_path")
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    merged = stored(edges.unionByName(twice, allowMissingColumns=True).groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in sums], F.max("ends").alias("ends")))

    found = ["conv_id", "depth", "parent_conv_id", *sums, "ends"]
    inner = nodes.where("key is null")
    below_edges = inner.where("parent_key is not null").drop("parent_conv_id", "first_path", "last_path").unionByName(merged)
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return inner.where("parent_key is null").select(found) \
        .unionAll(below_edges.join(parents, "parent_key", "left").select(found)) \
        .select(*found[:-1], F.coalesce(F.lower(F.hex("ends")), F.sha2(F.lit(""), 256)).alias("ends_sha256"))
