"""Prefix tree of conversations: which openings are shared, and what sharing them saves.

Each turn becomes a fixed-width code (a digest of role and text, and the text's size), so a
conversation is one short binary path. Paths are range-partitioned and sorted. Every run of
sorted paths (an Arrow batch) is a shard of the tree and is worked through on its own:

* its turns are dictionary-encoded and its distinct paths go into a ternary search tree, the
  median first, so that the search among siblings stays balanced;
* one backward pass over the nodes adds up members, leaves and savings.

Only the nodes on a shard's first and last path can continue in another shard. Their partial
sums are merged afterwards. What two neighbouring shards both counted for the nodes they share
is taken off in a row of its own, so the merge is a plain sum. No task holds more
than one shard, and thousands of equal conversations spread over as many shards as they need.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearwatch.llm.saved import saved

#: Bytes of a turn's code: 16 of its digest, 4 of its text's size.
DIGEST, CODE = 16, 20
EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, " + ", ".join(f"{x} bigint" for x in SUMS)
#: key and parent_key are set where a node, or its parent, may continue in another shard.
PARTIAL = NODE + ", ends_sha256 string, key binary, parent_key binary, ends array<bigint>"
SHARD = PARTIAL + ", part int, first binary, last binary"
_ARROW = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<bigint>": pa.list_(pa.int64()),
}


def turn_lists(turns: DataFrame) -> DataFrame:
    """One row per conversation from one row per turn (conv_id, turn, role, text).

    `turns` lists role and text by turn number, nulls first and ties by role and text. Null
    roles and texts become empty. Rows without conv_id are left out.
    """
    turn = F.struct("turn", *(F.coalesce(x, F.lit("")).alias(x) for x in ("role", "text")))
    rows = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    listed = F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))
    return rows.select("conv_id", listed.alias("turns"))


def _code(turn):
    role, text = (F.coalesce(turn[x], F.lit("")) for x in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    return F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 8, "0"))


def _rows(rows: list[dict], schema: str) -> pa.RecordBatch:
    fields = [x.split(" ") for x in schema.split(", ")]
    return pa.RecordBatch.from_pylist(rows, pa.schema([(name, _ARROW[kind]) for name, kind in fields]))


def _prefix_keys(path: bytes, depth: int) -> list[bytes]:
    """One key for each of the path's first nodes, from the root down to `depth`."""
    keys = [b""]
    for at in range(0, depth * CODE, CODE):
        keys.append(hashlib.md5(keys[-1] + path[at : at + CODE]).digest())
    return keys


def _seam(last: bytes, first: bytes) -> Iterator[dict]:
    """What the nodes shared by two neighbouring shards must be corrected by.

    `last` and `first` are the paths on both sides. Both shards took one copy of each shared
    text as needed, both counted each shared child, and the earlier one saw a leaf where `last`
    ends, although it goes on or is counted again in the later one.
    """
    most = min(len(last), len(first)) // CODE
    a, b = (np.frombuffer(x, f"V{CODE}", most) for x in (last, first))
    shared = int(np.argmin(np.r_[a == b, False]))
    ended = len(last) == shared * CODE
    keys, saved_tokens = _prefix_keys(first, shared), 0
    for depth in range(shared, -1, -1):
        if depth:
            saved_tokens += int.from_bytes(first[depth * CODE - CODE + DIGEST : depth * CODE], "big")
        yield {
            "depth": depth, "key": keys[depth], "parent_key": keys[depth - 1] if depth else None, "n_convs": 0,
            "n_children": -int(depth < shared), "n_leaves": -int(ended), "saved_tokens": saved_tokens,
        }


class SearchTree:
    """Ternary search tree over sorted, distinct paths of turn ids; node 0 is the root.

    `low` and `high` lead to siblings with a smaller or larger turn, `down` to one child.
    Parents stand before their children. `ends[i]` is the node where path i ends, and
    `origin` the path and depth that a node was made from.
    """

    def __init__(self, paths: list[list[int]]):
        self.turn, self.parent, self.origin = [-1], [-1], [(0, 0)]
        self.low, self.high, self.down = [0], [0], [0]
        self.ends = [0] * len(paths)
        spans = [(0, len(paths))]
        for lo, hi in spans:  # grows as medians split their spans
            if lo < hi:
                middle = (lo + hi) // 2
                self.ends[middle] = self._insert(middle, paths[middle])
                spans += [(lo, middle), (middle + 1, hi)]

    def _insert(self, path: int, turns: list[int]) -> int:
        node = 0
        for depth, turn in enumerate(turns, 1):
            link, at = self.down, node
            while link[at] and self.turn[link[at]] != turn:
                at = link[at]
                link = self.low if turn < self.turn[at] else self.high
            if not link[at]:
                link[at] = len(self.turn)
                self.turn.append(turn)
                self.parent.append(node)
                self.origin.append((path, depth))
                for links in (self.low, self.high, self.down):
                    links.append(0)
            node = link[at]
        return node

    def path_to(self, node: int) -> list[int]:
        """The nodes from the root down to `node`."""
        nodes = [node]
        while nodes[-1]:
            nodes.append(self.parent[nodes[-1]])
        return nodes[::-1]


def _digest(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest() if ids else EMPTY_SHA256


def _shard(batch: pa.RecordBatch) -> list[dict]:
    """The nodes of one run of sorted paths, with partial sums where other shards may add to them."""
    members = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())
    runs = [(path, [x for _, x in same]) for path, same in groupby(members, key=lambda x: x[0])]
    paths = [path for path, _ in runs]
    codes = np.frombuffer(b"".join(paths), f"S{CODE}")
    _, ids = np.unique(codes, return_inverse=True)
    stops = np.cumsum([len(x) // CODE for x in paths])
    tree = SearchTree([x.tolist() for x in np.split(ids, stops[:-1])])

    n = len(tree.turn)
    n_convs, n_children, n_leaves, saved_tokens = ([0] * n for _ in SUMS)
    least: list[int | None] = [None] * n
    ends: list[list[int]] = [[]] * n
    for (_, convs), node in zip(runs, tree.ends):
        n_convs[node], least[node], ends[node] = len(convs), convs[0], convs
    for node in range(n - 1, -1, -1):
        path, depth = tree.origin[node]
        size = int.from_bytes(paths[path][depth * CODE - CODE + DIGEST : depth * CODE], "big") if depth else 0
        saved_tokens[node] += (n_convs[node] - 1) * size
        n_leaves[node] += not n_children[node]
        if node:
            up = tree.parent[node]
            n_convs[up] += n_convs[node]
            n_children[up] += 1
            n_leaves[up] += n_leaves[node]
            saved_tokens[up] += saved_tokens[node]
            least[up] = least[node] if least[up] is None else min(least[up], least[node])

    keys: dict[int, bytes] = {}
    for path in (0, -1):
        nodes = tree.path_to(tree.ends[path])
        keys |= zip(nodes, _prefix_keys(paths[path], len(nodes) - 1))
    rows = []
    for node in range(n):
        up = tree.parent[node]
        rows.append({
            "conv_id": least[node], "depth": tree.origin[node][1], "n_convs": n_convs[node],
            "parent_conv_id": least[up] if node else None, "n_children": n_children[node],
            "n_leaves": n_leaves[node], "saved_tokens": saved_tokens[node],
            "key": keys.get(node), "parent_key": keys.get(up),
            "ends": ends[node] if node in keys else None,
            "ends_sha256": None if node in keys else _digest(ends[node]),
        })
    return rows


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of every shard of a partition, the seams between them, and the partition's outer paths."""
    first = last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        opening = batch.column("path")[0].as_py()
        seam = [] if last is None else list(_seam(last, opening))
        first = opening if first is None else first
        last = batch.column("path")[-1].as_py()
        yield _rows(_shard(batch) + seam, SHARD)
    if first is not None:
        yield _rows([{"part": TaskContext.get().partitionId(), "first": first, "last": last}], SHARD)


def _outer_seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for last, first in zip(*(batch.column(x).to_pylist() for x in ("last", "first"))):
            yield _rows(list(_seam(last, first)), PARTIAL)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per key from partial rows sorted by key and ends; holds one node at a time."""
    node = sha = None

    def finished() -> pa.RecordBatch:
        return _rows([node | {"ends_sha256": sha.hexdigest()}], PARTIAL)

    for batch in batches:
        for row in batch.to_pylist():
            if node is None or node["key"] != row["key"]:
                if node is not None:
                    yield finished()
                node, sha, comma = row | {"ends": None} | dict.fromkeys(SUMS, 0), hashlib.sha256(), ""
            for name in SUMS:
                node[name] += row[name]
            if row["conv_id"] is not None:
                node["conv_id"] = min(row["conv_id"], row["conv_id"] if node["conv_id"] is None else node["conv_id"])
            if row["ends"]:
                sha.update((comma + ",".join(map(str, row["ends"]))).encode())
                comma = ","
    if node is not None:
        yield finished()


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every distinct opening of the conversations (conv_id, turns array of role and text) as a tree node.

    A node of depth d stands for the conversations, its members, that share their first d
    turns; the root is the empty opening. Returns per node: conv_id, its smallest member;
    depth; parent_conv_id, null at the root; n_convs, its members; n_children; n_leaves, the
    childless nodes of its subtree; saved_tokens, the bytes of text that its subtree need not
    store again; ends_sha256, the digest of the members that end here (decimal, ascending,
    joined by commas).

    A null list of turns is empty, as are null roles and texts. Rows without conv_id are left
    out; repeated rows are members of their own. No rows give no nodes. Other columns are ignored.
    """
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    path = F.unhex(F.array_join(F.transform(turns, _code), ""))
    paths = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint"), path.alias("path"))
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = saved(ordered.mapInArrow(_shards, SHARD))

    # One row for each partition of the step before.
    outer = nodes.where("part is not null").select("first", F.lag("last").over(Window.orderBy("part")).alias("last"))
    seams = outer.where("last is not null").mapInArrow(_outer_seams, PARTIAL)
    inner = nodes.where("part is null").drop("part", "first", "last")
    partial = inner.where("key is not null").union(seams)
    merged = partial.repartition("key").sortWithinPartitions("key", "ends").mapInArrow(_merge, PARTIAL)
    merged = saved(merged)

    inner = inner.where("key is null")
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("known"))
    below = inner.where("parent_key is not null").union(merged).join(parents, "parent_key", "left")
    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256"]
    below = below.withColumn("parent_conv_id", F.col("known")).select(*columns)
    return inner.where("parent_key is null").select(*columns).union(below)
