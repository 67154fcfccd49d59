"""The tree of conversation openings: which conversations share their first turns, and what sharing them saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyway.llm.stored import stored

#: Bytes of a coded turn: the digest of its role and text, then the length of its text.
DIGEST, CODE = 16, 24
#: Coded turns that one task builds a tree of, in bytes.
SHARD_BYTES = 8_000_000
#: Member ids written together, to be digested in order.
CHUNK = 50_000
#: Free places tried for a node's children before they go to the end of the arrays.
TRIES = 32

PATHS = "path binary, first long, members long, ids string"
ENDS = "path binary, first long, members long, ends_sha256 string"
NODES = ("key binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends_sha256 string")
NO_ENDS = hashlib.sha256(b"").hexdigest()


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``path``, the coded turns one after another; empty for a conversation without turns."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text).cast("binary")))
    size = F.unhex(F.lpad(F.hex(F.octet_length(text).cast("long")), 16, "0"))
    coded = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.concat(digest, size).alias("code"))
    paths = coded.groupBy("conv_id").agg(F.expr("listagg(code) within group (order by turn, code)").alias("path"))
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
    return ids.join(paths, "conv_id", "left").select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ids of conversations with equal paths, which follow each other in order of id."""
    path, ids = None, []
    rows: list[tuple] = []

    def close():
        if ids:
            rows.append((path, ids[0], len(ids), ",".join(map(str, ids))))

    for batch in batches:
        for p, i in zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist()):
            if p != path or len(ids) == CHUNK:
                close()
                path, ids = p, []
            ids.append(i)
        yield _batch(rows, PATHS)
        rows.clear()
    close()
    yield _batch(rows, PATHS)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path from its chunks of ids, which follow each other in order."""
    path = digest = None
    first = members = 0
    rows: list[tuple] = []
    for batch in batches:
        for p, start, count, ids in zip(*[batch.column(c).to_pylist() for c in ("path", "first", "members", "ids")]):
            if p != path or digest is None:
                if digest is not None:
                    rows.append((path, first, members, digest.hexdigest()))
                path, first, members, digest = p, start, 0, hashlib.sha256()
            digest.update(("," if members else "").encode() + ids.encode())
            members += count
        yield _batch(rows, ENDS)
        rows.clear()
    if digest is not None:
        yield _batch([(path, first, members, digest.hexdigest())], ENDS)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
    fields = [f.split() for f in schema.split(",")]
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])


def common_turns(one: bytes, two: bytes) -> int:
    """Number of turns with which both paths start."""
    size = min(len(one), len(two))
    differ = np.flatnonzero(np.frombuffer(one, np.uint8, size) != np.frombuffer(two, np.uint8, size))
    return int(differ[0] if len(differ) else size) // CODE


class DoubleArray:
    """A tree in two arrays: the child of node ``s`` by turn ``c`` is ``t = base[s] + c`` if ``check[t] == s``.

    Nodes are places in the arrays, 0 being the root; turns are dense ids from 0.
    """

    def __init__(self, turns: np.ndarray, lengths: np.ndarray, shared: np.ndarray):
        """Pack the sorted sequences in ``turns``, which have ``lengths`` and share ``shared`` turns with the one before."""
        children: list[list[int]] = [[]]
        of, open_nodes, at = [(0, 0)], [0], 0  # of: parent and turn of each node, parents first
        for length, same in zip(lengths.tolist(), shared.tolist()):
            del open_nodes[same + 1:]
            for turn in turns[at + same:at + length].tolist():
                children[open_nodes[-1]].append(turn)
                of.append((open_nodes[-1], turn))
                open_nodes.append(len(children))
                children.append([])
            at += length
        check, place, free = [0], [0] * len(children), 1
        bases = [0] * len(children)
        for node, below in enumerate(children):
            parent, turn = of[node]
            place[node] = bases[parent] + turn if node else 0
            if not below:
                continue
            low = min(below)
            while free < len(check) and check[free] >= 0:
                free += 1
            start = free
            for _ in range(TRIES):
                if all(start + c - low >= len(check) or check[start + c - low] < 0 for c in below):
                    break
                start += 1
                while start < len(check) and check[start] >= 0:
                    start += 1
            else:
                start = len(check)
            check.extend([-1] * (start + max(below) - low + 1 - len(check)))
            for c in below:
                check[start + c - low] = place[node]
            bases[node] = start - low
        self.check = np.array(check, dtype=np.int64)
        self.base = np.zeros(len(check), dtype=np.int64)
        self.base[place] = bases

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The children of ``nodes`` by ``turns``, which must exist."""
        below = self.base[nodes] + turns
        assert (self.check[below] == nodes).all()
        return below


def shard_nodes(shard: pa.Table) -> pa.Table:
    """Nodes of the tree over neighbouring paths, with what this shard adds to each.

    Rows without members are the paths just before and after the shard.  Nodes
    on those too are in several shards: they have a ``key`` by which to add them
    up, and their children have it as ``parent``.  Every sum is made of shares
    of single paths, so that shares of all shards add up.
    """
    order = sorted(zip(*[shard.column(c).to_pylist() for c in ("path", "first", "members", "ends_sha256")]), key=lambda r: r[0])
    before = order.pop(0)[0] if not order[0][2] else None
    after = order.pop()[0] if not order[-1][2] else None
    paths = [r[0] for r in order]
    same = [-1 if before is None else common_turns(before, paths[0]), *map(common_turns, paths, paths[1:]),
            -1 if after is None else common_turns(paths[-1], after)]
    shared, following = np.array(same[:-1]), np.array(same[1:])
    codes = np.frombuffer(b"".join(paths), dtype=np.dtype([("turn", f"V{DIGEST}"), ("size", ">i8")]))
    sizes = np.append(0, np.cumsum(codes["size"].astype(np.int64)))
    dense = np.unique(np.ascontiguousarray(codes["turn"]).view(">u8").reshape(-1, 2), axis=0, return_inverse=True)[1].ravel()
    lengths = np.array([len(p) // CODE for p in paths])
    starts = np.cumsum(lengths) - lengths
    first, members = (np.array([r[i] for r in order], dtype=np.int64) for i in (1, 2))
    inside = np.append(0, shared[1:])  # the first path of the shard brings all its nodes here
    tree = DoubleArray(dense, lengths, inside)
    count = len(tree.check)
    depth, above, ends = np.full(count, -1), np.zeros(count, dtype=np.int64), [None] * count
    convs, children, leaves, saved = (np.zeros(count, dtype=np.int64) for _ in range(4))
    smallest = np.full(count, np.iinfo(np.int64).max)
    left = np.arange(len(paths))
    at = np.zeros(len(paths), dtype=np.int64)
    border = {0: [0], len(paths) - 1: [0]}  # places on the first and the last path
    level = 0
    while len(left):
        if level:
            below = tree.step(at, dense[starts[left] + level - 1])
            above[below] = at
            np.add.at(children, at[shared[left] < level], 1)
            at = below
            for path in border:
                if lengths[path] >= level:
                    border[path].append(int(at[np.searchsorted(left, path)]))
        depth[at] = level
        np.add.at(convs, at, members[left])
        np.minimum.at(smallest, at, first[left])
        np.add.at(leaves, at, (following[left] < lengths[left]).astype(np.int64))
        total = sizes[starts[left] + lengths[left]]
        upto = sizes[starts[left] + max(0, level - 1)]
        new = sizes[starts[left] + np.maximum(max(0, level - 1), shared[left])]
        np.add.at(saved, at, members[left] * (total - upto) - (total - new))
        done = lengths[left] == level
        for path, node in zip(left[done].tolist(), at[done].tolist()):
            ends[node] = order[path][3]
        left, at, level = left[~done], at[~done], level + 1
    keys: list[bytes | None] = [None] * count
    for path, upto in ((0, same[0]), (len(paths) - 1, same[-1])):
        digest = hashlib.sha256()
        for level in range(upto + 1):
            if level:
                digest.update(paths[path][(level - 1) * CODE:level * CODE])
            keys[border[path][level]] = digest.digest()
    rows = []
    for node in np.flatnonzero(depth >= 0).tolist():
        parent = int(above[node])
        rows.append((keys[node], keys[parent] if node else None, int(smallest[node]), int(depth[node]),
                     int(smallest[parent]) if node else None, int(convs[node]), int(children[node]), int(leaves[node]),
                     int(saved[node]), ends[node]))
    return pa.Table.from_batches([_batch(rows, NODES)])


def prefix_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct opening of the conversations, as a node of their tree.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are taken
    in order of ``turn``, null first, ties by content.  ``conversations`` names
    all conversations by ``conv_id``, those without turns too.  Null roles and
    texts count as empty, null ids are ignored, other columns too; an empty
    table gives no rows.

    Conversations with equal turns are joined first, however many there are.
    The distinct ones are sorted and cut into shards of neighbours, a tree in
    two arrays is packed and walked for each, and the few nodes that lie in
    several shards are added up.  Turns are equal if their 128-bit digests and
    text lengths agree.

    Returns a row per node: ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs`` (conversations that start so),
    ``n_children``, ``n_leaves``, ``saved_tokens`` (bytes of text below and in
    the node that need not be kept again for every member) and ``ends_sha256``
    (digest of the ids of those that end here).
    """
    members = conversation_paths(turns, conversations).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    chunks = members.select("path", "conv_id").mapInArrow(_chunks, PATHS).transform(stored)
    shards = (chunks.agg(F.sum(F.length("path"))).first()[0] or 0) // SHARD_BYTES + 1
    paths = (chunks.repartitionByRange(shards, "path").sortWithinPartitions("path", "first").mapInArrow(_digests, ENDS)
             .withColumn("shard", F.spark_partition_id()).transform(stored))
    # One row per shard, however many paths there are.
    next_to = Window.orderBy("shard")
    borders = (paths.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
               .select("shard", F.array(F.lag("high").over(next_to), F.lead("low").over(next_to)).alias("outside")))
    outside = borders.select("shard", F.explode("outside").alias("path")).where("path is not null").select(
        "path", F.lit(None).cast("long").alias("first"), F.lit(0).cast("long").alias("members"), F.lit(None).cast("string").alias("ends_sha256"), "shard")
    nodes = paths.unionByName(outside).groupBy("shard").applyInArrow(shard_nodes, NODES).transform(stored)
    shared = (nodes.where("key is not null").groupBy("key").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.max("ends_sha256").alias("ends_sha256"))
        .transform(stored))
    above = shared.select(F.col("key").alias("parent"), F.col("conv_id").alias("above"))
    return (nodes.where("key is null").unionByName(shared).join(above, "parent", "left")
            .select("conv_id", "depth", F.coalesce("above", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children",
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")))
