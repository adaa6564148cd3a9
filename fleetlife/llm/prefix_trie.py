"""The prefix trie of conversations: which openings they share, and what sharing them saves.

Conversations are dealt out in shards by ascending id.  In a shard every
(position, turn) has a bitset of the conversations that say that turn there.
Going depth first, the members of a node are intersected with the bitsets of the
next position, which gives its children, their sizes and who ends where.  Shards
name a node by a digest of its turns, so what they found adds up by name; no
task holds more than one shard, however many conversations share an opening.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.storage import saved

#: A shard ends with the conversation that takes it to either number. The result is the same for any.
SHARD_CONVERSATIONS = 4096
SHARD_TURNS = 50_000

ROOT = b""
NODES = pa.schema([("shard", pa.int64()), ("at", pa.int32()), ("parent_at", pa.int32()), ("size", pa.int32()), ("depth", pa.int64()),
                   ("key", pa.binary()), ("chars", pa.int64()), ("n", pa.int64()), ("first", pa.int64()), ("goes_on", pa.bool_()), ("ends", pa.string())])
PARTS = pa.schema([("key", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("parent_conv_id", pa.int64()),
                   ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_chars", pa.int64())])


def _turn_key(role: Column, text: Column) -> Column:
    """A digest of one turn, the same wherever it is said."""
    return F.unhex(F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: ``conv_id`` and ``path``, its turns in order as digests with their length."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", _turn_key(role, text).alias("key"), F.length(text).cast("long").alias("chars")).alias("said"))
    if conversations is not None:
        said = said.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    return said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said")).select(
        "conv_id", F.transform("said", lambda t: t["key"]).alias("keys"), F.transform("said", lambda t: t["chars"]).alias("chars"))


def _members(bits: int) -> Iterator[int]:
    """The set positions of a bitset, lowest first."""
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def shard_nodes(ids: list[int], paths: list[list[tuple[bytes, int]]]) -> pa.RecordBatch:
    """The trie of one shard's conversations, whose ids ascend, in depth-first order."""
    said, ended = defaultdict(int), defaultdict(int)
    for i, path in enumerate(paths):
        ended[len(path)] |= 1 << i
        for position, turn in enumerate(path):
            said[position, turn] |= 1 << i
    rows, parents = [], []
    todo = [((1 << len(ids)) - 1, 0, ROOT, 0, -1)]
    while todo:
        members, depth, key, chars, parent = todo.pop()
        ends = members & ended.get(depth, 0)
        goes_on = members ^ ends
        at = len(rows)
        rows.append((depth, key, chars, members.bit_count(), ids[next(_members(members))], goes_on > 0,
                     ",".join(str(ids[i]) for i in _members(ends)) if ends else None))
        parents.append(parent)
        while goes_on:
            turn = paths[next(_members(goes_on))][depth]
            child = members & said[depth, turn]
            goes_on ^= child
            todo.append((child, depth + 1, hashlib.blake2b(key + turn[0], digest_size=16).digest(), turn[1], at))
    sizes = [1] * len(rows)
    for at in range(len(rows) - 1, 0, -1):
        sizes[parents[at]] += sizes[at]
    columns = [[ids[0]] * len(rows), range(len(rows)), parents, sizes, *zip(*rows)]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, NODES)], schema=NODES)


def _all_shards(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    ids, paths, turns = [], [], 0
    for batch in batches:
        for conv_id, keys, chars in zip(*(c.to_pylist() for c in batch.columns)):
            ids.append(conv_id)
            paths.append(list(zip(keys, chars)))
            turns += len(keys)
            if len(ids) >= most or turns >= SHARD_TURNS:
                yield shard_nodes(ids, paths)
                ids, paths, turns = [], [], 0
    if ids:
        yield shard_nodes(ids, paths)


def _shard_sums(shard: pa.Table) -> pa.Table:
    """What one shard adds to each of its nodes.

    A node counts in the shard of its smallest member, so over all shards once.
    That member also passes through all nodes above, so they are in this shard.
    """
    shard = shard.sort_by("at")
    col = {name: shard[name].to_numpy() for name in ("at", "parent_at", "size", "first", "conv_id", "n_convs", "chars")}
    counted = col["first"] == col["conv_id"]
    leaf = counted & ~shard["node_goes_on"].to_numpy()
    ends = col["at"] + col["size"]
    below = lambda values: (total := np.concatenate([[0], np.cumsum(values)]))[ends] - total[col["at"]]
    has_parent = counted & (col["parent_at"] >= 0)
    children = np.bincount(col["parent_at"][has_parent], minlength=len(shard))
    return pa.table([shard["key"].combine_chunks(), shard["depth"].combine_chunks(), col["conv_id"], col["n_convs"],
                     pa.array(col["conv_id"][col["parent_at"]], mask=~has_parent), children, below(leaf.astype(np.int64)),
                     below(counted * (col["n_convs"] - 1) * col["chars"])], schema=PARTS)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's list of ids, from its parts in order; only one part is held at a time."""
    key, digest = None, None
    for batch in batches:
        done = []
        for node, part in zip(*(c.to_pylist() for c in batch.columns)):
            if node == key:
                digest.update(b"," + part.encode())
                continue
            if digest:
                done.append((key, digest.hexdigest()))
            key, digest = node, hashlib.sha256(part.encode())
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], names=["key", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], names=["key", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_size: int = SHARD_CONVERSATIONS) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns``, the empty one included.

    ``turns`` has columns ``conv_id`` (whole numbers), ``turn``, ``role`` and
    ``text``; others are left alone.  ``conversations`` may name more ``conv_id``s,
    which count as conversations without turns if they have none.  Turns go by
    ``turn``, null first; of turns with one number the order is fixed but
    arbitrary, and repeated rows are turns of their own.  A null role or text is
    empty.  Rows without ``conv_id`` belong to no conversation.  Without
    conversations there are no nodes.

    A node is named by its smallest member ``conv_id`` and its ``depth``.
    ``n_convs`` conversations begin with it, ``n_children`` nodes are one turn
    longer, ``n_leaves`` nodes of its subtree have no child.  ``saved_chars`` is
    what the subtree saves when a shared turn is stored once: for each node, its
    last text times the members but one.  ``ends_sha256`` is the digest of the
    ids, ascending and joined by commas, of the conversations that end there.

    The turns of one conversation are held together in a task, as 24 bytes each.
    """
    paths = conversation_paths(turns, conversations).repartitionByRange("conv_id").sortWithinPartitions("conv_id")
    found = saved(paths.mapInArrow(partial(_all_shards, most=shard_size), _ddl(NODES)), "shard-nodes")
    nodes = saved(found.groupBy("key").agg(F.min("first").alias("conv_id"), F.sum("n").alias("n_convs"), F.max("goes_on").alias("node_goes_on")), "nodes")
    sums = found.drop("ends", "n", "goes_on").join(nodes, "key").groupBy("shard").applyInArrow(_shard_sums, _ddl(PARTS))
    same = ("depth", "conv_id", "n_convs", "parent_conv_id")
    totals = sums.groupBy("key").agg(*[F.max(c).alias(c) for c in same], *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_chars")])
    ends = (found.where("ends is not null").select("key", "ends", "shard").repartition("key").sortWithinPartitions("key", "shard")
            .select("key", "ends").mapInArrow(_digests, "key binary, ends_sha256 string"))
    nobody = F.lit(hashlib.sha256(b"").hexdigest())
    return totals.join(ends, "key", "left").select(*same, "n_children", "n_leaves", "saved_chars", F.coalesce("ends_sha256", nobody).alias("ends_sha256"))


def _ddl(schema: pa.Schema) -> str:
    """An Arrow schema in Spark's notation."""
    names = {pa.int64(): "long", pa.int32(): "int", pa.binary(): "binary", pa.string(): "string", pa.bool_(): "boolean"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)
