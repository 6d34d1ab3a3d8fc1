"""Merge conversations that begin alike into one trie, and measure what sharing the common turns saves.

A node is a distinct sequence of first turns.  Equal conversations are counted together first.  The distinct ones are then
sorted by their turns and dealt out by ranges, so conversations with a common beginning lie side by side,
and even a first turn that most of them share is spread over many tasks.

Each range (a shard) builds its part of the trie in flat arrays: it lists the distinct prefix digests, and a minimal
perfect hash function gives each digest a slot, which is verified by comparing the digests.  Counts are scattered into the
slots and added up from the deepest turn to the first through an array of parent slots.  Only nodes on a
shard's first and last conversation can continue in another shard.  These border nodes (at most two conversations'
turns per shard) keep open counts, are merged by digest and added up in the same way at the end.

A task holds the turns of a single conversation as digests of 16 bytes.  Null roles and texts count as empty.  Turns without
a number come first; turns with equal numbers are ordered by digest.  Rows without a conversation's id are one
conversation, with the id -1.
No conversations make no trie.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharfline.llm.common import ship_package
from wharfline.llm.keyed_store import PerfectHash, mixed
from wharfline.sources.warehouse import saved

# Turns of distinct conversations in a shard.
SHARD_TURNS = 500_000

# Conversations whose ids differ only in this many low bits are listed together.
LIST_BITS = 16

NO_PARENT = b""
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODES = (
    "digest binary, parent binary, path binary, border boolean, depth bigint, turn_bytes bigint, conv_id bigint, parent_conv_id bigint, "
    "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
)
NODE_SCHEMA = pa.schema([
    ("digest", pa.binary()), ("parent", pa.binary()), ("path", pa.binary()), ("border", pa.bool_()),
    *[(name, pa.int64()) for name in ("depth", "turn_bytes", "conv_id", "parent_conv_id", *SUMS)],
])


def slots_of(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slot of each digest (a row of two integers) and, per slot, the first row that holds its digest."""
    for seed in count():
        keys = (mixed(digests[:, 0], seed) ^ digests[:, 1].view(np.uint64)).view(np.int64)
        distinct, first, which = np.unique(keys, return_index=True, return_inverse=True)
        if np.array_equal(digests[first][which], digests):
            break
    slots = PerfectHash.of(distinct).slots(distinct)
    rows = np.empty(len(slots), np.int64)
    rows[slots] = first
    return slots[which], rows


def add_up(nodes: dict[str, np.ndarray], parents: np.ndarray, known: np.ndarray) -> None:
    """Add every known node's sums to its parent's, deepest first; ``known`` nodes have all their members here."""
    by_depth = np.argsort(nodes["depth"], kind="stable")
    edges = np.searchsorted(nodes["depth"][by_depth], np.arange(nodes["depth"].max() + 2))
    for depth in range(len(edges) - 2, -1, -1):
        level = by_depth[edges[depth] : edges[depth + 1]]
        level = level[known[level]]
        nodes["n_leaves"][level] += nodes["n_children"][level] == 0
        nodes["saved_tokens"][level] += (nodes["n_convs"][level] - 1) * nodes["turn_bytes"][level]
        if depth:
            above = parents[level]
            np.add.at(nodes["n_children"], above, 1)
            np.add.at(nodes["n_leaves"], above, nodes["n_leaves"][level])
            np.add.at(nodes["saved_tokens"], above, nodes["saved_tokens"][level])


def as_pairs(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)


def shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The trie of one shard's sorted conversations."""
    digests, sizes, members, lengths, paths, lowest = [], [], [], [], [], []
    for batch in batches:
        for row in batch.to_pylist():
            prefix = sha256()
            digests.append(prefix.digest()[:16])
            for turn in row["turns"]:
                prefix.update(turn)
                digests.append(prefix.copy().digest()[:16])
            sizes += [0, *row["sizes"]]
            lengths.append(len(row["turns"]) + 1)
            members.append(row["members"])
            lowest.append(row["conv_id"])
            paths.append(row["path"])
    if not lengths:
        return
    pairs, length = as_pairs(digests), np.array(lengths)
    slots, rows = slots_of(pairs)
    ends = np.cumsum(length)
    conversation = np.repeat(np.arange(len(length)), length)
    depth = np.arange(len(pairs)) - (ends - length)[conversation]
    nodes = {"depth": depth[rows], "turn_bytes": np.array(sizes)[rows]}
    nodes |= {name: np.zeros(len(rows), np.int64) for name in SUMS}
    np.add.at(nodes["n_convs"], slots, np.array(members)[conversation])
    nodes["conv_id"] = np.full(len(rows), np.iinfo(np.int64).max)
    np.minimum.at(nodes["conv_id"], slots, np.array(lowest)[conversation])
    parents = np.where(nodes["depth"] > 0, slots[rows - 1], -1)
    border = np.zeros(len(rows), bool)
    border[slots[: length[0]]] = border[slots[-length[-1] :]] = True
    add_up(nodes, parents, ~border)
    path = np.full(len(rows), None, object)
    path[slots[ends - 1]] = np.array(paths, object)
    above = [digests[r - 1] if d else NO_PARENT for r, d in zip(rows, nodes["depth"])]
    nodes["parent_conv_id"] = np.where(parents >= 0, nodes["conv_id"][parents], -1)
    yield from batches_of({"digest": [digests[r] for r in rows], "parent": above, "path": path, "border": border, **nodes})


def merged_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Border nodes of all shards, each once, with the sums that were open."""
    rows = pa.Table.from_batches(batches, NODE_SCHEMA)
    if not rows.num_rows:
        return
    columns = {name: rows[name].to_pylist() for name in ("digest", "parent", "path", "border")}
    nodes = {name: np.array(rows[name].to_numpy()) for name in NODE_SCHEMA.names[4:]}
    place = {digest: i for i, digest in enumerate(columns["digest"])}
    parents = np.array([place.get(digest, -1) for digest in columns["parent"]])
    add_up(nodes, parents, np.ones(len(parents), bool))
    nodes["parent_conv_id"] = np.where(parents >= 0, nodes["conv_id"][parents], -1)
    yield from batches_of({**columns, **nodes})


def batches_of(columns: dict) -> Iterator[pa.RecordBatch]:
    arrays = [pa.array(columns[field.name], field.type) for field in NODE_SCHEMA]
    yield from pa.Table.from_arrays(arrays, schema=NODE_SCHEMA).to_batches(max_chunksize=50_000)


def hashed_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 per path over its comma-joined pieces, which come in order."""
    path, digest = None, sha256()
    for batch in batches:
        done = []
        for row_path, ids in zip(batch.column("path").to_pylist(), batch.column("ids").to_pylist()):
            if row_path == path:
                digest.update(b",")
            else:
                done.append((path, digest.hexdigest()))
                path, digest = row_path, sha256()
            digest.update(ids.encode())
        done = [pair for pair in done if pair[0] is not None]
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["path", "ends_sha256"])
    if path is not None:
        yield pa.RecordBatch.from_arrays([pa.array([path], pa.binary()), pa.array([digest.hexdigest()])], ["path", "ends_sha256"])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Per conversation: digests and text sizes of its turns in order, and one digest of them all, ``path``."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = F.substring(F.unhex(F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256)), 1, 16)
    each = turns.select(F.col("conv_id").cast("long"), F.struct("turn", said.alias("said"), F.octet_length(text).alias("size")).alias("turn"))
    if conversations is not None:
        each = each.unionByName(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(each.schema["turn"].dataType).alias("turn")))
    listed = each.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turn"))
    listed = listed.select("conv_id", F.col("turn.said").alias("turns"), F.col("turn.size").alias("sizes"))
    return listed.withColumn("path", F.unhex(F.sha2(F.array_join(F.transform("turns", F.hex), ""), 256)))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` may name further conversations (conv_id), which have no turns; they end at the root.  Returns per node:
    conv_id, its smallest member; depth, the number of turns; parent_conv_id, the smallest member of the node above;
    n_convs, its members; n_children; n_leaves, the nodes without children in its subtree, itself included; saved_tokens,
    the UTF-8 bytes of text in its subtree that need no second copy; and ends_sha256, a digest of the sorted
    ids of the conversations that end there.
    """
    ship_package(turns.sparkSession)
    paths = saved(conversation_paths(turns, conversations), "conversation-paths")
    distinct = saved(
        paths.groupBy("path", "turns", "sizes").agg(F.count("*").alias("members"), F.min(F.coalesce("conv_id", F.lit(-1))).alias("conv_id")),
        "distinct-conversations",
    )
    total = distinct.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    ranges = distinct.repartitionByRange(total // shard_turns + 1, "turns").sortWithinPartitions("turns")
    nodes = saved(ranges.mapInArrow(shard_nodes, NODES), "trie-shards")

    keys = ["digest", "parent", "border", "depth", "turn_bytes"]
    sums = [F.sum(name).cast("long").alias(name) for name in SUMS]
    ids = [F.min("conv_id").alias("conv_id"), F.min("parent_conv_id").alias("parent_conv_id")]
    once = nodes.where("border").groupBy(keys).agg(F.max("path").alias("path"), *ids, *sums)
    border = saved(once.select(nodes.columns).repartition(1).mapInArrow(merged_nodes, NODES), "trie-borders")

    above = border.select(F.col("digest").alias("parent"), F.col("conv_id").alias("border_conv_id"))
    inner = nodes.where("not border").join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("border_conv_id", "parent_conv_id"))
    pieces = paths.groupBy("path", F.shiftright("conv_id", LIST_BITS).alias("piece")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    ends = pieces.repartition("path").sortWithinPartitions("path", "piece").mapInArrow(hashed_lists, "path binary, ends_sha256 string")
    return (
        inner.select(nodes.columns)
        .unionByName(border)
        .join(ends, "path", "left")
        .select(
            "conv_id",
            "depth",
            F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
            *SUMS,
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
