"""Near-duplicate documents by 64-bit SimHash fingerprints that differ in few bits.

Equal fingerprints are taken together first, so any number of exact copies is one entry.  Two
fingerprints at most 3 bits apart agree on at least one of four 16-bit blocks, so the entries are
dealt out four times, once by each block.  Within a block's value they form a binary trie over the
other bits.  A task walks pairs of trie nodes together, adds up the bits in which their paths differ
and drops a pair once that exceeds the limit.  A block value that very many entries share is split
further by the next bits: an entry goes to every pair of sub-tries close enough to hold a partner.

A task reports a spanning set of its links, not all pairs, and connected components over them give
the groups.

Null texts and texts without words have fingerprint zero and are linked like others.  Texts with
fewer words than a shingle are one shingle.  Repeated rows link to each other.  Documents whose id is
null get a fingerprint but no group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharfline.llm.common import free_name, table, text_chunks
from wharfline.operators.graph import connected_components
from wharfline.sources.warehouse import saved

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
BLOCK_BITS = 16

# Entries of one block value that a task takes before the value is split by further bits.
SPLIT_ENTRIES = 20_000

# Pairs of trie nodes held at a time; a wider front is walked in parts.
FRONT_PAIRS = 1 << 20


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bit i is set if it is set in more than half of the shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(min(shingle_words, len(words))))))
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text_col: str, name: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the fingerprint as a signed 64-bit integer."""

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches, text_col):
            prints = np.array([fingerprint(t or b"", shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(prints)], [*rows.schema.names, name])

    return docs.mapInArrow(marked, T.StructType([*docs.schema.fields, T.StructField(name, T.LongType(), False)]))


class Forest:
    """Smallest linked entry of each entry, kept up to date as links arrive."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            ra, rb = self.root[a], self.root[b]
            apart = ra != rb
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(ra, rb)[apart], np.minimum(ra, rb)[apart])
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up


def close_pairs(
    bits: np.ndarray, fronts: list[tuple[int, np.ndarray]], max_bits: int = MAX_BITS
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Walk pairs of trie nodes down to pairs of entries that differ in at most ``max_bits`` bits.

    ``bits`` holds the entries, sorted within each trie.  A front is (depth, nodes): per row the
    ranges [a, b) and [c, d) of entries under two nodes of that depth, and the bits in which the
    paths to them differ.  A node may be paired with itself.
    """
    while fronts:
        depth, front = fronts.pop()
        if len(front) > FRONT_PAIRS:
            fronts += [(depth, half) for half in np.array_split(front, 2)]
            continue
        a, b, c, d, _ = front.T
        single = (b - a == 1) & (d - c == 1)
        left, right = a[single], c[single]
        near = (left != right) & (np.bitwise_count(bits[left] ^ bits[right]) <= max_bits)
        yield left[near], right[near]
        front = front[~single]
        if not len(front) or depth == 64:
            continue
        ones = np.concatenate([[0], np.cumsum((bits >> np.uint64(63 - depth)) & np.uint64(1), dtype=np.int64)])
        a, b, c, d, differ = front.T
        ab, cd = b - (ones[b] - ones[a]), d - (ones[d] - ones[c])
        same = a == c
        below = np.concatenate(
            [
                np.stack([a, ab, c, cd, differ], 1),
                np.stack([ab, b, cd, d, differ], 1),
                np.stack([a, ab, cd, d, differ + 1], 1),
                np.stack([ab, b, c, cd, differ + 1], 1)[~same],
            ]
        )
        a, b, c, d, differ = below.T
        alone = (a == c) & (b - a == 1)
        fronts.append((depth + 1, below[(b > a) & (d > c) & (differ <= max_bits) & ~alone]))


def linked_in_tries(group: np.ndarray, side: np.ndarray, bits: np.ndarray, nodes: np.ndarray, max_bits: int):
    """Links (node, smallest linked node of the task) between entries of the same group.

    A group with one side holds one trie, paired with itself; a group with two sides holds two,
    paired with each other.  All entries of a group agree on their first block.
    """
    order = np.lexsort((bits, side, group))
    group, side, bits, nodes = group[order], side[order], bits[order], nodes[order]
    starts = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]) | (side[1:] != side[:-1])]))
    ends = np.concatenate([starts[1:], [len(bits)]])
    alone = (side[starts] == 0) & (ends - starts > 1)
    two = np.flatnonzero((side[starts[:-1]] == 1) & (side[starts[1:]] == 2) & (group[starts[:-1]] == group[starts[1:]]))
    ranges = np.stack([starts, ends], 1)
    front = np.concatenate([np.tile(ranges[alone], 2), np.concatenate([ranges[two], ranges[two + 1]], 1)])
    forest = Forest(len(nodes))
    for left, right in close_pairs(bits, [(BLOCK_BITS, np.pad(front, ((0, 0), (0, 1))))], max_bits):
        forest.link(left, right)
    linked = np.flatnonzero(forest.root != np.arange(len(nodes)))
    return nodes[linked], nodes[forest.root[linked]]


def near_links(entries: DataFrame, max_bits: int = MAX_BITS, split_entries: int = SPLIT_ENTRIES) -> DataFrame:
    """Links (node, other) that connect all entries (node, bits) within ``max_bits`` bits, at most 3."""
    if not 0 <= max_bits <= 3:
        raise ValueError("four blocks find pairs that differ in at most 3 bits")
    blocks = F.posexplode(F.array(*[F.expr(f"shiftright(bits, {16 * k}) & 65535") for k in range(4)]))
    dealt = entries.select("node", "bits", blocks.alias("block", "value"))
    crowded = (
        dealt.groupBy("block", "value")
        .count()
        .where(F.col("count") > split_entries)
        .select("block", "value", F.ceil(F.log2(F.col("count") / split_entries)).cast("int").alias("depth"))
    )
    # The block in question moves to the front, so that a trie's first splitting bits come next.
    turned = F.expr("shiftleft(bits, 48 - 16 * block) | if(block = 3, 0L, shiftrightunsigned(bits, 16 + 16 * block))")
    placed = dealt.join(crowded, ["block", "value"], "left").select(
        "node", "block", "value", F.coalesce("depth", F.lit(0)).alias("depth"), turned.alias("bits")
    )
    placed = placed.withColumn("own", F.when(F.col("depth") == 0, 0).otherwise(F.expr("shiftrightunsigned(shiftleft(bits, 16), 64 - depth)")))
    partners = F.expr(f"filter(sequence(0L, shiftleft(1L, depth) - 1), p -> bit_count(p ^ own) <= {max_bits})")
    tries = placed.select("*", F.explode(partners).alias("partner")).select(
        "node",
        "bits",
        F.xxhash64("block", "value", F.least("own", "partner"), F.greatest("own", "partner")).alias("trie"),
        F.expr("case when own = partner then 0 when own < partner then 1 else 2 end").alias("side"),
    )

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if held := list(batches):
            whole = pa.Table.from_batches(held)
            node, bits, trie, side = (c.to_numpy() for c in whole.columns)
            links = linked_in_tries(trie, side, bits.view(np.uint64), node, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in links], ["node", "other"])

    return tries.repartition("trie").mapInArrow(joined, "node bigint, other bigint")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """(doc_id, bits, component_id): the fingerprint and the smallest id reachable by near fingerprints."""
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    prints = saved(with_fingerprints(texts, "text", "bits", shingle_words).drop("text"), "fingerprints")
    entries = saved(prints.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("node")), "entries")
    groups = connected_components(near_links(entries, max_bits), "node", "other")
    labels = entries.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    return prints.join(labels, "bits", "left").select("doc_id", "bits", component)


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents without those that repeat one of a smaller id; documents without an id stay.

    Of rows with the same id and text one stays.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, **options)
    key = free_name(docs.columns, "repeated")
    repeated = groups.where("doc_id != component_id").select(F.col("doc_id").alias(key)).distinct()
    kept = docs.join(repeated, docs[id_col] == F.col(key), "left_anti")
    twice = groups.where("doc_id is not null").groupBy("doc_id", "bits").count().where("count > 1")
    twice = saved(twice.select(F.col("doc_id").alias(key)).distinct(), "repeated-ids")
    if twice.isEmpty():
        return kept
    # Only texts whose id is there twice are compared.
    same = kept[id_col] == F.col(key)
    return kept.join(twice, same, "left_anti").unionByName(kept.join(twice, same, "left_semi").dropDuplicates([id_col, text_col]))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest document of its near-duplicate group."""
    groups = near_duplicate_groups(table(spark, source_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
