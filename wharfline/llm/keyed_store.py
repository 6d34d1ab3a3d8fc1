"""Token ids of documents in binary shard files, with constant-time access by document key.

A shard file is a header (magic, id width in bytes, order among the shards, numbers of documents and
ids), then the ids of its documents in a row and nothing between them, then the documents' keys and
their first ids' places.  Shards follow ascending keys.  Spark's text writer puts each shard into a file of
its own, so shards take part in its output commit; the writer's line end is the file's last byte.

The index holds no keys.  Keys are dealt into parts by hash; each part has a minimal perfect hash function
(a few levels of bit arrays, each for the keys that collided on the level before) that gives every key a
slot of its own, and the slot holds the key's fingerprint, shard, place and length.  Looking up a key
touches one slot; a key that was never stored fails the fingerprint but for one in 4 billion.

Null text is an empty document.  Documents without a key are stored, but can't be looked up.  Of
documents with the same key the index knows the first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharfline.llm.common import shared_path, table, text_chunks
from wharfline.llm.tokens import WordEncoder, tokenizer_json, vocabulary_size
from wharfline.sources.warehouse import saved

MAGIC = 0x53444954
HEADER = np.dtype([("magic", "<u4"), ("width", "<u4"), ("order", "<u8"), ("docs", "<u8"), ("ids", "<u8")])
SHARD_IDS = 4 << 20
NO_KEY = np.iinfo(np.int64).min

# Keys of an index part, looked up or built in one piece.
PART_KEYS = 100_000

# Bits per key on each level of the hash function.
LEVEL_BITS = 2

MANIFEST = "order bigint, path string, docs bigint, ids bigint"
PLACES = "key bigint, order bigint, place bigint, n_tokens bigint"
INDEX = "part int, levels array<binary>, fingerprints binary, orders binary, places binary, sizes binary"


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64-bit hashes of integer keys, another for each seed."""
    h = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(31))


class PerfectHash:
    """Gives n distinct keys the numbers 0 to n - 1."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks = [np.cumsum(bits) - bits for bits in levels]
        self.firsts = np.cumsum([0, *(int(bits.sum()) for bits in levels)])

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            at = (mixed(keys, len(levels)) % np.uint64(LEVEL_BITS * len(keys) + 1)).astype(np.int64)
            taken = np.bincount(at, minlength=LEVEL_BITS * len(keys) + 1)
            levels.append((taken == 1).astype(np.int64))
            keys = keys[taken[at] > 1]
        return cls(levels)

    @classmethod
    def from_bytes(cls, levels: list[bytes]) -> PerfectHash:
        # The number of bits is kept before them.
        return cls([np.unpackbits(np.frombuffer(b, np.uint8, offset=8), count=int.from_bytes(b[:8], "little")).astype(np.int64) for b in levels])

    def to_bytes(self) -> list[bytes]:
        return [len(bits).to_bytes(8, "little") + np.packbits(bits.astype(np.uint8)).tobytes() for bits in self.levels]

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1; a key that was never given may get any number."""
        out = np.full(len(keys), -1)
        open_ = np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            at = (mixed(keys[open_], level) % np.uint64(len(bits))).astype(np.int64)
            hit = bits[at] == 1
            out[open_[hit]] = self.firsts[level] + self.ranks[level][at[hit]]
            open_ = open_[~hit]
        return out


def open_shard(path: str) -> tuple[fs.FileSystem, str]:
    if local := re.match(r"(?:file:)?/+(.*)", path):
        return fs.LocalFileSystem(), "/" + local[1]
    return fs.FileSystem.from_uri(path)


def read_part(path: str, start: int, size: int) -> bytes:
    store, name = open_shard(path)
    with store.open_input_file(name) as f:
        f.seek(start)
        return f.read(size)


def write_shards(docs: DataFrame, path: str, key_col: str, text_col: str, tokenizer: str | None, end_id: int, shard_ids: int = SHARD_IDS) -> None:
    """Encode all documents and write their shards, in ascending order of keys, to the folder ``path``."""
    context = docs.sparkSession.sparkContext
    text = tokenizer_json(tokenizer)
    spec, kind = context.broadcast(text), np.dtype("<u2" if vocabulary_size(text) <= 1 << 16 else "<u4")

    def shard(order: int, keys: list[np.ndarray], ids: list[np.ndarray], sizes: list[np.ndarray]) -> pa.RecordBatch:
        key, flat, size = np.concatenate(keys), np.concatenate(ids), np.concatenate(sizes)
        head = np.array([(MAGIC, kind.itemsize, order, len(key), len(flat))], HEADER)
        parts = [head, flat.astype(kind), key.astype("<i8"), (np.cumsum(size) - size).astype("<i8")]
        return pa.RecordBatch.from_arrays([pa.array([b"".join(p.tobytes() for p in parts)])], ["shard"])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, order = WordEncoder(spec.value), TaskContext.get().partitionId() << 32
        keys, ids, sizes, held = [], [], [], 0
        for rows, texts in text_chunks(batches, "text"):
            flat, size = encoder.encode([(t or b"").decode() for t in texts])
            ids.append(np.insert(flat, np.cumsum(size), end_id))
            sizes.append(size + 1)
            keys.append(rows.column("key").fill_null(NO_KEY).to_numpy())
            held += len(ids[-1])
            if held >= shard_ids:
                yield shard(order, keys, ids, sizes)
                keys, ids, sizes, held, order = [], [], [], 0, order + 1
        if held:
            yield shard(order, keys, ids, sizes)

    rows = docs.select(docs[key_col].cast("long").alias("key"), docs[text_col].alias("text"))
    shards = rows.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(encoded, "shard binary")
    shards.select(F.col("shard").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_places(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The shards with the number of ids before each, and every stored document's place."""

    def heads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            found = [(p, np.frombuffer(read_part(p, 0, HEADER.itemsize), HEADER)) for p in files["path"][files["length"] >= HEADER.itemsize]]
            yield pd.DataFrame([(int(h["order"][0]), p, int(h["docs"][0]), int(h["ids"][0])) for p, h in found], columns=["order", "path", "docs", "ids"])

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shards in batches:
            for shard in shards.itertuples():
                width = np.frombuffer(read_part(shard.path, 0, HEADER.itemsize), HEADER)["width"][0]
                lists = read_part(shard.path, HEADER.itemsize + shard.ids * int(width), 16 * shard.docs)
                key, place = np.frombuffer(lists, "<i8").reshape(2, -1)
                yield pd.DataFrame({"key": key, "order": shard.order, "place": place, "n_tokens": np.diff(place, append=shard.ids)})

    files = spark.read.format("binaryFile").load(path).select("path", "length")
    shards = saved(files.mapInPandas(heads, MANIFEST), "shards")
    # One row per shard file, however many documents it holds.
    before = F.sum("ids").over(Window.orderBy("order").rowsBetween(Window.unboundedPreceding, -1))
    listed = shards.repartition("order").mapInPandas(places, PLACES)
    return shards.withColumn("ids_before", F.coalesce(before, F.lit(0))), listed


def build_index(places: DataFrame, parts: int) -> DataFrame:
    """One row per part: the perfect hash function and the slots of its keys."""

    def built(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["order", "place"]).drop_duplicates("key")
        keys = rows["key"].to_numpy()
        hashed = PerfectHash.of(keys)
        slot = np.argsort(hashed.slots(keys))
        columns = [mixed(keys, 99).astype("<u4"), *(rows[c].to_numpy("<i8") for c in ("order", "place", "n_tokens"))]
        return pd.DataFrame([(rows["part"].iloc[0], hashed.to_bytes(), *(c[slot].tobytes() for c in columns))])

    keyed = places.where(F.col("key") != NO_KEY).withColumn("part", part_of(F.col("key"), parts))
    return keyed.groupBy("part").applyInPandas(built, INDEX)


def part_of(key: F.Column, parts: int) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def look_up(keys: DataFrame, index: DataFrame, parts: int) -> DataFrame:
    """Places of the keys that are in the index."""

    def found(wanted: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        if wanted.empty or part.empty:
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in ("key", "order", "place", "n_tokens")})
        key, entry = wanted["key"].to_numpy(), part.iloc[0]
        slot = PerfectHash.from_bytes(entry["levels"]).slots(key)
        known = (slot >= 0) & (np.frombuffer(entry["fingerprints"], "<u4")[slot] == mixed(key, 99).astype("<u4"))
        lists = {n: np.frombuffer(entry[c], "<i8")[slot[known]] for n, c in (("order", "orders"), ("place", "places"), ("n_tokens", "sizes"))}
        return pd.DataFrame({"key": key[known], **lists})

    wanted = keys.select(F.col(keys.columns[0]).cast("long").alias("key")).dropna()
    wanted = wanted.withColumn("part", part_of(F.col("key"), parts))
    return wanted.groupBy("part").cogroup(index.groupBy("part")).applyInPandas(found, PLACES)


def read_ids(places: DataFrame, shards: DataFrame) -> DataFrame:
    """The stored ids of documents at ``places``, as little-endian 32-bit integers, and the ids before each."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for path, wanted in rows.groupby("path"):
                width = int(np.frombuffer(read_part(path, 0, HEADER.itemsize), HEADER)["width"][0])
                first, last = wanted["place"].min(), (wanted["place"] + wanted["n_tokens"]).max()
                ids = np.frombuffer(read_part(path, HEADER.itemsize + width * int(first), width * int(last - first)), f"<u{width}")
                spans = zip(wanted["place"] - first, wanted["n_tokens"])
                yield pd.DataFrame(
                    {
                        "key": wanted["key"],
                        "start": wanted["ids_before"] + wanted["place"],
                        "n_tokens": wanted["n_tokens"],
                        "ids": [ids[a : a + n].astype("<u4").tobytes() for a, n in spans],
                    }
                )

    located = places.join(shards.select("order", "path", "ids_before"), "order")
    # Documents of a shard come together, so that a task reads neighbouring places at once.
    ordered = located.repartitionByRange("order", "place").sortWithinPartitions("order", "place")
    return ordered.mapInPandas(read, "key bigint, start bigint, n_tokens bigint, ids binary")


class KeyedStore:
    """Stored documents and their index, in one folder."""

    def __init__(self, spark: SparkSession, path: str, shards: DataFrame, index: DataFrame, parts: int):
        self.spark, self.path, self.shards, self.index, self.parts = spark, path, shards, index, parts

    @classmethod
    def write(
        cls, docs: DataFrame, path: str, key_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None, end_id: int = 1, **options
    ) -> KeyedStore:
        spark = docs.sparkSession
        write_shards(docs, f"{path}/shards", key_col, text_col, tokenizer, end_id, **options)
        shards, places = read_places(spark, f"{path}/shards")
        parts = 1 + (shards.agg(F.sum("docs")).first()[0] or 0) // PART_KEYS
        build_index(places, parts).write.parquet(f"{path}/index")
        return cls(spark, path, shards, spark.read.schema(INDEX).parquet(f"{path}/index"), parts)

    def get(self, keys: DataFrame) -> DataFrame:
        """``key``, ``start``, ``n_tokens`` and ``ids`` for the stored ones among the keys in the first column."""
        return read_ids(look_up(keys, self.index, self.parts), self.shards)


def stored_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store all documents' ids, look every document up and report where it lies and its ids' checksum."""
    docs = table(spark, source_dir, "documents")
    store = KeyedStore.write(docs, shared_path(spark, "token-ids"))
    return store.get(docs.select("doc_id")).select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
