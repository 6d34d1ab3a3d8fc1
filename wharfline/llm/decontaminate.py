"""Find and remove benchmark passages in training documents.

Benchmark texts are cut into n-grams of normalised words.  Their words and n-grams go to every
task as hash tables; each document is scanned once, and a window whose words all occur in the
benchmark and whose hash is known is compared word by word before it counts.  The documents are
never shuffled.  The tables hold a bounded number of benchmark words: a larger benchmark is
scanned for in several passes over the documents, each adding to what the last one found.

Words are runs of letters, digits and non-ASCII characters after lower-casing A-Z.  Text that is
null has no words.  Benchmark items without words match nothing; items shorter than the window are
one window as a whole.  An item whose id is null marks words but is not listed.  Of the documents
only the named columns are read, so further columns and repeated rows do no harm.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharfline.llm.common import free_name, table, text_chunks

WINDOW_WORDS = 13

# Benchmark words whose n-grams go to all tasks at once: some 50 MB of tables.
PASS_WORDS = 200_000

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")

SMALL = {ord(c): ord(c.lower()) for c in string.ascii_uppercase}

# Maps a byte to its place in a normalised text: words keep their bytes, all else is a space.
NORMAL_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())

# Stands between two texts; as a mark it can't be a word of either.
BORDER = b"-"

FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType(), False),
        T.StructField("n_hit", T.LongType(), False),
        T.StructField("first_words", T.ArrayType(T.LongType(), False), False),
        T.StructField("last_words", T.ArrayType(T.LongType(), False), False),
        T.StructField("items", T.ArrayType(T.StringType(), False), False),
    ]
)
FOUND_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("first_words", pa.list_(pa.int64())),
        ("last_words", pa.list_(pa.int64())),
        ("items", pa.list_(pa.string())),
    ]
)


def normalised_words(text: bytes) -> list[bytes]:
    return text.translate(NORMAL_BYTES).split()


@dataclass
class NgramTable:
    """Word numbers, and for each window length the n-grams' hashes and the items that hold them."""

    numbers: dict[bytes, int]
    hashes: dict[int, np.ndarray]
    owners: dict[bytes, set[str]]

    @classmethod
    def of(cls, items: list[tuple[str | None, list[bytes]]], window: int) -> NgramTable:
        numbers: dict[bytes, int] = {BORDER: -2}
        owners: dict[bytes, set[str]] = {}
        by_length: dict[int, list[np.ndarray]] = {}
        for item, words in items:
            ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int32)
            length = min(window, len(ids))
            for i in range(len(ids) - length + 1 if length else 0):
                gram = ids[i : i + length]
                by_length.setdefault(length, []).append(gram)
                owners.setdefault(gram.tobytes(), set()).update([item] if item is not None else [])
        hashes = {n: np.unique(gram_hashes(np.concatenate(g), np.arange(len(g)) * n, n)) for n, g in by_length.items()}
        return cls(numbers, hashes, owners)


def gram_hashes(ids: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    h = np.zeros(len(at), np.uint64)
    for k in range(length):
        h = h * np.uint64(0x9E3779B97F4A7C15) + ids[at + k].astype(np.uint64)
    return h


def scan(grams: NgramTable, texts: list[bytes], earlier: list[dict | None]) -> list[dict]:
    """Hits of one list of texts, added to those of earlier passes."""
    words = (b" " + BORDER + b" ").join(t.translate(NORMAL_BYTES) for t in texts).split()
    ids = np.fromiter(map(grams.numbers.get, words, repeat(-1)), np.int32, len(words))
    borders = np.flatnonzero(ids == -2)
    starts = np.concatenate([[0], borders + 1])
    ends = np.concatenate([borders, [len(ids)]])
    in_row = np.concatenate([[0], np.cumsum(ids >= 0)])
    edges: dict[int, list[tuple[int, int]]] = {}
    items: dict[int, set[str]] = {}
    for length, hashes in grams.hashes.items():
        at = np.flatnonzero(in_row[length:] - in_row[:-length] == length)
        for i in at[np.isin(gram_hashes(ids, at, length), hashes)].tolist():
            owners = grams.owners.get(ids[i : i + length].tobytes())
            if owners is not None:
                doc = int(np.searchsorted(ends, i, "right"))
                edges.setdefault(doc, []).append((i - int(starts[doc]), i - int(starts[doc]) + length - 1))
                items.setdefault(doc, set()).update(owners)
    out = []
    for doc, n_words in enumerate((ends - starts).tolist()):
        before = earlier[doc] or {"first_words": [], "last_words": [], "items": []}
        spans: list[list[int]] = []
        for first, last in sorted([*edges.get(doc, []), *zip(before["first_words"], before["last_words"])]):
            if spans and first <= spans[-1][1] + 1:
                spans[-1][1] = max(last, spans[-1][1])
            else:
                spans.append([first, last])
        out.append(
            {
                "n_words": n_words,
                "n_hit": sum(last - first + 1 for first, last in spans),
                "first_words": [first for first, _ in spans],
                "last_words": [last for _, last in spans],
                "items": sorted({*before["items"], *items.get(doc, ())}),
            }
        )
    return out


def benchmark_tables(bench: DataFrame, id_col: str, text_col: str, window: int, pass_words: int) -> Iterator[NgramTable]:
    """The benchmark's n-grams, in tables of about ``pass_words`` words."""
    items: list[tuple[str | None, list[bytes]]] = []
    size = 0
    for item, text in bench.select(F.col(id_col).cast("string"), F.col(text_col)).toLocalIterator():
        words = normalised_words((text or "").encode())
        items.append((item, words))
        size += len(words)
        if size >= pass_words:
            yield NgramTable.of(items, window)
            items, size = [], 0
    yield NgramTable.of(items, window)


def find_passages(
    docs: DataFrame,
    bench: DataFrame,
    text_col: str = "text",
    found: str = "found",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
    pass_words: int = PASS_WORDS,
) -> DataFrame:
    """Add the struct ``found``: word count, hit words, their runs (numbers from 0) and the items met."""
    context = docs.sparkSession.sparkContext
    out = docs
    for grams in benchmark_tables(bench, item_col, item_text_col, window, pass_words):
        shared = context.broadcast(grams)
        first_pass = out is docs

        def scanned(batches: Iterator[pa.RecordBatch], shared=shared, first_pass=first_pass) -> Iterator[pa.RecordBatch]:
            for rows, texts in text_chunks(batches, text_col):
                earlier = [None] * len(texts) if first_pass else rows.column(found).to_pylist()
                hits = pa.array(scan(shared.value, [t or b"" for t in texts], earlier), FOUND_ARROW)
                kept = [c for c in rows.schema.names if c != found]
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), hits], [*kept, found])

        out = out.mapInArrow(scanned, T.StructType([*docs.schema.fields, T.StructField(found, FOUND, False)]))
    return out


def is_contaminated(found: str, share: float = 0.05) -> Column:
    """Whether hit words make up at least ``share`` of a document's words."""
    return (F.col(f"{found}.n_hit") > 0) & (F.col(f"{found}.n_hit") >= share * F.col(f"{found}.n_words"))


def without_passages(text: str | None, first_words: list[int], last_words: list[int]) -> str | None:
    """The text without the named runs of words."""
    if text is None:
        return None
    words = [m.span() for m in WORD.finditer(text.translate(SMALL))]
    at, kept = 0, []
    for first, last in zip(first_words, last_words):
        kept.append(text[at : words[first][0]])
        at = words[last][1]
    return "".join([*kept, text[at:]])


def remove_passages(docs: DataFrame, bench: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The documents, hit words cut out of their texts; all other columns and rows as they were."""
    found = free_name(docs.columns, "found")
    cut = F.udf(without_passages, "string", useArrow=True)
    new = cut(F.col(text_col), F.col(f"{found}.first_words"), F.col(f"{found}.last_words"))
    hit = find_passages(docs, bench, text_col, found, **options)
    return hit.withColumn(text_col, F.when(F.col(f"{found}.n_hit") > 0, new).otherwise(F.col(text_col))).drop(found)


def drop_contaminated(docs: DataFrame, bench: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The documents that aren't contaminated, with their columns as they were."""
    found = free_name(docs.columns, "found")
    return find_passages(docs, bench, text_col, found, **options).where(~is_contaminated(found)).drop(found)


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: words, words in benchmark passages, the items met, and whether it is contaminated."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        ((F.col("found.n_hit") > 0) & (20 * F.col("found.n_hit") >= F.col("found.n_words"))).alias("contaminated"),
    )
