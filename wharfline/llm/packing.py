"""Pack token ids of documents into sequences of a fixed length, almost without padding.

Each partition packs its documents as they stream by, with a bounded number of open windows.  A
document's ids go where the least room is left that holds them whole.  When no window has room and
no further one may be opened, the fullest is filled up with the head of the document and emitted.
What is left open at the end of a partition is merged into full windows, and the one remainder of
each partition goes through the same packing again with those of its neighbours.  A last remainder
is cut into sequences whose lengths are powers of two, which need no padding.

Null text counts as empty, and an empty document is its end id alone.  Repeated rows are packed like
others.  Only the id and text columns are read.  No documents give no sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharfline.llm.common import shared_path, table, text_chunks
from wharfline.llm.tokens import WordEncoder, tokenizer_json

SEQUENCE_TOKENS = 4096
OPEN_WINDOWS = 16

# Partitions whose remainders one task merges: at most 4096 ids from each.
MERGED_PARTITIONS = 512

PIECES = (
    "key bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary, part int"
)


@dataclass
class Piece:
    """Ids of one document from ``start`` on, and how many the whole document has."""

    key: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.key, self.start, self.doc_tokens, self.ids[:n]),
            Piece(self.key, self.start + n, self.doc_tokens, self.ids[n:]),
        )


@dataclass
class Window:
    pieces: list[Piece] = field(default_factory=list)
    used: int = 0

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.used += len(piece.ids)


class Packer:
    def __init__(self, size: int = SEQUENCE_TOKENS, windows: int = OPEN_WINDOWS):
        self.size, self.windows = size, windows
        self.open: list[Window] = []

    def add(self, piece: Piece) -> Iterator[Window]:
        """Place a piece; yields the windows that this fills."""
        while len(piece.ids):
            if len(piece.ids) >= self.size:
                head, piece = piece.cut(self.size)
                yield Window([head], self.size)
                continue
            room = [w for w in self.open if self.size - w.used >= len(piece.ids)]
            if room:
                best = max(room, key=lambda w: w.used)
            elif len(self.open) < self.windows:
                self.open.append(best := Window())
            else:
                best = max(self.open, key=lambda w: w.used)
                head, piece = piece.cut(self.size - best.used)
                best.add(head)
                self.open.remove(best)
                yield best
                continue
            best.add(piece)
            if best.used == self.size:
                self.open.remove(best)
                yield best
            return

    def merged(self) -> Iterator[Window]:
        """Close all windows: full ones first, then what remains, less than one window."""
        left = sorted(self.open, key=lambda w: -w.used)
        self.open, self.windows = left[:1], 1
        for window in left[1:]:
            for piece in window.pieces:
                yield from self.add(piece)
        yield from self.open
        self.open = []


def powers_of_two(window: Window) -> Iterator[Window]:
    """The window's pieces in windows whose lengths are powers of two."""
    pieces, left = list(window.pieces), window.used
    while left:
        size = 1 << (left.bit_length() - 1)
        out = Window()
        while out.used < size:
            piece = pieces.pop(0)
            head, rest = piece.cut(size - out.used)
            out.add(head)
            if len(rest.ids):
                pieces.insert(0, rest)
        left -= size
        yield out


def rows_of(windows: list[tuple[int, Window, int]]) -> pa.RecordBatch:
    """Rows for windows given as (sequence id, window, part to merge with or -1)."""
    rows = []
    for sequence, window, part in windows:
        at = 0
        for p in window.pieces:
            rows.append((p.key, p.start, len(p.ids), p.doc_tokens, sequence, at, p.ids.astype("<u4").tobytes(), part))
            at += len(p.ids)
    kinds = [pa.int64()] * 6 + [pa.binary(), pa.int32()]
    names = ["key", "start", "length", "doc_tokens", "sequence_id", "offset", "ids", "part"]
    columns = list(zip(*rows)) or [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def pack(
    docs: DataFrame,
    tokenizer: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 2,
    size: int = SEQUENCE_TOKENS,
    windows: int = OPEN_WINDOWS,
) -> DataFrame:
    """One row per piece: ``key`` (the document), ``start``, ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence and the piece's ``ids`` as little-endian 32-bit integers.

    The packed sequences are written to the session's shared folder, and the result reads them.
    """
    spark = docs.sparkSession
    spec = spark.sparkContext.broadcast(tokenizer_json(tokenizer))
    end = np.array([end_id], np.uint32)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, task = WordEncoder(spec.value), Packer(size, windows), TaskContext.get().partitionId()
        sequence = task << 32
        for rows, texts in text_chunks(batches, "text"):
            ids, sizes = encoder.encode([(t or b"").decode() for t in texts])
            full, at = [], 0
            for key, n in zip(rows.column("key").to_pylist(), sizes.tolist()):
                for window in packer.add(Piece(key, 0, n + 1, np.concatenate([ids[at : at + n], end]))):
                    full.append((sequence, window, -1))
                    sequence += 1
                at += n
            yield rows_of(full)
        last = []
        for window in packer.merged():
            last.append((sequence, window, -1 if window.used == size else task // MERGED_PARTITIONS))
            sequence += 1
        yield rows_of(last)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, sequence = Packer(size, 1), (1 << 62) + (TaskContext.get().partitionId() << 32)
        for batch in batches:
            full = []
            for r in batch.to_pylist():
                piece = Piece(r["key"], r["start"], r["doc_tokens"], np.frombuffer(r["ids"], "<u4"))
                for window in packer.add(piece):
                    full.append((sequence, window, -1))
                    sequence += 1
            yield rows_of(full)
        last = []
        for window in packer.merged():
            for small in powers_of_two(window):
                last.append((sequence, small, -1))
                sequence += 1
        yield rows_of(last)

    main, rest = shared_path(spark, "packed"), shared_path(spark, "packed-rest")
    texts = docs.select(docs[id_col].cast("long").alias("key"), docs[text_col].alias("text"))
    # Small row groups, so that the few rows to merge are found without reading the rest.
    writer = texts.mapInArrow(packed, PIECES).write.option("compression", "zstd").option("parquet.block.size", 16 << 20)
    writer.parquet(main)
    written = spark.read.schema(PIECES).parquet(main)
    last_part = written.agg(F.max("part")).first()[0]
    if last_part is not None and last_part >= 0:
        left = written.where("part >= 0").repartition(last_part + 1, "part")
        left.mapInArrow(merged, PIECES).write.parquet(rest)
        written = written.where("part < 0").unionByName(spark.read.schema(PIECES).parquet(rest))
    return written.drop("part")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per piece of a document: where it lies in which sequence, and the checksum of its ids."""
    return pack(table(spark, source_dir, "documents")).select(
        F.col("key").alias("doc_id"),
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
