"""What several text operators need: reading tables, shared intermediate files, Arrow batches by size."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import wharfline
from wharfline.sources.warehouse import ensure_checkpoint_dir

# Text handled at a time inside a Python task; a single longer text is handled alone.
CHUNK_BYTES = 8 << 20

# Applications whose executors have this library.
SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Let executors import this library, also where the session was started without ``--py-files``."""
    context = spark.sparkContext
    if context.applicationId not in SHIPPED:
        SHIPPED.add(context.applicationId)
        root = Path(wharfline.__file__).parent
        context.addPyFile(shutil.make_archive(f"{tempfile.mkdtemp()}/{root.name}", "zip", root.parent, root.name))


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A table of the corpus, in a session whose tasks can run this library's functions."""
    ship_package(spark)
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def shared_path(spark: SparkSession, name: str) -> str:
    """A new folder name in the shared folder of the session's reliable checkpoints."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def free_name(taken: list[str], name: str) -> str:
    """``name``, with underscores in front until no column of that name exists."""
    lower = {c.lower() for c in taken}
    while name.lower() in lower:
        name = f"_{name}"
    return name


def text_chunks(
    batches: Iterator[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Rows in pieces whose texts together stay near ``chunk_bytes``, with the texts as UTF-8."""
    for batch in batches:
        texts = batch.column(column).cast(pa.binary()).to_pylist()
        start = size = 0
        for i, text in enumerate(texts):
            size += len(text or b"")
            if size >= chunk_bytes or i == len(texts) - 1:
                yield batch.slice(start, i + 1 - start), texts[start : i + 1]
                start, size = i + 1, 0
