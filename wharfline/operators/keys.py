"""Dense, reproducible surrogate keys without a single-partition window.

``row_number() OVER (ORDER BY k)`` with no partition moves every row into one
task.  Instead the rows are range-partitioned and sorted on the ordering
columns, each row records its range bucket and its position inside it, that
numbered table is written beside the reliable checkpoints (so the positions are
fixed even if an executor is lost and tasks rerun), and the key is the bucket's
offset plus the position.  The only data the driver sees is one row count per
bucket.  The result equals ``row_number()`` over the same order, NULLs last; for
keyless tables ordered by all columns, rows that tie are identical, so which of
them gets which number does not matter.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharfline.sources.warehouse import saved

_BUCKET = "__key_bucket"
_POS = "__key_pos"
_TIE = "__key_tie"


def assign_surrogate_keys(df: DataFrame, key_col: str, order_by: Sequence[str], **kwargs) -> DataFrame:
    """Add ``key_col`` = 1..N in ``order_by`` order; see ``number_rows``."""
    return number_rows(df, key_col, order_by, **kwargs)[0]


def number_rows(
    df: DataFrame,
    key_col: str,
    order_by: Sequence[str],
    start: int = 1,
    unique_order: bool = True,
    partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """Add ``key_col`` = start, start+1, ... in ``order_by`` order (ascending, NULLs last), first.

    Returns the keyed rows and their count (known from the bucket sizes, so no extra job).

    ``unique_order=False`` adds a tie-breaker so that a large group of rows that are equal in
    ``order_by`` (say, a snapshot loaded many times) is spread over several range buckets
    instead of landing in one task.
    """
    spark = df.sparkSession
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    order = [F.col(f"`{c}`").asc_nulls_last() for c in order_by]
    source = df
    if not unique_order:
        source = source.withColumn(_TIE, F.monotonically_increasing_id())
        order.append(F.col(_TIE))
    ranged = source.repartitionByRange(n, *order).sortWithinPartitions(*order)
    bucket = F.spark_partition_id()
    positions = ranged.select(
        "*",
        bucket.alias(_BUCKET),
        (F.monotonically_increasing_id() - F.shiftleft(bucket.cast("long"), 33)).alias(_POS),
    )
    numbered = saved(positions, "numbered-rows")
    counts = dict(numbered.groupBy(_BUCKET).count().collect())
    buckets = max(counts) + 1 if counts else 0
    sizes = [counts.get(b, 0) for b in range(buckets)]
    offsets = [start + o for o in [0, *accumulate(sizes)][:buckets]] or [start]
    offset_of_bucket = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col(_BUCKET) + 1)
    keyed = numbered.select(
        (offset_of_bucket + F.col(_POS)).cast("long").alias(key_col),
        *[F.col(f"`{c}`") for c in df.columns],
    )
    return keyed, sum(sizes)
