"""Row-frame moving averages that never put a whole partition into one task.

``avg(x) OVER (PARTITION BY p ORDER BY o ROWS BETWEEN n-1 PRECEDING AND CURRENT ROW)``
sorts every row of a partition value in one task; one carrier with a tenth of
all shipments would make that task a tenth of the job.  Here the rows are dealt into sorted
ranges of (p, o), and a plain window runs inside each range.  Only a range's first ``n-1`` frames reach
back over its border, so the last ``n-1`` values before each border are passed on to the range behind it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wharfline.sources.warehouse import saved

_RANGE = "__range"
_PLACE = "__place"


def moving_avg(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    value: str,
    out: str,
    rows: int = 3,
    ranges: int | None = None,
) -> DataFrame:
    """Mean of the non-NULL ``value`` over the current row and the ``rows-1`` rows before it.

    The first rows of a partition have shorter frames; a frame of only NULLs gives NULL.
    ``order_by`` should be a total order within a partition for a deterministic result.
    """
    order = [F.col(f"`{c}`").asc_nulls_last() for c in (*partition_by, *order_by)]
    ranged = df.repartitionByRange(*([ranges] if ranges else []), *order).sortWithinPartitions(*order)
    # Places ascend within a range and from range to range.
    placed = saved(ranged.select("*", F.spark_partition_id().alias(_RANGE), F.monotonically_increasing_id().alias(_PLACE)), "sorted-ranges")

    needed = list(dict.fromkeys([*partition_by, value]))
    ends = placed.groupBy(_RANGE).agg(F.max(_PLACE).alias("__end"))
    lasts = placed.select(*[f"`{c}`" for c in needed], _RANGE, _PLACE).join(ends, _RANGE).where(F.col(_PLACE) > F.col("__end") - (rows - 1))
    # A few rows per range come to the driver.
    border = sorted(lasts.drop("__end").collect(), key=lambda r: r[_PLACE])
    passed = [
        (*[row[c] for c in needed], number, row[_PLACE])
        for number in sorted({row[_RANGE] for row in border})
        for row in [row for row in border if row[_RANGE] < number][-(rows - 1) :]
    ]
    schema = placed.select(*[f"`{c}`" for c in needed], _RANGE, _PLACE).schema
    before = df.sparkSession.createDataFrame(passed, schema).withColumn("__passed", F.lit(True))
    stacked = placed.withColumn("__passed", F.lit(False)).unionByName(before, allowMissingColumns=True)
    frame = Window.partitionBy(_RANGE, *[f"`{c}`" for c in partition_by]).orderBy(_PLACE).rowsBetween(1 - rows, 0)
    averaged = stacked.withColumn(out, F.avg(f"`{value}`").over(frame))
    return averaged.where(~F.col("__passed")).select(*[F.col(f"`{c}`") for c in df.columns], F.col(out))
