"""Integrity checks that return their violations as DataFrames.

Parquet tables declare no primary or foreign keys, so these checks run before
a table is published.  Each check is an aggregation with map-side partial
aggregation (only one row per distinct value and partition is shuffled), and
``assert_no_rows`` fetches at most a handful of offending rows for the error.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class IntegrityError(RuntimeError):
    """A table failed a check and must not be published."""


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or held by more than one row, with their row counts."""
    counted = df.groupBy(F.col(f"`{key}`").alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.where(F.col("key_value").isNull() | (F.col("occurrences") > 1))


def unique_violations(df: DataFrame, col: str) -> DataFrame:
    """Repeated non-NULL values (NULLs may repeat)."""
    return (
        df.where(F.col(f"`{col}`").isNotNull())
        .groupBy(F.col(f"`{col}`").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def null_counts(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """One pass: the number of NULLs in each listed column."""
    return df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in cols])


def dense_key_summary(df: DataFrame, key: str) -> dict:
    """Row count, NULL count, min, max and distinct count of a surrogate key, in one job."""
    row = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(key).isNull()).alias("nulls"),
        F.min(key).alias("lo"),
        F.max(key).alias("hi"),
    ).first()
    dupes = unique_violations(df, key).limit(1).count()
    return {"rows": row["rows"], "nulls": row["nulls"], "lo": row["lo"], "hi": row["hi"], "duplicates": dupes}


def check_dense_key(df: DataFrame, key: str, table: str) -> int:
    """Fail unless the key is non-NULL, distinct and exactly 1..N; returns N."""
    s = dense_key_summary(df, key)
    n = s["rows"]
    if n and (s["nulls"] or s["duplicates"] or s["lo"] != 1 or s["hi"] != n):
        raise IntegrityError(f"{table}.{key} is not a dense key 1..{n}: {s}")
    return n


def foreign_key_out_of_range(df: DataFrame, fks: Mapping[str, int]) -> dict[str, int]:
    """Count non-NULL foreign keys outside 1..N of their (dense-keyed) parent, per column.

    A parent whose keys were checked to be exactly 1..N contains a key if and only if the key is
    in that range, so the whole foreign-key check of a fact is one scan and no join.
    """
    if not fks:
        return {}
    row = df.agg(
        *[
            F.count_if(F.col(c).isNotNull() & ((F.col(c) < 1) | (F.col(c) > F.lit(n)))).alias(c)
            for c, n in fks.items()
        ]
    ).first()
    return {c: row[c] for c in fks}


def foreign_key_violations(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Non-NULL child values that equal no parent key, with how many child rows hold each."""
    values = (
        child.where(F.col(f"`{column}`").isNotNull())
        .groupBy(F.col(f"`{column}`").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    keys = parent.select(F.col(f"`{parent_key}`").alias("value")).distinct()
    return values.join(keys, "value", "left_anti")


def assert_no_rows(violations: DataFrame, message: str, sample: int = 5) -> None:
    rows = violations.limit(sample).collect()
    if rows:
        raise IntegrityError(f"{message}: {[r.asDict() for r in rows]}")
