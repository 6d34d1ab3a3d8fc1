"""Key lookups and the reconciliation of identifiers.

A lookup swaps a fact's natural key for a dimension's surrogate key with one left join, so the fact keeps
every row.  The dimension side is projected to its two columns first.  Spark picks the join: it
broadcasts a dimension that its statistics show to be small, and splits the rows of a busy key (a carrier
that moves a tenth of all shipments) when both sides are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(fact: DataFrame, dim: DataFrame, fact_key: str | Column, dim_key: str, value: str, out: str) -> DataFrame:
    """Left-join ``dim.value`` onto ``fact`` as ``out`` where ``fact_key == dim.dim_key``.

    NULL when unmatched or when the fact key is NULL; the fact's row count is unchanged
    provided ``dim_key`` is unique in ``dim``.
    """
    fk = F.col(fact_key) if isinstance(fact_key, str) else fact_key
    nk = f"__lookup_{out}"
    return fact.join(dim.select(F.col(dim_key).alias(nk), F.col(value).alias(out)), fk == F.col(nk), "left").drop(nk)


def role_playing_join(fact: DataFrame, dim: DataFrame, dim_key: str, value: str, roles: Mapping[str, str]) -> DataFrame:
    """One lookup per role: ``roles`` maps a fact column to the output key column."""
    for fact_col, out in roles.items():
        fact = lookup_join(fact, dim, fact_col, dim_key, value, out)
    return fact


def date_key_join(fact: DataFrame, dim_date: DataFrame, roles: Mapping[str, str]) -> DataFrame:
    """Look up the date key of each listed timestamp's (or date's) calendar day."""
    for fact_col, out in roles.items():
        fact = lookup_join(fact, dim_date, F.col(fact_col).cast("date"), "fullDate", "dateKey", out)
    return fact


def reconcile_keys(left: DataFrame, left_col: str, right: DataFrame, right_col: str) -> DataFrame:
    """Counts of distinct non-NULL values found on both sides, only left, and only right."""
    lv = left.select(F.col(left_col).alias("v")).where(F.col("v").isNotNull()).distinct().withColumn("l", F.lit(1))
    rv = right.select(F.col(right_col).alias("v")).where(F.col("v").isNotNull()).distinct().withColumn("r", F.lit(1))
    both = lv.join(rv, "v", "full")
    return both.agg(
        F.count_if(F.col("l").isNotNull() & F.col("r").isNull()).alias("left_only"),
        F.count_if(F.col("l").isNull() & F.col("r").isNotNull()).alias("right_only"),
        F.count_if(F.col("l").isNotNull() & F.col("r").isNotNull()).alias("matched"),
    )
