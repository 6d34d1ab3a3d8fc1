"""Readers for the raw supply-chain feeds.

Feeds arrive either as Parquet tables (one file or directory per feed) or as
comma-separated text with one header line.  Both readers return the feed under
its declared bronze schema: the columns are matched (by name for Parquet, by
position for CSV, as a database ``COPY`` does) and cast with ANSI casts, so a
value of the wrong type fails the job instead of silently becoming NULL.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharfline.schemas import BRONZE_DDL, EXTRA_DDL, FEED_FILES, struct

# Control character used as the CSV null marker: it never occurs in the feeds, so only an
# unquoted empty field is read as NULL while a quoted empty field stays ''.
CSV_NULL_SENTINEL = "\u0001"

# Encodings the JVM calls by a name that Spark 4 only accepts with legacy charsets enabled.
_LEGACY_CHARSETS = {"windows-1252", "cp1252", "win1252"}


class FeedSchemaError(ValueError):
    """A feed lacks a declared column."""


def feed_ddl(feed: str) -> str:
    return BRONZE_DDL.get(feed) or EXTRA_DDL[feed]


def feed_path(source_dir: str, feed: str) -> str:
    """Location of a feed inside a source directory: ``<dir>/<file>.parquet`` or ``<dir>/<file>``."""
    name = FEED_FILES[feed]
    candidate = os.path.join(source_dir, name + ".parquet")
    if "://" in source_dir or os.path.exists(candidate):
        return candidate
    return os.path.join(source_dir, name)


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the declared columns in declared order, each cast to its declared type.

    Casts are ANSI casts, so a value that does not fit fails the action that reads it.
    A cast to the type a column already has is removed by the optimizer.
    """
    schema = struct(ddl)
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise FeedSchemaError(f"feed lacks declared columns: {missing}")
    cols: list[Column] = []
    for f in schema.fields:
        src = present[f.name.lower()]
        cols.append(F.col(f"`{src}`").cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_feed(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    """Read one Parquet feed under its declared schema (column pruning and pushdown stay intact)."""
    return conform(spark.read.parquet(feed_path(source_dir, feed)), feed_ddl(feed))


def read_csv_feed(
    spark: SparkSession,
    path: str,
    feed: str,
    encoding: str = "UTF-8",
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV feed the way the warehouse's text loads do.

    * one header line, skipped; fields are mapped to the declared columns by position;
    * an unquoted empty field is NULL, a quoted empty field ``""`` is the empty string;
    * doubled quotes inside a quoted field are one quote;
    * a short row or an unparsable value fails the load (``FAILFAST`` plus ANSI casts);
    * ``multiline`` allows line breaks inside quoted fields (such files cannot be split).
    """
    ddl = feed_ddl(feed)
    schema = struct(ddl)
    if encoding.lower() in _LEGACY_CHARSETS:
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    text_schema = ", ".join(f"`{f.name}` string" for f in schema.fields)
    raw = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "FAILFAST")
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", CSV_NULL_SENTINEL)
        .option("multiLine", multiline)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return conform(raw, ddl)
