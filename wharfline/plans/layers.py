"""Layer builds: bronze load, silver build, gold build and the full refresh.

Every build stages all of its tables as new snapshots, checks what it wrote,
and publishes only when every check passed; a failing check raises before
anything is published, so the tables in the catalog stay as they were.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharfline.operators.quality import IntegrityError, assert_no_rows, primary_key_violations
from wharfline.plans.gold import Star, validate_gold
from wharfline.plans.silver import SILVER_BUILDERS
from wharfline.schemas import BRONZE_TABLES, FEED_FILES, GOLD_FOREIGN_KEYS, GOLD_KEYS, GOLD_TABLES, NATURAL_KEYS
from wharfline.sources.feeds import feed_path, read_csv_feed, read_feed
from wharfline.sources.warehouse import Build, Warehouse


class Feeds:
    """The raw feeds of one source directory, each read under its declared schema."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, feed: str) -> DataFrame:
        if feed not in self._cache:
            self._cache[feed] = read_feed(self.spark, self.source_dir, feed)
        return self._cache[feed]

    def path(self, feed: str) -> str:
        return feed_path(self.source_dir, feed)

    def bronze(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in BRONZE_TABLES}

    def state(self, names: Iterable[str] = BRONZE_TABLES) -> str:
        """A fingerprint of the feeds' files by name, size and time; their content is not read."""
        paths = [self.path(name) for name in names]
        files = self.spark.read.format("binaryFile").load(paths).select(F.xxhash64("path", "length", "modificationTime").alias("file"))
        row = files.agg(F.count("*").alias("files"), F.bit_xor("file").alias("mix")).first()
        return f"{row.files}:{row.mix}"


class CsvFeeds(Feeds):
    """Feeds delivered as text, ``<feed file name>.csv`` each, in encodings of their own (UTF-8 unless named)."""

    def __init__(self, spark: SparkSession, source_dir: str, encodings: Mapping[str, str]):
        super().__init__(spark, source_dir)
        self.encodings = encodings

    def path(self, feed: str) -> str:
        return f"{self.source_dir}/{FEED_FILES[feed]}.csv"

    def __getitem__(self, feed: str) -> DataFrame:
        if feed not in self._cache:
            encoding = self.encodings.get(feed, "UTF-8")
            self._cache[feed] = read_csv_feed(self.spark, self.path(feed), feed, encoding, multiline=True)
        return self._cache[feed]


def check_bronze_key(name: str, df: DataFrame) -> None:
    """Fail on a NULL or repeated key; one aggregation, the offending keys only on failure."""
    key = NATURAL_KEYS.get(name)
    if key is None:
        return
    m = df.agg(F.count(F.lit(1)).alias("rows"), F.count(key).alias("keys"), F.count_distinct(key).alias("distinct")).first()
    if not (m["rows"] == m["keys"] == m["distinct"]):
        assert_no_rows(primary_key_violations(df, key), f"bronze {name}: NULL or repeated {key}")
        raise IntegrityError(f"bronze {name}: NULL or repeated {key}")


def stage_bronze(build: Build, bronze: Mapping[str, DataFrame], names: Iterable[str] = BRONZE_TABLES) -> dict[str, DataFrame]:
    """Write each feed as a bronze snapshot (the ANSI casts validate every value) and check keys."""
    staged = {}
    for name in names:
        staged[name] = build.stage("bronze", name, bronze[name])
        check_bronze_key(name, staged[name])
    return staged


def stage_silver(build: Build, bronze: Mapping[str, DataFrame], names: Iterable[str] = BRONZE_TABLES) -> dict[str, DataFrame]:
    return {name: build.stage("silver", name, SILVER_BUILDERS[name](bronze[name])) for name in names}


def stage_gold(build: Build, silver: Mapping[str, DataFrame], names: Iterable[str] = GOLD_TABLES) -> tuple[dict[str, DataFrame], dict]:
    """Build, stage and validate gold tables; dimensions are staged before the facts that use them."""
    star = published_star(build.warehouse, silver)
    wanted = list(names)
    staged: dict[str, DataFrame] = {}
    for name in GOLD_TABLES:
        if name in wanted or any(_needs(other, name) for other in wanted):
            staged[name] = build.stage("gold", name, star.table(name))
            setattr(star, name, staged[name])
    report = validate_gold(staged)
    rekey_published(build, star)
    return {n: staged[n] for n in wanted}, report


def current_gold(spark: SparkSession, source_dir: str, names: Iterable[str] = GOLD_TABLES) -> dict[str, DataFrame]:
    """The published gold tables; they are built first if one is missing or comes from other or older feeds."""
    wh, feeds, names = Warehouse(spark), Feeds(spark, source_dir), list(names)
    state = feeds.state()
    if not all(wh.is_built_from("gold", n, state) for n in names):
        build = wh.build()
        build.source_state = state
        stage_gold(build, {n: SILVER_BUILDERS[n](feeds[n]) for n in BRONZE_TABLES}, names)
        build.publish()
    return {n: wh.table("gold", n) for n in names}


def current_silver(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A published silver table; it is built first if it is missing or comes from other or older feeds."""
    wh, feeds = Warehouse(spark), Feeds(spark, source_dir)
    state = feeds.state()
    if not wh.is_built_from("silver", name, state):
        build = wh.build()
        build.source_state = state
        stage_silver(build, feeds, [name])
        build.publish()
    return wh.table("silver", name)


def published_star(warehouse: Warehouse, silver: Mapping[str, DataFrame], feeds: Mapping[str, DataFrame] | None = None) -> Star:
    """A star whose records go on from the numbers already published."""
    named = [table for table, (_, natural) in GOLD_KEYS.items() if natural and warehouse.exists("gold", table)]
    return Star(silver, {table: warehouse.table("gold", table) for table in named}, feeds=feeds or {})


def publish_gold(warehouse: Warehouse, star: Star, names: Iterable[str]) -> None:
    """Publish tables of the star together with the dimensions that their keys name, and all tables with keys that changed."""
    build = warehouse.build()
    wanted = set(names)
    parents = {dim for name in wanted for dim in GOLD_FOREIGN_KEYS.get(name, {}).values()}
    for name in sorted(wanted | parents, key=lambda n: n in GOLD_FOREIGN_KEYS):
        # Facts look their keys up in the dimension as it was written.
        setattr(star, name, build.stage("gold", name, star.table(name)))
    rekey_published(build, star)
    build.publish()


def rekey_published(build: Build, star: Star) -> None:
    """Stage published facts outside this build again where a dimension was numbered anew.

    A key whose record is gone becomes NULL.
    """
    staged = {t.name for t in build.staged if t.layer == "gold"}
    for table, keys in GOLD_FOREIGN_KEYS.items():
        moved = {column: dim for column, dim in keys.items() if dim in star.moved}
        if table in staged or not moved or not build.warehouse.exists("gold", table):
            continue
        published = build.warehouse.table("gold", table)
        fact = published
        for column, dim in moved.items():
            key, natural = GOLD_KEYS[dim]
            new = star.table(dim).select(natural, F.col(key).alias("__new"))
            numbers = star.moved[dim].select(natural, F.col(key).alias("__old")).join(new, natural).drop(natural)
            fact = fact.join(numbers, F.col(column) == F.col("__old"), "left").drop(column, "__old").withColumnRenamed("__new", column)
        build.stage("gold", table, fact.select(published.columns))


def _needs(table: str, dim: str) -> bool:
    return dim in GOLD_FOREIGN_KEYS.get(table, {}).values()


def counts_frame(spark: SparkSession, tables: Mapping[tuple, DataFrame], labels: list[str]) -> DataFrame:
    """One row per table with its label columns and a row count computed by Spark."""
    parts = []
    for label, df in tables.items():
        lits = [F.lit(v).alias(c) for c, v in zip(labels, label)]
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(*lits, "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_bronze_layer(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load the seven feeds into bronze, all or nothing; one row per feed with its stored rows."""
    wh = warehouse or Warehouse(spark)
    build = wh.build()
    stage_bronze(build, Feeds(spark, source_dir).bronze())
    build.publish()
    return counts_frame(spark, {(FEED_FILES[n],): wh.table("bronze", n) for n in BRONZE_TABLES}, ["feed"])


def build_silver_layer(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build and publish the seven silver tables together; unreadable shipment times fail it."""
    wh = warehouse or Warehouse(spark)
    build = wh.build()
    stage_silver(build, Feeds(spark, source_dir).bronze())
    build.publish()
    return counts_frame(spark, {(n,): wh.table("silver", n) for n in BRONZE_TABLES}, ["table_name"])


def build_gold_layer(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build the eight star tables from silver, check them, then publish them together."""
    wh = warehouse or Warehouse(spark)
    build = wh.build()
    feeds = Feeds(spark, source_dir)
    build.source_state, bronze = feeds.state(), feeds.bronze()
    silver = {n: SILVER_BUILDERS[n](bronze[n]) for n in BRONZE_TABLES}
    _, report = stage_gold(build, silver)
    build.publish()
    rows = [(n, report[n]["row_count"], report[n]["null_keys"]) for n in GOLD_TABLES]
    published = counts_frame(spark, {(n,): wh.table("gold", n) for n in GOLD_TABLES}, ["table_name"])
    checks = spark.createDataFrame(rows, "table_name string, checked_rows bigint, null_keys bigint")
    joined = published.join(checks, "table_name")
    bad = joined.where(F.col("row_count") != F.col("checked_rows")).limit(1).count()
    if bad:
        raise IntegrityError("published gold tables differ from the checked snapshots")
    return joined.select("table_name", "row_count", "null_keys")


def full_refresh(spark: SparkSession, source: str | Feeds, warehouse: Warehouse | None = None) -> DataFrame:
    """Bronze, silver and gold in one build: 22 tables checked, then published together.

    Each layer is built from the staged snapshot of the layer below, so gold is computed from
    exactly the silver rows that are published with it.  A rerun, also after an interruption,
    stages fresh snapshots and replaces the tables; nothing is appended twice.
    """
    wh = warehouse or Warehouse(spark)
    build = wh.build()
    feeds = source if isinstance(source, Feeds) else Feeds(spark, source)
    build.source_state = feeds.state()
    bronze = stage_bronze(build, feeds.bronze())
    silver = stage_silver(build, bronze)
    stage_gold(build, silver)
    build.publish()
    tables = {("bronze", n): wh.table("bronze", n) for n in BRONZE_TABLES}
    tables.update({("silver", n): wh.table("silver", n) for n in BRONZE_TABLES})
    tables.update({("gold", n): wh.table("gold", n) for n in GOLD_TABLES})
    return counts_frame(spark, tables, ["layer", "table_name"])


def column_contents(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, NULLs, and the characters in all its texts (NULL for other types)."""
    parts = []
    for name, df in tables.items():
        entries = []
        for field in df.schema.fields:
            column = F.col(f"`{field.name}`")
            is_text = field.dataType.typeName() == "string"
            characters = F.coalesce(F.sum(F.char_length(column)), F.lit(0)) if is_text else F.lit(None)
            entry = {"column_name": F.lit(field.name), "row_count": F.count(F.lit(1)), "null_count": F.count_if(column.isNull())}
            entry["characters"] = characters.cast("long")
            entries.append(F.struct(*[value.alias(key) for key, value in entry.items()]))
        parts.append(df.agg(F.array(*entries).alias("columns")).select(F.lit(name).alias("feed"), F.explode("columns").alias("c")).select("feed", "c.*"))
    return reduce(DataFrame.unionByName, parts)
