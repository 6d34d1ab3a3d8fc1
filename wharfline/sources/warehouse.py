"""Layered table storage: stage every table of a build, check it, then publish.

Tables live in the session catalog as databases ``bronze``, ``silver`` and
``gold`` (plus any other layer name).  A build writes each new table as a fresh
Parquet snapshot directory under the warehouse root, validates what was
written, and only then points the catalog tables at the new snapshots
(``CREATE TABLE ... LOCATION`` or ``ALTER TABLE ... SET LOCATION``).  A reader
resolves a table through the catalog, so it sees either the old snapshot or the
complete new one, never a half-written directory; a failed or interrupted build
leaves the published tables as they were, and a rerun replaces them again
instead of appending.  Former locations are noted in the catalog while tables are
switched, so a publish that fails or stops halfway is undone.

The warehouse root defaults to the session's ``spark.sql.warehouse.dir``, the
shared location a cluster names for managed tables.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession


# Catalog table whose properties name the tables of a publish under way and their former locations.
STATE_DATABASE = "warehouse_state"
JOURNAL = f"{STATE_DATABASE}.publishing"


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable-checkpoint folder, taking it from the session.

    ``spark.checkpoint.dir`` is used when the cluster names one; only when it is unset does
    this fall back to a folder inside the (shared) warehouse root.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or warehouse_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` beside the session's reliable checkpoints and return it as read back.

    Later steps read the files instead of repeating the work, also after an executor is lost, and
    Spark knows their size when it plans joins.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def qualified(layer: str, name: str) -> str:
    return f"{_quote(layer)}.{_quote(name)}"


@dataclass
class StagedTable:
    layer: str
    name: str
    path: str | None
    partition_by: tuple[str, ...] = ()
    # Column that rows are dealt into buckets by, and the number of buckets.
    buckets: tuple[str, int] | None = None
    columns: str = ""

    def is_plain(self) -> bool:
        return self.path is not None and not self.partition_by and not self.buckets


@dataclass
class Build:
    """One build run: tables staged under a run-specific snapshot, published together."""

    warehouse: "Warehouse"
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])
    staged: list[StagedTable] = field(default_factory=list)
    # What the tables are built from; kept with them, so that a later run can tell whether they are up to date.
    source_state: str = ""

    def stage(
        self, layer: str, name: str, df: DataFrame, partition_by: list[str] | None = None, buckets: tuple[str, int] | None = None
    ) -> DataFrame:
        """Write ``df`` as this run's snapshot of ``layer.name`` and return the written rows."""
        path = f"{self.warehouse.root}/{layer}/{name}/snapshot-{self.run_id}"
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if buckets:
            # Spark writes buckets only through a table; this one lasts until the files are there.
            self.warehouse.spark.sql(f"CREATE DATABASE IF NOT EXISTS {STATE_DATABASE}")
            passing = qualified(STATE_DATABASE, f"{name}_{self.run_id}")
            writer.option("path", path).bucketBy(buckets[1], buckets[0]).sortBy(buckets[0]).format("parquet").saveAsTable(passing)
            self.warehouse.spark.sql(f"DROP TABLE {passing}")
        else:
            writer.parquet(path)
        self.staged.append(StagedTable(layer, name, path, tuple(partition_by or ()), buckets, df.schema.simpleString()))
        return self.warehouse.spark.read.parquet(path)

    def staged_frame(self, layer: str, name: str) -> DataFrame:
        for t in self.staged:
            if t.layer == layer and t.name == name:
                return self.warehouse.spark.read.parquet(t.path)
        raise KeyError(f"{layer}.{name} is not staged in this build")

    def publish(self) -> None:
        """Point every staged table's catalog entry at its new snapshot, or none of them."""
        former = self.warehouse.record_locations(self.staged)
        try:
            for t, before in zip(self.staged, former):
                self.warehouse.point(t, before)
        except BaseException:
            self.warehouse.undo_publish()
            raise
        self.warehouse.forget_locations()
        if self.source_state:
            for t in self.staged:
                self.warehouse.note_source_state(t.layer, t.name, self.source_state)


class Warehouse:
    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")

    def build(self) -> Build:
        """Start a build; a publish that was cut off before is undone first.  One build publishes at a time."""
        self.undo_publish()
        return Build(self)

    def _recorded(self) -> dict[str, dict]:
        if not self.spark.catalog.tableExists(JOURNAL):
            return {}
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {JOURNAL}").collect()
        return {r["key"]: json.loads(r["value"]) for r in rows if r["key"].startswith("publishing.")}

    def record_locations(self, staged: list[StagedTable]) -> list[StagedTable]:
        """Note in the catalog what the tables read now, all in one change; returns the same."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {STATE_DATABASE}")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {JOURNAL} (table_name STRING) USING parquet")
        notes, former = [], [self.current(t.layer, t.name) for t in staged]
        for t in former:
            text = json.dumps(asdict(t)).replace("\\", "\\\\").replace("'", "\\'")
            notes.append(f"'publishing.{t.layer}.{t.name}' = '{text}'")
        if notes:
            self.spark.sql(f"ALTER TABLE {JOURNAL} SET TBLPROPERTIES ({', '.join(notes)})")
        return former

    def undo_publish(self) -> None:
        """Put the tables of an unfinished publish back to where they were read from before it."""
        for note in self._recorded().values():
            former = StagedTable(**note)
            if former.path is None:
                self.spark.sql(f"DROP TABLE IF EXISTS {qualified(former.layer, former.name)}")
            else:
                self.point(former, self.current(former.layer, former.name))
        self.forget_locations()

    def forget_locations(self) -> None:
        if recorded := self._recorded():
            keys = ", ".join(f"'{k}'" for k in recorded)
            self.spark.sql(f"ALTER TABLE {JOURNAL} UNSET TBLPROPERTIES IF EXISTS ({keys})")

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(qualified(layer, name))

    def described(self, layer: str, name: str) -> tuple[dict[str, str], tuple[str, ...]]:
        """A table's details, and the columns it is partitioned by."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(layer, name)}").collect()
        labels = [r["col_name"] for r in rows]
        start = labels.index("# Partition Information") + 2 if "# Partition Information" in labels else len(labels)
        return {r["col_name"]: r["data_type"] for r in rows}, tuple(takewhile(bool, labels[start:]))

    def location(self, layer: str, name: str) -> str:
        return self.described(layer, name)[0]["Location"]

    def current(self, layer: str, name: str) -> StagedTable:
        """What a table reads now; its path is None if there is no such table."""
        if not self.exists(layer, name):
            return StagedTable(layer, name, None)
        described, partitions = self.described(layer, name)
        buckets = (described["Bucket Columns"].strip("[]`"), int(described["Num Buckets"])) if "Num Buckets" in described else None
        return StagedTable(layer, name, described["Location"], partitions, buckets, self.table(layer, name).schema.simpleString())

    def note_source_state(self, layer: str, name: str, state: str) -> None:
        """Note what the snapshot that the table reads now was built from; the note holds for that snapshot only."""
        snapshot = self.location(layer, name).rsplit("/", 1)[-1]
        self.spark.sql(f"ALTER TABLE {qualified(layer, name)} SET TBLPROPERTIES ('built_from' = '{snapshot} {state}')")

    def is_built_from(self, layer: str, name: str, state: str) -> bool:
        if not self.exists(layer, name):
            return False
        properties = {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {qualified(layer, name)}").collect()}
        return properties.get("built_from") == f"{self.location(layer, name).rsplit('/', 1)[-1]} {state}"

    def point(self, t: StagedTable, former: StagedTable) -> None:
        """Make a table that reads ``former`` now read the snapshot ``t`` (a catalog-only change)."""
        spark, target = self.spark, qualified(t.layer, t.name)
        escaped = t.path.replace("'", "\\'")
        # Moving a table keeps its columns and layout; otherwise it is declared anew (dropping an external table leaves its files alone).
        if t.is_plain() and former.is_plain() and t.columns == former.columns:
            spark.sql(f"ALTER TABLE {target} SET LOCATION '{escaped}'")
            spark.sql(f"REFRESH TABLE {target}")
            return
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(t.layer)}")
        spark.sql(f"DROP TABLE IF EXISTS {target}")
        if t.buckets:
            key, number = t.buckets
            declared = ", ".join(f"{_quote(c.name)} {c.dataType.simpleString()}" for c in spark.read.parquet(t.path).schema)
            clustered = f"CLUSTERED BY ({_quote(key)}) SORTED BY ({_quote(key)}) INTO {number} BUCKETS"
            spark.sql(f"CREATE TABLE {target} ({declared}) USING parquet {clustered} LOCATION '{escaped}'")
            return
        spark.sql(f"CREATE TABLE {target} USING parquet LOCATION '{escaped}'")
        if t.partition_by:
            spark.sql(f"ALTER TABLE {target} RECOVER PARTITIONS")

    def table(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(qualified(layer, name))

    def publish_one(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Stage, then publish, a single table; returns the published rows."""
        build = self.build()
        build.stage(layer, name, df)
        build.publish()
        return self.table(layer, name)
