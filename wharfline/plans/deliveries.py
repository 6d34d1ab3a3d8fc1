"""Load later deliveries into the published star without building it anew.

A delivery holds silver rows of records that have identifiers: organizations, locations, orders and shipments.
Rows that the warehouse already holds are nothing new; changed rows replace the stored ones.  Facts are
looked up again only for orders and shipments that changed, and for earlier ones that name a record or a
day which has only now arrived (a late reference).  All other rows are taken over as they are.

All records keep their surrogate keys, and new ones get further numbers.  Silver and gold are published together.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharfline.plans.gold import FACT_REFERENCES, Star, with_further_numbers
from wharfline.plans.layers import published_star, rekey_published
from wharfline.schemas import GOLD_DDL, GOLD_KEYS, NATURAL_KEYS, column_names
from wharfline.sources.warehouse import Warehouse, saved

DIMENSION_FEEDS = {"organization": "dim_organization", "location": "dim_location"}
FACT_FEEDS = {"order": "fact_order", "shipment": "dim_shipment"}
DELIVERED = (*DIMENSION_FEEDS, *FACT_FEEDS)


def publish_first(warehouse: Warehouse, silver: Mapping[str, DataFrame]) -> None:
    """Publish the star of a first delivery; tables published before are replaced."""
    build = warehouse.build()
    # Gold reads the silver rows as they were written, so they are cleaned once and both layers agree.
    star = published_star(warehouse, {feed: build.stage("silver", feed, silver[feed]) for feed in DELIVERED})
    for table in (*DIMENSION_FEEDS.values(), "dim_date", *FACT_FEEDS.values()):
        setattr(star, table, build.stage("gold", table, star.table(table)))
    rekey_published(build, star)
    build.publish()


def changed_rows(stored: DataFrame, delivered: DataFrame, key: str) -> DataFrame:
    """Delivered rows that are new, or differ from the stored row in any value.

    Stored rows are compared by a fingerprint of 128 bits, so that they needn't be shuffled whole.
    """
    values = [F.col(f"`{c}`") for c in stored.columns]
    # Hashes pass over NULLs, so which values are NULL is hashed too.
    nulls = [v.isNull() for v in values]
    fingerprint = F.struct(F.xxhash64(*nulls, *values).alias("a"), F.xxhash64(*values, *nulls).alias("b"))
    old = stored.select(F.col(key).alias("__key"), fingerprint.alias("__old"))
    return delivered.join(old, F.col(key) == F.col("__key"), "left").where(~fingerprint.eqNullSafe(F.col("__old"))).select(stored.columns)


def replaced(stored: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    return stored.join(changed.select(key), key, "left_anti").select(stored.columns).unionByName(changed)


def late_references(rows: DataFrame, key: str, table: str, arrived: DataFrame) -> DataFrame:
    """Identifiers of ``rows`` that name one of the ``arrived`` records (dimension, value)."""
    named = [
        F.struct(F.lit(dim).alias("dimension"), (F.col(c).cast("date") if dim == "dim_date" else F.col(c)).cast("string").alias("value"))
        for dim, roles in FACT_REFERENCES[table].items()
        for c in roles
    ]
    each = rows.select(key, F.explode(F.array(*named)).alias("named")).select(key, "named.*")
    return each.join(arrived, ["dimension", "value"], "left_semi").select(key).distinct()


def load_delivery(warehouse: Warehouse, delivered: Mapping[str, DataFrame]) -> dict[str, int]:
    """Load a delivery; returns how many rows of each silver table were new or changed.

    Nothing is published if there is none.  ``delivered`` may lack tables that have no news.  It needs the tables
    of an earlier delivery (see ``publish_first``).
    """
    stored = {feed: warehouse.table("silver", feed) for feed in DELIVERED}
    changed = {feed: saved(changed_rows(stored[feed], rows, NATURAL_KEYS[feed]), "delivered-changes") for feed, rows in delivered.items()}
    news = {feed: rows.count() for feed, rows in changed.items()}
    if not any(news.values()):
        return news
    build = warehouse.build()
    silver = dict(stored)
    for feed in (f for f, n in news.items() if n):
        silver[feed] = build.stage("silver", feed, replaced(stored[feed], changed[feed], NATURAL_KEYS[feed]))

    star = published_star(warehouse, silver)
    dimensions = [*DIMENSION_FEEDS.values(), "dim_date"]
    arrived = None
    for dim in dimensions:
        rows = build.stage("gold", dim, star.table(dim))
        setattr(star, dim, rows)
        natural = GOLD_KEYS[dim][1]
        new = rows.join(star.published[dim], natural, "left_anti").select(F.lit(dim).alias("dimension"), F.col(natural).cast("string").alias("value"))
        arrived = new if arrived is None else arrived.unionByName(new)
    arrived = saved(arrived, "arrived-records")
    for feed, table in FACT_FEEDS.items():
        if any(dim in star.moved for dim in dimensions):
            # A day that no order has any more is gone, so days are numbered anew and all facts follow.
            build.stage("gold", table, star.table(table))
        else:
            build.stage("gold", table, updated_fact(star, feed, table, changed.get(feed), arrived))
    rekey_published(build, star)
    build.publish()
    return news


def updated_fact(star: Star, feed: str, table: str, changed: DataFrame | None, arrived: DataFrame) -> DataFrame:
    """The published fact with changed rows and late references looked up again."""
    rows, published, (key, natural) = star.silver[feed], star.published[table], GOLD_KEYS[table]
    touched = late_references(rows, natural, table, arrived)
    if changed is not None:
        touched = touched.unionByName(changed.select(natural)).distinct()
    touched = saved(touched, "touched-facts")
    columns = column_names(GOLD_DDL[table])
    again = star.resolve(rows.join(touched, natural, "left_semi"), FACT_REFERENCES[table]).select([c for c in columns if c != key])
    looked_up = with_further_numbers(again, published.select(natural, key), key, natural, published.count()).select(columns)
    return published.join(touched, natural, "left_anti").select(columns).unionByName(looked_up)
