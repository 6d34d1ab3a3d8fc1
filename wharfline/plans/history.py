"""Type 2 history of organizations and as-of lookups against it.

History follows from a log of events: the initial record of each organization (in force from a start date)
and the dated attribute changes, each with the time it was received.  Of an organization's events on one day only
the last received one counts, so its events are at most one a day, and a window over them stays small however
often it changes.  An event whose attributes equal the previous one's adds no version; the others bound the versions.

The log is stored beside the history.  Later changes are added to it, and only the organizations they name get
their versions derived again.  As the history depends on the log alone, any batches in any order end in the
same history, and a batch that is applied again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wharfline.functions.cleaning import parse_timestamp
from wharfline.operators.keys import number_rows
from wharfline.sources.warehouse import Warehouse, saved

TRACKED = ("orgType", "locationIdentifier", "name")
HISTORY_START = dt.date(2021, 1, 1)

# An event is an initial record or a change.
INITIAL, CHANGE = 0, 1
LOG_COLUMNS = ("organizationIdentifier", "eventDate", "kind", "receivedAt", *TRACKED)
VERSION_COLUMNS = ("organizationKey", "organizationIdentifier", *TRACKED, "effectiveDate", "endDate", "isCurrent")

HISTORY_TABLE = ("gold", "dim_organization_history")
LOG_TABLE = ("silver", "organization_change_log")


def change_events(changes: DataFrame) -> DataFrame:
    """Attribute changes as log events, exact repeats once."""
    events = changes.withColumnRenamed("changeDate", "eventDate").withColumn("kind", F.lit(CHANGE))
    return events.select(*LOG_COLUMNS).distinct()


def change_log(organizations: DataFrame, changes: DataFrame, start_date: dt.date = HISTORY_START) -> DataFrame:
    """All events of the organizations and their changes."""
    initial = organizations.withColumns({"eventDate": F.lit(start_date), "kind": F.lit(INITIAL), "receivedAt": F.lit(None).cast("timestamp_ntz")})
    return initial.select(*LOG_COLUMNS).unionByName(change_events(changes))


def versions_from_log(log: DataFrame) -> DataFrame:
    """Versions without keys: identifier, tracked attributes, effectiveDate, endDate (exclusive), isCurrent."""
    # Of changes received at the same time the greatest wins, so that the order of batches doesn't matter.
    last = F.max(F.struct("receivedAt", *TRACKED)).alias("last")
    days = log.groupBy("organizationIdentifier", "eventDate", "kind").agg(last)
    days = days.withColumn("now", F.struct(*[F.col(f"last.{c}") for c in TRACKED]))
    in_order = Window.partitionBy("organizationIdentifier").orderBy("eventDate", "kind")
    kept = days.withColumn("before", F.lag("now").over(in_order)).where(~F.col("now").eqNullSafe(F.col("before")))
    bounded = kept.withColumn("endDate", F.lead("eventDate").over(in_order))
    versions = bounded.select("organizationIdentifier", "now.*", F.col("eventDate").alias("effectiveDate"), "endDate")
    # A standing version that is changed on its first day has no length.
    return versions.where("endDate is null or endDate > effectiveDate").withColumn("isCurrent", F.col("endDate").isNull())


def organization_history(organizations: DataFrame, changes: DataFrame, start_date: dt.date = HISTORY_START) -> DataFrame:
    """Versions (organizationKey, identifier, tracked attributes, effectiveDate, endDate, isCurrent)."""
    versions = versions_from_log(change_log(organizations, changes, start_date))
    return number_rows(versions, "organizationKey", ["organizationIdentifier", "effectiveDate"])[0].select(*VERSION_COLUMNS)


def publish_history(warehouse: Warehouse, organizations: DataFrame, changes: DataFrame, source_state: str = "") -> DataFrame:
    """Publish the history together with its log; returns the history."""
    build = warehouse.build()
    build.source_state = source_state
    build.stage(*LOG_TABLE, change_log(organizations, changes))
    build.stage(*HISTORY_TABLE, organization_history(organizations, changes))
    build.publish()
    return warehouse.table(*HISTORY_TABLE)


def update_history(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Apply further changes to the published history and return the versions they touched.

    ``action`` is 'added', 'removed' or 'changed'; the other columns show the new version, or the old one where it
    was removed.  All other versions keep their keys and values.
    """
    log, history = warehouse.table(*LOG_TABLE), warehouse.table(*HISTORY_TABLE)
    row = F.struct(*LOG_COLUMNS)
    batch = change_events(changes)
    named = batch.select("organizationIdentifier").distinct()
    known = log.join(named, "organizationIdentifier", "left_semi").select(row.alias("known"))
    new = saved(batch.join(known, row.eqNullSafe(F.col("known")) & (F.col("organizationIdentifier") == F.col("known.organizationIdentifier")), "left_anti"), "new-changes")
    touched = new.select("organizationIdentifier").distinct()

    whole_log = log.select(*LOG_COLUMNS).unionByName(new)
    identity = ["organizationIdentifier", "effectiveDate"]
    now = versions_from_log(whole_log.join(touched, "organizationIdentifier", "left_semi"))
    old = history.join(touched, "organizationIdentifier", "left_semi")
    values = F.struct(*TRACKED, "endDate")
    both = now.select(*identity, values.alias("now")).join(old.select(*identity, "organizationKey", values.alias("old")), identity, "full")
    action = F.when(F.col("old").isNull(), "added").when(F.col("now").isNull(), "removed").when(~F.col("now").eqNullSafe(F.col("old")), "changed")
    compared = saved(both.withColumn("action", action), "compared-versions")

    if new.limit(1).count():
        current = compared.where("now is not null").select("organizationKey", *identity, "now.*").withColumn("isCurrent", F.col("endDate").isNull())
        last_key = history.agg(F.max("organizationKey")).first()[0] or 0
        added = current.where("organizationKey is null").drop("organizationKey")
        numbered, _ = number_rows(added, "organizationKey", identity, start=last_key + 1)
        untouched = history.join(touched, "organizationIdentifier", "left_anti")
        parts = (untouched, current.where("organizationKey is not null"), numbered)
        build = warehouse.build()
        build.stage(*LOG_TABLE, whole_log)
        first, *others = [part.select(*VERSION_COLUMNS) for part in parts]
        for part in others:
            first = first.unionByName(part)
        build.stage(*HISTORY_TABLE, first)
        build.publish()
    shown = F.coalesce("now", "old")
    return compared.where("action is not null").select(*identity, "action", *[shown[c].alias(c) for c in (*TRACKED, "endDate")])


def shipment_carrier_as_of(shipment: DataFrame, history: DataFrame) -> DataFrame:
    """Each shipment with the carrier version in force on its creation day (or NULLs).

    The days on which a carrier has shipments are put in order with the days on which its versions begin, and the last
    version is carried forward.  A carrier has few such days, however many shipments it moves; those then
    find their version by carrier and day.
    """
    s = shipment.select(
        "shipmentIdentifier",
        "carrierOrganizationIdentifier",
        parse_timestamp("dateCreated").cast("date").alias("created_date"),
    )
    carrier_day = ["carrierOrganizationIdentifier", "created_date"]
    version = F.struct(F.col("name").alias("carrier_name"), F.col("effectiveDate").alias("version_effective_date"), "endDate")
    days = s.select(*carrier_day).where("carrierOrganizationIdentifier is not null and created_date is not null").distinct()
    begun = history.select(F.col("organizationIdentifier").alias(carrier_day[0]), F.col("effectiveDate").alias(carrier_day[1]), version.alias("version"))
    carriers = days.select(carrier_day[0]).distinct()
    stacked = days.withColumn("version", F.lit(None).cast(begun.schema["version"].dataType)).unionByName(begun.join(carriers, carrier_day[0], "left_semi"))
    so_far = Window.partitionBy(carrier_day[0]).orderBy("created_date", F.col("version").isNull())
    carried = stacked.withColumn("in_force", F.last("version", ignorenulls=True).over(so_far)).where("version is null")
    carried = carried.where("in_force.endDate is null or created_date < in_force.endDate").select(*carrier_day, "in_force.*")
    joined = s.join(carried, carrier_day, "left")
    return joined.select("shipmentIdentifier", *carrier_day, "carrier_name", "version_effective_date")
