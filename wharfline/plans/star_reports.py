"""Reports over the published star: a flat shipment table, and an audit of every declared constraint."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharfline.functions.cleaning import blank_to_null, month_text
from wharfline.operators.joins import lookup_join
from wharfline.schemas import GOLD_FOREIGN_KEYS, GOLD_KEYS, GOLD_TABLES
from wharfline.sources.warehouse import saved

MART_TABLES = ("dim_organization", "dim_location", "dim_date", "dim_shipment", "fact_order")

# Name column of the mart: the key it follows, the dimension, and the column taken from there.
MART_NAMES = {
    "vendor_name": ("vendorOrgKey", "dim_organization", "name"),
    "buyer_name": ("buyerOrgKey", "dim_organization", "name"),
    "carrier_name": ("carrierOrgKey", "dim_organization", "name"),
    "ship_from_name": ("shipFromLocKey", "dim_location", "locationName"),
    "ship_to_name": ("shipToLocKey", "dim_location", "locationName"),
    "created_date": ("dateCreatedKey", "dim_date", "fullDate"),
    "committed_date": ("committedArrivalKey", "dim_date", "fullDate"),
    "arrival_date": ("actualArrivalKey", "dim_date", "fullDate"),
}

ORDER_MEASURES = ("quantity", "quantityUnits", "totalValue", "orderValueCurrency")

# Columns other than surrogate keys that may not be NULL.
NOT_NULL = {"dim_supply_plan": ("productKey", "locationKey"), "dim_shipment": ("shipmentIdentifier",)}


def shipment_mart(star: Mapping[str, DataFrame]) -> DataFrame:
    """One row per shipment with the names and days that its keys stand for and its order's measures."""
    own = ["shipmentIdentifier", "shipmentType", "transportMode", "currentRegion"]
    mart = star["dim_shipment"].select(*own, *[key for key, _, _ in MART_NAMES.values()])
    for out, (key, dim, column) in MART_NAMES.items():
        mart = lookup_join(mart, star[dim], key, GOLD_KEYS[dim][0], column, out)
    orders = star["fact_order"].select(F.col("orderIdentifier").alias("shipmentIdentifier"), *ORDER_MEASURES)
    return mart.join(orders, "shipmentIdentifier", "left").select(*own, *MART_NAMES, *ORDER_MEASURES)


WORKLOAD_TABLES = ("dim_location", "dim_date", "fact_order", "dim_shipment")

# What is counted per site and month: table, location key and date key.
WORKLOAD = {
    "orders_due": ("fact_order", "shipFromLocKey", "plannedShipDateKey"),
    "shipments_out": ("dim_shipment", "shipFromLocKey", "actualShipDateKey"),
    "shipments_in": ("dim_shipment", "shipToLocKey", "actualArrivalKey"),
}


def site_workload(star: Mapping[str, DataFrame]) -> DataFrame:
    """Orders and shipments that each site handles per month, with totals per region and over all sites.

    Rows are counted by site key and month first, so the busiest site is one row per month when its region is looked up.
    """
    months = star["dim_date"].select("dateKey", month_text("fullDate").alias("month"))
    events = []
    for out, (table, site, day) in WORKLOAD.items():
        rows = star[table].select(F.col(site).alias("locationKey"), F.col(day).alias("dateKey")).dropna()
        counts = rows.join(months, "dateKey").groupBy("locationKey", "month").count()
        events.append(counts.select("locationKey", "month", *[(F.col("count") if c == out else F.lit(0)).alias(c) for c in WORKLOAD]))
    sums = [F.sum(c).cast("long").alias(c) for c in WORKLOAD]
    counted = reduce(DataFrame.unionByName, events).groupBy("locationKey", "month").agg(*sums)
    region = F.upper(F.coalesce(blank_to_null("geo"), F.lit("UNKNOWN")))
    sites = star["dim_location"].select("locationKey", "locationIdentifier", region.alias("region"))
    totals = counted.join(sites, "locationKey").rollup("month", "region", "locationIdentifier").agg(F.grouping_id().alias("grouping"), *sums)
    level = F.element_at(F.create_map(*[F.lit(v) for pair in {0: "site", 1: "region", 3: "all"}.items() for v in pair]), F.col("grouping").cast("int"))
    # The rollup's last row, over all months, is left out.
    return totals.where("grouping < 7").select(level.alias("level"), "region", "locationIdentifier", "month", *WORKLOAD)


CONSTRAINT_LABELS = ("table_name", "column_name", "constraint_type")


def declared_constraints() -> list[tuple[str, str, str, str | None]]:
    """(table, column, constraint type, parent table) of every constraint of the star."""
    found = []
    for table in GOLD_TABLES:
        key, natural = GOLD_KEYS[table]
        found.append((table, key, "primary key", None))
        if natural:
            found.append((table, natural, "unique", None))
        found += [(table, column, "not null", None) for column in NOT_NULL.get(table, ())]
        found += [(table, column, "foreign key", parent) for column, parent in GOLD_FOREIGN_KEYS.get(table, {}).items()]
    return found


def constrained_values(star: Mapping[str, DataFrame]) -> DataFrame:
    """Every distinct value that breaks a constraint, with its rows, and one row for all sound values of each constraint.

    Values are counted before they meet the parents' keys, so a key that millions of rows share is one row in the join.
    """
    declared, judged = declared_constraints(), []
    # What counts as checked, and what breaks a constraint, for a value and the number of its rows.
    rules = {
        "primary key": ("true", "value is null or rows > 1"),
        "unique": ("value is not null", "value is not null and rows > 1"),
        "not null": ("true", "value is null"),
        "foreign key": ("value is not null", "value is not null and known is null"),
    }

    def judge(values: DataFrame, kind: str) -> None:
        checked, broken = map(F.expr, rules[kind])
        rows = lambda condition: F.when(condition, F.col("rows")).otherwise(F.lit(0)).cast("long")
        value = F.when(broken, F.col("value").cast("string")).alias("value")
        judged.append(values.select("constraint", value, broken.alias("broken"), rows(checked).alias("checked"), rows(broken).alias("violations")))

    references = []
    for table in GOLD_TABLES:
        named = []
        for number, (_, column, kind, parent) in ((n, c) for n, c in enumerate(declared) if c[0] == table):
            if kind == "foreign key":
                named.append(F.struct(F.lit(number).alias("constraint"), F.lit(GOLD_TABLES.index(parent)).alias("parent"), F.col(column).alias("value")))
                continue
            value = F.when(F.col(column).isNotNull(), "") if kind == "not null" else F.col(column)
            counts = star[table].groupBy(value.alias("value")).agg(F.count("*").alias("rows"))
            judge(counts.withColumn("constraint", F.lit(number)), kind)
        if named:
            values = star[table].select(F.explode(F.array(*named)).alias("named")).select("named.*")
            references.append(values.groupBy("constraint", "parent", "value").agg(F.count("*").alias("rows")))
    parents = sorted({parent for _, _, _, parent in declared if parent})
    keys = [star[p].select(F.lit(GOLD_TABLES.index(p)).alias("parent"), F.col(GOLD_KEYS[p][0]).alias("value")) for p in parents]
    known = reduce(DataFrame.unionByName, keys).where("value is not null").distinct().withColumn("known", F.lit(True))
    judge(reduce(DataFrame.unionByName, references).join(known, ["parent", "value"], "left"), "foreign key")

    sums = [F.sum(c).alias(c) for c in ("checked", "violations")]
    summed = reduce(DataFrame.unionByName, judged).groupBy("constraint", "value", "broken").agg(*sums)
    labels = F.array(*[F.struct(*[F.lit(v).alias(c) for c, v in zip(CONSTRAINT_LABELS, constraint)]) for constraint in declared])
    labelled = summed.withColumn("label", F.element_at(labels, F.col("constraint") + 1))
    return saved(labelled.select("label.*", "value", "checked", "violations"), "constrained-values")


def constraint_report(values: DataFrame) -> DataFrame:
    """One row per declared constraint, also where a table is empty."""
    labels = list(CONSTRAINT_LABELS)
    declared = values.sparkSession.createDataFrame([c[:3] for c in declared_constraints()], ", ".join(f"{c} string" for c in labels))
    sums = values.groupBy(*labels).agg(F.sum("checked").alias("checked"), F.sum("violations").alias("violations"))
    return declared.join(sums, labels, "left").fillna(0, ["checked", "violations"])
