"""The star built from repaired feeds, published beside the plain one.

Identifiers are brought to a standard form (trimmed, upper case) before anything is matched, so re-sent records
under other spellings merge and references that differ only in case or padding find them.  Missing weights
and transport modes of shipments are filled, locations get the region that inbound shipments report,
and repeated stock and plan rows are dropped.  All days come from the gap-free calendar.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharfline.functions.cleaning import blank_to_null, standard_key
from wharfline.operators.quality import IntegrityError
from wharfline.plans import repairs
from wharfline.plans.gold import LOCATION_ROLES, ORDER_DATE_ROLES, ORDER_ORG_ROLES, SHIPMENT_DATE_ROLES, SHIPMENT_ORG_ROLES, Star, validate_gold
from wharfline.plans.silver import read_shipment_times
from wharfline.sources.warehouse import Warehouse

LAYER = "conformed"
DIMENSIONS = ("dim_product", "dim_organization", "dim_location", "dim_date_full")

_STOCK_ROLES = {"dim_product": {"partNumber": "productKey"}, "dim_location": {"locationIdentifier": "locationKey"}}

# How each fact finds its keys: feed column -> key column, per dimension.
FACTS = {
    "fact_order": {"dim_organization": ORDER_ORG_ROLES, "dim_location": LOCATION_ROLES, "dim_date_full": ORDER_DATE_ROLES},
    "fact_shipment": {"dim_organization": SHIPMENT_ORG_ROLES, "dim_location": LOCATION_ROLES, "dim_date_full": SHIPMENT_DATE_ROLES},
    "fact_inventory": _STOCK_ROLES,
    "fact_supply_plan": _STOCK_ROLES | {"dim_date_full": {"startDate": "startDateKey"}},
}


def one_per_identifier(rows: DataFrame, key: str) -> DataFrame:
    """One record per standard identifier: the one already standard, else the smallest."""
    standard = standard_key(key)
    rank = F.struct(F.when(F.col(key) == standard, 0).otherwise(1).alias("a"), F.col(key).alias("b"))
    kept = rows.groupBy(standard.alias("__standard")).agg(F.min_by(F.struct(*rows.columns), rank).alias("__kept"))
    return kept.select(F.col("__standard").alias(key), *[F.col(f"__kept.{c}") for c in rows.columns if c != key])


def repaired_locations(location: DataFrame, shipment: DataFrame) -> DataFrame:
    """Locations with the ``region`` that most inbound shipments report."""
    inbound = shipment.select(standard_key("shipToLocationIdentifier").alias("__site"), F.upper(blank_to_null("currentRegion")).alias("__reported"))
    regions = repairs.most_frequent(inbound.where("__site is not null"), ["__site"], "__reported", "region")
    merged = one_per_identifier(location, "locationIdentifier")
    return merged.join(regions, F.col("locationIdentifier") == F.col("__site"), "left").drop("__site")


def repaired_shipments(shipment: DataFrame) -> DataFrame:
    """Shipments with parsed times, and with weight and transport mode filled from others of their type."""
    weights = repairs.shipment_weight_impute(shipment).select("shipmentIdentifier", F.col("weight_filled").alias("weight"))
    modes = repairs.shipment_mode_impute(shipment).select("shipmentIdentifier", F.col("mode_filled").alias("transportMode"))
    times = read_shipment_times(shipment).drop("weight", "transportMode")
    return times.join(weights, "shipmentIdentifier").join(modes, "shipmentIdentifier")


def publish_conformed_star(warehouse: Warehouse, feeds: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build, check and publish all eight tables, or none."""
    silver = {
        "product": one_per_identifier(feeds["product"], "partNumber"),
        "organization": repairs.organization_dedupe(feeds["organization"]),
        "location": repaired_locations(feeds["location"], feeds["shipment"]),
    }
    build, star = warehouse.build(), Star(silver, feeds=feeds)
    staged = {}
    for name in DIMENSIONS:
        staged[name] = build.stage(LAYER, name, star.table(name))
        setattr(star, name, staged[name])
    sizes = {name: report["row_count"] for name, report in validate_gold(staged).items()}

    facts = {
        "fact_order": feeds["order"],
        "fact_shipment": repaired_shipments(feeds["shipment"]),
        "fact_inventory": repairs.distinct_rows(feeds["inventory"]),
        "fact_supply_plan": repairs.distinct_rows(feeds["supply_plan"]),
    }
    for name, rows in facts.items():
        references = {column: dim for dim, roles in FACTS[name].items() if dim != "dim_date_full" for column in roles}
        days = list(FACTS[name].get("dim_date_full", {}))
        standard = rows.withColumns({c: standard_key(c) for c in references})
        staged[name] = build.stage(LAYER, name, star.resolve(standard, FACTS[name]).drop(*references, *days))
        keys = {key: sizes[dim] for dim, roles in FACTS[name].items() for key in roles.values()}
        highest = staged[name].agg(F.count(F.lit(1)).alias("rows"), *[F.max(key).alias(key) for key in keys]).first()
        if any((highest[key] or 0) > size for key, size in keys.items()):
            raise IntegrityError(f"{name} has keys that name no record: {highest}")
        if name in ("fact_order", "fact_shipment") and highest["rows"] != rows.count():
            raise IntegrityError(f"{name} lost or repeated rows")
    build.publish()
    return {name: warehouse.table(LAYER, name) for name in staged}


def conformed_shipments(star: Mapping[str, DataFrame]) -> DataFrame:
    """Shipments read back through their keys, with the identifiers, names and regions that these stand for."""
    organizations = star["dim_organization"].select("organizationKey", "organizationIdentifier", "name")
    locations = star["dim_location"].select("locationKey", "locationIdentifier", "region")
    days = star["dim_date_full"].select(F.col("dateKey").alias("actualArrivalKey"), F.col("fullDate").alias("arrival_date"))
    rows = star["fact_shipment"].join(days, "actualArrivalKey", "left")
    for role, key in (("vendor", "vendorOrgKey"), ("buyer", "buyerOrgKey"), ("carrier", "carrierOrgKey")):
        rows = rows.join(organizations.toDF(key, role, f"{role}_name"), key, "left")
    for role, key in (("ship_from", "shipFromLocKey"), ("ship_to", "shipToLocKey")):
        rows = rows.join(locations.toDF(key, role, f"{role}_region"), key, "left")
    return rows.select(
        "shipmentIdentifier", "vendor", "vendor_name", "buyer", "carrier", "carrier_name", "ship_from", "ship_to", "ship_to_region",
        "arrival_date", "transportMode", "weight", "weightUnits",
    )
