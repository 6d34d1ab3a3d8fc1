"""Silver layer: one cleaned row out per bronze row in.

No silver step filters, trims or removes duplicates; each only drops, renames,
recodes, parses or defaults columns.  All of them are narrow projections, so a
silver table is computed in the same stage as its bronze scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharfline.functions.cleaning import EPOCH_DEFAULT, SHIP_TO_LABELS, parse_timestamp, recode
from wharfline.schemas import SHIPMENT_TIMES, SHIPMENT_TIMES_ALL, SILVER_DDL, column_names

# Defaults silver writes for missing product codes.  'Unkown' is the spelling the published
# silver product table uses for a missing family code, kept as is.
PRODUCT_CODE_DEFAULTS = {"brandCode": "Unknown", "familyCode": "Unkown", "lineCode": "Unknown"}

# Default for missing shipment position and region text.
SHIPMENT_TEXT_DEFAULTS = {"currentLocationCoordinates": "Unknown", "currentRegion": "Unknown"}

# Shipment arrival columns whose missing value becomes the 1970-01-01 epoch.
SHIPMENT_EPOCH_DEFAULTS = ("predictedTimeOfArrival", "actualTimeOfArrival")


def _select(df: DataFrame, table: str, exprs: Mapping[str, object]) -> DataFrame:
    out = []
    for c in column_names(SILVER_DDL[table]):
        e = exprs.get(c)
        out.append((e if e is not None else F.col(f"`{c}`")).alias(c))
    return df.select(*out)


def silver_product(product: DataFrame, defaults: Mapping[str, str] = PRODUCT_CODE_DEFAULTS) -> DataFrame:
    exprs = {c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()}
    exprs.update(amount=F.col("value"), currency=F.col("valueCurrency"))
    return _select(product, "product", exprs)


def silver_organization(organization: DataFrame) -> DataFrame:
    return _select(organization, "organization", {})


def silver_location(location: DataFrame) -> DataFrame:
    return _select(location, "location", {})


def silver_inventory(inventory: DataFrame) -> DataFrame:
    return _select(inventory, "inventory", {"amount": F.col("value"), "currency": F.col("valueCurrency")})


def silver_supply_plan(supply_plan: DataFrame) -> DataFrame:
    return _select(
        supply_plan,
        "supply_plan",
        {"product_partNumber": F.col("partNumber"), "location_locationIdentifier": F.col("locationIdentifier")},
    )


def silver_order(order: DataFrame, recode_ship_to: bool = True) -> DataFrame:
    """Orders with the ship-to site replaced by its label ('Unknown' for any other value)."""
    exprs = {"totalShippedQuantity": F.coalesce(F.col("totalShippedQuantity"), F.lit(0))}
    if recode_ship_to:
        exprs["shipToLocationIdentifier"] = recode("shipToLocationIdentifier", SHIP_TO_LABELS, "Unknown")
    return _select(order, "order", exprs)


def shipment_times(shipment: DataFrame, strict: bool = True, epoch_defaults: bool = True) -> dict:
    """Parsed shipment time columns; the two arrival estimates default to the epoch if asked."""
    exprs = {}
    for c in SHIPMENT_TIMES:
        parsed = parse_timestamp(c, strict)
        if epoch_defaults and c in SHIPMENT_EPOCH_DEFAULTS:
            parsed = F.coalesce(parsed, F.lit(EPOCH_DEFAULT).cast("timestamp_ntz"))
        exprs[c] = parsed
    return exprs


def silver_shipment(shipment: DataFrame, strict: bool = True) -> DataFrame:
    """Shipments with seven parsed times; unreadable time text fails the job when ``strict``."""
    exprs = shipment_times(shipment, strict)
    exprs.update({c: F.coalesce(F.col(c), F.lit(v)) for c, v in SHIPMENT_TEXT_DEFAULTS.items()})
    return _select(shipment, "shipment", exprs)


SILVER_BUILDERS = {
    "product": silver_product,
    "organization": silver_organization,
    "location": silver_location,
    "inventory": silver_inventory,
    "supply_plan": silver_supply_plan,
    "order": silver_order,
    "shipment": silver_shipment,
}


def silver_tables(bronze: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: build(bronze[name]) for name, build in SILVER_BUILDERS.items()}


def read_shipment_times(shipment: DataFrame) -> DataFrame:
    """Shipments with all eight time texts parsed as silver parses them, NULL kept as NULL."""
    return shipment.withColumns({c: parse_timestamp(c) for c in SHIPMENT_TIMES_ALL})
