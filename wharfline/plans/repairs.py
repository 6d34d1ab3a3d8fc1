"""Repairs of dirty feeds: de-duplication, defaults, imputation and standardization.

Imputations compute one statistic per group with a partially aggregated
``groupBy`` and attach it with a null-safe equi-join; the per-group table has
one row per group, so it is broadcast only when its row count is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharfline.functions.cleaning import blank_to_null, clean_text, standard_key, trim_ws

# Default written for blank organization text.
UNKNOWN = "UNKNOWN"


def _null_safe_join(df: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    renamed = stats.select(*[F.col(k).alias(f"__g_{k}") for k in keys], *[c for c in stats.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__g_{k}"))
        cond = c if cond is None else cond & c
    return df.join(renamed, cond, "left").drop(*[f"__g_{k}" for k in keys])


def most_frequent(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Per group, the most frequent non-NULL ``value``; the smallest one on a tie.

    Counted per (group, value) first, so a hot group is reduced map-side before any shuffle.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n"))
    order = F.struct((-F.col("__n")).alias("a"), F.col(value).alias("b"))
    return counted.groupBy(*keys).agg(F.min_by(F.col(value), order).alias(out))


def location_city_fill(location_silver: DataFrame, default: str = "Unknown") -> DataFrame:
    """Silver locations with a missing city set to ``default``; every other value unchanged."""
    return location_silver.withColumn("city", F.coalesce(F.col("city"), F.lit(default)))


def inventory_quantity_clean(inventory: DataFrame) -> DataFrame:
    return inventory.select(
        "partNumber",
        "locationIdentifier",
        "inventoryType",
        "quantity",
        F.when(F.col("quantity").isNull(), F.lit(0)).otherwise(F.col("quantity")).alias("clean_quantity"),
    )


def organization_text_cleanup(organization: DataFrame) -> DataFrame:
    return organization.select(
        F.col("organizationIdentifier").alias("source_identifier"),
        trim_ws("organizationIdentifier").alias("organizationIdentifier"),
        *[clean_text(c, UNKNOWN).alias(c) for c in ("orgType", "locationIdentifier", "name", "division")],
        "sourceLink",
    )


def shipment_weight_impute(shipment: DataFrame) -> DataFrame:
    """Missing weights filled with the mean weight of the same (type, unit) group, NULL matching NULL."""
    keys = ["shipmentType", "weightUnits"]
    s = shipment.select("shipmentIdentifier", *keys, "weight")
    stats = s.groupBy(*keys).agg(F.avg(F.col("weight").cast("double")).alias("__mean"))
    joined = _null_safe_join(s, stats, keys)
    imputed = F.col("weight").isNull() & F.col("__mean").isNotNull()
    return joined.select(
        "shipmentIdentifier",
        "shipmentType",
        "weightUnits",
        "weight",
        F.coalesce(F.col("weight").cast("double"), F.col("__mean")).alias("weight_filled"),
        imputed.alias("imputed"),
    )


def shipment_mode_impute(shipment: DataFrame) -> DataFrame:
    """Missing transport modes filled with the type's most frequent mode (smallest on a tie)."""
    s = shipment.select("shipmentIdentifier", "shipmentType", "transportMode")
    modes = most_frequent(s, ["shipmentType"], "transportMode", "__mode")
    joined = _null_safe_join(s, modes, ["shipmentType"])
    imputed = F.col("transportMode").isNull() & F.col("__mode").isNotNull()
    return joined.select(
        "shipmentIdentifier",
        "shipmentType",
        "transportMode",
        F.coalesce("transportMode", "__mode").alias("mode_filled"),
        imputed.alias("imputed"),
    )


def location_region_enrich(location: DataFrame, shipment: DataFrame) -> DataFrame:
    """Locations with standardized city and country and the region most reported by inbound shipments."""
    inbound = shipment.select(
        F.col("shipToLocationIdentifier").alias("__site"), F.upper(blank_to_null("currentRegion")).alias("__region")
    ).where(F.col("__site").isNotNull())
    per_region = inbound.groupBy("__site", "__region").agg(F.count(F.lit(1)).alias("__n"))
    order = F.struct((-F.col("__n")).alias("a"), F.col("__region").alias("b"))
    per_site = per_region.groupBy("__site").agg(
        F.sum("__n").cast("long").alias("shipments_seen"),
        F.min_by(F.when(F.col("__region").isNotNull(), F.col("__region")), F.when(F.col("__region").isNotNull(), order)).alias("region"),
    )
    joined = location.join(per_site, F.col("locationIdentifier") == F.col("__site"), "left")
    return joined.select(
        "locationIdentifier",
        F.upper(blank_to_null("city")).alias("city"),
        F.upper(blank_to_null("country")).alias("country"),
        "region",
        F.coalesce("shipments_seen", F.lit(0)).cast("long").alias("shipments_seen"),
    )


def organization_dedupe(organization: DataFrame) -> DataFrame:
    """One record per standardized identifier; the kept row is named, already standard, smallest."""
    o = organization.withColumn("__std", standard_key("organizationIdentifier"))
    named = blank_to_null("name").isNotNull()
    rank = F.struct(
        F.when(named, 0).otherwise(1).alias("a"),
        F.when(F.col("organizationIdentifier") == F.col("__std"), 0).otherwise(1).alias("b"),
        F.col("organizationIdentifier").alias("c"),
    )
    kept = F.struct("orgType", "locationIdentifier", "name", "organizationIdentifier")
    g = o.groupBy("__std").agg(F.min_by(kept, rank).alias("__k"), F.count(F.lit(1)).alias("copies"))
    return g.select(
        F.col("__std").alias("organizationIdentifier"),
        F.upper(trim_ws("__k.orgType")).alias("orgType"),
        F.col("__k.locationIdentifier").alias("locationIdentifier"),
        F.col("__k.name").alias("name"),
        F.col("__k.organizationIdentifier").alias("source_identifier"),
        "copies",
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column (NULL equal to NULL) become one; partial aggregation dedupes map-side."""
    return df.distinct()


def standardized(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn(col, standard_key(col))
