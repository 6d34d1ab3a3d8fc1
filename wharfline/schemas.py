"""Declared column names, order and types of every warehouse table.

The raw feeds arrive with the bronze layout; silver drops, renames and parses
columns; gold adds surrogate keys.  Schemas are written as Spark DDL strings
so they can be handed straight to ``StructType.fromDDL`` or ``DataFrame.to``.
Money columns are ``decimal(38,10)``, shipment weight is ``float`` and order
times are zone-less timestamps (``timestamp_ntz``) so calendar days never move
with the session time zone.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# -- bronze: the seven feeds as they are received -------------------------------------------

BRONZE_DDL = {
    "product": (
        "partNumber string, productType string, categoryCode string, brandCode string, "
        "familyCode string, lineCode string, productSegmentCode string, status string, "
        "value decimal(38,10), valueCurrency string, defaultQuantityUnits string, name string, "
        "description string, plannerCode string, sourceLink string"
    ),
    "organization": (
        "organizationIdentifier string, orgType string, locationIdentifier string, name string, "
        "division string, sourceLink string"
    ),
    "location": (
        "locationIdentifier string, locationType string, locationName string, address1 string, "
        "address2 string, city string, postalCode string, stateProvince string, country string, "
        "coordinates string, includeInCorrelation string, geo string, sourceLink string"
    ),
    "inventory": (
        "partNumber string, locationIdentifier string, inventoryType string, quantity int, "
        "quantityUnits string, value decimal(38,10), valueCurrency string, reservationOrders int, "
        "daysOfSupply int, shelfLife int, reorderLevel int, expectedLeadTime int, "
        "quantityUpperThreshold int, quantityLowerThreshold int, daysOfSupplyUpperThreshold int, "
        "daysOfSupplyLowerThreshold int, expiringThreshold int, plannerCode string, "
        "velocityCode string, inventoryParentType string, class string, segment string"
    ),
    "supply_plan": (
        "partNumber string, locationIdentifier string, startDate date, duration string, "
        "planParentType string, planType string, quantity int, quantityUnits string, "
        "planningCycle string, source string, sourceLink string"
    ),
    "order": (
        "orderIdentifier string, orderType string, vendorOrganizationIdentifier string, "
        "buyerOrganizationIdentifier string, shipFromLocationIdentifier string, "
        "shipToLocationIdentifier string, orderStatus string, createdDate timestamp_ntz, "
        "requestedShipDate timestamp_ntz, requestedDeliveryDate timestamp_ntz, "
        "plannedShipDate timestamp_ntz, plannedDeliveryDate timestamp_ntz, quantity int, "
        "quantityUnits string, totalValue decimal(38,10), orderValueCurrency string, lineCount int, "
        "totalShippedQuantity int, exclude string, sourceLink string"
    ),
    "shipment": (
        "shipmentIdentifier string, shipmentType string, shipFromLocationIdentifier string, "
        "shipToLocationIdentifier string, vendorOrganizationIdentifier string, "
        "buyerOrganizationIdentifier string, carrierOrganizationIdentifier string, status string, "
        "dateCreated string, requestedTimeOfArrival string, committedTimeOfArrival string, "
        "actualShipDate string, estimatedTimeOfArrival string, revisedEstimatedTimeOfArrival string, "
        "predictedTimeOfArrival string, actualTimeOfArrival string, lineCount int, weight float, "
        "weightUnits string, currentLocationCoordinates string, currentRegion string, "
        "transportMode string, houseAirwayBill string, parcelTrackingNumber string, "
        "airwayMasterNumber string, billOfLadingNumber string, proNumber string, manifest string, "
        "exclude string, sourceLink string"
    ),
}

# Side inputs that only the extended reports and history jobs read.
EXTRA_DDL = {
    "order_product": "orderIdentifier string, lineNumber int, partNumber string",
    "organization_change": (
        "organizationIdentifier string, orgType string, name string, locationIdentifier string, "
        "changeDate date, receivedAt timestamp_ntz"
    ),
}

# The file (table) name each feed is delivered under.
FEED_FILES = {
    "product": "products",
    "organization": "organizations",
    "location": "locations",
    "inventory": "inventory_positions",
    "supply_plan": "supply_plans",
    "order": "purchase_orders",
    "shipment": "shipments",
    "order_product": "order_products",
    "organization_change": "organization_changes",
}

BRONZE_TABLES = ("product", "organization", "location", "inventory", "supply_plan", "order", "shipment")

# Primary (natural) key of each keyed feed; inventory and supply plans have none.
NATURAL_KEYS = {
    "product": "partNumber",
    "organization": "organizationIdentifier",
    "location": "locationIdentifier",
    "order": "orderIdentifier",
    "shipment": "shipmentIdentifier",
}

# The seven shipment time columns that silver parses, and the one it drops.
SHIPMENT_TIMES = (
    "dateCreated",
    "requestedTimeOfArrival",
    "committedTimeOfArrival",
    "actualShipDate",
    "estimatedTimeOfArrival",
    "predictedTimeOfArrival",
    "actualTimeOfArrival",
)
SHIPMENT_TIMES_ALL = SHIPMENT_TIMES[:5] + ("revisedEstimatedTimeOfArrival",) + SHIPMENT_TIMES[5:]

ORDER_TIMES = ("createdDate", "requestedShipDate", "requestedDeliveryDate", "plannedShipDate", "plannedDeliveryDate")

# -- silver -----------------------------------------------------------------------------------

SILVER_DDL = {
    "product": (
        "partNumber string, productType string, categoryCode string, brandCode string, "
        "familyCode string, lineCode string, status string, amount decimal(38,10), currency string, "
        "defaultQuantityUnits string, name string, description string, plannerCode string, "
        "sourceLink string"
    ),
    "organization": (
        "organizationIdentifier string, orgType string, locationIdentifier string, name string, "
        "sourceLink string"
    ),
    "location": (
        "locationIdentifier string, locationType string, locationName string, address1 string, "
        "city string, postalCode string, stateProvince string, country string, coordinates string, "
        "includeInCorrelation string, geo string, sourceLink string"
    ),
    "inventory": (
        "partNumber string, locationIdentifier string, inventoryType string, quantity int, "
        "quantityUnits string, amount decimal(38,10), currency string, reservationOrders int, "
        "daysOfSupply int, shelfLife int, reorderLevel int, expectedLeadTime int, "
        "quantityUpperThreshold int, quantityLowerThreshold int, daysOfSupplyUpperThreshold int, "
        "daysOfSupplyLowerThreshold int, plannerCode string, velocityCode string, "
        "inventoryParentType string, class string, segment string"
    ),
    "supply_plan": (
        "product_partNumber string, location_locationIdentifier string, startDate date, "
        "duration string, planParentType string, planType string, quantity int, "
        "quantityUnits string, source string, sourceLink string"
    ),
    "order": (
        "orderIdentifier string, orderType string, vendorOrganizationIdentifier string, "
        "buyerOrganizationIdentifier string, shipFromLocationIdentifier string, "
        "shipToLocationIdentifier string, createdDate timestamp_ntz, requestedShipDate timestamp_ntz, "
        "requestedDeliveryDate timestamp_ntz, plannedShipDate timestamp_ntz, "
        "plannedDeliveryDate timestamp_ntz, quantity int, quantityUnits string, "
        "totalValue decimal(38,10), orderValueCurrency string, lineCount int, "
        "totalShippedQuantity int, sourceLink string"
    ),
    "shipment": (
        "shipmentIdentifier string, shipmentType string, shipFromLocationIdentifier string, "
        "shipToLocationIdentifier string, vendorOrganizationIdentifier string, "
        "buyerOrganizationIdentifier string, carrierOrganizationIdentifier string, "
        "dateCreated timestamp_ntz, requestedTimeOfArrival timestamp_ntz, "
        "committedTimeOfArrival timestamp_ntz, actualShipDate timestamp_ntz, "
        "estimatedTimeOfArrival timestamp_ntz, predictedTimeOfArrival timestamp_ntz, "
        "actualTimeOfArrival timestamp_ntz, currentLocationCoordinates string, currentRegion string, "
        "transportMode string, parcelTrackingNumber string, sourceLink string"
    ),
}

# -- gold -------------------------------------------------------------------------------------

_DATE_COLUMNS = "dateKey bigint, fullDate date, year int, quarter int, month int, day int, dayOfWeek int"

GOLD_DDL = {
    "dim_product": "productKey bigint, " + SILVER_DDL["product"],
    "dim_organization": "organizationKey bigint, " + SILVER_DDL["organization"],
    "dim_location": "locationKey bigint, " + SILVER_DDL["location"],
    "dim_date": _DATE_COLUMNS,
    "dim_supply_plan": (
        "supplyPlanKey bigint, productKey bigint, locationKey bigint, startDateKey bigint, "
        "duration string, planParentType string, planType string, quantity int, "
        "quantityUnits string, source string, sourceLink string"
    ),
    "dim_shipment": (
        "shipmentKey bigint, shipmentIdentifier string, shipmentType string, vendorOrgKey bigint, "
        "buyerOrgKey bigint, carrierOrgKey bigint, shipFromLocKey bigint, shipToLocKey bigint, "
        "dateCreatedKey bigint, requestedArrivalKey bigint, committedArrivalKey bigint, "
        "actualShipDateKey bigint, estimatedArrivalKey bigint, predictedArrivalKey bigint, "
        "actualArrivalKey bigint, currentLocationCoordinates string, currentRegion string, "
        "transportMode string, parcelTrackingNumber string, sourceLink string"
    ),
    "fact_order": (
        "orderKey bigint, orderIdentifier string, orderType string, vendorOrgKey bigint, "
        "buyerOrgKey bigint, shipFromLocKey bigint, shipToLocKey bigint, createdDateKey bigint, "
        "requestedShipDateKey bigint, requestedDeliveryDateKey bigint, plannedShipDateKey bigint, "
        "plannedDeliveryDateKey bigint, quantity int, quantityUnits string, "
        "totalValue decimal(38,10), orderValueCurrency string, lineCount int, "
        "totalShippedQuantity int"
    ),
    "fact_inventory": (
        "inventoryKey bigint, productKey bigint, locationKey bigint, inventoryType string, "
        "quantity int, quantityUnits string, amount decimal(38,10), currency string, "
        "reservationOrders int, daysOfSupply int, shelfLife int, reorderLevel int, "
        "expectedLeadTime int, quantityUpperThreshold int, quantityLowerThreshold int, "
        "daysOfSupplyUpperThreshold int, daysOfSupplyLowerThreshold int, plannerCode string, "
        "velocityCode string, inventoryParentType string, class string, segment string"
    ),
    "dim_date_full": _DATE_COLUMNS,
    "fact_shipment_measures": (
        "shipmentKey bigint, shipmentIdentifier string, shipmentType string, status string, "
        "vendorOrgKey bigint, buyerOrgKey bigint, carrierOrgKey bigint, shipFromLocKey bigint, "
        "shipToLocKey bigint, dateCreatedKey bigint, requestedArrivalKey bigint, "
        "committedArrivalKey bigint, actualShipDateKey bigint, estimatedArrivalKey bigint, "
        "revisedArrivalKey bigint, predictedArrivalKey bigint, actualArrivalKey bigint, "
        "lineCount int, weight float, weightUnits string"
    ),
    "fact_supply_plan_cycles": (
        "productKey bigint, locationKey bigint, startDateKey bigint, duration string, "
        "planParentType string, planType string, quantity int, quantityUnits string, "
        "planningCycle string, source string, sourceLink string"
    ),
    "fact_shipment_line": "shipmentIdentifier string, lineNumber int, partNumber string, quantity bigint, productKey bigint",
}

GOLD_TABLES = (
    "dim_product",
    "dim_organization",
    "dim_location",
    "dim_date",
    "dim_supply_plan",
    "dim_shipment",
    "fact_order",
    "fact_inventory",
)

# Surrogate key and natural key of each numbered gold table (natural key None: keyless fact).
GOLD_KEYS = {
    "dim_product": ("productKey", "partNumber"),
    "dim_organization": ("organizationKey", "organizationIdentifier"),
    "dim_location": ("locationKey", "locationIdentifier"),
    "dim_date": ("dateKey", "fullDate"),
    "dim_supply_plan": ("supplyPlanKey", None),
    "dim_shipment": ("shipmentKey", "shipmentIdentifier"),
    "fact_order": ("orderKey", "orderIdentifier"),
    "fact_inventory": ("inventoryKey", None),
    "dim_date_full": ("dateKey", "fullDate"),
    "fact_shipment_measures": ("shipmentKey", "shipmentIdentifier"),
}

# Every gold table that holds keys of a dimension: column -> referenced dimension.  A table that is missing here
# would go on naming old numbers after a dimension was numbered anew.
GOLD_FOREIGN_KEYS = {
    "dim_supply_plan": {"productKey": "dim_product", "locationKey": "dim_location", "startDateKey": "dim_date"},
    "dim_shipment": {
        "vendorOrgKey": "dim_organization",
        "buyerOrgKey": "dim_organization",
        "carrierOrgKey": "dim_organization",
        "shipFromLocKey": "dim_location",
        "shipToLocKey": "dim_location",
        "dateCreatedKey": "dim_date",
        "requestedArrivalKey": "dim_date",
        "committedArrivalKey": "dim_date",
        "actualShipDateKey": "dim_date",
        "estimatedArrivalKey": "dim_date",
        "predictedArrivalKey": "dim_date",
        "actualArrivalKey": "dim_date",
    },
    "fact_order": {
        "vendorOrgKey": "dim_organization",
        "buyerOrgKey": "dim_organization",
        "shipFromLocKey": "dim_location",
        "shipToLocKey": "dim_location",
        "createdDateKey": "dim_date",
        "requestedShipDateKey": "dim_date",
        "requestedDeliveryDateKey": "dim_date",
        "plannedShipDateKey": "dim_date",
        "plannedDeliveryDateKey": "dim_date",
    },
    "fact_inventory": {"productKey": "dim_product", "locationKey": "dim_location"},
    "fact_shipment_line": {"productKey": "dim_product"},
    "fact_shipment_measures": {
        "vendorOrgKey": "dim_organization",
        "buyerOrgKey": "dim_organization",
        "carrierOrgKey": "dim_organization",
        "shipFromLocKey": "dim_location",
        "shipToLocKey": "dim_location",
        "dateCreatedKey": "dim_date_full",
        "requestedArrivalKey": "dim_date_full",
        "committedArrivalKey": "dim_date_full",
        "actualShipDateKey": "dim_date_full",
        "estimatedArrivalKey": "dim_date_full",
        "revisedArrivalKey": "dim_date_full",
        "predictedArrivalKey": "dim_date_full",
        "actualArrivalKey": "dim_date_full",
    },
    "fact_supply_plan_cycles": {"productKey": "dim_product", "locationKey": "dim_location", "startDateKey": "dim_date_full"},
}


def struct(ddl: str) -> StructType:
    """Parse a DDL column list into a ``StructType``."""
    return StructType.fromDDL(ddl)


def column_names(ddl: str) -> list[str]:
    return [f.name for f in struct(ddl).fields]
