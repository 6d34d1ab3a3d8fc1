"""Physical layouts that let Spark skip data: month partitions and join-key buckets.

* Shipments partitioned by ship month: a read filtered on a ship-date range
  also filters ``ship_month``, so only the matching month directories are listed
  and scanned (partition pruning, visible as ``PartitionFilters`` in the plan).
* Orders and shipments bucketed and sorted on the identifier that joins them,
  with equal bucket counts: the sort-merge join of the two tables reads bucket
  ``i`` of both sides in one task and needs no exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharfline.functions.cleaning import month_text
from wharfline.sources.warehouse import Warehouse

# Rows of the larger table in a bucket of the co-clustered facts, which a task joins at a time.
BUCKET_ROWS = 500_000


def with_ship_month(shipment_silver: DataFrame) -> DataFrame:
    return shipment_silver.withColumn("ship_month", month_text("actualShipDate"))


def write_partitioned_by_month(warehouse: Warehouse, shipment_silver: DataFrame, name: str = "shipment_by_month") -> DataFrame:
    """Publish silver shipments partitioned by ship month; returns the published table.

    Rows are gathered by month first, so that a month's folder gets a few large files instead of one
    small file per task; adaptive execution gives a large month several tasks.
    """
    rows = with_ship_month(shipment_silver).hint("rebalance", "ship_month")
    build = warehouse.build()
    build.stage("silver", name, rows, partition_by=["ship_month"])
    build.publish()
    return warehouse.table("silver", name)


def ship_date_range(shipments_by_month: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Shipments shipped in [start, end]; the month predicate prunes partitions."""
    lo, hi = start.strftime("%Y-%m"), end.strftime("%Y-%m")
    return shipments_by_month.where(
        F.col("ship_month").between(lo, hi)
        & (F.col("actualShipDate") >= F.lit(start).cast("timestamp_ntz"))
        & (F.col("actualShipDate") < F.date_add(F.lit(end), 1).cast("timestamp_ntz"))
    )


def write_clustered(warehouse: Warehouse, layer: str, tables: dict[str, tuple[DataFrame, str]], bucket_rows: int = BUCKET_ROWS) -> list[DataFrame]:
    """Publish tables, given as name: (rows, key), dealt into the same number of buckets and sorted on their keys.

    The number follows from the largest table, with one bucket per task slot at least.
    """
    largest = max(rows.count() for rows, _ in tables.values())
    number = max(warehouse.spark.sparkContext.defaultParallelism, -(-largest // bucket_rows))
    build = warehouse.build()
    for name, (rows, key) in tables.items():
        # One file per bucket.
        build.stage(layer, name, rows.repartition(number, key), buckets=(key, number))
    build.publish()
    return [warehouse.table(layer, name) for name in tables]


def clustered_order_shipment_join(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Shipment/order pairs of two tables bucketed on the identifier: no exchange is planned."""
    o = orders.select("orderIdentifier", "vendorOrganizationIdentifier", "quantity", "quantityUnits")
    s = shipments.select("shipmentIdentifier", "shipmentType", "carrierOrganizationIdentifier", "actualShipDate")
    return o.join(s, o.orderIdentifier == s.shipmentIdentifier)
