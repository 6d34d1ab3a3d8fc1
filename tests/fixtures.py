"""Small feeds built in the tests.  All names, identifiers and values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from wharfline.schemas import BRONZE_DDL, column_names


def rows_of(table: str, rows: list[dict]) -> list[tuple]:
    cols = column_names(BRONZE_DDL[table])
    return [tuple(r.get(c) for c in cols) for r in rows]


def frame(spark, table: str, rows: list[dict]):
    return spark.createDataFrame(rows_of(table, rows), BRONZE_DDL[table])


def jan(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 1, day, hour)


def star_feeds(spark) -> dict:
    """A worked example: one product, three sites, four organizations, seven orders, eight shipments."""
    product = frame(spark, "product", [{"partNumber": "P1"}])
    location = frame(
        spark,
        "location",
        [
            {"locationIdentifier": "L1", "locationName": "Depot"},
            {"locationIdentifier": "L2", "locationName": "Depot"},
            {"locationIdentifier": "LT-1", "locationName": "Track"},
        ],
    )
    organization = frame(
        spark,
        "organization",
        [
            {"organizationIdentifier": "V1", "name": "Acme"},
            {"organizationIdentifier": "V2", "name": "Acme"},
            {"organizationIdentifier": "V3", "name": "Bolt"},
            {"organizationIdentifier": "C1", "name": "Carrier One"},
        ],
    )
    orders = [
        ("X1", jan(5), 10, "LT-1"),
        ("X2", jan(6, 23), 20, "LT-2"),
        ("X3", jan(6, 9), 60, "L1"),
        ("X4", jan(7), None, None),
        ("X5", jan(8), 40, "L1"),
        ("X6", jan(9), 100, "L1"),
        ("X7", jan(9), 2, "L1"),
    ]
    order = frame(
        spark,
        "order",
        [
            {"orderIdentifier": i, "createdDate": c, "quantity": q, "quantityUnits": "EA", "shipToLocationIdentifier": t}
            for i, c, q, t in orders
        ],
    )
    shipments = [
        ("X1", "2025-01-05", "AIR", "V1", "Europe"),
        ("X2", "2025-01-06 23:00:00", "AIR", "V2", "Europe"),
        ("X3", "2025-01-06T09:00:00", "AIR", "V3", "Europe"),
        ("X4", "2025-01-07", "SEA", "V3", "Europe"),
        ("X5", "2025-01-08", "SEA", "V9", "Europe"),
        ("X6", "2025-01-09", None, "V1", None),
        ("X7", "2025-01-20", None, "V1", "europe"),
        ("X8", "2025-01-05", "AIR", "V1", "Europe"),
    ]
    shipment = frame(
        spark,
        "shipment",
        [
            {
                "shipmentIdentifier": i,
                "dateCreated": d,
                "shipmentType": t,
                "vendorOrganizationIdentifier": v,
                "currentRegion": r,
                "carrierOrganizationIdentifier": "C1",
            }
            for i, d, t, v, r in shipments
        ],
    )
    plans = [("L1", 5, 5, "EA"), ("L2", 8, 7, "EA"), ("L1", 6, 3, "KG"), ("LT-1", 7, None, "EA"), ("L1", 9, 50, "EA"), ("L1", 15, 900, "EA")]
    supply_plan = frame(
        spark,
        "supply_plan",
        [
            {"partNumber": "P1", "locationIdentifier": loc, "startDate": dt.date(2025, 1, d), "quantity": q, "quantityUnits": u}
            for loc, d, q, u in plans
        ],
    )
    inventory = frame(spark, "inventory", [{"partNumber": "P1", "locationIdentifier": "L1", "quantity": 4}])
    return {
        "product": product,
        "organization": organization,
        "location": location,
        "inventory": inventory,
        "supply_plan": supply_plan,
        "order": order,
        "shipment": shipment,
    }
