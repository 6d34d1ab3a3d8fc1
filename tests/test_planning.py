"""Planning reports over small tables worked out by hand."""

import datetime as dt

from tests.fixtures import frame
from wharfline.plans import planning

AS_OF = dt.date(2025, 1, 1)


def stock_and_plans(spark):
    position = {"partNumber": "P1", "locationIdentifier": "L1", "quantityUnits": "EA", "inventoryType": "ON_HAND", "quantity": 10}
    other = {**position, "partNumber": "P2", "quantity": -1}
    plan = lambda day, kind, n, part="P1": {
        "partNumber": part, "locationIdentifier": "L1", "quantityUnits": "EA", "startDate": dt.date(2025, 1, day), "planParentType": kind, "quantity": n
    }
    plans = [plan(2, "DEMAND", 15), plan(2, "DEMAND", 15), plan(2, "SUPPLY", 5), plan(3, "DEMAND", 3), plan(4, "DEMAND", 9), plan(5, "SUPPLY", 50), plan(6, "DEMAND", 3, None)]
    return frame(spark, "inventory", [position, position, other]), frame(spark, "supply_plan", plans)


def test_stock_runs_out_on_the_first_day_that_ends_below_zero(spark):
    got = {r.partNumber: tuple(r)[3:] for r in planning.stockout_projection(*stock_and_plans(spark), AS_OF).collect()}
    # Supply and demand of 2 January cancel out to 0; the repeated plan counts once.
    assert got == {"P1": (10, dt.date(2025, 1, 3), 3, -12), "P2": (-1, AS_OF, 1, -1), None: (0, dt.date(2025, 1, 6), 3, -3)}


def test_cover_is_stock_over_daily_demand(spark):
    got = {r.partNumber: tuple(r)[3:] for r in planning.inventory_days_of_cover(*stock_and_plans(spark), AS_OF, days=9).collect()}
    assert got == {"P1": (10, 27, 10 / 3), "P2": (-1, 0, None), None: (0, 3, 0.0)}


def test_the_part_that_crosses_a_share_still_belongs_to_the_class(spark):
    products = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), ("never",)], "partNumber string")
    lines = [(f"{part}{i}", 1, part) for part, n in {"a": 7, "b": 1, "c": 1, "d": 1, "gone": 5}.items() for i in range(n)]
    lines = spark.createDataFrame(lines + lines[:3], "orderIdentifier string, lineNumber int, partNumber string")
    got = [tuple(r) for r in planning.part_abc_classes(products, lines).orderBy("rank").collect()]
    assert got == [("a", 7, 1, 0.7, "A"), ("b", 1, 2, 0.8, "A"), ("c", 1, 3, 0.9, "B"), ("d", 1, 4, 1.0, "B"), ("never", 0, 5, 1.0, "C")]
    none = planning.part_abc_classes(products, lines.limit(0)).collect()
    assert {(r.cumulative_share, r.abc_class) for r in none} == {(None, "C")}
