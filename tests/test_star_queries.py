"""The star schema and its four published queries on a worked example."""

import datetime as dt

import pytest

from tests.fixtures import star_feeds
from wharfline.plans.gold import Star, validate_gold
from wharfline.plans.silver import silver_tables


@pytest.fixture(scope="module")
def star(spark):
    return Star(silver_tables(star_feeds(spark)))


def test_date_dimension_holds_order_days_with_sunday_zero(star):
    rows = star.dim_date.orderBy("fullDate").collect()
    assert [r.fullDate.day for r in rows] == [5, 6, 7, 8, 9]
    assert [r.dayOfWeek for r in rows] == [0, 1, 2, 3, 4]
    assert [r.dateKey for r in rows] == [1, 2, 3, 4, 5]


def test_recoded_ship_to_never_matches_a_location(star):
    orders = {r.orderIdentifier: r for r in star.fact_order.collect()}
    assert len(orders) == 7
    assert all(r.shipToLocKey is None for r in orders.values())
    silver = {r.orderIdentifier: r.shipToLocationIdentifier for r in star.silver["order"].collect()}
    assert silver["X1"] == "London Track 1" and silver["X2"] == "London Track 2" and silver["X3"] == "Unknown"


def test_missing_arrival_is_epoch_with_no_date_key(star):
    shipments = star.dim_shipment.collect()
    assert all(r.actualArrivalKey is None for r in shipments)
    regions = {r.shipmentIdentifier: r.currentRegion for r in shipments}
    assert regions["X6"] == "Unknown"
    arrivals = {r.actualTimeOfArrival for r in star.silver["shipment"].collect()}
    assert arrivals == {dt.datetime(1970, 1, 1)}


def test_product_defaults_keep_the_published_spelling(star):
    p = star.silver["product"].first()
    assert (p.brandCode, p.familyCode, p.lineCode) == ("Unknown", "Unkown", "Unknown")


def test_gold_checks_pass_and_count_null_keys(star):
    report = validate_gold(star.tables())
    assert report["dim_date"]["row_count"] == 5
    assert report["fact_order"]["null_keys"] == 7
