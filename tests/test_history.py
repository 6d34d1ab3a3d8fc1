"""Type 2 history and as-of lookups on made-up carrier changes."""

import datetime as dt
import random

from tests.fixtures import frame
from wharfline.plans.history import organization_history, publish_history, shipment_carrier_as_of, update_history
from wharfline.sources.warehouse import Warehouse


def _changes(spark, rows):
    return spark.createDataFrame(
        rows, "organizationIdentifier string, orgType string, name string, locationIdentifier string, changeDate date, receivedAt timestamp_ntz"
    )


def test_rename_and_replay_give_two_versions(spark):
    orgs = frame(spark, "organization", [{"organizationIdentifier": "C1", "orgType": "CARRIER", "name": "Swift", "locationIdentifier": "L1"}])
    t = dt.datetime(2025, 3, 1)
    rename = ("C1", "CARRIER", "Swift Freight", "L1", dt.date(2025, 2, 1), t)
    replay_same = ("C1", "CARRIER", "Swift Freight", "L1", dt.date(2025, 4, 1), t)
    history = organization_history(orgs, _changes(spark, [rename, rename, replay_same]))
    rows = history.orderBy("effectiveDate").collect()
    assert [(r.name, r.effectiveDate, r.endDate, r.isCurrent) for r in rows] == [
        ("Swift", dt.date(2021, 1, 1), dt.date(2025, 2, 1), False),
        ("Swift Freight", dt.date(2025, 2, 1), None, True),
    ]
    shipments = frame(
        spark,
        "shipment",
        [
            {"shipmentIdentifier": "S1", "carrierOrganizationIdentifier": "C1", "dateCreated": "2025-02-01 08:00:00"},
            {"shipmentIdentifier": "S2", "carrierOrganizationIdentifier": "C1", "dateCreated": "2025-01-31"},
            {"shipmentIdentifier": "S3", "carrierOrganizationIdentifier": "C9", "dateCreated": "2025-01-31"},
            {"shipmentIdentifier": "S4", "carrierOrganizationIdentifier": None, "dateCreated": None},
        ],
    )
    got = {r.shipmentIdentifier: (r.carrier_name, r.version_effective_date) for r in shipment_carrier_as_of(shipments, history).collect()}
    assert got == {
        "S1": ("Swift Freight", dt.date(2025, 2, 1)),
        "S2": ("Swift", dt.date(2021, 1, 1)),
        "S3": (None, None),
        "S4": (None, None),
    }


def test_latest_received_change_of_a_day_wins_and_unknown_ids_start_at_change(spark):
    orgs = frame(spark, "organization", [{"organizationIdentifier": "V1", "name": "A"}])
    rows = [
        ("V1", None, "B", None, dt.date(2024, 1, 1), dt.datetime(2024, 1, 2)),
        ("V1", None, "C", None, dt.date(2024, 1, 1), dt.datetime(2024, 1, 5)),
        ("V7", None, "N", None, dt.date(2024, 6, 1), dt.datetime(2024, 6, 1)),
    ]
    got = organization_history(orgs, _changes(spark, rows)).orderBy("organizationIdentifier", "effectiveDate").collect()
    assert [(r.organizationIdentifier, r.name, r.effectiveDate) for r in got] == [
        ("V1", "A", dt.date(2021, 1, 1)),
        ("V1", "C", dt.date(2024, 1, 1)),
        ("V7", "N", dt.date(2024, 6, 1)),
    ]
    assert sorted(r.organizationKey for r in got) == [1, 2, 3]


def _versions(history):
    return {(r.organizationIdentifier, r.effectiveDate): (r.orgType, r.locationIdentifier, r.name, r.endDate, r.isCurrent) for r in history.collect()}


def test_batches_in_any_order_end_in_the_full_history(spark):
    """Late, corrected, repeated and tied changes, applied in batches, against one build from all of them."""
    rng = random.Random(3)
    orgs = frame(spark, "organization", [{"organizationIdentifier": f"V{i}", "name": "A"} for i in range(4)])
    rows = [
        (f"V{rng.randint(0, 5)}", None, rng.choice("ABC"), rng.choice([None, "L1"]), dt.date(2024, 1, rng.randint(1, 9)), dt.datetime(2024, 2, rng.randint(1, 5)))
        for _ in range(60)
    ]
    wh = Warehouse(spark)
    want = _versions(organization_history(orgs, _changes(spark, rows)))
    for _ in range(2):
        rng.shuffle(rows)
        publish_history(wh, orgs, _changes(spark, rows[:20]))
        for batch in (rows[20:35], rows[30:60]):
            before = {r.organizationKey: r for r in wh.table("gold", "dim_organization_history").collect()}
            old = _versions(wh.table("gold", "dim_organization_history"))
            report = {(r.organizationIdentifier, r.effectiveDate): r for r in update_history(wh, _changes(spark, batch)).collect()}
            new = _versions(wh.table("gold", "dim_organization_history"))
            actions = {v: "added" if v not in old else "removed" if v not in new else "changed" for v in {*old, *new} if old.get(v) != new.get(v)}
            assert {version: r.action for version, r in report.items()} == actions
            after = {r.organizationKey: r for r in wh.table("gold", "dim_organization_history").collect()}
            assert len(after) == len(new)
            kept = [r for r in before.values() if (r.organizationIdentifier, r.effectiveDate) in new]
            assert all(after[r.organizationKey].effectiveDate == r.effectiveDate for r in kept)
        assert new == want
        place = wh.location("gold", "dim_organization_history")
        assert update_history(wh, _changes(spark, rows)).count() == 0 and wh.location("gold", "dim_organization_history") == place


def test_a_late_change_brings_an_earlier_value_back(spark):
    orgs = frame(spark, "organization", [{"organizationIdentifier": "V1", "name": "A"}])
    change = lambda name, day: ("V1", None, name, None, dt.date(2024, 1, day), dt.datetime(2024, 2, 1))
    wh = Warehouse(spark)
    publish_history(wh, orgs, _changes(spark, [change("A", 9)]))
    update_history(wh, _changes(spark, [change("C", 5)]))
    rows = wh.table("gold", "dim_organization_history").orderBy("effectiveDate").collect()
    assert [(r.name, r.effectiveDate.day) for r in rows] == [("A", 1), ("C", 5), ("A", 9)]
