"""Published keys go on naming the same record, whichever table is built next, and deliveries only add to them."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tests.fixtures import frame, jan, star_feeds
from wharfline import jobs
from wharfline.operators.keys import number_rows
from wharfline.plans import gold
from wharfline.plans.deliveries import DELIVERED, changed_rows, load_delivery, publish_first
from wharfline.plans.gold import SHIPMENT_DATE_ROLES, Star
from wharfline.plans.layers import publish_gold, published_star
from wharfline.plans.silver import SILVER_BUILDERS, silver_tables
from wharfline.schemas import FEED_FILES, GOLD_FOREIGN_KEYS, GOLD_KEYS
from wharfline.sources.warehouse import Warehouse


@pytest.fixture()
def wh(spark):
    for row in spark.sql("SHOW TABLES IN gold").collect() if spark.catalog.databaseExists("gold") else []:
        spark.sql(f"DROP TABLE gold.{row.tableName}")
    return Warehouse(spark)


def named(tables: dict, fact: str) -> list:
    """A fact's rows with the record that each key names in place of the key."""
    rows = tables[fact].drop(GOLD_KEYS[fact][0]) if fact in GOLD_KEYS else tables[fact]
    for column, dim in GOLD_FOREIGN_KEYS[fact].items():
        key, natural = GOLD_KEYS[dim]
        names = tables[dim].select(F.col(key).alias("__key"), F.col(natural).cast("string").alias("__name"))
        rows = rows.join(names, F.col(column) == F.col("__key"), "left").drop("__key", column).withColumnRenamed("__name", column)
    return sorted(rows.select(sorted(rows.columns)).collect(), key=str)


def published(wh, *names):
    return {name: wh.table("gold", name) for name in names}


EXTENDED = ("dim_product", "dim_organization", "dim_location", "dim_date_full", "fact_shipment_measures", "fact_supply_plan_cycles")


def test_extended_facts_follow_calendar_and_organizations(spark, wh):
    feeds = star_feeds(spark)

    def publish(feeds, *tables):
        publish_gold(wh, published_star(wh, silver_tables(feeds), feeds), tables)

    publish(feeds, "fact_shipment_measures")
    before = named(published(wh, *EXTENDED[1:5]), "fact_shipment_measures")
    days = {r.fullDate: r.dateKey for r in wh.table("gold", "dim_date_full").collect()}
    # An earlier plan lengthens the calendar at its start.
    plan = {"partNumber": "P1", "locationIdentifier": "L1", "startDate": dt.date(2024, 12, 1)}
    publish(feeds | {"supply_plan": feeds["supply_plan"].unionByName(frame(spark, "supply_plan", [plan]))}, "fact_supply_plan_cycles")
    assert named(published(wh, *EXTENDED[1:5]), "fact_shipment_measures") == before
    now = {r.fullDate: r.dateKey for r in wh.table("gold", "dim_date_full").collect()}
    assert {day: now[day] for day in days} == days and len(now) > len(days) and sorted(now.values()) == list(range(1, len(now) + 1))
    # Once an organization is gone the others are numbered anew, and the shipments' keys follow.
    publish(feeds | {"organization": feeds["organization"].where("organizationIdentifier != 'V1'")}, "dim_organization")
    after = named(published(wh, *EXTENDED[1:5]), "fact_shipment_measures")
    assert [r.vendorOrgKey for r in after] == [None if r.vendorOrgKey == "V1" else r.vendorOrgKey for r in before]
    assert {r.carrierOrgKey for r in after} == {"C1"} and len(SHIPMENT_DATE_ROLES) == 8


def test_rolling_average_names_the_published_carrier(spark, wh, tmp_path):
    feeds = star_feeds(spark)
    for name, rows in feeds.items():
        rows.write.parquet(f"{tmp_path}/{FEED_FILES[name]}.parquet")
    jobs.dim_organization(spark, str(tmp_path))
    frame(spark, "organization", [{"organizationIdentifier": "A1"}]).write.mode("append").parquet(f"{tmp_path}/organizations.parquet")
    keys = {r.carrierOrgKey for r in jobs.carrier_rolling_avg(spark, str(tmp_path), "C1").collect()}
    assert keys == {r.organizationKey for r in wh.table("gold", "dim_organization").where("organizationIdentifier = 'C1'").collect()}


def test_new_records_are_numbered_without_the_texts_their_keys_stand_for(spark, wh, monkeypatch):
    feeds, numbered = star_feeds(spark), []
    earlier = feeds | {"shipment": feeds["shipment"].where("shipmentIdentifier in ('X2', 'X4')")}
    publish_gold(wh, published_star(wh, silver_tables(earlier), earlier), ["fact_shipment_measures"])
    monkeypatch.setattr(gold, "number_rows", lambda rows, *args, **more: numbered.append(rows.columns) or number_rows(rows, *args, **more))
    publish_gold(wh, published_star(wh, silver_tables(feeds), feeds), ["fact_shipment_measures"])
    shuffled = next(columns for columns in numbered if "shipmentIdentifier" in columns)
    assert "carrierOrgKey" in shuffled and not {"carrierOrganizationIdentifier", *SHIPMENT_DATE_ROLES} & set(shuffled)


def silver(feeds):
    return {feed: SILVER_BUILDERS[feed](feeds[feed]) for feed in DELIVERED}


STAR = ("dim_organization", "dim_location", "dim_date", "fact_order", "dim_shipment")


def keys(wh):
    return {(t, r[1]): r[0] for t in STAR for r in wh.table("gold", t).select(*GOLD_KEYS[t]).collect()}


def assert_equals_full_build(wh, feeds):
    full = Star(silver_tables(feeds)).tables()
    for fact in ("fact_order", "dim_shipment"):
        assert named(published(wh, *STAR), fact) == named(full, fact)
    for dim in STAR[:3]:
        rows = lambda table: sorted(table.drop(GOLD_KEYS[dim][0]).collect(), key=str)
        assert rows(wh.table("gold", dim)) == rows(full[dim])


def test_later_deliveries(spark, wh):
    feeds = star_feeds(spark)
    first = feeds | {
        "order": feeds["order"].where("orderIdentifier in ('X1', 'X3')"),
        "shipment": feeds["shipment"].where("shipmentIdentifier in ('X2', 'X4', 'X8')"),
        "organization": feeds["organization"].where("organizationIdentifier != 'V3'"),
    }
    publish_first(wh, silver(first))
    assert_equals_full_build(wh, first)
    before = keys(wh)

    # Shipment X4 was here before its vendor V3 and before an order of its day.
    assert load_delivery(wh, silver(feeds)) == {"organization": 1, "location": 0, "order": 5, "shipment": 5}
    assert_equals_full_build(wh, feeds)
    after = keys(wh)
    assert {record: after[record] for record in before} == before
    for table in STAR:
        assert sorted(n for (t, _), n in after.items() if t == table) == list(range(1, sum(t == table for t, _ in after) + 1))

    # The same again changes nothing, not even where the tables are stored.
    places = [wh.location("gold", t) for t in STAR]
    assert not any(load_delivery(wh, silver(feeds)).values())
    assert [wh.location("gold", t) for t in STAR] == places

    # One corrected order, alone in its delivery; no other order has its old day.
    fixed = feeds["order"].withColumn("createdDate", F.when(F.col("orderIdentifier") == "X4", F.lit(jan(12))).otherwise(F.col("createdDate")))
    corrected = SILVER_BUILDERS["order"](fixed.where("orderIdentifier = 'X4'"))
    assert load_delivery(wh, {"order": corrected}) == {"order": 1}
    assert_equals_full_build(wh, feeds | {"order": fixed})
    assert {r: n for r, n in keys(wh).items() if r[0] != "dim_date"} == {r: n for r, n in after.items() if r[0] != "dim_date"}


def test_gold_holds_the_silver_rows_published_with_it(spark, wh):
    rows = silver(star_feeds(spark))
    # Each reading of these made-up orders gives another status.
    status = F.udf(lambda: uuid.uuid4().hex).asNondeterministic()
    publish_first(wh, rows | {"order": rows["order"].withColumn("orderType", status())})
    kept = [sorted(tuple(r) for r in t.select("orderIdentifier", "orderType").collect()) for t in (wh.table("silver", "order"), wh.table("gold", "fact_order"))]
    assert kept[0] == kept[1]


def test_changed_rows_tell_which_value_is_missing(spark):
    stored = spark.createDataFrame([(1, "x", None), (2, "x", None), (3, None, None), (4, "x", "y")], "id int, a string, b string")
    delivered = spark.createDataFrame([(1, "x", None), (2, None, "x"), (3, None, None), (4, "y", "x"), (5, None, None)], "id int, a string, b string")
    assert sorted(r.id for r in changed_rows(stored, delivered, "id").collect()) == [2, 4, 5]
