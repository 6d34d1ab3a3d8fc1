"""Runnable jobs: each takes a Spark session and the directory holding the raw feeds.

Every job reads the feeds it needs (Parquet, one table per feed), runs its
DataFrame plan and returns the result as a DataFrame without collecting it.
Jobs that the warehouse publishes (layers, snapshots, history) write their
tables through ``Warehouse`` into the session's warehouse location first and
return what was published.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from wharfline.plans import analytics, audits, clusters, conformed, delay_model, gold, history, layers, operations, planning, repairs, star_reports
from wharfline.plans.gold import Star
from wharfline.plans.layers import Feeds
from wharfline.plans.silver import SILVER_BUILDERS, read_shipment_times
from wharfline.schemas import BRONZE_TABLES, FEED_FILES
from wharfline.sources import layout
from wharfline.sources.warehouse import Warehouse
from wharfline.streaming import shipments as streams


def _silver(feeds: Feeds) -> dict[str, DataFrame]:
    return {n: SILVER_BUILDERS[n](feeds[n]) for n in BRONZE_TABLES}


def star_from_feeds(spark: SparkSession, source_dir: str) -> Star:
    """The star schema of the feeds for querying: dimensions numbered, facts joined but not numbered."""
    feeds = Feeds(spark, source_dir)
    return Star(_silver(feeds), number_facts=False)


# -- layer builds ------------------------------------------------------------------------------


def warehouse_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.full_refresh(spark, source_dir)


def bronze_layer_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.load_bronze_layer(spark, source_dir)


def silver_layer_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.build_silver_layer(spark, source_dir)


def gold_layer_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.build_gold_layer(spark, source_dir)


def _bronze_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    wh = Warehouse(spark)
    build = wh.build()
    layers.stage_bronze(build, Feeds(spark, source_dir).bronze(), [name])
    build.publish()
    return wh.table("bronze", name)


def bronze_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _bronze_table(spark, source_dir, "product")


def bronze_organization(spark: SparkSession, source_dir: str) -> DataFrame:
    return _bronze_table(spark, source_dir, "organization")


def bronze_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return _bronze_table(spark, source_dir, "location")


def bronze_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return _bronze_table(spark, source_dir, "inventory")


def bronze_supply_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return _bronze_table(spark, source_dir, "supply_plan")


def bronze_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return _bronze_table(spark, source_dir, "order")


def bronze_shipment(spark: SparkSession, source_dir: str) -> DataFrame:
    return _bronze_table(spark, source_dir, "shipment")


def _silver_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    wh = Warehouse(spark)
    build = wh.build()
    layers.stage_silver(build, Feeds(spark, source_dir).bronze(), [name])
    build.publish()
    return wh.table("silver", name)


def silver_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver_table(spark, source_dir, "product")


def silver_organization(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver_table(spark, source_dir, "organization")


def silver_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver_table(spark, source_dir, "location")


def silver_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver_table(spark, source_dir, "inventory")


def silver_supply_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver_table(spark, source_dir, "supply_plan")


def silver_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver_table(spark, source_dir, "order")


def silver_shipment(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver_table(spark, source_dir, "shipment")


def _gold_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    wh = Warehouse(spark)
    build = wh.build()
    silver = _silver(Feeds(spark, source_dir))
    layers.stage_gold(build, silver, [name])
    build.publish()
    return wh.table("gold", name)


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold_table(spark, source_dir, "dim_product")


def dim_organization(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold_table(spark, source_dir, "dim_organization")


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold_table(spark, source_dir, "dim_location")


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold_table(spark, source_dir, "dim_date")


def dim_supply_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold_table(spark, source_dir, "dim_supply_plan")


def dim_shipment(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold_table(spark, source_dir, "dim_shipment")


def fact_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold_table(spark, source_dir, "fact_order")


def fact_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold_table(spark, source_dir, "fact_inventory")


# -- the published queries ---------------------------------------------------------------------


def planned_quantity_by_location(
    spark: SparkSession, source_dir: str, start_date=dt.date(2025, 1, 1), end_date=dt.date(2025, 1, 31)
) -> DataFrame:
    return analytics.planned_quantity_by_location(star_from_feeds(spark, source_dir), start_date, end_date)


def planned_quantity_sql_function(
    spark: SparkSession, source_dir: str, start_date="2025-01-01", end_date="2025-01-31"
) -> DataFrame:
    """Create ``get_total_planned_quantity`` over published tables and return one call of it."""
    layers.current_silver(spark, source_dir, "supply_plan")
    layers.current_gold(spark, source_dir, ["dim_date", "dim_location"])
    analytics.create_planned_quantity_function(spark)
    return spark.sql(
        "SELECT * FROM get_total_planned_quantity(DATE(:start_date), DATE(:end_date))",
        args={"start_date": str(start_date), "end_date": str(end_date)},
    )


def top_vendors_by_region(spark: SparkSession, source_dir: str, region: str = "Europe") -> DataFrame:
    return analytics.top_vendors_by_region(star_from_feeds(spark, source_dir), region)


def shipments_above_type_avg(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.shipments_above_type_avg(star_from_feeds(spark, source_dir))


def carrier_rolling_avg(spark: SparkSession, source_dir: str, carrier: str = "CARR-001") -> DataFrame:
    star = star_from_feeds(spark, source_dir)
    star.dim_organization = layers.current_gold(spark, source_dir, ["dim_organization"])["dim_organization"]
    return analytics.carrier_rolling_avg(star, carrier)


# -- the design's further questions ------------------------------------------------------------


def shipments_above_avg_weight(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.shipments_above_avg_weight(Feeds(spark, source_dir)["shipment"])


def carrier_rolling_avg_weight(spark: SparkSession, source_dir: str, carrier: str = "CARR-001") -> DataFrame:
    return analytics.carrier_rolling_avg_weight(Feeds(spark, source_dir)["shipment"], carrier)


def shipping_delay_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.shipping_delay_by_region(read_shipment_times(Feeds(spark, source_dir)["shipment"]))


def lead_time_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = Feeds(spark, source_dir)
    return analytics.lead_time_by_category(
        feeds["order"], read_shipment_times(feeds["shipment"]), feeds["order_product"], feeds["product"]
    )


def planned_volume_by_cycle(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.planned_volume_by_cycle(Feeds(spark, source_dir)["supply_plan"])


def carrier_on_time_rate(
    spark: SparkSession, source_dir: str, as_of=dt.date(2025, 7, 1), months: int = 6
) -> DataFrame:
    return analytics.carrier_on_time_rate(read_shipment_times(Feeds(spark, source_dir)["shipment"]), as_of, months)


# -- extended star ------------------------------------------------------------------------------


def _published(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Publish a table of the extended star together with the dimensions that its keys name."""
    wh, feeds = Warehouse(spark), Feeds(spark, source_dir)
    layers.publish_gold(wh, layers.published_star(wh, _silver(feeds), feeds), [name])
    return wh.table("gold", name)


def dim_date_full(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published(spark, source_dir, "dim_date_full")


def fact_shipment_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published(spark, source_dir, "fact_shipment_measures")


def fact_supply_plan_cycles(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published(spark, source_dir, "fact_supply_plan_cycles")


def fact_shipment_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the parts that shipments list."""
    return _published(spark, source_dir, "fact_shipment_line")


# -- reports over the published star -------------------------------------------------------------


def shipment_reporting_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    star = layers.current_gold(spark, source_dir, star_reports.MART_TABLES)
    return Warehouse(spark).publish_one("gold", "shipment_reporting_mart", star_reports.shipment_mart(star))


def site_workload_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_reports.site_workload(layers.current_gold(spark, source_dir, star_reports.WORKLOAD_TABLES))


def gold_constraint_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the values that break a constraint, and return the count for each constraint."""
    values = star_reports.constrained_values(layers.current_gold(spark, source_dir))
    wh = Warehouse(spark)
    wh.publish_one("gold", "constraint_violations", values.where("violations > 0").drop("checked"))
    return star_reports.constraint_report(values)


def conformed_star_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the star of repaired feeds and return its shipments, read back through their keys."""
    return conformed.conformed_shipments(conformed.publish_conformed_star(Warehouse(spark), Feeds(spark, source_dir).bronze()))


def gold_layer_build_reference(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a gold build must come to, from the feeds alone."""
    return audits.expected_gold_rows(Feeds(spark, source_dir).bronze())


# -- history -------------------------------------------------------------------------------------


HISTORY_FEEDS = ("organization", "organization_change")


def organization_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = Feeds(spark, source_dir)
    return history.publish_history(Warehouse(spark), *[feeds[f] for f in HISTORY_FEEDS], feeds.state(HISTORY_FEEDS))


def shipment_carrier_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up the stored history; it is built first if it is missing or comes from other or older feeds."""
    wh, feeds = Warehouse(spark), Feeds(spark, source_dir)
    if wh.is_built_from(*history.HISTORY_TABLE, feeds.state(HISTORY_FEEDS)):
        versions = wh.table(*history.HISTORY_TABLE)
    else:
        versions = organization_history_scd2(spark, source_dir)
    return history.shipment_carrier_as_of(feeds["shipment"], versions)


# -- audits --------------------------------------------------------------------------------------


def _input_tables(feeds: Feeds) -> dict[str, DataFrame]:
    return {FEED_FILES[f]: feeds[f] for f in FEED_FILES}


def primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.primary_key_violations(_input_tables(Feeds(spark, source_dir)))


def standardized_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.standardized_key_collisions(_input_tables(Feeds(spark, source_dir)))


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.null_profile(_input_tables(Feeds(spark, source_dir)))


def column_distinct_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.column_distinct_profile(_input_tables(Feeds(spark, source_dir)))


def foreign_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.foreign_key_violations(_input_tables(Feeds(spark, source_dir)))


def identifier_standardization_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.identifier_standardization_report(_input_tables(Feeds(spark, source_dir)))


def inventory_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = Feeds(spark, source_dir)
    return audits.inventory_orphans(feeds["inventory"], feeds["product"], feeds["location"])


def feed_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.feed_reconciliation(_input_tables(Feeds(spark, source_dir)))


def date_key_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = Feeds(spark, source_dir)
    return audits.date_key_coverage(feeds["supply_plan"], feeds["shipment"], feeds["order"])


def shipment_status_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.shipment_status_consistency(Feeds(spark, source_dir)["shipment"])


def vendor_namesakes(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.vendor_namesakes(Feeds(spark, source_dir)["organization"])


# -- repairs -------------------------------------------------------------------------------------


def inventory_distinct_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return repairs.distinct_rows(Feeds(spark, source_dir)["inventory"])


def supply_plan_distinct_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return repairs.distinct_rows(Feeds(spark, source_dir)["supply_plan"])


def location_city_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish a new silver location snapshot with missing cities as 'Unknown'."""
    fixed = repairs.location_city_fill(SILVER_BUILDERS["location"](Feeds(spark, source_dir)["location"]))
    return Warehouse(spark).publish_one("silver", "location", fixed)


def inventory_quantity_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return repairs.inventory_quantity_clean(Feeds(spark, source_dir)["inventory"])


def organization_text_cleanup(spark: SparkSession, source_dir: str) -> DataFrame:
    return repairs.organization_text_cleanup(Feeds(spark, source_dir)["organization"])


def shipment_weight_impute(spark: SparkSession, source_dir: str) -> DataFrame:
    return repairs.shipment_weight_impute(Feeds(spark, source_dir)["shipment"])


def shipment_mode_impute(spark: SparkSession, source_dir: str) -> DataFrame:
    return repairs.shipment_mode_impute(Feeds(spark, source_dir)["shipment"])


def location_region_enrich(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = Feeds(spark, source_dir)
    return repairs.location_region_enrich(feeds["location"], feeds["shipment"])


def organization_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    return repairs.organization_dedupe(Feeds(spark, source_dir)["organization"])


def organization_entity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return clusters.organization_entity_clusters(Feeds(spark, source_dir)["organization"])


# -- operations ----------------------------------------------------------------------------------


def _times(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_shipment_times(Feeds(spark, source_dir)["shipment"])


def carrier_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.carrier_scorecard(_times(spark, source_dir))


def inventory_health_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.inventory_health_by_location(Feeds(spark, source_dir)["inventory"])


def plan_vs_inventory(spark: SparkSession, source_dir: str, as_of=dt.date(2025, 7, 1)) -> DataFrame:
    feeds = Feeds(spark, source_dir)
    return operations.plan_vs_inventory(feeds["supply_plan"], feeds["inventory"], as_of)


def order_fulfillment_by_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.order_fulfillment_by_vendor(Feeds(spark, source_dir)["order"])


def lane_transit_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.lane_transit_summary(_times(spark, source_dir))


def monthly_shipment_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.monthly_shipment_volume(_times(spark, source_dir))


def predicted_arrival_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.predicted_arrival_accuracy(_times(spark, source_dir))


def ship_date_adherence_by_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = Feeds(spark, source_dir)
    return operations.ship_date_adherence_by_vendor(feeds["order"], read_shipment_times(feeds["shipment"]))


def order_value_by_month_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.order_value_by_month_currency(Feeds(spark, source_dir)["order"])


def delay_quantiles_by_carrier(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.delay_quantiles_by_carrier(_times(spark, source_dir))


def top_parts_on_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.top_parts_on_order_lines(Feeds(spark, source_dir)["order_product"])


def carrier_lane_delay_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.carrier_lane_delay_trend(_times(spark, source_dir))


# -- planning ------------------------------------------------------------------------------------


def inventory_days_of_cover(spark: SparkSession, source_dir: str, as_of=dt.date(2025, 7, 1)) -> DataFrame:
    feeds = Feeds(spark, source_dir)
    return planning.inventory_days_of_cover(feeds["inventory"], feeds["supply_plan"], as_of)


def stockout_projection(spark: SparkSession, source_dir: str, as_of=dt.date(2025, 7, 1)) -> DataFrame:
    feeds = Feeds(spark, source_dir)
    return planning.stockout_projection(feeds["inventory"], feeds["supply_plan"], as_of)


def part_vendor_dependence(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = Feeds(spark, source_dir)
    return planning.part_vendor_dependence(feeds["order_product"], feeds["order"])


def part_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = Feeds(spark, source_dir)
    return planning.part_abc_classes(feeds["product"], feeds["order_product"])


# -- layouts -------------------------------------------------------------------------------------


def shipments_partitioned_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    silver = SILVER_BUILDERS["shipment"](Feeds(spark, source_dir)["shipment"])
    return layout.write_partitioned_by_month(Warehouse(spark), silver)


def facts_clustered_by_join_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store orders and shipments bucketed on their shared identifier and join them shuffle-free."""
    silver = _silver(Feeds(spark, source_dir))
    tables = {"order_by_identifier": (silver["order"], "orderIdentifier"), "shipment_by_identifier": (silver["shipment"], "shipmentIdentifier")}
    orders, shipments = layout.write_clustered(Warehouse(spark), "gold", tables)
    return layout.clustered_order_shipment_join(orders, shipments)


def overdue_shipments(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    feeds = Feeds(spark, source_dir)
    return operations.overdue_shipments(read_shipment_times(feeds["shipment"]), feeds["order"], feeds["order_product"], as_of)


# -- streams -------------------------------------------------------------------------------------


def _stream_root(spark: SparkSession, name: str, source_dir: str) -> str:
    """A stream's folder in the warehouse, one per source directory (its progress is per source)."""
    tag = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
    return f"{Warehouse(spark).root}/streams/{name}-{tag}"


def _shipment_files(source_dir: str) -> str:
    """The shipment feed as one file, several, or a folder of files."""
    return f"{source_dir}/{FEED_FILES['shipment']}*"


def shipment_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest new shipment files, add their shipments to the silver table, and return all that this stream has ingested."""
    root, wh = _stream_root(spark, "shipment_ingest", source_dir), Warehouse(spark)
    streams.ingest_shipments(spark, _shipment_files(source_dir), f"{root}/table", f"{root}/quarantine", f"{root}/checkpoint", pattern="*")
    ingested = streams.read_ingested(spark, f"{root}/table")
    new = ingested
    if wh.exists("silver", "shipment"):
        stored = wh.table("silver", "shipment").select(ingested.columns)
        new = stored.unionByName(ingested.join(stored, "shipmentIdentifier", "left_anti"))
    wh.publish_one("silver", "shipment", new)
    return ingested


def carrier_on_time_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    root = _stream_root(spark, "carrier_on_time", source_dir)
    streams.carrier_on_time_counts(spark, _shipment_files(source_dir), f"{root}/table", f"{root}/checkpoint", pattern="*")
    return streams.read_on_time(spark, f"{root}/table")


# -- prediction ----------------------------------------------------------------------------------


def arrival_delay_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return delay_model.arrival_delay_forecast(_times(spark, source_dir))
