"""Physical plans, approximate jobs within their error bounds, and the delay model's held-out accuracy."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from wharfline import jobs
from wharfline.plans import delay_model
from wharfline.plans.layers import Feeds
from wharfline.plans.silver import SILVER_BUILDERS, read_shipment_times
from wharfline.sources.layout import ship_date_range, write_partitioned_by_month
from wharfline.sources.warehouse import Warehouse


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_ship_date_reads_prune_month_partitions(spark, source):
    table = jobs.shipments_partitioned_by_month(spark, source)
    window = ship_date_range(table, dt.date(2024, 3, 1), dt.date(2024, 4, 15))
    assert re.search(r"PartitionFilters: \[[^]]*ship_month", plan_text(window))
    assert not re.search(r"PartitionFilters: \[[^]]*ship_month", plan_text(table))
    months = {r.ship_month for r in window.select("ship_month").distinct().collect()}
    assert months <= {"2024-03", "2024-04"} and months


def test_a_large_month_is_written_by_several_tasks(spark, source):
    shipments = SILVER_BUILDERS["shipment"](Feeds(spark, source)["shipment"]).where("year(actualShipDate) = 2024").repartition(8)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    try:
        table = write_partitioned_by_month(Warehouse(spark), shipments, "shipment_by_month_trial")
        files = table.select("ship_month", F.input_file_name().alias("file")).distinct().groupBy("ship_month").count()
        assert files.agg(F.max("count")).first()[0] > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")


def test_bucketed_facts_join_without_exchange(spark, source):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = jobs.facts_clustered_by_join_key(spark, source)
        joined.collect()
        text = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in text and "Exchange" not in text
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    "job", ["carrier_rolling_avg", "shipments_above_type_avg", "lead_time_by_category", "organization_entity_clusters"]
)
def test_no_python_udf_or_cartesian_product(spark, source, job):
    text = plan_text(getattr(jobs, job)(spark, source))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "CartesianProduct" not in text


def test_distinct_profile_within_five_percent(spark, source):
    approx = {(r.table_name, r.column_name): r.approx_distinct for r in jobs.column_distinct_profile(spark, source).collect()}
    feeds = Feeds(spark, source)
    shipments = feeds["shipment"]
    for c in ["shipmentIdentifier", "currentRegion", "weight", "manifest", "dateCreated"]:
        exact = shipments.select(F.count_distinct(c)).first()[0]
        assert abs(approx[("shipments", c)] - exact) <= 0.05 * exact


def test_delay_quantiles_are_observed_delays_of_near_rank(spark, source):
    q = {r.carrier: r for r in jobs.delay_quantiles_by_carrier(spark, source).collect()}
    times = read_shipment_times(Feeds(spark, source)["shipment"]).where(
        F.col("committedTimeOfArrival").isNotNull() & F.col("actualTimeOfArrival").isNotNull()
    )
    delays = times.select(
        "carrierOrganizationIdentifier",
        (F.timestamp_diff("MICROSECOND", "committedTimeOfArrival", "actualTimeOfArrival") / 3.6e9).alias("d"),
    ).toPandas()
    for carrier, g in delays.groupby("carrierOrganizationIdentifier"):
        values = sorted(g["d"])
        n = len(values)
        assert q[carrier].shipments == n
        for frac, got in [(0.5, q[carrier].p50_delay_hours), (0.9, q[carrier].p90_delay_hours), (0.99, q[carrier].p99_delay_hours)]:
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-9]
            assert ranks and min(abs(r - frac * n) for r in ranks) <= 0.01 * n + 1


def test_top_parts_are_exact_counts(spark, source):
    got = [(r.partNumber, r.line_count) for r in jobs.top_parts_on_order_lines(spark, source).collect()]
    lines = Feeds(spark, source)["order_product"].where(F.col("partNumber").isNotNull())
    exact = lines.groupBy("partNumber").count().orderBy(F.col("count").desc(), "partNumber").limit(20).collect()
    assert got == [(r.partNumber, r["count"]) for r in exact]


def test_delay_model_beats_the_global_mean_on_held_out_shipments(spark, data_dir):
    """Group means minimize squared error, so the model is judged by held-out RMSE.

    Carrier effects are small against the spread of delays, so this uses the largest feeds.
    """
    source = os.path.join(data_dir, "sf0.1")
    delivered = delay_model.delivered_delays(read_shipment_times(Feeds(spark, source)["shipment"]))
    held_out = F.abs(F.xxhash64("shipmentIdentifier")) % 5 == 0
    train, test = delivered.where(~held_out), delivered.where(held_out)
    model = delay_model.fit(train)
    scored = model.predict(test)
    mse = scored.select(F.avg((F.col("predicted_delay_hours") - F.col("delay_hours")) ** 2)).first()[0]
    baseline = test.select(F.avg((F.lit(model.global_mean) - F.col("delay_hours")) ** 2)).first()[0]
    assert mse < baseline
