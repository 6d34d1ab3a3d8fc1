"""Operational reports on carriers, lanes, vendors, stock and plans.

All reports are grouped aggregations: Spark computes partial aggregates on the
map side, so a carrier or vendor with a large share of the rows costs one
partial row per task, not a skewed task.  Month-over-month changes are
computed with an equi-join against the previous month's totals instead of a
window over a whole mode or unit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wharfline.functions.cleaning import month_text, standard_key, weight_in_kg

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def hours_between(start: str, end: str):
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(MICROS_PER_HOUR)


def days_between(start: str, end: str):
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(MICROS_PER_DAY)


def carrier_scorecard(shipment_times: DataFrame) -> DataFrame:
    """Per carrier: shipments, deliveries, on-time arrivals, mean delay in days and kilograms moved."""
    s = shipment_times.where(F.col("carrierOrganizationIdentifier").isNotNull())
    delivered = F.col("actualTimeOfArrival").isNotNull()
    committed = F.col("committedTimeOfArrival").isNotNull()
    delay = F.greatest(
        F.datediff(F.col("actualTimeOfArrival").cast("date"), F.col("committedTimeOfArrival").cast("date")), F.lit(0)
    )
    return s.groupBy(F.col("carrierOrganizationIdentifier").alias("carrier")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(delivered).alias("delivered"),
        F.count_if(delivered & committed & (F.col("actualTimeOfArrival") <= F.col("committedTimeOfArrival"))).alias("on_time"),
        F.avg(F.when(delivered & committed, delay)).alias("avg_delay_days"),
        F.sum(weight_in_kg("weight", "weightUnits")).alias("weight_kg"),
    )


def inventory_health_by_location(inventory: DataFrame) -> DataFrame:
    """Per location over distinct stock rows: below reorder level, low cover, excess, negative."""
    rows = inventory.distinct()
    return rows.groupBy("locationIdentifier").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_if(F.col("quantity") < F.col("reorderLevel")).alias("below_reorder"),
        F.count_if(F.col("daysOfSupply") < F.col("daysOfSupplyLowerThreshold")).alias("low_cover"),
        F.count_if(F.col("quantity") > F.col("quantityUpperThreshold")).alias("excess"),
        F.count_if(F.col("quantity") < 0).alias("negative"),
    )


def plan_vs_inventory(supply_plan: DataFrame, inventory: DataFrame, as_of=dt.date(2025, 7, 1), days: int = 90) -> DataFrame:
    """Planned quantity starting in [as_of, as_of + days) against on-hand stock, per part, site, unit."""
    keys = ["partNumber", "locationIdentifier", "quantityUnits"]
    start = F.lit(as_of)
    planned = (
        supply_plan.where((F.col("startDate") >= start) & (F.col("startDate") < F.date_add(start, days)))
        .groupBy(*keys)
        .agg(F.sum("quantity").cast("long").alias("planned_quantity"))
    )
    on_hand = (
        inventory.distinct()
        .where(F.col("inventoryType") == F.lit("ON_HAND"))
        .groupBy(*[F.col(k).alias(f"__{k}") for k in keys])
        .agg(F.sum("quantity").cast("long").alias("on_hand_quantity"))
    )
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__{k}"))
        cond = c if cond is None else cond & c
    joined = planned.withColumn("__p", F.lit(1)).join(on_hand, cond, "full")
    in_plan = F.col("__p").isNotNull()
    return joined.select(
        *[F.when(in_plan, F.col(k)).otherwise(F.col(f"__{k}")).alias(k) for k in keys],
        "planned_quantity",
        "on_hand_quantity",
    )


def order_fulfillment_by_vendor(order: DataFrame) -> DataFrame:
    """Per standardized vendor: orders, ordered and shipped quantity and fill rate."""
    g = order.groupBy(standard_key("vendorOrganizationIdentifier").alias("vendor")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").cast("long").alias("ordered_quantity"),
        F.sum(F.coalesce(F.col("totalShippedQuantity"), F.lit(0))).cast("long").alias("shipped_quantity"),
    )
    rate = F.when(F.col("ordered_quantity") != 0, F.col("shipped_quantity") / F.col("ordered_quantity"))
    return g.withColumn("fill_rate", rate.cast("double"))


def lane_transit_summary(shipment_times: DataFrame) -> DataFrame:
    """Transit days (fractional) per lane and transport mode for shipped and delivered shipments."""
    s = shipment_times.where(F.col("actualShipDate").isNotNull() & F.col("actualTimeOfArrival").isNotNull())
    s = s.withColumn("__t", days_between("actualShipDate", "actualTimeOfArrival"))
    return s.groupBy("shipFromLocationIdentifier", "shipToLocationIdentifier", "transportMode").agg(
        F.count(F.lit(1)).alias("shipments"), F.avg("__t").alias("avg_transit_days"), F.max("__t").alias("max_transit_days")
    )


def carrier_lane_delay_trend(shipment_times: DataFrame) -> DataFrame:
    """Mean arrival delay in days per carrier, lane and arrival month, with the change from the lane's last month.

    The window runs over monthly means, so a busy lane is no longer than the calendar.
    """
    lane = ["carrier", "shipFromLocationIdentifier", "shipToLocationIdentifier"]
    s = shipment_times.withColumnRenamed("carrierOrganizationIdentifier", "carrier").where(
        "carrier is not null and committedTimeOfArrival is not null and actualTimeOfArrival is not null"
    )
    late = F.datediff(F.col("actualTimeOfArrival").cast("date"), F.col("committedTimeOfArrival").cast("date"))
    months = s.groupBy(*lane, month_text("actualTimeOfArrival").alias("month")).agg(
        F.count("*").alias("shipments"), F.avg(F.greatest(late, F.lit(0))).alias("avg_delay_days")
    )
    by_month = Window.partitionBy(*lane).orderBy("month")
    change = F.col("avg_delay_days") - F.lag("avg_delay_days").over(by_month)
    return months.select("*", F.lag("month").over(by_month).alias("previous_month"), change.alias("change"))


def monthly_shipment_volume(shipment_times: DataFrame) -> DataFrame:
    """Shipments and kilograms per creation month and mode, with the change from the month before."""
    s = shipment_times.where(F.col("dateCreated").isNotNull()).select(
        F.trunc(F.col("dateCreated").cast("date"), "month").alias("__m"),
        "transportMode",
        weight_in_kg("weight", "weightUnits").alias("__kg"),
    )
    g = s.groupBy("__m", "transportMode").agg(F.count(F.lit(1)).alias("shipments"), F.sum("__kg").alias("weight_kg"))
    first = g.groupBy(F.col("transportMode").alias("__fm")).agg(F.min("__m").alias("__first"))
    prev = g.select(
        F.add_months("__m", 1).alias("__pm"), F.col("transportMode").alias("__pmode"), F.col("shipments").alias("__prev")
    )
    joined = g.join(prev, (F.col("__m") == F.col("__pm")) & F.col("transportMode").eqNullSafe(F.col("__pmode")), "left")
    joined = joined.join(F.broadcast(first), F.col("transportMode").eqNullSafe(F.col("__fm")))
    change = F.when(F.col("__m") == F.col("__first"), F.lit(None)).otherwise(F.col("shipments") - F.coalesce("__prev", F.lit(0)))
    return joined.select(
        month_text("__m").alias("month"), "transportMode", "shipments", "weight_kg", change.cast("long").alias("change")
    )


def predicted_arrival_accuracy(shipment_times: DataFrame) -> DataFrame:
    s = shipment_times.where(
        F.col("carrierOrganizationIdentifier").isNotNull()
        & F.col("predictedTimeOfArrival").isNotNull()
        & F.col("actualTimeOfArrival").isNotNull()
    ).withColumn("__err", F.abs(hours_between("predictedTimeOfArrival", "actualTimeOfArrival")))
    return s.groupBy(F.col("carrierOrganizationIdentifier").alias("carrier")).agg(
        F.count(F.lit(1)).alias("evaluated"),
        F.avg("__err").alias("mean_abs_error_hours"),
        F.count_if(F.col("__err") <= 24).alias("within_24h"),
    )


def ship_date_adherence_by_vendor(order: DataFrame, shipment_times: DataFrame) -> DataFrame:
    """Per standardized vendor: order/shipment pairs, late departures and mean slip in days."""
    o = order.where(F.col("plannedShipDate").isNotNull()).select(
        "orderIdentifier", "vendorOrganizationIdentifier", F.col("plannedShipDate").cast("date").alias("__planned")
    )
    s = shipment_times.where(F.col("actualShipDate").isNotNull()).select(
        F.col("shipmentIdentifier").alias("orderIdentifier"), F.col("actualShipDate").cast("date").alias("__actual")
    )
    pairs = o.join(s, "orderIdentifier").withColumn("__slip", F.datediff("__actual", "__planned"))
    return pairs.groupBy(standard_key("vendorOrganizationIdentifier").alias("vendor")).agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("__slip") > 0).alias("late"), F.avg("__slip").alias("avg_slip_days")
    )


def order_value_by_month_currency(order: DataFrame) -> DataFrame:
    o = order.where(F.col("createdDate").isNotNull())
    return o.groupBy(month_text("createdDate").alias("month"), "orderValueCurrency").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("totalValue").cast("decimal(38,10)").alias("total_value")
    )


def delay_quantiles_by_carrier(shipment_times: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of arrival delay in hours per carrier (rank error 1/accuracy)."""
    s = shipment_times.where(
        F.col("carrierOrganizationIdentifier").isNotNull()
        & F.col("committedTimeOfArrival").isNotNull()
        & F.col("actualTimeOfArrival").isNotNull()
    ).withColumn("__d", hours_between("committedTimeOfArrival", "actualTimeOfArrival"))
    g = s.groupBy(F.col("carrierOrganizationIdentifier").alias("carrier")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.percentile_approx("__d", [0.5, 0.9, 0.99], accuracy).alias("__q"),
    )
    return g.select(
        "carrier",
        "shipments",
        F.col("__q")[0].alias("p50_delay_hours"),
        F.col("__q")[1].alias("p90_delay_hours"),
        F.col("__q")[2].alias("p99_delay_hours"),
    )


def top_parts_on_order_lines(order_product: DataFrame, k: int = 20) -> DataFrame:
    """The k parts on most order lines: one partially aggregated count, then a top-k sort."""
    counts = order_product.where(F.col("partNumber").isNotNull()).groupBy("partNumber").agg(
        F.count(F.lit(1)).alias("line_count")
    )
    return counts.orderBy(F.col("line_count").desc(), F.col("partNumber").asc()).limit(k)


def overdue_shipments(shipment_times: DataFrame, order: DataFrame, order_product: DataFrame, as_of: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Shipments that should have arrived before ``as_of`` and had not, with the order and the parts that wait for them."""
    moment = F.lit(as_of).cast("timestamp_ntz")
    waiting = F.col("actualTimeOfArrival").isNull() | (F.col("actualTimeOfArrival") >= moment)
    late = shipment_times.where((F.col("committedTimeOfArrival") < moment) & waiting).select(
        "shipmentIdentifier",
        F.col("carrierOrganizationIdentifier").alias("carrier"),
        F.col("buyerOrganizationIdentifier").alias("buyer"),
        F.date_diff(F.lit(as_of), F.col("committedTimeOfArrival").cast("date")).alias("days_overdue"),
        F.coalesce("revisedEstimatedTimeOfArrival", "estimatedTimeOfArrival").alias("latest_estimate"),
    )
    orders = order.select(
        F.col("orderIdentifier").alias("shipmentIdentifier"), F.col("totalValue").alias("order_value"), F.col("orderValueCurrency").alias("currency")
    )
    # Overdue shipments are few, so lines are reduced to theirs before any are counted.
    lines = order_product.select(F.col("orderIdentifier").alias("shipmentIdentifier"), "partNumber")
    parts = lines.join(late.select("shipmentIdentifier"), "shipmentIdentifier", "left_semi").groupBy("shipmentIdentifier")
    parts = parts.agg(F.count_distinct("partNumber").alias("parts"))
    return late.join(orders, "shipmentIdentifier", "left").join(parts, "shipmentIdentifier", "left").fillna(0, ["parts"])
