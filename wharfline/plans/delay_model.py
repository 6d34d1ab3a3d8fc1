"""Arrival-delay prediction for shipments in transit.

The model is a shrunken hierarchy of group means of the delay (actual minus
committed arrival, in hours) learned from delivered shipments: the mean of the
(carrier, mode, type) group is pulled toward the (carrier, mode) mean, that one
toward the carrier mean and that toward the global mean, each by ``prior``
pseudo-rows, so small groups borrow strength from their parents.  Training is
a few partially aggregated ``groupBy`` passes; each level has one row per group
and is broadcast only when its row count is small.  Scoring is a chain of
left joins, falling back level by level.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharfline.plans.operations import hours_between
from wharfline.sources.warehouse import ensure_checkpoint_dir

LEVELS = (
    ("carrierOrganizationIdentifier",),
    ("carrierOrganizationIdentifier", "transportMode"),
    ("carrierOrganizationIdentifier", "transportMode", "shipmentType"),
)


@dataclass
class DelayModel:
    global_mean: float
    levels: list[DataFrame]
    prior: float

    def predict(self, shipments: DataFrame) -> DataFrame:
        """Add ``predicted_delay_hours`` to each shipment row."""
        out = shipments.withColumn("__pred0", F.lit(self.global_mean))
        for i, (keys, table) in enumerate(zip(LEVELS, self.levels), start=1):
            renamed = table.select(*[F.col(k).alias(f"__k{i}_{k}") for k in keys], F.col("sum").alias(f"__s{i}"), F.col("n").alias(f"__n{i}"))
            cond = None
            for k in keys:
                c = F.col(k).eqNullSafe(F.col(f"__k{i}_{k}"))
                cond = c if cond is None else cond & c
            out = out.join(renamed, cond, "left")
            parent = F.col(f"__pred{i - 1}")
            shrunk = (F.col(f"__s{i}") + F.lit(self.prior) * parent) / (F.col(f"__n{i}") + F.lit(self.prior))
            out = out.withColumn(f"__pred{i}", F.coalesce(shrunk, parent))
        last = len(self.levels)
        drop = [c for c in out.columns if c.startswith("__")]
        return out.withColumn("predicted_delay_hours", F.col(f"__pred{last}")).drop(*drop)


def delivered_delays(shipment_times: DataFrame) -> DataFrame:
    return shipment_times.where(
        F.col("actualTimeOfArrival").isNotNull() & F.col("committedTimeOfArrival").isNotNull()
    ).withColumn("delay_hours", hours_between("committedTimeOfArrival", "actualTimeOfArrival"))


def fit(training: DataFrame, prior: float = 100.0) -> DelayModel:
    """Learn group delay sums and counts at each level from rows with ``delay_hours``."""
    ensure_checkpoint_dir(training.sparkSession)
    global_mean = training.agg(F.avg("delay_hours")).first()[0] or 0.0
    levels = [
        training.groupBy(*keys).agg(F.sum("delay_hours").alias("sum"), F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
        for keys in LEVELS
    ]
    return DelayModel(global_mean, levels, prior)


def in_transit(shipment_times: DataFrame) -> DataFrame:
    return shipment_times.where(F.col("actualTimeOfArrival").isNull() & F.col("committedTimeOfArrival").isNotNull())


def arrival_delay_forecast(shipment_times: DataFrame, prior: float = 100.0) -> DataFrame:
    """Predicted delay and arrival for every shipment in transit that has a committed arrival."""
    model = fit(delivered_delays(shipment_times), prior)
    scored = model.predict(in_transit(shipment_times))
    predicted_arrival = F.col("committedTimeOfArrival") + F.make_dt_interval(
        secs=(F.col("predicted_delay_hours") * 3600).cast("decimal(18,6)")
    )
    return scored.select(
        "shipmentIdentifier",
        "carrierOrganizationIdentifier",
        "transportMode",
        "shipmentType",
        "committedTimeOfArrival",
        "predicted_delay_hours",
        predicted_arrival.alias("predicted_arrival"),
    )
