"""Structured Streaming jobs over arriving shipment files.

Both jobs read Parquet shipment files, and folders of such files, with the file source, so
progress (which files were processed) lives in the query's checkpoint and a
restarted query continues where it stopped.  Files that wait together share a micro-batch,
up to ``BATCH_BYTES``, so a backlog of many small files takes few batches.

* ``ingest_shipments`` appends each micro-batch, transformed as silver defines
  it, to the silver shipment table.  Every batch is written to its own
  ``batch=<id>`` directory with overwrite, so a batch that is re-executed after a
  failure replaces its own output instead of adding to it; identifiers already
  written by earlier batches are skipped with an anti-join, and within a batch
  the first arrival wins.  Rows whose time text cannot be read go to a
  quarantine table.
* ``carrier_on_time_counts`` keeps per-carrier delivered and on-time counts in
  the streaming state store (no watermark: no row is dropped for lateness) and
  writes the small result table anew after every batch, beside the earlier ones.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharfline.functions.cleaning import parse_timestamp
from wharfline.plans.silver import SHIPMENT_TEXT_DEFAULTS, shipment_times
from wharfline.schemas import BRONZE_DDL, SHIPMENT_TIMES, SILVER_DDL, column_names, struct

_SEQ = "__arrival"

# Files taken into one micro-batch; a larger file is a batch of its own.
BATCH_BYTES = 1 << 30


def shipment_stream(spark: SparkSession, source: str, pattern: str = "*.parquet", batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Shipments of the files that ``source`` names, and of those in folders that it names; it may hold wildcards."""
    return (
        spark.readStream.schema(struct(BRONZE_DDL["shipment"]))
        .option("pathGlobFilter", pattern)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(source)
    )


def _batch_ids(spark: SparkSession, path: str) -> DataFrame | None:
    """Identifiers written so far with their batch, or None before the first batch."""
    try:
        return spark.read.parquet(path).select("shipmentIdentifier", "batch")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def silver_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a batch into (silver rows, quarantined raw rows with unreadable time text)."""
    parsed = {c: parse_timestamp(c, strict=False) for c in SHIPMENT_TIMES}
    unreadable = F.lit(False)
    for c in SHIPMENT_TIMES:
        unreadable = unreadable | (F.col(c).isNotNull() & parsed[c].isNull())
    flagged = batch.withColumn("__bad", unreadable)
    exprs = shipment_times(flagged, strict=False)
    exprs.update({c: F.coalesce(F.col(c), F.lit(v)) for c, v in SHIPMENT_TEXT_DEFAULTS.items()})
    good = flagged.where(~F.col("__bad")).select(
        *[(exprs.get(c, F.col(c))).alias(c) for c in column_names(SILVER_DDL["shipment"])], F.col(_SEQ)
    )
    bad = flagged.where(F.col("__bad")).drop("__bad", _SEQ)
    return good, bad


def ingest_shipments(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Run the ingest until every file present now is processed (``availableNow``)."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        good, bad = silver_batch(batch)
        first = Window.partitionBy("shipmentIdentifier").orderBy(_SEQ)
        good = good.withColumn("__n", F.row_number().over(first)).where(F.col("__n") == 1).drop("__n", _SEQ)
        earlier = _batch_ids(spark, target)
        if earlier is not None:
            seen = earlier.where(F.col("batch") < batch_id).select("shipmentIdentifier")
            good = good.join(seen, "shipmentIdentifier", "left_anti")
        good.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")

    # Inside a micro-batch, rows arrive in the order of the files' times, then names, and of the rows in them.
    arrival = F.struct(*[f"_metadata.{part}" for part in ("file_modification_time", "file_path", "row_index")])
    stream = shipment_stream(spark, source, pattern, batch_bytes).withColumn(_SEQ, arrival)
    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*column_names(SILVER_DDL["shipment"]))


def carrier_on_time_counts(
    spark: SparkSession, source: str, target: str, checkpoint: str, pattern: str = "*.parquet", batch_bytes: int = BATCH_BYTES
) -> None:
    """Keep per-carrier delivered and on-time counts current while shipment files arrive."""
    s = shipment_stream(spark, source, pattern, batch_bytes)
    arrived = parse_timestamp("actualTimeOfArrival", strict=False)
    committed = parse_timestamp("committedTimeOfArrival", strict=False)
    counts = (
        s.where(F.col("carrierOrganizationIdentifier").isNotNull())
        .groupBy(F.col("carrierOrganizationIdentifier").alias("carrier"))
        .agg(
            F.count_if(arrived.isNotNull()).alias("delivered"),
            F.count_if(arrived.isNotNull() & committed.isNotNull() & (arrived <= committed)).alias("on_time"),
        )
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Each batch holds all counts; readers take the last one that is noted as finished.
        batch.write.mode("overwrite").parquet(f"{target}/counts-{batch_id}")
        spark.range(batch_id, batch_id + 1, numPartitions=1).write.mode("append").parquet(f"{target}/finished")

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_on_time(spark: SparkSession, target: str) -> DataFrame:
    last = spark.read.parquet(f"{target}/finished").agg(F.max("id")).first()[0]
    counts = spark.read.parquet(f"{target}/counts-{last}")
    rate = F.when(F.col("delivered") > 0, F.col("on_time") / F.col("delivered"))
    return counts.select("carrier", "delivered", "on_time", rate.cast("double").alias("on_time_rate"))
