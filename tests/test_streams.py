"""Streaming ingest and counts survive a stop and restart, on made-up shipment files."""

import glob
import os

from tests.fixtures import frame
from wharfline import jobs
from wharfline.plans.silver import silver_shipment
from wharfline.sources.warehouse import Warehouse
from wharfline.streaming import shipments as streams


def _rows(ids, arrival="2025-01-09 10:00:00", created="2025-01-05"):
    return [
        {
            "shipmentIdentifier": i,
            "carrierOrganizationIdentifier": "C1",
            "dateCreated": created,
            "actualTimeOfArrival": arrival,
            "committedTimeOfArrival": "2025-01-10",
        }
        for i in ids
    ]


def test_ingest_restart_neither_loses_nor_repeats(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "out")
    frame(spark, "shipment", _rows(["S1", "S2"])).coalesce(1).write.parquet(os.path.join(landing, "part1"))
    args = (spark, landing + "/*", f"{out}/table", f"{out}/quarantine", f"{out}/ck")
    streams.ingest_shipments(*args)
    assert sorted(r.shipmentIdentifier for r in streams.read_ingested(spark, f"{out}/table").collect()) == ["S1", "S2"]
    late = _rows(["S2", "S3"], created="2020-01-01") + _rows(["S4"], arrival="not a time")
    frame(spark, "shipment", late).coalesce(1).write.parquet(os.path.join(landing, "part2"))
    streams.ingest_shipments(*args)
    streams.ingest_shipments(*args)
    got = sorted(r.shipmentIdentifier for r in streams.read_ingested(spark, f"{out}/table").collect())
    assert got == ["S1", "S2", "S3"]
    assert [r.shipmentIdentifier for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["S4"]


def test_on_time_counts_after_restart(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "out")
    frame(spark, "shipment", _rows(["S1"]) + _rows(["S2"], arrival=None)).coalesce(1).write.parquet(os.path.join(landing, "a"))
    streams.carrier_on_time_counts(spark, landing + "/*", f"{out}/table", f"{out}/ck")
    frame(spark, "shipment", _rows(["S3"], arrival="2025-02-01")).coalesce(1).write.parquet(os.path.join(landing, "b"))
    streams.carrier_on_time_counts(spark, landing + "/*", f"{out}/table", f"{out}/ck")
    row = streams.read_on_time(spark, f"{out}/table").first()
    assert (row.carrier, row.delivered, row.on_time, row.on_time_rate) == ("C1", 2, 1, 0.5)


def test_stream_adds_to_the_silver_table(spark, scratch_dir):
    wh = Warehouse(spark)
    wh.publish_one("silver", "shipment", silver_shipment(frame(spark, "shipment", _rows(["S1", "S9"], created="2020-01-01"))))
    frame(spark, "shipment", _rows(["S1", "S2"])).coalesce(1).write.parquet(os.path.join(scratch_dir, "written"))
    (part,) = glob.glob(os.path.join(scratch_dir, "written", "part-*.parquet"))
    os.rename(part, os.path.join(scratch_dir, "shipments.parquet"))
    for _ in range(2):
        assert jobs.shipment_stream_ingest(spark, scratch_dir).count() == 2
        # A shipment that the table already held stays as it is.
        held = {r.shipmentIdentifier: r.dateCreated.year for r in wh.table("silver", "shipment").collect()}
        assert held == {"S1": 2020, "S2": 2025, "S9": 2020}


def test_a_feed_may_be_a_folder_of_files(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "shipments.parquet")
    for ids, year in ((["S1", "S2"], 2024), (["S2", "S3"], 2025)):
        frame(spark, "shipment", _rows(ids, created=f"{year}-01-01")).coalesce(1).write.mode("append").parquet(folder)
        (part,) = glob.glob(os.path.join(folder, "part-*.parquet"))
        os.rename(part, os.path.join(folder, f"{year}.parquet"))
        os.utime(os.path.join(folder, f"{year}.parquet"), (year, year))
    assert [(r.carrier, r.delivered) for r in jobs.carrier_on_time_stream(spark, scratch_dir).collect()] == [("C1", 4)]
    # The first arrival of a shipment counts, also when both came in files that are read together.
    ingested = {r.shipmentIdentifier: r.dateCreated.year for r in jobs.shipment_stream_ingest(spark, scratch_dir).collect()}
    assert ingested == {"S1": 2024, "S2": 2024, "S3": 2025}
