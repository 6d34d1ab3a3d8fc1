"""CSV loads, all-or-nothing layer builds and publishing, on made-up files and rows."""

import os

import pytest

from tests.fixtures import frame, star_feeds
from wharfline.operators.quality import IntegrityError
from wharfline.plans import layers
from wharfline.plans.silver import silver_tables
from wharfline.sources.feeds import read_csv_feed
from wharfline.sources.warehouse import Warehouse

ORG_HEADER = b"id,type,site,label,division,link\n"


def _write(folder, name, data: bytes) -> str:
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(data)
    return path


def test_csv_nulls_quotes_encoding_and_positions(spark, scratch_dir):
    data = ORG_HEADER + b'V1,VENDOR,,"",d,"a, b"\nV2,VENDOR,L1,"say ""hi""",\x80\xe9,x\n'
    path = _write(scratch_dir, "orgs.csv", data)
    rows = {r.organizationIdentifier: r for r in read_csv_feed(spark, path, "organization", encoding="windows-1252").collect()}
    assert rows["V1"].locationIdentifier is None and rows["V1"].name == "" and rows["V1"].sourceLink == "a, b"
    assert rows["V2"].name == 'say "hi"' and rows["V2"].division == "€é"


def test_csv_quoted_line_break_needs_multiline(spark, scratch_dir):
    path = _write(scratch_dir, "orgs.csv", ORG_HEADER + b'V1,VENDOR,L1,"two\nlines",d,x\n')
    rows = read_csv_feed(spark, path, "organization", multiline=True).collect()
    assert len(rows) == 1 and rows[0].name == "two\nlines"


@pytest.mark.parametrize(
    "body",
    [b"V1,VENDOR\n", b"P1,T,C,B,F,L,S,ST,abc,USD,EA,N,D,PL,SL\n"],
    ids=["short_row", "bad_number"],
)
def test_csv_bad_rows_fail_the_load(spark, scratch_dir, body):
    feed = "organization" if body.startswith(b"V1") else "product"
    header = ORG_HEADER if feed == "organization" else b"a,b,c,d,e,f,g,h,i,j,k,l,m,n,o\n"
    path = _write(scratch_dir, "feed.csv", header + body)
    with pytest.raises(Exception, match="MALFORMED|CAST_INVALID_INPUT"):
        read_csv_feed(spark, path, feed).collect()


def test_bronze_repeated_key_publishes_nothing(spark):
    wh = Warehouse(spark)
    feeds = star_feeds(spark)
    build = wh.build()
    layers.stage_bronze(build, feeds, ["organization"])
    build.publish()
    before = wh.table("bronze", "organization").count()
    dupes = frame(spark, "organization", [{"organizationIdentifier": "V1"}, {"organizationIdentifier": "V1"}])
    bad = dict(feeds, organization=dupes)
    with pytest.raises(IntegrityError):
        layers.stage_bronze(wh.build(), bad, ["product", "organization"])
    assert wh.table("bronze", "organization").count() == before


def test_gold_fails_on_plan_with_unknown_product_but_keeps_orphan_stock(spark):
    feeds = star_feeds(spark)
    orphan_plan = frame(spark, "supply_plan", [{"partNumber": "NOPE", "locationIdentifier": "L1"}])
    with pytest.raises(IntegrityError):
        layers.stage_gold(Warehouse(spark).build(), silver_tables(dict(feeds, supply_plan=orphan_plan)))
    stock = frame(spark, "inventory", [{"partNumber": "NOPE", "locationIdentifier": "L1"}] * 2)
    staged, report = layers.stage_gold(Warehouse(spark).build(), silver_tables(dict(feeds, inventory=stock)), ["fact_inventory"])
    rows = staged["fact_inventory"].collect()
    assert sorted(r.inventoryKey for r in rows) == [1, 2] and all(r.productKey is None for r in rows)
    assert report["fact_inventory"]["null_keys"] == 2


def test_unreadable_shipment_time_fails_silver(spark):
    bad = frame(spark, "shipment", [{"shipmentIdentifier": "S1", "dateCreated": "5/1/2025 10:00"}])
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        silver_tables(dict(star_feeds(spark), shipment=bad))["shipment"].collect()
