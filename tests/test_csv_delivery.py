"""A delivery of CSV files; all values are made up for the test."""

import datetime as dt

import pytest

from wharfline.plans.layers import CsvFeeds, column_contents, full_refresh
from wharfline.schemas import BRONZE_DDL, FEED_FILES, column_names
from wharfline.sources.warehouse import Warehouse


def write(folder, encoding="utf-8", drop_last=False, **rows):
    """Write each feed's rows, which are given as lines of text."""
    for feed, name in FEED_FILES.items():
        if feed in BRONZE_DDL:
            header = column_names(BRONZE_DDL[feed])[: -1 if drop_last else None]
            (folder / f"{name}.csv").write_text("\n".join([",".join(header), *rows.get(feed, [])]) + "\n", encoding)
    return str(folder)


def test_text_survives(spark, tmp_path):
    row = 'LT-1,"","a ""b"", c","line one\nline two","  padded ",,00123,,Österreich €,"1,2",Y,,'
    feeds = CsvFeeds(spark, write(tmp_path, "windows-1252", location=[row, row]), {"location": "windows-1252"})
    first, second = feeds["location"].collect()
    assert first == second
    assert tuple(first)[:10] == ("LT-1", "", 'a "b", c', "line one\nline two", "  padded ", None, "00123", None, "Österreich €", "1,2")
    contents = {r.column_name: tuple(r)[2:] for r in column_contents({"locations": feeds["location"]}).collect()}
    assert contents["locationType"] == (2, 0, 0) and contents["city"] == (2, 2, 0) and contents["postalCode"] == (2, 0, 10)


def test_values_get_their_types(spark, tmp_path):
    feeds = CsvFeeds(spark, write(tmp_path, supply_plan=["P1,L1,2024-03-05,7,,,12,EA,2024-Q1,,"]), {})
    row = feeds["supply_plan"].first()
    assert (row.startDate, row.duration, row.quantity) == (dt.date(2024, 3, 5), "7", 12)
    assert column_contents({"plans": feeds["supply_plan"]}).where("column_name = 'quantity'").first().characters is None


@pytest.mark.parametrize(
    "broken",
    [{"supply_plan": ["P1,L1,2024-03-05,7,,,twelve,EA,2024-Q1,,"]}, {"location": ["L1" + "," * 11], "drop_last": True}, {"location": ["L1" + "," * 12] * 2}],
    ids=["wrong type", "missing column", "repeated key"],
)
def test_a_broken_file_publishes_nothing(spark, tmp_path, broken):
    wh = Warehouse(spark)
    wh.publish_one("bronze", "location", spark.createDataFrame([("before",)], "locationIdentifier string"))
    with pytest.raises(Exception, match="MALFORMED|CAST_INVALID_INPUT|repeated"):
        full_refresh(spark, CsvFeeds(spark, write(tmp_path, **broken), {}))
    assert [r.locationIdentifier for r in wh.table("bronze", "location").collect()] == ["before"]
    spark.sql("DROP TABLE bronze.location")
