"""Archives read back: payloads, revisits and what they refer to."""

from hashlib import sha1

from wharfline.llm.common import shared_path
from wharfline.llm.warc import archive_round_trip, archived_pages, read_archives, write_archives

BIG = "<p>é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n</p>" * 40
PAGES = [(i, f"http://a/{i}", BIG) for i in range(1, 8)] + [
    (8, "http://b/ c\r\nX: y", "short"), (9, None, "short"), (10, "", None), (11, "u", ""), (12, "u", "x" * 1000), (13, "u", "x" * 1000),
    (14, "u", "x" * 999), (15, "u", "x" * 999), (16, "u", "long " * 200_000)]


def test_round_trip(spark, tmp_path):
    spark.createDataFrame(PAGES, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: tuple(r[1:]) for r in archive_round_trip(spark, str(tmp_path)).collect()}
    want = {}
    for page, _, html in PAGES:
        payload = (html or "").encode()
        last = max(p for p, _, h in PAGES if (h or "").encode() == payload)
        revisit = len(payload) >= 1000 and last != page
        want[page] = (len(payload), sha1(payload).hexdigest(), "revisit" if revisit else "response", last if revisit else None)
    assert got == want


def test_payloads_survive_with_odd_rows(spark):
    rows = [(None, "a", BIG), (None, "b", BIG), (1, "c", BIG), (1, "c", BIG), (2, "d", BIG), (1, "e", "other")]
    path = shared_path(spark, "warc-test")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path, archive_bytes=3000)
    records = read_archives(spark, path).collect()
    assert sorted((r.record_type, r.page_id or 0) for r in records) == [
        ("response", 0), ("response", 0), ("response", 1), ("response", 2), ("revisit", 1), ("revisit", 1)]
    assert {r.payload.decode() for r in records if r.payload is not None} == {BIG, "other"}
    assert archived_pages(spark, path).where("record_type = 'revisit' and refers_to = 2").count() == 2


def test_no_pages(spark):
    path = shared_path(spark, "warc-test")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert archived_pages(spark, path).count() == 0
