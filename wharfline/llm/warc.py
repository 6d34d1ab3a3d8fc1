"""Write web pages as deduplicated WARC archives, and read such archives back.

Only headers travel: page ids are grouped by payload digest, and of equal payloads the page with
the largest id keeps its payload as a response; the others become revisit records that refer to
it.  Payloads under a minimum size are always stored.  Spark's text writer puts the records into the
archives, with the blank lines that end a WARC record as its line separator, so the files take part
in Spark's output commit and may lie in any store that Spark can write.

Reading splits archives at the lengths their headers give.  A revisit record has no payload of its
own; its length is found by joining it to the response it refers to.

A null payload counts as empty, a null address as an empty one.  Pages without an id can't be referred
to, so they always keep their payload.  Repeated ids are written as often as they occur.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharfline.llm.common import shared_path, table
from wharfline.sources.warehouse import saved

MIN_REVISIT_BYTES = 1000

# Archives are read whole, so they stay near this size.
ARCHIVE_BYTES = 16 << 20

RECORD_END = "\r\n\r\n"

RECORDS = "record_id string, record_type string, page_id bigint, url string, refers_to_id string, digest string, payload binary"


def resolve_revisits(headers: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """The (page_id, digest) of every revisit among headers of (page_id, digest, size), with ``refers_to``."""
    large = headers.where(f"size >= {min_bytes} and page_id is not null")
    keepers = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies"))
    copies = large.join(keepers.where("copies > 1").drop("copies"), "digest").where("page_id != refers_to")
    return copies.select("page_id", "digest", "refers_to").distinct()


def record_urn(run: str, page_id: Column, digest: Column) -> Column:
    """A record id that a task run again gives again; null without a page."""
    h = F.md5(F.concat(F.lit(run), page_id.cast("string"), digest).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(h, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per page to new archives in the folder ``path``."""
    payload = F.coalesce(pages[payload_col].cast("binary"), F.lit(b""))
    rows = pages.select(pages[id_col].cast("long").alias("page_id"), pages[url_col].alias("url"), payload.alias("payload"))
    sized = rows.withColumn("digest", F.sha1("payload")).withColumn("size", F.octet_length("payload"))
    headers = saved(sized.select("page_id", "digest", "size"), "warc-headers")
    revisits = resolve_revisits(headers, min_bytes)
    resolved = sized.join(revisits, ["page_id", "digest"], "left")
    run = uuid.uuid4().hex
    is_revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: "), "size", F.lit(RECORD_END))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": record_urn(run, F.coalesce("page_id", F.lit(-1)), F.col("digest")),
        "WARC-Date": F.lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "WARC-Refers-To": record_urn(run, F.col("refers_to"), F.col("digest")),
        "Page-ID": F.col("page_id").cast("string"),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.when(is_revisit, F.lit("0")).otherwise((F.length(http) + F.col("size")).cast("string")),
    }
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), *(F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()))
    block = F.when(is_revisit, F.lit(b"")).otherwise(F.concat(http.cast("binary"), "payload"))
    total, count = headers.agg(F.sum("size"), F.count("*")).first()
    per_archive = max(1, archive_bytes * count // (total + 800 * count)) if count else 1
    records = resolved.select(F.concat(F.concat(head, F.lit(RECORD_END)).cast("binary"), block).cast("string").alias("value"))
    writer = records.write.option("lineSep", RECORD_END).option("compression", "gzip")
    writer.option("maxRecordsPerFile", per_archive).text(path)


def parse_archive(content: bytes) -> Iterator[tuple]:
    """Records of one archive, in the order of the columns of RECORDS."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in content[at:end].decode().split("\r\n")[1:])
        start, at = end + 4, end + 4 + int(fields["Content-Length"])
        payload = None
        if fields["WARC-Type"] == "response":
            payload = content[content.index(b"\r\n\r\n", start) + 4 : at]
        page = fields.get("Page-ID")
        yield (
            fields["WARC-Record-ID"],
            fields["WARC-Type"],
            None if page is None else int(page),
            fields["WARC-Target-URI"],
            fields.get("WARC-Refers-To"),
            fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            payload,
        )
        at += len(RECORD_END)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in a folder; a revisit has no payload."""

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()]
        names = [f.split()[0] for f in RECORDS.split(", ")]
        for batch in batches:
            for content in batch.column(0):
                records = parse_archive(gzip.decompress(content.as_py()))
                while part := list(islice(records, 500)):
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*part), kinds)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parsed, RECORDS)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Per record: the page, its full payload's size and digest, and for a revisit the page it refers to.

    Digests of stored payloads are computed anew; a revisit takes both from the response that its
    header names.
    """
    records = read_archives(spark, path).select(
        "page_id",
        "record_id",
        "record_type",
        "refers_to_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    read = saved(records, "warc-records")
    responses = read.where("record_type = 'response'")
    originals = responses.select(
        F.col("record_id").alias("refers_to_id"), F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest"
    ).distinct()
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    revisits = read.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest")
    return (
        responses.withColumn("refers_to", F.lit(None).cast("long"))
        .select(columns)
        .unionByName(revisits.join(originals, "refers_to_id").select(columns))
    )


def archive_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report every page's record."""
    path = shared_path(spark, "warc")
    write_archives(table(spark, source_dir, "pages"), path)
    return archived_pages(spark, path)
