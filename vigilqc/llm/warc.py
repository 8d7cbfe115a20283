"""Deduplicated WARC archives: repeated payloads become revisit records.

Headers (id and payload digest, never the payload) are grouped by digest to find the
original of each payload, and joined back to mark every later copy as a revisit of it.
Archives are written by Spark's text writer, whose commit protocol survives lost tasks:
``\\r\\n\\r\\n``, the end of a WARC record, is its line separator. Each file is gzipped as
a whole. Reading takes files whole, walks their records by Content-Length and joins
revisits to the responses they refer to.
"""

from __future__ import annotations

import gzip
import time
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilqc.llm.storage import corpus_table, new_folder

RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("page_id long, record_id string, record_type string, refers_to_record string, "
           "url string, payload_digest string, payload binary")


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32: eight groups of 20 bits, each converted from hex."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_id(page_id: Column, digest: Column) -> Column:
    """A stable urn:uuid for the record of a page with this payload."""
    h = F.md5(F.concat(F.lit("page "), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(" "), digest))
    parts = [F.substring(h, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def with_originals(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` (page_id, url, html) plus ``digest`` and ``refers_to``: the smallest page_id with an equal payload.

    A page_id may occur with several payloads; each is looked at by itself. ``refers_to`` is null for that page itself and for payloads under ``least_bytes``. Null html is an
    empty payload. Rows without a page_id are never originals nor revisits.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    digest = F.sha2(payload, 256).alias("digest")
    headers = (pages.where(F.col("page_id").isNotNull() & (F.octet_length(payload) >= least_bytes))
               .select("page_id", digest))
    originals = (headers.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
                 .where("copies > 1").drop("copies"))
    revisits = (headers.join(originals, "digest").where(F.col("page_id") != F.col("original"))
                .select("page_id", "digest", F.col("original").alias("refers_to")).distinct())
    return pages.select("page_id", "url", payload.alias("html"), digest).join(revisits, ["page_id", "digest"], "left")


def warc_record(captured_at: str) -> Column:
    """A record's text without its closing separator, with fresh headers.

    Line breaks, spaces and control characters in an address are percent-encoded.
    """
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit(RECORD_END))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    url = F.regexp_replace(F.regexp_replace("url", r"[\x00-\x1F\x7F]", "%00"), " ", "%20")
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    optional = lambda name, value: F.coalesce(header(name, value), F.lit(""))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        header("WARC-Record-ID", record_id(F.col("page_id"), F.col("digest"))),
        header("WARC-Date", F.lit(captured_at)),
        optional("Page-ID", F.col("page_id").cast("string")),
        optional("WARC-Target-URI", url),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("html")))),
        F.when(revisit, F.concat(header("WARC-Refers-To", record_id(F.col("refers_to"), F.col("digest"))),
                                 header("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(F.lit("")),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block)


def write_archives(pages: DataFrame, path: str, captured_at: str | None = None,
                   records_per_file: int = 5000, least_bytes: int = 0) -> None:
    """Write one record per page under ``path``, copies as revisits."""
    at = captured_at or time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
    (with_originals(pages, least_bytes).select(warc_record(at).alias("value")).write
     .option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def parse_records(data: bytes) -> Iterator[tuple]:
    """The records of one archive, gzipped or not."""
    data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8").split("\r\n")[1:]
        fields = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}
        block = data[end + 4:end + 4 + int(fields["content-length"])]
        at = end + 4 + len(block) + 4
        number = fields.get("page-id")
        yield (int(number) if number else None, fields["warc-record-id"], fields["warc-type"],
               fields.get("warc-refers-to"), fields.get("warc-target-uri"),
               fields.get("warc-payload-digest", "").removeprefix("sha1:"), block.partition(b"\r\n\r\n")[2])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record under ``path``: headers and the payload as stored (empty for revisits)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), *((n, pa.string()) for n in names[1:-1]), ("payload", pa.binary())])
        for batch in batches:
            for content in batch["content"]:
                rows: list[tuple] = []
                for record in parse_records(content.as_py()):
                    rows.append(record)
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    names = [part.split()[0] for part in RECORDS.split(", ")]
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(read, RECORDS)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Records with each revisit joined to the response it refers to.

    Adds ``payload_bytes`` (of the full payload) and ``refers_to`` (the response's page_id);
    both are null for a revisit whose response is missing. Payloads are left behind.
    """
    headers = records.withColumn("payload_bytes", F.octet_length("payload").cast("long")).drop("payload")
    responses = headers.where("record_type = 'response' AND page_id IS NOT NULL").select(
        F.col("record_id").alias("refers_to_record"), F.col("page_id").alias("refers_to"),
        F.col("payload_bytes").alias("original_bytes"))
    size = F.when(F.col("record_type") == "revisit", F.col("original_bytes")).otherwise(F.col("payload_bytes"))
    return headers.join(responses.dropDuplicates(["refers_to_record"]), "refers_to_record", "left").select(
        "page_id", size.alias("payload_bytes"), "payload_digest", "record_type", "refers_to", "url", "record_id")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, then list the records read back from the archives."""
    folder = new_folder(spark, "warc")
    write_archives(corpus_table(spark, tables_dir, "pages"), folder)
    return resolve_revisits(read_archives(spark, folder))
