"""WARC archives of web pages in which each payload is stored once.

A page whose payload another page already has becomes a revisit record, which
names the response record that holds the payload.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsignals.session import materialize

#: Smaller payloads are always stored: a revisit record would save nothing.
MIN_SHARED = 100
#: Payload bytes in an archive file, about; a reader holds one compressed file in memory.
FILE_BYTES = 64 << 20
#: Payload bytes that a reader passes on at once, about.
BATCH_BYTES = 8 << 20
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "fields map<string,string>, payload binary"


def find_revisits(headers: DataFrame) -> DataFrame:
    """Which pages repeat the payload of another one: page_id, digest and original.

    ``headers`` has page_id, digest and payload_bytes.  Of pages with equal
    digests and at least ``MIN_SHARED`` bytes, the one with the smallest page_id
    is the original.  Pages without a page_id can't be referred to; they are
    never originals nor revisits, and nor are repeated rows of an original."""
    originals = (headers.where(F.col("payload_bytes") >= MIN_SHARED).groupBy("digest")
                 .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
                 .where("original < last").drop("last"))
    return (headers.join(originals, "digest").where("page_id > original")
            .select("page_id", "digest", "original").distinct())


def _record_id(page_id: Column, digest: Column) -> Column:
    """A URN that the page and its payload decide, so that revisits can name a record in another file."""
    name = F.md5(F.concat_ws("|", page_id.cast("string"), digest))
    return F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def _header(version: str, fields: dict[str, Column]) -> Column:
    """A header block with an empty line at its end; fields that are null are left out."""
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))
             for name, value in fields.items()]
    return F.concat(F.lit(f"{version}\r\n"), *lines, F.lit("\r\n"))


def write_archives(pages: DataFrame, path: str, at: datetime | None = None) -> None:
    """Write each page of ``pages`` (page_id, url, html) as a WARC record to gzip files in the folder ``path``.

    Every record gets a fresh header, dated ``at`` (default: now).  The payload
    is the html in UTF-8; a null html is empty.  Only digests and ids are
    shuffled to find equal payloads.  The pages themselves stay where they are,
    unless the revisits are too many to be sent to every executor."""
    date = F.lit((at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ"))
    pages = (pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                          F.coalesce("html", F.lit("")).alias("html"))
             .withColumn("digest", F.sha2("html", 256)))
    headers = materialize(pages.select("page_id", "digest", F.octet_length("html").cast("long").alias("payload_bytes")))
    size = headers.agg(F.coalesce(F.avg("payload_bytes"), F.lit(0.0))).first()[0]

    revisit = F.col("original").isNotNull()
    content = F.when(revisit, "").otherwise(F.col("html"))
    http = _header("HTTP/1.1 200 OK", {"Content-Type": F.lit("text/html; charset=utf-8"),
                                       "Content-Length": F.octet_length("html")})
    # Control characters and spaces would end the field.
    address = F.regexp_replace(F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A"),
                               r"[\x00-\x20\x7F]", "%20")
    header = _header("WARC/1.1", {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page_id"), F.col("digest")),
        "WARC-Date": date,
        "WARC-Target-URI": address,
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(revisit, IDENTICAL),
        "WARC-Refers-To": F.when(revisit, _record_id(F.col("original"), F.col("digest"))),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length("http") + F.octet_length("content")})
    (pages.join(materialize(find_revisits(headers)), ["page_id", "digest"], "left")
     .withColumns({"http": http, "content": content})
     .select(F.concat(header, "http", "content"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", max(1, int(FILE_BYTES / max(size, 1000)))).text(path))


def _records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, named in lower case, and payload of each record of an archive."""
    while line := file.readline():
        if not line.strip():  # the empty lines after a record
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.strip().lower()] = value.strip()
        length = int(fields["content-length"])
        block = file.read(length)
        if len(block) < length:
            raise ValueError(f"the archive ends within record {fields.get('warc-record-id')}")
        if fields.get("content-type", "").startswith("application/http"):
            block = block.partition(b"\r\n\r\n")[2]
        yield fields, block


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files in a folder: fields (header fields, named in lower case) and payload.

    Files may be plain or gzip, as a whole or record by record.  A record that
    is cut off or has no WARC header fails the job."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.map_(pa.string(), pa.string()), pa.binary()]
        for batch in batches:
            for content in batch.column(0):
                file = pa.BufferReader(content.as_buffer())
                packed = file.read(2) == b"\x1f\x8b"
                file.seek(0)
                rows, size = [], 0
                for fields, payload in _records(gzip.GzipFile(fileobj=file) if packed else io.BufferedReader(file)):
                    rows.append((list(fields.items()), payload))
                    size += len(payload)
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                         ["fields", "payload"])
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                     ["fields", "payload"])

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, _RECORD)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per record of ``read_archives``, with the payload that it stands for.

    Returns page_id, url, record_type, payload_bytes, payload_digest (both of
    the full payload, computed from what was read) and refers_to, the page_id
    of the response that a revisit names.  A revisit whose response isn't among
    the records has null for these three."""
    field = F.col("fields").getItem
    index = materialize(records.select(
        field("warc-record-id").alias("record_id"), field("warc-refers-to").alias("original_id"),
        field("page-id").cast("long").alias("page_id"), field("warc-target-uri").alias("url"),
        field("warc-type").alias("record_type"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest")))
    stored = index.where("record_type = 'response'").dropDuplicates(["record_id"]).select(
        F.col("record_id").alias("original_id"), F.col("page_id").alias("refers_to"), "payload_bytes",
        "payload_digest")
    revisits = (index.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest")
                .join(stored, "original_id", "left"))
    return (index.where("record_type != 'revisit'").withColumn("refers_to", F.lit(None).cast("long"))
            .unionByName(revisits)
            .select("page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to"))
