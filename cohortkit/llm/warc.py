"""Deduplicated web archives (WARC 1.1): equal payloads are stored once, later captures as revisits.

Only headers are shuffled by payload digest to find the capture that keeps the payload and to join
the others to it. Payloads move once, after equal ones have been combined in each task. Spark's text
writer stores the records, so archives can lie in any storage that Spark writes to; each part file
is one gzip stream.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.scratch import rewritten

HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long"
)


def _record_id(digest: Column, page_id: Column, url: Column, copy: Column) -> Column:
    """A URN that depends on the record alone, so that a task that runs again writes the same one."""
    key = F.md5(F.to_json(F.struct(digest.alias("d"), page_id.alias("p"), url.alias("u"), copy.alias("c"))))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(key, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _record(headers: list[tuple[str, Column]], block: Column) -> Column:
    """A record without its last line feed, which the text writer adds. Headers that are null are left out."""
    lines = F.array(*(F.concat(F.lit(f"{name}: "), value) for name, value in headers))
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block))
    return F.concat(
        F.lit("WARC/1.1\r\n"), F.array_join(lines, "\r\n"), F.lit("\r\n"), length, F.lit("\r\n\r\n"), block, F.lit("\r\n\r")
    )


def _header_value(text: Column) -> Column:
    """``text`` without line ends and other control characters, which would break the header."""
    return F.regexp_replace(text, r"[\x00-\x1F\x7F]", "%20")


def write_archives(
    pages: DataFrame,
    folder: str,
    page_id: str = "page_id",
    url: str = "url",
    payload: str = "html",
    smallest_shared: int = 1000,
    records_per_file: int = 10_000,
) -> None:
    """Write one record for each row of ``pages`` to the new folder ``folder``.

    Of the rows with equal payloads of at least ``smallest_shared`` bytes, the one with the largest
    ``page_id`` (then the largest ``url``) is a response with the payload; the others are revisits
    that refer to it. All shorter payloads are responses. A null payload is empty, a null id sorts
    first and leaves out its header, repeated rows get a record each, and an empty table gives
    archives without records.
    """
    rows = pages.select(
        F.col(page_id).cast("long").alias("page_id"),
        F.col(url).cast("string").alias("url"),
        F.coalesce(F.col(payload), F.lit("")).alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    is_shared = F.octet_length("payload") >= smallest_shared
    captures = rewritten(
        rows.where(is_shared).groupBy("digest", "page_id", "url", F.octet_length("payload").alias("size")).agg(F.count("*").alias("n")),
        "warc-captures",
    )
    who = F.struct("page_id", "url")
    kept = rewritten(
        captures.groupBy("digest").agg(F.max(who).alias("kept"), F.sum("n").alias("total")).where("total > 1").drop("total"),
        "warc-originals",
    )
    copies = F.col("n") - who.eqNullSafe(F.col("kept")).cast("long")
    revisits = (
        captures.join(kept, "digest").withColumn("copies", copies).where("copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    )
    responses = (
        rows.where(is_shared).groupBy("digest").agg(F.max_by(F.struct("page_id", "url", "payload"), who).alias("row"))
        .select("digest", "row.*")
        .unionByName(rows.where(~is_shared))
    )
    common = [
        ("WARC-Date", F.lit(datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))),
        ("WARC-Target-URI", _header_value(F.coalesce("url", F.concat(F.lit("urn:page:"), "page_id"), F.lit("urn:page")))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Page-Id", F.col("page_id").cast("string")),
    ]
    first = F.lit(0).cast("long")
    response = _record(
        [("WARC-Type", F.lit("response")), ("WARC-Record-ID", _record_id(F.col("digest"), F.col("page_id"), F.col("url"), first)), *common],
        F.concat(F.lit(HTTP_HEAD), "payload"),
    )
    revisit = _record(
        [
            ("WARC-Type", F.lit("revisit")),
            ("WARC-Record-ID", _record_id(F.col("digest"), F.col("page_id"), F.col("url"), F.col("copy"))),
            ("WARC-Profile", F.lit(REVISIT_PROFILE)),
            ("WARC-Refers-To", _record_id(F.col("digest"), F.col("kept.page_id"), F.col("kept.url"), first)),
            ("Refers-To-Page-Id", F.col("kept.page_id").cast("string")),
            ("Payload-Length", F.col("size").cast("string")),
            *common,
        ],
        F.lit(HTTP_HEAD),
    )
    records = responses.select(response.alias("value")).unionByName(revisits.select(revisit.alias("value")))
    records.write.option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(folder)


def records_of(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed archive stream."""
    while archive.readline():  # the version line
        headers = {}
        while line := archive.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        yield headers, archive.read(int(headers["Content-Length"]))
        archive.read(4)


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    for files in batches:
        for content in files["content"]:
            rows = []
            for headers, block in records_of(gzip.GzipFile(fileobj=io.BytesIO(content))):
                size, digest = headers.get("Payload-Length"), headers["WARC-Payload-Digest"].removeprefix("sha1:")
                if headers["WARC-Type"] == "response":
                    payload = memoryview(block)[block.index(b"\r\n\r\n") + 4 :]
                    size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                ids = [int(x) if (x := headers.get(name)) else None for name in ("Page-Id", "Refers-To-Page-Id")]
                rows.append((ids[0], headers["WARC-Target-URI"], headers["WARC-Type"], int(size), digest, ids[1]))
            yield pd.DataFrame(rows, columns=names, dtype=object)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in ``folder``; size and digest of a response are taken from its payload."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInPandas(_read, RECORD_SCHEMA)
