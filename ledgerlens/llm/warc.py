"""WARC archives of web pages: writing with revisits, and reading by verified record chains.

Spark's text writer writes the archives and its binary reader reads them, so they can be in any
store that Spark reaches.  A record begins where the one before it ends.  A page
may itself hold text that looks like the start of a record, so a reader that
looks for record starts finds false ones too.  Each task therefore tells every
*possible* record with the place where the next would begin.  Pointer jumping
along these places from the start of each file keeps the records that the chain reaches,
in a number of steps that grows with the logarithm of the records per file.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored

END = "\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payloads below this size are always written out.
LEAST_REVISIT = 100
#: Keeps an archive well below the size that one task can read.
RECORDS_PER_FILE = 5_000

_START = re.compile(rb"WARC/1\.[01]\r\n")
_BLANK = re.compile(rb"\r\n\r\n")
_RECORDS = ("path string, at long, next long, type string, record_id string, refers_to string, "
            "uri string, payload_bytes long, payload_digest string")


def _record(captured: str) -> Column:
    """A page as one record, without the blank lines that end it."""
    def header(name: str, value: Column) -> Column:
        # A line break inside a value would end the header.
        return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\x00-\x1F]", ""), F.lit(END)),
                          F.lit(""))
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, F.lit(HTTP)).otherwise(F.concat(F.lit(HTTP), F.col("payload")))
    return F.concat(
        F.lit(f"WARC/1.1{END}"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.format_string("<urn:page:%d>", "page_id")),
        header("WARC-Date", F.lit(captured)),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Refers-To", F.when(revisit, F.format_string("<urn:page:%d>", "refers_to"))),
        header("WARC-Profile", F.when(revisit, F.lit(PROFILE))),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        header("Content-Type", F.lit("application/http;msgtype=response")),
        header("Content-Length", F.octet_length(block).cast("string")),
        F.lit(END), block)


def write_archives(pages: DataFrame, path: str, captured: str = "2024-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (page_id, url, html) into new archives under ``path``.

    Of rows with equal payloads of 100 bytes or more, the one with the
    smallest page_id is written out, and others are revisit records that name it.  A NULL
    html is an empty payload and a NULL url leaves its header out.  Rows
    without a page_id cannot be referred to and are left out.
    """
    payloads = (pages.where("page_id IS NOT NULL")
                .select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("payload"))
                .withColumn("digest", F.sha2(F.col("payload"), 256)))
    first = (payloads.where(F.octet_length("payload") >= LEAST_REVISIT)
             .groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("pages"))
             .where("pages > 1").select(F.col("digest").alias("_digest"), "first"))
    (payloads.join(stored(first, "repeated-payloads"), F.col("digest") == F.col("_digest"), "left")
     .withColumn("refers_to", F.when(F.col("first") < F.col("page_id"), F.col("first")))
     .select(_record(captured).alias("value"))
     .write.option("lineSep", 2 * END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whatever may be a record, with the place where the next one would start."""
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            data, rows = memoryview(content.as_buffer()), []
            for start in _START.finditer(data):
                stop = _blank(data, start.end())
                if stop < 0:
                    continue
                lines = bytes(data[start.end():stop]).decode("utf-8", "replace").split(END)
                fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
                size = fields.get("content-length", "")
                if not size.isdigit() or stop + 4 + int(size) > len(data):
                    continue
                begin, end = stop + 4, stop + 4 + int(size)
                body = _blank(data, begin, end)
                payload = data[body + 4 if body >= 0 else begin:end]
                rows.append((path.as_py(), start.start(), end + 4, fields.get("warc-type"),
                             fields.get("warc-record-id"), fields.get("warc-refers-to"),
                             fields.get("warc-target-uri"), len(payload), hashlib.sha256(payload).hexdigest()))
            kinds = (pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 4, pa.int64(), pa.string())
            columns = zip(*rows) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             names=[x.split()[0] for x in _RECORDS.split(", ")])


def _blank(data: memoryview, start: int, end: int | None = None) -> int:
    """Place of the next blank line, or -1."""
    found = _BLANK.search(data, start, len(data) if end is None else end)
    return found.start() if found else -1


def _chained(candidates: DataFrame) -> DataFrame:
    """Places (path, at) that the chain from the start of each file reaches."""
    hops = candidates.select("path", "at", F.col("next").alias("to"), (F.col("at") == 0).alias("reached"))
    while True:
        target = hops.select("path", F.col("at").alias("to"), F.col("to").alias("further"))
        marked = (hops.where("reached").select("path", F.col("to").alias("at")).distinct()
                  .withColumn("hit", F.lit(True)))
        # Every hop doubles in length, and what a reached place leads to is reached.
        hops = stored(hops.join(target, ["path", "to"], "left").join(marked, ["path", "at"], "left")
                      .select("path", "at", F.col("further").alias("to"),
                              (F.col("reached") | F.coalesce("hit", F.lit(False))).alias("reached")), "hops")
        if hops.where("reached AND to IS NOT NULL").isEmpty():
            return hops.where("reached").select("path", "at")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``: type, ids, uri, payload size and digest.

    Only records on the chain from the start of their file count; what a
    payload holds never does.  A file that breaks off gives the records before
    the break.  Archives are read one per task, so they must fit its memory.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    candidates = stored(files.mapInArrow(_candidates, _RECORDS), "warc-records")
    return candidates.join(_chained(candidates.select("path", "at", "next")), ["path", "at"], "left_semi")


def _page(record_id: str) -> Column:
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).cast("long")


def archive_report(spark: SparkSession, path: str) -> DataFrame:
    """Per archived page: size and digest of its full payload, also where a record only refers to it."""
    records = read_archives(spark, path).select(
        _page("record_id").alias("page_id"), F.col("type").alias("record_type"),
        F.when(F.col("refers_to").isNotNull(), _page("refers_to")).alias("refers_to"),
        "payload_bytes", "payload_digest")
    named = records.where("refers_to IS NOT NULL").select("refers_to").distinct()
    full = (records.join(named.withColumnRenamed("refers_to", "page_id"), "page_id", "left_semi")
            .select(F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("_bytes"),
                    F.col("payload_digest").alias("_digest")))
    return records.join(full, "refers_to", "left").select(
        "page_id", F.coalesce("_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("_digest", "payload_digest").alias("payload_digest"), "record_type", "refers_to")
