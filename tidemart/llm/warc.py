"""Write web captures as WARC files and assemble them again, one row per capture.

Each capture is a transaction of a request, a response (or a revisit of an equal
payload) and a metadata record, tied together by ``WARC-Concurrent-To``.
"""

from __future__ import annotations

import datetime as dt
import gzip
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Ends a record; the text writer puts it after each row.
RECORD_END = "\r\n\r\n"
#: Payloads shorter than this are always stored in full.
REVISIT_BYTES = 100

RECORDS = ("record_id string, record_type string, concurrent_to string, refers_to string, uri string, "
           "payload_digest string, payload_bytes long, payload binary")
_ARROW = pa.schema([
    *((c, pa.string()) for c in ("record_id", "record_type", "concurrent_to", "refers_to", "uri", "payload_digest")),
    ("payload_bytes", pa.int64()), ("payload", pa.binary()),
])


#: Says why a revisit record has no payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(kind, record_id, date, content_type, block, *headers):
    """One record as text: a header block, an empty line and the content."""
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in headers]
    return F.concat(F.lit("WARC/1.1\r\nWARC-Type: "), kind, F.lit("\r\nWARC-Record-ID: "), record_id, F.lit(f"\r\nWARC-Date: {date}\r\n"),
                    *[F.coalesce(line, F.lit("")) for line in lines],
                    F.lit(f"Content-Type: {content_type}\r\nContent-Length: "),
                    F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block)


def write_archives(captures: DataFrame, path: str, records_per_file: int = 6000) -> None:
    """Write captures (``capture_id``, ``uri``, ``payload``) as gzipped WARC files under ``path``.

    Of the captures with equal payloads of at least ``REVISIT_BYTES`` bytes, the
    one with the smallest id becomes a response and the others revisit it. NULL
    payloads count as empty and NULL addresses as unknown. Ids must be unique.
    All records bear the time of writing.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("payload"), F.lit(""))
    rows = captures.select("capture_id", F.coalesce("uri", F.lit("urn:unknown")).alias("uri"),
                           payload.alias("payload"), F.sha2(payload.cast("binary"), 256).alias("digest"))
    originals = (rows.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
                 .agg(F.min("capture_id").alias("original"), F.count("*").alias("copies"))
                 .where("copies > 1").drop("copies"))
    rows = rows.join(originals, "digest", "left")

    # a line end inside an address would end its header line
    uri = F.regexp_replace("uri", r"[\r\n]", " ")
    name = lambda kind, of="capture_id": F.concat(F.lit(f"<urn:capture:{kind}:"), F.col(of).cast("string"), F.lit(">"))
    again = F.col("original") < F.col("capture_id")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"),
                    F.when(again, F.lit("")).otherwise(F.col("payload")))
    response = _record(
        F.when(again, F.lit("revisit")).otherwise(F.lit("response")), name("response"), date,
        "application/http;msgtype=response", http, ("WARC-Target-URI", uri),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        ("WARC-Refers-To", F.when(again, name("response", "original"))),
        ("WARC-Profile", F.when(again, F.lit(REVISIT_PROFILE))))
    request = _record(F.lit("request"), name("request"), date, "application/http;msgtype=request",
                      F.lit("GET / HTTP/1.1\r\n\r\n"), ("WARC-Target-URI", uri),
                      ("WARC-Concurrent-To", name("response")))
    metadata = _record(F.lit("metadata"), name("metadata"), date, "application/warc-fields",
                       F.concat(F.lit("capture: "), F.col("capture_id").cast("string"), F.lit("\r\n")),
                       ("WARC-Target-URI", uri), ("WARC-Concurrent-To", name("response")))
    (rows.select(F.explode(F.array(request, response, metadata)).alias("value"))
     .write.option("lineSep", RECORD_END).option("maxRecordsPerFile", records_per_file)
     .option("compression", "gzip").text(path))


def _parse(content: bytes) -> Iterator[dict]:
    """The records of one archive, found by their stated lengths."""
    at = 0
    while at < len(content):
        split = content.index(b"\r\n\r\n", at)
        lines = content[at:split].decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        start = split + 4
        at = start + int(headers["Content-Length"])
        kind, block = headers["WARC-Type"], content[start:at]
        if content[at:at + 4] != b"\r\n\r\n":
            raise ValueError("a WARC record does not end where its length says")
        at += 4
        payload = block[block.index(b"\r\n\r\n") + 4:] if kind in ("request", "response", "revisit") else block
        digest = headers.get("WARC-Payload-Digest", "").removeprefix("sha256:") or None
        if kind == "response" and sha256(payload).hexdigest() != digest:
            raise ValueError(f"payload of {headers['WARC-Record-ID']} does not match its digest")
        yield {"record_id": headers["WARC-Record-ID"], "record_type": kind,
               "concurrent_to": headers.get("WARC-Concurrent-To"), "refers_to": headers.get("WARC-Refers-To"),
               "uri": headers.get("WARC-Target-URI"), "payload_digest": digest,
               "payload_bytes": len(payload), "payload": payload}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the WARC files under ``path``, gzipped or plain; a damaged file
    raises an error.

    Without ``payloads`` their bytes are checked and measured but not returned.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, archive = [], content.as_py()
                for row in _parse(gzip.decompress(archive) if archive.startswith(b"\x1f\x8b") else archive):
                    rows.append(row if payloads else row | {"payload": None})
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(records, RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit with request and metadata.

    Requests and metadata join their response through ``concurrent_to``. A
    revisit takes the payload size of the response it refers to. Captures
    without a request or metadata record keep NULL there; of repeated ones, the
    smallest record id stays.
    """
    captured = F.col("record_type").isin("response", "revisit")
    side = lambda kind: F.min(F.when(F.col("record_type") == kind, F.struct("record_id", "uri", "payload")))
    main = F.struct("record_id", "record_type", "refers_to", "uri", "payload_digest", "payload_bytes", "payload")
    whole = (records.groupBy(F.when(captured, F.col("record_id")).otherwise(F.col("concurrent_to")).alias("capture"))
             .agg(F.min(F.when(captured, main)).alias("response"), side("request").alias("request"),
                  side("metadata").alias("metadata")).where("response is not null"))
    sizes = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("full_bytes"))
    revisits = whole.where("response.record_type = 'revisit'").withColumn("refers_to", F.col("response.refers_to"))
    resolved = revisits.join(sizes, "refers_to", "left").withColumn(
        "response", F.col("response").withField("payload_bytes", F.col("full_bytes")))
    return whole.where("response.record_type = 'response'").unionByName(resolved.select(whole.columns))


def captures_digest(captures: DataFrame) -> DataFrame:
    """What each assembled capture holds, by its capture id."""
    number = lambda name: F.regexp_extract(name, r":(-?\d+)>$", 1).try_cast("long")
    response = lambda name: F.col(f"response.{name}")
    return captures.select(
        number(response("record_id")).alias("page_id"), response("payload_bytes").alias("payload_bytes"),
        response("payload_digest").alias("payload_digest"), response("record_type").alias("record_type"),
        number(response("refers_to")).alias("refers_to"), response("uri").alias("url"),
        F.col("request").isNotNull().alias("has_request"), F.col("metadata").isNotNull().alias("has_metadata"))
