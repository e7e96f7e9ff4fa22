"""Web archives: writing captures as WARC records and assembling them again.

Each capture is one transaction of three records: the request, the response (or
a revisit, if an equal payload is already archived) and metadata.  The request
and the metadata name the response in ``WARC-Concurrent-To``, and the reader
joins them through it.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import io
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holofoil.llm.common import materialize

CRLF = "\r\n"
RECORD_SCHEMA = ("record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, "
                 "payload_digest string, payload_bytes long, block binary")


def _urn(page: str, kind: str) -> Column:
    """A record id of page and payload, so that rows with one page id but different payloads stay apart."""
    key = F.coalesce(F.col(page).cast("string"), F.lit("none"))
    return F.concat(F.lit("<urn:capture:"), key, F.lit(":"), F.substring("digest", 1, 16), F.lit(f":{kind}>"))


def _record(headers: list[tuple[str, Column]], block: Column) -> Column:
    """A whole record without the two line ends that close it; headers that are null are left out."""
    lines = [F.lit("WARC/1.1")] + [F.concat(F.lit(f"{name}: "), value) for name, value in headers]
    return F.concat(F.concat_ws(CRLF, *lines, F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))),
                    F.lit(CRLF * 2), block)


def with_duplicates(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Add ``digest``, ``size`` and ``original``: for a repeated payload, the smallest id that has it.

    ``pages`` holds page_id, url and payload.  Payloads below ``least_bytes``
    are never revisits.  Counts are taken before any row is moved, and only
    repeated payloads take part in the join, so a page that many sites share
    does not gather in one task.
    """
    marked = pages.withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.octet_length("payload").cast("long"))
    firsts = materialize(marked.filter(F.col("size") >= least_bytes).groupBy("digest")
                         .agg(F.min("page_id").alias("original"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    narrow = marked.select("page_id", "digest").join(firsts, "digest").filter("page_id <> original").distinct()
    return marked.join(narrow, ["page_id", "digest"], "left")


def write_warc(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
               payload_column: str = "html", records_per_file: int = 3000, date: dt.datetime | None = None) -> None:
    """Write one transaction per page to gzip-compressed WARC files below ``path``.

    A null payload is archived as an empty one and a null url as an empty
    address.  The text writer closes each record with the two line ends that
    the format asks for, so a lost task is simply written again.  All records bear
    the capture time ``date`` (UTC), by default the present.
    """
    captured = ("WARC-Date", F.lit((date or dt.datetime.now(dt.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")))
    rows = with_duplicates(pages.select(F.col(id_column).alias("page_id"), F.coalesce(url_column, F.lit("")).alias("url"),
                                        F.coalesce(payload_column, F.lit("")).alias("payload")))
    revisit = F.col("original").isNotNull()
    address = F.regexp_replace("url", r"[\x00-\x20]", "%20")
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.col("size").cast("string"), F.lit(CRLF * 2))
    main = _record([
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")), ("WARC-Record-ID", _urn("page_id", "response")), captured,
        ("WARC-Target-URI", address), ("Content-Type", F.lit("application/http;msgtype=response")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")), ("WARC-Refers-To", F.when(revisit, _urn("original", "response"))),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
    ], F.when(revisit, head).otherwise(F.concat(head, "payload")))
    beside = [captured, ("WARC-Target-URI", address), ("WARC-Concurrent-To", _urn("page_id", "response"))]
    request = _record([("WARC-Type", F.lit("request")), ("WARC-Record-ID", _urn("page_id", "request")), *beside,
                       ("Content-Type", F.lit("application/http;msgtype=request"))],
                      F.concat(F.lit("GET "), address, F.lit(f" HTTP/1.1{CRLF * 2}")))
    metadata = _record([("WARC-Type", F.lit("metadata")), ("WARC-Record-ID", _urn("page_id", "metadata")), *beside,
                        ("Content-Type", F.lit("application/warc-fields"))],
                       F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(CRLF)))
    (rows.select(F.explode(F.array(request, main, metadata)).alias("value"))
     .write.option("lineSep", CRLF * 2).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path))


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.split(b":", 1) for line in head.split(b"\r\n")[1:] if b":" in line)
    return {name.strip().lower().decode(): value.strip().decode("utf-8", "replace") for name, value in pairs}


def records(stream):
    """(fields, block) of each record in a stream of uncompressed WARC data, read one at a time."""
    while line := stream.readline():
        if line.startswith(b"WARC/"):
            fields = _fields(line + b"".join(takewhile(bytes.strip, iter(stream.readline, b""))))
            yield fields, stream.read(int(fields["content-length"]))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string()] * 6 + [pa.int64(), pa.binary()]
    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
    return pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in RECORD_SCHEMA.split(", ")])


def read_records(spark: SparkSession, path: str, with_payloads: bool = True) -> DataFrame:
    """One row per record of the gzip-compressed or plain WARC files below ``path``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload: of a
    response as found in its block, of a revisit as its header fields say.
    Without ``with_payloads`` the blocks of both are left out.  A task holds the
    compressed files of about one partition, and unpacks them record by record.
    """
    def run(batches):
        for batch in batches:
            for data in batch.column(0):
                stream, rows, held = io.BytesIO(data.as_py()), [], 0
                if stream.getvalue()[:2] == b"\x1f\x8b":
                    stream = gzip.GzipFile(fileobj=stream)
                for fields, block in records(stream):
                    kind, digest, size = fields.get("warc-type"), fields.get("warc-payload-digest", ""), None
                    if kind in ("response", "revisit"):
                        head, _, payload = block.partition(b"\r\n\r\n")
                        size = int(_fields(head).get("content-length", len(payload)))
                        if kind == "response":
                            size, digest = len(payload), "sha256:" + hashlib.sha256(payload).hexdigest()
                        block = block if with_payloads else None
                    rows.append((fields.get("warc-record-id"), kind, fields.get("warc-concurrent-to"), fields.get("warc-refers-to"),
                                 fields.get("warc-target-uri"), digest.removeprefix("sha256:") or None, size, block))
                    held += len(block or b"")
                    if len(rows) == 1000 or held > 8_000_000:
                        yield _batch(rows)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(run, RECORD_SCHEMA)


def captures(found: DataFrame) -> DataFrame:
    """One nested row per capture: the response or revisit with its request and metadata.

    Records are brought together by the id they are concurrent to, in one
    grouping that keeps a single record of each kind.  A capture may lack its
    request or metadata, which are null then; stray ones without a response are
    left out.  Responses that share an id count as copies: there are as many
    captures, all with the fields of the greatest.
    """
    is_main = F.col("record_type").isin("response", "revisit")
    main = F.struct("record_type", "target_uri", "payload_digest", "payload_bytes", "refers_to", "block")

    def beside(kind):
        return F.max(F.when(F.col("record_type") == kind, F.struct("record_id", "target_uri", "block"))).alias(kind)

    joined = found.withColumn("capture", F.when(is_main, F.col("record_id")).otherwise(F.col("concurrent_to"))).groupBy("capture").agg(
        F.max(F.when(is_main, main)).alias("main"), beside("request"), beside("metadata"), F.count_if(is_main).cast("int").alias("copies"))
    return joined.select("*", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy")).select(
        F.col("capture").alias("record_id"), "main.*", "request", "metadata")


def page_of(record_id: Column | str) -> Column:
    """The page id inside a record id that ``write_warc`` made."""
    return F.regexp_extract(record_id, r"^<urn:capture:(-?\d+):", 1).try_cast("long")
