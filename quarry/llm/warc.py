"""Web archives (WARC 1.1): writing page captures and assembling them again.

A capture is three records: the request, the response (or a revisit that refers to
an earlier response with the same payload) and metadata. Request and metadata
name the response in `WARC-Concurrent-To`. Reading follows these identifiers and
returns one nested row for each capture.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import staged

VERSION = "WARC/1.1"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_END = "\r\n"

RECORD = "id string, type string, concurrent_to string, refers_to string, uri string, payload_bytes long, payload_digest string, payload binary"


def base32_sha1(payload: Column) -> Column:
    """The payload's SHA-1 in upper-case base32, as WARC digests are written."""
    digits = F.sha1(payload)
    groups = [F.conv(F.substring(digits, 1 + 5 * k, 5), 16, 10).cast("int") for k in range(8)]
    return F.concat(*[F.substring(F.lit(_BASE32), F.shiftright(g, s).bitwiseAND(31) + 1, F.lit(1)) for g in groups for s in (15, 10, 5, 0)])


def _lines(*pairs: tuple[str, Column | str]) -> Column:
    return F.concat(*[F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit(_END)) for name, value in pairs])


def _record(kind: str | Column, record_id: Column, more: Column, content_type: str, block: Column) -> Column:
    head = _lines(("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Date", F.col("date")),
                  ("Content-Type", content_type), ("Content-Length", F.octet_length(block).cast("string")))
    return F.concat(F.lit(VERSION + _END), head, more, F.lit(_END), block)


def write_archive(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", body: str = "html",
                  date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write each page as a capture to gzip-compressed WARC files under `path`.

    Of pages with equal bodies of at least `least_bytes` bytes, the one with the
    smallest key is written as a response and the others as revisits of it;
    shorter bodies are always responses. A null body is an empty payload and a null URL is empty.
    Line breaks in a URL are percent-encoded.
    """
    text = F.coalesce(F.col(body), F.lit(""))
    rows = pages.select(F.col(key).cast("string").alias("name"), F.col(key).alias("key"), F.coalesce(F.col(url), F.lit("")).alias("url"),
                        text.alias("payload"), base32_sha1(text.cast("binary")).alias("digest"))
    known = rows.select("key", "digest", F.octet_length("payload").alias("n"))
    firsts = staged(known.where(F.col("n") >= least_bytes).groupBy("digest")
                    .agg(F.min("key").alias("first"), F.count("*").alias("copies")).where("copies > 1").select("digest", "first"))
    again = staged(known.where(F.col("n") >= least_bytes).join(firsts, "digest").where("key > first")
                   .select("key", F.col("first").cast("string").alias("first")).distinct())
    urn = lambda kind, name: F.concat(F.lit(f"<urn:capture:{kind}:"), name, F.lit(">"))
    answer = urn("response", F.col("name"))
    uri = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    with_answer = _lines(("WARC-Concurrent-To", answer))
    status = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _lines(("Content-Type", "text/html; charset=utf-8"),
                                                          ("Content-Length", F.octet_length("payload").cast("string"))), F.lit(_END))
    target = _lines(("WARC-Target-URI", uri), ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))))
    records = F.array(
        _record("request", urn("request", F.col("name")), F.concat(_lines(("WARC-Target-URI", uri)), with_answer),
                "application/http; msgtype=request", F.concat(F.lit("GET "), uri, F.lit(" HTTP/1.1\r\n\r\n"))),
        F.when(F.col("first").isNull(), _record("response", answer, target, "application/http; msgtype=response", F.concat(status, F.col("payload"))))
        .otherwise(_record("revisit", answer, F.concat(target, _lines(
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            ("WARC-Refers-To", urn("response", F.col("first"))))), "application/http; msgtype=response", status)),
        _record("metadata", urn("metadata", F.col("name")), with_answer, "application/warc-fields", _lines(("capture", F.col("name")))))
    (rows.withColumn("date", F.lit(date)).join(again, "key", "left").select(F.explode(records).alias("value"))
     .write.option("lineSep", _END * 2).option("compression", "gzip").text(path))


def _parse(record: bytes, with_payload: bool) -> tuple:
    """Columns of RECORD from one record without its version line."""
    head, _, rest = record.partition(b"\r\n\r\n")
    field = dict(_fields(head))
    block = rest[:int(field.get("content-length", 0))]
    kind, digest, payload, size = field.get("warc-type"), field.get("warc-payload-digest"), block, len(block)
    if field.get("content-type", "").startswith("application/http"):
        status, _, payload = block.partition(b"\r\n\r\n")
        size = len(payload)
        if kind == "revisit":  # its payload is in the record it refers to; the response header tells the size
            size = int(dict(_fields(status)).get("content-length", 0))
    if kind == "response":
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (field.get("warc-record-id"), kind, field.get("warc-concurrent-to"), field.get("warc-refers-to"),
            field.get("warc-target-uri"), size, digest.removeprefix("sha1:") if digest else None, payload if with_payload else None)


def _fields(head: bytes) -> Iterator[tuple[str, str]]:
    for line in head.decode("utf-8", "replace").split("\r\n"):
        name, colon, value = line.partition(":")
        if colon:
            yield name.strip().lower(), value.strip()


def _missing(record: bytes) -> bool:
    """Whether the record's block is shorter than its declared length."""
    head, gap, block = record.partition(b"\r\n\r\n")
    return bool(gap) and len(block) < int(dict(_fields(head)).get("content-length", 0))


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all WARC files under `path`, one row each (see RECORD).

    Files are read as streams cut at the version line. A payload that itself holds
    such a line is put together again by its declared length, so files must be
    compressed, which keeps each one in a single task. `payloads=False` leaves payloads out.
    """
    parts = (spark.read.option("lineSep", VERSION + _END).text(path)
             .select(F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("file")))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("id", pa.string()), ("type", pa.string()), ("concurrent_to", pa.string()), ("refers_to", pa.string()),
                            ("uri", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        held, source = None, None
        for batch in batches:
            done = []
            for value, file in zip(batch.column(0), batch.column(1), strict=True):
                value, file = value.as_py(), file.as_py()
                if held is not None and file == source and _missing(held):
                    held += (VERSION + _END).encode() + value
                    continue
                if held:
                    done.append(_parse(held, payloads))
                held, source = value, file
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x, strict=True)) for x in done], schema)
        if held:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, _parse(held, payloads), strict=True))], schema)

    return parts.mapInArrow(parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row for each capture: `capture` (the response's identifier) and the records as structs.

    `request`, `response` (a response or revisit record) and `metadata` are null where the
    archive has no such record. Records that repeat an identifier count once.
    """
    whole = F.struct(*records.columns)
    part = lambda *kinds: F.max_by(F.when(F.col("type").isin(*kinds), whole), F.when(F.col("type").isin(*kinds), F.col("id")))
    return (records.where(F.col("type").isin("request", "response", "revisit", "metadata"))
            .groupBy(F.coalesce("concurrent_to", "id").alias("capture"))
            .agg(part("request").alias("request"), part("response", "revisit").alias("response"), part("metadata").alias("metadata")))


def archive_report(pages: DataFrame, path: str) -> DataFrame:
    """Write `pages` to an archive at `path`, read it back and describe each capture.

    Returns page_id, payload_bytes, payload_digest (SHA-1 of the payload), record_type and
    refers_to (for revisits the page that holds the payload).
    """
    write_archive(pages, path)
    captures = assemble_captures(read_records(pages.sparkSession, path, payloads=False).drop("payload"))
    name = lambda urn: F.regexp_extract(urn, r"^<urn:capture:response:(.*)>$", 1).cast("long")
    return captures.select(name(F.col("capture")).alias("page_id"), "response.payload_bytes", "response.payload_digest",
                           F.col("response.type").alias("record_type"), name(F.col("response.refers_to")).alias("refers_to"),
                           F.col("request.uri").alias("url"))
