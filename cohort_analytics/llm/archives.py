"""Web archives (WARC): writing pages as records, and reading archives that may be damaged.

The writer stores each distinct payload once; further pages with it become ``revisit`` records
that name the page that holds it. Records end in two line breaks, which Spark's text writer
adds, so archives are written, committed and retried like any other Spark output.

The reader takes plain archives and archives of gzip members. It checks each record's version
line, headers, length, end and payload digest. Where a check fails it looks for the next
member or version line at which a whole valid record begins, goes on from there, and reports
the bytes between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import materialize
from .joins import broadcast_if_small

RECORDS_PER_FILE = 4096
FILE_BYTES = 128 << 20
_END = "\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_START = re.compile(rb"\x1f\x8b\x08|WARC/\d\.\d\r\n")
_VERSION = re.compile(rb"WARC/\d\.\d\r\n")


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1: each 40 bits of it are eight digits of base 32."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0,
                   records_per_file: int = RECORDS_PER_FILE, file_bytes: int = FILE_BYTES) -> None:
    """Write a record for each row of ``pages(page_id, url, html)`` below ``folder``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the largest page_id is
    the response and the others revisit it; rows that repeat its page_id are responses too. A
    null html is an empty payload, a null url an empty address. Rows without page_id are left out.

    An archive has at most ``records_per_file`` records and ``file_bytes`` of payloads; a larger
    payload has an archive of its own. For that, pages of like size are written together, those
    of up to 32 times the size with a 32nd of the records in each file.
    """
    pages = pages.where("page_id is not null").select(
        "page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20").alias("url"),
        F.coalesce("html", F.lit("")).alias("payload"))
    pages = pages.withColumn("digest", base32_sha1(F.col("payload")))
    shared = materialize(
        pages.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n"), "shared")
    placed = pages.join(broadcast_if_small(shared), "digest", "left")
    again = ((F.col("holder") != F.col("page_id")) & (F.octet_length("payload") >= least_bytes))

    def header(kind: str, more: list[Column], length: Column) -> Column:
        return F.concat(F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:page:"), "page_id",
                        F.lit(">\r\nWARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
                        F.lit("\r\nWARC-Target-URI: "), "url", F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest",
                        *more, F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
                        length, F.lit(_END + _HTTP))

    refers = [F.lit(f"\r\nWARC-Profile: {_PROFILE}\r\nWARC-Refers-To: <urn:page:"), F.col("holder"), F.lit(">")]
    record = F.when(again, header("revisit", refers, F.lit(len(_HTTP)))).otherwise(
        F.concat(header("response", [], F.octet_length("payload") + len(_HTTP)), "payload"))
    size = F.lit(0)
    for step in range(1, math.ceil(math.log(records_per_file, 32)) + 1):
        size = F.when(F.octet_length("payload") * records_per_file > file_bytes * 32 ** (step - 1), step).otherwise(size)
    sizes = [r[0] for r in pages.select(size.alias("size")).distinct().collect()]
    for i, step in enumerate(sorted(sizes) or [0]):
        (placed.where(size == step).select(record.alias("value"))
         .write.mode("append" if i else "errorifexists").option("lineSep", _END)
         .option("maxRecordsPerFile", max(1, records_per_file // 32 ** step)).text(folder))


def parse_record(data: bytes, start: int = 0) -> tuple[int, dict[str, str], bytes] | None:
    """End, headers and payload of the valid record that begins at ``start``, else None."""
    version = _VERSION.match(data, start)
    body = data.find(b"\r\n\r\n", start) + 4
    if not version or body < 4:
        return None
    lines = data[version.end():body - 4].decode("utf-8", "replace").split("\r\n")
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        return None
    end = body + int(length)
    if data[end:end + 4] != b"\r\n\r\n":
        return None
    block = data[body:end]
    payload = block.partition(b"\r\n\r\n")[2] if "application/http" in headers.get("content-type", "") else block
    kind, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if (kind == "sha1" and headers.get("warc-type") != "revisit"
            and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        return None
    return end + 4, headers, payload


def _parse_any(data: bytes, start: int) -> tuple[int, list[tuple[dict[str, str] | None, bytes]]] | None:
    """End and records of the valid record, or of the gzip member with valid records, that begins at ``start``.

    Gaps between the records of a member have no headers.
    """
    if not data.startswith(b"\x1f\x8b\x08", start):
        found = parse_record(data, start)
        return found and (found[0], [found[1:]])
    member = zlib.decompressobj(31)
    try:
        content = member.decompress(memoryview(data)[start:])
    except zlib.error:
        return None
    records = [found[2:] for found in salvage(content)] if member.eof else []
    if all(headers is None for headers, _ in records):
        return None
    return len(data) - len(member.unused_data), records


def salvage(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes]]:
    """Yield (start, end, headers, payload) of each record, with headers None for a gap.

    What a gzip member holds has the start and end of the member.
    """
    at = 0
    while at < len(data):
        found, start = _parse_any(data, at), at
        while not found:
            candidate = _START.search(data, start + 1)
            if not candidate:
                yield at, len(data), None, b""
                return
            start = candidate.start()
            found = _parse_any(data, start)
        if start > at:
            yield at, start, None, b""
        for headers, payload in found[1]:
            yield start, found[0], headers, payload
        at = found[0]


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record and every gap of the archives in ``folder``.

    Columns: file, start, end (bytes of the file, or of its gzip members), quarantined (true for a
    gap, whose other columns are null), page_id (null in records of other writers), record_id,
    record_type, url, refers_to (page_id), payload_digest, payload_bytes, and payload unless
    ``payloads`` is false. A revisit has no payload of its own. An archive is read by one task,
    so its size should stay below a few hundred MB, as the writer's do.
    """
    schema = ("file string, start bigint, end bigint, quarantined boolean, page_id bigint, record_id string, "
              "record_type string, url string, refers_to bigint, payload_digest string, payload_bytes bigint"
              + ", payload binary" * payloads)
    names = [field.split()[0] for field in schema.split(", ")]

    def page(urn: str | None) -> int | None:
        match = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
        return int(match[1]) if match else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.string(), pa.string(), pa.string(),
                 pa.int64(), pa.string(), pa.int64(), pa.binary()][:len(names)]
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = []
                for start, end, headers, payload in salvage(content.as_py()):
                    if headers is None:
                        rows.append((path, start, end, True) + (None,) * 8)
                        continue
                    own = headers.get("warc-type") != "revisit"
                    record = headers.get("warc-record-id")
                    rows.append((path, start, end, False, page(record), record, headers.get("warc-type"),
                                 headers.get("warc-target-uri"), page(headers.get("warc-refers-to")),
                                 headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                                 len(payload) if own else None, payload if own else None))
                columns = list(zip(*rows)) or [[]] * 12
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    files = spark.read.format("binaryFile").load(folder)
    return files.select("path", "content").mapInArrow(read, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give each revisit the ``payload_bytes`` of the response it refers to; gaps go."""
    records = materialize(records.where("not quarantined"), "records")
    held = (records.where("record_type = 'response'")
            .groupBy(F.col("page_id").alias("holder")).agg(F.max("payload_bytes").alias("held_bytes")))
    revisits = records.where("record_type = 'revisit'").join(held, F.col("refers_to") == F.col("holder"), "left")
    return records.where("record_type <> 'revisit'").unionByName(
        revisits.withColumn("payload_bytes", F.col("held_bytes")).select(*records.columns))
