"""Build WARC records (ISO 28500) from pages, and read and write WARC files.

A record is stored as two binary columns. ``head`` holds everything before the payload: the WARC
header and, for HTTP records, the HTTP header. ``payload`` holds the rest of the block.
Concatenating both with a trailing blank line reproduces the record byte for byte.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    decode,
    encode,
    expr,
    format_string,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    struct,
    substring_index,
    when,
)

from habitmill.llm.batches import SLICE_BYTES, Batches
from habitmill.llm.staging import materialize

LINE_END = "\r\n"
BLANK_LINE = b"\r\n\r\n"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html;charset=utf-8\r\nContent-Length: %d\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "Page-ID"


def serialize_record(
    head: Column | str = "head", payload: Column | str = "payload"
) -> Column:
    return concat(head, payload, lit(BLANK_LINE))


def get_header_field(head: Column | str, name: str) -> Column:
    """Return the value of a WARC header field, or null if it is missing."""
    header = substring_index(decode(head, "ISO-8859-1"), BLANK_LINE.decode(), 1)
    value = regexp_extract(header, rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)", 1)
    return encode(nullif(value, lit("")), "ISO-8859-1").cast("string")


def build_page_records(
    pages: DataFrame,
    captured_at: datetime,
    revisit_bytes: int = 1000,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Build one WARC record per row of ``pages``, with the UTF-8 HTML as its payload.

    Payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest ID becomes
    the response, and the others become revisit records that refer to it and have no payload. Rows
    tied for the largest ID are all responses. A null ID sorts lowest, and its record has no
    ``Page-ID`` field. Null HTML is treated as empty, a null or empty URL becomes ``about:blank``,
    and line breaks in URLs are percent-encoded. Other columns are ignored. A naive ``captured_at``
    is interpreted as UTC.
    """
    captured_utc = (
        captured_at.astimezone(timezone.utc) if captured_at.tzinfo else captured_at
    )
    warc_date = captured_utc.strftime("%Y-%m-%dT%H:%M:%SZ")
    url = coalesce(nullif(col(url_col), lit("")), lit("about:blank"))
    for character in LINE_END:
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    payload = coalesce(col(html_col).cast("binary"), lit(b""))
    captures = (
        pages.select(col(id_col).cast("long"), url, payload)
        .toDF("page_id", "url", "payload")
        .withColumn("content", sha2("payload", 256))
        .withColumn(
            "record_id", _record_id("page_id", "url", "content", lit(warc_date))
        )
    )
    responses = (
        captures.filter(octet_length("payload") >= revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "record_id")).alias("response"),
            count("*").alias("pages"),
        )
        .filter("pages > 1")
    )
    is_revisit = expr(
        "response.page_id IS NOT NULL AND NOT page_id <=> response.page_id"
    )
    stored_payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    http_header = format_string(HTTP_HEADER_TEMPLATE, octet_length("payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(warc_date),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "content"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("response.record_id")),
        PAGE_ID_FIELD: col("page_id"),
        "Content-Type": lit("application/http;msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(stored_payload),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    head = concat_ws(LINE_END, lit("WARC/1.1"), *lines, lit(""), http_header)
    return captures.join(materialize(responses, "responses"), "content", "left").select(
        head.cast("binary").alias("head"), stored_payload.alias("payload")
    )


def write_files(records: DataFrame, path: str, records_per_file: int = 10_000) -> None:
    """Write records to a new directory as gzipped WARC files, one or more per task."""
    records.select(concat("head", "payload").cast("string")).write.options(
        lineSep=BLANK_LINE.decode(),
        compression="gzip",
        maxRecordsPerFile=records_per_file,
    ).text(path)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files under ``path``. Corrupt files raise an error.

    Each task holds one raw file in memory and decompresses it a few records at a time.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_parse_files, "head binary, payload binary")


def _record_id(*parts: Column | str) -> Column:
    """Build a deterministic name-based UUID so that a retried task writes the same record."""
    digest = md5(concat_ws(LINE_END, *parts))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _parse_files(batches: Batches) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            is_gzipped = stream.peek(2).startswith(b"\x1f\x8b")
            for head, payload in _parse_records(
                gzip.open(stream) if is_gzipped else stream, path.as_py()
            ):
                buffer.append({"head": head, "payload": payload})
                buffered_bytes += len(head) + len(payload)
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def _parse_records(stream: BinaryIO, path: str) -> Iterator[tuple[bytes, bytes]]:
    while header := stream.readline():
        while not header.endswith(BLANK_LINE) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"{path}: not a WARC header: {header[:80]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise ValueError(
                f"{path}: a record does not end where its Content-Length says"
            )
        is_http = re.search(rb"(?i)\r\nContent-Type:[ \t]*application/http", header)
        http_header, separator, payload = (
            block.partition(BLANK_LINE) if is_http else (b"", b"", block)
        )
        yield header + http_header + separator, payload
