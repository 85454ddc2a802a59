"""Tests byte-exact WARC round trips through files and the archive. All pages are synthetic."""

import gzip
import re
from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from habitmill.llm import plain_sql, queries, warc
from habitmill.llm.content_archive import ArchiveError, ContentArchive
from tests.llm.corpus import to_sorted_tuples, table, add_colliding_columns
from tests.support import assert_same_rows, get_data_folder

LARGE, JUST_SMALL = "é" * 500, "x" * 999
RECORD_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nPage-ID: 77\r\n\r\n\x00"
)
PAGES = [
    *((n, f"http://example.org/{n}", LARGE) for n in (1, 2, 10)),
    (10, "http://example.org/10", LARGE),
    (None, None, LARGE),
    (3, "", JUST_SMALL),
    (4, "http://example.org/é\r\nWARC-Type: revisit", JUST_SMALL),
    (5, "http://example.org/", None),
    (6, "http://example.org/", ""),
    (None, "http://example.org/", RECORD_LIKE_PAYLOAD),
    (8, "http://example.org/", "long " * 1_000_000),
]


@pytest.fixture
def pages(spark):
    df = table(spark, PAGES, "page_id long, url string, html string")
    return add_colliding_columns(df, "head", "payload", "content")


def record(warc_type: str, block: bytes, extra_headers: str = "") -> bytes:
    header = f"WARC/1.0\r\nwarc-type:  {warc_type}\r\n{extra_headers}content-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def whole(records):
    return to_sorted_tuples(records.select(warc.serialize_record()).collect())


def test_round_trip_query_matches_reference_sql(spark, pages, tmp_path):
    pages.write.parquet(f"{tmp_path}/odd/pages.parquet")
    pages.limit(0).write.parquet(f"{tmp_path}/empty/pages.parquet")
    glob_by_folder = {
        get_data_folder("sf0.001"): "",
        f"{tmp_path}/odd": "/part*",
        f"{tmp_path}/empty": "/part*",
    }
    for folder, part_glob in glob_by_folder.items():
        path = f"{folder}/pages.parquet{part_glob}"
        with duckdb.connect() as connection:
            connection.execute(f"CREATE VIEW pages AS FROM read_parquet('{path}')")
            expected = connection.sql(plain_sql.WARC_ROUND_TRIP).to_arrow_table()
        assert_same_rows(queries.warc_round_trip(spark, folder), expected)


def test_pages_round_trip_through_archive_and_files(spark, pages, tmp_path):
    records = warc.build_page_records(pages, datetime(2024, 1, 29, 12))
    archive = ContentArchive.create(records, f"{tmp_path}/archive")
    assert archive.payloads().count() == 5
    restored = archive.records()
    original = whole(records)
    assert to_sorted_tuples(restored.select("record").collect()) == original

    warc.write_files(restored, f"{tmp_path}/files", records_per_file=2)
    assert whole(warc.read_files(spark, f"{tmp_path}/files")) == original
    for (record_bytes,) in original:
        header, _, rest = record_bytes.partition(b"\r\n\r\n")
        assert int(re.search(rb"Content-Length: (\d+)", header)[1]) == len(rest) - 4
        assert b"\r\nWARC-Date: 2024-01-29T12:00:00Z\r\n" in header


def test_external_records_are_preserved_byte_for_byte(spark, tmp_path):
    content_type_header = "Content-Type: application/http; msgtype=response\r\n"
    image = bytes(range(256))
    http_response = b"HTTP/1.0 200 OK\r\nX: \xff\r\n\r\n" + image
    external_records = [
        record("warcinfo", b"software: none\r\n\r\n"),
        record(
            "response", http_response, f"{content_type_header}WARC-Record-ID: <a>\r\n"
        ),
        record("resource", image),
        record(
            "revisit",
            b"HTTP/1.0 304 Same\r\n\r\nstub",
            f"{content_type_header}WARC-Refers-To: <a>\r\n",
        ),
        record("revisit", b"", "WARC-Refers-To: <elsewhere>\r\n"),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/plain.warc").write_bytes(b"".join(external_records[:2]))
    (tmp_path / "in/members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, external_records[2:]))
    )
    archive = ContentArchive.create(
        warc.read_files(spark, f"{tmp_path}/in"), f"{tmp_path}/archive"
    )
    actual = {row.record: row.full_payload for row in archive.records().collect()}
    assert actual == dict(
        zip(external_records, [b"software: none\r\n\r\n", image, image, image, None])
    )
    assert archive.payloads().filter(col("payload") == image).count() == 1


def test_truncated_file_raises_error(spark, tmp_path):
    # Deliberately corrupted for this test.
    (tmp_path / "cut.warc").write_bytes(record("resource", b"0123456789")[:-9])
    with pytest.raises(PySparkException, match="Content-Length"):
        warc.read_files(spark, str(tmp_path)).collect()


def test_detects_corrupted_payload(spark, tmp_path):
    records = table(
        spark, [(b"head", b"payload"), (None, None)], "head binary, payload binary"
    )
    archive = ContentArchive.create(records, str(tmp_path / "archive"))
    assert archive.records().count() == 2
    # Deliberately corrupt the archive by writing different bytes under an existing content address.
    corrupted_data = {
        "address": [archive.heads().first().address],
        "payload": [b"forged"],
    }
    pq.write_table(
        pa.table(corrupted_data), tmp_path / "archive/payloads/forged.parquet"
    )
    with pytest.raises(PySparkException, match="altered payload"):
        archive.records().collect()


def test_rejects_hash_collisions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda payload, bits: length(payload).cast("string"))
    records = table(
        spark, [(b"", b"one"), (b"", b"two")], "head binary, payload binary"
    )
    with pytest.raises(ArchiveError):
        ContentArchive.create(records, str(tmp_path / "archive"))
