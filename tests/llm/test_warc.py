"""Web archives read back what was written, whatever the segments' order."""

from __future__ import annotations

import gzip
import io

import pytest

from ratelens.llm import warc
from ratelens.llm.warc import (
    archived_pages,
    chunked,
    dechunked,
    page_record_table,
    page_records,
    parse_records,
    read_archives,
    write_archives,
)
from ratelens.llm.workspace import Workspace

PAGES = "page_id long, url string, html string, digest string"


def test_round_trip_with_copies_and_long_pages(spark):
    long = "ä<p>" * 30_000
    rows = [(5, "http://a.example/", "same", "x"), (2, None, "same", "x"), (9, "http://b.example/\r\nX: 1", long, None)]
    rows += [(3, "u", None, None), (4, "u", "", None), (7, "u", "0\r\n\r\n", None), (8, "u", long, None), (None, "u", "no id", None)]
    pages, work = spark.createDataFrame(rows, PAGES).repartition(4), Workspace(spark, "test-archives")
    archives = work.save(write_archives(page_record_table(pages), f"{work.root}/files"), "list")
    found = {":".join(row["record_id"].split(":")[:3]): row for row in read_archives(archives).collect()}
    assert {name: row["refers_to"].rpartition(":")[0] for name, row in found.items() if row["refers_to"]} == {
        "urn:page:5": "urn:page:2",
        "urn:page:4": "urn:page:3",
        "urn:page:9": "urn:page:8",
    }
    payloads = {name: bytes(row["payload"]).decode() for name, row in found.items() if row["record_type"] == "response"}
    assert payloads == {"urn:page:2": "same", "urn:page:3": "", "urn:page:7": "0\r\n\r\n", "urn:page:8": long}
    assert found["urn:page:9"]["payload_digest"] == warc.payload_digest(long.encode())
    assert archives.agg({"records": "sum"}).first()[0] > len(found)
    empty = work.save(write_archives(page_record_table(pages.limit(0)), f"{work.root}/none"), "no-list")
    assert read_archives(empty).count() == 0


def test_every_row_is_reported(spark, scratch):
    long = "text of a long page " * 5_000
    rows = [(1, "u", "a", None), (1, "u", "b", None), (2, "u", "b", None), (3, "u", long, None), (3, "u", long, None), (4, "u", long, None), (0, "u", "a", None)]
    path = f"{scratch}/pages.parquet"
    spark.createDataFrame(rows, PAGES).repartition(3).write.parquet(path)
    found = sorted(tuple(row) for row in archived_pages(spark, scratch).collect())
    digest = {text: warc.payload_digest(text.encode()) for text in ("a", "b", long)}
    assert found == sorted(
        [
            (0, 1, digest["a"], "response", None),
            (1, 1, digest["a"], "revisit", 0),
            (1, 1, digest["b"], "response", None),
            (2, 1, digest["b"], "revisit", 1),
            (3, len(long), digest[long], "response", None),
            (3, len(long), digest[long], "response", None),
            (4, len(long), digest[long], "revisit", 3),
        ]
    )


def archive_of(spark, path, records: list[bytes]):
    path.write_bytes(b"".join(gzip.compress(record) for record in records))
    return spark.createDataFrame([(str(path),)], "path string")


def test_segments_in_any_order_and_missing_ones(spark, tmp_path):
    payload = bytes(range(256)) * 500
    records = list(page_records("urn:x", "http://a.example/", payload, None))
    assert len(records) > 3
    (row,) = read_archives(archive_of(spark, tmp_path / "turned.warc.gz", records[::-1])).collect()
    assert bytes(row["payload"]) == payload and row["record_type"] == "response"
    with pytest.raises(Exception, match="segments do not add up"):
        read_archives(archive_of(spark, tmp_path / "short.warc.gz", records[:1] + records[2:])).collect()


def test_chunked_framing():
    for payload in (b"", b"x", b"\r\n" * 9000):
        assert dechunked(chunked(payload)) == payload
    assert dechunked(b"3;name=value\r\nabc\r\n0\r\nTrailer: x\r\n\r\n") == b"abc"
    with pytest.raises(ValueError):
        dechunked(b"2\r\nabc\r\n0\r\n\r\n")


def test_records_have_their_headers():
    stream = io.BytesIO(b"".join(page_records("urn:x", "http://a.example/", b"abc", "urn:y")))
    ((headers, content),) = parse_records(stream)
    assert headers["warc-type"] == "revisit" and headers["warc-refers-to"] == "<urn:y>" and content == warc.HTTP_HEAD
