"""Web archives (WARC 1.1): writing pages as records, and reading them back whole.

A payload is written once; later copies become ``revisit`` records that name
the first.  Long records are written as segments, a ``response`` and its
``continuation`` records.  Reading groups the segments of a record by their
origin, orders them by number, verifies the total length and decodes the
chunked transfer framing of the HTTP response.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.files import new_file, open_file, spread
from ratelens.llm.workspace import Workspace
from ratelens.sources.tables import table_path

# Content bytes of a record before it is continued in another.
SEGMENT_BYTES = 32 << 10
# Compressed bytes after which a task begins a new archive.
ARCHIVE_BYTES = 64 << 20
# Bytes of one chunk of the transfer framing.
CHUNK_BYTES = 8 << 10
# Payloads from this size on become revisits when they repeat.
MIN_REVISIT_BYTES = 0
DATE = "2024-01-01T00:00:00Z"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

_SEGMENTS = (
    "record_id string, record_type string, refers_to string, payload_digest string, "
    "segment int, total_length long, content binary"
)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """A payload in chunked transfer framing."""
    parts = [payload[k : k + CHUNK_BYTES] for k in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%s\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def dechunked(framed: bytes) -> bytes:
    """The payload of chunked transfer framing; chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        line = framed.index(b"\r\n", at)
        size = int(framed[at:line].split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        if framed[line + 2 + size : line + 4 + size] != b"\r\n":
            raise ValueError(f"chunk at byte {at} does not end where its size says")
        parts.append(framed[line + 2 : line + 2 + size])
        at = line + 4 + size


def http_payload(block: bytes) -> bytes:
    """The body of an HTTP response, without transfer framing."""
    head, _, body = block.partition(b"\r\n\r\n")
    framed = any(
        name.strip().lower() == b"transfer-encoding" and b"chunked" in value.lower()
        for name, _, value in (line.partition(b":") for line in head.split(b"\r\n")[1:])
    )
    return dechunked(body) if framed else body


def _record(headers: dict[str, str | int | None], content: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(content)}", "", ""])
    return head.encode() + content + b"\r\n\r\n"


def page_records(record_id: str, url: str | None, payload: bytes, refers_to: str | None) -> Iterator[bytes]:
    """The WARC records of one page, each to be stored on its own."""
    common = {"WARC-Date": DATE, "WARC-Target-URI": " ".join(url.split()) if url else None}
    digest = f"sha1:{payload_digest(payload)}"
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers = {"WARC-Type": "revisit", "WARC-Record-ID": f"<{record_id}>", "WARC-Refers-To": f"<{refers_to}>"}
        yield _record(headers | common | {"WARC-Payload-Digest": digest, "WARC-Profile": profile}, HTTP_HEAD)
        return
    block = HTTP_HEAD + chunked(payload)
    parts = [block[k : k + SEGMENT_BYTES] for k in range(0, len(block), SEGMENT_BYTES)]
    for number, part in enumerate(parts, 1):
        segmented = {"WARC-Segment-Number": number} if len(parts) > 1 else {}
        if number == 1:
            headers = {"WARC-Type": "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Payload-Digest": digest}
        else:
            headers = {"WARC-Type": "continuation", "WARC-Record-ID": f"<{record_id}:{number}>"}
            segmented["WARC-Segment-Origin-ID"] = f"<{record_id}>"
            if number == len(parts):
                segmented["WARC-Segment-Total-Length"] = len(block)
        yield _record(headers | common | segmented, part)


def parse_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and content of each record of an uncompressed stream."""
    while True:
        version = stream.readline()
        while version in (b"\r\n", b"\n"):
            version = stream.readline()
        if not version:
            return
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        content = stream.read(int(headers["content-length"]))
        if len(content) != int(headers["content-length"]):
            raise ValueError(f"record {headers.get('warc-record-id')} ends early")
        yield headers, content


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write ``records`` (``record_id, url, payload, refers_to``) as compressed archives under ``folder``.

    ``folder`` is a path or URI that all executors reach.  Each record is a
    gzip member of its own.  Returns the list of archives, ``path, records``,
    lazily: running it writes them.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sink, path, count = None, None, 0
        for batch in batches:
            for row in zip(*(batch.column(name) for name in ("record_id", "url", "payload", "refers_to"))):
                if sink is None:
                    (sink, path), count = new_file(folder, ".warc.gz"), 0
                for record in page_records(*(value.as_py() for value in row)):
                    sink.write(gzip.compress(record, compresslevel=4, mtime=0))
                    count += 1
                if sink.tell() >= ARCHIVE_BYTES:
                    sink.close()
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})
                    sink = None
        if sink is not None:
            sink.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    return records.select("record_id", "url", "payload", "refers_to").mapInArrow(write, "path string, records long")


def _segments(archives: DataFrame) -> DataFrame:
    def bare(value: str | None) -> str | None:
        return value.strip("<>") if value else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [
                *((name, pa.string()) for name in ("record_id", "record_type", "refers_to", "payload_digest")),
                ("segment", pa.int32()),
                ("total_length", pa.int64()),
                ("content", pa.binary()),
            ]
        )
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with open_file(path) as source, gzip.open(source) as stream:
                    rows, held = [], 0
                    for headers, content in parse_records(stream):
                        total = headers.get("warc-segment-total-length")
                        rows.append(
                            {
                                "record_id": bare(headers.get("warc-segment-origin-id") or headers["warc-record-id"]),
                                "record_type": headers["warc-type"],
                                "refers_to": bare(headers.get("warc-refers-to")),
                                "payload_digest": (headers.get("warc-payload-digest") or "").removeprefix("sha1:") or None,
                                "segment": int(headers.get("warc-segment-number", 0)),
                                "total_length": int(total) if total else None,
                                "content": content,
                            }
                        )
                        held += len(content)
                        if held > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return spread(archives.select("path")).mapInArrow(read, _SEGMENTS)


def read_archives(archives: DataFrame) -> DataFrame:
    """Records of the listed archives: ``record_id, record_type, refers_to, payload_digest, payload``.

    Segments may lie in different archives and in any order.  A record whose
    segments do not add up to its total length, or whose payload does not
    have its digest, fails the read.  A revisit has no payload of its own.
    """
    segments = _segments(archives)
    headers = ["record_id", "record_type", "refers_to", "payload_digest"]
    length = F.octet_length("content").cast("long").alias("total_length")
    whole = segments.filter("segment = 0").select(*headers, length, F.array("content").alias("parts"))
    continued = (
        segments.filter("segment > 0")
        .groupBy("record_id")
        .agg(
            F.max(F.when(F.col("segment") == 1, F.col("record_type"))).alias("record_type"),
            F.max("refers_to").alias("refers_to"),
            F.max("payload_digest").alias("payload_digest"),
            F.max("total_length").alias("total_length"),
            F.sort_array(F.collect_list(F.struct("segment", "content"))).alias("parts"),
        )
        .select(*headers, "total_length", "parts.content")
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = []
            for name, kind, _, digest, length, parts in zip(*batch.columns):
                content = b"".join(parts.as_py())
                if len(content) != length.as_py():
                    raise ValueError(f"segments do not add up: {name}")
                payloads.append(None if kind.as_py() == "revisit" else http_payload(content))
                if payloads[-1] is not None and digest.as_py() not in (None, payload_digest(payloads[-1])):
                    raise ValueError(f"payload of {name} does not have its digest")
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in range(4)), pa.array(payloads, pa.binary())],
                ["record_id", "record_type", "refers_to", "payload_digest", "payload"],
            )

    return whole.union(continued).mapInArrow(
        decode, "record_id string, record_type string, refers_to string, payload_digest string, payload binary"
    )


def page_record_table(pages: DataFrame) -> DataFrame:
    """Records for :func:`write_archives` from ``pages`` (``page_id, url, html``).

    Of pages with equal payloads, that with the smallest id is the response
    and the others revisit it.  Null html is an empty payload.  Pages without
    an id cannot be referred to and are left out.

    A record's id holds its page's id and payload, so a page id that occurs
    with several payloads has a record for each.  Rows that repeat both get a
    number after that id; revisits name the id without it.
    """
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    rows = pages.filter("page_id IS NOT NULL").select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    sizes = F.octet_length("payload").alias("size")
    copies = rows.select("page_id", "digest", sizes).groupBy("page_id", "digest", "size").agg(F.count(F.lit(1)).alias("copies"))
    firsts = copies.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    revisits = F.when((F.col("page_id") != F.col("first_id")) & (F.col("size") >= MIN_REVISIT_BYTES), F.col("first_id"))
    facts = copies.join(firsts, "digest").select("page_id", "digest", "copies", revisits.alias("first_id"))
    special = facts.filter("first_id IS NOT NULL OR copies > 1")
    repeat = F.when(F.col("copies") > 1, F.monotonically_increasing_id())
    return rows.join(special, ["page_id", "digest"], "left").select(
        F.concat_ws(":", F.lit("urn:page"), "page_id", "digest", repeat).alias("record_id"),
        "url",
        "payload",
        F.when(F.col("first_id").isNotNull(), F.concat_ws(":", F.lit("urn:page"), "first_id", "digest")).alias("refers_to"),
    )


def page_of(record_id: str) -> Column:
    """The page id in a column of record ids of :func:`page_record_table`."""
    return F.split(record_id, ":")[2].cast("long")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages as web archives, read them back and report each page's record and payload."""
    work = Workspace(spark, "archives")
    records = page_record_table(spark.read.parquet(table_path(source_dir, "pages")))
    archives = work.save(write_archives(records, f"{work.root}/files"), "list")
    found = work.save(
        read_archives(archives).select(
            page_of("record_id").alias("page_id"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            "payload_digest",
            "record_type",
            page_of("refers_to").alias("refers_to"),
        ),
        "records",
    )
    originals = found.filter("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), "payload_digest", F.col("payload_bytes").alias("original_bytes")
    )
    same = ["refers_to", "payload_digest"]
    sized = found.filter("record_type = 'revisit'").join(originals.dropDuplicates(same), same, "left")
    revisits = sized.withColumn("payload_bytes", F.col("original_bytes")).select(found.columns)
    return found.filter("record_type = 'response'").unionByName(revisits)
