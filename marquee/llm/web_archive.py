"""Web archives (WARC) with an index that allows reading single records.

Pages are written as WARC 1.1 records, each its own gzip member, so a record can be read alone.
Of pages with equal payloads one is stored as a response; the others are revisit records, which
keep the headers and refer to it. Writing returns an index of file, offset, length, URL and
digest for every record. Readers start from the index: they select records there, sort them by
place, and read neighbouring ones with a single request.
"""

from __future__ import annotations

import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from itertools import tee

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint, scratch_path
from .files import NewFile, read_records

_INDEX = "page_id long, url string, digest string, file string, offset long, length long"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DATE = "1970-01-01T00:00:00Z"  # the pages carry no capture time


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC headers give it after ``sha1:``."""
    return b32encode(sha1(payload).digest()).decode()


def _one_line(value: str) -> str:
    return " ".join(value.split())


def build_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One gzip member with a response record, or a revisit record if ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": _DATE,
        "WARC-Target-URI": _one_line(url or "urn:unknown"),
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _PROFILE}
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    gzip = zlib.compressobj(3, wbits=31)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + gzip.flush()


def _headers(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])


def parse_record(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC headers, the HTTP headers and the payload of a record."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    headers = _headers(head)
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, _headers(http), payload


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [payload_digest((html.as_py() or "").encode()) for html in batch.column("html")]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), pa.array(digests, pa.string())], names=["page_id", "digest"])


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes a record for every row of ``pages`` (page_id, url, html) to ``folder``; returns the index.

    Of equal payloads the smallest page_id is the response, and rows that repeat this page_id
    are responses too. A null html is an empty payload. A row without page_id is a response, as
    nothing could name it. An empty table gives an empty index. Every executor must be able to
    open ``folder``.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    digests = reliable_checkpoint(pages.select("page_id", "html").mapInArrow(_digests, "page_id long, digest string"))
    counted = digests.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    first = reliable_checkpoint(counted.filter("copies > 1"))  # stored, so that the join can split a large group of copies
    copies = digests.join(first, "digest").filter("page_id <> first_id").groupBy("page_id").agg(F.collect_set(F.struct("digest", "first_id")).alias("copied"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = None
        for batch in batches:
            file = file or NewFile(folder, ".warc.gz")
            rows = []
            for page in zip(*(batch.column(c) for c in ("page_id", "url", "html", "copied")), strict=True):
                page_id, url, html, copied = (x.as_py() for x in page)
                payload = (html or "").encode()
                digest = payload_digest(payload)
                refers_to = next((c["first_id"] for c in copied or () if c["digest"] == digest), None)
                record = build_record(page_id, url, payload, digest, refers_to)
                rows.append((page_id, url, digest, file.name, file.add(record), len(record)))
            columns = zip(*rows, strict=True) if rows else [()] * 6
            types = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["page_id", "url", "digest", "file", "offset", "length"])
        if file:
            file.close()

    return reliable_checkpoint(pages.join(copies, "page_id", "left").mapInArrow(write, _INDEX))


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists, which may be any selection of the whole index.

    Returns (page_id, url, record_type, refers_to, payload, payload_bytes, payload_digest). A
    revisit has a null payload; size and digest are those of the full one. A stored payload that
    doesn't match its digest is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places = tee(batch.to_pylist())
            done, size = [], 0
            for row, member in zip(rows, read_records(folder, ((r["file"], r["offset"], r["length"]) for r in places)), strict=True):
                headers, http, payload = parse_record(member)
                digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                response = headers["WARC-Type"] == "response"
                if response and payload_digest(payload) != digest:
                    raise ValueError(f"record at {row['offset']} of {row['file']} is damaged")
                refers_to = None if response else int(headers["WARC-Refers-To"].removesuffix(">").rpartition(":")[2])
                done.append((row["page_id"], row["url"], headers["WARC-Type"], refers_to, payload.decode() if response else None, int(http["Content-Length"]), digest))
                size += len(payload)
                if size > 1 << 24:
                    yield _pages(done)
                    done, size = [], 0
            yield _pages(done)

    stretch = F.floor(F.col("offset") / (32 << 20))
    selected = index.select("page_id", "url", "file", "offset", "length").repartition("file", stretch).sortWithinPartitions("file", "offset")
    return selected.mapInArrow(read, "page_id long, url string, record_type string, refers_to long, payload string, payload_bytes long, payload_digest string")


def _pages(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * 7
    types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["page_id", "url", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest"])


def archive_and_read(pages: DataFrame) -> DataFrame:
    """Writes ``pages`` to new archives in the shared scratch folder and reads every record back."""
    folder = scratch_path(pages.sparkSession, "warc")
    return read_archives(write_archives(pages, folder), folder)
