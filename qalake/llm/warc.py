"""WARC archives of web pages: writing them from a table, and reading damaged ones.

Archives are written by Spark's text writer, one uncompressed file per task, so they can lie in any
store that Spark reaches. Equal payloads are stored once; the other pages become revisit records that
name the first. The reader takes plain files and files of gzip members. Where a record or a member
fails its checks, it searches for the next valid one, goes on from there, and reports the bytes
between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalake.llm.batches import map_columns
from qalake.llm.joins import beside
from qalake.session import written

END = "\r\n\r\n"
VERSION_LINE = re.compile(rb"WARC/\d\.\d\r?\n")
GZIP_START = b"\x1f\x8b\x08"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the SHA-1, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(pages: DataFrame, path: str, captured_at: str = "2024-01-01T00:00:00Z",
                   min_revisit_bytes: int = 0) -> None:
    """Write one record per row of `pages` (page_id, url, html) below `path`.

    Of the pages whose payloads are equal and have at least `min_revisit_bytes` bytes, the one with
    the smallest page_id is a response and the others are revisits of it. A null html is an empty
    payload, a null url an empty address. Rows that repeat a page_id each get a record.
    """
    html = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", F.sha1(html).alias("digest"), F.octet_length(html).alias("size")).where(
        F.col("size") >= min_revisit_bytes)
    first = digests.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
    # Written down, the firsts are a plain input of the next join, which may then split a digest that
    # very many pages share. The html itself is only ever joined by page_id.
    first, _ = written(first.where("copies > 1").drop("copies"), "first-pages")
    revisits = (
        digests.join(first, "digest").where(F.col("page_id") != F.col("first_id"))
        .select("page_id", "first_id").distinct()
    )
    revisits, path_of_revisits = written(revisits, "revisits")
    records = beside(pages.select("page_id", "url", html.alias("html")), revisits, path_of_revisits, "page_id", "left")

    def compose(ids: list, urls: list, payloads: list, firsts: list) -> tuple:
        return ([_record(*r, captured_at) for r in zip(ids, urls, payloads, firsts, strict=True)],)

    lines = map_columns(records, ["page_id", "url", "html", "first_id"], compose, "record string", [pa.string()],
                        ["record"])
    lines.write.option("lineSep", END).option("maxRecordsPerFile", 5_000).text(path)


def _record(page_id: int | None, url: str | None, html: str, first_id: int | None, captured_at: str) -> str:
    payload = html.encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}{END}"
    headers = {
        "WARC-Type": "response" if first_id is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": captured_at,
        "WARC-Target-URI": re.sub(r"\s", "%20", url or ""),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if first_id is not None:
        headers |= {"WARC-Profile": PROFILE, "WARC-Refers-To": _record_id(first_id)}
        html = ""
    block = http + html
    headers |= {"WARC-Block-Digest": f"sha1:{payload_digest(block.encode())}", "Content-Length": len(block.encode())}
    return "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n" + block


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


@dataclass
class Record:
    headers: dict[str, str]
    block: bytes
    offset: int  #: of the record, or of its gzip member, in the file


@dataclass
class Salvage:
    """What a damaged archive still holds: its records, and (start, end) of the bytes given up."""

    records: list[Record] = field(default_factory=list)
    gaps: list[tuple[int, int]] = field(default_factory=list)


def salvage(data: bytes) -> Salvage:
    """Read every intact record of a plain or gzip archive, and quarantine the bytes between them.

    A record is intact if its headers parse, its block has the stated length, the blank lines that
    end a record follow, and its block digest, where given, agrees.
    """
    found = Salvage()
    at = good = 0
    while at < len(data):
        member = _member(data, at) if data.startswith(GZIP_START, at) else None
        if member:
            inner = salvage(member[0])
            found.records += [Record(r.headers, r.block, at) for r in inner.records]
            end = member[1] if inner.records and not inner.gaps else None
        else:
            record, end = _parse(data, at)
            if record:
                found.records.append(record)
        if end is not None:
            if at > good:
                found.gaps.append((good, at))
            at = good = end
        else:
            at = _next_start(data, at + 1)
    if good < len(data):
        found.gaps.append((good, len(data)))
    return found


def _next_start(data: bytes, at: int) -> int:
    """The next place where a gzip member or a version line may begin."""
    line = VERSION_LINE.search(data, at)
    end = line.start() if line else len(data)
    member = data.find(GZIP_START, at, end)
    return member if member >= 0 else end


def _member(data: bytes, at: int) -> tuple[bytes, int] | None:
    """The content and the end of a gzip member whose checksum is right."""
    reader, parts = zlib.decompressobj(31), []
    while at < len(data) and not reader.eof:
        try:
            parts.append(reader.decompress(data[at : at + 65_536]))
        except zlib.error:
            return None
        at += 65_536
    return (b"".join(parts), min(at, len(data)) - len(reader.unused_data)) if reader.eof else None


def _parse(data: bytes, at: int) -> tuple[Record | None, int | None]:
    line = VERSION_LINE.match(data, at)
    head = re.compile(rb"\r?\n\r?\n").search(data, line.end() - 1) if line else None
    if not head:
        return None, None
    headers = {}
    for entry in data[line.end() : head.start()].decode("utf-8", "replace").splitlines():
        name, colon, value = entry.partition(":")
        if not colon:
            return None, None
        headers[name.strip().lower()] = value.strip()
    length = headers.get("content-length", "")
    end = head.end() + int(length) if length.isdecimal() else len(data) + 1
    block = data[head.end() : end]
    digest = headers.get("warc-block-digest", "").partition("sha1:")[2]
    if end > len(data) or data[end : end + 4] != END.encode() or digest and digest != payload_digest(block):
        return None, None
    return Record(headers, block, at), end + 4


def read_archives(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """One row per intact record and one per gap of all files below `path`.

    Records: file, offset, record_type, record_id, refers_to, url, payload, payload_bytes and
    payload_digest as captured (a revisit has no payload of its own, but states both). Gaps:
    record_type `gap`, offset, and gap_bytes. Empty files give no rows.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    fields = [("file", pa.string()), ("offset", pa.int64()), ("record_type", pa.string()), ("record_id", pa.string()),
              ("refers_to", pa.string()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
              ("payload_digest", pa.string()), ("gap_bytes", pa.int64())]
    schema = pa.schema(fields)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = salvage(content.as_buffer().to_pybytes())
                rows = [_row(name, r) for r in found.records]
                rows += [{"file": name, "offset": a, "record_type": "gap", "gap_bytes": b - a} for a, b in found.gaps]
                for start in range(0, len(rows), 1000):
                    yield pa.RecordBatch.from_pylist(rows[start : start + 1000], schema=schema)

    types = {pa.string(): "string", pa.int64(): "bigint", pa.binary(): "binary"}
    return files.select("path", "content").mapInArrow(read, ", ".join(f"`{n}` {types[t]}" for n, t in fields))


def _row(name: str, record: Record) -> dict:
    http, _, payload = record.block.partition(END.encode())
    stated = re.search(rb"(?i)\ncontent-length:\s*(\d+)", http)
    revisit = record.headers.get("warc-type") == "revisit"
    return {
        "file": name, "offset": record.offset, "record_type": record.headers.get("warc-type"),
        "record_id": record.headers.get("warc-record-id"), "refers_to": record.headers.get("warc-refers-to"),
        "url": record.headers.get("warc-target-uri"), "payload": None if revisit else payload,
        "payload_bytes": int(stated[1]) if revisit and stated else len(payload),
        "payload_digest": record.headers.get("warc-payload-digest", "").partition("sha1:")[2] if revisit
        else payload_digest(payload),
    }
