"""Web archives packed in ZIP files: write pages, and read records in place.

An archive is a ZIP file with two stored (uncompressed) members:
``archive/data.warc.gz`` holds WARC records, each a gzip member of its own, and
``indexes/index.cdxj`` says where each record lies. The reader parses the end
record, the central directory and their ZIP64 forms, locates both members, and
reads single records by byte range; no member is extracted.

Pages with equal payloads are stored once. The page with the smallest id is a
``response``; the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import struct
import zipfile
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DATA = "archive/data.warc.gz"
INDEX = "indexes/index.cdxj"
MIN_SHARED_BYTES = 100
ARCHIVE_BYTES = 8 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_TYPE = ("record_id string, record_type string, refers_to string, url string, "
               "payload_bytes long, payload_digest string, payload binary")


def _record(page: dict) -> bytes:
    revisit = page["refers_to"] is not None
    payload = b"" if revisit else page["payload"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}\r\n\r\n".encode()
    head = {"WARC-Type": "revisit" if revisit else "response",
            "WARC-Record-ID": f"<urn:page:{page['id']}>",
            "WARC-Target-URI": " ".join((page["url"] or "").split()),
            "WARC-Payload-Digest": f"sha256:{page['digest']}",
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(http) + len(payload)}
    if revisit:
        head |= {"WARC-Refers-To": f"<urn:page:{page['refers_to']}>", "WARC-Profile": PROFILE}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + http + payload + b"\r\n\r\n"


def _archive(records: list[bytes], ids: list[str]) -> bytes:
    """A ZIP file of the records, with a line feed as its comment."""
    out, at, index = io.BytesIO(), 0, []
    for record_id, record in zip(ids, records):
        index.append(json.dumps({"id": record_id, "offset": at, "length": len(record)}))
        at += len(record)
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
        archive.comment = b"\n"
        for name, content in ((DATA, b"".join(records)), (INDEX, "\n".join(index).encode())):
            with archive.open(zipfile.ZipInfo(name), "w", force_zip64=True) as member:
                member.write(content)
    return out.getvalue()


def _archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records: list[bytes] = []
    ids: list[str] = []
    held = 0
    for batch in batches:
        for row in batch.to_pylist():
            page = row | {"payload": (row["html"] or "").encode()}
            records.append(gzip.compress(_record(page), 3, mtime=0))
            ids.append(f"{page['id']}")
            held += len(records[-1])
            if held >= ARCHIVE_BYTES:
                yield pa.record_batch({"archive": [_archive(records, ids)[:-1]]})
                records, ids, held = [], [], 0
    if records:
        yield pa.record_batch({"archive": [_archive(records, ids)[:-1]]})


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> None:
    """Write ``pages`` as archives of about ARCHIVE_BYTES into the new ``folder``.

    A null html is an empty payload. Payloads under MIN_SHARED_BYTES, and pages
    with a null id, are always responses. Rows that repeat an id are written
    each, of the same type if their payloads are equal. Spark's text writer
    puts one archive into each file, so any file system that Spark knows will
    do and failed tasks leave no part files; the line feed that it appends is
    the archive's comment.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("html"),
                        F.sha2(html, 256).alias("digest"))
    large = rows.where(F.octet_length("html") >= MIN_SHARED_BYTES).select("id", "digest")
    first = large.groupBy("digest").agg(F.min("id").alias("refers_to"))
    again = large.join(first, "digest").where("id != refers_to").distinct()
    (rows.join(again.hint("shuffle_hash"), ["id", "digest"], "left").mapInArrow(_archives, "archive binary")
     .select(F.col("archive").cast("string")).write.option("maxRecordsPerFile", 1).text(folder))


def zip_members(read: Callable[[int, int], bytes], size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of each stored member's content. ``read(offset, length)`` fetches a byte range."""
    tail_at = max(0, size - 65_557)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no end of central directory: not a ZIP file, or cut short")
    _, _, _, n, length, at, _ = struct.unpack_from("<4H2IH", tail, end + 4)
    if n == 0xFFFF or 0xFFFFFFFF in (length, at):
        locator = tail_at + end - 20
        _, _, record, _ = struct.unpack("<IIQI", read(locator, 20))
        n, length, at = struct.unpack_from("<QQQ", read(record, 56), 32)
    directory, members, place = read(at, length), {}, 0
    for _ in range(n):
        method, = struct.unpack_from("<H", directory, place + 10)
        packed, full, name_n, extra_n, note_n = struct.unpack_from("<IIHHH", directory, place + 20)
        header, = struct.unpack_from("<I", directory, place + 42)
        name = directory[place + 46:place + 46 + name_n].decode()
        extra = directory[place + 46 + name_n:place + 46 + name_n + extra_n]
        while len(extra) >= 4:
            kind, own = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64: only the fields that are at their limit above, in this order
                wide = iter(struct.unpack_from(f"<{own // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + own:]
        if method == 0:
            own_name, own_extra = struct.unpack_from("<HH", read(header + 26, 4))
            members[name] = header + 30 + own_name + own_extra, packed
        place += 46 + name_n + extra_n + note_n
    return members


def _headers(block: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:])


def parse_record(raw: bytes) -> tuple:
    """A row of RECORD_TYPE from one gzipped WARC record."""
    head, _, rest = gzip.decompress(raw).partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    kind = warc["WARC-Type"]

    def page(name: str) -> str | None:
        return warc[name].removeprefix("<urn:page:").removesuffix(">") if name in warc else None

    digest = hashlib.sha256(payload).hexdigest() if kind == "response" else warc["WARC-Payload-Digest"].removeprefix("sha256:")
    length = len(payload) if kind == "response" else int(_headers(http)["Content-Length"])
    return page("WARC-Record-ID"), kind, page("WARC-Refers-To"), warc["WARC-Target-URI"], length, digest, payload


def read_archive(read: Callable[[int, int], bytes], size: int) -> Iterator[tuple]:
    """All records of an archive, each fetched by its own byte range."""
    members = zip_members(read, size)
    start, _ = members[DATA]
    for line in bytes(read(*members[INDEX])).splitlines():
        entry = json.loads(line)
        yield parse_record(read(start + entry["offset"], entry["length"]))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all archives in ``folder``; payloads of revisits are empty."""
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORD_TYPE.split(", ")]
        for batch in batches:
            for content in batch.column(0):
                held = content.as_buffer()
                rows = read_archive(lambda at, n: held[at:at + n].to_pybytes(), held.size)
                while part := list(islice(rows, 500)):
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(
                        zip(*part), [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()])], names)

    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
            .select("content").mapInArrow(records, RECORD_TYPE))
