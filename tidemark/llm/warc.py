"""Write web pages to WARC archives and read such archives one record after another.

Archives hold one gzip member for each record.  A page whose payload another page has too is
written as a revisit: a record without the payload that names the first page.  The reader
unpacks a member as its bytes arrive, cuts the record by its stated length, and checks its
digests.  Tasks open archives by themselves, so neither a whole archive nor more than a few
records are in memory at once.

Archives are opened through pyarrow's file systems (local or mounted folders, S3, GCS, HDFS).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote, unquote
from uuid import uuid4

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import run_dir
from tidemark.sources.tables import persist, read_table

#: An archive is closed once it has so many bytes.
ARCHIVE_BYTES = 256 << 20
#: Compressed bytes that are read at once.
CHUNK = 64 << 10
#: Payload bytes and records that the reader passes on at once.
BATCH_BYTES, BATCH_RECORDS = 16 << 20, 5_000
#: Payloads of so many bytes or more are written once.
REVISIT_BYTES = 0

ID = "urn:record:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_type string, key string, url string, payload_bytes long, payload_digest string, "
          "refers_to string, payload binary, problem string")


def open_file(path: str, mode: str) -> BinaryIO:
    """A stream over a file named by path or address; ``mode`` is ``r`` or ``w``."""
    system, place = fs.FileSystem.from_uri(re.sub("^file:/+", "/", re.sub("^s3[an]:", "s3:", path)))
    if mode == "r":
        return system.open_input_stream(place, compression=None)
    system.create_dir(place.rpartition("/")[0], recursive=True)
    return system.open_output_stream(place, compression=None)


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def pack(kind: str, headers: dict[str, str | None], block: bytes) -> bytes:
    """One record as a gzip member; headers without a value are left out."""
    lines = {"WARC-Type": kind, **headers, "WARC-Block-Digest": f"sha1:{digest(block)}", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in lines.items() if value is not None)
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def pack_page(key: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """The record of a page: its response, or a revisit if ``refers_to`` names another page."""
    name = lambda x: f"<{ID}{quote(x or '', safe='')}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {"WARC-Record-ID": name(key), "WARC-Date": date, "Content-Type": "application/http;msgtype=response",
               # A blank or a control character would end the address or the line.
               "WARC-Target-URI": url and re.sub("[\0-\x20\x7f]", lambda c: quote(c[0]), url),
               "WARC-Payload-Digest": f"sha1:{digest(payload)}"}
    if refers_to is None:
        return pack("response", headers, http + payload)
    return pack("revisit", headers | {"WARC-Refers-To": name(refers_to), "WARC-Profile": REVISIT_PROFILE}, http)


def unpack(stream: BinaryIO) -> Iterator[bytes]:
    """The gzip members of a stream, each unpacked as its bytes are read."""
    data = stream.read(CHUNK)
    while data:
        inflate, member = zlib.decompressobj(31), bytearray()
        while not inflate.eof:
            if not data:
                raise EOFError("the archive breaks off within a record")
            member += inflate.decompress(data)
            data = inflate.unused_data or stream.read(CHUNK)
        yield bytes(member)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse(member: bytes) -> dict:
    """The fields of :data:`RECORD` of one unpacked record."""
    head, _, rest = member.partition(b"\r\n\r\n")
    headers = _headers(head)
    length = headers.get("content-length", "")
    if not head.startswith(b"WARC/") or not length.isdecimal():
        raise ValueError("not a WARC record with a length")
    block, end = rest[: int(length)], rest[int(length):]
    if len(block) < int(length) or end != b"\r\n\r\n":
        raise ValueError("a record's length differs from the stated one")
    kind, payload, size = headers.get("warc-type"), block, len(block)
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = len(payload)
        if kind == "revisit":
            stated = _headers(http).get("content-length", "")
            size = int(stated) if stated.isdecimal() else None
    bare = lambda name: headers.get(name, "").removeprefix("sha1:")
    wrong = [name for name, data in (("block", block), ("payload", payload))
             if headers.get(f"warc-{name}-digest", "").startswith("sha1:") and bare(f"warc-{name}-digest") != digest(data)
             and (name, kind) != ("payload", "revisit")]
    name = lambda x: unquote(x.strip("<>").removeprefix(ID)) or None
    return {"record_type": kind, "key": name(headers.get("warc-record-id", "")), "url": headers.get("warc-target-uri"),
            "payload_bytes": size, "payload_digest": bare("warc-payload-digest") or digest(payload),
            "refers_to": name(headers.get("warc-refers-to", "")), "payload": None if kind == "revisit" else payload,
            "problem": f"wrong {' and '.join(wrong)} digest" if wrong else None}


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """The records of an archive in order.

    If the archive is damaged, the last record has only ``problem``, which says why the rest
    can't be read.  A record with a wrong digest has its fields and ``problem``.
    """
    try:
        for member in unpack(stream):
            yield parse(member)
    except (EOFError, ValueError, zlib.error) as fault:
        yield {"problem": str(fault)}


def write_archives(df: DataFrame, key: str, url: str, payload: str, folder: str, *,
                   revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Write a record for every row and return the written archives as ``path, records``.

    Of rows with equal payloads of at least ``revisit_bytes``, the one with the smallest key
    holds the payload and the others refer to it.  Rows that share the smallest key all hold
    it; rows without a key come last.  A null payload is empty.  Only archives in the result
    count: a task that was lost may leave others in ``folder``.
    """
    body = F.coalesce(F.col(f"`{payload}`").cast("binary"), F.lit(b""))
    pages = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{url}`").cast("string").alias("url"), body.alias("payload"), F.sha2(body, 256).alias("content"))
    first = (pages.where(F.octet_length("payload") >= revisit_bytes).groupBy("content")
             .agg(F.min("key").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    later = F.coalesce(F.col("key") > F.col("first"), F.lit(True))
    records = pages.join(first, "content", "left").select(
        F.col("key").cast("string").alias("key"), "url", "payload", F.when(later, F.col("first")).cast("string").alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        archive = None
        for batch in batches:
            batch = batch.astype(object).where(batch.notna(), None)
            for row in zip(batch["key"], batch["url"], batch["payload"], batch["refers_to"]):
                if archive is None:
                    path, size, records = f"{folder}/{uuid4().hex}.warc.gz", 0, 0
                    archive = open_file(path, "w")
                    archive.write(pack("warcinfo", {"WARC-Record-ID": f"<urn:uuid:{uuid4()}>", "WARC-Date": date,
                                                    "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
                record = pack_page(*row, date)
                archive.write(record)
                size, records = size + len(record), records + 1
                if size >= ARCHIVE_BYTES:
                    archive.close()
                    archive = None
                    yield pd.DataFrame({"path": [path], "records": [records]})
        if archive is not None:
            archive.close()
            yield pd.DataFrame({"path": [path], "records": [records]})

    return persist(records.mapInPandas(write, "path string, records long"), f"{folder}/archives")


def read_archives(archives: DataFrame, path: str = "path", *, payloads: bool = True) -> DataFrame:
    """The records of all archives, with the columns of :data:`RECORD`; one task reads an archive.

    Without ``payloads`` they are checked and left out.  See :func:`read_records` for damage.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORD.split(", ")]
        for batch in batches:
            for place in batch["path"]:
                held, size = [], 0
                with open_file(place, "r") as stream:
                    for record in read_records(stream):
                        size += len(record.get("payload") or b"") if payloads else 0
                        held.append(record if payloads else record | {"payload": None})
                        if size >= BATCH_BYTES or len(held) >= BATCH_RECORDS:
                            yield pd.DataFrame(held, columns=columns)
                            held, size = [], 0
                yield pd.DataFrame(held, columns=columns)

    paths = archives.select(F.col(f"`{path}`").alias("path")).where("path is not null")
    return paths.repartition(max(1, paths.count())).mapInPandas(read, RECORD)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list their records as read back from the archives."""
    archives = write_archives(read_table(spark, folder, "pages"), "page_id", "url", "html", run_dir(spark, "warc"))
    number = lambda c: F.col(c).cast("long").alias(c)
    return (read_archives(archives, payloads=False).where("record_type is null or record_type <> 'warcinfo'")
            .select(F.col("key").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to"), "url", "problem"))
