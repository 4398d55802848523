"""Web pages in packaged WARC archives, and a reader that fetches single records from them.

An archive is a ZIP file with two members, both stored without ZIP compression:
a WARC file whose records are compressed one by one, and an index that names
each record's offset and length. A reader therefore needs only the ZIP
directory at the end of the file and the index; it then fetches any record by
its byte range and never unpacks the archive.

Writing tasks choose file names of their own, and only the archives that Spark
commits to the returned table count: a task that runs again leaves at most an
unlisted file behind.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtrack.llm.common import read_table, stored
from groundtrack.session import fresh_dir, make_dirs

#: An archive closes once its compressed records reach this size; it holds its index in memory until then.
ARCHIVE_BYTES = 256_000_000
#: Neighboring records are fetched together up to this size.
RANGE_BYTES = 4_000_000
WARC_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.cdxj"
_ID = "urn:page:"


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address and the path inside it."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", re.sub("^file:/+", "/", path)))


# Writing

def warc_record(kind: str, page_id: int | None, url: str | None, digest: str, payload: bytes, size: int,
                refers_to: int | None, date: str) -> bytes:
    """One WARC record holding an HTTP response; a revisit has its headers only."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {size}\r\n\r\n".encode() + payload
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        # Blanks and control characters would end the header.
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda x: f"%{ord(x[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<{_ID}{refers_to}>",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if kind == "revisit" else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "replace") + block + b"\r\n\r\n"


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress(data) + packer.flush()


def write_archive(path: str, records: Iterator[tuple[str, bytes]], most_bytes: int = ARCHIVE_BYTES) -> int:
    """Write (url, record) pairs to one archive until it holds ``most_bytes``; returns their number."""
    store, inner = _store(path)
    index, offset = [], 0
    with store.open_output_stream(inner) as out, zipfile.ZipFile(out, "w") as archive:
        with archive.open(WARC_MEMBER, "w", force_zip64=True) as member:
            for url, record in records:
                packed = _gzip(record)
                member.write(packed)
                index.append((url, offset, len(packed)))
                offset += len(packed)
                if offset >= most_bytes:
                    break
        lines = (f"{url} {json.dumps({'offset': at, 'length': size, 'filename': WARC_MEMBER})}\n" for url, at, size in sorted(index))
        archive.writestr(INDEX_MEMBER, "".join(lines).encode("utf-8", "replace"))
    return len(index)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, most_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write (page_id, url, html) rows as archives into the folder ``path``; returns their paths and numbers of records.

    Null html counts as empty. Among pages of equal html of at least
    ``least_bytes`` bytes, the one with the largest id keeps it and the others
    become revisits of that page. Pages that share this largest id all keep
    theirs; a null id never is the largest.
    """
    make_dirs(pages.sparkSession, path)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"), F.sha1(payload).alias("sha1"))
    # Only payloads of several pages matter; stored, so that Spark knows the size when it decides how to join.
    repeated = stored(rows.where(F.length("payload") >= least_bytes).groupBy("sha1").agg(F.max("page_id").alias("keeper"), F.count("*").alias("n"))
                      .where("n > 1 and keeper is not null").drop("n"), "repeated-payloads")
    rows = rows.join(repeated, "sha1", "left").withColumn(
        "refers_to", F.when((F.length("payload") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper")))

    def records(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[str, bytes]]:
        for frame in frames:
            for page_id, url, sha1, payload, refers_to in zip(*(frame[x] for x in ("page_id", "url", "sha1", "payload", "refers_to"))):
                page_id, refers_to = (None if pd.isna(x) else int(x) for x in (page_id, refers_to))
                size, digest = len(payload), base64.b32encode(bytes.fromhex(sha1)).decode()
                kind, kept = ("response", payload) if refers_to is None else ("revisit", b"")
                key = re.sub(r"\s", "", url or "") or "-"
                yield key, warc_record(kind, page_id, url, digest, kept, size, refers_to, date)

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A full archive leaves its other records to the next one. A generator around them would end them when it is dropped; chain does not.
        left = records(frames)
        for first in left:
            name = f"{path.rstrip('/')}/{uuid.uuid4().hex}.wacz"
            yield pd.DataFrame({"path": [name], "records": [write_archive(name, chain([first], left), most_bytes)]})

    # Ids travel as text: pandas would turn a column of numbers with nulls into floats.
    texts = rows.select(F.col("page_id").cast("string"), "url", "sha1", "payload", F.col("refers_to").cast("string"))
    return stored(texts.mapInPandas(write, "path string, records long"), "archives")


# Reading

def archive_members(file, size: int) -> dict[str, tuple[int, int]]:
    """Start and length of every stored member's data, from the directory at the end of a ZIP file.

    ``file`` needs ``read_at(length, offset)``. Directories of large archives
    (ZIP64) are followed. Compressed members cannot be read by range and are
    left out.
    """
    tail_start = max(0, size - 65_557)
    tail = file.read_at(size - tail_start, tail_start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory found")
    length, start = struct.unpack_from("<II", tail, end + 12)
    locator = tail_start + end - 20
    if locator >= 0:
        mark, _, at, _ = struct.unpack("<4sIQI", file.read_at(20, locator))
        if mark == b"PK\x06\x07":
            length, start = struct.unpack_from("<QQ", file.read_at(56, at), 40)
    directory = file.read_at(length, start)
    found, at = {}, 0
    while directory[at: at + 4] == b"PK\x01\x02":
        flags, method, packed, full, name_size, extra_size, comment_size, offset = struct.unpack_from("<HH8xIIHHH8xI", directory, at + 8)
        name = directory[at + 46: at + 46 + name_size]
        extra = directory[at + 46 + name_size: at + 46 + name_size + extra_size]
        if 0xFFFFFFFF in (packed, full, offset):
            # The large values stand in the extra field, in this order, each only if its short form is full.
            large = _extra_field(extra, 1)
            values = iter(struct.unpack(f"<{len(large) // 8}Q", large[: len(large) // 8 * 8]))
            full, packed, offset = (next(values) if x == 0xFFFFFFFF else x for x in (full, packed, offset))
        if method == 0 and not flags & 1:
            # The local header repeats the name, but its extra field may have another length.
            sizes = struct.unpack("<HH", file.read_at(4, offset + 26))
            found[name.decode("utf-8" if flags & 0x800 else "cp437")] = (offset + 30 + sum(sizes), packed)
        at += 46 + name_size + extra_size + comment_size
    return found


def _extra_field(extra: bytes, wanted: int) -> bytes:
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == wanted:
            return extra[at + 4: at + 4 + size]
        at += 4 + size
    return b""


def record_ranges(path: str) -> Iterator[tuple[int, list[int]]]:
    """Start and record lengths of each stretch of neighboring records, by the archive's indexes."""
    store, inner = _store(path)
    places = []
    with store.open_input_file(inner) as file:
        members = archive_members(file, file.size())
        for name, (start, length) in members.items():
            if name.startswith("indexes/"):
                for line in file.read_at(length, start).splitlines():
                    entry = json.loads(line[line.index(b"{"):])
                    places.append((members[entry["filename"]][0] + int(entry["offset"]), int(entry["length"])))
    start, end, lengths = 0, 0, []
    for at, length in sorted(places):
        if lengths and (at != end or end - start + length > RANGE_BYTES):
            yield start, lengths
            lengths = []
        if not lengths:
            start = at
        lengths.append(length)
        end = at + length
    if lengths:
        yield start, lengths


def parse_record(data: bytes) -> dict:
    """The fields of one WARC record, packed or not; the digest of a payload is taken from the payload itself."""
    if data[:2] == b"\x1f\x8b":
        data = zlib.decompress(data, wbits=31)
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = _headers(head)
    payload = block = rest[: int(headers["content-length"])]
    http: dict[str, str] = {}
    if headers.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        http = _headers(head)
    found = {"record_type": headers["warc-type"], "record_id": headers["warc-record-id"].strip("<>"), "url": headers.get("warc-target-uri"),
             "refers_to": headers.get("warc-refers-to", "").strip("<>") or None, "payload": payload}
    if found["record_type"] == "revisit":
        # The payload stands in the record it refers to; this one only tells its size and digest.
        size, digest = int(http.get("content-length", 0)), headers.get("warc-payload-digest", "").removeprefix("sha1:")
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return found | {"payload_bytes": size, "payload_digest": digest}


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}


def read_archives(archives: DataFrame, payloads: bool = False) -> DataFrame:
    """(record_id, record_type, url, refers_to, payload_bytes, payload_digest) of every indexed record, with ``payload`` if asked for.

    ``archives`` names one archive per row in its column ``path``. Revisits
    report the size and digest of the payload that they refer to.
    """
    columns = "record_id string, record_type string, url string, refers_to string, payload_bytes long, payload_digest string"
    columns += ", payload binary" if payloads else ""
    names = [x.split()[0] for x in columns.split(", ")]

    def locate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path in frame["path"]:
                if found := list(record_ranges(path)):
                    yield pd.DataFrame(found, columns=["start", "lengths"]).assign(path=path)

    def fetch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, ranges in frame.groupby("path"):
                store, inner = _store(path)
                with store.open_input_file(inner) as file:
                    for start, lengths in zip(ranges["start"], ranges["lengths"]):
                        data, at, found = memoryview(file.read_at(int(sum(lengths)), start)), 0, []
                        for length in lengths:
                            record = parse_record(bytes(data[at: at + length]))
                            found.append([record[x] for x in names])
                            at += length
                        yield pd.DataFrame(found, columns=names)

    partitions = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = archives.select("path").mapInPandas(locate, "start long, lengths array<long>, path string")
    return ranges.repartition(partitions).mapInPandas(fetch, columns)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then list every record as the archives hold it."""
    records = read_archives(write_archives(read_table(spark, tables_dir, "pages"), fresh_dir(spark, "page-archives")))

    def page(name: str):
        return F.expr(f"try_cast(substring({name}, {len(_ID) + 1}) as long)")

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"), "url")
