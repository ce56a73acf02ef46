"""Web archives packed in ZIP files: written, and read record by record without unpacking.

A package holds WARC records in one member, each record compressed by itself, and
an index of where each begins. Both members are stored, not compressed again, so
a record's place in the package follows from the ZIP directory, and a task reads
just the byte range it needs from shared storage.
"""

from __future__ import annotations

import base64
import gzip
import io
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.session import new_run_dir

#: Payloads below this size are always stored whole.
LEAST_REVISIT_BYTES = 1000
#: A package is closed at about the first size; records are read in ranges of the second.
PACKAGE_BYTES, RANGE_BYTES = 256 << 20, 8 << 20
RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SALTS = 16


class Member(NamedTuple):
    """A file inside a package: compression method, sizes, and where its local header begins."""

    name: str
    method: int
    packed: int
    size: int
    header: int


def read_directory(file: BinaryIO, size: int) -> list[Member]:
    """Members of a ZIP file by its central directory, also where that is in ZIP64 form."""
    file.seek(max(0, size - 65_557))
    tail = file.read(min(size, 65_557))
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("no ZIP directory found")
    count, length, begin = struct.unpack_from("<HII", tail, at + 10)
    if at >= 20 and tail[at - 20:at - 16] == b"PK\x06\x07":
        file.seek(struct.unpack_from("<Q", tail, at - 12)[0])
        count, length, begin = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(begin)
    directory, at, members = file.read(length), 0, []
    for _ in range(count):
        method, packed, whole, name, extra, comment = struct.unpack_from("<10xH8xIIHHH", directory, at)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        fields = directory[at + 46 + name:at + 46 + name + extra]
        sizes = [whole, packed, header]
        while len(fields) >= 4:
            kind, n = struct.unpack_from("<HH", fields)
            if kind == 1:
                large = iter(struct.unpack_from(f"<{n // 8}Q", fields, 4))
                sizes = [next(large) if value == 0xFFFFFFFF else value for value in sizes]
            fields = fields[4 + n:]
        members.append(Member(directory[at + 46:at + 46 + name].decode(), method, sizes[1], sizes[0], sizes[2]))
        at += 46 + name + extra + comment
    return members


def stored_at(file: BinaryIO, member: Member) -> int:
    """Where the bytes of a stored member begin."""
    if member.method != zipfile.ZIP_STORED:
        raise ValueError(f"{member.name} is compressed; only stored members can be read by range")
    file.seek(member.header)
    name, extra = struct.unpack_from("<26xHH", file.read(30))
    return member.header + 30 + name + extra


def _record(page_id: int | None, url: str | None, html: str, digest: str, refers_to: int | None) -> bytes:
    payload = html.encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else _PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return gzip.compress(head.encode() + b"\r\n" + block + b"\r\n\r\n", compresslevel=3, mtime=0)


def store_uri(folder: str) -> str:
    """``folder`` as Arrow names it: Spark's ``s3a`` and ``s3n`` are ``s3`` there, and a single slash may follow ``file:``."""
    return re.sub(r"^file:/(?!/)", "file:///", re.sub(r"^s3[an]://", "s3://", folder))


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(store_uri(folder))


def _writer(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        rows = (row for batch in batches for row in zip(*(batch.column(c) for c in ("page_id", "url", "html", "digest", "refers_to")), strict=True))
        row = next(rows, None)
        while row is not None:
            path = f"{root}/{uuid.uuid4().hex}.zip"
            index, at = io.StringIO(), 0
            with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(RECORDS, "w", force_zip64=True) as records:
                    while row is not None and at < PACKAGE_BYTES:
                        record = _record(*(value.as_py() for value in row))
                        records.write(record)
                        index.write(json.dumps({"record": row[0].as_py(), "offset": at, "length": len(record)}) + "\n")
                        at += len(record)
                        row = next(rows, None)
                package.writestr(INDEX, index.getvalue())
            yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [at]})
    return write


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row of ``pages`` and return the packages: ``(path, bytes)``.

    Of pages with equal payloads of at least ``LEAST_REVISIT_BYTES``, that with the
    largest ``page_id`` is stored and the others refer to it. A null ``html`` is an
    empty payload, and a null ``url`` is left out. The returned list names only
    packages of tasks that ended well, so a task that runs again adds no records.
    """
    spark = pages.sparkSession
    pages = (pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
             .withColumn("digest", F.sha1("html")).withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(_SALTS)).cast("int")))
    kept = (pages.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).groupBy("digest")
            .agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1")
            .select("digest", "kept", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt")))
    rows = pages.join(kept, ["digest", "salt"], "left").withColumn("refers_to", F.when(F.col("page_id") < F.col("kept"), F.col("kept")))
    fs_root, root = _store(folder)
    fs_root.create_dir(f"{root}/packages")
    (rows.select("page_id", "url", "html", "digest", "refers_to")
     .mapInArrow(_writer(f"{folder}/packages"), "path string, bytes long").write.parquet(f"{folder}/written"))
    return spark.read.parquet(f"{folder}/written")


def _locator(folder: str):
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _store(folder)
        for path in (value.as_py() for batch in batches for value in batch.column("path")):
            with store.open_input_file(path) as file:
                members = {m.name: m for m in read_directory(file, file.size())}
                begin = stored_at(file, members[RECORDS])
                file.seek(stored_at(file, members[INDEX]))
                ranges = [[0, 0]]
                for line in file.read(members[INDEX].size).decode().splitlines():
                    entry = json.loads(line)
                    if ranges[-1][1] + entry["length"] > RANGE_BYTES and ranges[-1][1]:
                        ranges.append([entry["offset"], 0])
                    ranges[-1][1] += entry["length"]
            yield pa.RecordBatch.from_pydict({
                "path": [path] * len(ranges), "offset": [begin + a for a, _ in ranges], "length": [n for _, n in ranges]})
    return locate


def parse_record(record: bytes) -> dict:
    """Type, ids, digest and payload size of an unpacked record; checks the digest of a stored payload."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    declared = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "payload_bytes": int(declared["Content-Length"]), "payload_digest": digest.hex(), "refers_to": page("WARC-Refers-To"),
            "payload": payload if fields["WARC-Type"] == "response" else None}


def _reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _store(folder)
        for batch in batches:
            for path, offset, length in zip(*(batch.column(c).to_pylist() for c in ("path", "offset", "length")), strict=True):
                with store.open_input_file(path) as file:
                    file.seek(offset)
                    rest = file.read(length)
                found = []
                while rest:
                    unpack = zlib.decompressobj(wbits=31)
                    found.append(parse_record(unpack.decompress(rest)))
                    rest = unpack.unused_data
                if found:
                    yield pa.RecordBatch.from_pylist(found, schema=_RECORD)
    return read


_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                     ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def read_archives(packages: DataFrame, folder: str) -> DataFrame:
    """The records of packages, given by their ``path``, on the store that ``folder`` lies on.

    The directories are read first; then the ranges of all packages are dealt out,
    so one large package is read by many tasks. ``payload`` is null for revisits.
    """
    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = packages.select("path").mapInArrow(_locator(folder), "path string, offset long, length long")
    return ranges.repartition(tasks).mapInArrow(
        _reader(folder), "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages and list the records as they read back."""
    folder = new_run_dir(spark, "archives")
    packages = write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return read_archives(packages, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
