"""Web archives in ZIP packages: written, indexed, and read back by range.

A package is a ZIP file that stores, uncompressed, one WARC file of
individually compressed records (``archive/data.warc.gz``) and an index of
them (``indexes/index.cdxj``). The reader finds the members through the
central directory (or its ZIP64 form), reads the indexes, and then reads single
records by offset and length; it never unpacks or scans a package. It also
takes packages of other tools, with several archives and with gzipped indexes.

Packages lie in a folder that all executors reach; executors open it with
pyarrow's file systems (local or network mounts, HDFS, S3, GCS).
"""

from __future__ import annotations

import base64
import gzip
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curveworks.llm.common import read_table, staged
from curveworks.session import scratch_path, ship_package

#: Payloads of at least this many bytes are stored once; repeats refer to the first.
REVISIT_BYTES = 1000
#: A package is closed when its records take this many bytes.
PACKAGE_BYTES = 1 << 30
#: Rows that a task unpacks at once when it writes, and payload bytes that it hands on at once when it reads.
SLICE, HANDED_ON = 64, 1 << 22
#: Bytes of records for one reading task, and of an archive's region whose records are read together.
READ_BYTES, REGION_BYTES = 1 << 26, 1 << 20

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Member(NamedTuple):
    """A file within a package: its name, whether it is stored as it is, and where its bytes lie."""

    name: str
    stored: bool
    start: int
    size: int


def open_input(path: str) -> pa.NativeFile:
    files, name = pa.fs.FileSystem.from_uri(path)
    return files.open_input_file(name)


def zip_members(file: pa.NativeFile) -> list[Member]:
    """A ZIP file's members, from its central directory; sizes and offsets
    that don't fit 32 bits come from the ZIP64 fields."""
    size = file.size()
    first = max(0, size - 65_557)  # the end record and the longest comment
    tail = file.read_at(size - first, first)
    at = tail.rfind(b"PK\5\6", 0, max(0, len(tail) - 18))
    while at >= 0 and at + 22 + struct.unpack_from("<H", tail, at + 20)[0] != len(tail):
        at = tail.rfind(b"PK\5\6", 0, at)
    if at < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    count, length, start = struct.unpack_from("<HII", tail, at + 10)
    if count == 0xFFFF or 0xFFFFFFFF in (length, start):
        signature, _, record, _ = struct.unpack("<4sIQI", file.read_at(20, first + at - 20))
        if signature != b"PK\6\7":
            raise ValueError("the ZIP64 locator is missing")
        count, length, start = struct.unpack_from("<QQQ", file.read_at(56, record), 32)
    directory, members, at = file.read_at(length, start), [], 0
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, name, extra, comment = struct.unpack_from("<IIHHH", directory, at + 20)
        local, = struct.unpack_from("<I", directory, at + 42)
        fields = directory[at + 46 + name : at + 46 + name + extra]
        while len(fields) >= 4:
            kind, long = struct.unpack_from("<HH", fields)
            if kind == 1:  # holds only the values that are full above, in this order
                wide = iter(struct.unpack_from(f"<{long // 8}Q", fields, 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                local = next(wide) if local == 0xFFFFFFFF else local
            fields = fields[4 + long :]
        own_name, own_extra = struct.unpack("<HH", file.read_at(4, local + 26))
        members.append(Member(directory[at + 46 : at + 46 + name].decode(), method == 0,
                              local + 30 + own_name + own_extra, packed))
        at += 46 + name + extra + comment
    return members


def record_id(key: int | None) -> str:
    """A record's id, which holds its key."""
    return f"<urn:uuid:{uuid.UUID(int=1 << 64 if key is None else key & (1 << 64) - 1)}>"


def key_of(identifier: str) -> int | None:
    number = uuid.UUID(identifier.strip("<>").removeprefix("urn:uuid:")).int
    return None if number >> 64 else number - (number >> 63 << 64)


def warc_record(key: int | None, url: str, date: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record, compressed on its own. A revisit has the payload's digest and length, but not the payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": record_id(key), "WARC-Date": date,
              "WARC-Target-URI": re.sub(r"\s", "%20", url), "WARC-Payload-Digest": f"sha1:{digest}"}
    if revisit:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": record_id(refers_to)}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def headers(head: bytes) -> dict[str, str]:
    """The fields below the first line, by lower-case name."""
    lines = (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def hex_digest(recorded: str) -> str:
    """A recorded SHA-1 in hexadecimal digits; many tools write it in base 32."""
    digest = recorded.removeprefix("sha1:")
    return base64.b32decode(digest.upper()).hex() if len(digest) == 32 else digest.lower()


def parse_record(data: bytes) -> dict:
    """A record's key, type, digest, payload length, payload (none for a revisit) and the key it refers to.

    Keys are null in records that other tools wrote. Payloads are as they were sent.
    """
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = headers(head)
    payload, sent = rest[: int(fields["content-length"])], {}
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        sent = headers(http)
    revisit = fields["warc-type"] == "revisit"
    digest = fields.get("warc-payload-digest")
    return {"key": key_of(fields["warc-record-id"]), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
            "payload_digest": hex_digest(digest) if digest else None,
            "payload_bytes": int(sent.get("content-length", 0)) if revisit else len(payload),
            "payload": None if revisit else payload,
            "refers_to": key_of(fields["warc-refers-to"]) if revisit and "warc-refers-to" in fields else None}


def index_entries(file: pa.NativeFile, members: list[Member]) -> Iterator[tuple[int, int]]:
    """Where each record that a package's indexes list begins in the package, and its length.

    Index lines end in a JSON object; those without an offset are headings.
    """
    archives = {m.name.removeprefix("archive/"): m for m in members if m.name.startswith("archive/") and m.size}
    for member in members:
        if not re.fullmatch(r"indexes/.*\.cdxj?(\.gz)?", member.name):
            continue
        lines = file.read_at(member.size, member.start)
        lines = lines if member.stored else zlib.decompress(lines, -zlib.MAX_WBITS)
        lines = gzip.decompress(lines) if member.name.endswith(".gz") else lines
        for line in lines.splitlines():
            entry = json.loads(line[line.index(b"{"):]) if b"{" in line else {}
            if "offset" in entry:
                name = entry.get("filename", "").removeprefix("archive/") or (next(iter(archives)) if len(archives) == 1 else "")
                if name not in archives or not archives[name].stored:
                    raise ValueError(f"an index names the archive {name!r}, which the package doesn't hold uncompressed")
                yield archives[name].start + int(entry["offset"]), int(entry["length"])


def write_packages(pages: DataFrame, folder: str, date: str, key: str = "page_id", url: str = "url",
                   html: str = "html") -> DataFrame:
    """Write one record per row into packages under ``folder``; return their paths and record counts.

    Of equal payloads of ``REVISIT_BYTES`` or more, the row with the largest
    key is stored (a null key only if there is no other), the others refer to
    it; shorter ones are all stored. A null page is an empty payload, a null
    address an empty one. A task that runs again writes new packages; only
    those listed in the result count.
    """
    ship_package(pages.sparkSession)
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    rows = pages.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(url), F.lit("")).alias("url"),
                        payload.alias("payload"), F.sha1(payload).alias("digest"))
    heads = (rows.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
             .agg(F.max("key").alias("head"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    rows = rows.join(heads, "digest", "left").select(
        "key", "url", "payload", "digest", F.when(F.col("key") != F.col("head"), F.col("head")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pa.fs.FileSystem.from_uri(folder)
        files.create_dir(root)
        # Few rows at a time become Python objects, as pages can be long.
        records = (r for b in batches for at in range(0, b.num_rows, SLICE) for r in b.slice(at, SLICE).to_pylist())
        record = next(records, None)
        while record is not None:
            name, index, at = f"pages-{uuid.uuid4().hex}.wacz", [], 0
            with files.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w") as package:
                with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                    while record is not None and at < PACKAGE_BYTES:
                        data = warc_record(record["key"], record["url"], date, record["payload"], record["digest"],
                                           record["refers_to"])
                        archive.write(data)
                        index.append(json.dumps({"url": record["url"], "offset": at, "length": len(data)}))
                        at += len(data)
                        record = next(records, None)
                with package.open(INDEX, "w") as entries:
                    entries.write("".join(f"{i}\n" for i in index).encode())
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [len(index)]})

    return staged(rows.mapInArrow(write, "path string, records bigint"), "package-list")


def read_packages(packages: DataFrame) -> DataFrame:
    """Every record of the packages named in the column ``path``.

    One job reads each package's directory and indexes; the records found are
    then dealt out by package and region to as many tasks as their length asks
    for, each of which fetches the byte ranges of its own records.
    """
    ship_package(packages.sparkSession)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b.column(0).to_pylist()):
            with open_input(path) as file:
                entries = list(index_entries(file, zip_members(file)))
            yield pa.RecordBatch.from_pydict({
                "path": pa.array([path] * len(entries), pa.string()),
                "start": pa.array([start for start, _ in entries], pa.int64()),
                "length": pa.array([length for _, length in entries], pa.int64())})

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            found, size = [], 0
            for entry in batch.to_pylist():
                if entry["path"] != path:
                    if file:
                        file.close()
                    path, file = entry["path"], open_input(entry["path"])
                found.append(parse_record(file.read_at(entry["length"], entry["start"])))
                size += found[-1]["payload_bytes"]
                if size > HANDED_ON:
                    yield pa.RecordBatch.from_pylist(found, schema)
                    found, size = [], 0
            yield pa.RecordBatch.from_pylist(found, schema)
        if file:
            file.close()

    schema = pa.schema([("key", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
                        ("refers_to", pa.int64())])
    entries = staged(packages.select("path").mapInArrow(locate, "path string, start bigint, length bigint"), "package-index")
    size = entries.agg(F.sum("length")).first()[0] or 0
    tasks = max(2 * packages.sparkSession.sparkContext.defaultParallelism, size // READ_BYTES)
    dealt = entries.repartition(tasks, "path", F.floor(F.col("start") / REGION_BYTES)).sortWithinPartitions("path", "start")
    return dealt.mapInArrow(fetch, "key bigint, url string, record_type string, payload_digest string, "
                                   "payload_bytes bigint, payload binary, refers_to bigint")


def stored_digest(payload: Column, digest: Column) -> Column:
    """The payload's own digest; for a record without payload the recorded one."""
    return F.coalesce(F.sha1(payload), digest)


def archived_pages(spark: SparkSession, folder: str, packages: str | None = None,
                   date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Archive every page in packages and return what the packages hold."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    written = write_packages(pages, packages or scratch_path(spark, "packages"), date)
    return read_packages(written).select(
        F.col("key").alias("page_id"), F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias(
            "payload_bytes"), stored_digest(F.col("payload"), F.col("payload_digest")).alias("payload_digest"),
        "record_type", "refers_to")
