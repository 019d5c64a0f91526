"""Web archives: pages written as WARC files in a fixed order, and read back.

The records are sorted by page_id within shards that follow from the ids alone,
so the same pages always give the same files, byte for byte. A task writes
under a temporary name and moves the finished file to its own; the manifest,
which Spark commits when all tasks are done, names the files that count. An
attempt that dies leaves nothing that a reader would see.
"""

from __future__ import annotations

import base64
import gzip
import re
import uuid
import zlib
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.ranges import run_of, run_starts
from starforge.session import run_folder

SHARD_ROWS = 10_000
MAX_FILE_BYTES = 256 << 20
DATE = "2000-01-01T00:00:00Z"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_ID = 1 << 80


def record_id(page_id: int | None) -> str:
    """A UUID (version 8) that carries the page's number."""
    n = _NO_ID if page_id is None else (page_id >> 62 & 3) << 64 | page_id & (1 << 62) - 1
    return f"<urn:uuid:{uuid.UUID(int=n | 8 << 76 | 2 << 62)}>"


def page_of(record: str) -> int | None:
    """The page number in a record id."""
    n = uuid.UUID(record[1:-1]).int & ~(8 << 76)
    if n & _NO_ID:
        return None
    value = (n >> 64 & 3) << 62 | n & (1 << 62) - 1
    return value - (1 << 64) if value >> 63 else value


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as WARC headers give it."""
    return base64.b32encode(sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None = None, date: str = DATE) -> bytes:
    """One compressed record: a response with its payload, or a revisit of another page's equal payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + (payload if refers_to is None else b"")
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "") or f"urn:page:{page_id}"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date, "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}", "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT, "WARC-Refers-To": record_id(refers_to)}
    fields["Content-Length"] = str(len(block))
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(5, zlib.DEFLATED, 31)  # 31: gzip format, without a time stamp
    return packer.compress(text.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n") + packer.flush()


class _File:
    """An archive file under a temporary name until it is closed."""

    def __init__(self, folder: str, name: str):
        self.store, path = fs.FileSystem.from_uri(folder)
        self.name, self.final, self.temporary = name, f"{path}/{name}", f"{path}/.{name}.{uuid.uuid4().hex}"
        self.out, self.size, self.records, self.hash = self.store.open_output_stream(self.temporary), 0, 0, sha1()

    def add(self, data: bytes) -> None:
        self.out.write(data)
        self.hash.update(data)
        self.size += len(data)
        self.records += 1

    def close(self) -> dict:
        self.out.close()
        self.store.move(self.temporary, self.final)
        return {"file": self.name, "records": self.records, "bytes": self.size, "sha1": self.hash.hexdigest()}


def _revisits(pages: DataFrame) -> DataFrame:
    """(page_id, sha, refers_to) of the pages whose payload a page with a larger id has too."""
    hashed = pages.select("page_id", F.sha1(F.coalesce("html", F.lit(""))).alias("sha"))
    last = hashed.groupBy("sha").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return hashed.join(last.drop("n"), "sha").filter("page_id < refers_to").select("page_id", "sha", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, max_file_bytes: int = MAX_FILE_BYTES) -> DataFrame:
    """Write all pages as WARC files into a new folder and return its manifest (file, records, bytes, sha1).

    Of pages with equal payloads the one with the largest page_id becomes a
    response, the others revisit it. A file that reaches ``max_file_bytes``
    compressed is closed and the next one begun. A null html counts as empty, a
    null url as ``urn:page:<id>``; repeated rows each get a record; no pages
    give an empty manifest.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", "html")
    starts = run_starts(pages.filter("page_id IS NOT NULL"), "page_id", SHARD_ROWS)
    full = pages.select("page_id", F.lit(1).alias("kind"), "url", "html", F.lit(None).cast("string").alias("sha"),
                        F.lit(None).cast("long").alias("refers_to"))
    notes = _revisits(pages).select("page_id", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("url"),
                                    F.lit(None).cast("string").alias("html"), "sha", "refers_to")
    ordered = (full.unionAll(notes).withColumn("shard", F.coalesce(run_of("page_id", starts), F.lit(0)))
               .repartition(max(1, len(starts)), "shard").sortWithinPartitions("shard", "page_id", "kind", "url", "html"))
    schema = pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha1", pa.string())])

    def write(batches):
        file, at, rolls, page, equal, done = None, None, 0, None, {}, []
        for batch in batches:
            for page_id, kind, url, html, sha, refers_to, shard in zip(*(batch.column(c).to_pylist() for c in (
                    "page_id", "kind", "url", "html", "sha", "refers_to", "shard"))):
                if page_id != page:
                    page, equal = page_id, {}
                if kind == 0:
                    equal[sha] = refers_to
                    continue
                if file and (shard != at or file.size >= max_file_bytes):
                    done.append(file.close())
                    file = None
                rolls = rolls if shard == at else 0
                if file is None:
                    file, at, rolls = _File(folder, f"pages-{shard:05}-{rolls:05}.warc.gz"), shard, rolls + 1
                payload = (html or "").encode("utf-8", "surrogatepass")
                file.add(record(page_id, url, payload, equal.get(sha1(payload).hexdigest()) if equal else None))
        if file:
            done.append(file.close())
        yield pa.RecordBatch.from_pylist(done, schema=schema)

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    ordered.mapInArrow(write, "file string, records long, bytes long, sha1 string").write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def records_of(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an open, compressed archive."""
    with gzip.GzipFile(fileobj=stream) as text:
        while line := text.readline():
            if not line.startswith(b"WARC/"):
                raise ValueError("not at the beginning of a record")
            fields = {}
            while (line := text.readline()) not in (b"\r\n", b""):
                name, _, value = line.decode("utf-8", "surrogatepass").partition(":")
                fields[name.lower()] = value.strip()
            yield fields, text.read(int(fields["content-length"]))
            text.read(4)


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """Read the files that a manifest names, one record after another, and verify every digest.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to and
    file. A response whose payload doesn't match its digest is an error.
    """
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("file", pa.string())])

    def read(batches):
        store, path = fs.FileSystem.from_uri(folder)
        for name in (n for batch in batches for n in batch.column("file").to_pylist()):
            rows = []
            with store.open_input_stream(f"{path}/{name}", compression=None) as stream:
                for fields, block in records_of(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
                    expected, kind = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"]
                    if kind == "response" and (len(payload) != size or digest(payload) != expected):
                        raise ValueError(f"damaged payload of {fields['warc-record-id']} in {name}")
                    refers_to = fields.get("warc-refers-to")
                    rows.append((page_of(fields["warc-record-id"]), size, expected, kind,
                                 refers_to and page_of(refers_to), name))
                    if len(rows) >= 5000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    files = manifest.select("file")
    return files.repartition(max(1, files.count()), "file").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, file string")


def run_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as archives in the shared folder and return what the archives hold."""
    folder = run_folder(spark, "warc")
    return read_archives(write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder), folder)
