"""Web archives (WARC 1.1) written in parallel, the same files every time.

Pages are sorted by page_id into ranges, and each range is written by one task as
a row of compressed files: a new one begins once the last has reached its size.
Headers and digests are made anew from the payloads. Of pages with the same
payload only the one with the largest page_id is stored whole; the others are
``revisit`` records that refer to it.

A file is written under a temporary name and renamed when it is complete. The
manifest, a Parquet table with a row per file, is written last. Only files that
it lists belong to the archive, so what a lost task leaves behind does no harm
and its repetition writes the same bytes again.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netlens.llm.storage import scratch_dir, stored

#: Compressed bytes after which a file is closed; its last record may reach beyond.
FILE_BYTES = 1 << 28
#: Bytes of payloads in a range, about, if the session's number of partitions asks for longer ones.
RANGE_BYTES = 1 << 32
#: Pages drawn for each range to find where ranges begin.
DRAWN = 32
#: When the pages were fetched, if nobody knows.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FIRST = -(1 << 63)  # where pages without an id are sorted
_BREAKS = re.compile(r"[\x00-\x20\x7f]")
_MANIFEST = pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())])
_RECORDS = [("page_id", "long"), ("url", "string"), ("record_type", "string"), ("payload_bytes", "long"), ("payload_digest", "string"), ("refers_to", "long"), ("payload", "binary")]


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}')}>"


def _record(fields: list[tuple[str, object]], block: bytes) -> bytes:
    """One record, compressed by itself so that readers can start at any."""
    fields = [*fields, ("WARC-Block-Digest", f"sha1:{_digest(block)}"), ("Content-Length", len(block))]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """The record of one page; with ``refers_to`` it leaves out the payload."""
    digest = _digest(payload)
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _record_id(page_id, digest)), ("WARC-Date", date),
        ("WARC-Target-URI", None if url is None else _BREAKS.sub(lambda m: f"%{ord(m[0]):02X}", url)), ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Profile", IDENTICAL if revisit else None), ("WARC-Refers-To", _record_id(refers_to, digest) if revisit else None),
        ("WARC-Page-ID", page_id), ("WARC-Refers-To-Page-ID", refers_to), ("Content-Type", "application/http; msgtype=response"),
    ]
    return _record(fields, http if revisit else http + payload)


class _File:
    """An archive file that gets its name when it is complete."""

    def __init__(self, folder: str, name: str, date: str):
        self.files, self.folder = fs.FileSystem.from_uri(folder)
        self.name, self.open_name = name, f"{self.folder}/{name}.{uuid.uuid4().hex}.open"
        self.out, self.records, self.bytes, self.hash = self.files.open_output_stream(self.open_name, compression=None), 0, 0, hashlib.sha256()
        info = [("WARC-Type", "warcinfo"), ("WARC-Record-ID", _record_id(None, name)), ("WARC-Date", date), ("WARC-Filename", name), ("Content-Type", "application/warc-fields")]
        self.write(_record(info, b"format: WARC File Format 1.1\r\n"))
        self.records = 0

    def write(self, record: bytes) -> None:
        self.out.write(record)
        self.hash.update(record)
        self.records, self.bytes = self.records + 1, self.bytes + len(record)

    def close(self) -> pa.RecordBatch:
        """Give the file its name; its row in the manifest."""
        self.out.close()
        final = f"{self.folder}/{self.name}"
        if self.files.get_file_info(final).type == fs.FileType.NotFound:
            self.files.move(self.open_name, final)
        else:  # another attempt of this task has written the same bytes
            self.files.delete_file(self.open_name)
        return pa.record_batch([[self.name], [self.records], [self.bytes], [self.hash.hexdigest()]], schema=_MANIFEST)


def _range_starts(sizes: DataFrame, ranges: int) -> np.ndarray:
    """The first page_id of all ranges but the first, so that ranges hold about the same bytes.

    They come from up to about DRAWN pages a range, drawn by a hash of the
    page_id, and so depend on nothing but the pages.
    """
    n = sizes.count()
    drawn = sizes.where(F.pmod(F.xxhash64("page_id"), F.lit(1 << 30)) < min(1.0, ranges * DRAWN / max(n, 1)) * (1 << 30))
    found = drawn.select("page_id", "size").orderBy("page_id", "size").toArrow()
    ids, weight = np.asarray(found["page_id"]), np.cumsum(np.asarray(found["size"]) + 1)
    if not len(ids):
        return ids
    return np.unique(ids[np.searchsorted(weight, weight[-1] * np.arange(1, ranges) / ranges)])


def write_archive(pages: DataFrame, path: str, ranges: int | None = None, file_bytes: int = FILE_BYTES, least_revisit: int = 0, date: str = UNKNOWN_DATE) -> None:
    """Write ``pages`` (page_id, url, html) as compressed WARC files and a manifest below ``path``.

    The folder must be one that all executors reach. ``ranges`` defaults to the
    session's number of shuffle partitions, or more if ranges would be longer
    than RANGE_BYTES; files differ only if it, the pages or the other arguments
    do. Payloads of fewer than ``least_revisit`` bytes are
    always stored whole.

    A null html is an empty payload. Pages without an id come first and are
    never revisits. Rows that share page_id and payload are alike: all stored
    whole, or all revisits. White space and control characters in a url are
    percent-encoded. Without pages there are no files.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit("")).cast("binary")
    whole = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.unhex(F.sha2(payload, 256)).alias("digest"))
    known = stored(whole.select("page_id", "digest", F.length("payload").alias("size")), "payloads")
    ranges = ranges or max(int(spark.conf.get("spark.sql.shuffle.partitions")), (known.agg(F.sum("size")).first()[0] or 0) // RANGE_BYTES)
    last = known.where(F.col("size") >= least_revisit).groupBy("digest").agg(F.max("page_id").alias("last"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = known.join(last, "digest").where("page_id < last").select("page_id", "digest", "last")
    starts = _range_starts(known.select(F.coalesce("page_id", F.lit(_FIRST)).alias("page_id"), "size"), ranges)

    @F.arrow_udf("int")
    def range_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(starts, np.asarray(ids), side="right"), pa.int32())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, number = None, 0
        try:
            for batch in batches:
                for part, page_id, url, payload, last in zip(*(batch[c] for c in ("range", "page_id", "url", "payload", "last"))):
                    if out and out.bytes >= file_bytes:
                        yield out.close()
                        out, number = None, number + 1
                    out = out or _File(f"{path}/files", f"pages-{part.as_py():06d}-{number:06d}.warc.gz", date)
                    out.write(page_record(page_id.as_py(), url.as_py(), payload.as_py(), last.as_py(), date))
            if out:
                yield out.close()
        finally:
            if out and not out.out.closed:
                out.out.close()
                out.files.delete_file(out.open_name)

    where = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/files")
    where.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(where)
    # What a page refers to travels beside it, so the payloads are shuffled only once.
    notes = revisits.select("page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"), "digest", "last")
    rows = whole.withColumn("last", F.lit(None).cast("long")).union(notes).withColumn("range", range_of(F.coalesce("page_id", F.lit(_FIRST))))
    alike = Window.partitionBy("range", "page_id", "digest")
    in_order = rows.repartitionById(ranges, "range").withColumn("last", F.max("last").over(alike)).where("payload is not null")
    in_order.sortWithinPartitions("range", "page_id", "digest", "url").mapInArrow(run, "file string, records long, bytes long, sha256 string").write.parquet(f"{path}/manifest")


def _fields(stream) -> dict[str, str]:
    """Header fields up to the next empty line."""
    lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
    return {name.lower(): value.strip() for name, _, value in (line.decode().partition(":") for line in lines)}


def read_records(stream) -> Iterator[tuple]:
    """(page_id, url, type, payload size, payload digest, refers_to, payload) of each page in an uncompressed stream.

    Size and digest are those of the full payload, which revisits leave out.
    Raises ValueError if a payload doesn't have its digest.
    """
    while stream.readline().startswith(b"WARC/"):
        head = _fields(stream)
        block = stream.read(int(head["content-length"]))
        stream.read(4)
        if head["warc-type"] == "warcinfo":
            continue
        http, _, payload = block.partition(b"\r\n\r\n")
        digest = head["warc-payload-digest"].removeprefix("sha1:")
        size = int(re.search(rb"(?i)\ncontent-length: *(\d+)", http)[1])
        whole = head["warc-type"] == "response"
        if whole and (_digest(payload), len(payload)) != (digest, size):
            raise ValueError(f"the payload of {head['warc-record-id']} is damaged")
        numbers = [int(head[c]) if c in head else None for c in ("warc-page-id", "warc-refers-to-page-id")]
        yield numbers[0], head.get("warc-target-uri"), head["warc-type"], size, digest, numbers[1], payload if whole else None


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The pages of an archive: page_id, url, record_type, payload_bytes, payload_digest, refers_to, payload.

    Files are read in parallel, each as a stream. Without ``payloads`` that column is absent.
    """
    columns = _RECORDS if payloads else _RECORDS[:-1]
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, types[kind]) for name, kind in columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = fs.FileSystem.from_uri(f"{path}/files")
        for name in (n for batch in batches for n in batch["file"].to_pylist()):
            with files.open_input_stream(f"{folder}/{name}", compression=None) as data, gzip.GzipFile(fileobj=data) as stream:
                rows, size = [], 0
                for row in read_records(stream):
                    rows.append(row[: len(columns)])
                    size += len(row[-1] or b"") if payloads else 100
                    if size >= 1 << 23:
                        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    manifest = spark.read.schema("file string").parquet(f"{path}/manifest")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return manifest.repartition(tasks).mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in columns))


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` as an archive in the shared folder and list what it holds."""
    path = os.path.join(scratch_dir(pages.sparkSession, "web-archive"), "archive")
    write_archive(pages, path)
    return read_archive(pages.sparkSession, path, payloads=False)
