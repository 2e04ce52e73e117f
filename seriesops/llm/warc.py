"""WARC archives of web pages: a deterministic, sharded writer and its reader.

Pages are sorted by id over all shards. Each task writes the records of one range of ids and begins a new file once
the compressed size of one is reached. Files are written under temporary names and renamed when they are complete; a list
of all files is committed last, and readers go by it.

All headers, record ids and digests follow from the rows. The same rows and settings give the same files, byte by byte,
so a task that runs again after an executor was lost replaces its files by equal ones.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesops.plans.tables import table
from seriesops.session import run_dir, ship_package
from seriesops.sources import versioned

#: Bytes from which equal payloads are stored once.
SHARED_BYTES = 1_000
#: Compressed size at which a file is closed.
FILE_BYTES = 1 << 30
#: Ids looked at for each bound between shards.
_PER_SHARD = 64
_BATCH_BYTES = 8 << 20
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = "id long, url string, payload binary, digest string, size long, kept long, kept_url string"
_PACKED = "shard int, id long, digest string, revisit boolean, record binary"
_FILES = "file string, records long, bytes long, sha256 string, first_id long, last_id long"
_PAGES = "id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def _record(kind: str, fields: list[tuple[str, object]], block: bytes) -> bytes:
    """One record as a gzip member of its own, so that readers can begin at any record."""
    lines = [("WARC-Type", kind), *fields, ("Content-Length", len(block))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in lines if value is not None) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def _uri(url: str | None) -> str | None:
    return None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)


def _record_id(key: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{key} {digest}').urn}>"


def page_record(key: int | None, url: str | None, payload: bytes | None, digest: str, size: int, kept: int | None, kept_url: str | None, date: str) -> bytes:
    """The response record of a page or, without a payload, a revisit record that refers to the page ``kept``."""
    fields = [
        ("WARC-Record-ID", _record_id(key, digest)),
        ("WARC-Date", date),
        ("WARC-Target-URI", _uri(url)),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
        ("Page-Key", key),
    ]
    if payload is None:
        fields += [("WARC-Profile", _REVISIT), ("WARC-Refers-To", _record_id(kept, digest)), ("WARC-Refers-To-Target-URI", _uri(kept_url)), ("WARC-Refers-To-Date", date), ("Refers-To-Page-Key", kept)]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    return _record("response" if payload is not None else "revisit", [*fields, ("Content-Type", "application/http; msgtype=response")], http + (payload or b""))


def _pack(batches: Iterator[pa.RecordBatch], bounds: np.ndarray, date: str) -> Iterator[pa.RecordBatch]:
    """Compressed records with the shard of their id; compressed, they take less room on the way to it."""
    for batch in batches:
        shard = np.searchsorted(bounds, batch.column(0).fill_null(np.iinfo(np.int64).min).to_numpy(), side="right").astype(np.int32)
        at = 0
        while at < batch.num_rows:
            own, size = [], 0
            while at + len(own) < batch.num_rows and size < _BATCH_BYTES:
                own.append(page_record(*[c[at + len(own)].as_py() for c in batch.columns], date))
                size += len(own[-1])
            part = batch.slice(at, len(own))
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard[at : at + len(own)]), part.column(0), part.column(3), part.column(2).is_null(), pa.array(own, pa.binary())], ["shard", "id", "digest", "revisit", "record"]
            )
            at += len(own)


class _File:
    """A file of a shard, written under a temporary name until it is complete."""

    def __init__(self, files: fs.FileSystem, folder: str, name: str, date: str):
        self.files, self.path, self.name = files, f"{folder}/{name}", name
        self.draft = f"{folder}/_{uuid.uuid4().hex}.tmp"
        self.out, self.sha, self.size, self.records = files.open_output_stream(self.draft, compression=None), hashlib.sha256(), 0, 0
        self.first: int | None = None
        self.last: int | None = None
        about = b"format: WARC File Format 1.1\r\n"
        self._write(_record("warcinfo", [("WARC-Record-ID", _record_id(None, name)), ("WARC-Date", date), ("WARC-Filename", name), ("Content-Type", "application/warc-fields")], about))

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.sha.update(data)
        self.size += len(data)

    def add(self, key: int | None, record: bytes) -> None:
        self._write(record)
        self.first, self.last, self.records = key if not self.records else self.first, key, self.records + 1

    def close(self) -> tuple:
        self.out.close()
        self.files.move(self.draft, self.path)
        return self.name, self.records, self.size, self.sha.hexdigest(), self.first, self.last


def _write(batches: Iterator[pa.RecordBatch], folder: str, file_bytes: int, date: str) -> Iterator[pa.RecordBatch]:
    """Write the sorted records of a shard and list its files."""
    files, folder = fs.FileSystem.from_uri(folder)
    now, done, revisited = None, [], None
    for batch in batches:
        for shard, key, digest, revisit, record in zip(*[c.to_pylist() if i < 4 else c for i, c in enumerate(batch.columns)]):
            if revisit:
                revisited = key, digest
            elif revisited == (key, digest):
                continue  # the same page with its payload
            if now and now.size >= file_bytes:
                done.append(now.close())
                now = None
            now = now or _File(files, folder, f"pages-{shard:06d}-{len(done):05d}.warc.gz", date)
            now.add(key, record.as_py())
    if now:
        done.append(now.close())
    if done:
        types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], ["file", "records", "bytes", "sha256", "first_id", "last_id"])


def _bounds(ids: DataFrame, shards: int) -> np.ndarray:
    """Ids that part the rows into shards of about equal size. They are chosen among ids picked by their hash, so that the
    same rows always get the same bounds."""
    step = max(1, ids.count() // (_PER_SHARD * shards))
    picked = np.sort([r[0] for r in ids.where(f"id is not null and pmod(xxhash64(id), {step}) = 0").distinct().collect()])
    return np.unique(picked[np.arange(1, shards) * len(picked) // shards]) if len(picked) else np.zeros(0, np.int64)


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    shards: int | None = None,
    file_bytes: int = FILE_BYTES,
    shared_bytes: int = SHARED_BYTES,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write each row as a WARC record to files in ``folder`` and return the list of files.

    ``folder`` must be new, and its address one that Spark and Arrow's file systems both know. Of rows with equal payloads
    of ``shared_bytes`` or more, the one with the largest id holds the payload and the others refer to it. Null payloads
    count as empty, null urls leave out the header, and control characters and spaces in urls are percent-encoded. Rows
    without an id stand first and hold their payload. Rows that repeat an id are all written. ``shards`` is the number of
    tasks that write, the session's number of shuffle partitions if not given; ``date`` is the time of capture. An empty table
    gives an empty list.
    """
    spark = pages.sparkSession
    ship_package(spark)
    if versioned.version(spark, folder).number:
        raise FileExistsError(f"{folder} already holds archives")
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("long")})
    bounds = _bounds(rows.select("id"), shards)
    shared = rows.drop("payload").where((F.col("size") >= shared_bytes) & F.col("id").isNotNull())
    kept = shared.groupBy("digest").agg(F.max(F.struct("id", "url")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    copies = shared.join(kept.drop("n"), "digest").where("id != kept.id")
    none = F.lit(None)
    records = rows.select("*", none.cast("long").alias("kept"), none.cast("string").alias("kept_url")).unionAll(
        copies.select("id", "url", none.cast("binary"), "digest", "size", "kept.id", "kept.url")
    )
    packed = records.mapInArrow(lambda x: _pack(x, bounds, date), _PACKED)
    # Records that refer to others come just before the same pages with their payloads, which the writer leaves out.
    dealt = packed.repartitionById(shards, F.col("shard")).sortWithinPartitions("id", "digest", F.desc("revisit"), "record")
    archive = f"{folder}/archive"
    files, path = fs.FileSystem.from_uri(archive)
    files.create_dir(path, recursive=True)
    versioned.commit(spark, folder, {"files": dealt.mapInArrow(lambda x: _write(x, archive, file_bytes, date), _FILES)})
    return versioned.read(spark, folder, "files")


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    """Header lines up to the blank one, with names in lower case."""
    out = {}
    for line in lines:
        if line in (b"\r\n", b""):
            break
        name, _, value = line.decode().partition(":")
        out[name.lower()] = value.strip()
    return out


def read_records(stream) -> Iterator[tuple]:
    """Pages of one archive: id, url, record type, payload size, payload digest, id referred to, and payload."""
    data = gzip.GzipFile(fileobj=stream)
    while start := data.readline():
        if start != b"WARC/1.1\r\n":
            raise ValueError(f"no record begins with {start[:40]!r}")
        head = _fields(iter(data.readline, None))
        block = data.read(int(head["content-length"]))
        if data.read(4) != b"\r\n\r\n":
            raise ValueError("a record does not end where its header says")
        if head["warc-type"] not in ("response", "revisit"):
            continue
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(_fields(iter(http.split(b"\r\n")[1:]))["content-length"])
        digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
        held = head["warc-type"] == "response"
        if held and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
            raise ValueError(f"the payload of {head['warc-record-id']} does not fit its digest")
        key, kept = (int(x) if (x := head.get(name)) is not None else None for name in ("page-key", "refers-to-page-key"))
        yield key, head.get("warc-target-uri"), head["warc-type"], size, digest, kept, payload if held else None


def _read(batches: Iterator[pa.RecordBatch], folder: str, payloads: bool) -> Iterator[pa.RecordBatch]:
    files, folder = fs.FileSystem.from_uri(folder)
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    names = ["id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]

    def result(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    for batch in batches:
        for name in batch.column(0).to_pylist():
            rows, size = [], 0
            with files.open_input_stream(f"{folder}/{name}", compression=None) as stream:
                for row in read_records(stream):
                    rows.append(row if payloads else (*row[:-1], None))
                    size += 200 + len(rows[-1][-1] or b"")
                    if size >= _BATCH_BYTES:
                        yield result(rows)
                        rows, size = [], 0
            if rows:
                yield result(rows)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """``id``, ``url``, ``record_type``, ``payload_bytes``, ``payload_digest``, ``refers_to`` and ``payload`` of every page.

    Only files that a finished write has listed are read, one task at a time for each. Payloads are checked against their digests.
    Those of pages that refer to another one are null, and all of them are without ``payloads``.
    """
    ship_package(spark)
    files = versioned.read(spark, folder, "files").select("file")
    archive = f"{folder}/archive"
    return files.repartition(max(1, files.count())).mapInArrow(lambda x: _read(x, archive, payloads), _PAGES)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list them as their archives have them."""
    folder = run_dir(spark, "archives")
    write_archives(table(spark, data_dir, "pages"), folder)
    found = read_archives(spark, folder, payloads=False)
    return found.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
