"""Writing pages as WARC archives, and reading archives in byte ranges.

An archive is a file of gzip members with one record each. It has no index, so a
range read looks for the gzip magic number, takes a place for a record only if its
bytes decode to a WARC header, and owns the records that start inside its range. Any
file can so be read by many tasks at once, and each record is returned once.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintally.llm.tables import stored

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
#: Payloads below this size are stored again rather than referred to.
LEAST_REVISIT_BYTES = 1000
RANGE_BYTES = 16 << 20
_READ = 1 << 20
_FEED = 1 << 14
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _file_system(path: str) -> tuple[pa.fs.FileSystem, str]:
    if path.startswith("/"):
        return pa.fs.LocalFileSystem(), path
    if path.startswith("file:/") and not path.startswith("file:///"):  # as Spark lists local files
        path = "file:///" + path[6:].lstrip("/")
    return pa.fs.FileSystem.from_uri(path)


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(name: str | None) -> int | None:
    digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits.lstrip("-").isdigit() else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One gzip member: a response record with its payload, or a revisit record without."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_name(page_id)}", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if revisit:
        lines += [f"WARC-Refers-To: {_name(refers_to)}", f"WARC-Profile: {_PROFILE}"]
    return gzip.compress("\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n", 5, mtime=0)


def _writer(folder: str, date: str):
    def run(parts):
        system, at = _file_system(folder)
        name = f"{uuid.uuid4().hex}.warc.gz"
        out, length = None, 0
        for part in parts:
            for page_id, url, html, keeper in zip(*(part.column(c).to_pylist() for c in ("page_id", "url", "html", "keeper"))):
                if out is None:
                    system.create_dir(at, recursive=True)
                    out = system.open_output_stream(f"{at}/{name}", compression=None)
                length += out.write(record(page_id, url, (html or "").encode("utf-8", "replace"), keeper,
                                           keeper is not None and page_id != keeper, date))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder.rstrip('/')}/{name}"], "length": [length]})

    return run


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives in ``folder``; returns their ``path`` and ``length``.

    Of pages with equal payloads of `LEAST_REVISIT_BYTES` or more, the one with the
    largest id holds the payload and the others refer to it. Null html is an empty
    payload. A task that runs again writes a new file; only files in the returned
    table are whole.
    """
    rows = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"))
    copied = (rows.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return stored(rows.join(copied, "digest", "left").select("page_id", "url", "html", "keeper")
                  .mapInArrow(_writer(folder, date), "path string, length long"), "archive-list")


def archive_files(spark: SparkSession, pattern: str) -> DataFrame:
    """``path`` and ``length`` of the archives that a path pattern matches."""
    return spark.read.format("binaryFile").load(pattern).select("path", "length")


class _Window:
    """Part of a file that grows at its end and forgets what has been read."""

    def __init__(self, file, start: int, size: int):
        self.file, self.start, self.size, self.data = file, start, size, b""

    def take(self, at: int, n: int) -> bytes:
        """Up to ``n`` bytes from position ``at`` of the file; fewer only at its end."""
        if at + n > self.start + len(self.data) and self.start + len(self.data) < self.size:
            self.data = self.data[max(at - self.start, 0):]
            self.start = max(at, self.start)
            have = self.start + len(self.data)
            self.data += self.file.read_at(min(max(_READ, at + n - have), self.size - have), have)
        return self.data[at - self.start:at - self.start + n]

    def find(self, at: int, end: int) -> int | None:
        """The next magic number from ``at`` that starts before ``end``."""
        while at < end:
            part = self.take(at, min(_READ, end - at) + len(MAGIC) - 1)
            if (found := part.find(MAGIC)) >= 0:
                return at + found if at + found < end else None
            at += max(len(part) - len(MAGIC) + 1, 1)
        return None


def _member(window: _Window, at: int) -> tuple[bytes, int] | None:
    """The decoded record at ``at`` and where it ends, or None if no record starts there."""
    stream, data = zlib.decompressobj(31), bytearray()
    while not stream.eof:
        feed = window.take(at, _FEED)
        if not feed:
            return None
        try:
            data += stream.decompress(feed)
        except zlib.error:
            return None
        at += len(feed)
        if not data.startswith(VERSION[:len(data)]):
            return None
    return (bytes(data), at - len(stream.unused_data)) if data.startswith(VERSION) else None


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (x.partition(":") for x in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def records(file, size: int, start: int, end: int) -> Iterator[dict]:
    """The records that start in ``[start, end)`` of a file."""
    window, at = _Window(file, start, size), start
    while (at := window.find(at, min(end, size))) is not None:
        found = _member(window, at)
        if found is None:
            at += 1
            if at < window.start:  # a false start had been read far ahead
                window = _Window(file, at, size)
            continue
        data, at = found
        head, _, rest = data.partition(b"\r\n\r\n")
        head = _headers(head)
        kind = head.get("warc-type")
        if kind not in ("response", "revisit"):
            continue
        http, _, payload = rest[:int(head["content-length"])].partition(b"\r\n\r\n")
        stated = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
        digest = hashlib.sha1(payload).hexdigest() if kind == "response" else stated
        yield {"page_id": _page_id(head.get("warc-record-id")), "url": head.get("warc-target-uri"), "record_type": kind,
               "refers_to": _page_id(head.get("warc-refers-to")), "payload_digest": digest, "intact": digest == stated,
               "payload_bytes": len(payload) if kind == "response" else int(_headers(http).get("content-length", 0)), "payload": payload}


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES, payload: bool = True) -> DataFrame:
    """One row per response or revisit record of the archives in ``files`` (``path``, ``length``).

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` (hex SHA-1), ``intact`` (the payload has the stated digest) and,
    if asked for, ``payload``; a revisit's payload is empty and its size and digest are
    those of the record that it refers to. Records of other kinds are passed over.
    """
    schema = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, intact boolean"
              + ", payload binary" * payload)
    names = [x.split()[0] for x in schema.split(", ")]
    types = {"page_id": pa.int64(), "refers_to": pa.int64(), "payload_bytes": pa.int64(), "intact": pa.bool_(), "payload": pa.binary()}

    def batch(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], types.get(n, pa.string())) for n in names], names)

    def run(parts):
        for part in parts:
            for path, length, start in zip(*(part.column(c).to_pylist() for c in ("path", "length", "start"))):
                system, at = _file_system(path)
                rows, held = [], 0
                with system.open_input_file(at) as file:
                    for row in records(file, length, start, start + range_bytes):
                        rows.append(row)
                        held += len(row["payload"])
                        if held > RANGE_BYTES or len(rows) >= 5000:
                            yield batch(rows)
                            rows, held = [], 0
                if rows:
                    yield batch(rows)

    ranges = files.where("length > 0").select("path", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))).alias("start"))
    return ranges.repartition(max(1, ranges.count())).mapInArrow(run, schema)
