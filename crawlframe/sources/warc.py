"""Web archive (WARC, ISO 28500) files as a table of records.

Only file names are listed, so file contents never pass through the JVM's
2 GiB binary limit.  Each
task then opens its files itself and frames records by their declared
``Content-Length`` (never by searching for ``WARC/``), streaming through the
file so that memory stays bounded by one record plus one Arrow batch.

Plain files, files of individually gzipped records and wholly gzipped files
are told apart by their first bytes; a gzip stream of several members reads
as one stream, so the last two cases need no distinction.

A record cut short by the end of the file (a damaged or still growing file)
yields one row with ``read_error`` true and a null block; the records before
it are unaffected and nothing after it is read.  A block too large for a column
gives such a row, too, but the records after it are read.

``record_offset`` is the byte at which a record, or the gzip member that holds
it alone, starts in its file; null in wholly gzipped files.  With it, single
records are read without the rest of the file, and several tasks can share a
large one: see :func:`read_records_at`.
"""

from __future__ import annotations

import datetime as dt
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.sources.paths import arrow_filesystem, open_path

RECORD_SCHEMA = (
    "source_file string, record_index bigint, record_id string, warc_type string, "
    "warc_date timestamp, target_uri string, ip_address string, block_type string, "
    "content_length bigint, payload_digest string, refers_to string, truncated string, "
    "block binary, read_error boolean, record_offset bigint"
)

# The columns of a scanned record that the stored ``warc_records`` table shares.
SCAN_COLUMNS = (
    "source_file", "record_index", "record_id", "warc_type", "warc_date", "target_uri",
    "block_type", "block", "read_error",
)

# WARC header names for the record columns.
HEADER_COLUMNS = {
    "warc-record-id": "record_id",
    "warc-type": "warc_type",
    "warc-date": "warc_date",
    "warc-target-uri": "target_uri",
    "warc-ip-address": "ip_address",
    "content-type": "block_type",
    "content-length": "content_length",
    "warc-payload-digest": "payload_digest",
    "warc-refers-to": "refers_to",
    "warc-truncated": "truncated",
}

# Larger blocks fit neither an Arrow nor a JVM value with room to work on it.
LARGEST_BLOCK = 1 << 30
# An Arrow batch is closed once its blocks reach this many bytes.
BATCH_BYTES = 16 << 20
BATCH_ROWS = 512
_READ_CHUNK = 1 << 20
GZIP_MAGIC = b"\x1f\x8b"

_ARROW_SCHEMA = pa.schema(
    [
        ("source_file", pa.string()),
        ("record_index", pa.int64()),
        ("record_id", pa.string()),
        ("warc_type", pa.string()),
        ("warc_date", pa.timestamp("us", tz="UTC")),
        ("target_uri", pa.string()),
        ("ip_address", pa.string()),
        ("block_type", pa.string()),
        ("content_length", pa.int64()),
        ("payload_digest", pa.string()),
        ("refers_to", pa.string()),
        ("truncated", pa.string()),
        ("block", pa.binary()),
        ("read_error", pa.bool_()),
        ("record_offset", pa.int64()),
    ]
)


def file_name(path: str) -> str:
    """The last segment of a file path as Spark lists it (not percent-encoded)."""
    return path.rstrip("/").rsplit("/", 1)[-1]


class _Gunzip:
    """The bytes of a gzip file of one or more members, as far as they are whole.

    A cut or damaged stream ends early with ``damaged`` set, and everything
    before the damage is returned.  What follows the last member without being
    one is ignored.  Errors of the file system are not caught.
    """

    def __init__(self, head: bytes, handle):
        self.handle = handle
        self.source = head
        self.member = zlib.decompressobj(31)
        self.started = False
        self.damaged = False
        self.ended = False
        self.fetched = len(head)  # bytes read from the file
        self.given = 0  # bytes returned
        # Where members start: position in the output -> position in the file.
        self.members = {0: 0}

    def read(self, size: int) -> bytes:
        while not self.ended:
            source = self.source or self._fetch()
            self.source = b""
            if self.member.eof:
                if len(source) == 1:
                    source += self._fetch()
                if source[:2] != GZIP_MAGIC:
                    self.ended = True
                    break
                self.members[self.given] = self.fetched - len(source)
                self.member, self.started = zlib.decompressobj(31), False
            elif not source:
                # A member without any output held the start of a record that is lost.
                self.ended, self.damaged = True, not self.started
                break
            out = self._decompress(source, size)
            if out:
                self.started = True
                self.given += len(out)
                return out
        return b""

    def _fetch(self) -> bytes:
        source = self.handle.read(_READ_CHUNK)
        self.fetched += len(source)
        return source

    def _decompress(self, source: bytes, size: int) -> bytes:
        before = self.member.copy()
        try:
            out = self.member.decompress(source, size)
        except zlib.error:
            # Go over the piece again byte by byte, up to the damage.
            self.ended = self.damaged = True
            parts = []
            try:
                for i in range(len(source)):
                    parts.append(before.decompress(source[i : i + 1]))
            except zlib.error:
                pass
            return b"".join(parts)
        self.source = self.member.unused_data if self.member.eof else self.member.unconsumed_tail
        return out


class _Reader:
    """Buffered reader over an archive file with line and exact-length reads."""

    def __init__(self, handle):
        head = handle.read(2)
        self.raw = _Gunzip(head, handle) if head == GZIP_MAGIC else handle
        self.buf = bytearray() if head == GZIP_MAGIC else bytearray(head)
        self.eof = False
        self.taken = 0  # bytes handed out

    def file_offset(self, position: int) -> int | None:
        """The byte of the file at which this position starts, if reading can begin there."""
        if not isinstance(self.raw, _Gunzip):
            return position
        members = self.raw.members
        for earlier in [start for start in members if start < position]:
            del members[earlier]
        return members.get(position)

    @property
    def damaged(self) -> bool:
        """Whether the file ended early for its compression."""
        return getattr(self.raw, "damaged", False)

    def _fill(self) -> bool:
        if self.eof:
            return False
        chunk = self.raw.read(_READ_CHUNK)
        if not chunk:
            self.eof = True
            return False
        self.buf += chunk
        return True

    def readline(self) -> bytes:
        while True:
            i = self.buf.find(b"\n")
            if i >= 0:
                return self._take(i + 1)
            if not self._fill():
                return self._take(len(self.buf))

    def read(self, n: int) -> bytes:
        while len(self.buf) < n and self._fill():
            pass
        return self._take(n)

    def skip(self, n: int) -> int:
        """Pass over up to ``n`` bytes in pieces; how many there were."""
        left = n
        while left and (piece := self.read(min(left, _READ_CHUNK))):
            left -= len(piece)
        return n - left

    def _take(self, n: int) -> bytes:
        out = bytes(self.buf[:n])
        del self.buf[:n]
        self.taken += len(out)
        return out


def _parse_date(value: str | None) -> dt.datetime | None:
    if not value:
        return None
    text = value.strip()
    try:
        if text.endswith("Z"):
            text = text[:-1] + "+00:00"
        stamp = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if stamp.tzinfo is None:
        stamp = stamp.replace(tzinfo=dt.timezone.utc)
    return stamp


def _header_value(raw: bytes) -> str:
    """A header value as written: one space after the colon dropped, line end removed."""
    value = raw.decode("utf-8", errors="replace")
    if value.endswith("\r\n"):
        value = value[:-2]
    elif value.endswith("\n"):
        value = value[:-1]
    if value.startswith(" "):
        value = value[1:]
    return value


def _next_line(reader: _Reader) -> tuple[bytes, int]:
    """The next line that is not empty, and its position."""
    while True:
        position = reader.taken
        line = reader.readline()
        if line not in (b"\r\n", b"\n"):
            return line, position


def read_records(path: str, start: int = 0) -> Iterator[dict]:
    """Yield the records of one archive file as dicts of the record columns.

    A record that the end of the file or damaged compression cuts short gives
    one row with ``read_error``, and nothing after it is read.  A failing read
    raises, so that Spark tries the file again.  With ``start``, the offset of a
    record, reading begins there, and records are counted from it.
    """
    name = file_name(path)
    with open_path(path) as handle:
        if start:
            handle.seek(start)
        reader = _Reader(handle)
        index = 0
        line, position = _next_line(reader)
        while line or reader.damaged:
            offset = reader.file_offset(position)
            row = {"source_file": name, "record_index": index, "read_error": False, "block": None}
            row["record_offset"] = None if offset is None else start + offset
            headers_done = False
            while line.startswith(b"WARC/"):
                header = reader.readline()
                headers_done = header in (b"\r\n", b"\n")
                if headers_done or not header.endswith(b"\n"):
                    break
                key, sep, value = header.partition(b":")
                column = HEADER_COLUMNS.get(key.decode("latin-1").strip().lower()) if sep else None
                if column and column not in row:
                    row[column] = _header_value(value)
            length = row["content_length"] = _as_int(row.get("content_length"))
            row["warc_date"] = _parse_date(row.get("warc_date"))
            if not headers_done or length is None:
                yield row | {"read_error": True}
                return
            if length > LARGEST_BLOCK:
                row["read_error"], found = True, reader.skip(length)
            else:
                row["block"] = reader.read(length)
                found = len(row["block"])
            if found < length:
                yield row | {"read_error": True, "block": None}
                return
            line, position = _next_line(reader)
            if line and reader.file_offset(position) is None:
                row["record_offset"] = None  # its gzip member holds other records, too
            yield row
            index += 1


def _as_int(value: str | None) -> int | None:
    try:
        return int(value.strip()) if value is not None else None
    except ValueError:
        return None


def _to_batch(rows: list[dict]) -> pa.RecordBatch:
    columns = {f.name: [r.get(f.name) for r in rows] for f in _ARROW_SCHEMA}
    return pa.RecordBatch.from_pydict(columns, schema=_ARROW_SCHEMA)


def _batched(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    """Record rows as Arrow batches of bounded size."""
    held: list[dict] = []
    size = 0
    for row in rows:
        held.append(row)
        size += len(row["block"] or b"")
        if size >= BATCH_BYTES or len(held) >= BATCH_ROWS:
            yield _to_batch(held)
            held, size = [], 0
    if held:
        yield _to_batch(held)


def records_from_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: archive paths in, record batches out."""
    return _batched(row for batch in batches for path in batch.column("path").to_pylist() for row in read_records(path))


def _records_from_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: sorted places of records in, these records out."""

    def found() -> Iterator[dict]:
        current, last, records = None, -1, iter(())
        for batch in batches:
            for path, offset, index in zip(*(batch.column(c).to_pylist() for c in ("path", "record_offset", "record_index")), strict=True):
                if path != current or (offset is not None and index != last + 1):
                    records = read_records(path, offset or 0)
                if offset is None:
                    yield next(row for row in records if row["record_index"] == index)
                else:
                    yield next(records) | {"record_index": index}
                current, last = path, index

    return _batched(found())


def read_records_at(places: DataFrame) -> DataFrame:
    """The records at given places: ``path``, ``record_offset`` and ``record_index``, each place once.

    Places with an offset are dealt by ranges of bytes, so that several tasks
    share a large archive and each reads forward in it.  Without one, a file is
    read from its start by one task, up to the last record wanted.
    """
    columns = places.select("path", "record_offset", "record_index")
    ranges = columns.where("record_offset is not null").repartitionByRange("path", "record_offset")
    whole = columns.where("record_offset is null").repartition("path")
    read = [part.sortWithinPartitions("path", "record_index").mapInArrow(_records_from_places, RECORD_SCHEMA) for part in (ranges, whole)]
    return read[0].unionByName(read[1])


LISTING_SCHEMA = "path string, modificationTime timestamp, length bigint"


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every data file under a folder: ``path``, ``modificationTime``, ``length``.

    Unlike Spark's file sources, which hide names ending in ``._COPYING_``,
    this listing keeps every file whatever its name; only hidden and marker
    files (names starting with ``.`` or ``_``) are skipped.  Only file
    metadata is listed, as Spark's own file index does on the driver; the
    contents are read by the executors.
    """
    from pyarrow import fs

    filesystem, root, spark_path = arrow_filesystem(path)
    infos = filesystem.get_file_info(fs.FileSelector(root, recursive=True, allow_not_found=False))
    rows = []
    for info in infos:
        if info.type != fs.FileType.File:
            continue
        relative = info.path[len(root.rstrip("/")):].lstrip("/")
        if any(part.startswith((".", "_")) for part in relative.split("/")):
            continue
        rows.append((spark_path(info.path), info.mtime, info.size))
    rows.sort()
    # One partition per file: a slow or large archive holds nobody else up.
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, max(1, len(rows))), LISTING_SCHEMA)


def scan_archives(files: DataFrame) -> DataFrame:
    """Read the archive files named in a ``path`` column (batch or stream).

    Each file is read whole by one task.
    """
    return files.select("path").mapInArrow(records_from_paths, RECORD_SCHEMA)


def warc_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of every archive file under ``path``."""
    from crawlframe.session import ship_library

    ship_library(spark)
    return scan_archives(list_archives(spark, path))
