"""HTTP bodies as they were before transfer: chunks joined, gzip data unpacked."""

from __future__ import annotations

import re
import zlib

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from crawlframe.functions import http

# What a small body may unpack to; hostile pages unpack to gigabytes.
LARGEST_BODY = 256 << 20

_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)(?:;.*?)?\r\n", re.DOTALL)


def encoding(headers: Column, name: str) -> Column:
    """The lower-cased encoding that the first header ``name`` gives; null for none."""
    value = F.lower(F.trim(http.header_value(headers, name), F.lit(" \t")))
    return F.when(~value.isin("", "identity"), value)


def join_chunks(body: bytes) -> bytes:
    """The data of a chunked body; what follows the chunk of size 0 is ignored."""
    parts, at = [], 0
    while line := _CHUNK_SIZE.match(body, at):
        begin, size = line.end(), int(line.group(1), 16)
        if size == 0:
            return b"".join(parts)
        at = begin + size + 2
        if body[at - 2 : at] != b"\r\n":
            break
        parts.append(body[begin : begin + size])
    raise ValueError("malformed or cut chunks")


def gunzip(body: bytes) -> bytes:
    """The data of one or more complete gzip members, ``LARGEST_BODY`` bytes at most."""
    parts, room = [], LARGEST_BODY
    while body or not parts:
        member = zlib.decompressobj(wbits=31)
        parts.append(member.decompress(body, room + 1))
        room -= len(parts[-1])
        if room < 0 or not member.eof:
            raise ValueError("cut gzip data, or too much of it")
        body = member.unused_data
    return b"".join(parts)


def unpack_body(body: bytes, transfer: str | None, content: str | None) -> bytes | None:
    """A stored body without its encodings, or null when that fails."""
    if transfer not in (None, "chunked") or content not in (None, "gzip", "x-gzip"):
        return None
    try:
        body = join_chunks(body) if transfer else body
        return gunzip(body) if content else body
    except (ValueError, zlib.error):
        return None


@F.arrow_udf(BinaryType())
def unpacked_body(body: pa.Array, transfer: pa.Array, content: pa.Array) -> pa.Array:
    """Column form of :func:`unpack_body`; null bodies stay null."""
    rows = zip(body.to_pylist(), transfer.to_pylist(), content.to_pylist(), strict=True)
    return pa.array([None if b is None else unpack_body(b, t, c) for b, t, c in rows], pa.binary())
