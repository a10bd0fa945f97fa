"""Column functions that split an HTTP message stored in an archive record.

An ``application/http`` record block is ``start line CRLF headers CRLF CRLF
payload``.  The head is read as ISO-8859-1, which maps every byte to one
character, so character offsets equal byte offsets and the payload can be
cut from the original bytes without any decoding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEAD_END = "\r\n\r\n"
LINE_END = "\r\n"
LATIN1 = "ISO-8859-1"

# Heads are searched for in this many leading bytes first; only blocks whose
# head is longer than that are decoded in full to find it.
HEAD_PROBE_BYTES = 1 << 16

STATUS_LINE = r"^HTTP/[0-9]\.[0-9] ([0-9]{3})"
REQUEST_LINE = r"^[!#$%&'*+.^_`|~0-9A-Za-z-]+ [^ ]+ HTTP/[0-9]\.[0-9]\z"


def is_http_block_type(block_type: Column) -> Column:
    """True when the record's own content type names an HTTP message."""
    media = F.lower(F.trim(F.substring_index(block_type, ";", 1)))
    return F.coalesce(media == F.lit("application/http"), F.lit(False))


def head_end_position(block: Column) -> Column:
    """1-based byte offset of the first CRLF CRLF in a block, 0 if none."""
    probe = F.instr(F.decode(F.substring(block, 1, HEAD_PROBE_BYTES), LATIN1), HEAD_END)
    full = F.instr(F.decode(block, LATIN1), HEAD_END)
    return F.when(probe > 0, probe).when(
        F.octet_length(block) > HEAD_PROBE_BYTES, full
    ).otherwise(F.lit(0))


def http_head(block: Column, head_end: Column) -> Column:
    """The bytes before the first CRLF CRLF as ISO-8859-1 text (whole block if none)."""
    return F.decode(
        F.when(head_end > 0, F.substring(block, 1, head_end - 1)).otherwise(block), LATIN1
    )


def http_payload(block: Column, head_end: Column) -> Column:
    """Every byte after the head, exactly as stored; empty when there is no head end."""
    return F.when(head_end > 0, F.substr(block, head_end + 4)).otherwise(
        F.unhex(F.lit(""))
    )


def start_line(head: Column) -> Column:
    """The first line of an HTTP head."""
    return F.substring_index(head, LINE_END, 1)


def is_http_start_line(line: Column) -> Column:
    """True for an HTTP status line or request line."""
    return line.rlike(STATUS_LINE) | line.rlike(REQUEST_LINE)


def status_code(line: Column) -> Column:
    """The status code of a status line, else null."""
    return F.when(line.rlike(STATUS_LINE), F.regexp_extract(line, STATUS_LINE, 1).cast("int"))


def header_list(head: Column) -> Column:
    """``array<struct<name, value>>`` of the head's lines after the first.

    Each line is split at its first ``:``; the name is kept as written and the
    value is trimmed of spaces and tabs.  Lines without ``:`` are skipped.
    """
    lines = F.split(head, LINE_END)
    kept = F.filter(lines, lambda line, i: (i > 0) & (F.instr(line, ":") > 0))
    return F.transform(
        kept,
        lambda line: F.struct(
            F.substring_index(line, ":", 1).alias("name"),
            F.trim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t")).alias("value"),
        ),
    )


def header_value(headers: Column, name: str) -> Column:
    """Value of the first header called ``name``, case ignored; null if absent."""
    wanted = name.lower()
    matches = F.filter(headers, lambda h: F.lower(h["name"]) == F.lit(wanted))
    return F.get(matches, 0)["value"]
