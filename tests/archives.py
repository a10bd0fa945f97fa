"""Tiny archive files written byte by byte for tests (all content made up)."""

import gzip
import os


def http_response(body: bytes, content_type: str = "text/html; charset=UTF-8",
                  date: str = "Tue, 15 Nov 2016 14:07:09 GMT") -> bytes:
    head = f"HTTP/1.1 200 OK\r\nDate: {date}\r\nContent-Type: {content_type}\r\n\r\n"
    return head.encode("latin-1") + body


def record(uri: str | None, block: bytes, warc_type: str = "response",
           record_id: str = "<urn:uuid:00000000-0000-0000-0000-000000000001>",
           block_type: str = "application/http; msgtype=response",
           declared: int | None = None) -> bytes:
    lines = ["WARC/1.0", f"WARC-Type: {warc_type}", f"WARC-Record-ID: {record_id}",
             "WARC-Date: 2016-11-15T14:07:10Z"]
    if uri is not None:
        lines.append(f"WARC-Target-URI: {uri}")
    lines += [f"Content-Type: {block_type}", f"Content-Length: {declared if declared is not None else len(block)}"]
    return ("\r\n".join(lines) + "\r\n\r\n").encode("utf-8") + block + b"\r\n\r\n"


def write(folder: str, name: str, records: list[bytes], compression: str = "none") -> str:
    path = os.path.join(folder, name)
    with open(path, "wb") as out:
        if compression == "gzip_whole":
            out.write(gzip.compress(b"".join(records)))
        elif compression == "gzip_record":
            for r in records:
                out.write(gzip.compress(r))
        else:
            out.write(b"".join(records))
    return path


def sample_records() -> list[bytes]:
    tricky = b"<p>WARC/1.0\r\n\r\nnot a header</p>"
    return [
        record(None, b"software: test\r\n", warc_type="warcinfo", block_type="application/warc-fields"),
        record("http://example.com/a?x=1", http_response(b"<p>a  b</p>"),
               record_id="<urn:uuid:00000000-0000-0000-0000-000000000002>"),
        record("http://example.com/b", http_response(tricky),
               record_id="<urn:uuid:00000000-0000-0000-0000-000000000003>"),
    ]
