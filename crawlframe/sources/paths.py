"""File paths as Spark lists them, opened with Arrow filesystems."""

from __future__ import annotations

from urllib.parse import quote, urlparse


def local_path(path: str) -> str | None:
    """The local path of a ``file:`` path string, or None for other schemes."""
    if path.startswith("file:"):
        rest = path[len("file:"):]
        while rest.startswith("//"):
            rest = rest[1:]
        return rest
    if "://" not in path:
        return path
    return None


def arrow_filesystem(path: str):
    """Arrow filesystem, root path inside it and a function giving Spark-style paths."""
    from pyarrow import fs

    local = local_path(path)
    if local is not None:
        return fs.LocalFileSystem(), local, lambda p: "file:" + p
    parsed = urlparse(path)
    filesystem, root = fs.FileSystem.from_uri(path)
    if root.startswith("/"):
        return filesystem, root, lambda p: f"{parsed.scheme}://{parsed.netloc}{p}"
    return filesystem, root, lambda p: f"{parsed.scheme}://{p}"


def open_path(path: str):
    """Open a path as Spark lists it (``file:/...``, ``hdfs://host/...``) for reading.

    Spark's listings hold raw Hadoop path strings, so names with spaces or
    ``%`` are taken literally, never percent-decoded.  The file can be read from
    any position.
    """
    local = local_path(path)
    if local is not None:
        return open(local, "rb")
    from pyarrow import fs

    scheme, rest = path.split("://", 1)
    netloc, _, inner = rest.partition("/")
    filesystem, located = fs.FileSystem.from_uri(f"{scheme}://{netloc}/{quote(inner)}")
    return filesystem.open_input_file(located)
