"""Hyperlinks in HTML text and their absolute URLs (RFC 3986, section 5.2)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ANCHOR_HREF = r"""(?i)<a\s(?:[^>]*?\s)?href\s*=\s*("[^"]*"|'[^']*')"""
ASCII_SPACE = " \t\n\x0b\f\r"

# The pattern of RFC 3986, appendix B, up to the query.
URI_REFERENCE = r"^(([^:/?#]+):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?"


def anchor_targets(html: Column) -> Column:
    """``array<string>`` of the ``href`` values of all anchors, unquoted and trimmed."""
    quoted = F.regexp_extract_all(html, F.lit(ANCHOR_HREF), F.lit(1))
    return F.transform(
        quoted,
        lambda q: F.replace(
            F.trim(F.substr(q, F.lit(2), F.length(q) - 2), F.lit(ASCII_SPACE)), F.lit("&amp;"), F.lit("&")
        ),
    )


def reference_parts(reference: Column) -> Column:
    """Split a URI reference into ``struct(scheme, authority, path, query)``.

    Absent parts are null, except the path, which is empty.  ``query`` keeps
    its question mark.
    """

    def part(present: int, value: int) -> Column:
        found = F.regexp_extract(reference, URI_REFERENCE, present) != ""
        return F.when(found, F.regexp_extract(reference, URI_REFERENCE, value))

    return F.struct(
        F.lower(part(1, 2)).alias("scheme"),
        F.lower(part(3, 4)).alias("authority"),
        F.regexp_extract(reference, URI_REFERENCE, 5).alias("path"),
        part(6, 6).alias("query"),
    )


def _without_dot_segments(path: Column) -> Column:
    """An absolute path with its ``.`` and ``..`` segments applied."""
    closed = F.when(path.rlike(r"/\.\.?$"), F.concat(path, F.lit("/"))).otherwise(path)
    segments = F.split(F.substr(closed, F.lit(2)), "/")
    kept = F.aggregate(
        segments,
        F.array().cast("array<string>"),
        lambda done, segment: F.when(segment == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))))
        .when(segment == ".", done)
        .otherwise(F.concat(done, F.array(segment))),
    )
    return F.when(path.contains("/."), F.concat(F.lit("/"), F.array_join(kept, "/"))).otherwise(path)


def absolute_web_url(base: Column, link: Column) -> Column:
    """The http or https URL that ``link`` names on the page ``base``, without fragment.

    Both are structs of :func:`reference_parts`.  Null for other schemes and
    for URLs without a host.
    """
    local = link["scheme"].isNull() & link["authority"].isNull()
    scheme = F.coalesce(link["scheme"], base["scheme"])
    authority = F.when(local, base["authority"]).otherwise(link["authority"])
    folder = F.when(base["path"] == "", F.lit("/")).otherwise(F.regexp_extract(base["path"], r"^[\s\S]*/", 0))
    path = (
        F.when(~local | link["path"].startswith("/"), link["path"])
        .when(link["path"] == "", base["path"])
        .otherwise(F.concat(folder, link["path"]))
    )
    query = F.when(local & (link["path"] == ""), F.coalesce(link["query"], base["query"])).otherwise(link["query"])
    shown = F.when(path == "", F.lit("/")).otherwise(_without_dot_segments(path))
    url = F.concat(scheme, F.lit("://"), authority, shown, F.coalesce(query, F.lit("")))
    return F.when(scheme.isin("http", "https") & (authority != ""), url)
