"""URL splitting for page keys.

A page key starts with the target URI split into protocol, host, path and
query.  Splitting is one regular expression evaluated inside the JVM, so it
stays in whole-stage code generation and never touches Python.

``parse_url`` is deliberately not used: it throws on spaces, and its ``try_``
variant returns null hosts for underscores, non-ASCII letters or a ``|`` in
the query, all of which occur in real crawls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Schemes the key builder splits; anything else keeps the raw URI as its key.
# Groups: 1 scheme, 2 host (bracketed IPv6 or plain), 3 path, 4 query with
# its leading '?' so that an empty query can be told from a missing one.
# User info, port and fragment are matched but not captured.  ``\z`` rather
# than ``$`` so that a trailing line terminator is not silently accepted.
URL_PATTERN = (
    r"^((?i:https?|ftp|file))://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
    r"(?::[0-9]*)?(/[^?#]*)?(\?[^#]*)?(?:#.*)?\z"
)

# A URI is well formed when it has a scheme, a colon and no ASCII white space.
# Java's ``\S`` is exactly "not space, tab, LF, VT, FF or CR".
WELL_FORMED_URI_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*:\S*\z"

# What the key shows for a URL without a query (Java's rendering of null).
MISSING_QUERY = "null"


def uri_is_well_formed(uri: Column) -> Column:
    """True when the URI is present, has a scheme and holds no white space."""
    return F.coalesce(uri.rlike(WELL_FORMED_URI_PATTERN), F.lit(False))


def url_parts(uri: Column) -> Column:
    """Split a URI into ``struct(ok, protocol, host, path, query)``.

    ``ok`` is false (and every part null) when the URI is not an http, https,
    ftp or file URL of the expected shape.  The protocol is lower-cased; host
    case, percent escapes and dot segments are kept as written.  ``path`` is
    empty when absent, ``query`` is empty for a bare ``?`` and null when there
    is no ``?`` before the fragment.
    """
    ok = F.coalesce(uri.rlike(URL_PATTERN), F.lit(False))

    def group(i: int) -> Column:
        return F.regexp_extract(uri, URL_PATTERN, i)

    query_group = group(4)
    return F.struct(
        ok.alias("ok"),
        F.when(ok, F.lower(group(1))).alias("protocol"),
        F.when(ok, group(2)).alias("host"),
        F.when(ok, group(3)).alias("path"),
        F.when(ok & query_group.startswith("?"), F.substr(query_group, F.lit(2))).alias(
            "query"
        ),
    )


def url_key_from_parts(uri: Column, parts: Column) -> Column:
    """Join URL parts with ``::``; fall back to the URI itself when not split.

    A missing query renders as the four letters ``null``; nothing is escaped.
    """
    joined = F.concat_ws(
        "::",
        parts["protocol"],
        parts["host"],
        parts["path"],
        F.coalesce(parts["query"], F.lit(MISSING_QUERY)),
    )
    return F.when(parts["ok"], joined).otherwise(uri)


def url_key(uri: Column) -> Column:
    """The URL part of a page key for one URI column."""
    return url_key_from_parts(uri, url_parts(uri))
