"""Declared charsets and payload decoding.

The charset comes from the HTTP ``Content-Type`` value only; the page's own
``<meta charset>`` is never consulted.  Decoding uses the JVM's charset
registry through Spark's ``decode``, so every JVM name and alias works and
the work stays in the executor JVM.
"""

from __future__ import annotations

from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DEFAULT_CHARSET = "UTF-8"

# Session settings that make ``decode`` accept any JVM charset name and
# replace malformed input with U+FFFD instead of failing the task.
JVM_CHARSET_SETTINGS = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}


def enable_jvm_charsets(spark: SparkSession) -> None:
    """Let ``decode`` use every JVM charset, replacing malformed bytes."""
    for key, value in JVM_CHARSET_SETTINGS.items():
        spark.conf.set(key, value)


def declared_charset(content_type: Column) -> Column:
    """The charset a ``Content-Type`` value declares, or null when it declares none.

    Quotes are deleted, the value is split at ``;`` and every piece holding
    the lower-case text ``charset`` is considered.  Such a piece yields the
    text after its first ``=``, or else after its first ``:``; the last piece
    that yields a value wins.  The value is not trimmed, so ``charset= utf-8``
    yields a name with a leading space that later fails to decode.  With no
    such piece the result is null; :func:`charset_detect` then uses UTF-8.
    """
    unquoted = F.replace(F.replace(content_type, F.lit('"'), F.lit("")), F.lit("'"), F.lit(""))
    pieces = F.split(unquoted, ";")

    def value_of(piece: Column) -> Column:
        eq = F.instr(piece, "=")
        colon = F.instr(piece, ":")
        return (
            F.when(eq > 0, F.substr(piece, eq + 1))
            .when(colon > 0, F.substr(piece, colon + 1))
        )

    values = F.filter(
        F.transform(F.filter(pieces, lambda p: F.instr(p, "charset") > 0), value_of),
        lambda v: v.isNotNull(),
    )
    return F.get(values, F.size(values) - 1)


def charset_detect(content_type: Column) -> Column:
    """The charset a ``Content-Type`` value declares, or UTF-8 (see :func:`declared_charset`)."""
    return F.coalesce(declared_charset(content_type), F.lit(DEFAULT_CHARSET))


def canonical_charset(charset: Column) -> Column:
    """The JVM's canonical name of a supported charset (``latin1`` gives ``ISO-8859-1``)."""
    return F.when(
        charset_is_supported(charset),
        F.call_function("reflect", F.lit("java.nio.charset.Charset"), F.lit("forName"), charset),
    )


_JVM_CHARSET_NAMES: list[str] | None = None


def jvm_charset_names() -> list[str]:
    """Every charset name and alias the JVM supports, lower-cased.

    Read once from the driver's JVM (``Charset.availableCharsets`` and each
    charset's aliases); executors run the same Java runtime.
    """
    global _JVM_CHARSET_NAMES
    if _JVM_CHARSET_NAMES is None:
        jvm = SparkContext._active_spark_context._jvm
        names = set()
        charsets = jvm.java.nio.charset.Charset.availableCharsets()
        for name in list(charsets.keySet().toArray()):
            names.add(str(name).lower())
            for alias in list(charsets.get(name).aliases().toArray()):
                names.add(str(alias).lower())
        _JVM_CHARSET_NAMES = sorted(names)
    return _JVM_CHARSET_NAMES


def charset_is_supported(charset: Column) -> Column:
    """True when the JVM knows the charset name or alias (case ignored).

    Empty names and names with white space are illegal and give false.  The
    test is a hash-set lookup compiled into the generated code, not a
    reflective call per row.
    """
    lowered = F.lower(charset)
    jc = getattr(lowered, "_jc", None)
    if jc is not None:
        member = Column(jc.isInCollection(_jvm_name_list()))
    else:
        member = lowered.isin(jvm_charset_names())
    return F.coalesce(member, F.lit(False))


_JVM_NAME_LIST = None


def _jvm_name_list():
    """The charset names as one JVM list, built with a few gateway calls and kept."""
    global _JVM_NAME_LIST
    if _JVM_NAME_LIST is None:
        jvm = SparkContext._active_spark_context._jvm
        joined = "\n".join(jvm_charset_names())
        _JVM_NAME_LIST = jvm.java.util.regex.Pattern.compile("\n").splitAsStream(joined).toList()
    return _JVM_NAME_LIST


def decode_payload(payload: Column, charset: Column) -> Column:
    """Decode bytes with a charset name; null when the name is unusable.

    Requires :func:`enable_jvm_charsets` on the session.
    """
    return F.when(charset_is_supported(charset), decode_with(payload, charset))


def decode_with(payload: Column, charset: Column) -> Column:
    """Spark's ``decode`` with the charset name taken from a column.

    In UTF-8, each maximal subpart of an ill-formed sequence becomes one
    U+FFFD; an encoded surrogate is replaced as a whole.
    """
    return F.call_function("decode", payload, charset)
