"""HTTP ``Date`` header parsing and key stamps.

The accepted layout is the RFC 1123 one, ``EEE, d MMM yyyy HH:mm:ss zone``,
read leniently: full day and month names, one-digit fields, a numeric offset
or a common zone abbreviation, trailing text, and out-of-range fields that
roll over (31 Nov is 1 Dec).  Spark's datetime parser rejects ``EEE`` and does
not roll fields over, so the fields are pulled out with one regular
expression and the instant is computed from the first of the month plus the
fields in seconds, all inside the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday word, comma, day, month name, four-digit year, h:m:s, zone.
HTTP_DATE_PATTERN = (
    r"^(?i)[A-Za-z]+, +([0-9]{1,2}) +([A-Za-z]+) +([0-9]{4}) +"
    r"([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}) +"
    r"(GMT|UTC|UT|[+-][0-9]{4}|EEST|EET|CEST|CET|EST|EDT|CST|CDT|MST|MDT|PST|PDT)"
)

# English month names, abbreviated and in full, to month numbers.
MONTHS = {
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "may": 5, "jun": 6,
    "jul": 7, "aug": 8, "sep": 9, "oct": 10, "nov": 11, "dec": 12,
    "january": 1, "february": 2, "march": 3, "april": 4, "june": 6,
    "july": 7, "august": 8, "september": 9, "october": 10, "november": 11,
    "december": 12,
}

# Zone names and their fixed offsets from UTC in hours (no daylight rules).
ZONE_OFFSET_HOURS = {
    "gmt": 0, "ut": 0, "utc": 0,
    "eet": 2, "eest": 3, "cet": 1, "cest": 2,
    "est": -5, "edt": -4, "cst": -6, "cdt": -5,
    "mst": -7, "mdt": -6, "pst": -8, "pdt": -7,
}

# The key stamp as the project has always written it: year, *minute*, day,
# 12-hour clock hour, minute, second.  Fetches in different months can share
# a stamp; the pattern is kept so that keys stay comparable with old output.
DEFAULT_STAMP_PATTERN = "yyyymmddhhmmss"

# A stamp whose text order equals time order.
SORTABLE_STAMP_PATTERN = "yyyyMMddHHmmss"


def _lookup(mapping: dict[str, int], key: Column) -> Column:
    """Map a lower-cased string column through a small literal dictionary.

    The map literal is written as one SQL expression (one gateway call rather
    than one per entry); keys are plain ASCII words.
    """
    entries = ", ".join(f"'{k}', {v}" for k, v in mapping.items())
    return F.expr(f"map({entries})")[key]


def http_date_parse(value: Column) -> Column:
    """Parse an HTTP ``Date`` header value to a timestamp, or null."""

    def group(i: int) -> Column:
        return F.regexp_extract(value, HTTP_DATE_PATTERN, i)

    matched = F.coalesce(value.rlike(HTTP_DATE_PATTERN), F.lit(False))
    day = group(1).cast("int")
    month = _lookup(MONTHS, F.lower(group(2)))
    year = group(3).cast("int")
    hour = group(4).cast("int")
    minute = group(5).cast("int")
    second = group(6).cast("int")
    zone = F.lower(group(7))
    numeric = zone.rlike(r"^[+-]")
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    numeric_minutes = sign * (
        F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 4, 2).cast("int")
    )
    offset_minutes = F.when(numeric, numeric_minutes).otherwise(
        _lookup(ZONE_OFFSET_HOURS, zone) * 60
    )
    first_of_month = F.try_make_timestamp(
        year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )
    # Epoch-second arithmetic: interval addition would follow the session
    # time zone's daylight-saving rules.
    seconds = (
        F.unix_seconds(first_of_month)
        + (day - 1).cast("bigint") * 86400
        + hour.cast("bigint") * 3600
        + minute.cast("bigint") * 60
        + second.cast("bigint")
        - offset_minutes.cast("bigint") * 60
    )
    return F.when(matched & month.isNotNull(), F.timestamp_seconds(seconds))


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant as ``timestamp_ntz``.

    Built from epoch seconds so that neither the session time zone nor its
    daylight-saving gaps and overlaps play a part.
    """
    seconds = F.unix_micros(ts)
    days = F.floor(seconds / F.lit(86_400_000_000)).cast("int")
    rest = (seconds - days.cast("bigint") * 86_400_000_000).cast("decimal(18,6)") / F.lit(1_000_000)
    epoch = F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return epoch + F.make_dt_interval(days, F.lit(0), F.lit(0), rest)


def _stamp_fields(wall: Column) -> dict[str, Column]:
    """The fields a stamp pattern can name, by letter."""
    return {
        "y": F.year(wall),
        "M": F.month(wall),
        "d": F.day(wall),
        "H": F.hour(wall),
        "h": (F.hour(wall) + 11) % 12 + 1,
        "m": F.minute(wall),
        "s": F.second(wall),
    }


def date_stamp(ts: Column, pattern: str = DEFAULT_STAMP_PATTERN, tz: str = "UTC") -> Column:
    """Format a timestamp with ``pattern`` on the wall clock of zone ``tz``.

    A pattern holds runs of ``y M d H h m s``, each filled up with zeros to the
    run's length, and other characters as they are.  The result depends only
    on the instant and ``tz``, never on the session time zone.
    """
    wall = utc_wall_clock(ts)
    if tz.upper() not in ("UTC", "GMT", "Z"):
        wall = F.convert_timezone(F.lit("UTC"), F.lit(tz), wall)
    fields = _stamp_fields(wall)
    parts = []
    for run in re.findall(r"([A-Za-z])(\1*)|([^A-Za-z]+)", pattern):
        letter, more, text = run
        if text:
            parts.append(F.lit(text))
        elif letter in fields:
            parts.append(F.lpad(fields[letter].cast("string"), 1 + len(more), "0"))
        else:
            raise ValueError(f"unknown letter {letter!r} in stamp pattern {pattern!r}")
    return F.concat(*parts)
