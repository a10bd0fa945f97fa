"""Record positions: one row per (source_file, record_index).

Stored records are sometimes ingested twice; rows equal in ``source_file``
and ``record_index`` are copies and must count once.  Because copies are
identical, every value derived from them is identical too, so a query first
projects the few small columns it needs and then drops duplicate rows.  The
shuffle this costs carries only those columns, never the record blocks, and
map-side partial aggregation removes most copies before anything moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.dates import utc_wall_clock

POSITION = ("source_file", "record_index")


def positions(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Distinct record positions with the given derived columns."""
    return df.select(*POSITION, *columns).distinct()


def utc_date(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.to_date(utc_wall_clock(ts))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``."""
    return F.unix_seconds(later) - F.unix_seconds(earlier)
