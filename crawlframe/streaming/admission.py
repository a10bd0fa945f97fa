"""Which arriving archive files a streaming job reads, and why it skips the rest.

A file is read when, in this order:

1. its path below the watched folder holds no in-flight marker (``COPYING``,
   case-sensitive): producers copy a file or a whole folder under a temporary
   name and rename it when done;
2. it was last modified at or after ``since``, the job's first start time,
   kept beside the checkpoint so that a restart does not move it;
3. it became visible at most ``horizon`` seconds after its last
   modification (600 s by default); files that show up later are stale.  A
   running job knows only that a new file has come since it last listed the
   folder, found anything or not, so it skips a file only if that listing was
   already too late.

The rules are column expressions, so they apply to a listing of the input
folder in a micro-batch and to a stored table of file arrivals alike.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

IN_FLIGHT_MARKER = "COPYING"
DEFAULT_HORIZON_SECONDS = 600

OUTCOMES = ("in_flight", "before_since", "too_late", "read")


def delay_seconds(arrived_at: Column, modified_at: Column) -> Column:
    """Whole seconds from modification to arrival, rounded toward negative infinity."""
    micros = F.unix_micros(arrived_at) - F.unix_micros(modified_at)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def is_in_flight(name: Column, marker: str = IN_FLIGHT_MARKER) -> Column:
    """True for names holding the in-flight marker (case-sensitive)."""
    return name.contains(marker)


def file_outcome(
    name: Column,
    modified_at: Column,
    arrived_at: Column,
    since: dt.datetime,
    horizon_seconds: int = DEFAULT_HORIZON_SECONDS,
    marker: str = IN_FLIGHT_MARKER,
) -> Column:
    """``in_flight``, ``before_since``, ``too_late`` or ``read``; first rule wins."""
    late = (F.unix_micros(arrived_at) - F.unix_micros(modified_at)) > F.lit(horizon_seconds * 1_000_000)
    return (
        F.when(is_in_flight(name, marker), F.lit("in_flight"))
        .when(modified_at < F.lit(since), F.lit("before_since"))
        .when(late, F.lit("too_late"))
        .otherwise(F.lit("read"))
    )


def utc(value: dt.datetime | str) -> dt.datetime:
    """A timezone-aware UTC datetime from a datetime or ISO 8601 text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def qualified_path(spark: SparkSession, path: str) -> str:
    """A path as Spark lists it, with scheme and host."""
    fs, located = _hadoop_fs(spark, path)
    return fs.makeQualified(located).toString()


def _read_note(spark: SparkSession, path: str) -> str | None:
    """The first line of a small file, or None when there is no file or line."""
    fs, located = _hadoop_fs(spark, path)
    if not fs.exists(located):
        return None
    stream = fs.open(located)
    try:
        java = spark.sparkContext._jvm.java.io
        return (java.BufferedReader(java.InputStreamReader(stream, "UTF-8")).readLine() or "").strip() or None
    finally:
        stream.close()


def _write_note(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    fs, located = _hadoop_fs(spark, path)
    out = fs.create(located, overwrite)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _since_note(checkpoint: str) -> str:
    return checkpoint.rstrip("/") + ".since"


def has_started(spark: SparkSession, checkpoint: str) -> bool:
    """Whether a job with this checkpoint has been started before."""
    return _read_note(spark, _since_note(checkpoint)) is not None


def remembered_since(spark: SparkSession, checkpoint: str, since: dt.datetime | str | None) -> dt.datetime:
    """The job's ``since``, stored beside its checkpoint on the first start.

    A restart reads the stored value back and ignores the argument, so files
    modified while the job was down are still read.
    """
    kept = _read_note(spark, _since_note(checkpoint))
    if kept is not None:
        return utc(kept)
    chosen = utc(since) if since is not None else dt.datetime.now(dt.timezone.utc)
    _write_note(spark, _since_note(checkpoint), chosen.isoformat())
    return chosen


def _listings(checkpoint: str) -> str:
    return checkpoint.rstrip("/") + ".listings"


def earliest_arrival(spark: SparkSession, checkpoint: str, batch_id: int, since: dt.datetime) -> dt.datetime:
    """The time after which the files of a micro-batch have arrived.

    A file that is new in one listing may have come at any time since the
    listing before, during a slow batch or while the job was stopped.  Each
    batch notes its own time and that of the listing before it on its first try,
    and a replay finds the same note; before the first listing it is ``since``.
    """
    folder = _listings(checkpoint)
    kept = _read_note(spark, f"{folder}/{batch_id}")
    if kept is None:
        before = _read_note(spark, f"{folder}/{batch_id - 1}") if batch_id else None
        looks = [since, *(utc(note.split()[0]) for note in (before, _read_note(spark, f"{folder}/quiet")) if note)]
        kept = f"{dt.datetime.now(dt.timezone.utc).isoformat()} {max(looks).isoformat()}"
        _write_note(spark, f"{folder}/{batch_id}", kept)
    return utc(kept.split()[1])


class QuietListings(StreamingQueryListener):
    """Notes when a query last looked into its folder and found nothing.

    Spark hands a query no batch then, so the note comes from its events: when it
    idles, and when a run over everything present ends.
    """

    def __init__(self, spark: SparkSession, checkpoint: str, started: dt.datetime):
        self.spark, self.note, self.started = spark, f"{_listings(checkpoint)}/quiet", started
        self.query_id: str | None = None

    def _found_nothing(self, query_id, looked_at: dt.datetime) -> None:
        if str(query_id) == self.query_id:
            kept = _read_note(self.spark, self.note)
            if kept is None or utc(kept) < looked_at:
                _write_note(self.spark, self.note, looked_at.isoformat(), overwrite=True)

    def onQueryStarted(self, event) -> None:
        """The query's id is set by whoever starts it."""

    def onQueryProgress(self, event) -> None:
        """Batches note their own time."""

    def onQueryIdle(self, event) -> None:
        self._found_nothing(event.id, utc(event.timestamp))

    def onQueryTerminated(self, event) -> None:
        # All that was there at the start of a complete run has been handled.
        if event.exception is None:
            self._found_nothing(event.id, self.started)
        if str(event.id) == self.query_id:
            self.spark.streams.removeListener(self)
