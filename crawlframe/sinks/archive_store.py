"""The page archive: one row per URL, kept up to date by merging new crawls.

URLs are spread over buckets by their hash.  A merge rewrites only the buckets
in which it changes a row, into a folder of the next version
(``v=00000002/of=64/bucket=17``); all others stay where they are.  The archive
is the newest complete folder of every bucket, and a version is complete once
it has its ``_SUCCESS`` marker, so a reader never sees a half-written merge.
A merge that changes nothing writes nothing, which makes re-running a merge a
no-op; one that failed leaves a version that is passed over.  Replaced buckets
are kept for rollback; a folder may be pruned once a later complete version
holds the same bucket.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.operators.pages import latest_page_per_url
from crawlframe.session import shared_work_dir

ARCHIVE_SCHEMA = "url string, page_key string, fetched_at timestamp, html string"
URLS_PER_BUCKET = 50_000
_FOLDER = re.compile(r"/v=(\d+)(?:/of=(\d+)/bucket=(\d+)|/_SUCCESS)?$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _found(spark: SparkSession, pattern: str) -> list[tuple[str, re.Match]]:
    """Paths of the archive that fit a pattern, oldest version first."""
    fs, path = _fs(spark, pattern)
    paths = sorted(str(status.getPath()) for status in fs.globStatus(path) or [])
    return [(path, match) for path in paths if (match := _FOLDER.search(path))]


def current_version(spark: SparkSession, root: str) -> int:
    """Number of the newest complete version, 0 when there is none."""
    return max((int(match[1]) for _, match in _found(spark, f"{root}/v=*/_SUCCESS")), default=0)


def live_buckets(spark: SparkSession, root: str) -> tuple[int, dict[int, str]]:
    """Over how many buckets the archive is spread, and the current folder of each that holds rows."""
    complete = {match[1] for _, match in _found(spark, f"{root}/v=*/_SUCCESS")}
    buckets, folders = 0, {}
    for path, match in _found(spark, f"{root}/v=*/of=*/bucket=*"):
        if match[1] in complete:
            buckets, folders[int(match[3])] = int(match[2]), path
    return buckets, folders


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(*folders)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """The current archive (empty when no version exists yet)."""
    return _read(spark, list(live_buckets(spark, root)[1].values()))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("url"), F.lit(buckets)).cast("int")


def _greatest_row() -> Column:
    return F.max(F.struct("fetched_at", "page_key", "html")).alias("row")


def _changed_buckets(newest: DataFrame, stored: DataFrame, buckets: int) -> list[int]:
    """Buckets where a URL is new or its new row is greater than the stored one.

    Rows are compared by time, key and digest, so the join moves no HTML but
    that of URLs with two different pages of one time and key.
    """
    def narrow(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("url", F.struct("fetched_at", "page_key").alias(name), F.sha2("html", 256).alias(f"{name}_digest"))

    both = narrow(newest, "new").join(narrow(stored, "old"), "url", "left")
    later = both.where(F.col("old").isNull() | (F.col("old") < F.col("new"))).select("url")
    tied = both.where((F.col("old") == F.col("new")) & ~F.col("old_digest").eqNullSafe(F.col("new_digest"))).select("url")
    texts = tied.join(newest.select("url", "html"), "url").join(stored.select("url", F.col("html").alias("old_html")), "url")
    greater = texts.where(F.col("old_html").isNull() | (F.col("old_html") < F.col("html"))).select("url")
    return [row.bucket for row in later.union(greater).select(_bucket(buckets).alias("bucket")).distinct().collect()]


def merge_rows(
    spark: SparkSession, root: str, rows: DataFrame, initial: DataFrame | None = None, urls_per_bucket: int = URLS_PER_BUCKET
) -> int:
    """Merge rows of the archive's columns into the archive at ``root``; returns the version.

    Of all rows of a URL the greatest by ``(fetched_at, page_key, html)``
    stays, a missing value first.  ``initial`` seeds an archive that has no
    version yet; its size then sets the number of buckets for good.
    """
    columns = archive_column_names()
    version = current_version(spark, root)
    if version == 0 and initial is not None:
        rows = rows.select(*columns).unionByName(initial.select(*columns))
    # Stored, as the rows are read once to find the buckets and once to write them.
    staged = f"{shared_work_dir(spark)}/archive-merge-{uuid.uuid4().hex}"
    rows.select(*columns).write.parquet(staged)
    rows = spark.read.schema(ARCHIVE_SCHEMA).parquet(staged)
    buckets, folders = live_buckets(spark, root)
    buckets = buckets or -(-rows.count() // urls_per_bucket) or 1
    if version > 0:
        newest = rows.groupBy("url").agg(_greatest_row()).select("url", "row.*")
        touched = [row.bucket for row in rows.select(_bucket(buckets).alias("bucket")).distinct().collect()]
        changed = _changed_buckets(newest, _read(spark, [folders[b] for b in touched if b in folders]), buckets)
        if not changed:
            return version
        stored = _read(spark, [folders[b] for b in changed if b in folders])
        rows = rows.where(_bucket(buckets).isin(changed)).unionByName(stored)
    # Grouping keeps the partitioning by bucket: one shuffle, and one file a bucket.
    merged = rows.withColumn("bucket", _bucket(buckets)).repartition("bucket").groupBy("bucket", "url").agg(_greatest_row())
    # Numbers of failed merges are not used again.
    version = 1 + max((int(match[1]) for _, match in _found(spark, f"{root}/v=*")), default=0)
    merged.select("url", "row.page_key", "row.fetched_at", "row.html", F.lit(buckets).alias("of"), "bucket").write.partitionBy(
        "of", "bucket"
    ).parquet(f"{root}/v={version:08d}")
    return version


def page_rows(extracted: DataFrame) -> DataFrame:
    """The newest kept response page of every URL as a row of the archive."""
    return latest_page_per_url(extracted).select(
        F.col("target_uri").alias("url"), F.col("key").alias("page_key"), F.col("warc_date").alias("fetched_at"), "html"
    )


def merge_pages(
    spark: SparkSession, root: str, extracted: DataFrame, initial: DataFrame | None = None, urls_per_bucket: int = URLS_PER_BUCKET
) -> int:
    """Merge extracted pages into the archive at ``root`` (see :func:`merge_rows`).

    ``extracted`` is the wide frame of extraction; rejected rows and
    non-responses are ignored.
    """
    return merge_rows(spark, root, page_rows(extracted), initial, urls_per_bucket)


def archive_column_names() -> list[str]:
    """The archive columns in order."""
    return [c.split()[0] for c in ARCHIVE_SCHEMA.split(", ")]


def changes_path(root: str) -> str:
    """Folder of the per-batch archive changes."""
    return f"{root.rstrip('/')}/changes"


def append_changes(extracted: DataFrame, root: str, batch_id: int) -> None:
    """Record one micro-batch's newest page per URL as candidate archive rows.

    Only the batch's own winners are written, into ``changes/batch_id=<n>``
    (a replayed batch rewrites its own folder), so a micro-batch costs what it
    brought, not the size of the archive.
    """
    page_rows(extracted).write.mode("overwrite").parquet(f"{changes_path(root)}/batch_id={batch_id}")


def read_merged(spark: SparkSession, root: str, initial: DataFrame | None = None) -> DataFrame:
    """The archive after every recorded change: the greatest row per URL.

    Rows compare by ``(fetched_at, page_key, html)`` with a missing fetch time
    first, which is exactly the merge rule, so the result does not depend on
    batch boundaries or order.  ``initial`` is the archive the changes apply to.
    """
    rows = initial.select(*archive_column_names()) if initial is not None else read_archive(spark, root)
    if _fs(spark, changes_path(root))[0].exists(_fs(spark, changes_path(root))[1]):
        changes = spark.read.parquet(changes_path(root)).select(*archive_column_names())
        rows = rows.unionByName(changes)
    return rows.groupBy("url").agg(_greatest_row()).select("url", "row.page_key", "row.fetched_at", "row.html")


def fold_changes(spark: SparkSession, root: str, initial: DataFrame | None = None) -> int:
    """Merge all recorded changes into the archive's buckets; returns the version.

    Afterwards :func:`read_archive` shows the streamed pages, too.  Folding a
    change twice gives the same archive, so streams may go on meanwhile.
    """
    return merge_rows(spark, root, spark.read.parquet(changes_path(root)), initial)
