"""The page history: every version of each page and the time it was valid.

Two tables that only grow hold it.  ``captures`` has a narrow row for each
capture (URL, time, digest of the HTML), in one folder per month, and ``pages``
has each distinct HTML once.  Adding a crawl appends what is not there yet: old
files are never rewritten, of the captures only the crawl's own months are read,
and adding a crawl again writes nothing.  HTML is stored before the captures
that name it, so a run that failed half-way is completed by running it again.
Runs that add to one history must follow each other.

Versions are worked out on reading, from all captures, so crawls may be added
in any order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlframe.functions.dates import utc_wall_clock
from crawlframe.session import shared_work_dir
from crawlframe.sinks.pages import path_exists

CAPTURES_SCHEMA = "url string, captured_at timestamp, digest string, month string"
PAGES_SCHEMA = "digest string, html string"
NO_MONTH = "unknown"


def _read(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def _same_capture(left: DataFrame, right: DataFrame) -> Column:
    return (
        (left.url == right.url) & left.captured_at.eqNullSafe(right.captured_at) & (left.digest == right.digest)
    )


def add_captures(spark: SparkSession, root: str, captures: DataFrame) -> int:
    """Add captures (``url``, ``captured_at``, ``html``) to the history at ``root``.

    Returns how many were new.  Captures equal in all three columns count
    once.  The time may be null; rows without URL or HTML are left out.
    """
    known = captures.where("url is not null and html is not null").select(
        "url", "captured_at", F.sha2("html", 256).alias("digest"), "html"
    )
    # Stored, as the crawl is read for its captures, its months and its HTML.
    staged = f"{shared_work_dir(spark)}/history-{uuid.uuid4().hex}"
    known.write.parquet(staged)
    crawl = spark.read.schema("url string, captured_at timestamp, digest string, html string").parquet(staged)
    month = F.coalesce(F.date_format(utc_wall_clock(F.col("captured_at")), "yyyy-MM"), F.lit(NO_MONTH))
    found = crawl.select("url", "captured_at", "digest", month.alias("month")).distinct()
    months = [row.month for row in found.select("month").distinct().collect()]
    stored = _read(spark, f"{root}/captures", CAPTURES_SCHEMA).where(F.col("month").isin(months))
    new = found.join(stored, _same_capture(found, stored), "left_anti").checkpoint()
    added = new.count()
    if added == 0:
        return 0
    # One row per distinct HTML: a place to take it from is chosen by digest, before any HTML moves.
    unseen = new.select("digest").distinct().join(_read(spark, f"{root}/pages", PAGES_SCHEMA), "digest", "left_anti")
    texts = crawl.join(unseen, "digest", "left_semi").groupBy("digest").agg(F.first("html").alias("html"))
    texts.write.mode("append").parquet(f"{root}/pages")
    new.repartition("month", F.pmod(F.xxhash64("url"), F.lit(spark.sparkContext.defaultParallelism))).write.mode(
        "append"
    ).partitionBy("month").parquet(f"{root}/captures")
    return added


def _in_order(captures: DataFrame, pages: DataFrame) -> DataFrame:
    """Captures with their ``place`` among those of one URL and moment, by HTML.

    HTML is read only where a URL has several versions at one moment.
    """
    moment = (F.col("url"), F.col("captured_at"))
    shared = captures.withColumn("others", F.count(F.lit(1)).over(Window.partitionBy(*moment)))
    alone = shared.where("others = 1").select("url", "captured_at", "digest", F.lit(1).alias("place"))
    placed = shared.where("others > 1").join(pages, "digest").select(
        "url", "captured_at", "digest", F.row_number().over(Window.partitionBy(*moment).orderBy("html")).alias("place")
    )
    return alone.unionByName(placed)


def page_versions(captures: DataFrame, pages: DataFrame) -> DataFrame:
    """Versions of every page: the longest runs of neighbouring captures with equal HTML.

    Captures are ordered by time, an unknown one first, then by HTML.  Changes
    are counted within each day and then from day to day, so a URL that is
    captured all the time is not one task's work.
    """
    within = Window.partitionBy("url", "day").orderBy("captured_at", "place")
    ordered = _in_order(captures, pages).withColumn("day", F.floor(F.unix_seconds("captured_at") / 86400))
    marked = ordered.withColumn("differs", F.coalesce((F.lag("digest").over(within) != F.col("digest")).cast("long"), F.lit(0)))
    steps = marked.withColumn("step", F.sum("differs").over(within))
    order = F.struct("captured_at", "place")
    across = Window.partitionBy("url").orderBy("day")
    days = (
        steps.groupBy("url", "day")
        .agg(F.max("step").alias("changes"), F.min_by("digest", order).alias("first"), F.max_by("digest", order).alias("last"))
        .withColumn("starts", F.coalesce((F.lag("last").over(across) != F.col("first")).cast("long"), F.lit(1)))
        .select("url", F.col("day").alias("of_day"), (F.sum(F.col("starts") + F.col("changes")).over(across) - F.col("changes")).alias("base"))
    )
    numbered = steps.join(days.withColumnRenamed("url", "of_url"), (F.col("url") == F.col("of_url")) & F.col("day").eqNullSafe(F.col("of_day")))
    versions = numbered.groupBy("url", (F.col("base") + F.col("step")).alias("version")).agg(
        F.min(F.struct("captured_at")).alias("start"), F.count(F.lit(1)).alias("captures"), F.first("digest").alias("digest")
    )
    following = versions.select("url", (F.col("version") - 1).alias("version"), F.col("start.captured_at").alias("valid_to"))
    return versions.join(following, ["url", "version"], "left").join(pages, "digest").select(
        "url", "version", F.col("start.captured_at").alias("valid_from"), "valid_to", "captures", "html"
    )


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every page in the history at ``root``."""
    captures = _read(spark, f"{root}/captures", CAPTURES_SCHEMA).select("url", "captured_at", "digest").distinct()
    return page_versions(captures, _read(spark, f"{root}/pages", PAGES_SCHEMA).dropDuplicates(["digest"]))
