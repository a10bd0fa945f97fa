"""Approximate per-host statistics with stated error bounds.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts,
Greenwald-Khanna summaries for quantiles), whose state per group is bounded
regardless of how many pages a host has, so a host holding a large share of
the crawl costs no more memory than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.operators.positions import positions

def _kept() -> F.Column:
    return F.col("reject_reason").isNull()


# Sketches of up to 2^14 registers estimate within about 1%; a host with few
# URLs keeps a short list instead.
SKETCH_LOG_SIZE = 14

# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_urls_per_host(extracted: DataFrame) -> DataFrame:
    """Estimated distinct target URIs per lower-cased host (null host is one group)."""
    pages = extracted.where(_kept()).select(F.lower("host").alias("host"), "target_uri")
    return pages.groupBy("host").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("target_uri", SKETCH_LOG_SIZE)).cast("double").alias("urls_estimate")
    )


def approx_page_size_quantiles(extracted: DataFrame) -> DataFrame:
    """Exact page count and approximate 50/90/99th percentile HTML length per host."""
    pos = positions(extracted.where(_kept()), F.lower("host").alias("host"), F.length("html").alias("size"))
    q = F.percentile_approx("size", list(QUANTILES), QUANTILE_ACCURACY)
    agg = pos.groupBy("host").agg(F.count(F.lit(1)).alias("pages"), q.alias("q"))
    return agg.select(
        "host",
        "pages",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_heavy_hosts(extracted: DataFrame, share: float = 0.01) -> DataFrame:
    """Hosts holding at least ``share`` of all kept pages with a host.

    Per-host counts are a partial (map-side) hash aggregation, which is both
    exact and cheaper than a sketch in Spark; the total is a scalar subquery
    over those counts, so no row is paired with another.
    """
    pos = positions(extracted.where(_kept() & F.col("host").isNotNull()), F.lower("host").alias("host"))
    counts = pos.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    counts = counts.checkpoint(eager=True)  # read twice: for the total and for the hosts
    total = counts.select(F.sum("pages")).scalar()
    return counts.where(F.col("pages") >= F.lit(share) * total).select(
        "host", F.col("pages").cast("double").alias("pages_estimate")
    )
