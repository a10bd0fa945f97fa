"""The hyperlink graph of a crawl and the URLs it has yet to capture."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.functions import links, url
from crawlframe.functions.links import ASCII_SPACE
from crawlframe.operators.extract import computed_once


def page_link_graph(extracted: DataFrame) -> DataFrame:
    """Distinct ``(source_uri, link_url)`` pairs of kept response pages.

    Links are resolved before the only shuffle, and each task drops its
    repeats first, so a page captured all the time sends its links once per
    task.
    """
    pages = extracted.where(F.col("reject_reason").isNull() & (F.col("warc_type") == "response"))
    found = pages.select(
        F.col("target_uri").alias("source_uri"),
        links.reference_parts(F.col("target_uri")).alias("base"),
        F.explode(F.array_distinct(links.anchor_targets(F.col("text")))).alias("href"),
    )
    split = computed_once(found, {"link": links.reference_parts(F.col("href"))})
    resolved = computed_once(split, {"link_url": links.absolute_web_url(F.col("base"), F.col("link"))})
    return resolved.where(F.col("link_url").isNotNull()).select("source_uri", "link_url").distinct()


def captured_urls(records: DataFrame) -> DataFrame:
    """Distinct URLs, written as :func:`page_link_graph` writes links, that responses or revisits captured."""
    captures = records.where(F.col("warc_type").isin("response", "revisit") & F.col("target_uri").isNotNull())
    split = computed_once(
        captures.select("target_uri"), {"link": links.reference_parts(F.trim(F.col("target_uri"), F.lit(ASCII_SPACE)))}
    )
    return split.select(links.absolute_web_url(F.col("link"), F.col("link")).alias("url")).where("url is not null").distinct()


def crawl_frontier(graph: DataFrame, captured: DataFrame) -> DataFrame:
    """Linked URLs that were never captured, with how many pages link to them."""
    linked = graph.groupBy(F.col("link_url").alias("url")).agg(F.count(F.lit(1)).alias("linking_pages"))
    missing = linked.join(captured, "url", "left_anti")
    return missing.select("url", url.url_parts(F.col("url"))["host"].alias("host"), "linking_pages")
