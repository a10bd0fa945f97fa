"""Links that lead readers to an error or round in a circle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.functions import http, links
from crawlframe.functions.links import ASCII_SPACE
from crawlframe.operators.extract import computed_once
from crawlframe.operators.redirects import REDIRECT_STATUSES, redirect_chains

FIRST_ERROR_STATUS = 400


def unhealthy_answers(messages: DataFrame) -> DataFrame:
    """The newest answer of every URL, where it is an error or leads elsewhere.

    ``messages`` are records with their HTTP message split.  URLs are written
    as the link graph writes links.  Of answers captured at one time the least
    status counts, then the least ``Location``, none first.  Returns ``url``,
    ``status`` and ``next_url``, which is null unless the answer redirects to
    a web URL.  Only these few short columns are shuffled.
    """
    answers = messages.where(
        F.col("warc_type").isin("response", "revisit") & F.col("target_uri").isNotNull() & F.col("status").isNotNull()
    ).select(
        F.trim("target_uri", F.lit(ASCII_SPACE)).alias("uri"),
        (-F.unix_micros("warc_date")).alias("age"),
        "status",
        http.header_value(F.col("http_headers"), "Location").alias("location"),
    )
    split = computed_once(answers, {"parts": links.reference_parts(F.col("uri"))})
    named = split.withColumn("url", links.absolute_web_url(F.col("parts"), F.col("parts"))).where("url is not null")
    newest = named.groupBy("url").agg(F.min(F.struct("age", "status", "location")).alias("answer")).select("url", "answer.*")
    located = computed_once(
        newest,
        {
            "base": links.reference_parts(F.col("url")),
            "target": links.reference_parts(F.trim("location", F.lit(ASCII_SPACE))),
        },
    )
    target = links.absolute_web_url(F.col("base"), F.col("target"))
    followed = computed_once(located, {"next_url": F.when(F.col("status").isin(*REDIRECT_STATUSES), target)})
    return followed.where((F.col("status") >= FIRST_ERROR_STATUS) | F.col("next_url").isNotNull()).select(
        "url", "status", "next_url"
    )


def broken_links(graph: DataFrame, messages: DataFrame) -> DataFrame:
    """Links of the graph that end at an error, or never end.

    Redirects are followed from the newest answer of one URL to that of the
    next.  ``final_url`` and ``status`` are those of the error reached, and
    null where the redirects form a loop.  Links to pages that the crawl did
    not capture say nothing and are left out.
    """
    answers = unhealthy_answers(messages).checkpoint()
    errors = answers.where("next_url is null").select(F.col("url").alias("final_url"), "status")
    chains = redirect_chains(answers.where("next_url is not null").select(F.col("url").alias("src"), F.col("next_url").alias("dst")))
    redirected = chains.join(errors, chains.final_uri == errors.final_url, "left").where(F.col("cyclic") | F.col("status").isNotNull())
    ends = redirected.select(F.col("source_uri").alias("link_url"), "final_url", "status").unionByName(
        errors.select(F.col("final_url").alias("link_url"), "final_url", "status")
    )
    return graph.join(ends, "link_url").select("source_uri", "link_url", "final_url", "status")
