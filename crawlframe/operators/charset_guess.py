"""Guess the charset of HTML payloads that declare none.

Pages that declare a charset and decode with it without a single U+FFFD are
taken as labelled examples (label: the JVM's canonical charset name).  A
multinomial naive Bayes model over the bytes 0x80-0xFF of the payload is
learned from them: ASCII bytes carry no information about the charset, while
the high bytes differ sharply (UTF-8 lead and continuation bytes, the
positions of letters such as ``õ``, ``š`` or ``ž`` in single-byte charsets).

All of it is built-in Spark work.  The high bytes of a payload are pulled
out of its hex form with one regular expression anchored with ``\\G`` (so
matches stay on byte boundaries and the scan is linear); training is a count
over (label, byte) pairs with map-side partial aggregation; scoring joins
each page's byte counts with the model, whose size is bounded by the number
of labels times 128 and checked before it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.functions import charset as cs
from crawlframe.functions.text import REPLACEMENT_CHAR
from crawlframe.operators.positions import positions
from crawlframe.session import shared_work_dir

HIGH_BYTES = 128

# Additive (Laplace) smoothing of the per-label byte distributions.
SMOOTHING = 1.0

# Broadcast the model only up to this many (label, byte) rows.
MAX_BROADCAST_MODEL_ROWS = 200_000

# In the hex form of a payload: skip whole low bytes, capture the next high byte.
_HIGH_BYTE_HEX = r"\G(?:[0-7][0-9A-F])*?([89A-F][0-9A-F])"


def high_bytes(payload: Column) -> Column:
    """``array<string>`` of the payload's bytes 0x80-0xFF, as two hex digits each."""
    return F.regexp_extract_all(F.hex(payload), F.lit(_HIGH_BYTE_HEX), F.lit(1))


def _kept_html(extracted: DataFrame) -> DataFrame:
    return extracted.where(F.col("reject_reason").isNull())


def labelled_pages(extracted: DataFrame) -> DataFrame:
    """Pages whose declared charset decodes cleanly, with their high bytes."""
    declared = cs.declared_charset(F.col("content_type"))
    pages = _kept_html(extracted).where(
        declared.isNotNull() & ~F.col("html").contains(REPLACEMENT_CHAR)
    )
    return positions(
        pages,
        "record_id",
        declared.alias("declared"),
        high_bytes(F.col("payload")).alias("bytes"),
    )


def _canonical_labels(pages: DataFrame) -> DataFrame:
    """Replace the declared name by the JVM's canonical name (``latin1`` is ``ISO-8859-1``)."""
    return pages.withColumn("label", cs.canonical_charset(F.col("declared"))).drop("declared")


def undeclared_pages(extracted: DataFrame) -> DataFrame:
    """Kept HTML pages whose ``Content-Type`` declares no charset."""
    pages = _kept_html(extracted).where(cs.declared_charset(F.col("content_type")).isNull())
    return positions(pages, "record_id", high_bytes(F.col("payload")).alias("bytes"))


def _byte_counts(pages: DataFrame, *keys: str) -> DataFrame:
    """Non-zero ``(keys..., byte, n)`` counts, ``byte`` in 0..127 for 0x80..0xFF."""
    exploded = pages.select(*keys, F.explode("bytes").alias("hex"))
    byte = (F.conv("hex", 16, 10).cast("int") - F.lit(0x80)).alias("byte")
    return exploded.groupBy(*keys, byte).agg(F.count(F.lit(1)).alias("n"))


_PAGE = "page"


def train(labelled: DataFrame, min_pages: int = 3) -> DataFrame:
    """Model rows ``label, byte, log_p, log_prior`` (one per label and high byte).

    The labelled pages are read once: each page's high bytes plus one page
    marker are counted per label in a single partial aggregation, and that
    small (labels x 129) table is materialised before the model is derived.
    Declared names are made canonical on that small table, not per page.
    Labels on fewer than ``min_pages`` pages are not learned: their byte
    counts say little; 1 learns them all.
    """
    items = F.explode(F.concat(F.col("bytes"), F.array(F.lit(_PAGE)))).alias("item")
    raw = labelled.select("declared", items).groupBy("declared", "item").agg(F.count(F.lit(1)).alias("n"))
    stats = _canonical_labels(raw).groupBy("label", "item").agg(F.sum("n").alias("n"))
    stats = stats.where(F.col("label").isNotNull()).checkpoint(eager=True)
    per_label = stats.where(F.col("item") == _PAGE).select("label", F.col("n").alias("pages")).where(
        F.col("pages") >= min_pages
    )
    counts = stats.where(F.col("item") != _PAGE).select(
        "label", (F.conv("item", 16, 10).cast("int") - F.lit(0x80)).alias("byte"), "n"
    )
    grid = per_label.select(
        "label", "pages", F.explode(F.sequence(F.lit(0), F.lit(HIGH_BYTES - 1))).alias("byte")
    )
    model = grid.join(counts, ["label", "byte"], "left").fillna(0, subset=["n"])
    totals = model.groupBy("label").agg(F.sum("n").alias("total"))
    all_pages = per_label.select(F.sum("pages")).scalar()
    return model.join(totals, "label").select(
        "label",
        "byte",
        F.log((F.col("n") + SMOOTHING) / (F.col("total") + SMOOTHING * HIGH_BYTES)).alias("log_p"),
        F.log(F.col("pages") / all_pages).alias("log_prior"),
    )


def predict(model: DataFrame, pages: DataFrame) -> DataFrame:
    """Most likely label per page, with its posterior probability as ``confidence``.

    Every model label has a row for every high byte, so each byte a page
    holds meets every label in the join.  Pages without any high byte are
    plain ASCII, which every charset decodes alike; they get the label with
    the highest prior, and its prior as confidence.
    """
    rows = model.count()
    side = F.broadcast(model) if rows <= MAX_BROADCAST_MODEL_ROWS else model
    counts = _byte_counts(pages, "source_file", "record_index")
    evidence = counts.join(side.select("label", "byte", "log_p"), "byte").groupBy(
        "source_file", "record_index", "label"
    ).agg(F.sum(F.col("n") * F.col("log_p")).alias("evidence"))
    priors = model.select("label", "log_prior").distinct()
    priors_side = F.broadcast(priors) if rows <= MAX_BROADCAST_MODEL_ROWS else priors
    scores = evidence.join(priors_side, "label").select(
        "source_file", "record_index", "label", (F.col("log_prior") + F.col("evidence")).alias("score")
    )
    best = scores.groupBy("source_file", "record_index").agg(
        F.max(F.struct("score", "label")).alias("best"),
        F.collect_list("score").alias("all"),
    )
    top = F.col("best.score")
    normaliser = F.aggregate("all", F.lit(0.0), lambda acc, x: acc + F.exp(x - top))
    with_bytes = best.select(
        "source_file",
        "record_index",
        F.col("best.label").alias("charset"),
        (F.lit(1.0) / normaliser).alias("confidence"),
    )
    top_prior = priors.select(F.max(F.struct("log_prior", "label")).alias("t"))
    ascii_only = pages.where(F.size("bytes") == 0).select(
        "source_file",
        "record_index",
        top_prior.select("t.label").scalar().alias("charset"),
        F.exp(top_prior.select("t.log_prior").scalar()).alias("confidence"),
    )
    return with_bytes.unionByName(ascii_only)


def fit(labelled: DataFrame) -> DataFrame:
    """Train and materialise the (small) model in the checkpoint folder."""
    shared_work_dir(labelled.sparkSession)
    return train(labelled).checkpoint(eager=True)


def guess_undeclared_charsets(extracted: DataFrame) -> DataFrame:
    """Train on cleanly decoding declared pages; label the undeclared ones."""
    shared_work_dir(extracted.sparkSession)
    model = fit(labelled_pages(extracted))
    return predict(model, undeclared_pages(extracted))
