"""Mix sources to target weights by hash thresholds.

A document's hash decides its place in its source once and for all.  A source
takes every document whose hash lies below the source's threshold, so a larger
budget always takes a superset of a smaller one.  The thresholds come from a
histogram of sizes by source and hash bucket; only the bucket in which a
budget ends is looked at more closely, and no documents are ever sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlframe.llm.common import WORD, stored

MAX_REPEATS = 3
# Hashes have 60 bits, examined 12 at a time: at most 4,096 buckets per source and level.
HASH_BITS = 60
LEVEL_BITS = 12


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def place(id_column: str, seed: int) -> Column:
    """The document's fixed place in its source, 0 to 2^60 - 1."""
    return F.xxhash64(F.lit(seed), F.col(id_column)).bitwiseAND((1 << HASH_BITS) - 1)


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from one row of ``source, source_size`` per source.

    Sources in code-point order, null last, weigh 1, 2, 3 and so on in turn,
    and share out the total of all sizes by weight.  No target exceeds
    ``max_repeats`` times its source's size; what a capped source leaves is
    shared by the others by weight.  Reads one row per source in one task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("weight", ((F.row_number().over(by_name) - 1) % 3 + 1).cast("double")).withColumn(
        "cap", F.col("source_size") * float(max_repeats)
    )
    # Fill all sources at one rate per weight; those with the least room per weight are full first.
    total = Window.partitionBy()
    fullest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = fullest.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(total) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(total) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    rated = weighed.withColumn("rate", left / weight_left).withColumn("order", F.row_number().over(fullest))
    last_rate = F.min(F.when(F.col("rate") * F.col("weight") <= F.col("cap"), F.struct("order", "rate"))).over(total)
    return (
        rated.withColumn("last", last_rate)
        .select("source", "source_size", F.least("cap", F.col("last.rate") * F.col("weight")).alias("target"))
    )


def hash_thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source, the hash below which documents fill its budget as nearly as can be.

    ``rows`` holds ``source, size, place``; ``budgets`` holds ``source`` and
    ``need``, one row each.  Returns ``source`` and ``threshold``.  Documents
    of one hash are taken together.
    """
    open_ends = budgets.where("need > 0").select("source", "need", F.lit(0).cast("long").alias("prefix"))
    settled, shift = [], HASH_BITS
    while True:
        above, shift = shift, shift - LEVEL_BITS
        inside = rows.join(
            open_ends.withColumnRenamed("source", "of"),
            F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("place", above) == F.col("prefix")),
        )
        histogram = inside.groupBy("source", F.shiftright("place", shift).alias("prefix")).agg(
            F.sum("size").alias("held"),
            F.first("need").alias("need"),
            F.min("place").alias("low"),
            F.max("place").alias("high"),
        )
        up_to = Window.partitionBy("source").orderBy("prefix")
        ends = (
            histogram.withColumn("filled", F.sum("held").over(up_to))
            .where("filled >= need and filled - held < need")
            .withColumn("need", F.col("need") - (F.col("filled") - F.col("held")))
        )
        ends = stored(ends, "budget-ends")
        done = ends if shift == 0 else ends.where("low = high")
        taken = F.when(F.col("need") * 2 > F.col("held"), F.col("high") + 1).otherwise(F.col("low"))
        settled.append(done.select("source", taken.alias("threshold")))
        open_ends = ends.where("low < high").select("source", "need", "prefix")
        if shift == 0 or open_ends.isEmpty():
            break
    thresholds = settled[0]
    for more in settled[1:]:
        thresholds = thresholds.unionByName(more)
    return thresholds


def _with_copies(docs: DataFrame, id_column: str, text_column: str, source_column: str, seed: int, max_repeats: int) -> DataFrame:
    """The documents, as a struct ``row``, with ``size``, ``source_size``, ``target`` and ``copies``.

    A document's source and id decide how often it is taken, so texts stay
    where they are: only the plan, one row per source, is joined to them.
    """
    measures = {"source": F.col(source_column).cast("string"), "size": word_count(F.col(text_column)), "place": place(id_column, seed)}
    rows = stored(docs.select(*(c.alias(name) for name, c in measures.items())), "sizes")
    targets = stored(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), max_repeats), "targets")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = targets.withColumn("whole", whole).withColumn("need", F.col("target") - F.col("whole") * F.col("source_size"))
    thresholds = hash_thresholds(rows, budgets.select("source", "need"))
    plan = budgets.join(
        thresholds.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left"
    ).select(F.col("source").alias("of"), "source_size", "target", "whole", F.coalesce("threshold", F.lit(0)).alias("threshold"))
    plan = stored(plan, "mix-plan")  # a table of known size, so Spark broadcasts it if it is small
    measured = docs.select(F.struct(*docs.columns).alias("row"), *(c.alias(name) for name, c in measures.items()))
    copies = F.col("whole") + (F.col("place") < F.col("threshold")).cast("long")
    return measured.join(plan, F.col("source").eqNullSafe(F.col("of"))).select("row", "size", "source_size", "target", copies.alias("copies"))


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = 0,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, size, source_size, target, copies`` with one row per
    input row.  A source whose target is 2.4 times its size takes all its
    documents twice and those below its hash threshold a third time.  Sizes
    are word counts; a null or wordless text has size 0 and is taken like its
    neighbours, without weight.  A null source is a source of its own.  Rows
    that repeat an id share its place and are taken together.  The same input
    and seed give the same mix, however the rows are partitioned.
    """
    taken = _with_copies(docs.select(*{id_column, text_column, source_column}), id_column, text_column, source_column, seed, max_repeats)
    return taken.select(F.col(f"row.`{id_column}`").alias(id_column), "size", "source_size", "target", "copies")


def mixed_corpus(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = 0,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """The mix itself: every document as often as the mix takes it, columns unchanged."""
    taken = _with_copies(docs, id_column, text_column, source_column, seed, max_repeats).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
