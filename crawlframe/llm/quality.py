"""Quality rules for texts, applied as a short-circuit cascade.

A sample tells what each rule costs and how many documents it rejects.  The
rules then run in order of rejections per cost, and a document that one rule
rejects is not looked at by the next.  The order changes the cost and the rule
named as the reason, never which documents are kept.

Everything here is built-in column expressions.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.llm.common import GAP, WORD, computed_once

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
SYMBOLS = "[#*$%&|<>]"
SAMPLE_ROWS = 1000


def default_rules(text_column: str = "text") -> dict[str, Column]:
    """Rules by name; each is true for a text that it rejects.

    They may refer to the columns of ``text_measures``.
    """
    text = F.col(text_column)
    return {
        "symbols": F.col("n_symbols") * 100 > F.col("word_chars") * 5,
        "repeated_lines": F.col("n_dup_lines") * 100 > F.size(F.split(text, "\n")) * 60,
        "word_length": (F.col("word_chars") > F.col("n_words") * 20) | (F.col("word_chars") < F.col("n_words") * 2),
        "shouting": F.regexp_count(text, F.lit(r"\p{Lu}")) * 100 > F.col("word_chars") * 30,
        "exclamations": F.regexp_count(text, F.lit("[!?]{2,}")) * 100 > F.col("n_words") * 10,
        "repeated_words": F.regexp_count(text, F.lit(r"(?<![^\s])(\S+)\s+\1(?![^\s])")) * 100 > F.col("n_words") * 20,
        "no_letters": F.regexp_count(text, F.lit(r"\p{L}")) * 100 < F.col("word_chars") * 50,
    }


def _repeated_words(grams: str, position_bits: str) -> str:
    """SQL for the number of words covered by windows whose hash occurs more than once.

    Hash and position share one long, so that one sort of plain numbers
    brings equal windows together and keeps where they were.
    """
    same = f"shiftright(x, {position_bits}) = shiftright(get(packed, i {{}} 1), {position_bits})"
    repeated = f"filter(packed, (x, i) -> coalesce({same.format('-')}, false) or coalesce({same.format('+')}, false))"
    return f"sort_array(transform({repeated}, x -> x & (shiftleft(1L, {position_bits}) - 1)))"


def text_measures(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` plus counts that quality rules build on.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``,
    characters of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal
    an earlier line; ``n_repeat_words``, words in 5-word windows that occur
    more than once in the text.  All are 0 for a null or empty text.  Columns
    of these names are replaced.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    row = F.struct(*(c for c in docs.columns if c not in names))
    text = F.coalesce(F.col(text_column), F.lit(""))
    split = computed_once(
        docs.select(row.alias("row"), text.alias("body")),
        words=F.filter(F.split("body", GAP), lambda w: w != ""),
        lines=F.filter(F.split("body", "\n"), lambda line: line.rlike(WORD)),
    )
    window = ", ".join(f"get(words, i + {k})" for k in range(WINDOW_WORDS))
    packed = computed_once(
        split.withColumn("bits", F.length(F.bin(F.size("words")))),
        packed=F.expr(
            f"CASE WHEN size(words) > {WINDOW_WORDS} THEN sort_array(transform(sequence(0, size(words) - {WINDOW_WORDS}), "
            f"i -> shiftleft(xxhash64({window}), bits) + i)) ELSE array() END"
        ),
    )
    found = computed_once(packed, repeats=F.expr(_repeated_words("packed", "bits")))
    covered = F.expr(
        f"aggregate(transform(repeats, (p, i) -> least({WINDOW_WORDS}L, coalesce(get(repeats, i + 1) - p, {WINDOW_WORDS}L))), 0L, (a, x) -> a + x)"
    )
    return computed_once(
        found,
        n_words=F.size("words").cast("long"),
        word_chars=F.length(F.array_join("words", "")).cast("long"),
        n_symbols=F.regexp_count("body", F.lit(SYMBOLS)).cast("long"),
        n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        n_repeat_words=covered,
    ).select("row.*", *names)


def rule_order(docs: DataFrame, rules: dict[str, Column], text_column: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second on a sample, best first.

    The sample is the first ``sample_rows`` rows that come to hand, so only as
    much of the table is read.  A rule that rejects nothing there comes last;
    an empty table keeps the order.
    """
    rows = docs.sparkSession.createDataFrame(docs.take(sample_rows), docs.schema)
    sample = text_measures(rows, text_column).cache()
    try:
        counts = sample.agg(F.count("*"), *(F.count_if(rule).alias(name) for name, rule in rules.items())).first()
        costs = {}
        for name, rule in rules.items():
            began = time.perf_counter()
            sample.agg(F.count_if(rule)).collect()
            costs[name] = time.perf_counter() - began
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda name: -counts[name] / costs[name])


def quality_cascade(
    docs: DataFrame,
    text_column: str = "text",
    rules: dict[str, Column] | None = None,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """``docs`` plus the text measures and the verdict of the rules.

    ``base_failed`` marks texts with fewer than 10 words or with more than 20%
    of their words in repeated windows; the rules do not look at those.
    ``rejected_by`` names the first rule that rejects a text, in an order
    measured on a sample; ``kept`` is true when none does.  A null text fails
    the base check.  The sample decides only the order.
    """
    rules = default_rules(text_column) if rules is None else rules
    docs = docs.drop("base_failed", "rejected_by", "kept")
    order = rule_order(docs, rules, text_column, sample_rows)
    measured = text_measures(docs, text_column)
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT)
    reason = F.coalesce(*(F.when(rules[name], F.lit(name)) for name in order), F.lit(None).cast("string"))
    judged = measured.withColumn("base_failed", failed).withColumn("rejected_by", F.when(~failed, reason))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())
