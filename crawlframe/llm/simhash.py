"""Near-duplicate texts by SimHash, with pigeonring filtering of candidates.

A text's 64-bit fingerprint holds the majority vote of its shingles' hashes,
bit by bit; similar texts get fingerprints that differ in few bits.  To find
all pairs within ``d`` bits without comparing every pair, the fingerprint is
seen as a ring of four 16-bit segments.  If two fingerprints differ in at most
``d`` bits, then from some segment on, the differences of one, two, three and
four consecutive segments add up to at most a quarter, half, three quarters
and all of ``d`` (the pigeonring principle).  With ``d = 3`` that means 0, 1,
2 and 3 bits, so the first two segments of the chain already form a key of 32
bits with at most one bit of play, which an ordinary join can look up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.llm.common import only_memory, stored
from crawlframe.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

SEGMENTS = 4
SEGMENT_BITS = 16
# Texts are hashed in pieces of about this many bytes, so that a huge one needs no huge list.
PIECE_BYTES = 1 << 20


def _word_runs(text: bytes):
    """The words of a lower-cased text, in lists of bounded size."""
    if len(text) <= PIECE_BYTES:
        yield text.lower().split()
        return
    start = 0
    while start < len(text):
        end = start + PIECE_BYTES
        while end < len(text) and text[end : end + 1].strip():
            end += 1
        yield text[start:end].lower().split()
        start = end


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of one UTF-8 text; zero when it has no word.

    Only A-Z are lower-cased.  A text of fewer words than a shingle counts as
    one shingle.  A bit is set when more than half of the shingles set it.
    """
    votes, total, carried = np.zeros(64, np.int64), 0, []
    for run in _word_runs(text or b""):
        words = carried + run
        if len(words) >= shingle_words:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
            hashes = [xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles]
            bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            votes += bits.sum(axis=0, dtype=np.int64)
            total += len(hashes)
            words = words[len(words) - shingle_words + 1 :]
        carried = words
    if not total:
        if not carried:
            return 0
        value = np.array([xxhash.xxh64_intdigest(b" ".join(carried), HASH_SEED)], "<u8")
        return int(value.view("<i8")[0])
    return int(np.packbits(votes * 2 > total, bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text column as a signed 64-bit integer; a null text counts as empty."""

    @F.arrow_udf("bigint")
    def of_batch(texts: pa.Array) -> pa.Array:
        only_memory("fingerprints")
        return pa.array([fingerprint(t, shingle_words) for t in texts.to_pylist()], pa.int64())

    return of_batch(text.cast("binary"))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _chain_mask(start: int, length: int) -> int:
    segments = ((start + k) % SEGMENTS for k in range(length))
    return _signed(sum(((1 << SEGMENT_BITS) - 1) << (SEGMENT_BITS * s) for s in segments))


def near_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``(a, b)``, a below b, of distinct fingerprints at most ``max_distance`` bits apart.

    ``prints`` has one row per distinct value in ``fingerprint``.  Each value
    is looked up under four keys by the 17 values its key may have lost one
    bit to, so the join reads a fixed number of rows per fingerprint.  As the
    fingerprints are distinct, one has at most 43,744 others within three
    bits, whatever the size of its group of copies.  Both sides are shuffled:
    Spark takes them for as small as the stored fingerprints, and would
    otherwise gather all their copies on the driver to broadcast them.
    """
    if not 0 <= max_distance < SEGMENTS:
        raise ValueError(f"max_distance must be 0 to {SEGMENTS - 1}")
    budgets = [max_distance * length // SEGMENTS for length in range(1, SEGMENTS + 1)]
    segment = (1 << SEGMENT_BITS) - 1

    def part(index: Column) -> Column:
        return F.call_function("shiftrightunsigned", F.col("fingerprint"), index * SEGMENT_BITS).bitwiseAND(segment)

    starts = prints.select("fingerprint", F.explode(F.array(*map(F.lit, range(SEGMENTS)))).alias("start"))
    following = (F.col("start") + 1) % SEGMENTS
    keyed = starts.select(
        "fingerprint",
        "start",
        (F.col("start").cast("long") * (1 << 2 * SEGMENT_BITS) + part(F.col("start")) * (1 << SEGMENT_BITS) + part(following)).alias("key"),
    )
    flips = [0] + [1 << bit for bit in range(SEGMENT_BITS)] * (budgets[1] > 0)
    probes = keyed.select(
        F.col("fingerprint").alias("b"),
        F.explode(F.array(*(F.lit(f).cast("long") for f in flips))).alias("flip"),
        "key",
    ).select("b", F.col("key").bitwiseXOR(F.col("flip")).alias("key"))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    within = F.bit_count(differing) <= max_distance
    for length in range(2, SEGMENTS):
        masks = F.array(*(F.lit(_chain_mask(s, length)) for s in range(SEGMENTS)))
        within = (F.bit_count(differing.bitwiseAND(F.get(masks, F.col("start")))) <= budgets[length - 1]) & within
    return (
        keyed.withColumnRenamed("fingerprint", "a")
        .join(probes.hint("merge"), "key")
        .where((F.col("a") < F.col("b")) & within)
        .select("a", "b")
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits; a component is everything reachable over links,
    named by its smallest document id.  Null and wordless texts have
    fingerprint zero and are linked like any others.  Rows that repeat an id
    are returned as often as they come and count as one document; a null id
    joins its fingerprint's component without naming it.  Other columns of
    ``docs`` are not read.

    Copies share a fingerprint and are folded into one row before any
    comparison.  Texts pass through once; everything after works on ids and
    fingerprints.
    """
    prints = stored(
        docs.select(F.col(id_column).alias("doc_id"), simhash(F.col(text_column), shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    first = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    pairs = near_fingerprints(first.select("fingerprint"), max_distance)
    links = pairs.join(first.select(F.col("fingerprint").alias("a"), F.col("first_id").alias("a_id")), "a").join(
        first.select(F.col("fingerprint").alias("b"), F.col("first_id").alias("b_id")), "b"
    )
    # An id with several texts links their fingerprints, too.
    repeated = prints.join(first, "fingerprint").where("doc_id <> first_id").select("doc_id", "first_id")
    repeated_ids = prints.groupBy("doc_id").agg(F.min("fingerprint").alias("x"), F.max("fingerprint").alias("y")).where("x <> y")
    links = links.select("a_id", "b_id").unionByName(
        repeated.join(repeated_ids.select("doc_id"), "doc_id", "left_semi").toDF("a_id", "b_id")
    )
    components = connected_components(links)
    named = first.join(components, first["first_id"] == components["node"], "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(named, "fingerprint").select(F.col("doc_id").alias(id_column), "fingerprint", "component_id")


def first_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    All columns stay as they are.  Rows with a null id stay.  Rows that
    repeat the id that stays are the same document and stay together.
    """
    groups = near_duplicate_groups(docs, id_column, text_column)
    dropped = groups.where(F.col(id_column) != F.col("component_id")).select(id_column).distinct()
    return docs.join(dropped, id_column, "left_anti").select(*docs.columns)
