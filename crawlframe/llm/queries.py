"""The corpus operators over a folder of stored tables.

Every query takes ``(spark, tables_dir)``, reads its whole tables, and returns
one row per document unless it says otherwise.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm import (
    language_id,
    learned_partitions,
    mixing,
    packed_ids,
    piece_codec,
    quality,
    simhash,
    substring_dedup,
    token_rollup,
    topk,
    toxicity,
)
from crawlframe.llm.common import GAP, stored, table
from crawlframe.session import shared_work_dir

TOXIC_FROM = 0.3
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER, BYTE_VOCABULARY, BYTE_END = "byte_bpe_50k.json", 50257, 0


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> F.Column:
    """Which of some equal parts a document belongs to, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = table(spark, tables_dir, "documents")
    held_out = _fold(3) == 1
    model = language_id.fit_language_model(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_id.language(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected"
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    groups = simhash.near_duplicate_groups(table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version.

    Documents come in with an estimate of their tokens, and the exact counts
    follow as revisions, as they would when counting lags behind arrival.
    """
    docs = table(spark, tables_dir, "documents")
    tokenizer = packed_ids.broadcast_tokenizer(spark, tokenizer_file(BYTE_TOKENIZER))
    counted = stored(
        docs.select(
            "source",
            "lang",
            F.lit(BYTE_TOKENIZER.partition(".")[0]).alias("tokenizer"),
            F.ceil(F.coalesce(F.length("text"), F.lit(0)) / 4).alias("estimate"),
            packed_ids.token_count(F.col("text"), tokenizer).alias("exact"),
        ),
        "token-counts",
    )
    store = f"{shared_work_dir(spark)}/token-totals-{uuid.uuid4().hex}"
    keys = ["source", "lang", "tokenizer"]
    arrivals = counted.select(F.lit("insert").alias("change"), *keys, F.col("estimate").alias("tokens"), F.lit(None).alias("old_tokens"))
    recounts = counted.select(F.lit("revise").alias("change"), *keys, F.col("exact").alias("tokens"), F.col("estimate").alias("old_tokens"))
    token_rollup.commit_batch(arrivals, store, "arrivals")
    token_rollup.commit_batch(recounts, store, "recounts")
    return token_rollup.token_totals(spark, store)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 highest inner products of every hundredth embedding: one row per query and rank."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", topk.scaled_components(F.col("embedding")).alias("vector"))
    return topk.top_inner_products(vectors.where("vec_id % 100 = 0"), vectors)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    return docs.select("doc_id", (_fold(4) == 2).alias("held_out"), toxicity.toxicity("text", toxicity_model(spark, tables_dir)).alias("found")).select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= TOXIC_FROM).cast("int").alias("predicted"), "found.terms_found"
    )


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """A toxicity model from the labelled documents outside the held-out quarter."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    return toxicity.fit_toxicity_model(docs, labels.where(_fold(4) != 2))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    mix = mixing.mix_sources(table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    cut = substring_dedup.without_repeated_passages(table(spark, tables_dir, "documents"))
    words = F.filter(F.split(F.coalesce("kept_text", F.lit("")), GAP), lambda w: w != "")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"))


def piece_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    docs = table(spark, tables_dir, "documents")
    model = piece_codec.broadcast_model(spark, tokenizer_file(PIECE_MODEL))
    coded = docs.select("doc_id", piece_codec.encode_pieces(F.col("text"), model).alias("ids"))
    decoded = coded.withColumn("decoded", piece_codec.decode_pieces(F.col("ids"), model))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to packed files and report what the files hold."""
    docs = table(spark, tables_dir, "documents")
    path = f"{shared_work_dir(spark)}/token-files-{uuid.uuid4().hex}"
    tokenizer = packed_ids.broadcast_tokenizer(spark, tokenizer_file(BYTE_TOKENIZER))
    packed_ids.write_token_files(docs, path, tokenizer, BYTE_VOCABULARY, BYTE_END)
    read = packed_ids.read_token_files(spark, path)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures and the quality rules' verdict for every document."""
    judged = quality.quality_cascade(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by"
    )


def partition_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one that its learned partitions hold."""
    embeddings = table(spark, tables_dir, "embeddings")
    vectors = embeddings.select("vec_id", learned_partitions.usable_vector(F.col("embedding")).alias("vector")).where("vector is not null")
    model = learned_partitions.fit_partitions(vectors)
    index = learned_partitions.index_vectors(vectors, model)
    return learned_partitions.nearest_in_partitions(index.where("vec_id % 20 = 0"), index, model)
