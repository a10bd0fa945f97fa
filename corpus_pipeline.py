"""Prepare a corpus for training: drop toxic texts, near-duplicates and repeated
passages, mix the sources to their target weights, and encode what is left and
decode it again.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; its
result is stored as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm import mixing, piece_codec, queries, simhash, substring_dedup, toxicity
from crawlframe.llm.common import prepare, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    prepare(spark)
    model = queries.toxicity_model(spark, tables_dir)
    return docs.where(toxicity.toxicity("text", model)["score"] < queries.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of every near-duplicate group."""
    prepare(spark)
    return simhash.first_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; those with nothing left go."""
    prepare(spark)
    cut = substring_dedup.without_repeated_passages(docs)
    changed = F.col("n_removed") > 0
    left = cut.where(~changed | (F.col("n_removed") < F.col("n_words")))
    left = left.withColumn("text", F.when(changed, F.col("kept_text")).otherwise(F.col("text")))
    left = left.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return left.select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document as often as its source's target weight asks for."""
    prepare(spark)
    return mixing.mixed_corpus(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their piece ids and a digest of the text decoded from them."""
    prepare(spark)
    model = piece_codec.broadcast_model(spark, queries.tokenizer_file(queries.PIECE_MODEL))
    coded = docs.select(F.struct("*").alias("row"), piece_codec.recode_pieces(F.col("text"), model).alias("coded"))
    return coded.select("row.*", "coded.ids", F.sha2("coded.decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents, storing what each one returns."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
