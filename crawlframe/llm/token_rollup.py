"""Token totals by source, language and tokenizer version, kept by signed deltas.

A batch of changes adds to the totals: an insert its document and tokens, a
delete the same with a minus sign, a revised count the difference.  Each batch
is summed up and committed once under its own id, so the totals are a sum over
small tables and nothing is ever recounted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS = ["source", "lang", "tokenizer"]
DELTAS = "source string, lang string, tokenizer string, documents bigint, tokens bigint"


def signed_deltas(changes: DataFrame) -> DataFrame:
    """Changes summed up by source, language and tokenizer version.

    ``changes`` has ``change`` (``insert``, ``delete`` or ``revise``), the three
    keys, ``tokens`` and, for revisions, ``old_tokens``.  A delete names the
    tokens that were counted.  A document that moves to another key is a
    delete and an insert.  Null counts are 0; a null key is a key of its own;
    rows with another or no change are ignored; other columns are not read.
    """
    tokens, old = (F.coalesce(F.col(c).cast("long"), F.lit(0)) for c in ("tokens", "old_tokens"))
    sign = F.when(F.col("change") == "insert", 1).when(F.col("change") == "delete", -1).otherwise(0)
    delta = F.when(F.col("change") == "revise", tokens - old).otherwise(sign * tokens)
    known = changes.where(F.col("change").isin("insert", "delete", "revise"))
    return known.groupBy(*KEYS).agg(F.sum(sign).cast("long").alias("documents"), F.sum(delta).cast("long").alias("tokens"))


def _committed(spark: SparkSession, store: str) -> dict[str, str]:
    """The folder that counts for each committed batch: the first complete attempt by name."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(store)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found: dict[str, str] = {}
    for done in files.globStatus(jvm.org.apache.hadoop.fs.Path(f"{store}/*/*/_SUCCESS")) or ():
        attempt = done.getPath().getParent()
        batch = attempt.getParent().getName()
        found[batch] = min(found.get(batch, attempt.toString()), attempt.toString())
    return found


def commit_batch(changes: DataFrame, store: str, batch_id: str) -> bool:
    """Add a batch of changes to the totals in ``store``; False if that batch is already in.

    A batch counts once, however often it is sent: every attempt writes a
    folder of its own, and readers take one complete attempt per batch.  A
    failed attempt has no effect.  ``batch_id`` must be a plain folder name.
    """
    if not batch_id or not all(c.isalnum() or c in "-_" for c in batch_id):
        raise ValueError(f"not a plain name: {batch_id!r}")
    if batch_id in _committed(changes.sparkSession, store):
        return False
    signed_deltas(changes).write.parquet(f"{store}/{batch_id}/{uuid.uuid4().hex}")
    return True


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """``source, lang, tokenizer, documents, tokens`` over all committed batches.

    Keys whose documents have all gone are left out.
    """
    folders = sorted(_committed(spark, store).values())
    deltas = spark.read.schema(DELTAS).parquet(*folders) if folders else spark.createDataFrame([], DELTAS)
    return deltas.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0 or tokens <> 0")
