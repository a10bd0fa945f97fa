"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import gc
import uuid
from collections.abc import Callable, Hashable
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.session import shared_work_dir, ship_library

# A word is a run of anything but ASCII white space, as ``bytes.split()`` sees it.
GAP = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

# Rows per Arrow batch: a few MB of text for documents of ordinary length.
TEXT_ROWS_PER_BATCH = 500


T = TypeVar("T")
_MEMORY: dict[Hashable, object] = {}


def release_memory() -> None:
    """Give freed memory back to the system: Python workers idle on after their tasks."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:  # glibc keeps freed memory otherwise
        trim(0)


def only_memory(owner: Hashable, build: Callable[[], T] | None = None) -> T | None:
    """What a Python worker keeps from task to task, built once for its ``owner``.

    Workers outlive their stages, so a worker keeps this for one owner at a
    time: another one, with or without something to keep, frees what was there.
    """
    if owner not in _MEMORY:
        held = bool(_MEMORY)
        _MEMORY.clear()
        if held:
            release_memory()
        _MEMORY[owner] = build() if build else None
    return _MEMORY[owner]


def prepare(spark: SparkSession) -> SparkSession:
    """Make the package importable on the executors and size Arrow batches for text."""
    ship_library(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXT_ROWS_PER_BATCH))
    return spark


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored Parquet table, with the session prepared for the operators."""
    return prepare(spark).read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Cuts the lineage: what took long to compute survives lost executors and is
    never computed again by a second reader.
    """
    spark = df.sparkSession
    path = f"{shared_work_dir(spark)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that later expressions read like stored ones.

    A generator of one row keeps the optimizer from copying the defining
    expressions into everything that refers to them.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(values)))
