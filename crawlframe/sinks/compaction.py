"""Many small page folders of a streaming job merged into few large files.

A run writes the lines of all finished batch folders that no earlier run took
into a new folder, and then commits it with one manifest file that names these
batches.  Data without a manifest does not count: after a failure, the next run
takes the same batches again and readers never see the first try.  Manifests are
numbered and made by renaming, so of two runs at once only one can commit.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from crawlframe.sinks.pages import DEFAULT_SEPARATOR, finished_folders, split_lines

BATCH_PREFIX = "out_"
TARGET_BYTES = 128 << 20
MANIFESTS = "_manifests"


def _fs(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def committed_runs(spark: SparkSession, output_path: str) -> list[dict]:
    """The manifests in order: each names its ``data`` folder and the ``batches`` in it."""
    folder = f"{output_path.rstrip('/')}/{MANIFESTS}"
    fs, path = _fs(spark, folder)
    if not fs.exists(path):
        return []
    names = sorted(s.getPath().getName() for s in fs.listStatus(path) if s.getPath().getName().endswith(".json"))
    if not names:
        return []
    files = spark.read.option("wholetext", "true").text([f"{folder}/{name}" for name in names])
    return sorted((json.loads(row.value) for row in files.collect()), key=lambda run: run["run"])


def _commit(spark: SparkSession, output_path: str, manifest: dict) -> None:
    folder = f"{output_path.rstrip('/')}/{MANIFESTS}"
    fs, draft = _fs(spark, f"{folder}/{uuid.uuid4().hex}.draft")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(json.dumps(manifest).encode()))
    finally:
        out.close()
    final = _fs(spark, f"{folder}/{manifest['run']:08d}.json")[1]
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"another run has committed {final.getName()}")


def compact_page_folders(
    spark: SparkSession, batches_path: str, output_path: str, target_bytes: int = TARGET_BYTES
) -> list[str]:
    """Add all finished batch folders that are not in the compacted output yet; returns their names.

    Lines are copied as they are, into gzip files of about ``target_bytes``.
    Batch folders stay where they are.  Nothing new writes nothing.
    """
    runs = committed_runs(spark, output_path)
    done = {name for run in runs for name in run["batches"]}
    folders = [f for f in finished_folders(spark, batches_path, BATCH_PREFIX) if f.rsplit("/", 1)[-1] not in done]
    if not folders:
        return []
    size = sum(fs.getContentSummary(path).getLength() for fs, path in (_fs(spark, f) for f in folders))
    data = f"data_{len(runs) + 1:08d}_{uuid.uuid4().hex}"
    # Each gzip file is read by one task in any case; joining them needs no shuffle.
    lines = spark.read.option("lineSep", "\n").text(folders).coalesce(max(1, -(-size // target_bytes)))
    lines.write.option("compression", "gzip").option("lineSep", "\n").text(f"{output_path.rstrip('/')}/{data}")
    names = [f.rsplit("/", 1)[-1] for f in folders]
    _commit(spark, output_path, {"run": len(runs) + 1, "data": data, "batches": names})
    return names


def read_compacted(spark: SparkSession, output_path: str, sep: str = DEFAULT_SEPARATOR) -> DataFrame:
    """The pages of all committed runs as ``key`` and ``html``."""
    folders = [f"{output_path.rstrip('/')}/{run['data']}" for run in committed_runs(spark, output_path)]
    if not folders:
        return spark.createDataFrame([], "key string, html string")
    return split_lines(spark.read.option("lineSep", "\n").text(folders), sep)
