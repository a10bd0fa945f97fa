"""Session set-up shared by the jobs."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

from crawlframe.functions.charset import enable_jvm_charsets

# Settings every job here relies on or benefits from.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Arrow batches hold whole archive records or page texts, so keep them short.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    # Streams that keep every record ID or host window hold their state on disk.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the extraction relies on to an existing session."""
    for key, value in RECOMMENDED_SETTINGS.items():
        spark.conf.set(key, value)
    enable_jvm_charsets(spark)
    ship_library(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    The archive reader runs Python on the executors; the package is zipped
    once per Spark context and distributed with ``addPyFile``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    handle, archive = tempfile.mkstemp(prefix="crawlframe-", suffix=".zip")
    os.close(handle)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def build_session(app_name: str = "crawlframe", master: str | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_SETTINGS.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session may leave both unset: it gets a fresh folder, while a
    cluster's executors could not see one.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if spark.sparkContext.master != "local" and not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="crawlframe-")
        spark.sparkContext.setCheckpointDir(configured)
    else:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")
