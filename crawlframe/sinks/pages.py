"""Page outputs: Hadoop SequenceFiles and key/HTML text lines.

Both formats hold one ``(key, html)`` pair per page.  The HTML never holds a
tab or line break after flattening, so a tab-separated line is lossless.
Writing into an existing folder fails and leaves it untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_SEPARATOR = "\t"

SEQUENCE_FILE_FORMAT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
TEXT_CLASS = "org.apache.hadoop.io.Text"

# Hadoop codecs accepted by :func:`write_sequencefile`.
CODECS = {
    "gzip": "org.apache.hadoop.io.compress.GzipCodec",
    "deflate": "org.apache.hadoop.io.compress.DefaultCodec",
    "bzip2": "org.apache.hadoop.io.compress.BZip2Codec",
}


class OutputExistsError(FileExistsError):
    """The output folder of a job already exists."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its (Hadoop) filesystem."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def has_entries(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists and holds anything."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)) > 0


def finished_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Folders below ``path`` whose names begin so and whose writing is complete, in order of their names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    folders = [status.getPath() for status in fs.listStatus(hadoop_path) if status.getPath().getName().startswith(prefix)]
    return sorted(f.toString() for f in folders if fs.exists(f.suffix("/_SUCCESS")))


def require_new_output(spark: SparkSession, path: str) -> None:
    """Fail before any work when an output folder already exists."""
    if path_exists(spark, path):
        raise OutputExistsError(f"output folder already exists: {path}")


def write_sequencefile(pages: DataFrame, path: str, codec: str | None = None) -> None:
    """Write ``key``/``html`` as a Text/Text SequenceFile folder.

    ``codec`` is ``None`` (uncompressed, the default), ``"gzip"``,
    ``"deflate"`` or ``"bzip2"``; blocks are compressed as a whole.  Spark has
    no DataFrame writer for SequenceFiles, so the pairs go through the RDD
    Hadoop output API, the one place the library leaves the DataFrame API.
    """
    spark = pages.sparkSession
    require_new_output(spark, path)
    conf = {}
    if codec:
        conf = {
            "mapreduce.output.fileoutputformat.compress": "true",
            "mapreduce.output.fileoutputformat.compress.codec": CODECS[codec],
            "mapreduce.output.fileoutputformat.compress.type": "BLOCK",
        }
    pairs = pages.select("key", F.coalesce("html", F.lit("")).alias("html")).rdd.map(
        lambda row: (row[0], row[1])
    )
    pairs.saveAsNewAPIHadoopFile(
        path, SEQUENCE_FILE_FORMAT, keyClass=TEXT_CLASS, valueClass=TEXT_CLASS, conf=conf
    )


def read_sequencefile(spark: SparkSession, path: str) -> DataFrame:
    """Read a Text/Text SequenceFile folder back as ``key``, ``html``."""
    pairs = spark.sparkContext.sequenceFile(path, TEXT_CLASS, TEXT_CLASS)
    return spark.createDataFrame(pairs, "key string, html string")


def page_lines(pages: DataFrame, sep: str = DEFAULT_SEPARATOR) -> DataFrame:
    """One ``key sep html`` text value per page; nothing is escaped."""
    return pages.select(F.concat(F.col("key"), F.lit(sep), F.coalesce("html", F.lit(""))).alias("value"))


def write_text(
    pages: DataFrame, path: str, sep: str = DEFAULT_SEPARATOR, compression: str = "gzip"
) -> None:
    """Write pages as text lines ``key sep html``, gzip-compressed by default."""
    page_lines(pages, sep).write.mode("errorifexists").option("compression", compression).text(path)


def split_lines(lines: DataFrame, sep: str = DEFAULT_SEPARATOR) -> DataFrame:
    """Split ``value`` text lines at the first ``sep`` into ``key`` and ``html``.

    A line without the separator gives ``key`` = the line and a null ``html``.
    """
    value = F.col("value")
    at = F.instr(value, sep)
    return lines.select(
        F.when(at > 0, F.substring(value, 1, at - 1)).otherwise(value).alias("key"),
        F.when(at > 0, F.substr(value, at + len(sep))).alias("html"),
    )


def read_text(spark: SparkSession, path: str, sep: str = DEFAULT_SEPARATOR) -> DataFrame:
    """Read a page text folder (gzip or plain files) back as ``key``, ``html``.

    Files in sub-folders (such as a streaming job's per-batch folders) are
    read too; hidden and marker files (names starting with ``.`` or ``_``)
    are skipped.
    """
    return split_lines(spark.read.option("recursiveFileLookup", "true").text(path), sep)
