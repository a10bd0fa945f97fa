"""Plan shape: extraction stays in the JVM and the batch job never shuffles."""

import os

from crawlframe.operators.extract import extract_html, kept_pages
from crawlframe.plans.tables import read_table
from crawlframe.sources.warc import list_archives, warc_scan

from archives import sample_records, write


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_extraction_over_stored_records_has_no_python_and_no_shuffle(spark, data_dir):
    records = spark.read.parquet(os.path.join(data_dir, "sf0.001", "warc_records.parquet"))
    pages = kept_pages(extract_html(records)).select("key", "html")
    plan = plan_of(pages)
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "Reflect" not in plan


def test_every_archive_has_a_partition_of_its_own(spark, scratch):
    for name in ("a.warc", "b.warc", "c.warc"):
        write(scratch, name, sample_records())
    assert list_archives(spark, scratch).rdd.glom().map(len).collect() == [1, 1, 1]


def test_archive_job_plan_has_no_shuffle(spark, scratch):
    write(scratch, "a.warc", sample_records())
    pages = kept_pages(extract_html(warc_scan(spark, scratch))).select("key", "html")
    plan = plan_of(pages)
    assert "Exchange" not in plan
    assert "MapInArrow" in plan or "PythonMapInArrow" in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = read_table(spark, os.path.join(data_dir, "sf0.001"), "warc_records")
    df = df.select("target_uri").where("target_uri is not null")
    plan = plan_of(df)
    assert "ReadSchema: struct<target_uri:string>" in plan
    assert "PushedFilters: [IsNotNull(target_uri)]" in plan
