"""Laws the outputs must satisfy on the stored tables."""

import os

import pytest
from pyspark.sql import functions as F

from crawlframe.plans import reports
from crawlframe.plans.tables import warc_records

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_outcomes_cover_every_record_position(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    counted = {
        r.source_file: r.n
        for r in reports.reject_reason_counts(spark, folder).groupBy("source_file").agg(F.sum("records").alias("n")).collect()
    }
    distinct = {
        r.source_file: r.n
        for r in warc_records(spark, folder).groupBy("source_file").agg(F.count_distinct("record_index").alias("n")).collect()
    }
    assert counted == distinct


@pytest.mark.parametrize("scale", SCALES)
def test_every_record_id_is_kept_once(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    chosen = reports.dedupe_records(spark, folder)
    ids = warc_records(spark, folder).select("record_id").distinct().count()
    assert chosen.count() == ids == chosen.select("record_id").distinct().count()
