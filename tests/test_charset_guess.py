"""Charset guessing: held-out accuracy on pages whose declared charset decodes cleanly."""

import os

from pyspark.sql import functions as F

from crawlframe.functions.charset import decode_with
from crawlframe.operators import charset_guess as guess
from crawlframe.operators.extract import extract_html
from crawlframe.plans.tables import warc_records


def test_held_out_pages_decode_as_declared(spark, data_dir):
    extracted = extract_html(warc_records(spark, os.path.join(data_dir, "sf0.1")))
    labelled = guess.labelled_pages(extracted).withColumn("fold", F.abs(F.hash("record_id")) % 5)
    model = guess.fit(labelled.where("fold != 0"))
    held_out = labelled.where("fold = 0")
    predicted = guess.predict(model, held_out)
    payloads = extracted.select("source_file", "record_index", "payload").dropDuplicates(
        ["source_file", "record_index"]
    )
    labels = guess._canonical_labels(held_out)
    joined = predicted.join(labels.select("source_file", "record_index", "label"),
                            ["source_file", "record_index"]).join(payloads, ["source_file", "record_index"])
    same = decode_with(F.col("payload"), F.col("charset")) == decode_with(F.col("payload"), F.col("label"))
    total = joined.count()
    correct = joined.where(same).count()
    assert total >= 100
    assert correct / total >= 0.9
    # Every held-out page gets exactly one guess.
    assert predicted.count() == held_out.count()


def test_every_undeclared_page_gets_one_guess(spark, data_dir):
    extracted = extract_html(warc_records(spark, os.path.join(data_dir, "sf0.01")))
    guesses = guess.guess_undeclared_charsets(extracted)
    pages = guess.undeclared_pages(extracted)
    assert guesses.count() == pages.count()
    assert guesses.where((F.col("confidence") < 0) | (F.col("confidence") > 1.0000001)).count() == 0
