"""Property tests: whitespace flattening and archive framing on random inputs."""

import os
import re
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crawlframe.functions.text import html_single_line
from crawlframe.sources.warc import warc_scan

from archives import record, write

SPACE_RUN = re.compile(r"[ \t\n\x0b\x0c\r]{2,}")


def flatten(text: str) -> str:
    """The flattening rule written directly in Python."""
    text = text.replace("\r", " ").replace("\t", " ")
    return SPACE_RUN.sub(" ", text).replace("\n", "")


texts = st.lists(
    st.text(alphabet=st.sampled_from(list("ab <>/\n\r\t\x0b\x0c\xa0 õš")), max_size=40),
    min_size=1,
    max_size=60,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_flattening_matches_rule_and_leaves_no_line_breaks(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(html_single_line(F.col("v"))).collect()]
    assert got == [flatten(v) for v in values]
    assert not any(c in g for g in got for c in "\r\n\t")


blocks = st.lists(st.binary(max_size=300), min_size=0, max_size=12)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(blocks, st.sampled_from(["none", "gzip_record", "gzip_whole"]))
def test_written_archives_scan_back_unchanged(spark, contents, compression):
    folder = tempfile.mkdtemp(prefix="run-")
    records = [
        record(f"http://example.com/{i}", block, record_id=f"<urn:uuid:{i:08d}>", block_type="application/octet-stream")
        for i, block in enumerate(contents)
    ]
    write(folder, "r.warc.gz", records, compression)
    rows = warc_scan(spark, folder).orderBy("record_index").collect()
    assert [bytes(r.block) for r in rows] == contents
    assert [r.record_id for r in rows] == [f"<urn:uuid:{i:08d}>" for i in range(len(contents))]
    assert not any(r.read_error for r in rows)
    assert os.path.exists(os.path.join(folder, "r.warc.gz"))
