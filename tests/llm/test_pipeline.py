"""The whole corpus preparation on a small corpus with known faults."""

import hashlib
import random

import corpus_pipeline

from test_texts import made_up_text


def test_pipeline_removes_faults_and_keeps_clean_texts(spark, documents, scratch):
    # Made-up insults in made-up prose; every fourth text is toxic.
    pick = random.Random(11)
    texts = {}
    for i in range(240):
        words = made_up_text(pick, "xa").split()
        if i % 4 == 0:
            for _ in range(3):
                words.insert(pick.randrange(len(words)), pick.choice(["blorgface", "snizzwit"]))
        texts[i] = " ".join(words)
    labels = [(i, int(i % 4 == 0)) for i in texts]
    clean = {i: text for i, text in texts.items() if i % 4}
    passage, end = made_up_text(pick, "xa"), made_up_text(pick, "xa")
    clean |= {300: passage, 302: end}
    # Copies of one text, and a text that repeats another one's words before its own.
    texts |= {300: passage, 301: passage, 302: f"{passage} {end}", 303: passage}
    documents([(i, text, "xa", "web", len(text)) for i, text in texts.items()]).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = corpus_pipeline.run(spark, scratch)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "ids", "decoded_sha256"]
    rows = found.collect()
    assert sorted((r.doc_id, r.text) for r in rows) == sorted(clean.items())
    assert all(r.n_chars == len(r.text) and r.ids for r in rows)
    assert all(r.decoded_sha256 == hashlib.sha256(r.text.encode()).hexdigest() for r in rows)
