"""Stages of the corpus pipeline on small tables made up for the test."""

import corpus_pipeline


def test_one_document_of_each_group_stays(spark):
    words = [f"w{i}" for i in range(60)]
    text, close, other = " ".join(words), " ".join([*words, "end"]), " ".join(reversed(words))
    rows = [(3, text, "a"), (3, text, "a"), (5, close, "b"), (9, other, "c"), (None, "no id and no copy of it here", "d"), (7, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _key string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=lambda r: r[2]) == [rows[0], *rows[3:]]
