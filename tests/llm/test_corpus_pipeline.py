"""Stages of the corpus preparation on texts made up for the test."""

from __future__ import annotations

import corpus_pipeline


def test_a_copy_with_a_fifth_more_text_goes(spark):
    text = " ".join(f"w{i}" for i in range(300))
    docs = [(1, text), (2, f"{text} {' '.join(f'x{i}' for i in range(60))}"), (3, f"{text} {' '.join(f'y{i}' for i in range(100))}")]
    kept = corpus_pipeline.keep_one_of_near_copies(spark, spark.createDataFrame(docs, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
