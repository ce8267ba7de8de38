"""The corpus pipeline on a small made-up table, stage by stage."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_text_is_predicted_once(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some words", "en", "a", 10), (2, "more words", None, "a", 10)], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    path = f"file:{tmp_path}/docs"
    docs.write.parquet(path)
    found = corpus_pipeline.known_language(spark, spark.read.parquet(path), "")
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert {r.doc_id: r.lang for r in found.collect()} == {1: "en", 2: "en"}
