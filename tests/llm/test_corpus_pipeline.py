"""The stages one after another, on small rows made up here."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_decisions_take_effect(spark):
    words = "the shall with under every other paper garden window letter autumn market bridge silver morning".split()
    text = [" ".join(words[(i * k + k // 7) % 15] + str(k * i % 97) for k in range(120)) for i in range(1, 9)]
    near = text[2].replace(text[2].split()[60], "changed", 1)
    rows = [(i, t) for i, t in enumerate([*text, text[0], near, "12 34", None, f"{text[4]} some more words at the end"])]
    rows += [(20, "a row twice"), (20, "a row twice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"lang": F.lit("en"), "source": F.lit("made up"), "n_chars": F.length("text").cast("long"), "class_id": F.lit(1)}
    )
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "class_id"]
        kept.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    assert kept[0] == [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 12, 20, 20]
    assert kept[1] == [1, 2, 3, 4, 5, 6, 7, 8, 9, 12, 20]
    assert kept[2] == [1, 2, 3, 4, 5, 6, 7, 8, 20]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").select("doc_id").distinct().count() == 9
