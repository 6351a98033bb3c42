"""The corpus pipeline on a small copy of the tables with nulls and repeated rows."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from stemtafel.tables import read_table


def test_every_stage_takes_effect(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents").withColumn("extra.column", F.lit(1))
    sizes = {}
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, odd_dir).checkpoint()
        sizes[name] = (docs.count(), kept.count())
        assert kept.columns[: len(docs.columns)] == docs.columns
        assert kept.join(docs, "doc_id", "left_anti").where("doc_id IS NOT NULL").isEmpty()
        docs = kept
    before, after = zip(*sizes.values())
    assert after[0] < before[0] and after[1] == before[1] and after[2] < before[2] and after[3] < before[3] and after[4] <= before[4]
    # No text is left twice, and no document holds a benchmark item word for word.
    texts = [r["text"] for r in docs.select("doc_id", "text").distinct().collect() if r["text"] and len(r["text"].split()) > 4]
    assert len(texts) == len(set(texts))
    items = [r["text"] for r in read_table(spark, odd_dir, "benchmark").collect() if r["text"] and len(r["text"].split()) > 12]
    spaced = [" ".join(t.split()) for t in texts]
    assert not [i for i in items if any(" ".join(i.split()) in t for t in spaced)]


def test_an_empty_table_stays_empty(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd_dir)
    assert docs.isEmpty()
