"""The whole corpus pipeline over real tables with a few rows added."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

from tests.helpers import write_tables


def test_each_stage_takes_effect(spark, data_root, scratch, monkeypatch):
    """A copy, a leaked benchmark item, junk, and rows without text or id join the documents."""
    documents, benchmark = (spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet") for name in ("documents", "benchmark"))
    clean = [r.asDict() for r in corpus_pipeline.drop_low_quality(spark, documents, "").filter("lang = 'en'").orderBy(F.length("text").desc(), "doc_id").limit(2).collect()]
    item = benchmark.orderBy("item_id").first().text
    added = [
        clean[0] | {"doc_id": 10**9},
        clean[1] | {"doc_id": 10**9 + 1, "text": f"{item}\n{clean[1]['text']} {clean[0]['text']}"},
        clean[0] | {"doc_id": 10**9 + 2, "text": "# $ % " * 50},
        clean[0] | {"doc_id": 10**9 + 3, "text": None},
        clean[1] | {"doc_id": None, "text": ""},
    ]
    tables = write_tables(spark, scratch, documents=documents.unionByName(spark.createDataFrame(added, documents.schema)), benchmark=benchmark)

    given = {}

    def noted(name, stage):
        def run(spark, docs, tables_dir):
            given[name] = docs
            return stage(spark, docs, tables_dir)

        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [noted(*stage) for stage in corpus_pipeline.STAGES])
    packed = corpus_pipeline.run(spark, tables)
    assert all(docs.columns == documents.columns for docs in given.values())
    everything, good, single, untainted, mixed = ({r.doc_id for r in docs.select("doc_id").collect()} for docs in given.values())
    assert everything > good > single > untainted >= mixed
    assert not good & {10**9 + 2, 10**9 + 3, None}
    assert {clean[0]["doc_id"], 10**9} <= good and len(single & {clean[0]["doc_id"], 10**9}) == 1
    assert 10**9 + 1 in single and 10**9 + 1 not in untainted
    assert {r.doc_id for r in packed.select(F.explode("doc_ids").alias("doc_id")).distinct().collect()} == mixed
