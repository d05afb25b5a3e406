"""The corpus pipeline, stage by stage, on the smallest stored documents."""

from __future__ import annotations

import corpus_pipeline
from daypanel.llm.tables import documents, stage


def test_every_stage_takes_what_the_one_before_kept(spark, small_dir):
    docs = documents(spark, small_dir, "*")
    columns, kept = docs.columns, {r["doc_id"] for r in docs.select("doc_id").collect()}
    everything = len(kept)
    for name, apply in corpus_pipeline.STAGES[:-1]:
        docs = stage(apply(spark, docs, small_dir), f"test-{name}")
        left = [r["doc_id"] for r in docs.select("doc_id").collect()]
        assert docs.columns == columns and set(left) <= kept and len(left) == len(set(left))
        kept = set(left)
    assert everything / 2 < len(kept) < everything
    name, apply = corpus_pipeline.STAGES[-1]
    packed = apply(spark, docs, small_dir).collect()
    assert {i for r in packed for i in r["doc_ids"]} == kept
    assert all(0 < len(r["ids"]) <= corpus_pipeline.LENGTH for r in packed)
