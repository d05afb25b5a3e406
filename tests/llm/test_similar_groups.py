"""Large groups of texts in the similarity join, made up for the tests."""

from __future__ import annotations

import random

import pytest

from daypanel.llm import jaccard
from daypanel.llm.shingles import shingle_set
from daypanel.llm.tables import stage


def near_copies(n: int, seed: int = 1) -> list[str]:
    """Different texts that are the same but for one word or three; most pairs are links, some are not."""
    draw = random.Random(seed)
    base = [f"w{i}" for i in range(200)]
    out = []
    for i in range(n):
        words = list(base)
        for at in draw.sample(range(200), draw.choice([1, 1, 3])):
            words[at] = f"own{i}"
        out.append(" ".join(words))
    return out


def with_common_passage(n: int) -> list[str]:
    """Texts that share a passage but are otherwise different, so that no two are links."""
    passage = " ".join(f"p{i}" for i in range(14))
    return [passage + " " + " ".join(f"t{i}-{j}" for j in range(46)) for i in range(n)]


def sent_rows(spark, texts: list[str], size: int) -> int:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    runs = jaccard.runs_for(0.8, 0.9999)
    nodes = stage(jaccard.sampled(docs, runs, "doc_id", "text").withColumnRenamed("doc_id", "first"), "nodes")
    return jaccard.buckets(docs, nodes, runs, "doc_id", "text", size).count()


@pytest.mark.parametrize("limit", ["BUCKET", "SHINGLES"])
def test_groups_beyond_the_limits_keep_every_link(spark, monkeypatch, limit):
    texts = near_copies(150) + with_common_passage(100)
    sets = [set(shingle_set(t).tolist()) for t in texts]
    links = [sum(o is not s and len(s & o) >= 0.8 * len(s | o) for o in sets) for s in sets]
    monkeypatch.setattr(jaccard, limit, {"BUCKET": 20, "SHINGLES": 2000}[limit])
    monkeypatch.setattr(jaccard.buckets, "__defaults__", (jaccard.BUCKET,))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: r for r in jaccard.similar_texts(docs).collect()}
    assert 0 < min(links[:150]) < 149 and not any(links[150:])
    assert [got[i]["n_links"] for i in range(len(texts))] == links
    assert [got[i]["class_id"] for i in range(len(texts))] == [0] * 150 + list(range(150, 250))


def test_near_copies_are_sent_once_for_each_run_and_block(spark):
    # 400 texts in blocks of 50: at most 8 meetings for each text and run.
    assert sent_rows(spark, near_copies(400), 100) <= 400 * 8 * jaccard.runs_for(0.8, 0.9999)


def test_a_common_passage_makes_rows_in_proportion(spark):
    few, many = (sent_rows(spark, with_common_passage(n), 50) for n in (500, 1000))
    assert many < 3 * few


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert jaccard.similar_texts(docs).count() == 0 and jaccard.one_of_each(docs).count() == 0
