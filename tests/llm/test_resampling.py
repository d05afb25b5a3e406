"""Importance weights against a word-by-word version, on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from daypanel.llm.ngrams import ngram_crcs, words_of
from daypanel.llm.resampling import BUCKETS, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEXTS = [
    "The quick Fox\njumps over\n\nthe lazy dog", "the quick fox\nand again\nthe quick fox", None, "", "\n \n", "été ÉTÉ x-y 42",
    "w" * 90 + " and " + "v" * 70 + "\nend", "one two three four five six seven\neight nine ten", "one two three four five six seven\neight nine ten",
]


def features(text: str | None) -> list[int]:
    words = [w for w in WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]
    return [zlib.crc32(" ".join(words[i : i + n]).encode()) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_ngrams_of_many_texts_at_once():
    texts = [t or "" for t in TEXTS]
    owner, crc = ngram_crcs(words_of(pa.array(texts)))
    assert Counter(zip(owner.tolist(), crc.tolist(), strict=True)) == Counter((i, c) for i, t in enumerate(texts) for c in features(t))
    # Runs within lines and runs over line ends are all runs.
    lines = [line for t in texts for line in t.split("\n")]
    parts = Counter(ngram_crcs(words_of(pa.array(lines)))[1].tolist()) + Counter(ngram_crcs(words_of(pa.array(texts)), True)[1].tolist())
    assert parts == Counter(crc.tolist())


def expected(rows: list[tuple[int, str | None]], target: list[str | None], percent: int, least: int) -> dict:
    corpus, wanted = Counter(), Counter()
    for _, text in rows:
        corpus.update(c % BUCKETS for c in features(text))
    for text in target:
        wanted.update(c % BUCKETS for c in features(text))
    s, t = sum(corpus.values()), sum(wanted.values())
    out, long = {}, []
    for key, text in rows:
        found = [c % BUCKETS for c in features(text)]
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s + BUCKETS) / ((corpus[b] + 1) * (t + BUCKETS)))) for b in found)
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        out[key] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
        if len(WORD.findall(text or "")) >= least:
            long.append(key)
    long.sort(key=lambda k: (-out[k][2], k))
    for rank, key in enumerate(long[: len(long) * percent // 100]):
        out[key][3] = rank + 1
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("percent", [50, 0])
def test_weights_scores_and_ranks(spark, percent):
    rows = list(enumerate(TEXTS * 3))
    target = ["the quick fox", None, "lazy dog\nseven eight"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id bigint, text string, weight string").repartition(3)
    got = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent, least_words=5)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == expected(rows, target, percent, 5)


def test_repeated_rows_rank_apart_and_empty_tables_give_nothing(spark):
    docs = spark.createDataFrame([(7, TEXTS[0])] * 4 + [(None, TEXTS[1])], "doc_id bigint, text string")
    none = spark.createDataFrame([], "text string")
    got = resample(docs, none, 100, least_words=1)
    assert sorted(r["rank"] for r in got.collect()) == [1, 2, 3, 4, 5]
    assert resample(docs.limit(0), none).count() == 0
