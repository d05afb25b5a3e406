"""Limits of the quality measures, on texts made up for the test."""

from __future__ import annotations

import random

from daypanel.llm import quality


def test_limits_differ_between_groups(spark):
    draw = random.Random(11)

    def text(length: int, marked: int = 0) -> str:
        words = ["".join(draw.choices("abcdefghijklmnop", k=length + draw.randint(-1, 1))) for _ in range(60)]
        return " ".join([w + "#" for w in words[:marked]] + words[marked:])

    # In every tenth text, one source marks 10 of 60 words and the other 30; words are longer in the second.
    rows = [(i, text(5 + i % 2, (10, 30)[i % 2] if i % 20 < 2 else 0), "en", f"s{i % 2}") for i in range(1000)]
    rows += [(1000 + i, text(5 + i % 2, 30), "en", f"s{i % 2}") for i in range(2)] + [(1002, text(8), "en", "s0")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    tops = {r["source"]: r for r in quality.limits(quality.measures(docs, "doc_id", "text", ["source"]).withColumnRenamed("_g0", "source"), ["source"], 4).collect()}
    assert all(tops["s0"][f"max_{m}"] < tops["s1"][f"max_{m}"] for m in ("symbol_share", "word_length"))
    kept = {r["doc_id"]: r["kept"] for r in quality.apply_rules(docs, wider=4).collect()}
    assert {i for i, k in kept.items() if not k and i >= 1000} == {1000, 1002}
    assert sum(kept.values()) >= 990


def test_small_groups_lean_on_their_language(spark):
    # Made-up texts: the words of one source are long; it has many documents, then few.
    def tops(count: int) -> dict:
        rows = [(i, " ".join(f"{chr(97 + (i + k) % 26)}{'b' * (3 + i % 2)}{k}" for k in range(40)), "en", "plain") for i in range(600)]
        rows += [(1000 + i, " ".join(f"{chr(97 + (i + k) % 26)}{'b' * (13 + i % 2)}{k}" for k in range(40)), "en", "long") for i in range(count)]
        measured = quality.measures(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string"), "doc_id", "text", ["lang", "source"])
        return {r["_g1"]: r["max_word_length"] for r in quality.limits(measured, ["_g0", "_g1"], 100).collect()}

    few, some, many = tops(10), tops(60), tops(500)
    assert few["long"] == few["plain"] < some["long"]
    assert many["plain"] < 10 < 15 < many["long"]


def test_empty_table(spark):
    assert quality.apply_rules(spark.createDataFrame([], "doc_id bigint, text string, lang string, source string")).count() == 0
