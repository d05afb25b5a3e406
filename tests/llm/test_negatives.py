"""Hard negatives against a full score table, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from daypanel.llm import negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string"


@pytest.mark.parametrize("shape", [(5, 7, 3), (64, 64, 64), (131, 65, 200), (1, 1, 1)])
def test_product_is_exact(shape):
    draw = np.random.default_rng(2)
    a, b = draw.integers(-(1 << 28), 1 << 28, shape[:2]), draw.integers(-(1 << 28), 1 << 28, shape[1:])
    assert (negatives.product(a, b) == a @ b).all()


def expected(rows: list[tuple], every: int) -> list[tuple]:
    width = max(len(v) for _, v, label, _ in rows if v is not None)
    whole = {
        k: (label, [math.floor(256 * x) for x in v] + [0] * (width - len(v)))
        for k, v, label, _ in rows
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    out = []
    for k, (label, v) in whole.items():
        if k % every:
            continue
        score = {j: sum(a * b for a, b in zip(v, w, strict=True)) for j, (_, w) in whole.items()}
        order = sorted(whole, key=lambda j: (-score[j], j))
        for p in [j for j in order if whole[j][0] == label and j != k][:5]:
            fits = [j for j in order if whole[j][0] != label and 30 * score[p] <= 100 * score[j] <= 90 * score[p]][:10]
            out += [(k, p, rank + 1, j, score[p], score[j]) for rank, j in enumerate(fits)]
    return sorted(out)


def test_negatives_are_those_of_all_scores(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHORS", 7)
    monkeypatch.setattr(negatives, "CANDIDATES", 40)
    draw = np.random.default_rng(5)
    # Coarse components, so that many scores are equal.
    rows = [(k, [float(x) for x in draw.integers(-2, 5, 6) / 4], int(draw.integers(0, 3)), "x") for k in range(200)]
    rows += [(300, None, 1, "x"), (303, [1.0, None], 1, "x"), (306, [math.nan], 1, "x"), (309, [math.inf], 1, "x"), (312, [1.0, 1.0], None, "x")]
    rows += [(315, [1.0, 2.0], 9, "x"), (318, [], 1, "x"), (321, [0.5, 0.5, 0.5], 2, None)]
    got = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 3 == 0)
    assert sorted(map(tuple, got.collect())) == expected(rows, 3)


def test_repeated_rows_count_once_and_empty_tables_give_nothing(spark):
    rows = [(0, [1.0], 0, ""), (1, [1.0], 0, ""), (2, [0.5], 1, "")]
    docs = spark.createDataFrame(rows * 3, SCHEMA)
    first = F.col("vec_id") == 0
    assert list(map(tuple, negatives.hard_negatives(docs, first).collect())) == [(0, 1, 1, 2, 65536, 32768)]
    assert negatives.hard_negatives(docs.limit(0), first).count() == 0
    assert negatives.hard_negatives(docs, F.lit(None).cast("boolean")).count() == 0


def test_copies_of_tiles_do_not_pass_through_the_driver(spark):
    rows = spark.createDataFrame([(k, [1.0, k / 8], k % 2, "") for k in range(40)], SCHEMA)
    plan = negatives.hard_negatives(rows, F.col("vec_id") % 10 == 0)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join [" in line and "strip#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
