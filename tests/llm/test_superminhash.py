"""Groups of near copies against a comparison of all pairs, on small made-up texts."""

from __future__ import annotations

import random

import numpy as np

from daypanel.llm import superminhash


def shingles(text: str | None) -> set:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(texts: dict[int, str | None], percent: int) -> dict[int, int]:
    sets, root = {k: shingles(t) for k, t in texts.items()}, {k: k for k in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root


def made_up(count: int) -> dict[int, str | None]:
    """Copies of copies with a few changed words, so that links form chains."""
    draw = random.Random(3)
    texts = [" ".join(str(draw.randrange(5000)) for _ in range(draw.choice([3, 60, 200]))) for _ in range(6)]
    while len(texts) < count:
        words = draw.choice(texts).split()
        for _ in range(draw.choice([0, 1, 1, 3])):
            words[draw.randrange(len(words))] = str(draw.randrange(5000))
        texts.append(" ".join(words))
    odd = [None, "", " \n\t", "One Two", "one  two", "É two", "é two", "a b c d e", "A B C D E f"]
    return dict(enumerate(texts + odd))


def check(spark, texts: dict[int, str | None]) -> None:
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id bigint, text string, bands string").repartition(4)
    root = components(texts, 85)
    got = {r["doc_id"]: tuple(r)[1:] for r in superminhash.near_copies(docs).collect()}
    assert got == {k: (len(shingles(t)), root[k], root[k] == k) for k, t in texts.items()}


def test_components_are_those_of_all_pairs(spark):
    check(spark, made_up(150))


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(superminhash, "BLOCK", 2000)
    check(spark, made_up(150))


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(2, "a b")] * 3 + [(1, "a b")], "doc_id bigint, text string")
    assert sorted(map(tuple, superminhash.near_copies(docs).collect())) == [(1, 1, 1, True)] + [(2, 1, 1, False)] * 3
    assert superminhash.near_copies(docs.limit(0)).count() == 0


def test_signatures_estimate_similarity_better_than_independent_places():
    draw = np.random.default_rng(0)
    errors = []
    for _ in range(60):
        a = draw.integers(0, 1 << 63, 30, np.uint64)
        b = np.concatenate([a[:20], draw.integers(0, 1 << 63, 10, np.uint64)])
        one, two = superminhash.signatures([a, b], 252)
        errors.append((one == two).mean() - 0.5)
    assert abs(np.mean(errors)) < 0.01
    assert np.std(errors) < 0.9 * (0.25 / 252) ** 0.5


def test_signatures_do_not_depend_on_the_batch(monkeypatch):
    draw = np.random.default_rng(1)
    sets = [draw.integers(0, 1 << 63, n, np.uint64) for n in (0, 1, 700, 3, 2000, 40)]
    whole = superminhash.signatures(sets, 60)
    monkeypatch.setattr(superminhash, "HELD", 97)
    assert (superminhash.signatures(sets, 60) == whole).all()
