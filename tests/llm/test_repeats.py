"""Repeated strings against a direct search, on small made-up texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from daypanel.llm import repeats


def expected(rows: list[tuple[int | None, str | None]], width: int) -> list[tuple]:
    """Every window looked up in a table of the earliest document that has it."""
    data = [(repeats.LAST if i is None else i, (t or "").encode()) for i, t in rows]
    first: dict[bytes, int] = {}
    for i, t in data:
        for p in range(len(t) - width + 1):
            w = t[p : p + width]
            first[w] = min(i, first.get(w, i))
    out = []
    for i, t in data:
        gone = np.zeros(len(t) + 1, bool)
        for p in range(len(t) - width + 1):
            if first[t[p : p + width]] < i:
                gone[p : p + width] = True
        runs = int((np.diff(np.append(False, gone).astype(int)) == 1).sum())
        left = bytes(b for b, g in zip(t, gone, strict=False) if not g)
        out.append((len(t), int(gone.sum()), runs, hashlib.sha256(left).hexdigest()))
    return out


def made_up(seed: int, n: int) -> list[tuple[int | None, str | None]]:
    draw = random.Random(seed)
    letters = "abé \n"
    passages = ["".join(draw.choices(letters, k=draw.randint(45, 160))) for _ in range(6)]
    rows: list[tuple[int | None, str | None]] = [(None, passages[0]), (3, None), (4, ""), (5, "x" * 300), (6, "x" * 300), (6, passages[1] * 3)]
    for i in range(10, 10 + n):
        parts = ["".join(draw.choices(letters, k=draw.randint(0, 80))), draw.choice(passages), draw.choice(["", draw.choice(passages)[10:]])]
        draw.shuffle(parts)
        rows.append((draw.randint(0, 40) if draw.random() < 0.2 else i, "".join(parts)))
    return rows


@pytest.mark.parametrize("batches", [1, 7])
def test_shards_settle_what_a_direct_search_finds(batches):
    rows = made_up(1, 60)
    want = expected(rows, 50)
    spans, sent = [], {}
    for part in np.array_split(np.arange(len(rows)), batches):
        texts = [(rows[i][1] or "").encode() for i in part]
        ids = np.array([repeats.LAST if rows[i][0] is None else rows[i][0] for i in part])
        gone, packed = repeats.stretches(texts, ids, 5)
        spans.append(gone)
        for shard, blob in packed.items():
            sent.setdefault(shard, []).append(blob)
    spans += [repeats.settle(blobs) for blobs in sent.values()]
    found = np.concatenate(spans)
    for (i, t), w in zip(rows, want, strict=True):
        data = (t or "").encode()
        own = found[(found["id"] == (repeats.LAST if i is None else i)) & (found["check"] == repeats.crc32(data))]
        left, removed, runs = repeats.kept_parts(data, [{"begin": s["begin"], "end": s["end"]} for s in own])
        assert (len(data), removed, runs, hashlib.sha256(left).hexdigest()) == w


def test_suffix_ranks_order_the_first_bytes():
    data = np.frombuffer(bytes(random.Random(2).choices(b"ab", k=3000)) + b"ab" * 100, np.uint8)
    text = data.tobytes()
    rank = repeats.suffix_ranks(data, 50)
    keys = [text[i : i + 50].ljust(50, b"\0") for i in range(len(text))]
    order = sorted(range(len(text)), key=keys.__getitem__)
    ranks = rank[order]
    assert all((ranks[i] == ranks[i + 1]) == (keys[order[i]] == keys[order[i + 1]]) and ranks[i] <= ranks[i + 1] for i in range(len(order) - 1))


def test_report_and_removal_on_tables(spark):
    rows = made_up(3, 80)
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id bigint, text string, _spans string").repartition(5)
    got = sorted(tuple(r)[1:] for r in repeats.removal_report(docs).collect())
    assert got == sorted(expected(rows, 50))
    left = repeats.remove_repeats(docs)
    assert left.schema == docs.schema and left.count() == len(rows)
    assert repeats.removal_report(docs.limit(0)).count() == 0
