"""License notices in their usual layout, wrapped over lines."""

from __future__ import annotations

import random
import re

from daypanel.llm import licenses

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction"""
BSD = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:"""
GPL = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation"""

TOLD_APART = {
    "Released under the Apache License.": "",
    "Released under the GPL license": "gpl",
    "Licensed under CC BY 4.0": "cc-by",
    "Licensed under CC BY-SA 4.0": "cc-by-sa",
    "This work is licensed under the GNU General Public License, version 2": "gpl-2",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "The house was released under the old license of the town": "",
    "Texts are licensed under CC BY 4.0, and all of the other pictures here are licensed under CC BY-SA 4.0": "cc-by,cc-by-sa",
}


def plain_labels(text: str, threshold: float = 0.8) -> str:
    """Every run of words against every notice."""
    words, found = re.findall("[a-z0-9]+", text.lower()), set()
    for notice in licenses.NOTICES:
        size = len(notice.text.split())
        for i in range(max(1, len(words) - size + 1)):
            block = set(words[i : i + size])
            if len(block & set(notice.words)) >= threshold * len(notice.words) and set(notice.needs.split()) <= block and not set(notice.lacks.split()) & block:
                found.add(notice.label)
    return ",".join(sorted(found))


def test_licenses_are_told_apart(spark):
    rows = list(enumerate(TOLD_APART))
    got = {r["doc_id"]: r["labels"] for r in licenses.label_licenses(spark.createDataFrame(rows * 2, "doc_id bigint, text string")).collect()}
    assert {text: got[i] for i, text in rows} == TOLD_APART


def test_join_finds_the_blocks_of_a_full_comparison(spark):
    draw = random.Random(8)
    texts = []
    for _ in range(150):
        words = draw.choice(licenses.NOTICES).text.split()
        for _ in range(draw.randrange(6)):
            words[draw.randrange(len(words))] = draw.choice(licenses.VOCABULARY + ["word"])
        filler = [draw.choice(licenses.VOCABULARY) for _ in range(draw.choice([0, 5, 70]))]
        at = draw.randrange(len(filler) + 1)
        texts.append(" ".join(filler[:at] + words + filler[at:]))
    got = {r["doc_id"]: r for r in licenses.label_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    for i, text in enumerate(texts):
        base = set(filter(None, got[i]["base_labels"].split(",")))
        assert set(filter(None, got[i]["labels"].split(","))) == base | set(filter(None, plain_labels(text).split(","))), text
    assert licenses.label_licenses(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_wrapped_notices_are_found(spark):
    # The last text holds the words of a notice, but far apart.
    apart = "\n".join(f"{w} and then some other words follow here" for w in licenses.NOTICES[1].text.split())
    rows = list(enumerate([MIT, BSD, GPL, f"Some words first.\n\n{MIT}", apart]))
    got = {r["doc_id"]: r for r in licenses.label_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [got[i]["labels"] for i in range(5)] == ["mit", "bsd", "gpl", "mit", ""]
    assert got[0]["score"] == 1.0 and got[4]["score"] == 0.0
