"""License labels: stated phrases, and blocks of text that contain a license notice.

A block is a run of as many words as the notice has, wherever lines end.  It
matches when it holds a given share of the notice's distinct words, and with
them the words that tell this license from the next: its name or version, and
none of a variant.

Blocks are found by an exact set-similarity join.  Words are ordered by their
frequency in the whole corpus, rarest first.  Of a notice's ``n`` words a
block must hold ``need``, so texts with fewer are left out (length filter), and
one of the ``need`` must be among the notice's first ``n - need + 1``, as fewer
than ``need`` follow (prefix and positional filter).  The join on those rare
words gives a few places, where the share is worked out exactly.

Everything is built-in column functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daypanel.llm.tables import documents, stage

#: What separates words, with letters of either case kept.
GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Phrases that state a license by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

@dataclass(frozen=True)
class Notice:
    """A notice in lower-case words, those that a match must hold and those that it must not."""

    label: str
    text: str
    needs: str
    lacks: str = ""

    @property
    def words(self) -> list[str]:
        return sorted(set(self.text.split()))


#: Notices as authors put them into their texts, and the sentences that license files open with.
NOTICES = (
    Notice("mit", "released under the mit license", "mit license"),
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"
        " the software to deal in the software without restriction",
        "permission granted software restriction",
    ),
    Notice("apache-2", "licensed under the apache license version 2 0", "apache 2"),
    Notice(
        "apache-2",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
        "apache 2 compliance",
    ),
    Notice(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        "redistribution binary permitted",
    ),
    Notice("cc-by", "licensed under cc by 4 0", "cc by", "nc sa nd"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc", "sa nd"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa", "nc nd"),
    Notice(
        "cc-by", "this work is licensed under a creative commons attribution 4 0 international license", "creative commons attribution",
        "noncommercial commercial sharealike share alike noderivatives derivatives noderivs derivs",
    ),
    Notice(
        "cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
        "creative commons attribution noncommercial", "sharealike share noderivatives noderivs",
    ),
    Notice(
        "cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license",
        "creative commons attribution sharealike", "noncommercial commercial",
    ),
    Notice("gpl", "released under the gpl license", "gpl license"),
    Notice("gpl-2", "this work is licensed under the gnu general public license version 2", "general public license version 2", "lesser affero library 3"),
    Notice("gpl-3", "this work is licensed under the gnu general public license version 3", "general public license version 3", "lesser affero library 2"),
    Notice(
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
        "redistribute gnu general public", "lesser affero library",
    ),
    Notice("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license", "redistribute gnu lesser"),
    Notice("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public 2"),
)


VOCABULARY = sorted({w for phrase in [*PHRASES, *[n.text for n in NOTICES]] for w in phrase.split()})
PLACES = "array<struct<label:string,word:bigint>>"


def _words(text: Column) -> Column:
    """The words of a text, lower-cased (A to Z), with an empty one before or after them where the text starts or ends with a gap."""
    return F.split(F.translate(text, UPPER, LOWER), GAPS)


def _held(words: Column) -> Column:
    """Those of the phrases' and notices' words that a text holds, once each."""
    return F.array_intersect(words, F.array(*map(F.lit, VOCABULARY)))


def _holds(held: Column, words: list[str]) -> Column:
    """How many of ``words`` a text holds."""
    return reduce(lambda a, b: a + b, [F.array_contains(held, w).cast("int") for w in words])


def _need(notice: Notice, threshold: float) -> int:
    return math.ceil(threshold * len(notice.words) - 1e-9)


def phrase_places(words: Column) -> Column:
    """Array of (label, start word from 0) of every place where a phrase stands."""

    def places(phrase: str, label: str) -> Column:
        own = phrase.split()
        starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: reduce(lambda a, b: a & b, [F.get(words, i + k).eqNullSafe(F.lit(w)) for k, w in enumerate(own)]))
        return F.transform(starts, lambda i: F.struct(F.lit(label).alias("label"), i.cast("bigint").alias("word")))

    return F.when(F.size(words) > 0, F.concat(*[places(*p) for p in PHRASES.items()])).otherwise(F.array().cast(PLACES))


def matched_notices(texts: DataFrame, counts: dict[str, int], threshold: float) -> DataFrame:
    """(id, labels, score): the notices that a block of ``texts`` (id, words) matches, and their largest containment.

    ``counts``: in how many texts each word occurs.
    """
    spark, notices, first = texts.sparkSession, [], []
    for i, n in enumerate(NOTICES):
        ordered, need = sorted(n.words, key=lambda w: (counts.get(w, 0), w)), _need(n, threshold)
        size = len(n.text.split())
        notices.append((i, n.label, size, need, ordered, n.needs.split(), n.lacks.split()))
        first += [(i, size, w) for w in ordered[: len(ordered) - need + 1]]
    # Both tables have a few rows for each notice.
    prefixes = F.broadcast(spark.createDataFrame(first, "notice int, size int, word string"))
    known = F.broadcast(spark.createDataFrame(notices, "notice int, label string, size int, need int, own array<string>, needs array<string>, lacks array<string>"))
    placed = texts.select("id", F.posexplode("words").alias("at", "word")).join(prefixes, "word")
    stretches = placed.select("id", "notice", F.floor(F.col("at") / F.col("size")).cast("int").alias("stretch")).distinct()
    near = stretches.join(texts, "id").join(known, "notice")
    # A block around a word of this stretch reaches into the one before or after.
    begin = F.greatest(F.col("stretch") - 1, F.lit(0)) * F.col("size")
    near = near.withColumn("region", F.slice("words", begin + 1, 3 * F.col("size")))

    def containment(start: Column) -> Column:
        block = F.slice("region", start, F.col("size"))
        shared = F.size(F.array_intersect("own", block))
        told_apart = (F.size(F.array_except("needs", block)) == 0) & ~F.arrays_overlap("lacks", block)
        return F.when((shared >= F.col("need")) & told_apart, shared / F.size("own"))

    starts = F.sequence(F.lit(1), F.greatest(F.size("region") - F.col("size") + 1, F.lit(1)))
    found = near.select("id", "label", F.array_max(F.transform(starts, containment)).alias("score")).where(F.col("score").isNotNull())
    return found.groupBy("id").agg(F.collect_set("label").alias("matched"), F.max("score").alias("containment"))


def label_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """Licenses of every text.

    Returns ``key``, n_words, n_base (places of the stated phrases),
    first_word and last_word (smallest and largest start word of those
    places, from 0; else NULL), base_labels, labels (with those of matched
    notices; both distinct, sorted and comma-joined, empty if none), and
    score: 1 for a stated phrase, else the largest containment of a matched
    notice, else 0.  A NULL text counts as empty, long texts are read whole,
    and an empty table gives an empty result.  Repeated rows are each
    labelled.  Other columns of ``docs`` are ignored.

    One pass over the texts counts words and keeps a text only if it holds
    enough words of a phrase or notice; the rest works on those few.
    """
    read = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), _words(F.coalesce(F.col(text), F.lit(""))).alias("words"))
    gaps = F.get("words", F.lit(0)).eqNullSafe(F.lit("")).cast("int") + ((F.size("words") > 1) & (F.element_at("words", -1) == "")).cast("int")
    read = read.select("key", "text", (F.size("words") - gaps).cast("bigint").alias("n_words"), _held(F.col("words")).alias("held"))
    held = F.col("held")
    enough = [_holds(held, sorted(set(p.split()))) >= len(set(p.split())) for p in PHRASES]
    enough += [(_holds(held, n.needs.split()) == len(n.needs.split())) & (_holds(held, n.words) >= _need(n, threshold)) for n in NOTICES]
    kept = F.when(reduce(lambda a, b: a | b, enough), F.col("text"))
    read = stage(read.select("key", "n_words", "held", kept.alias("text"), F.md5(kept.cast("binary")).alias("id")), "license-words")
    # At most one row for each word of the notices.
    counts = {r[0]: r[1] for r in read.select(F.explode("held").alias("w")).groupBy("w").count().collect()}

    # Copies of a text are looked at once.
    texts = read.where(F.col("id").isNotNull()).groupBy("id").agg(F.first("text").alias("text")).select("id", F.array_remove(_words(F.col("text")), "").alias("words"))
    texts = stage(texts, "license-texts")
    phrases = texts.select("id", phrase_places(F.col("words")).alias("places"))
    found = phrases.join(matched_notices(texts, counts, threshold), "id", "left")
    none = F.array().cast("array<string>")
    joined = read.where(F.col("id").isNotNull()).join(found, "id").select("key", "n_words", "places", F.coalesce("matched", none).alias("matched"), "containment")
    rest = read.where(F.col("id").isNull()).select("key", "n_words", F.array().cast(PLACES).alias("places"), none.alias("matched"), F.lit(None).cast("double").alias("containment"))
    base_labels = F.array_distinct(F.col("places.label"))
    return joined.unionByName(rest).select(
        F.col("key").alias(key),
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        F.array_join(F.array_sort(base_labels), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base_labels, "matched")), ",").alias("labels"),
        F.when(F.size("places") > 0, F.lit(1.0)).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of all documents."""
    return label_licenses(documents(spark, folder, "doc_id", "text"))
