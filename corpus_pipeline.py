"""Prepare a document corpus for training: one stage after the other, each stored before the next.

Every stage takes all that the one before has kept.  The first four return
documents; the last returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daypanel.llm import jaccard, language, packing, repeats, surrogates
from daypanel.llm.tables import documents, stage

LENGTH = 2048


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in none of the languages that the corpus is labelled with."""
    return language.recognised(docs, language.learn(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard.one_of_each(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out strings that an earlier document has too."""
    return repeats.remove_repeats(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put stand-ins in the place of personal data."""
    return surrogates.replace_entities(docs, surrogates.secret_key(spark))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of ``LENGTH`` tokens, each with its documents."""
    cut = packing.pieces(docs, packing.tokenizer_file(), LENGTH, with_ids=True)
    return packing.sequences(packing.pack(cut, LENGTH))


STAGES = [
    ("language", known_languages),
    ("near_copies", distinct_documents),
    ("repeats", without_repeats),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents of a folder."""
    docs = documents(spark, sf_dir, "*")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), f"corpus-{name}")
    return docs
