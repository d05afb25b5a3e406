"""Draw the documents that look most like a target corpus, by hashed n-gram importance weights.

Every n-gram of one to three words falls into one of ``BUCKETS`` buckets.  A
bucket gains what its share in the target exceeds its share in the corpus by,
as a logarithm, and a document weighs what its n-grams gain.  Random noise on
top of the weights makes the highest scores a draw without replacement.

Corpora repeat many lines, so texts are cut at newlines: n-grams are counted
once for each distinct line and multiplied by its occurrences; those that
reach over a line end are added from the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daypanel.llm.ngrams import Words, ngram_crcs, words_of
from daypanel.llm.tables import documents, slices, stage
from daypanel.operators.ranking import positions
from daypanel.sources.tables import read_table

BUCKETS = 10_000
SLICE = 4 << 20


def _counted(texts: DataFrame, across: bool) -> DataFrame:
    """(bucket, n) of the n-grams of ``texts`` (text, times), a row for each task and bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in slices(batches, "text", SLICE):
            owner, crc = ngram_crcs(words_of(batch.column("text").fill_null("")), across)
            times = batch.column("times").to_numpy()[owner]
            # Sums of whole numbers below 2^53 are exact as doubles.
            total += np.bincount(crc % np.uint32(BUCKETS), times, BUCKETS).astype(np.int64)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["bucket", "n"])

    return texts.mapInArrow(run, "bucket int, n bigint")


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many n-grams of the column ``text`` fall into each bucket."""
    lines = texts.select(F.explode(F.split("text", "\n")).alias("text")).where("text != ''")
    lines = lines.groupBy("text").agg(F.count(F.lit(1)).alias("times"))
    over = texts.where(F.contains("text", F.lit("\n"))).select("text", F.lit(1).cast("bigint").alias("times"))
    found = _counted(lines, False).unionByName(_counted(over, True)).groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in found.collect():  # at most BUCKETS rows
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more frequent each bucket is in the target, rounded down."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def _sums(owner: np.ndarray, crc: np.ndarray, gains: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(owner, gains[crc % np.uint32(BUCKETS)], size).astype(np.int64)


def _per_text(words: Words, size: int) -> np.ndarray:
    return np.bincount(words.owner, minlength=size)


def weighed(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``key``, n_words, n_features and weight of every row of ``docs`` (key, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            texts, size = batch.column("text").fill_null("").cast(pa.large_string()), batch.num_rows
            parts = pc.split_pattern(texts, "\n")
            doc = np.repeat(np.arange(size), pc.list_value_length(parts).to_numpy())
            coded = parts.flatten().dictionary_encode()
            line = words_of(coded.dictionary)
            lines = len(coded.dictionary)
            gained = _sums(*ngram_crcs(line), gains, lines)[coded.indices.to_numpy()]
            n_words = np.bincount(doc, _per_text(line, lines)[coded.indices.to_numpy()], size).astype(np.int64)
            weight = np.bincount(doc, gained, size).astype(np.int64)
            several = np.flatnonzero(pc.list_value_length(parts).to_numpy() > 1)
            if len(several):
                weight[several] += _sums(*ngram_crcs(words_of(texts.take(pa.array(several))), True), gains, len(several))
            n_features = n_words + np.maximum(n_words - 1, 0) + np.maximum(n_words - 2, 0)
            yield pa.RecordBatch.from_arrays([batch.column("key"), *map(pa.array, (n_words, n_features, weight))], ["key", "n_words", "n_features", "weight"])

    return docs.mapInArrow(run, f"key {docs.schema['key'].dataType.simpleString()}, n_words bigint, n_features bigint, weight bigint")


def noise(key: Column, seed: int) -> Column:
    """A thousand times a standard Gumbel draw, the same for a key in every run, rounded down."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.ln(-F.ln((drawn + 0.5) / F.lit(4294967296.0))))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for every row of ``docs``: ``key``, n_features, weight, score and rank.

    ``target`` holds the texts to resemble in a column ``text``.  Of the
    documents with ``least_words`` words or more, ``percent`` in a hundred
    are drawn (rounded down): those with the highest scores, ties to the
    smaller key.  ``rank`` counts them from 1 and is NULL for the rest.

    NULL and empty texts have no n-grams, weigh 0 and are never drawn.  Long
    texts are read whole.  Repeated rows count as often as they occur and have
    ranks of their own.  Without documents there is no row, without targets
    all n-grams count as equally rare there.  Other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    gains = bucket_gains(bucket_counts(rows), bucket_counts(target.select("text")))
    found = weighed(rows, gains).withColumn("score", F.col("weight") + noise(F.col("key"), seed))
    found = stage(found, "resampling-weights")
    # Equal rows are one row of the ranking, so that none of its ranges is hot.
    long = found.where(F.col("n_words") >= least_words).groupBy("key", "n_features", "weight", "score").agg(F.count(F.lit(1)).alias("copies"))
    placed = positions(long.withColumn("place", F.struct(-F.col("score"), "key")), "place", "copies", name="before")
    drawn = found.where(F.col("n_words") >= least_words).count() * percent // 100
    each = placed.select("*", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")).alias("copy"))
    rank = F.col("before") + F.col("copy")
    ranked = each.select("key", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))
    short = found.where(F.col("n_words") < least_words).select("key", "n_features", "weight", "score", F.lit(None).cast("bigint").alias("rank"))
    return ranked.unionByName(short).withColumnRenamed("key", key)


def document_samples(spark: SparkSession, folder: str) -> DataFrame:
    """All documents weighed against the benchmark texts, with the ranks of the twentieth that is drawn."""
    return resample(documents(spark, folder, "doc_id", "text"), read_table(spark, folder, "benchmark"))
