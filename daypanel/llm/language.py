"""Language identification by rank-order n-gram profiles.

A profile lists a language's most frequent n-grams (one to three letters, with
word edges) in order.  A document's own list is compared with each profile:
every n-gram adds the distance between its two places, or the most possible
if the profile lacks it.  The profile with the least sum names the language.

Profiles are counted in Spark on a bounded sample of labelled rows of each
language; every text is then judged whole, in numpy, one batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daypanel.llm.tables import documents, slices

UNKNOWN = "und"
PROFILE = 400


def letter_codes(text: str, alphabet: np.ndarray) -> np.ndarray:
    """Places (from 2) of a text's letters in ``alphabet`` (sorted code points), 1 for letters
    that it lacks and a single 0 for each gap between words, at both ends too."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    at = np.minimum(np.searchsorted(alphabet, points), len(alphabet) - 1)
    codes = np.where(alphabet[at] == points, at + 2, 0)
    other = np.flatnonzero(codes == 0)
    distinct, back = np.unique(points[other], return_inverse=True)
    codes[other] = np.array([chr(p).isalpha() for p in distinct], bool)[back] if len(other) else 0
    codes = np.concatenate([[0], codes, [0]])
    return codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]


def ranked_grams(codes: np.ndarray, letters: int, top: int = PROFILE) -> np.ndarray:
    """The most frequent n-grams (n = 1 to 3) of a coded text, as numbers, most frequent first.

    Equal counts are put in order of the n-grams' numbers, so equal texts give equal lists.
    """
    base = letters + 2
    two = codes[:-1] * base + codes[1:]
    three = two[:-1] * base + codes[2:] if len(codes) > 2 else two[:0]
    one = codes[codes > 0]
    # n-grams that are only a gap, or have one in the middle, say nothing about words.
    grams = np.concatenate([one, base + two[(codes[:-1] > 0) | (codes[1:] > 0)], base + base * base + three[codes[1:-1] > 0]])
    if not len(grams):
        return grams
    grams.sort()
    starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    counts = np.diff(np.append(starts, len(grams)))
    return grams[starts][np.argsort(-counts, kind="stable")[:top]]


class Profiles:
    """Ranked n-grams of each language over a common alphabet."""

    def __init__(self, ranked: dict[str, list[str]], letters: set[str], top: int = PROFILE):
        """``ranked``: for each language its n-grams, most frequent first, with a space for a word's edge; ``letters``: all that the languages use."""
        self.languages = sorted(ranked)
        self.alphabet = np.array(sorted(map(ord, letters)) or [97], np.uint32)
        self.top = top
        codes = {" ": 0} | {chr(p): i + 2 for i, p in enumerate(self.alphabet.tolist())}
        base = len(self.alphabet) + 2
        ranks: dict[int, np.ndarray] = {}
        for n, language in enumerate(self.languages):
            for rank, gram in enumerate(ranked[language][:top]):
                # The same numbers as in ranked_grams.
                number = sum(base**k for k in range(1, len(gram))) + sum(codes[c] * base**k for k, c in enumerate(reversed(gram)))
                ranks.setdefault(number, np.full(len(self.languages), -1))[n] = rank
        self.grams = np.array(sorted(ranks), np.int64)
        self.ranks = np.array([ranks[g] for g in sorted(ranks)]).reshape(len(ranks), len(self.languages))

    def classify(self, text: str | None) -> tuple[str, float]:
        """The nearest language and a score: 1 for an equal profile, 0 for one with nothing in common."""
        if not text or not self.languages:
            return UNKNOWN, 0.0
        codes = letter_codes(text, self.alphabet)
        if not codes.any():
            return UNKNOWN, 0.0
        own = ranked_grams(codes, len(self.alphabet), self.top)
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = np.where((self.grams[at] == own)[:, None], self.ranks[at], -1)
        apart = np.where(ranks >= 0, np.abs(ranks - np.arange(len(own))[:, None]), self.top).sum(axis=0)
        best = int(np.argmin(apart))
        return self.languages[best], float(1 - apart[best] / (self.top * len(own)))


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang", rows: int = 2000, seed: int = 7) -> Profiles:
    """Profiles from at most about ``rows`` labelled texts a language, picked by a hash of the text.

    All n-grams of the picked texts are counted; each language's most frequent
    ones and the letters in use come to the driver, so that no language takes
    room from another.  Rows without text or language are left out.
    """
    labelled = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return Profiles({}, set())
    share = F.lit(0.0)
    for language, n in sizes.items():
        share = F.when(F.col("lang") == language, F.lit(min(1.0, rows / n))).otherwise(share)
    draw = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    words = labelled.where(draw < share).select("lang", F.explode(F.split(F.lower("text"), r"\P{L}+")).alias("word"))
    counts = words.where("word != ''").groupBy("lang", "word").count()
    edged = F.concat(F.lit(" "), "word", F.lit(" "))

    def runs(n: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length("word") + 3 - n), lambda i: F.substr(edged, i, F.lit(n)))

    grams = counts.select("lang", "count", F.explode(F.concat(F.split("word", ""), runs(2), runs(3))).alias("gram")).groupBy("lang", "gram").agg(F.sum("count").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), F.length("gram"), "gram"))
    ranked: dict[str, list[str]] = {}
    letters: set[str] = set()
    for r in grams.withColumn("place", place).where((F.col("place") <= PROFILE) | (F.length("gram") == 1)).orderBy("lang", "place").collect():
        ranked.setdefault(r["lang"], []).append(r["gram"])
        letters.update(r["gram"].strip(" "))
    return Profiles(ranked, letters)


def identify(docs: DataFrame, profiles: Profiles, text: str = "text") -> DataFrame:
    """``docs`` with lang_pred (string) and score (double, 0 to 1).

    A NULL text, or one without a letter, gives ``und`` and 0.  Texts of any
    length are judged whole; equal texts get equal answers; repeated rows are
    kept.  Columns already called lang_pred or score are replaced.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            found = [profiles.classify(t.as_py()) for t in batch.column(text)]
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], *columns], [*kept, "lang_pred", "score"])

    schema = docs.select(*kept).withColumns({"lang_pred": F.lit(None).cast("string"), "score": F.lit(None).cast("double")}).schema
    return docs.select(*kept).mapInArrow(run, schema)


def recognised(docs: DataFrame, profiles: Profiles, text: str = "text", least: float = 0.2) -> DataFrame:
    """The rows of ``docs`` in one of the learned languages, columns unchanged.

    Left out: texts without a letter, NULL texts, and texts whose nearest
    profile scores below ``least``, which share hardly an n-gram with any language.
    """
    names = [f"_c{i}" for i in range(len(docs.columns))]
    at = docs.columns.index(text)
    judged = identify(docs.toDF(*names), profiles, names[at])
    return judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least)).select(*names).toDF(*docs.columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones.

    held_out marks the fifth (by a checksum of doc_id) that is never learned from.
    """
    docs = documents(spark, folder, "doc_id", "text", "lang")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")
    profiles = learn(docs.where(~F.coalesce(held_out, F.lit(False))))
    judged = identify(docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"), profiles)
    return judged.select("doc_id", "held_out", "lang_pred", "score")
