"""Quality rules with thresholds that follow each language and source.

Fixed cutoffs suit one kind of text.  Here every measure of a document is
held against its own group: mergeable quantile sketches (KLL) per (language,
source) give what is usual there, and a document is dropped when a measure
lies far above it.  Most documents have no symbols or repeats at all, so for
these a high quantile tells what is usual, and for the length of words the
upper quartile.  Groups with few documents borrow the merged sketch of their
language, and languages with few documents that of the corpus.

Everything is built-in column functions.  The text is read once; the
measures, a few numbers a document, are stored and joined with the limits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daypanel.llm.tables import bound, documents, stage

#: Insides of a character class: what separates words.
SPACE = r"\x20\x09-\x0D"
SYMBOL = "[#*$%&|<>]"
WINDOW = 5

#: Measures that are bad when high.  For each: the quantile that is still usual, how many times its distance
#: from the middle a document may lie above it, and a guard for groups without any spread: the least limit.
MEASURES = {
    "symbol_share": (0.95, 0.5, 0.02),
    "dup_line_share": (0.98, 0.5, 0.05),
    "repeat_share": (0.98, 0.5, 0.02),
    "word_length": (0.75, 6.0, 4.0),
}
#: Size of the sketches: ranks are right to about 0.3%.
SKETCH = 1000
#: Shares at which values are read from a sketch.
GRID = [(i + 0.5) / 200 for i in range(200)]


def _covered(positions: Column) -> Column:
    """Words under windows that start at the given sorted positions."""
    widths = F.transform(positions, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.try_element_at(positions, i + 2) - p, F.lit(WINDOW))))
    return F.aggregate(widths, F.lit(0), lambda a, x: a + x)


def repeated_words(words: Column) -> Column:
    """Words in 5-word windows that occur twice or more, the first time included.

    Windows are compared by a 64-bit hash.  Texts without a repeated window
    cost one pass; in others the windows are sorted, so cost stays n log n.
    """
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    windows = bound(F.transform(words, lambda w: F.xxhash64(w)), lambda w: F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)])))

    def repeats(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def among(rows: Column) -> Column:
            twin = F.filter(
                rows,
                lambda r, i: F.coalesce(F.try_element_at(rows, i + 2)["h"] == r["h"], F.lit(False))
                | F.coalesce((i > 0) & (F.get(rows, i - 1)["h"] == r["h"]), F.lit(False)),
            )
            return bound(F.sort_array(F.transform(twin, lambda r: r["i"])), _covered)

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(bound(placed, among))

    return F.when(F.size(words) < WINDOW, F.lit(0)).otherwise(bound(windows, repeats)).cast("bigint")


def measures(docs: DataFrame, key: str, text: str, groups: list[str]) -> DataFrame:
    """Counts of each text: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, and whether it fails outright."""
    named = docs.select(F.col(key), *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], F.coalesce(F.col(text), F.lit("")).alias("_text"))

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"),
        )

    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).alias("_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"))

    symbols = F.when(F.col("_text").rlike(SYMBOL), F.length("_text") - F.length(F.regexp_replace("_text", SYMBOL, "")))
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    counted = named.select(
        key,
        *[f"_g{i}" for i in range(len(groups))],
        bound(F.array_remove(F.split("_text", f"[{SPACE}]+"), ""), of_words).alias("_w"),
        F.coalesce(symbols, F.lit(0)).cast("bigint").alias("n_symbols"),
        bound(lines, of_lines).alias("_l"),
    )
    counted = counted.select("*", "_w.*", "_l.*").drop("_w", "_l")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counted.withColumn("base_failed", failed)


def _rates() -> dict[str, Column]:
    return {
        "symbol_share": F.try_divide(F.col("n_symbols"), F.col("word_chars")),
        "dup_line_share": F.try_divide(F.col("n_dup_lines"), F.col("_lines")),
        "repeat_share": F.try_divide(F.col("n_repeat_words"), F.col("n_words")),
        "word_length": F.try_divide(F.col("word_chars"), F.col("n_words")),
    }


def _quantiles(sketches: list[Column], counts: list[Column], wider: int, shares: tuple[float, ...]) -> list[Column]:
    """Quantiles of a group to which ``wider`` documents of the next level are added, and to that level likewise.

    ``sketches`` and ``counts`` go from the group to the whole corpus.  Each
    level gives values at even shares, which weigh as much as the level does.
    """

    def weighted(values: Column, weight: Column) -> Column:
        return F.transform(values, lambda v: F.struct(v.alias("value"), weight.alias("weight")))

    left, points = F.lit(1.0), []
    for i, (sketch, n) in enumerate(zip(sketches, counts, strict=True)):
        part = F.lit(1.0) if i + 1 == len(sketches) else n / (n + wider)
        points.append(weighted(F.kll_sketch_get_quantile_double(sketch, F.array(*map(F.lit, GRID))), left * part / len(GRID)))
        left = left * (1 - part)
    ordered = F.array_sort(F.concat(*points))

    def reached(share: float) -> Column:
        start = F.struct(F.lit(0.0).alias("seen"), F.lit(None).cast("double").alias("value"))

        def step(so_far: Column, point: Column) -> Column:
            seen = so_far["seen"] + point["weight"]
            return F.struct(seen.alias("seen"), F.coalesce(so_far["value"], F.when(seen >= share, point["value"])).alias("value"))

        return F.aggregate(ordered, start, step)["value"]

    return [reached(share) for share in shares]


def limits(measured: DataFrame, group_columns: list[str], wider: int) -> DataFrame:
    """Per group the highest value of each measure that is still kept: usual + spread x (usual - middle), by ``MEASURES``.

    Documents that fail outright have no say, and a group of only such ones has no row.

    Sketches are built per group and merged upwards (all columns, then one
    fewer, down to the whole corpus).  A group's quantiles are those of its own
    documents and ``wider`` ones of the level above: a handful of documents
    follows the others, a large group itself, without a break between.
    """
    names = list(MEASURES)
    rates = _rates()
    sketch = measured.where("NOT base_failed").groupBy(*group_columns).agg(
        F.count(F.lit(1)).alias("_n0"), *[F.kll_sketch_agg_double(F.coalesce(rates[m], F.lit(0.0)), SKETCH).alias(f"{m}_0") for m in names]
    )
    out = sketch
    for level in range(1, len(group_columns) + 1):
        keep = group_columns[: len(group_columns) - level]
        merged = sketch.groupBy(*keep).agg(
            F.sum("_n0").alias(f"_n{level}"), *[F.kll_merge_agg_double(f"{m}_0", SKETCH).alias(f"{m}_{level}") for m in names]
        )
        merged = merged.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keep)], *merged.columns[len(keep) :])
        on = [out[k].eqNullSafe(merged[f"_k{i}"]) for i, k in enumerate(keep)]
        out = (out.join(merged, on) if on else out.crossJoin(F.broadcast(merged))).drop(*[f"_k{i}" for i in range(len(keep))])
    levels = range(len(group_columns) + 1)
    tops = []
    for m, (quantile, spread, guard) in MEASURES.items():
        usual, middle = _quantiles([F.col(f"{m}_{i}") for i in levels], [F.col(f"_n{i}") for i in levels], wider, (quantile, 0.5))
        tops.append(F.greatest(F.lit(guard), usual + spread * (usual - middle)).alias(f"max_{m}"))
    return out.select(*group_columns, *tops)


def apply_rules(
    docs: DataFrame, key: str = "doc_id", text: str = "text", groups: tuple[str, ...] = ("lang", "source"), wider: int = 100
) -> DataFrame:
    """Counts and verdict for every row.

    Returns ``key``, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (under 10 words, or more than a fifth of the
    words in repeated 5-word windows) and kept (false if base_failed or if a
    measure passes the limit of the row's group).  A NULL text counts as
    empty and fails.  A NULL language or source is a group like any other.
    Long texts are measured whole, repeated rows get equal verdicts, and an
    empty table gives an empty result.  Other columns of ``docs`` are ignored.
    """
    measured = stage(measures(docs, key, text, list(groups)), "quality-measures")
    columns = [f"_g{i}" for i in range(len(groups))]
    tops = limits(measured, columns, wider)
    tops = tops.select(*[F.col(c).alias(f"{c}_of") for c in columns], *[f"max_{m}" for m in MEASURES])
    joined = measured.join(tops, [measured[c].eqNullSafe(tops[f"{c}_of"]) for c in columns], "left")
    within = F.lit(True)
    for m, rate in _rates().items():
        within = within & (F.coalesce(rate, F.lit(0.0)) <= F.col(f"max_{m}"))
    return joined.select(
        key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & within).alias("kept")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts of all documents."""
    return apply_rules(documents(spark, folder, "doc_id", "text", "lang", "source"))
