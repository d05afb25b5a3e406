"""Daily station rain: cleaning, the station gates and the streak measures.

Readings are kept in integer hundredths of an inch so sums and means are
exact; they are turned into inches only on output.

The shape of the work is:

1. ``station_days``: one row per (station, date) from the raw rows, dealt out
   by both, so repeated rows and hot stations collapse before any shuffle by
   station.
2. ``with_station_gates``: per-station gates (earliest row unnamed, station mean out
   of bounds) as unordered windows over the station partition.
3. ``day_features``: calendar windows (history, next day, streaks) over the
   same partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daypanel.functions.numeric import ratio_rounded, round_half_even, safe_divide
from daypanel.functions.parse import INTEGER_TEXT, parse_iso_date
from daypanel.operators import series
from daypanel.operators.joins import with_scalars

# Defaults of the streak study: wet at 0.50 inch or more, dry at 0.05 inch or
# less (both inclusive), streaks capped at 10 wet and 7 dry days, 9 days of
# history plus the next day required, dates 2000-01-01 to 2022-01-01, and a
# station mean (rounded to 4 places) within 0 to 99 inches.
WET_HUNDREDTHS = 50
DRY_HUNDREDTHS = 5
WET_CAP = 10
DRY_CAP = 7
HISTORY_DAYS = 9
START = dt.date(2000, 1, 1)
END = dt.date(2022, 1, 1)
MEAN_BOUNDS = (0.0, 99.0)
REJECT_FLAG = "P"
# Meteorological seasons in month order of their start: December to February
# is winter, then three-month blocks of spring, summer and autumn.
SEASONS = ("winter", "spring", "summer", "autumn")


def reading_hundredths(raw_value: Column) -> Column:
    """Integer reading text to hundredths; NULL when blank or not an integer."""
    return F.when(raw_value.rlike(INTEGER_TEXT), raw_value.try_cast("bigint"))


def clean_reading(raw: DataFrame) -> Column:
    """The reading when the row passes the value rules: flag is not 'P' (NULL kept), integer, not negative."""
    h = reading_hundredths(F.col("dly_sum"))
    ok = (~F.col("dly_sum_qf").eqNullSafe(REJECT_FLAG)) & (h >= 0)
    return F.when(ok, h)


def station_days(raw: DataFrame, start: dt.date | None = START, end: dt.date | None = END) -> DataFrame:
    """One row per (station, obs_date) of the raw rows.

    Columns: station, obs_date (NULL groups rows whose date does not parse),
    day (its day number), raw_rows, name_null (some row of the day has no name), h (largest clean
    reading of the day within [start, end], NULL when none or undated).
    """
    d = parse_iso_date(F.col("obs_date"))
    in_range = d.isNotNull()
    if start is not None:
        in_range = in_range & (d >= F.lit(start))
    if end is not None:
        in_range = in_range & (d <= F.lit(end))
    rows = raw.select(
        "station",
        d.alias("obs_date"),
        F.col("name").isNull().alias("name_null"),
        F.when(in_range, clean_reading(raw)).alias("h"),
    )
    return (
        series.dealt_out(rows, "station", "obs_date")
        .groupBy("station", "obs_date", series.day_number(d).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.max("name_null").alias("name_null"),
            F.max("h").alias("h"),
        )
    )


def station_mean(total: Column | str, count: Column | str) -> Column:
    """Mean in inches of readings in hundredths, rounded half to even to 4 places."""
    return ratio_rounded(total, count, 100, 0) / F.lit(10000.0)


def with_station_gates(days: DataFrame, mean_bounds: tuple[float, float] = MEAN_BOUNDS) -> DataFrame:
    """Add per-station gate columns over the station partition.

    first_unnamed: the earliest dated row of the station has no name.
    mean4: station mean in inches of clean days, rounded half to even to 4 places.
    kept: neither gate drops the station.
    """
    # Ordered like the calendar windows that follow, so the rows are sorted once.
    w = Window.partitionBy("station").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lo, hi = mean_bounds
    mean4 = station_mean(F.sum("h").over(w), F.count("h").over(w))
    first_unnamed = F.min_by(F.col("name_null"), F.col("obs_date")).over(w)
    return (
        days.withColumn("first_unnamed", F.coalesce(first_unnamed, F.lit(False)))
        .withColumn("mean4", mean4)
        .withColumn("kept", ~F.col("first_unnamed") & F.coalesce(F.col("mean4").between(lo, hi), F.lit(False)))
    )


def clean_days(
    raw: DataFrame,
    start: dt.date | None = START,
    end: dt.date | None = END,
    mean_bounds: tuple[float, float] = MEAN_BOUNDS,
) -> DataFrame:
    """Clean, gated station-days: (station, obs_date, day, h)."""
    gated = with_station_gates(station_days(raw, start, end), mean_bounds)
    return gated.where(F.col("kept") & F.col("h").isNotNull() & F.col("obs_date").isNotNull()).select(
        "station", "obs_date", "day", "h"
    )


def day_features(
    clean: DataFrame,
    wet_h: int = WET_HUNDREDTHS,
    dry_h: int = DRY_HUNDREDTHS,
    wet_cap: int = WET_CAP,
    dry_cap: int = DRY_CAP,
    history: int = HISTORY_DAYS,
    entity: str | list[str] = "station",
) -> DataFrame:
    """Streak and next-day columns for each clean day.

    Adds qualifies (history and next day present), wet, dry, wet_streak,
    dry_streak, next_h, next_wet, next_dry.  ``entity`` names the series
    key; extra key columns split a station's rows into separate series.
    """
    wet = F.col("h") >= wet_h
    dry = F.col("h") <= dry_h
    # All window expressions in one select: one window operator per series.
    out = clean.select(
        "*",
        series.full_history(entity, "day", history, 1).alias("qualifies"),
        series.next_day_value(entity, "day", "h").alias("next_h"),
        series.streak(entity, "day", wet, wet_cap).alias("wet_streak"),
        series.streak(entity, "day", dry, dry_cap).alias("dry_streak"),
    )
    return out.select(
        "*",
        wet.alias("wet"),
        dry.alias("dry"),
        (F.col("next_h") >= wet_h).alias("next_wet"),
        (F.col("next_h") <= dry_h).alias("next_dry"),
    )


def qualifying_days(raw: DataFrame, **params) -> DataFrame:
    """The station-days the streak study counts."""
    clean_keys = ("start", "end", "mean_bounds")
    clean = clean_days(raw, **{k: v for k, v in params.items() if k in clean_keys})
    feats = day_features(clean, **{k: v for k, v in params.items() if k not in clean_keys})
    return feats.where("qualifies")


def streak_buckets(spark: SparkSession, wet_cap: int = WET_CAP, dry_cap: int = DRY_CAP) -> DataFrame:
    """The fixed (kind, streak) grid: wet 1..wet_cap, dry 1..dry_cap."""
    wet = spark.range(1, wet_cap + 1).select(F.lit("wet").alias("kind"), F.col("id").cast("int").alias("streak"))
    dry = spark.range(1, dry_cap + 1).select(F.lit("dry").alias("kind"), F.col("id").cast("int").alias("streak"))
    return wet.unionByName(dry)


def season_of(date: Column | str) -> Column:
    """Meteorological season name of a date (December belongs to the following winter)."""
    month = F.month(date)
    index = (month % 12 / 3).cast("int") + 1
    return F.element_at(F.array(*[F.lit(s) for s in SEASONS]), index)


def tag_streaks(qualifying: DataFrame, keep: tuple[Column | str, ...] = ()) -> DataFrame:
    """Each qualifying wet or dry day with its (kind, streak), next-day reading and whether the spell continues.

    ``keep`` adds columns (or expressions) of the streak day to the result.
    """
    return qualifying.select(
        "station",
        *keep,
        F.when(F.col("wet"), F.lit("wet")).when(F.col("dry"), F.lit("dry")).alias("kind"),
        F.when(F.col("wet"), F.col("wet_streak")).otherwise(F.col("dry_streak")).alias("streak"),
        "next_h",
        F.when(F.col("wet"), F.col("next_wet")).otherwise(F.col("next_dry")).alias("continues"),
    ).where(F.col("kind").isNotNull())


def streak_sums(tagged: DataFrame, by: list[str]) -> DataFrame:
    """Additive per-bucket sums (days, sum of next-day hundredths, continuing days) by the given keys."""
    return tagged.groupBy(*by).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("next_h").alias("sum_next"),
        F.count_if("continues").alias("cont"),
    )


def outcome_table(
    sums: DataFrame, wet_cap: int = WET_CAP, dry_cap: int = DRY_CAP, groups: dict[str, tuple] | None = None
) -> DataFrame:
    """The full (kind, streak) grid from bucket sums: days, mean next-day inches, percent continuing.

    ``groups`` maps extra grouping columns of ``sums`` to all of their
    values; the grid then holds every (group values, kind, streak).
    """
    spark = sums.sparkSession
    grid = streak_buckets(spark, wet_cap, dry_cap)
    for name, values in (groups or {}).items():
        grid = grid.select(F.explode(F.array(*[F.lit(v) for v in values])).alias(name), *grid.columns)
    by = [*(groups or {}), "kind", "streak"]
    # The sums side has at most (wet_cap + dry_cap) x group values rows;
    # adaptive execution sees that at run time and broadcasts it.
    return outcomes(grid.join(sums, by, "left"), list(groups or {}))


def outcomes(sums: DataFrame, groups: list[str]) -> DataFrame:
    """Bucket sums (days, sum_next, cont) as days, mean next-day inches and percent continuing; NULL sums are no days."""
    return sums.select(
        *groups,
        "kind",
        "streak",
        F.coalesce(F.col("days"), F.lit(0)).cast("bigint").alias("days"),
        (F.rint(safe_divide("sum_next", "days")) / F.lit(100.0)).alias("mean_next"),
        ratio_rounded("cont", "days", 100, 1).alias("pct_continues"),
    )


def streak_outcomes(qualifying: DataFrame, wet_cap: int = WET_CAP, dry_cap: int = DRY_CAP) -> DataFrame:
    """Per (kind, streak): days, mean next-day inches (2 places), percent that continue (1 place)."""
    return outcome_table(streak_sums(tag_streaks(qualifying), ["kind", "streak"]), wet_cap, dry_cap)


def streak_outcomes_by_season(qualifying: DataFrame, wet_cap: int = WET_CAP, dry_cap: int = DRY_CAP) -> DataFrame:
    """The streak table per meteorological season of the streak day: 4 x (wet_cap + dry_cap) rows."""
    tagged = tag_streaks(qualifying, keep=(season_of("obs_date").alias("season"),))
    sums = streak_sums(tagged, ["season", "kind", "streak"])
    return outcome_table(sums, wet_cap, dry_cap, groups={"season": SEASONS})


def station_summary(qualifying: DataFrame) -> DataFrame:
    """One row over all qualifying days: entities, days, mean inches, percent wet and dry."""
    agg = qualifying.agg(
        F.count_distinct("station").alias("entities"),
        F.count(F.lit(1)).alias("days"),
        F.sum("h").alias("sum_h"),
        F.count_if("wet").alias("n_wet"),
        F.count_if("dry").alias("n_dry"),
    )
    return agg.select(
        "entities",
        "days",
        (F.rint(safe_divide("sum_h", "days")) / F.lit(100.0)).alias("mean"),
        ratio_rounded("n_wet", "days", 100, 1).alias("pct_high"),
        ratio_rounded("n_dry", "days", 100, 1).alias("pct_low"),
    )


def spell_lengths(clean: DataFrame, wet_h: int = WET_HUNDREDTHS, dry_h: int = DRY_HUNDREDTHS) -> DataFrame:
    """Number of maximal wet and dry spells of each exact length."""
    wet = series.with_run_ids(clean, "station", "day", F.col("h") >= wet_h, "wet_run")
    both = series.with_run_ids(wet, "station", "day", F.col("h") <= dry_h, "dry_run")
    runs = both.select(
        "station",
        F.when(F.col("wet_run").isNotNull(), F.lit("wet")).when(F.col("dry_run").isNotNull(), F.lit("dry")).alias("kind"),
        F.coalesce("wet_run", "dry_run").alias("run"),
    ).where(F.col("kind").isNotNull())
    per_run = runs.groupBy("station", "kind", "run").agg(F.count(F.lit(1)).cast("int").alias("length"))
    return per_run.groupBy("kind", "length").agg(F.count(F.lit(1)).alias("spells"))


def markov_transitions(clean: DataFrame, wet_h: int = WET_HUNDREDTHS) -> DataFrame:
    """Per station, day-to-day wet/dry transition shares over present (day, next day) pairs."""
    nxt = series.with_next_day_value(clean, "station", "day", "h", "next_h")
    wet = F.col("h") >= wet_h
    paired = F.col("next_h").isNotNull()
    next_wet = F.col("next_h") >= wet_h
    agg = nxt.groupBy("station").agg(
        F.count_if(paired).alias("pairs"),
        F.count_if(paired & wet).alias("from_wet"),
        F.count_if(paired & wet & next_wet).alias("wet_wet"),
        F.count_if(paired & ~wet).alias("from_dry"),
        F.count_if(paired & ~wet & next_wet).alias("dry_wet"),
    )
    return agg.select(
        "station",
        "pairs",
        ratio_rounded("wet_wet", "from_wet", 1, 4).alias("p_wet_wet"),
        ratio_rounded("dry_wet", "from_dry", 1, 4).alias("p_dry_wet"),
    )


def next_day_model(
    qualifying: DataFrame,
    split: dt.date,
    rain_h: int = WET_HUNDREDTHS,
    prior: float = 2.0,
) -> tuple[DataFrame, DataFrame]:
    """Learn the chance of a wet next day from the current wet and dry streak; score later days.

    Days before ``split`` train a table of (wet_streak, dry_streak) ->
    smoothed share of wet next days (``prior`` pseudo-days at the training
    base rate); days on or after ``split`` are held out.  Returns the learned
    table and one row of scores per sample ('train', 'test'): days, observed
    rate, Brier score of the model and of the base rate, skill
    (1 - model / base rate Brier), log loss and accuracy at 0.5.
    """
    rows = qualifying.select(
        "wet_streak",
        "dry_streak",
        (F.col("next_h") >= rain_h).cast("int").alias("y"),
        F.when(F.col("obs_date") < F.lit(split), F.lit("train")).otherwise(F.lit("test")).alias("sample"),
    )
    # One pass over the days: counts per (sample, wet streak, dry streak)
    # cell, at most 2 x (wet cap + 1) x (dry cap + 1) rows.  Every score is
    # a sum over days that depends on a day only through its cell and y, so
    # it is computed exactly from the cell counts (y is 0 or 1, y^2 = y).
    cells = rows.groupBy("sample", "wet_streak", "dry_streak").agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("k")
    )
    train = cells.where(F.col("sample") == "train")
    base = train.agg(safe_divide(F.sum("k"), F.sum("n")).alias("p0"))
    table = with_scalars(
        train.select("wet_streak", "dry_streak", F.col("n").alias("train_days"), F.col("k").alias("train_wet")), base
    ).withColumn("p", (F.col("train_wet") + F.lit(prior) * F.col("p0")) / (F.col("train_days") + F.lit(prior)))
    scored = with_scalars(
        cells.join(F.broadcast(table.select("wet_streak", "dry_streak", "p")), ["wet_streak", "dry_streak"], "left"), base
    ).withColumn("p", F.coalesce("p", "p0"))
    eps = F.lit(1e-12)
    p = F.least(F.greatest(F.col("p"), eps), F.lit(1.0) - eps)
    n, k = F.col("n"), F.col("k")

    def squared_error(q: Column) -> Column:
        return n * q * q - 2 * q * k + k

    scores = scored.groupBy("sample").agg(
        F.sum(n).alias("days"),
        F.sum(k).alias("_k"),
        F.sum(squared_error(F.col("p"))).alias("_se"),
        F.sum(squared_error(F.col("p0"))).alias("_se0"),
        F.sum(k * F.log(p) + (n - k) * F.log(1 - p)).alias("_ll"),
        F.sum(F.when(F.col("p") >= 0.5, k).otherwise(n - k)).alias("_hits"),
    )
    scores = scores.select(
        "sample",
        "days",
        safe_divide("_k", "days").alias("rate"),
        safe_divide("_se", "days").alias("brier"),
        safe_divide("_se0", "days").alias("base_brier"),
        (-safe_divide("_ll", "days")).alias("log_loss"),
        safe_divide("_hits", "days").alias("accuracy"),
    )
    scores = scores.withColumn("skill", 1 - F.try_divide(F.col("brier"), F.nullif(F.col("base_brier"), F.lit(0.0))))
    out = scores.select(
        "sample", "days", *[round_half_even(c, 4).alias(c) for c in ["rate", "brier", "base_brier", "skill", "log_loss", "accuracy"]]
    )
    return table.select("wet_streak", "dry_streak", "train_days", "train_wet", round_half_even("p", 4).alias("p_wet")), out
