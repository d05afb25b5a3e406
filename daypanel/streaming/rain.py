"""Station rain streams: deduplicated station-days and a streak table kept current.

Both jobs keep their state in tables partitioned by time instead of in
streaming state, so late and out-of-order days are placed correctly and a
replayed batch changes nothing.  A batch reads the years or months that it
touches and adds the rows that say something new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypanel.functions.parse import INTEGER_TEXT, parse_iso_date
from daypanel.operators import merge, rain, series
from daypanel.session import run_folder
from daypanel.sources.sinks import write_table
from daypanel.sources.tables import read_table
from daypanel.streaming.sources import run_available, stream_files, stream_table

DAY_VALUES = ["name", "inches", "flag"]
DAY_COLUMNS = ["station", "obs_date", *DAY_VALUES]
# again: the table had the station-day before; tables stored without this column have NULL.
DAY_SCHEMA = "obs_date date, name string, inches double, flag string, again boolean, station string, year int"
# Days by which a reading reaches the streak sums of other days: ten on, or one back, and the history of those.
REACH = rain.WET_CAP + 1
DAY_STATE = "station string, day int, name_null boolean, h bigint, month string, batch bigint"
CHANGE_STATE = (
    "station string, kind string, streak int, days bigint, sum_next bigint, cont bigint, "
    "first struct<day:int,named:boolean>, n_h bigint, sum_h bigint, batch bigint"
)


def _rows(spark: SparkSession, folder: str, source: str | None, max_files: int | None) -> DataFrame:
    schema = read_table(spark, folder, "station_rain").schema
    return stream_files(spark, source, schema, max_files) if source else stream_table(spark, folder, "station_rain", max_files)


def rain_daily_stream_dedup(
    spark: SparkSession,
    folder: str,
    source: str | None = None,
    workdir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Run (or resume) the stream and return one row per (station, date) over all rows seen."""
    work = workdir or run_folder(spark, "rain-days-stream")
    h = F.when(F.col("dly_sum").rlike(INTEGER_TEXT), F.col("dly_sum").try_cast("bigint"))
    typed = _rows(spark, folder, source, max_files).select(
        "station",
        parse_iso_date("obs_date").alias("obs_date"),
        "name",
        (h / F.lit(100.0)).alias("inches"),
        F.col("dly_sum_qf").alias("flag"),
    ).where(F.col("obs_date").isNotNull())
    target = f"{work}/days"

    def publish(batch: DataFrame, batch_id: int) -> None:
        append_new_days(target, batch)

    run_available(typed.writeStream.foreachBatch(publish), f"{work}/checkpoint")
    return read_days(spark, target)


def read_days(spark: SparkSession, target: str) -> DataFrame:
    """One row per (station, date) of the appended days: the largest value of each column, a non-NULL name among them.

    Only dates from the first to the last that was appended again can have
    several rows for a station, so only those are shuffled to be grouped.
    """
    stored = merge.existing(spark, target, DAY_SCHEMA)
    if stored is None:
        stored = spark.createDataFrame([], DAY_SCHEMA)
    again = stored.where(F.col("again") | F.col("again").isNull())
    first, last = again.agg(F.min("obs_date"), F.max("obs_date")).first()
    if first is None:
        return stored.select(*DAY_COLUMNS)
    repeated = F.col("obs_date").between(first, last)
    best = stored.where(repeated).groupBy("station", "obs_date").agg(*[F.max(v).alias(v) for v in DAY_VALUES])
    return stored.where(~repeated).select(*DAY_COLUMNS).unionByName(best)


def append_new_days(target: str, batch: DataFrame) -> None:
    """Append the station-days of ``batch`` that are new, or raise a value of what the table has.

    Stored files are never rewritten.  A batch adds one file to each of its
    stations, whatever years it covers, under the last year of the batch.  So
    files of years before the batch are not read.
    """
    first, last = batch.agg(F.min("obs_date"), F.max("obs_date")).first()
    if first is None:
        return
    # Folders are named after stations, and one without a name is stored like NULL.
    rows = batch.withColumn("station", F.nullif("station", F.lit(""))).withColumn("_stored", F.lit(False))
    stored = merge.existing(batch.sparkSession, target, DAY_SCHEMA)
    if stored is not None:
        near = stored.where((F.col("year") >= first.year) & F.col("obs_date").between(first, last))
        rows = rows.unionByName(near.drop("year", "again").withColumn("_stored", F.lit(True)))
    best = series.dealt_out(rows, "station", "obs_date").groupBy("station", "obs_date").agg(
        F.bool_or("_stored").alias("_stored"),
        *[F.max(v).alias(v) for v in DAY_VALUES],
        *[F.max(F.when(F.col("_stored"), F.col(v))).alias(f"_{v}") for v in DAY_VALUES],
    )
    same = F.col("_stored")
    for v in DAY_VALUES:
        same = same & F.col(v).eqNullSafe(F.col(f"_{v}"))
    # A station has at most one row for each day of its history, so one file each is no burden on a task.
    fresh = best.where(~same).select("station", F.lit(last.year).alias("year"), "obs_date", *DAY_VALUES, F.col("_stored").alias("again"))
    series.dealt_out(fresh, "station").write.mode("append").partitionBy("station", "year").parquet(target)


def rain_streaks_stream(
    spark: SparkSession,
    folder: str,
    source: str | None = None,
    workdir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Run (or resume) the stream and return the streak outcome table over all rows seen.

    A batch costs what the months around its days hold, not the history of its stations.
    """
    work = workdir or run_folder(spark, "rain-streaks-stream")
    days_path, changes_path = f"{work}/days", f"{work}/changes"

    def publish(batch: DataFrame, batch_id: int) -> None:
        add_streak_changes(batch, batch_id, days_path, changes_path)

    run_available(_rows(spark, folder, source, max_files).writeStream.foreachBatch(publish), f"{work}/checkpoint")
    result = streak_table(spark, changes_path)
    write_table(result, f"{work}/outcomes")
    return spark.read.schema(result.schema).parquet(f"{work}/outcomes")


def _by_batch(rows: DataFrame, path: str, *parts: str) -> None:
    """Write the rows of one batch; a replay of the batch replaces what it wrote before."""
    writer = rows.hint("rebalance", *parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*parts, "batch").parquet(path)


def add_streak_changes(batch: DataFrame, batch_id: int, days_path: str, changes_path: str) -> None:
    """Store the station-days of a batch and by how much they change the streak sums of their stations.

    A reading counts towards the streaks of the ten days after it, which need
    ten days before them, so the months within eleven days of the batch are
    worked out twice, without and with the batch, and the difference is
    stored.  Days that the batch leaves alone cancel out.
    """
    spark = batch.sparkSession
    new = rain.station_days(batch).where(F.col("obs_date").isNotNull())
    new = new.select("station", "day", "name_null", "h", F.date_format("obs_date", "yyyy-MM").alias("month"), F.lit(batch_id).cast("bigint").alias("batch"))
    _by_batch(new, days_path, "month")
    stored = spark.read.schema(DAY_STATE).parquet(days_path)
    own = stored.where(F.col("batch") == batch_id)
    around = F.array(*[F.date_format(F.date_from_unix_date(F.col("day") + n), "yyyy-MM") for n in (-REACH, 0, REACH)])
    # A few months for each month of the batch.
    months = [r["month"] for r in own.select(F.explode(around).alias("month")).distinct().collect()]
    known = stored.where(F.col("month").isin(months) & (F.col("batch") <= batch_id)).join(own.select("station").distinct(), "station", "left_semi")
    sides = F.when(F.col("batch") < batch_id, F.array(F.lit(-1), F.lit(1))).otherwise(F.array(F.lit(1)))
    days = known.select("station", "day", "h", F.explode(sides).alias("side")).where(F.col("h").isNotNull())
    days = series.dealt_out(days, "station", "side").groupBy("station", "side", "day").agg(F.max("h").alias("h"))
    tagged = rain.tag_streaks(rain.day_features(days, entity=["station", "side"]).where("qualifies"), ("side",))
    side = F.col("side")
    sums = tagged.groupBy("station", "kind", "streak").agg(
        F.sum(side).alias("days"), F.sum(side * F.col("next_h")).alias("sum_next"), F.sum(side * F.col("continues").cast("int")).alias("cont")
    )
    readings = days.groupBy("station").agg(F.sum(side).alias("n_h"), F.sum(side * F.col("h")).alias("sum_h"))
    # Of the earliest day, a row without a name counts.
    # Both are packed into one number, for which a task keeps one value for each station instead of sorting its rows.
    packed = F.min(F.col("day").cast("bigint") * 2 + (~F.col("name_null")).cast("int"))
    first = F.struct(F.shiftright("packed", 1).cast("int").alias("day"), (F.col("packed").bitwiseAND(1) == 1).alias("named"))
    firsts = own.groupBy("station").agg(packed.alias("packed")).select("station", first.alias("first"))
    gates = firsts.join(readings, "station", "left")
    changes = sums.unionByName(gates, allowMissingColumns=True).withColumn("batch", F.lit(batch_id).cast("bigint"))
    _by_batch(changes, changes_path)


def streak_table(spark: SparkSession, changes_path: str) -> DataFrame:
    """The streak outcomes that all stored changes add up to, for the stations that pass the gates of the streak study."""
    changes = spark.read.schema(CHANGE_STATE).parquet(changes_path)
    stations = changes.where(F.col("kind").isNull()).groupBy("station").agg(
        F.min("first").alias("first"), F.coalesce(F.sum("n_h"), F.lit(0)).alias("n_h"), F.coalesce(F.sum("sum_h"), F.lit(0)).alias("sum_h")
    )
    usable = F.coalesce(rain.station_mean("sum_h", "n_h").between(*rain.MEAN_BOUNDS), F.lit(False))
    kept = stations.where(F.col("first.named") & usable).select("station")
    totals = changes.where(F.col("kind").isNotNull()).join(kept, "station", "left_semi").groupBy("kind", "streak").agg(
        *[F.sum(c).alias(c) for c in ("days", "sum_next", "cont")]
    )
    return rain.outcome_table(totals)
