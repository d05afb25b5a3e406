"""Stream jobs fed in several files, stopped and resumed, equal the batch jobs.

The tests split the smallest stored tables into files (later files holding
earlier days, so rows arrive out of order), run each stream on the first
files, add the rest and run again with the same work folder.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_spark
from conftest import duck_for
from daypanel.operators import rain as rain_ops
from daypanel.plans import cases, rain, vaccine
from daypanel.streaming import cases as case_streams
from daypanel.streaming import counties as county_streams
from daypanel.streaming import rain as rain_streams
from daypanel.streaming import vaccine as vaccine_streams


def split_into_files(spark, df, order_col, parts, folder):
    """Write ``df`` as ``parts`` Parquet files, newest rows first, and return their paths."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(F.desc(order_col))))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part-{i}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def land(paths, upto, landing):
    """Move the first ``upto`` staged files into the landing folder (links, so nothing is copied)."""
    os.makedirs(landing, exist_ok=True)
    for p in paths[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = os.path.join(landing, f"{os.path.basename(p)}-{f}")
                if not os.path.exists(target):
                    os.link(os.path.join(p, f), target)


@pytest.fixture
def staged(spark, small_dir, tmp_path):
    def stage(name, order_col, parts=4):
        df = spark.read.parquet(f"{small_dir}/{name}.parquet")
        paths = split_into_files(spark, df, order_col, parts, str(tmp_path / f"{name}-parts"))
        return paths, str(tmp_path / f"{name}-landing")

    return stage


def same(a, b):
    return sorted(rows_of_spark(a), key=repr) == sorted(rows_of_spark(b), key=repr)


def test_case_coverage_stream_resumes(spark, small_dir, staged, tmp_path):
    paths, landing = staged("case_line_list", "case_id")
    work = str(tmp_path / "work")
    land(paths, 2, landing)
    case_streams.case_coverage_stream(spark, small_dir, source=landing, workdir=work, max_files=1)
    land(paths, 4, landing)
    got = case_streams.case_coverage_stream(spark, small_dir, source=landing, workdir=work, max_files=1)
    assert same(got, cases.coverage_audit(spark, small_dir))


def test_rain_streams_handle_late_days(spark, small_dir, staged, tmp_path):
    paths, landing = staged("station_rain", "obs_date", parts=3)
    land(paths, 1, landing)
    dedup_work, streak_work = str(tmp_path / "dedup"), str(tmp_path / "streaks")
    rain_streams.rain_daily_stream_dedup(spark, small_dir, source=landing, workdir=dedup_work, max_files=1)
    rain_streams.rain_streaks_stream(spark, small_dir, source=landing, workdir=streak_work, max_files=1)
    land(paths, 3, landing)
    days = rain_streams.rain_daily_stream_dedup(spark, small_dir, source=landing, workdir=dedup_work, max_files=1)
    streaks = rain_streams.rain_streaks_stream(spark, small_dir, source=landing, workdir=streak_work, max_files=1)
    assert same(days, rain.load_station_rain(spark, small_dir))
    raw = spark.read.parquet(f"{small_dir}/station_rain.parquet")
    assert same(streaks, rain_ops.streak_outcomes(rain_ops.qualifying_days(raw)))


def test_a_day_of_readings_leaves_stored_files_alone(spark, tmp_path):
    # Made-up readings: two stations over two years, then one day of which one row supplies a missing name.
    schema = "station string, obs_date date, name string, inches double, flag string"
    target = str(tmp_path / "days")

    def files():
        found = [os.path.join(d, f) for d, _, names in os.walk(target) for f in names if f.endswith(".parquet")]
        return {os.path.relpath(f, target): os.stat(f).st_mtime_ns for f in found}

    def day(year, n):
        return dt.date(year, 3, n)

    first = [("007", day(y, n), None, 0.1 * n, None) for y in (2001, 2002) for n in (1, 2, 3)] + [("8", day(2001, 1), "Eight", None, "P")]
    rain_streams.append_new_days(target, spark.createDataFrame(first, schema))
    before = files()
    late = spark.createDataFrame([("007", day(2002, 3), "Seven", 0.3, None), ("8", day(2002, 3), "Eight", 0.0, None), first[0]], schema)
    for _ in range(2):
        rain_streams.append_new_days(target, late)
        after = files()
        assert before.items() <= after.items()
        assert sorted(os.path.dirname(f) for f in after.keys() - before.keys()) == ["station=007/year=2002", "station=8/year=2002"]
    got = {(r["station"], r["obs_date"]): (r["name"], r["inches"], r["flag"]) for r in rain_streams.read_days(spark, target).collect()}
    assert len(got) == 8
    assert got["007", day(2002, 3)][0] == "Seven" and got["007", day(2001, 1)] == (None, 0.1, None) and got["8", day(2001, 1)] == ("Eight", None, "P")


def test_a_long_history_takes_one_file_for_each_station(spark, tmp_path):
    # Made-up readings: three stations over thirty years, then an early day that comes late.
    target = str(tmp_path / "days")
    schema = "station string, obs_date date, name string, inches double, flag string"
    rows = [(s, dt.date(y, 5, 1), "n", 0.1, None) for s in "abc" for y in range(1990, 2020)]
    late = [("a", dt.date(1991, 5, 2), "n", 0.2, None), rows[0]]
    for batch, files in ((rows, 3), (late, 4), (late, 4)):
        rain_streams.append_new_days(target, spark.createDataFrame(batch, schema))
        assert sum(f.endswith(".parquet") for _, _, names in os.walk(target) for f in names) == files
    assert sorted(map(tuple, rain_streams.read_days(spark, target).collect())) == sorted([*rows, late[0]])


def test_only_dates_with_repeats_are_shuffled_to_be_read(spark, tmp_path):
    # Made-up readings, among them stations without a key or a name.
    schema = "station string, obs_date date, name string, inches double, flag string"
    day = lambda n: dt.date(2001, 3, n)
    rows = [(s, day(n), None, 0.1, None) for s in ("a", "b") for n in (1, 2, 3)] + [(None, day(1), "x", 0.2, None), ("", day(1), "y", 0.1, None)]
    target = str(tmp_path / "days")
    rain_streams.append_new_days(target, spark.createDataFrame(rows * 2, schema))
    days = rain_streams.read_days(spark, target)
    assert "Exchange" not in days._jdf.queryExecution().executedPlan().toString()
    once = {**{(s, day(n)): (None, 0.1, None) for s in ("a", "b") for n in (1, 2, 3)}, (None, day(1)): ("y", 0.2, None)}
    rows_of = lambda df: sorted(((tuple(r[:2]), tuple(r[2:])) for r in df.collect()), key=str)
    assert rows_of(days) == sorted(once.items(), key=str)
    rain_streams.append_new_days(target, spark.createDataFrame([("a", day(2), "A", 0.0, "Q"), ("c", day(9), None, None, None)], schema))
    once |= {("a", day(2)): ("A", 0.1, "Q"), ("c", day(9)): (None, None, None)}
    assert rows_of(rain_streams.read_days(spark, target)) == sorted(once.items(), key=str)
    # A table stored without the mark of repeats is grouped whole.
    old = str(tmp_path / "old")
    spark.read.schema(rain_streams.DAY_SCHEMA).parquet(target).drop("again").write.partitionBy("station", "year").parquet(old)
    assert rows_of(rain_streams.read_days(spark, old)) == sorted(once.items(), key=str)
    assert rain_streams.read_days(spark, str(tmp_path / "none")).isEmpty()


def test_a_day_of_readings_reads_only_the_months_around_it(spark, tmp_path):
    # Made-up readings of two stations over half a year, then a late one that breaks a dry spell and a repeat.
    schema = "station string, name string, obs_date string, dly_sum string, dly_sum_qf string"
    start = dt.date(2001, 1, 1)
    rows = [(s, "n", str(start + dt.timedelta(i)), str(i * 31 % 97 if s == "a" else 2), None) for s in ("a", "b") for i in range(180) if i != 150]
    late = [("b", "n", str(start + dt.timedelta(150)), "70", None), rows[0], ("c", None, "2001-05-31", "1", None)]
    days, changes = str(tmp_path / "days"), str(tmp_path / "changes")
    rain_streams.add_streak_changes(spark.createDataFrame(rows, schema), 0, days, changes)
    # A file that can't be read shows that the batch leaves its month alone.
    with open(os.path.join(days, "month=2001-03", "batch=0", "broken.parquet"), "w") as broken:
        broken.write("not a table")
    for _ in range(2):  # a replay changes nothing
        rain_streams.add_streak_changes(spark.createDataFrame([late[0], late[2]], schema), 1, days, changes)
        both = spark.createDataFrame(rows + late, schema)
        assert same(rain_streams.streak_table(spark, changes), rain_ops.streak_outcomes(rain_ops.qualifying_days(both)))


def test_county_latest_stream_counts_each_row_once(spark, small_dir, staged, tmp_path):
    paths, landing = staged("county_counts", "obs_date")
    work = str(tmp_path / "work")
    land(paths, 3, landing)
    county_streams.county_latest_stream(spark, small_dir, source=landing, workdir=work, max_files=2)
    # Running again with no new files changes nothing.
    county_streams.county_latest_stream(spark, small_dir, source=landing, workdir=work, max_files=2)
    land(paths, 4, landing)
    got = county_streams.county_latest_stream(spark, small_dir, source=landing, workdir=work, max_files=2)
    assert_same_rows(got, duck_for(small_dir), county_streams.COUNTY_LATEST_STREAM_SQL)


def test_panel_incremental_equals_batch_panel(spark, small_dir, staged, tmp_path):
    c_paths, c_landing = staged("county_counts", "obs_date", parts=3)
    v_paths, v_landing = staged("vaccinations", "report_date", parts=3)
    work = str(tmp_path / "work")
    land(c_paths, 1, c_landing)
    land(v_paths, 2, v_landing)
    vaccine_streams.vaccination_panel_incremental(spark, small_dir, c_landing, v_landing, work, max_files=1)
    land(c_paths, 3, c_landing)
    land(v_paths, 3, v_landing)
    got = vaccine_streams.vaccination_panel_incremental(spark, small_dir, c_landing, v_landing, work, max_files=1)
    assert same(got, vaccine.build_panel(spark, small_dir).select(*got.columns))
