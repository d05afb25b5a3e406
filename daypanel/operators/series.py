"""Window operators over entity-by-day series.

Every operator assumes one row per (entity, date) and uses calendar days
(``unix_date``), not row counts, so a missing day is never mistaken for the
previous one.  All windows of one series share a single partitioning by
entity, so a chain of them costs one shuffle; the Column forms let a caller
put them in one ``select`` so Spark evaluates them in one window operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_number(date_col: str | Column) -> Column:
    """Days since 1970-01-01, the ordering key for calendar windows."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.unix_date(c)


def calendar_window(entity: str | list[str], day: str = "day"):
    """Window over one series ordered by day; ``entity`` may name several partition columns."""
    keys = [entity] if isinstance(entity, str) else list(entity)
    return Window.partitionBy(*keys).orderBy(day)


def dealt_out(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt out by ``keys``, to be grouped or ordered where they arrive.

    Daily rows are so alike that a small file or shuffle block holds many
    millions of them.  Grouped as they are read, they would all sit in one
    task's memory; so would they if adaptive execution merged small blocks,
    which it doesn't do for a given number of parts.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def full_history(entity: str | list[str], day: str, before: int, after: int = 1) -> Column:
    """True when the ``before`` previous calendar days and ``after`` next days all have rows."""
    w = calendar_window(entity, day)
    back = F.lit(True) if before == 0 else (F.col(day) - F.lag(day, before).over(w)) == before
    ahead = F.lit(True) if after == 0 else (F.lead(day, after).over(w) - F.col(day)) == after
    return F.coalesce(back & ahead, F.lit(False))


def next_day_value(entity: str | list[str], day: str, value: str) -> Column:
    """The value on the next calendar day, NULL when that day has no row."""
    w = calendar_window(entity, day)
    return F.when(F.lead(day).over(w) == F.col(day) + 1, F.lead(value).over(w))


def streak(entity: str | list[str], day: str, state: Column, cap: int) -> Column:
    """Consecutive calendar days in ``state`` ending today, capped at ``cap``; 0 when not in state.

    The count looks back ``cap`` days only.  It is exact on rows whose
    previous ``cap - 1`` days all exist (see ``full_history``); elsewhere a
    missing day inside the look-back is not seen as a break.
    """
    w = calendar_window(entity, day).rangeBetween(-cap, 0)
    last_break = F.max(F.when(~state, F.col(day))).over(w)
    run = F.least(F.lit(cap), F.col(day) - F.coalesce(last_break, F.col(day) - cap))
    return F.when(state, run).otherwise(F.lit(0)).cast("int")


def with_next_day_value(df: DataFrame, entity: str, day: str, value: str, name: str) -> DataFrame:
    """The value on the next calendar day, NULL when that day has no row."""
    return df.withColumn(name, next_day_value(entity, day, value))


def with_run_ids(df: DataFrame, entity: str, day: str, state: Column, name: str = "run") -> DataFrame:
    """Number maximal runs of consecutive calendar days in ``state``.

    Rows in a run share ``run`` (the first day of the run); rows not in state
    get NULL.  A missing day ends a run.
    """
    w = calendar_window(entity, day)
    flagged = df.withColumn("_in", state)
    prev_day = F.lag(day).over(w)
    prev_in = F.lag("_in").over(w)
    starts = F.when(
        F.col("_in") & (prev_day.isNull() | (F.col(day) - prev_day != 1) | ~F.coalesce(prev_in, F.lit(False))),
        F.col(day),
    )
    out = flagged.withColumn("_start", starts).withColumn(
        name,
        F.when(F.col("_in"), F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))),
    )
    return out.drop("_in", "_start")
