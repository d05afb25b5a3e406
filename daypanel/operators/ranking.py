"""Exact global positions and average ranks without a single-task window.

A window ordered over a whole table runs in one task.  Here the rows are
range-partitioned on the ordering key (Spark samples the boundaries), each
range is ranked in its own window partition, and the running totals of
earlier ranges are added from a table with one row per (group, range).  The
tagged rows are checkpointed so the range of every row is fixed before the
two passes read it.  The result is exact whatever the boundaries are; the
sample only balances work.

The tables that are ranked hold each value once, with its multiplicity, so a
value that holds a large share of the rows is one row in the ranking and
never a hot partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daypanel.session import checkpointed


def positions(
    values: DataFrame,
    key: str,
    weight: str,
    groups: list[str] | None = None,
    name: str = "before",
    total: str | None = None,
) -> DataFrame:
    """Add ``name``: the total weight of rows in the same group with a smaller key.

    ``values`` must hold each (groups, key) once; ``weight`` is its multiplicity.
    ``total`` names a further column for the total weight of the group.
    """
    groups = list(groups or [])
    ranges = values.repartitionByRange(*groups, key).withColumn("_range", F.spark_partition_id())
    tagged = checkpointed(ranges)
    totals = tagged.groupBy(*groups, "_range").agg(F.sum(weight).alias("_tot"))
    group = Window.partitionBy(*groups)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups,
        "_range",
        F.coalesce(F.sum("_tot").over(earlier), F.lit(0)).alias("_off"),
        *([F.sum("_tot").over(group).alias(total)] if total else []),
    )
    within = Window.partitionBy(*groups, "_range").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    ranked = tagged.withColumn("_in", F.coalesce(F.sum(weight).over(within), F.lit(0)))
    out = ranked.join(offsets, [*groups, "_range"], "inner")
    return out.withColumn(name, (F.col("_off") + F.col("_in")).cast("bigint")).drop("_range", "_off", "_in")


def average_ranks(
    df: DataFrame, value: str, groups: list[str] | None = None, name: str = "rank", weight: str | None = None
) -> DataFrame:
    """Distinct (groups, value) with the average rank (1-based) that ties share.

    A row counts once, or ``weight`` times.  NULL values are not ranked.
    Output columns: groups..., value, ``name``.
    """
    groups = list(groups or [])
    size = F.sum(weight) if weight else F.count(F.lit(1))
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(size.alias("_n"))
    pos = positions(counts, value, "_n", groups, "_before")
    avg = F.col("_before") + (F.col("_n") + F.lit(1)) / F.lit(2.0)
    return pos.select(*groups, value, avg.alias(name))


def row_positions(df: DataFrame, key: str, name: str = "position") -> DataFrame:
    """0-based position of each distinct key in ascending order."""
    keys = df.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_one", F.lit(1))
    return positions(keys, key, "_one", None, name).drop("_one")


def tiers(
    values: DataFrame, value: str, weight: str, count: int, groups: list[str] | None = None, name: str = "tier"
) -> DataFrame:
    """Add ``name``: the tier of each value among the rows of its group, 1 to ``count``.

    ``values`` holds each (groups, value) once, without NULL values, and
    ``weight`` says how many rows have it.  tier = 1 + count * (rows of the
    group with a smaller value) div (rows of the group), so equal values
    share a tier and tiers hold about equal numbers of rows.
    """
    before = positions(values, value, weight, groups, "_before", "_total")
    tier = F.floor((F.lit(count) * F.col("_before")).cast("bigint") / F.col("_total")) + 1
    return before.withColumn(name, tier.cast("int")).drop("_before", "_total")
