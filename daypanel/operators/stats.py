"""Statistics as aggregates: correlations, histograms, profiles.

All of them are grouped aggregates with partial (map-side) aggregation, so
they scale with the number of groups, not the number of rows per group.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypanel.functions.numeric import round_half_even
from daypanel.operators.joins import with_scalars
from daypanel.operators.ranking import average_ranks, positions
from daypanel.session import checkpointed


def _pearson(x: Column, y: Column) -> Column:
    """Sample Pearson correlation; NULL when fewer than 2 pairs or a side is constant."""
    sx = F.stddev_samp(x)
    sy = F.stddev_samp(y)
    den = F.when((sx > 0) & (sy > 0), sx * sy)
    return F.try_divide(F.covar_samp(x, y), den)


def pearson(df: DataFrame, x: str, y: str, groups: list[str] | None = None, places: int | None = 3) -> DataFrame:
    """Per group: n complete pairs and their sample correlation (rounded half to even)."""
    groups = list(groups or [])
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    rho = _pearson(F.col(x).cast("double"), F.col(y).cast("double"))
    if places is not None:
        rho = round_half_even(rho, places)
    return pairs.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), rho.alias("rho"))


def spearman(df: DataFrame, x: str, y: str, groups: list[str] | None = None, places: int | None = 3) -> DataFrame:
    """Per group: rows, complete pairs n and Spearman rho from average ranks.

    The rows are first reduced to distinct (x, y) points with their number,
    in one pass over ``df``.  Ranks are those of the complete pairs, by the
    exact distributed ranking of ``average_ranks``; rho is the correlation of
    the ranks, each point weighted by its number.  It is NULL where a side is
    constant.
    """
    groups = list(groups or [])
    points = checkpointed(df.groupBy(*groups, x, y).agg(F.count(F.lit(1)).alias("_w")))
    pairs = points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    rx = average_ranks(pairs, x, groups, "_rx", "_w")
    ry = average_ranks(pairs, y, groups, "_ry", "_w")
    ranked = pairs.join(rx, [*groups, x]).join(ry, [*groups, y])
    w, a, b = F.col("_w"), F.col("_rx"), F.col("_ry")
    n = F.sum(w)
    # Average ranks of n rows add up to n (n + 1) / 2, ties or not.
    centre = n * ((n + 1) / 2) * ((n + 1) / 2)
    varies = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    spread = F.sqrt(F.sum(w * a * a) - centre) * F.sqrt(F.sum(w * b * b) - centre)
    rho = F.when(varies, (F.sum(w * a * b) - centre) / spread)
    if places is not None:
        rho = round_half_even(rho, places)
    by_group = ranked.groupBy(*groups).agg(n.alias("n"), rho.alias("rho"))
    rows = points.groupBy(*groups).agg(F.coalesce(F.sum("_w"), F.lit(0)).alias("rows"))
    out = rows.join(by_group, groups, "left") if groups else with_scalars(rows, by_group, "left")
    return out.select(*groups, "rows", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "rho")


def _solved(rows: list[list[Fraction]]) -> list[list[Fraction]] | None:
    """The inverse of a square matrix, or None if its rows depend on each other."""
    n = len(rows)
    m = [[*row, *[Fraction(i == j) for j in range(n)]] for i, row in enumerate(rows)]
    for i in range(n):
        pivot = next((r for r in range(i, n) if m[r][i]), None)
        if pivot is None:
            return None
        m[i], m[pivot] = m[pivot], m[i]
        m[i] = [v / m[i][i] for v in m[i]]
        for r in range(n):
            if r != i and m[r][i]:
                m[r] = [a - m[r][i] * b for a, b in zip(m[r], m[i], strict=True)]
    return [row[n:] for row in m]


def least_squares(df: DataFrame, y: str, models: dict[str, list[str]], scale: int = 4) -> DataFrame:
    """Ordinary least squares of ``y`` on the columns of each model and an intercept, over the rows complete in all of them.

    One aggregate gives all sums of products, as decimals with ``scale``
    places of each column, so that they are exact: a constant added to a column
    changes its slope not at all, and columns that depend on each other are
    seen as such.  Columns: model, term, n, coefficient, std_error; the last
    two are NULL where n doesn't exceed the number of terms or terms depend on
    each other.
    """
    columns = list(dict.fromkeys([y, *[c for terms in models.values() for c in terms]]))
    exact = df.dropna(subset=columns).select(*[F.col(c).cast(f"decimal(16,{scale})").alias(f"c{i}") for i, c in enumerate(columns)])
    exact = exact.withColumn(f"c{len(columns)}", F.lit(1).cast("decimal(1,0)"))
    place = {c: i for i, c in enumerate([*columns, "intercept"])}
    sums = exact.agg(*[F.sum(F.col(f"c{i}") * F.col(f"c{j}")).alias(f"{i},{j}") for i in place.values() for j in place.values() if i <= j]).first()

    def total(a: str, b: str) -> Fraction:
        i, j = sorted((place[a], place[b]))
        return Fraction(sums[f"{i},{j}"] or 0)

    n, out = int(total("intercept", "intercept")), []
    for model, own in models.items():
        terms = ["intercept", *own]
        inverse = _solved([[total(a, b) for b in terms] for a in terms]) if n > len(terms) else None
        if inverse is None:
            out += [(model, term, n, None, None) for term in terms]
            continue
        against = [total(t, y) for t in terms]
        found = [sum(v * b for v, b in zip(row, against, strict=True)) for row in inverse]
        spread = (total(y, y) - sum(c * b for c, b in zip(found, against, strict=True))) / (n - len(terms))
        out += [(model, t, n, float(c), float(spread * inverse[i][i]) ** 0.5) for i, (t, c) in enumerate(zip(terms, found, strict=True))]
    return df.sparkSession.createDataFrame(out, "model string, term string, n bigint, coefficient double, std_error double")


def _binned(long: DataFrame, bounds: DataFrame, bins: int) -> DataFrame:
    """Bin counts of (column, v) rows against per-column (lo, hi) bounds, every bin emitted.

    ``bounds`` has one row per column, so it is broadcast.  The bin index is
    estimated from the width, then corrected against the edges as computed,
    so a value on an edge always falls in the bin that edge opens.
    """
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    b0 = F.col("_b0")
    fixed = (
        F.when(F.col("v") < F.col("lo") + b0 * width, b0 - 1)
        .when((b0 < bins - 1) & (F.col("v") >= F.col("lo") + (b0 + 1) * width), b0 + 1)
        .otherwise(b0)
    )
    b = F.broadcast(bounds)
    tagged = long.join(b, "column").where(F.col("v").between(F.col("lo"), F.col("hi")))
    tagged = tagged.withColumn("_b0", F.least(F.floor((F.col("v") - F.col("lo")) / width).cast("int"), F.lit(bins - 1)))
    counts = tagged.select("column", fixed.alias("bin")).groupBy("column", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = bounds.select("column", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    grid = grid.select(
        "column",
        "bin",
        (F.col("lo") + F.col("bin") * width).alias("lower"),
        F.when(F.col("bin") == bins - 1, F.col("hi")).otherwise(F.col("lo") + (F.col("bin") + 1) * width).alias("upper"),
    )
    out = grid.join(counts, ["column", "bin"], "left")
    return out.select("column", "bin", "lower", "upper", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def _long(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, v) rows of the non-NULL values of the given columns, as doubles."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in columns])
    return df.select(F.inline(pairs)).where(F.col("v").isNotNull())


def histograms(df: DataFrame, columns: list[str], bins: int = 10) -> DataFrame:
    """Equal-width histograms of several columns in one pass, every bin emitted.

    Each column's range is its minimum to maximum (widened by 0.5 each way
    when constant); the last bin is closed.  Columns: column, bin, lower,
    upper, n.
    """
    long = _long(df, columns)
    mm = long.groupBy("column").agg(F.min("v").alias("mn"), F.max("v").alias("mx"))
    same = F.col("mn") == F.col("mx")
    bounds = mm.select(
        "column",
        F.when(same, F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(same, F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    )
    # A column with no values still gets its bins, with NULL edges.
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    bounds = names.join(bounds, "column", "left")
    return _binned(long, bounds, bins)


def histogram(df: DataFrame, column: str, bins: int = 10, lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Equal-width histogram of one column: bin, lower, upper, n.

    Without bounds, as ``histograms``.  With bounds, values outside [lo, hi]
    are ignored and the bins split [lo, hi].
    """
    if lo is None or hi is None:
        return histograms(df, [column], bins).drop("column")
    bounds = df.sparkSession.createDataFrame([(column, float(lo), float(hi))], "column string, lo double, hi double")
    return _binned(_long(df, [column]), bounds, bins).drop("column")


def scatter_points(df: DataFrame, x: str, y: str) -> DataFrame:
    """Distinct complete (x, y) points and their multiplicity."""
    return (
        df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
        .groupBy(F.col(x).alias("x"), F.col(y).alias("y"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def numeric_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: n, mean, sample sd, min, interpolated quartiles, max over non-NULL values.

    ``df`` is read once and reduced to distinct values with their number.
    Quartiles come from the distributed positions of those values, so no task
    holds all values of a column.
    """
    counts = _long(df, columns).groupBy("column", "v").agg(F.count(F.lit(1)).alias("_n"))
    placed = positions(counts, "v", "_n", ["column"], "_before", "_total")
    v, n = F.col("v"), F.col("_n")
    means = placed.groupBy("column").agg((F.sum(v * n) / F.sum(n)).alias("mean"))

    def at(place: Column) -> Column:
        """The value at a 0-based place of the ascending order."""
        return F.max(F.when((F.col("_before") <= place) & (place < F.col("_before") + n), v))

    def quantile(share: float) -> Column:
        place = (F.col("_total") - 1) * F.lit(share)
        low, high = at(F.floor(place)), at(F.ceil(place))
        part = F.max(place - F.floor(place))
        return F.when(low == high, low).otherwise((1 - part) * low + part * high)

    # One row per column, so the means are broadcast.
    stats = placed.join(F.broadcast(means), "column").groupBy("column").agg(
        F.sum(n).alias("n"),
        F.max("mean").alias("mean"),
        F.sqrt(F.try_divide(F.sum(n * (v - F.col("mean")) * (v - F.col("mean"))), F.sum(n) - 1)).alias("sd"),
        F.min(v).alias("min"),
        quantile(0.25).alias("q25"),
        quantile(0.5).alias("q50"),
        quantile(0.75).alias("q75"),
        F.max(v).alias("max"),
    )
    # A column without values still gets its row.
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    out = names.join(stats, "column", "left")
    return out.select("column", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean", "sd", "min", "q25", "q50", "q75", "max")
