"""Correlation and regression between pollutants.

Each pair of pollutants is correlated over the rows where both are present, so all
pairs come from one scan as ``regr_*`` aggregates (no row is dropped for a gap in an
unrelated column). The six-by-six matrix and its long form are built from that single
aggregate row with ``inline``; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, functions as F

from ..functions.stats import half_even, pair_moment_aggs, pearson, two_decimal_label
from ..functions.values import as_double, is_decimal
from ..operators.snapshots import collected_since
from ..schema import POLLUTANTS

NAMES = [name for name, _ in POLLUTANTS]


def _pollutant_values(df: DataFrame) -> DataFrame:
    return df.select("sidoName", *[as_double(src).alias(name) for name, src in POLLUTANTS])


def _pair_moments(df: DataFrame, pairs: list[tuple[str, str]], keys: list[str]) -> DataFrame:
    """Per key and pollutant pair: count and second moments over rows where both are present.

    Each row is unfolded into one row per complete pair before a small aggregation
    (four Welford-style aggregates), which combines map-side: the partial result per
    task is one row per key and pair, whatever the input size.
    """
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.col(a).alias("xv"), F.col(b).alias("yv"))
            for a, b in pairs
        ]
    )
    long = _pollutant_values(df).select(*keys, F.inline(cells)).where(
        F.col("xv").isNotNull() & F.col("yv").isNotNull()
    )
    return long.groupBy(*keys, "x", "y").agg(*pair_moment_aggs("m", F.col("yv"), F.col("xv")))


def _all_pairs() -> list[tuple[str, str]]:
    return list(combinations_with_replacement(NAMES, 2))


def _cells(rows: DataFrame) -> DataFrame:
    """All 36 ordered cells (x, y) with the unrounded coefficient ``raw``; undefined cells are NULL."""
    moments = _pair_moments(rows, _all_pairs(), []).select("x", "y", pearson("m").alias("raw"))
    both_ways = F.when(
        F.col("x") == F.col("y"), F.array(F.struct("x", "y", "raw"))
    ).otherwise(
        F.array(F.struct("x", "y", "raw"), F.struct(F.col("y").alias("x"), F.col("x").alias("y"), "raw"))
    )
    mirrored = moments.select(F.inline(both_ways))
    grid = F.array(*[F.struct(F.lit(a).alias("x"), F.lit(b).alias("y")) for a in NAMES for b in NAMES])
    all_cells = rows.sparkSession.range(1).select(F.inline(grid))
    return all_cells.join(mirrored, ["x", "y"], "left")


def correlation_matrix(rows: DataFrame) -> DataFrame:
    """Six rows (pollutant, so2, co, o3, no2, pm10, pm25): Pearson r rounded half to even to 3.

    Symmetric; undefined coefficients (fewer than two complete pairs or zero variance,
    the diagonal included) are NULL. An empty input gives six rows of NULL.
    """
    cells = _cells(rows)
    wide = cells.groupBy(F.col("x").alias("pollutant")).agg(
        *[F.max(F.when(F.col("y") == n, F.col("raw"))).alias(n) for n in NAMES]
    )
    return wide.select("pollutant", *[half_even(F.col(n), 3).alias(n) for n in NAMES])


def pollutant_correlation_7d(
    readings: DataFrame,
    as_of: dt.datetime | None = None,
    days: int = 7,
    offset: str = "+00:00",
) -> DataFrame:
    """Correlation matrix of six pollutants over raw rows collected in the trailing ``days``."""
    return correlation_matrix(collected_since(readings, dt.timedelta(days=days), as_of, offset))


def corr_cells(
    readings: DataFrame,
    as_of: dt.datetime | None = None,
    days: int = 7,
    offset: str = "+00:00",
) -> DataFrame:
    """Long form of the seven-day matrix: 36 labelled cells with a strong-correlation flag.

    ``r`` is rounded half to even to 3 decimals; ``strong`` is ``abs(r) > 0.5`` and
    ``label`` the two-decimal text, both from the unrounded coefficient.
    """
    rows = collected_since(readings, dt.timedelta(days=days), as_of, offset)
    return _cells(rows).select(
        "x",
        "y",
        half_even(F.col("raw"), 3).alias("r"),
        two_decimal_label(F.col("raw")).alias("label"),
        (F.abs(F.col("raw")) > 0.5).alias("strong"),
    )


def region_pollutant_correlation(readings: DataFrame) -> DataFrame:
    """Per region and pollutant pair (x before y): unrounded Pearson r and the pair count.

    Pairs with no complete row in a region are reported with ``n_pairs`` 0 and NULL r.
    """
    pairs = [(a, b) for i, a in enumerate(NAMES) for b in NAMES[i + 1:]]
    moments = _pair_moments(readings, pairs, ["sidoName"]).select(
        F.col("sidoName").alias("region"), "x", "y", pearson("m").alias("r"), F.col("m__n").alias("n_pairs")
    )
    grid = F.array(*[F.struct(F.lit(a).alias("x"), F.lit(b).alias("y")) for a, b in pairs])
    regions = readings.select(F.col("sidoName").alias("region")).distinct()
    all_cells = regions.select("region", F.inline(grid))
    return all_cells.join(moments, ["region", "x", "y"], "left").select(
        "region", "x", "y", "r", F.coalesce("n_pairs", F.lit(0)).alias("n_pairs")
    )


def pm25_pm10_fit(readings: DataFrame) -> DataFrame:
    """Per region, the least-squares line predicting PM2.5 from PM10 over complete rows.

    slope and intercept are NULL with fewer than two rows or no PM10 variance; r2 is
    also NULL when PM2.5 has no variance.
    """
    both = F.col("pm10Value").isNotNull() & F.col("pm25Value").isNotNull()
    rows = readings.where(both & is_decimal("pm10Value") & is_decimal("pm25Value")).select(
        F.col("sidoName").alias("region"),
        as_double("pm10Value").alias("x"),
        as_double("pm25Value").alias("y"),
    )
    agg = rows.groupBy("region").agg(
        *pair_moment_aggs("fit", F.col("y"), F.col("x")),
        F.regr_avgx("y", "x").alias("avg_x"),
        F.regr_avgy("y", "x").alias("avg_y"),
    )
    n, sxy, sxx, syy = (F.col(f"fit__{k}") for k in ("n", "sxy", "sxx", "syy"))
    ok = (n >= 2) & F.col("fit__varies.x") & (sxx > 0)
    slope = F.when(ok, sxy / sxx)
    return agg.select(
        "region",
        n.alias("n"),
        slope.alias("slope"),
        F.when(ok, F.col("avg_y") - slope * F.col("avg_x")).alias("intercept"),
        F.when(ok & F.col("fit__varies.y") & (syy > 0), (sxy * sxy) / (sxx * syy)).alias("r2"),
    )


def pm25_gap_fill(readings: DataFrame) -> DataFrame:
    """Readings with a PM10 value but no PM2.5 value, with PM2.5 estimated from their region's line.

    The line is :func:`pm25_pm10_fit` over the whole table; rows of a region without a
    defined line get a NULL estimate. The fit has one row per region, so the join meets
    a small side that adaptive execution broadcasts.
    """
    fit = pm25_pm10_fit(readings).select(F.col("region").alias("sidoName"), "slope", "intercept")
    gaps = readings.where(F.col("pm10Value").isNotNull() & is_decimal("pm10Value") & ~is_decimal("pm25Value")).select(
        "sidoName", "stationName", "collected_at", "pm25Value", as_double("pm10Value").alias("pm10")
    )
    return gaps.join(fit, "sidoName", "left").select(
        F.col("sidoName").alias("region"),
        F.col("stationName").alias("station"),
        "collected_at",
        F.col("pm25Value").alias("pm25_raw"),
        "pm10",
        (F.col("slope") * F.col("pm10") + F.col("intercept")).alias("pm25_estimate"),
    )
