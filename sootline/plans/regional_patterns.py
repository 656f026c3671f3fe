"""How dust moves between regions and when it surges, from hourly regional levels.

Readings first collapse to exact sums and counts per region and measurement hour. What
follows works on that small table: one row per region and hour of history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.stats import pair_moment_aggs, pearson
from ..functions.times import hour_text, measured_seconds
from ..functions.values import as_decimal, comparable_mean, micro_units


def hourly_sums(readings: DataFrame, sources: dict[str, str]) -> DataFrame:
    """Per region and measurement hour (hours since the epoch): exact sum and count of each source's values."""
    hour = F.floor(measured_seconds("dataTime") / 3600).cast("long")
    values = readings.select(F.col("sidoName").alias("region"), hour.alias("hour"), *[as_decimal(c).alias(n) for n, c in sources.items()])
    aggs = [a for n in sources for a in (F.sum(n).alias(f"{n}_sum"), F.count(n).alias(f"{n}_n"))]
    return values.where("hour is not null").groupBy("region", "hour").agg(*aggs)


def dust_surge_episodes(readings: DataFrame, rise: float = 3.0) -> DataFrame:
    """Per region, runs of hours whose PM10 is at least ``rise`` times the mean of the 24 hours before.

    ``coarse`` tells whether PM2.5 stayed below that rise, as it does when coarse dust
    blows in from outside. Hours without a PM10 value don't interrupt a run.
    """
    by_hour = Window.partitionBy("region").orderBy("hour")
    day_before = by_hour.rangeBetween(-24, -1)

    def ratio(name: str) -> Column:
        total, n = F.col(f"{name}_sum"), F.col(f"{name}_n")
        before, n_before = F.sum(total).over(day_before), F.sum(n).over(day_before)
        return F.when((n > 0) & (before > 0), micro_units(total) * n_before / (micro_units(before) * n))

    rated = hourly_sums(readings, {"pm10": "pm10Value", "pm25": "pm25Value"}).select(
        "region", "hour", comparable_mean(F.col("pm10_sum"), F.col("pm10_n")).alias("level"),
        ratio("pm10").alias("pm10_ratio"), ratio("pm25").alias("pm25_ratio"),
    ).where("level is not null")
    surges = F.coalesce(F.col("pm10_ratio") >= rise, F.lit(False))
    # Hours of one run have the same number of calm hours before them.
    calm = F.sum((~surges).cast("int")).over(by_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = rated.withColumn("surges", surges).withColumn("run", calm).where("surges").groupBy("region", "run").agg(
        F.min("hour").alias("first"), F.max("hour").alias("last"), F.count("*").alias("n_hours"), F.max("level").alias("peak_pm10"),
        F.max("pm10_ratio").alias("pm10_rise"), F.max("pm25_ratio").alias("pm25_rise"),
    )
    return runs.select(
        "region", hour_text("first").alias("first_hour"), hour_text("last").alias("last_hour"), "n_hours",
        "peak_pm10", "pm10_rise", "pm25_rise", (F.col("pm25_rise") < rise).alias("coarse"),
    )


def region_lead_lag(readings: DataFrame, max_lag: int = 24) -> DataFrame:
    """For each ordered pair of regions and each lag, how PM10 in one matches PM10 in the other later.

    Hours are joined on the hour alone, so every row stands for two regional levels, never
    for two readings. Pairs that never meet are listed with no hours and no coefficient.
    """
    lags = F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_hours")
    levels = hourly_sums(readings, {"pm10": "pm10Value"}).select("region", "hour", comparable_mean(F.col("pm10_sum"), F.col("pm10_n")).alias("level"))
    levels = levels.where("level is not null")
    leading = levels.select(F.col("region").alias("from_region"), "hour", F.col("level").alias("x"), lags)
    leading = leading.withColumn("hour", F.col("hour") + F.col("lag_hours"))
    following = levels.select(F.col("region").alias("to_region"), "hour", F.col("level").alias("y"))
    keys = ["from_region", "to_region", "lag_hours"]
    matched = leading.join(following, "hour").where("from_region != to_region").groupBy(*keys).agg(*pair_moment_aggs("m", F.col("y"), F.col("x")))

    regions = readings.agg(F.collect_set("sidoName").alias("regions"))  # a country's regions: a few names
    pairs = regions.select("regions", F.explode("regions").alias("from_region")).select("from_region", F.explode("regions").alias("to_region"))
    grid = pairs.where("from_region != to_region").select("*", lags)
    return grid.join(matched.select(*keys, pearson("m").alias("r"), F.col("m__n").alias("n_hours")), keys, "left").select(
        *keys, "r", F.coalesce("n_hours", F.lit(0)).alias("n_hours")
    )
