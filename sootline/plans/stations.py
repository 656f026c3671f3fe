"""Station-level reports: rankings, coverage, latest readings, grade changes, offline runs.

A station is a (sidoName, stationName) pair compared exactly as stored, so a name with
a trailing space is another station. Per-station sequences (transitions, runs, rolling
means) first collapse to one row per station and poll, then use a window partitioned
by station; a window partition holds one station's polls, never all of its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.times import stamp_number, stamp_seconds, stamp_text
from ..functions.values import as_decimal, comparable_mean, exact_mean, is_decimal, is_grade, ordered_mean, rounded_mean_aggs
from ..schema import READING_COLUMNS


def _station():
    return [F.col("sidoName").alias("region"), F.col("stationName").alias("station")]


def station_rank_in_region(readings: DataFrame) -> DataFrame:
    """Stations ranked within their region by all-time mean PM2.5 (ties share a rank)."""
    means = readings.groupBy(*_station()).agg(*rounded_mean_aggs("pm25", "pm25Value"))
    means = means.select(
        "region", "station",
        ordered_mean("pm25").alias("exact_mean"),
        exact_mean("pm25").alias("mean_pm25"),
        F.col("pm25__n").alias("n_pm25"),
    )
    rank = F.rank().over(Window.partitionBy("region").orderBy(F.col("exact_mean").desc_nulls_last()))
    return means.select(
        "region",
        "station",
        "mean_pm25",
        "n_pm25",
        F.when(F.col("exact_mean").isNotNull(), rank).cast("int").alias("region_rank"),
    )


def station_coverage(readings: DataFrame) -> DataFrame:
    """Per station: first and last stamp, rows, polls, numeric PM counts and offline rows."""
    # Stamps count as numbers, so that no step has to sort the polls; text that is no stamp stays as it is.
    counts = {
        "n_rows": F.lit(True), "n_pm10": is_decimal("pm10Value"), "n_pm25": is_decimal("pm25Value"), "n_offline": F.col("dataTime").isNull(),
    }
    stamped = readings.where(F.col("collected_at").isNotNull()).withColumn("stamp", stamp_number())
    polls = stamped.groupBy(*_station(), "stamp", F.when(F.col("stamp").isNull(), F.col("collected_at")).alias("other")).agg(
        *[F.count_if(condition).alias(name) for name, condition in counts.items()]
    )
    sums = [F.sum(name).alias(name) for name in counts]
    parts = polls.groupBy("region", "station", "other").agg(
        F.min("stamp").alias("first"), F.max("stamp").alias("last"), F.count(F.lit(1)).alias("n_polls"), *sums
    )
    return parts.groupBy("region", "station").agg(
        F.min(F.coalesce("other", stamp_text("first"))).alias("first_seen"),
        F.max(F.coalesce("other", stamp_text("last"))).alias("last_seen"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_polls").alias("n_polls"),
        *sums[1:],
    )


STATION_KEY = ["sidoName", "stationName"]


def latest_per_station(readings: DataFrame) -> DataFrame:
    """Each station's own most recent row: greatest stamp, then greatest remaining columns.

    Takes one pass, so it works on a stream too. Rows are compared as structs, stamp first,
    then the other columns in table order; NULL compares lowest.
    """
    rest = [c for c in READING_COLUMNS if c not in STATION_KEY and c != "collected_at"]
    best = readings.where(F.col("collected_at").isNotNull()).groupBy(*STATION_KEY).agg(F.max(F.struct("collected_at", *rest)).alias("best"))
    return best.select(*[F.col(c) if c in STATION_KEY else F.col(f"best.{c}").alias(c) for c in READING_COLUMNS])


# Into how many groups stations fall when old rows are dropped; bounds what each task must know.
STATION_GROUPS = 1 << 17


def station_latest_reading(readings: DataFrame) -> DataFrame:
    """Each station's own latest reading, all 29 columns unchanged.

    Whole rows are compared only where they can be the latest: a small table says since when,
    for each group of stations, so the others are dropped as they are read.
    """
    group = F.pmod(F.xxhash64(*STATION_KEY), F.lit(STATION_GROUPS))
    stamped = readings.where(F.col("collected_at").isNotNull()).withColumn("stamp", stamp_number())
    other = F.when(F.col("stamp").isNull(), F.col("collected_at"))
    stamps = stamped.groupBy(*STATION_KEY, other.alias("other")).agg(F.max("stamp").alias("stamp"))
    latest = stamps.groupBy(*STATION_KEY).agg(F.max(F.coalesce("other", stamp_text("stamp"))).alias("latest_at"))
    since = latest.groupBy(group.alias("station_group")).agg(F.min("latest_at").alias("since"))
    recent = readings.join(F.broadcast(since), (group == F.col("station_group")) & (F.col("collected_at") >= F.col("since")))
    return latest_per_station(recent)


def _polls(readings: DataFrame, *aggs) -> DataFrame:
    return readings.where(F.col("collected_at").isNotNull()).groupBy(*_station(), "collected_at").agg(*aggs)


def grade_transitions(readings: DataFrame) -> DataFrame:
    """Each change of a station's index grade between its consecutive polls (NULL is a value)."""
    grades = readings.select("sidoName", "stationName", "collected_at", "khaiGrade").distinct()
    polls = _polls(grades, F.max("khaiGrade").alias("grade"))
    w = Window.partitionBy("region", "station").orderBy("collected_at")
    seq = polls.select(
        "region", "station",
        F.lag("collected_at").over(w).alias("from_at"),
        F.col("collected_at").alias("to_at"),
        F.lag("grade").over(w).alias("from_grade"),
        F.col("grade").alias("to_grade"),
    )
    return seq.where(F.col("from_at").isNotNull() & ~F.col("from_grade").eqNullSafe(F.col("to_grade")))


def station_offline_runs(readings: DataFrame) -> DataFrame:
    """Per station, maximal runs of consecutive polls where every row had no measurement time."""
    polls = _polls(readings, (F.count("dataTime") == 0).alias("offline"))
    w = Window.partitionBy("region", "station").orderBy("collected_at")
    starts = polls.select(
        "region", "station", "collected_at", "offline",
        (F.col("offline") & ~F.coalesce(F.lag("offline").over(w), F.lit(False))).cast("int").alias("start"),
    )
    runs = starts.select(
        "*", F.sum("start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("run")
    )
    return (
        runs.where("offline")
        .groupBy("region", "station", "run")
        .agg(
            F.min("collected_at").alias("first_at"),
            F.max("collected_at").alias("last_at"),
            F.count(F.lit(1)).alias("n_polls"),
        )
        .drop("run")
    )


def station_bad_air_hours(readings: DataFrame) -> DataFrame:
    """Per station: rows, graded rows, bad and very bad rows, and the bad share of graded rows."""
    g = F.col("khaiGrade")
    counts = readings.groupBy(*_station()).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(is_grade(g), F.lit(1))).alias("n_graded"),
        F.count(F.when(g == "3", F.lit(1))).alias("n_bad"),
        F.count(F.when(g == "4", F.lit(1))).alias("n_very_bad"),
    )
    return counts.withColumn(
        "bad_share",
        F.when(F.col("n_graded") > 0, (F.col("n_bad") + F.col("n_very_bad")) / F.col("n_graded")),
    )


def station_rolling_24h(readings: DataFrame) -> DataFrame:
    """Per station and poll t, unrounded PM means over the station's rows in (t - 24h, t].

    Rows first collapse to exact sums and counts per station and stamp; a range window
    over the stamp's seconds then adds up the trailing day. Stamps travel as numbers,
    which take less of a task's memory than their text.
    """
    pm10, pm25 = as_decimal("pm10Value"), as_decimal("pm25Value")
    polls = (
        readings.where(stamp_seconds("collected_at").isNotNull())
        .groupBy(*_station(), stamp_number().alias("stamp"))
        .agg(
            F.sum(pm10).alias("s10"), F.count(pm10).alias("n10"),
            F.sum(pm25).alias("s25"), F.count(pm25).alias("n25"),
        )
        .withColumn("t", stamp_seconds(stamp_text("stamp")))
    )
    w = Window.partitionBy("region", "station").orderBy("t").rangeBetween(-(24 * 3600 - 1), 0)
    rolled = polls.select(
        "region", "station", "stamp",
        F.sum("s10").over(w).alias("s10"), F.sum("n10").over(w).alias("n_pm10"),
        F.sum("s25").over(w).alias("s25"), F.sum("n25").over(w).alias("n_pm25"),
    )
    return rolled.select(
        "region", "station", stamp_text("stamp").alias("collected_at"),
        F.when(F.col("n_pm10") > 0, F.col("s10").cast("double") / F.col("n_pm10")).alias("mean_pm10"),
        F.when(F.col("n_pm25") > 0, F.col("s25").cast("double") / F.col("n_pm25")).alias("mean_pm25"),
        F.col("n_pm10").cast("bigint"),
        F.col("n_pm25").cast("bigint"),
    )


def station_region_bias(readings: DataFrame) -> DataFrame:
    """How far each station's PM2.5 lies from its region's median, poll by poll.

    A station that is nearly always above or below may have a badly calibrated sensor.
    Polls at which no other station of the region has a value are left out.
    """
    value = as_decimal("pm25Value")
    polls = _polls(readings.where(is_decimal("pm25Value")), F.sum(value).alias("total"), F.count(value).alias("n"))
    values = polls.select("region", "station", "collected_at", comparable_mean(F.col("total"), F.col("n")).alias("value"))
    together = Window.partitionBy("region", "collected_at")
    compared = values.select(
        "region", "station", (F.col("value") - F.median("value").over(together)).alias("diff"), F.count("*").over(together).alias("n_stations")
    )
    return compared.where("n_stations > 1").groupBy("region", "station").agg(
        F.count("*").alias("n_polls"), F.median("diff").alias("median_diff"),
        F.avg((F.col("diff") > 0).cast("int")).alias("share_above"), F.avg((F.col("diff") < 0).cast("int")).alias("share_below"),
    )


# Limits for a daily exceedance report, in µg/m³.
PM25_LIMIT = 35
PM10_LIMIT = 80


def station_exceedance_hours(readings: DataFrame, pm25_limit: float = PM25_LIMIT, pm10_limit: float = PM10_LIMIT) -> DataFrame:
    """Per station and local collection day: readings above the PM2.5 and PM10 limits.

    Counts are of readings (repeats included) whose value is present and strictly above
    the limit, next to the number of readings with a present value.
    """
    from ..functions.times import local_day
    from ..functions.values import as_double

    pm25, pm10 = as_double("pm25Value"), as_double("pm10Value")
    return (
        readings.where(F.col("collected_at").isNotNull())
        .groupBy(*_station(), local_day().alias("day"))
        .agg(
            F.count(pm25).alias("n_pm25"),
            F.count(F.when(pm25 > pm25_limit, F.lit(1))).alias("n_pm25_over"),
            F.count(pm10).alias("n_pm10"),
            F.count(F.when(pm10 > pm10_limit, F.lit(1))).alias("n_pm10_over"),
        )
    )
