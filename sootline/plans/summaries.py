"""Summaries per snapshot, per day and per hour of day.

All are single aggregations: exact sums and counts are combined map-side, so a hot
region (one tenth or more of all rows) costs no more than any other group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.times import LOCAL_OFFSET, local_day, measure_time, stamp_instant, stamp_time
from ..functions.values import GRADES, grade_label, is_grade, numeric_max
from ..operators.means import SEVEN_MEANS, grouped_means




def _stamped(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("collected_at").isNotNull())


def region_snapshot_averages(readings: DataFrame) -> DataFrame:
    """Seven means and the row count per region and poll snapshot, over all history."""
    return grouped_means(
        _stamped(readings).withColumnRenamed("sidoName", "region"),
        ["region", "collected_at"],
        SEVEN_MEANS,
        [F.count(F.lit(1)).alias("n_rows")],
    )


def national_snapshot_averages(readings: DataFrame) -> DataFrame:
    """Nationwide seven means, row count and region count per poll snapshot."""
    return grouped_means(
        _stamped(readings),
        ["collected_at"],
        SEVEN_MEANS,
        [F.count(F.lit(1)).alias("n_rows"), F.countDistinct("sidoName").alias("n_regions")],
    )


def region_daily_summary(readings: DataFrame) -> DataFrame:
    """Per region and local collection day: seven means, PM2.5 peak, rows and polls."""
    rows = _stamped(readings).select(
        F.col("sidoName").alias("region"), local_day().alias("day"), "collected_at",
        *[F.col(src) for _, src, _ in SEVEN_MEANS],
    )
    return grouped_means(
        rows,
        ["region", "day"],
        SEVEN_MEANS,
        [
            numeric_max("pm25Value").alias("max_pm25"),
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("collected_at").alias("n_polls"),
        ],
    )


def station_daily_summary(readings: DataFrame) -> DataFrame:
    """Per station and local collection day: PM10 and PM2.5 means and maxima, and rows."""
    rows = _stamped(readings).select(
        F.col("sidoName").alias("region"), F.col("stationName").alias("station"),
        local_day().alias("day"), "pm10Value", "pm25Value",
    )
    return grouped_means(
        rows,
        ["region", "station", "day"],
        [("avg_pm10", "pm10Value", 2), ("avg_pm25", "pm25Value", 2)],
        [
            numeric_max("pm10Value").alias("max_pm10"),
            numeric_max("pm25Value").alias("max_pm25"),
            F.count(F.lit(1)).alias("n_rows"),
        ],
    )


def region_hour_of_day_profile(readings: DataFrame) -> DataFrame:
    """Diurnal profile per region and measurement hour of day (0-23); '24:00' is dropped."""
    rows = readings.where(measure_time("dataTime").isNotNull()).select(
        F.col("sidoName").alias("region"),
        F.substring("dataTime", 12, 2).cast("int").alias("hour_of_day"),
        "pm10Value", "pm25Value", "o3Value",
    )
    return grouped_means(
        rows,
        ["region", "hour_of_day"],
        [("avg_pm10", "pm10Value", 2), ("avg_pm25", "pm25Value", 2), ("avg_o3", "o3Value", 4)],
        [F.count(F.lit(1)).alias("n_rows")],
    )


def region_grade_share_daily(readings: DataFrame) -> DataFrame:
    """Per region and local day, the share of graded rows in each index grade."""
    g = F.col("khaiGrade")
    counts = _stamped(readings).groupBy(F.col("sidoName").alias("region"), local_day().alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(is_grade(g), F.lit(1))).alias("n_graded"),
        *[F.count(F.when(g == grade, F.lit(1))).alias(f"n_{grade}") for grade in GRADES],
    )
    graded = F.col("n_graded")
    return counts.select(
        "region", "day", "n_rows", "n_graded",
        *[F.when(graded > 0, F.col(f"n_{grade}") / graded).alias(f"share_{grade}") for grade in GRADES],
    )


def grade_history(readings: DataFrame) -> DataFrame:
    """Rows per poll, region and raw index grade over all history, with the grade's label."""
    counts = _stamped(readings).groupBy(
        "collected_at", F.col("sidoName").alias("region"), F.col("khaiGrade").alias("khai_grade")
    ).agg(F.count(F.lit(1)).alias("n_stations"))
    return counts.select(
        "collected_at", "region", "khai_grade", grade_label("khai_grade").alias("grade_label"), "n_stations"
    )


def snapshot_catalog(readings: DataFrame) -> DataFrame:
    """One row per valid poll stamp: its instant, local day and hour, and its counts."""
    rows = readings.where(stamp_time("collected_at").isNotNull())
    counts = rows.groupBy("collected_at").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("stationName").alias("n_stations"),
        F.countDistinct("sidoName").alias("n_regions"),
        F.count(F.when(F.col("dataTime").isNull(), F.lit(1))).alias("n_offline"),
    )
    return counts.select(
        "collected_at",
        stamp_instant("collected_at", LOCAL_OFFSET).alias("collected_utc"),
        local_day().alias("local_day"),
        F.substring("collected_at", 12, 2).cast("int").alias("local_hour"),
        "n_rows", "n_stations", "n_regions", "n_offline",
    )


def collection_gaps(readings: DataFrame) -> DataFrame:
    """Local hours, from the first to the last poll, with no poll or more than one.

    Polls are counted per hour in one aggregation; the full hour range is generated by
    ``range`` from the first and last hour (its size grows with the time span, not with
    rows) and left-joined to the counts.
    """
    polls = (
        readings.where(stamp_time("collected_at").isNotNull())
        .select(F.concat(F.substring("collected_at", 1, 13), F.lit(":00")).alias("hour"), "collected_at")
        .groupBy("hour")
        .agg(F.countDistinct("collected_at").alias("n_polls"))
    )
    span = polls.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi")).first()
    if span is None or span["lo"] is None:
        return polls.where(F.lit(False)).select("hour", F.col("n_polls").cast("bigint"))
    lo = dt.datetime.strptime(span["lo"], "%Y-%m-%d %H:%M")
    n_hours = int((dt.datetime.strptime(span["hi"], "%Y-%m-%d %H:%M") - lo).total_seconds() // 3600) + 1
    # The hour grid is generated by Spark across tasks, one row per hour of the span.
    start = F.to_timestamp_ntz(F.lit(span["lo"]), F.lit("yyyy-MM-dd HH:mm"))
    hours = readings.sparkSession.range(n_hours).select(
        F.date_format(start + F.make_dt_interval(hours=F.col("id").cast("int")), "yyyy-MM-dd HH:00").alias("hour")
    )
    return (
        hours.join(polls, "hour", "left")
        .select("hour", F.coalesce("n_polls", F.lit(0)).cast("bigint").alias("n_polls"))
        .where(F.col("n_polls") != 1)
    )


def region_grade_streaks(readings: DataFrame, bad_from: int = 3) -> DataFrame:
    """Per region, the longest run of consecutive polls whose median index grade is bad or worse.

    A poll's median is over the region's graded rows ('1' to '4') at that stamp; polls
    without a graded row break no run and are skipped. Runs are found with one window
    per region over its polls (gaps and islands); the longest run is kept, the earliest
    on ties. Regions that never had such a poll report a run of 0.
    """
    graded = readings.where(F.col("collected_at").isNotNull() & is_grade("khaiGrade"))
    polls = graded.groupBy(F.col("sidoName").alias("region"), "collected_at").agg(
        F.median(F.col("khaiGrade").cast("int")).alias("median_grade")
    )
    w = Window.partitionBy("region").orderBy("collected_at")
    bad = F.col("median_grade") >= bad_from
    marked = polls.select(
        "region", "collected_at", bad.alias("bad"),
        (bad & ~F.coalesce(F.lag(bad).over(w), F.lit(False))).cast("int").alias("start"),
    )
    runs = marked.select(
        "*", F.sum("start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("run")
    )
    lengths = runs.where("bad").groupBy("region", "run").agg(
        F.count(F.lit(1)).alias("n_polls"), F.min("collected_at").alias("first_at"), F.max("collected_at").alias("last_at")
    )
    pick = Window.partitionBy("region").orderBy(F.col("n_polls").desc(), F.col("first_at").asc())
    best = lengths.withColumn("rank", F.row_number().over(pick)).where(F.col("rank") == 1)
    regions = polls.select("region").distinct()
    return regions.join(best, "region", "left").select(
        "region",
        F.coalesce(F.col("n_polls"), F.lit(0)).cast("bigint").alias("longest_run"),
        "first_at",
        "last_at",
    )
