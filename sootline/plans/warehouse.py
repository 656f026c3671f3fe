"""The warehouse reports: previews, regional averages, trends, peaks and grade counts.

Every function takes the measurement table (29 text columns) and returns a DataFrame;
values are read from their text (``'-'``, NULL, empty and other text are missing) and
means are exact, rounded half away from zero. Ordering is total wherever a limit cuts
the result, so the rows returned never depend on partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from ..functions.times import measure_time
from ..functions.values import grade_label, numeric_max
from ..operators.means import SEVEN_MEANS, grouped_means
from ..operators.snapshots import collected_since, latest_snapshot
from ..schema import READING_COLUMNS

DEFAULT_REGION = "서울"


def latest_preview(readings: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recently collected rows, newest first, copied unchanged.

    Order: ``collected_at`` descending (NULL last), then region, station and every
    other column ascending (NULL first), so ties never make the result depend on
    partitioning. The stamps alone give the oldest one needed; whole rows are then read
    from that stamp on only.
    """
    lead = ["collected_at", "sidoName", "stationName"]
    rest = [c for c in READING_COLUMNS if c not in lead]
    order = [F.col("collected_at").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in lead[1:] + rest]
    newest = readings.select("collected_at").orderBy(order[0]).limit(n)
    stamped, oldest = newest.agg(F.count("collected_at"), F.min("collected_at")).first()
    needed = readings.where(F.col("collected_at") >= oldest) if stamped == n and n else readings
    return needed.orderBy(*order).limit(n)


def head_rows(readings: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows by region, station, stamp and then every other column, NULL first.

    Regions and stations alone give the last pair needed; whole rows are then read up to it only.
    """
    lead = ["sidoName", "stationName", "collected_at"]
    rest = [c for c in READING_COLUMNS if c not in lead]
    region, station = (F.col(c) for c in lead[:2])
    first = readings.select(region, station).orderBy(region.asc_nulls_first(), station.asc_nulls_first()).limit(n)
    last = first.agg(F.max(F.struct(region, station)).alias("pair")).first().pair
    if last and None not in last:
        before = region.isNull() | (region < last.sidoName)
        readings = readings.where(before | ((region == last.sidoName) & (station.isNull() | (station <= last.stationName))))
    return readings.orderBy(*[F.col(c).asc_nulls_first() for c in lead + rest]).limit(n)


def region_latest_averages(readings: DataFrame) -> DataFrame:
    """Per region in the table-wide latest snapshot: seven means and the row count.

    Sorted by mean PM2.5 descending, NULL last (region breaks ties).
    """
    snap = latest_snapshot(readings)
    out = grouped_means(
        snap.withColumnRenamed("sidoName", "region"),
        ["region"],
        SEVEN_MEANS,
        [F.count(F.lit(1)).alias("n_stations")],
    )
    return out.orderBy(F.col("avg_pm25").desc_nulls_last(), F.col("region").asc())


def region_trend(readings: DataFrame, region: str = DEFAULT_REGION) -> DataFrame:
    """One region's mean PM2.5, PM10 and index per exact collection stamp, oldest first."""
    rows = readings.where(F.col("sidoName") == F.lit(region))
    out = grouped_means(
        rows,
        ["collected_at"],
        [("avg_pm25", "pm25Value", 2), ("avg_pm10", "pm10Value", 2), ("avg_khai", "khaiValue", 1)],
    )
    return out.orderBy(F.col("collected_at").asc_nulls_first())


def station_peaks(readings: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` (region, station) pairs by all-time maximum PM2.5, NULL last.

    The four maxima are independent numeric maxima, unrounded.
    """
    peaks = readings.groupBy(
        F.col("sidoName").alias("region"), F.col("stationName").alias("station")
    ).agg(
        numeric_max("pm25Value").alias("max_pm25"),
        numeric_max("pm10Value").alias("max_pm10"),
        numeric_max("no2Value").alias("max_no2"),
        numeric_max("o3Value").alias("max_o3"),
    )
    return peaks.orderBy(
        F.col("max_pm25").desc_nulls_last(), F.col("region").asc(), F.col("station").asc()
    ).limit(k)


def grade_distribution(readings: DataFrame) -> DataFrame:
    """Rows per region and raw index grade in the latest snapshot, with the grade's label."""
    snap = latest_snapshot(readings)
    counts = snap.groupBy(
        F.col("sidoName").alias("region"), F.col("khaiGrade").alias("khai_grade")
    ).agg(F.count(F.lit(1)).alias("n_stations"))
    return counts.select(
        "region", "khai_grade", grade_label("khai_grade").alias("grade_label"), "n_stations"
    ).orderBy(F.col("region").asc_nulls_first(), F.col("khai_grade").asc_nulls_first())


def region_recent_profile(readings: DataFrame, region: str = DEFAULT_REGION, n: int = 24) -> DataFrame:
    """One region's seven means for its ``n`` most recent collection stamps, newest first."""
    rows = readings.where(F.col("sidoName") == F.lit(region))
    out = grouped_means(
        rows,
        ["collected_at"],
        [
            ("pm25", "pm25Value", 2),
            ("pm10", "pm10Value", 2),
            ("no2", "no2Value", 4),
            ("o3", "o3Value", 4),
            ("so2", "so2Value", 4),
            ("co", "coValue", 3),
            ("khai", "khaiValue", 1),
        ],
    )
    return out.orderBy(F.col("collected_at").desc_nulls_last()).limit(n)


def region_pm25_24h(
    readings: DataFrame,
    as_of: dt.datetime | None = None,
    hours: int = 24,
    offset: str = "+00:00",
) -> DataFrame:
    """Mean PM2.5 per region over the trailing ``hours`` of collections.

    Rows qualify on the raw ``pm25Value`` being non-NULL, so ``n`` counts '-' rows that
    the mean skips. ``as_of`` defaults to the greatest stamp; see ``collected_since``.
    """
    rows = collected_since(readings, dt.timedelta(hours=hours), as_of, offset).where(
        F.col("pm25Value").isNotNull()
    )
    out = grouped_means(
        rows.withColumnRenamed("sidoName", "region"),
        ["region"],
        [("avg_pm25", "pm25Value", 2)],
        [F.count(F.lit(1)).alias("n")],
    )
    return out.orderBy(F.col("avg_pm25").desc_nulls_last(), F.col("region").asc())


def hourly_trend_7d(
    readings: DataFrame,
    as_of: dt.datetime | None = None,
    days: int = 7,
    offset: str = "+00:00",
) -> DataFrame:
    """National mean PM10 and PM2.5 per measurement hour, for rows collected in ``days``.

    The filter uses the collection clock and the grouping the measurement clock; '24:00'
    and other unparseable times are dropped. A stale reading counts once per poll.
    """
    rows = collected_since(readings, dt.timedelta(days=days), as_of, offset).where(
        measure_time("dataTime").isNotNull()
    )
    rows = rows.withColumn("hour", F.concat(F.substring("dataTime", 1, 13), F.lit(":00")))
    out = grouped_means(rows, ["hour"], [("avg_pm10", "pm10Value", 2), ("avg_pm25", "pm25Value", 2)])
    return out.orderBy("hour")


def value_counts(readings: DataFrame) -> DataFrame:
    """Rows per non-NULL region, largest first (region breaks ties)."""
    return (
        readings.where(F.col("sidoName").isNotNull())
        .groupBy(F.col("sidoName").alias("region"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("region").asc())
    )
