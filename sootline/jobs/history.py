"""The analysis table: one typed measurement per station and measurement time."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.rows import row_text, split_row
from ..functions.times import LOCAL_OFFSET, is_stamp, measured_seconds
from ..functions.values import as_double
from ..schema import READING_COLUMNS
from ..sources.feed import feed_readings, with_envelope
from ..sources.landing import landed_records
from ..sources.sinks import conform

MEASURES = {"so2": "so2Value", "co": "coValue", "o3": "o3Value", "no2": "no2Value", "pm10": "pm10Value", "pm25": "pm25Value", "khai": "khaiValue"}


def pooled_readings(readings: DataFrame, files: DataFrame, pages: DataFrame) -> DataFrame:
    """Loaded rows, landed records and accepted feed items in the 29 columns of the measurement table."""
    return conform(readings).unionByName(conform(landed_records(files))).unionByName(conform(feed_readings(with_envelope(pages))))


def station_hourly_history(rows: DataFrame) -> DataFrame:
    """The latest collected version of each station's measurement at each time, with numbers for text.

    Of several rows with the latest stamp, the greatest counts, column by column. Rows
    without a station, a valid stamp or a valid measurement time have no place here.
    Repeats combine before the shuffle, so a measurement loaded many times stays one row.
    """
    measured = measured_seconds("dataTime", LOCAL_OFFSET)
    key = ["region", "station", "measured_at"]
    # Columns behind the last one that is returned can only tell rows apart that give the same result.
    compared = READING_COLUMNS[: READING_COLUMNS.index("khaiGrade") + 1]
    rest = [c for c in compared if c not in ("sidoName", "stationName")]
    valid = rows.where(F.col("stationName").isNotNull() & is_stamp("collected_at") & measured.isNotNull())
    versions = valid.groupBy(
        F.col("sidoName").alias("region"), F.col("stationName").alias("station"), F.timestamp_seconds(measured).alias("measured_at"), "collected_at"
    ).agg(F.max(row_text(rest)).alias("row"))
    latest = versions.groupBy(*key).agg(F.max(F.struct("collected_at", "row")).alias("newest"), F.count("*").alias("n_polls"))
    latest = split_row(latest.select(*key, "newest.row", F.col("newest.collected_at").alias("collected_at"), "n_polls"), "row", rest)
    grade = as_double("khaiGrade")
    return latest.select(
        *key, *[as_double(source).alias(name) for name, source in MEASURES.items()],
        F.when(grade.isin(1.0, 2.0, 3.0, 4.0), grade.cast("int")).alias("khai_grade"), "collected_at", "n_polls",
    )


def write_history(rows: DataFrame, table: str) -> DataFrame:
    """Writes :func:`station_hourly_history` to ``table``, replacing an earlier version, and reads it back."""
    history = station_hourly_history(rows)
    history.write.mode("overwrite").parquet(table)
    return rows.sparkSession.read.schema(history.schema).parquet(table)
