"""Continuously maintained views over the measurement table read as a stream.

Nothing is dropped for lateness: a day loaded after later days still counts toward its
own hours, because the state is keyed by the stamp's text, not bounded by a watermark.
The keyed states are small (region x hour, one entry per station); alerts keep one
fixed-size digest per distinct alerting row to suppress exact repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.values import as_double, grade_label, rounded_mean, rounded_mean_aggs
from ..plans.stations import latest_per_station
from ..schema import READING_COLUMNS, READING_SCHEMA
from .epochs import epoch_writer

ALERT_GRADES = ["3", "4"]


def stream_readings(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Measurement rows arriving as Parquet files under ``folder`` (a path or glob), oldest file first."""
    reader = spark.readStream.schema(READING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def region_hourly_means(readings: DataFrame) -> DataFrame:
    """Mean PM10 and PM2.5 and rows per region and collection hour (batch or streaming)."""
    rows = readings.where(F.col("collected_at").isNotNull()).select(
        F.col("sidoName").alias("region"),
        F.concat(F.substring("collected_at", 1, 13), F.lit(":00")).alias("hour"),
        "pm10Value", "pm25Value",
    )
    agg = rows.groupBy("region", "hour").agg(
        *rounded_mean_aggs("avg_pm10", "pm10Value"),
        *rounded_mean_aggs("avg_pm25", "pm25Value"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return agg.select("region", "hour", rounded_mean("avg_pm10", 2), rounded_mean("avg_pm25", 2), "n_rows")


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a whole row (NULL distinct from ''), a fixed-size key for exact dedup."""
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def bad_air_alerts(readings: DataFrame) -> DataFrame:
    """One alert per distinct row graded bad ('3') or very bad ('4') (batch or streaming).

    Repeats are recognised by a digest of the whole row, so a streaming run keeps 64
    bytes of state per distinct alerting row instead of the row itself.
    """
    alerting = (
        readings.where(F.col("khaiGrade").isin(*ALERT_GRADES))
        .withColumn("row_digest", row_digest(READING_COLUMNS))
        .dropDuplicates(["row_digest"])
    )
    return alerting.select(
        F.col("sidoName").alias("region"),
        F.col("stationName").alias("station"),
        "collected_at",
        F.col("khaiGrade").alias("khai_grade"),
        as_double("khaiValue").alias("khai_value"),
        grade_label("khaiGrade").alias("grade_label"),
    )


def _start_complete(result: DataFrame, out: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (
        result.writeStream.outputMode("complete")
        .foreachBatch(epoch_writer(out))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_region_hourly_means(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep region-hour means up to date; each batch writes the complete result as a version."""
    return _start_complete(region_hourly_means(stream), out, checkpoint, available_now)


def start_station_latest(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep each station's latest reading; an older row arriving late never replaces a newer one."""
    return _start_complete(latest_per_station(stream), out, checkpoint, available_now)


def start_bad_air_alerts(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append alerts to ``out``; the checkpoint keeps restarts from emitting an alert twice."""
    writer = (
        bad_air_alerts(stream).writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out)
