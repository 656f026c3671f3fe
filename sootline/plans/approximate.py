"""Approximate aggregates: sketches that keep memory per group bounded at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.times import local_day
from ..functions.values import as_double

QUANTILES = [0.5, 0.9, 0.99]


def approx_region_pm25_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per region: the exact count of PM2.5 values and approximate p50, p90 and p99.

    ``percentile_approx`` keeps a bounded summary per group and returns values present in
    the data; with ``accuracy`` 10000 the rank error is at most n / 10000.
    """
    values = readings.select(F.col("sidoName").alias("region"), as_double("pm25Value").alias("pm25"))
    q = values.where(F.col("pm25").isNotNull()).groupBy("region").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("pm25", QUANTILES, accuracy).alias("q"),
    )
    return q.select("region", "n_values", *[F.col("q")[i].alias(f"p{round(p * 100)}") for i, p in enumerate(QUANTILES)])


def approx_daily_distinct_stations(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per local collection day: exact rows and an estimate of distinct stations (HyperLogLog++)."""
    rows = readings.where(F.col("collected_at").isNotNull())
    return rows.groupBy(local_day().alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(F.struct("sidoName", "stationName"), rsd).alias("n_stations"),
    )
