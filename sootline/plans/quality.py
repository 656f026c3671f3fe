"""Data-quality reports: repeated loads, missing values, stale readings, name variants.

Everything is a Spark aggregation. Exact repeats of a row (a poll loaded twice) are
collapsed by hash aggregation that runs map-side first, so a row copied many times
never travels the shuffle more than once per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.rows import row_text, split_row
from ..functions.times import lag_minutes
from ..functions.values import as_double, is_decimal
from ..schema import READING_COLUMNS, VALUE_COLUMNS



# Leading and trailing Unicode White_Space.
_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def reading_dedup(readings: DataFrame) -> DataFrame:
    """Each distinct row once; NULL equals NULL and text compares exactly."""
    # As one text, a row takes little room in the shuffle and in each task's memory.
    return split_row(readings.select(row_text(READING_COLUMNS).alias("row")).distinct(), "row", READING_COLUMNS)


def duplicate_keys(readings: DataFrame) -> DataFrame:
    """(stationName, collected_at) keys held by two or more rows, with their distinct-row count."""
    # Rows are compared through a SHA-256 digest of the whole row: the shuffle carries the
    # key and a fixed 64-byte digest instead of all 29 columns.
    digest = F.sha2(F.to_json(F.struct(*READING_COLUMNS)), 256)
    versions = (
        readings.where(F.col("collected_at").isNotNull())
        .groupBy("stationName", "collected_at", digest.alias("digest"))
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    keys = versions.groupBy("stationName", "collected_at").agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    return keys.where(F.col("n_rows") >= 2)


def missing_value_profile(readings: DataFrame) -> DataFrame:
    """Per region (NULL included) and value column: numeric, dash, empty/NULL and other counts."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in VALUE_COLUMNS:
        v = F.col(c)
        aggs += [
            F.count(F.when(is_decimal(v), F.lit(1))).alias(f"{c}__num"),
            F.count(F.when(v == "-", F.lit(1))).alias(f"{c}__dash"),
            F.count(F.when(v.isNull() | (v == ""), F.lit(1))).alias(f"{c}__null"),
        ]
    per_region = readings.groupBy(F.col("sidoName").alias("region")).agg(*aggs)
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("measure"),
                F.col(f"{c}__num").alias("n_numeric"),
                F.col(f"{c}__dash").alias("n_dash"),
                F.col(f"{c}__null").alias("n_null"),
            )
            for c in VALUE_COLUMNS
        ]
    )
    long = per_region.select("region", "n_rows", F.inline(cells))
    return long.select(
        "region", "measure", "n_rows", "n_numeric", "n_dash", "n_null",
        (F.col("n_rows") - F.col("n_numeric") - F.col("n_dash") - F.col("n_null")).alias("n_other"),
    )


def _checked(readings: DataFrame) -> DataFrame:
    return readings.withColumn("lag_minutes", lag_minutes("collected_at", "dataTime"))


def stale_readings(readings: DataFrame, max_lag_hours: int = 2) -> DataFrame:
    """Rows whose measurement time lags the collection time by more than ``max_lag_hours``."""
    return (
        _checked(readings)
        .where(F.col("lag_minutes") > max_lag_hours * 60)
        .select("stationName", "sidoName", "dataTime", "collected_at", "lag_minutes")
    )


def measurement_lag_histogram(readings: DataFrame) -> DataFrame:
    """Rows per whole-hour lag, with their share of checked rows; unchecked rows have a NULL lag.

    The share's total (all checked rows) is one scalar taken from the histogram itself.
    """
    hist = (
        _checked(readings)
        .select(F.floor(F.col("lag_minutes") / 60).cast("bigint").alias("lag_hours"))
        .groupBy("lag_hours")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    checked_total = hist.where(F.col("lag_hours").isNotNull()).agg(F.sum("n")).first()[0] or 0
    return hist.select(
        "lag_hours", "n",
        F.when(F.col("lag_hours").isNotNull(), F.col("n") / F.lit(float(checked_total))).alias("share"),
    )


def station_name_variants(readings: DataFrame) -> DataFrame:
    """Names that differ only by leading or trailing white space, per region."""
    names = readings.groupBy("sidoName", "stationName").agg(F.count(F.lit(1)).alias("n"))
    clean = F.regexp_replace("stationName", _EDGE_SPACE, "")
    grouped = names.groupBy(F.col("sidoName").alias("region"), clean.alias("clean_name")).agg(
        F.sort_array(F.collect_list("stationName")).alias("variants"),
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_variants"),
    )
    return grouped.where(F.col("n_variants") >= 2).drop("n_variants")


def pm25_exceeds_pm10(readings: DataFrame) -> DataFrame:
    """Per region, rows with both PM values, and how many have PM2.5 above PM10."""
    pm10, pm25 = as_double("pm10Value"), as_double("pm25Value")
    both = pm10.isNotNull() & pm25.isNotNull()
    counts = readings.groupBy(F.col("sidoName").alias("region")).agg(
        F.count(F.when(both, F.lit(1))).alias("n_both"),
        F.count(F.when(both & (pm25 > pm10), F.lit(1))).alias("n_exceeds"),
    )
    return counts.withColumn("share", F.when(F.col("n_both") > 0, F.col("n_exceeds") / F.col("n_both")))
