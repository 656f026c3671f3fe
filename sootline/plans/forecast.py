"""Forecasting each station's PM2.5 for its next poll."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.times import stamp_seconds
from ..functions.values import as_decimal, comparable_mean, is_decimal

# The model moves the last value towards the mean of the station's last polls: so many, by such a share.
SPANS = (3, 8, 24, 72)
SHARES = [k / 10 for k in range(1, 11)]


def pm25_next_poll_forecast(readings: DataFrame, holdout_hours: int = 24) -> DataFrame:
    """Forecasts for the polls of the last ``holdout_hours``, next to the actual and the last value.

    Of all spans and shares, the pair with the least mean absolute error up to the cut-off is
    used; if none beats repeating the last value there, that is the forecast. A forecast
    rests on its station's earlier polls only.
    """
    value = as_decimal("pm25Value")
    polls = (
        readings.where(stamp_seconds("collected_at").isNotNull() & is_decimal("pm25Value"))
        .groupBy(F.col("sidoName").alias("region"), F.col("stationName").alias("station"), "collected_at")
        .agg(F.sum(value).alias("total"), F.count(value).alias("n"))
        .select("region", "station", "collected_at", stamp_seconds("collected_at").alias("t"), comparable_mean(F.col("total"), F.col("n")).alias("actual"))
    )
    earlier = Window.partitionBy("region", "station").orderBy("t")
    means = [F.avg("actual").over(earlier.rowsBetween(-n, -1)).alias(f"mean_{n}") for n in SPANS]
    known = polls.select("*", F.lag("actual").over(earlier).alias("last_value"), *means).where("last_value is not null")

    newest = readings.where(is_decimal("pm25Value")).agg(F.max(stamp_seconds("collected_at"))).first()[0]
    cutoff = (newest or 0) - holdout_hours * 3600
    last = F.col("last_value")
    models = [last, *[last + share * (F.col(f"mean_{n}") - last) for n in SPANS for share in SHARES]]
    errors = known.where(F.col("t") <= cutoff).agg(*[F.avg(F.abs(m - F.col("actual"))) for m in models]).first()
    best = min(range(len(models)), key=lambda k: (errors[k] or 0, k))
    return known.where(F.col("t") > cutoff).select("region", "station", "collected_at", "actual", "last_value", models[best].alias("forecast"))
