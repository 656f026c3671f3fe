"""Grouped means of measurement values, rounded the way reports show them.

Means are exact: the partial aggregates are exact decimal sums and counts, combined
map-side, and rounding (half away from zero) is applied once to the exact mean.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.values import as_decimal, rounded_mean

# (output name, source column, rounding digits) of the seven standard means.
SEVEN_MEANS = [
    ("avg_pm10", "pm10Value", 2),
    ("avg_pm25", "pm25Value", 2),
    ("avg_so2", "so2Value", 4),
    ("avg_no2", "no2Value", 4),
    ("avg_o3", "o3Value", 4),
    ("avg_co", "coValue", 3),
    ("avg_khai", "khaiValue", 1),
]

MeanSpec = tuple[str, str, int]


def grouped_means(
    df: DataFrame,
    keys: Sequence[Column | str],
    means: Sequence[MeanSpec],
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Group ``df`` by ``keys`` and compute each rounded mean plus any ``extra`` aggregates.

    Output columns: the keys, the means in the given order, then the extra aggregates.
    A group without any present value gets a NULL mean.
    """
    parsed = df.select("*", *[as_decimal(source).alias(f"{name}__v") for name, source, _ in means])
    aggs: list[Column] = []
    for name, _, _ in means:
        aggs += [F.sum(f"{name}__v").alias(f"{name}__sum"), F.count(f"{name}__v").alias(f"{name}__n")]
    grouped = parsed.groupBy(*keys).agg(*aggs, *extra)
    key_cols = grouped.columns[: len(keys)]
    extra_names = grouped.columns[len(keys) + 2 * len(means):]
    return grouped.select(
        *key_cols,
        *[rounded_mean(name, digits) for name, _, digits in means],
        *extra_names,
    )
