"""The analysis notebook as one job: check the table, compute three analyses, write charts.

Sections: mean PM2.5 per region over the trailing 24 hours (bar chart), national hourly
means over the trailing 7 days (line chart) and the pollutant correlation matrix with
its labelled cells (heat map). Each section's data is written as Parquet and as a
spreadsheet-safe CSV; each chart is a Vega-Lite specification beside a CSV file of its own
with the few rows that it draws.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from ..functions.times import PY_STAMP_FORMAT
from ..operators.snapshots import greatest_valid_stamp
from ..sources.sinks import write_csv_export
from . import correlation, warehouse


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(p, True)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()


def _chart(title: str, mark: str, data: str, encoding: dict, fold: list[str] | None = None) -> str:
    return json.dumps(
        {
            "$schema": "https://vega.github.io/schema/vega-lite/v5.json",
            "title": title,
            "data": {"url": data, "format": {"type": "csv"}},
            # One line per folded column; the others are drawn as they are.
            "transform": [{"fold": fold, "as": ["measure", "value"]}] if fold else [],
            "mark": mark,
            "encoding": encoding,
        },
        ensure_ascii=False,
        indent=2,
    )


def analysis_notebook_report(
    spark: SparkSession,
    readings: DataFrame,
    out: str,
    as_of: dt.datetime | None = None,
    offset: str = "+00:00",
) -> DataFrame:
    """Run the notebook's analyses over ``readings`` and write data and charts under ``out``.

    Returns one row per written section: its name, row count, data folder and chart file.
    The table check (row and column count) is the first section.
    """
    out = out.rstrip("/")
    if as_of is None:
        latest = greatest_valid_stamp(readings)
        as_of = dt.datetime.strptime(latest, PY_STAMP_FORMAT) if latest else dt.datetime(1970, 1, 1)
    sections = {
        "table_check": readings.groupBy().count().selectExpr(f"{len(readings.columns)} AS n_columns", "count AS n_rows"),
        "region_pm25_24h": warehouse.region_pm25_24h(readings, as_of, 24, offset),
        "hourly_trend_7d": warehouse.hourly_trend_7d(readings, as_of, 7, offset),
        "pollutant_correlation_7d": correlation.pollutant_correlation_7d(readings, as_of, 7, offset),
        "corr_cells": correlation.corr_cells(readings, as_of, 7, offset),
    }
    charts = {
        "region_pm25_24h": ("Mean PM2.5 per region, last 24 hours", "bar", {
            "x": {"field": "region", "type": "nominal", "sort": "-y"},
            "y": {"field": "avg_pm25", "type": "quantitative"},
        }),
        "hourly_trend_7d": ("Hourly PM10 and PM2.5, last 7 days", "line", {
            "x": {"field": "hour", "type": "temporal"},
            "y": {"field": "value", "type": "quantitative"},
            "color": {"field": "measure", "type": "nominal"},
        }, ["avg_pm10", "avg_pm25"]),
        "corr_cells": ("Pollutant correlation, last 7 days", "rect", {
            "x": {"field": "x", "type": "nominal"},
            "y": {"field": "y", "type": "nominal"},
            "color": {"field": "r", "type": "quantitative", "scale": {"domain": [-1, 1], "scheme": "redblue"}},
            "tooltip": [{"field": "label"}, {"field": "strong"}],
        }),
    }
    rows = []
    for name, df in sections.items():
        data = f"{out}/{name}"
        seen = Observation(f"report_{name}")
        df.observe(seen, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(f"{data}/parquet")
        written = spark.read.parquet(f"{data}/parquet")
        write_csv_export(written, f"{data}/csv")
        chart_path = None
        if name in charts:
            title, mark, encoding, *fold = charts[name]
            chart_path = f"{out}/{name}.vl.json"
            # A row per region, hour of a week or cell: small whatever the table's size.
            _write_text(spark, f"{out}/{name}.csv", written.toPandas().to_csv(index=False))
            _write_text(spark, chart_path, _chart(title, mark, f"{name}.csv", encoding, *fold))
        rows.append((name, int(seen.get["n"]), data, chart_path))
    return spark.createDataFrame(rows, "section string, n_rows bigint, data_path string, chart_path string")
