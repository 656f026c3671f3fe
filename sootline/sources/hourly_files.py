"""Hourly landing: one CSV file per collection hour, ``<day>/data_<day>_<HH>.csv``, whole under its final name.

Readings arrive in batches, and an hour's file holds the records of all batches that have
readings for it. Each batch keeps its records in a folder of its own beside the files. A
batch that is landed again replaces only what it landed before, and a file that was archived
and removed comes back complete when its hour gets late readings.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..schema import READING_COLUMNS
from .sinks import BOM, conform
from .storage import exists, list_dirs, list_files, replace_file

BATCHES, STAGING = "_batches", "_staging"
HEADER = BOM + ",".join(READING_COLUMNS)


def csv_line(columns: list[str]) -> Column:
    """A record as a CSV line: NULL is an empty field, and only fields with a comma, a quote or a line break are quoted."""

    def field(name: str) -> Column:
        text = F.col(name)
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(F.when(text.rlike(r'[,"\r\n]'), quoted).otherwise(text), F.lit(""))

    return F.concat_ws(",", *[field(c) for c in columns])


def land_hourly_files(rows: DataFrame, landing_root: str, batch: str) -> list[str]:
    """Lands the readings of one batch and returns the paths of the hourly files that it wrote.

    Rows go to the hour of their ``collected_at``; rows without one can't be filed and are left
    out. A file appears under its name only when it is complete, in one step that also replaces
    an earlier version. A run that stops midway is made good by running the batch again.
    """
    spark, root = rows.sparkSession, landing_root.rstrip("/")
    own = f"{root}/{BATCHES}/batch={quote(batch, safe='')}"
    before = _hours(spark, own)
    lines = conform(rows).where("length(collected_at) >= 13").select(
        F.substring("collected_at", 1, 10).alias("for_day"), F.substring("collected_at", 12, 2).alias("for_hour"), csv_line(READING_COLUMNS).alias("value")
    )
    lines.write.mode("overwrite").partitionBy("for_day", "for_hour").parquet(own)
    hours = sorted({*before, *_hours(spark, own)})
    if not hours:
        return []

    # The folders of these hours only, whatever else has been landed.
    batches = [b for b in list_dirs(spark, f"{root}/{BATCHES}")]
    folders = [f for b in batches for d, h in hours if exists(spark, f := f"{b}/for_day={d}/for_hour={h}")]
    schema = "value string, for_day string, for_hour string"
    records = spark.read.schema(schema).option("basePath", f"{root}/{BATCHES}").parquet(*folders) if folders else spark.createDataFrame([], schema)
    heads = spark.createDataFrame([(HEADER, d, h, 0) for d, h in hours], f"{schema}, place int")
    whole = heads.unionByName(records.select("value", "for_day", "for_hour", F.lit(1).alias("place")))
    staging = f"{root}/{STAGING}/{quote(batch, safe='')}"
    ordered = whole.repartition("for_day", "for_hour").sortWithinPartitions("for_day", "for_hour", "place")
    ordered.drop("place").write.mode("overwrite").partitionBy("for_day", "for_hour").text(staging)
    landed = []
    for day, hour in hours:
        (part,) = [f.path for f in list_files(spark, f"{staging}/for_day={day}/for_hour={hour}") if f.path.endswith(".txt")]
        landed.append(f"{root}/{day}/data_{day}_{hour}.csv")
        replace_file(spark, part, landed[-1])
    return landed


def _hours(spark: SparkSession, batch: str) -> list[tuple[str, str]]:
    """The days and hours for which a batch has records, from the names of its folders."""
    value = lambda path: path.rstrip("/").rsplit("=", 1)[1]
    days = list_dirs(spark, batch) if exists(spark, batch) else []
    return [(value(d), value(h)) for d in days for h in list_dirs(spark, d)]
