"""From stored feed responses to hourly CSV files, daily archives and a named measurement table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..schema import READING_COLUMNS
from ..sources.feed import feed_readings
from ..sources.hourly_files import land_hourly_files
from ..sources.landing import landed_records, read_landing_files
from .feed_ingest import parse_once
from .file_archive import archive_landed_files


def feed_day_archive(spark: SparkSession, pages: DataFrame, root: str, name: str, batch: str = "feed") -> DataFrame:
    """Lands the readings of all accepted responses by collection hour, then archives and loads each day.

    Running it again with the same ``batch`` changes nothing; another batch adds its readings.
    """
    land_hourly_files(feed_readings(parse_once(spark, pages, f"{root}/work")), f"{root}/landing", batch)
    table = archive_landed_files(spark, f"{root}/landing", f"{root}/archive", name, f"{root}/readings", multiline=True)
    return table.select("day", *READING_COLUMNS)


def feed_hourly_files(spark: SparkSession, batches: list[DataFrame], root: str) -> DataFrame:
    """Lands one batch of responses after the other; one row per hourly file as it stands after the last.

    The file's path below ``root``, its size, its records, and the collection stamps in them.
    """
    for i, pages in enumerate(batches):
        land_hourly_files(feed_readings(parse_once(spark, pages, f"{root}/work/{i}")), f"{root}/landing/feed", str(i))
    files = read_landing_files(spark, f"{root}/landing/feed")
    path = F.concat(F.lit("landing/feed/"), F.substring_index("file_path", "/landing/feed/", -1)).alias("file_path")
    records = landed_records(files.select("*", F.octet_length("content").cast("long").alias("n_bytes")), ["file_path", "n_bytes"], multiline=True)
    stamp = F.col("collected_at")
    return records.groupBy(path, "n_bytes").agg(
        F.count("*").alias("n_records"), F.countDistinct(stamp).alias("n_stamps"), F.min(stamp).alias("first_stamp"), F.max(stamp).alias("last_stamp")
    )
