"""A daily archive of landed CSV files that outlives them, loaded into a table addressed by name.

The archive remembers which version of which file it holds. A run takes in only files that are
new or were written again, so a late file joins its day, a corrected file replaces its own
records and no others, and files that are gone keep theirs.

Under the archive folder, ``records`` holds the records of every file version by day and is only
ever appended to. ``files`` lists the versions that count: a run adds its files there after it
has checked the number of records written. ``loads`` says up to which run the table is up to
date. A run that stops midway leaves records that nothing refers to, or a table that the next
run brings up to date, so nothing is lost or taken in twice. One run works on an archive at a time.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..schema import READING_COLUMNS
from ..sources.landing import landed_records
from ..sources.sinks import create_table
from ..sources.storage import FileInfo, exists, list_dirs, list_files

FILES = "run bigint, day string, file_path string, size bigint, modified_ms bigint"
DAY_FOLDER = re.compile(r"(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+\.csv$")


def landed_files(spark: SparkSession, landing_root: str, folder: str = "") -> dict[str, FileInfo]:
    """The CSV files in day folders at any depth, by their path below the root. Folders named with '_' are skipped."""
    start = f"{landing_root.rstrip('/')}/{folder}".rstrip("/")
    out, todo = {}, [(f"{folder.rstrip('/')}/" if folder else "", start)] if exists(spark, start) else []
    while todo:
        below, folder = todo.pop()
        found = {f"{below}{f.path.rsplit('/', 1)[1]}": f for f in list_files(spark, folder)}
        out |= {path: f for path, f in found.items() if DAY_FOLDER.search(path)}
        names = [(d.rstrip("/").rsplit("/", 1)[1], d) for d in list_dirs(spark, folder)]
        todo += [(f"{below}{name}/", d) for name, d in names if name[0] not in "_."]
    return out


def archived_files(spark: SparkSession, archive: str) -> DataFrame:
    """The latest archived version of each file: run, day, file_path, size, modified_ms."""
    if not exists(spark, f"{archive}/files"):
        return spark.createDataFrame([], FILES)
    latest = F.max(F.struct("run", "day", "size", "modified_ms")).alias("v")
    return spark.read.schema(FILES).parquet(f"{archive}/files").groupBy("file_path").agg(latest).select("v.run", "v.day", "file_path", "v.size", "v.modified_ms")


def take_in(spark: SparkSession, landing_root: str, archive: str, multiline: bool = False, folder: str = "") -> int:
    """Archives the records of all new and changed files below ``folder``; returns how many files that were."""
    known = {r.file_path: (r.size, r.modified_ms) for r in archived_files(spark, archive).collect()}  # one short row a file
    due = {p: f for p, f in landed_files(spark, landing_root, folder).items() if known.get(p) != (f.size, f.modified_ms)}
    if not due:
        return 0
    last = spark.read.parquet(f"{archive}/files").agg(F.max("run")).first()[0] if known else 0
    rows = [(last + 1, DAY_FOLDER.search(p)[1], p, f.size, f.modified_ms) for p, f in sorted(due.items())]
    listed = spark.createDataFrame(rows, FILES)

    texts = spark.read.format("text").option("wholetext", True).load([f.path for f in due.values()])
    texts = texts.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("content"))
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(landing_root).toUri().getPath().rstrip("/") + "/"
    path = F.substring_index(F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B"))), root, -1)
    records = landed_records(texts, multiline=multiline).select(*READING_COLUMNS, path.alias("file_path"))
    run = f"{archive}/records/run={last + 1}"
    day = F.regexp_extract("file_path", DAY_FOLDER.pattern, 1)
    records.withColumn("day", day).repartition("day", F.pmod(F.xxhash64("file_path"), F.lit(32))).write.mode("overwrite").partitionBy("day").parquet(run)
    schema = ", ".join(f"{c} string" for c in [*READING_COLUMNS, "file_path", "day"])
    written = spark.read.schema(schema).parquet(run).join(listed.select("file_path"), "file_path", "left_semi").count()
    read = landed_records(texts, multiline=multiline).count()  # splits the files into records again, but not those into fields
    if written != read:
        raise RuntimeError(f"{run}: wrote {written} records but read {read}")
    listed.coalesce(1).write.mode("append").parquet(f"{archive}/files")
    return len(due)


def current_records(spark: SparkSession, archive: str) -> DataFrame:
    """The archived records of each file's latest version: day, file_path and the readings."""
    schema = ", ".join(f"{c} string" for c in [*READING_COLUMNS, "file_path"]) + ", run bigint, day string"
    records = spark.read.schema(schema).parquet(f"{archive}/records")
    kept = records.join(archived_files(spark, archive).select("run", "file_path"), ["run", "file_path"], "left_semi")
    return kept.select("day", "file_path", *READING_COLUMNS)


def load_days(spark: SparkSession, archive: str, table: str, location: str) -> None:
    """Brings the table ``table`` up to date: days with files archived since its last load are written anew."""
    create_table(spark, table, ["file_path", *READING_COLUMNS, "day"], location, partition="day")
    current = archived_files(spark, archive)
    newest = current.agg(F.max("run")).first()[0] or 0
    loaded = (spark.read.parquet(f"{archive}/loads").agg(F.max("run")).first()[0] if exists(spark, f"{archive}/loads") else 0) or 0
    if newest > loaded:
        days = [r.day for r in current.where(F.col("run") > loaded).select("day").distinct().collect()]
        kept = current_records(spark, archive).where(F.col("day").isin(days))
        rows = kept.select("file_path", *READING_COLUMNS, "day").repartition("day", F.pmod(F.xxhash64("file_path"), F.lit(8)))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(location)
        for day in sorted({*days} - {r.day for r in kept.select("day").distinct().collect()}):  # no file has records for it any more
            spark.sql(f"insert overwrite table {table} partition (day = '{day}') select {', '.join(['string(null)'] * (len(READING_COLUMNS) + 1))} where false")
        spark.createDataFrame([(newest,)], "run bigint").coalesce(1).write.mode("append").parquet(f"{archive}/loads")
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def archive_landed_files(spark: SparkSession, landing_root: str, archive: str, table: str, location: str, multiline: bool = False) -> DataFrame:
    """One run of the daily job; returns the table: day, file_path and the readings.

    Afterwards every file that :func:`removable_files` names may be removed from the landing folder.
    """
    take_in(spark, landing_root, archive, multiline)
    load_days(spark, archive, table, location)
    return spark.table(table).select("day", "file_path", *READING_COLUMNS)


def removable_files(spark: SparkSession, landing_root: str, archive: str) -> list[str]:
    """The landed files whose present version is in the archive and in the table."""
    known = {r.file_path: (r.size, r.modified_ms) for r in archived_files(spark, archive).collect()}
    return [f.path for p, f in sorted(landed_files(spark, landing_root).items()) if known.get(p) == (f.size, f.modified_ms)]
