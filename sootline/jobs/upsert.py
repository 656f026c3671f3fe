"""Idempotent merge of landed records into the measurement table, keyed by station and stamp.

Both sides are tagged and combined in one aggregation per key: the greatest struct wins.
Landed records outrank table rows and among themselves order by file modification
time, file path and line; table rows order by all their columns (NULL lowest). The
aggregation combines map-side, so repeated copies of a key never cross the shuffle
more than once per task. Running the merge again on its output changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.rows import row_text, split_row
from ..schema import READING_COLUMNS
from ..sources.landing import landed_records

KEY = ["stationName", "collected_at"]


REST = [c for c in READING_COLUMNS if c not in KEY]


def merge_by_key(table: DataFrame, landed: DataFrame) -> DataFrame:
    """The merged table: one row per (stationName, collected_at) of either side.

    ``landed`` holds records with ``modified_at``, ``file_path`` and ``line_no``. Rows with
    a NULL stamp are left out (see :func:`unstamped`).
    """
    return split_row(_merged(table, landed), "row", REST).select(*READING_COLUMNS)


def _merged(table: DataFrame, landed: DataFrame) -> DataFrame:
    """The merged table as its key and, in ``row``, the other columns as one text."""
    none_ts = F.lit(None).cast("timestamp")
    table_side = table.where(F.col("collected_at").isNotNull()).select(
        *KEY,
        F.struct(
            F.lit(0).alias("rank"), none_ts.alias("modified_at"), F.lit(None).cast("string").alias("file_path"),
            F.lit(None).cast("bigint").alias("line_no"), row_text(REST).alias("row"),
        ).alias("v"),
    )
    landed_side = landed.where(F.col("collected_at").isNotNull()).select(
        *KEY,
        F.struct(
            F.lit(1).alias("rank"), F.col("modified_at").cast("timestamp").alias("modified_at"),
            "file_path", "line_no", row_text(REST).alias("row"),
        ).alias("v"),
    )
    best = table_side.unionByName(landed_side).groupBy(*KEY).agg(F.max("v").alias("v"))
    return best.select(*KEY, F.col("v.row").alias("row"))


def unstamped(table: DataFrame, landed: DataFrame) -> DataFrame:
    """Rows of either side without a collection stamp, set aside with their origin."""
    return table.where(F.col("collected_at").isNull()).select(*READING_COLUMNS, F.lit("table").alias("origin")).unionByName(
        landed.where(F.col("collected_at").isNull()).select(*READING_COLUMNS, F.lit("landed").alias("origin"))
    )


def landed_with_metadata(files: DataFrame) -> DataFrame:
    """Records of landed files with the file's modification time, path and line number."""
    return landed_records(files, ["file_path", "modified_at"])


def write_merged(table: DataFrame, files: DataFrame, out: str, aside: str, day_column: str = "day") -> DataFrame:
    """The first load: ``table`` merged with landed ``files``, written by day to ``out`` and read back.

    Rows without a stamp go to ``aside``. Later files reach the written table through
    :func:`upsert_day_table`, which rewrites only the days that they touch.
    """
    landed = landed_with_metadata(files)
    unstamped(table, landed).write.mode("overwrite").parquet(aside)
    merged = _merged(table, landed).withColumn(day_column, F.substring("collected_at", 1, 10))
    # Rows are dealt out and sorted by day while they are still short.
    by_day = merged.repartition(day_column, F.pmod(F.xxhash64(*KEY), F.lit(8))).sortWithinPartitions(day_column)
    split_row(by_day, "row", REST).select(*READING_COLUMNS, day_column).write.mode("overwrite").partitionBy(day_column).parquet(out)
    return table.sparkSession.read.parquet(out).select(*READING_COLUMNS)


def upsert_day_table(spark: SparkSession, table_root: str, files: DataFrame, staging: str, day_column: str = "day") -> int:
    """Merge landed files into a day-partitioned table, rewriting only the affected days.

    The merged days are first written to ``staging`` (durable, cutting lineage), then
    replace their partitions; rows without a stamp are written to ``staging/unstamped``.
    Returns the number of days rewritten.
    """
    landed = landed_with_metadata(files)
    days = [r[0] for r in landed.select(F.substring("collected_at", 1, 10)).where("collected_at IS NOT NULL").distinct().collect()]
    if not days:
        return 0
    table = spark.read.parquet(table_root).where(F.col(day_column).isin(days))
    merged = merge_by_key(table, landed).withColumn(day_column, F.substring("collected_at", 1, 10))
    merged.write.mode("overwrite").parquet(f"{staging}/merged")
    unstamped(table.drop(day_column), landed).write.mode("append").parquet(f"{staging}/unstamped")
    (
        spark.read.parquet(f"{staging}/merged")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_column)
        .parquet(table_root)
    )
    return len(days)
