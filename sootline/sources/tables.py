"""Reading the input tables and reporting their size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..schema import READING_COLUMNS, READING_SCHEMA

TABLE_NAMES = ["readings", "landing_files", "feed_pages"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_glob(tables_dir: str, name: str) -> str:
    """A pattern that fits the table alone, for streams: they take a pattern, but no single file's path."""
    path = table_path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, tables_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Open one table stored as Parquet under ``tables_dir``; fails when it is absent.

    ``spread`` lets the session spread the scan (see :func:`spread_scan`), for tables whose
    rows are heavy to parse (whole files, whole responses).
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    return spread_scan(spark, df) if spread else df


#: Session setting: into how many tasks to spread the tables whose rows are heavy to parse.
SPREAD_KEY = "sootline.spread.tasks"


def spread_scan(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df`` dealt over as many tasks as the session asks for; unchanged unless it does.

    A small table kept as one Parquet file with a single row group is read by one task, and
    so is all parsing after it. Setting ``sootline.spread.tasks`` to the number of cores adds
    a shuffle that puts them all to work. Tables of many files need no such setting.
    """
    tasks = int(spark.conf.get(SPREAD_KEY, "0"))
    return df.repartition(tasks) if tasks else df


def read_readings(spark: SparkSession, tables_dir: str, spread: bool = True) -> DataFrame:
    """The measurement table with its 29 text columns, in table order.

    ``spread`` lets the session spread the scan (see :func:`spread_scan`); jobs that only
    move whole rows (top-k, dedup) skip it, since the shuffle would cost more.
    """
    df = spark.read.schema(READING_SCHEMA).parquet(table_path(tables_dir, "readings")).select(*READING_COLUMNS)
    return spread_scan(spark, df) if spread else df


def read_readings_by_day(spark: SparkSession, table_root: str) -> DataFrame:
    """A day-partitioned measurement table (``<root>/day=<yyyy-MM-dd>/``), keeping ``day``.

    The reports accept it as they accept the flat table; the time windows and the latest
    snapshot then prune whole day partitions.
    """
    df = spark.read.parquet(table_root)
    return df.select(*READING_COLUMNS, F.col("day").cast("string").alias("day"))


def table_stats(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> DataFrame:
    """Row and column counts of each table, failing when any table is absent.

    Row counts are plain ``count`` aggregates computed by Spark (no data reaches the
    driver); the tables are unioned into one small result.
    """
    parts = []
    for name in names or TABLE_NAMES:
        df = read_table(spark, tables_dir, name)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"),
                F.col("n_rows"),
                F.lit(len(df.columns)).cast("int").alias("n_columns"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
