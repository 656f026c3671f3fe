"""Writing measurement rows: spreadsheet-safe CSV and table appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..schema import READING_COLUMNS

BOM = "﻿"
# Text comes back as it was: edge spaces stay, and a quote inside a field is doubled.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def with_bom_header(df: DataFrame) -> DataFrame:
    """Prefix the first column name with U+FEFF, so each written CSV starts with a UTF-8 BOM.

    Spreadsheet programs then show Hangul text correctly; CSV readers strip the BOM.
    """
    first = df.columns[0]
    return df.withColumnRenamed(first, BOM + first)


def write_csv_export(df: DataFrame, path: str) -> None:
    """CSV with a header, no index column and a BOM; an earlier export at ``path`` is replaced."""
    with_bom_header(df).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def conform(df: DataFrame) -> DataFrame:
    """Bind a frame to the 29 measurement columns by name; columns it lacks become NULL text."""
    have = set(df.columns)
    return df.select(*[(F.col(c) if c in have else F.lit(None)).cast("string").alias(c) for c in READING_COLUMNS])


def create_table(spark: SparkSession, name: str, columns: list[str], folder: str, partition: str | None = None) -> None:
    """Makes a folder of Parquet files a table of text columns with a name, unless the name is taken."""
    place = folder.replace("\\", "\\\\").replace("'", "\\'")
    split = f"partitioned by (`{partition}`)" if partition else ""
    spark.sql(f"create table if not exists {name} ({', '.join(f'`{c}` string' for c in columns)}) using parquet {split} location '{place}'")


def append_to_table(rows: DataFrame, folder: str, name: str | None = None) -> None:
    """Append rows to a Parquet measurement table, creating it when absent (no deduplication).

    With a ``name`` the rows go to the catalog table of that name. The first load creates it over ``folder``.
    """
    if name is None:
        conform(rows).write.mode("append").parquet(folder)
    else:
        create_table(rows.sparkSession, name, READING_COLUMNS, folder)
        conform(rows).write.insertInto(name)
