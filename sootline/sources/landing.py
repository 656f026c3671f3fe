"""Landed hourly CSV files: reading their records by header name, and listing them.

A landed file is UTF-8 text: an optional BOM, one header line, then one record per
line, ended by LF or CRLF; fields are comma-separated, double-quoted when they hold a comma,
with '""' for a quote. Where asked, quoted fields may also hold line breaks. Files differ in column order and may carry extra columns, so records bind to
the 29 measurement columns by header name, per file. The parsing is expressed with
Spark SQL functions over a DataFrame of (file_path, content); each file is read by one
task and no step shuffles.

The same DataFrame shape comes from a table of landed files or from files on storage
(``read_landing_files``), in batch or as a stream. Folders whose files all carry the
fixed header can also be read with Spark's CSV reader directly (``read_csv_strict``),
which fails on any file whose header differs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..schema import READING_COLUMNS

# Splits a CSV line at commas outside double quotes.
_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_DAY_FOLDER = r"^(.*?[0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$"
_DAY = r"([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$"
_HOURLY_NAME = r"/data_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{2})\.csv$"


def is_csv(path: Column | str = "file_path") -> Column:
    """Counted files end in '.csv' ('.csv.part' leftovers and other names are skipped)."""
    p = F.col(path) if isinstance(path, str) else path
    return p.endswith(".csv")


def day_folder(path: Column | str = "file_path") -> Column:
    """The file path up to and including its 'yyyy-MM-dd' folder; NULL outside day folders."""
    p = F.col(path) if isinstance(path, str) else path
    folder = F.regexp_extract(p, _DAY_FOLDER, 1)
    return F.when(folder != "", folder)


def folder_day(path: Column | str = "file_path") -> Column:
    """The 'yyyy-MM-dd' text of the file's day folder."""
    p = F.col(path) if isinstance(path, str) else path
    day = F.regexp_extract(p, _DAY, 1)
    return F.when(day != "", day)


def hourly_name_day(path: Column | str = "file_path") -> Column:
    """The day of an hourly file name 'data_<day>_<HH>.csv', NULL for other names."""
    p = F.col(path) if isinstance(path, str) else path
    d = F.regexp_extract(p, _HOURLY_NAME, 1)
    return F.when(d != "", d)


def hourly_name_hour(path: Column | str = "file_path") -> Column:
    """The hour HH of an hourly file name as an int, NULL for other names."""
    p = F.col(path) if isinstance(path, str) else path
    h = F.regexp_extract(p, _HOURLY_NAME, 2)
    return F.when(h != "", h.cast("int"))


def header_columns(content: Column | str = "content") -> Column:
    """The names in the first line, BOM removed, split on commas, in file order."""
    c = F.col(content) if isinstance(content, str) else content
    first = F.substring_index(c, "\n", 1)
    return F.split(F.regexp_replace(first, "^﻿", ""), ",", -1)


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line, unquoted; empty fields become NULL."""
    quoted = F.split(line, _OUTSIDE_QUOTES, -1)
    plain = F.split(line, ",", -1)
    raw = F.when(line.contains('"'), quoted).otherwise(plain)

    def unquote(f: Column) -> Column:
        inner = F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"'))
        text = F.when(f.startswith('"') & f.endswith('"') & (F.length(f) >= 2), inner).otherwise(f)
        return F.when(text != "", text)

    return F.transform(raw, unquote)


# Stand-ins for a line break inside quotes and for their own first character.
_BREAK, _SELF = "\x01n", "\x01s"


def one_line_records(content: Column) -> Column:
    """The text with line breaks inside quotes written as stand-ins, so that each record is one line."""
    held = lambda part: F.replace(F.replace(part, F.lit("\x01"), F.lit(_SELF)), F.lit("\n"), F.lit(_BREAK))
    parts = F.transform(F.split(content, '"', -1), lambda part, i: F.when(i % 2 == 1, held(part)).otherwise(F.replace(part, F.lit("\x01"), F.lit(_SELF))))
    return F.array_join(parts, '"')


def restored_breaks(text: Column) -> Column:
    """Undoes :func:`one_line_records` in one field."""
    return F.replace(F.replace(text, F.lit(_BREAK), F.lit("\n")), F.lit(_SELF), F.lit("\x01"))


def unix_lines(content: Column) -> Column:
    """The text with LF line ends, if its first line ends in CRLF."""
    crlf = F.substring_index(content, "\n", 1).endswith("\r")
    return F.when(crlf, F.replace(content, F.lit("\r\n"), F.lit("\n"))).otherwise(content)


def file_lines(files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per line of each file (header included), with the header's column positions.

    Output: ``keep`` columns, ``header`` (array), ``pos`` (0 for the header line),
    ``line``, and ``is_record`` (a non-empty line after the header).
    """
    keep = keep or ["file_path"]
    positions = [F.array_position(F.col("header"), c).cast("int").alias(f"_p_{c}") for c in READING_COLUMNS]
    files = files.withColumn("content", unix_lines(F.col("content")))
    with_header = files.select(*keep, header_columns("content").alias("header"), "content")
    # Header positions are computed once per file, before the file is split into lines.
    per_file = with_header.select(*keep, "header", *positions, "content")
    lines = per_file.select(
        *keep, "header", *[f"_p_{c}" for c in READING_COLUMNS],
        F.posexplode(F.split("content", "\n", -1)).alias("pos", "line"),
    )
    return lines.withColumn("is_record", (F.col("pos") > 0) & (F.col("line") != ""))


def landed_records(files: DataFrame, keep: list[str] | None = None, multiline: bool = False) -> DataFrame:
    """Every record of every '.csv' file, bound to the 29 columns by header name.

    Output: ``keep`` columns (default ``file_path``), ``line_no`` (1-based after the
    header), then the 29 measurement columns. Columns a file lacks are NULL, extra
    columns are dropped, empty fields are NULL and other text is kept exactly. With
    ``multiline``, quoted fields may hold line breaks; a stray quote then runs on to the next.
    """
    keep = keep or ["file_path"]
    files = files.where(is_csv("file_path"))
    if multiline:
        files = files.withColumn("content", one_line_records(F.col("content")))
    lines = file_lines(files, keep).where("is_record")
    parsed = lines.select(*keep, F.col("pos").cast("bigint").alias("line_no"),
                          *[f"_p_{c}" for c in READING_COLUMNS], csv_fields(F.col("line")).alias("f"))
    value = restored_breaks if multiline else lambda text: text
    cols = [
        F.when(F.col(f"_p_{c}") > 0, value(F.try_element_at(F.col("f"), F.col(f"_p_{c}")))).alias(c)
        for c in READING_COLUMNS
    ]
    return parsed.select(*keep, "line_no", *cols)


def read_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Files under ``root`` (recursively) as (file_path, modified_at, content), one row per file."""
    df = (
        spark.read.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("content"),
    )


def stream_landing_files(spark: SparkSession, root: str, max_files_per_trigger: int | None = None, consumed: str | None = None) -> DataFrame:
    """The '.csv' files arriving under ``root`` as a stream of (file_path, modified_at, content).

    With ``consumed``, a folder outside ``root``, files move there, under their full paths, once
    the batch after theirs starts. The last batch's files stay until the stream gets new ones.
    """
    reader = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if consumed:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", consumed)
    df = reader.load(root)
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("content"),
    )


def read_csv_strict(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files whose header must name exactly the 29 columns, in order, as text.

    Spark's CSV reader binds columns by position; with ``enforceSchema`` off it checks
    each file's header against the schema and fails on a mismatch, so a reordered file
    cannot silently swap columns. Use :func:`landed_records` for folders with drift.
    """
    from ..schema import READING_SCHEMA

    return (
        spark.read.schema(READING_SCHEMA)
        .option("header", True)
        .option("escape", '"')
        .option("enforceSchema", False)
        .option("pathGlobFilter", "*.csv")
        .csv(path)
    )
