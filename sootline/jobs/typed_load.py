"""Loading landed CSV into a typed table, with types detected from all values.

Each load writes into the folder named after its column types, one letter per column. A later
load may need a wider type; nothing stored is written again for it, and :func:`typed_records`
reads all folders with the types that fit every load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions.times import measure_time, stamp_time
from ..functions.values import is_decimal
from ..schema import READING_COLUMNS
from ..sources.landing import is_csv, landed_records
from ..sources.storage import list_dirs

# The types in the order in which they are tried, each with its bit in a mask of fitting types.
TYPE_BITS = {"bigint": 1, "double": 2, "timestamp": 4}
TYPE_REPORT = "column_name string, column_type string, n_bigint bigint, n_double bigint, n_timestamp bigint, n_string bigint, n_empty bigint"


# The letter of each type in the name of a load's folder; a column without values says nothing about its type.
LETTERS = {"bigint": "b", "double": "d", "timestamp": "t", "string": "s"}
EMPTY, FOLDER = "-", "types="


def fitting_types(value: Column) -> Column:
    """The mask of types that a text fits; NULL for NULL. White space beside a number makes it text."""
    whole = value.rlike(r"^[+-]?[0-9]+\z") & value.try_cast("bigint").isNotNull()
    time = measure_time(value).isNotNull() | stamp_time(value).isNotNull()
    fits = {"bigint": whole, "double": is_decimal(value), "timestamp": time}
    return F.when(value.isNotNull(), sum((F.when(fits[t], bit).otherwise(0) for t, bit in TYPE_BITS.items()), F.lit(0)))


def type_of(mask: Column) -> Column:
    """The first type in a mask; text fits what no other type does."""
    named = F.when(mask.isNull(), None)
    for name, bit in TYPE_BITS.items():
        named = named.when(mask.bitwiseAND(F.lit(bit)) > 0, name)
    return named.otherwise("string")


def column_types(files: DataFrame) -> DataFrame:
    """Per column: the type that fits all its values, and how many files have which type.

    A file's masks combine with a bitwise AND, one number per column, before the shuffle.
    Files without records count as empty.
    """
    masks = landed_records(files).select("file_path", *[fitting_types(F.col(c)).alias(c) for c in READING_COLUMNS])
    every_file = files.where(is_csv("file_path")).select("file_path", *[F.lit(None).cast("int").alias(c) for c in READING_COLUMNS])
    per_file = masks.unionByName(every_file).groupBy("file_path").agg(*[F.bit_and(c).alias(c) for c in READING_COLUMNS])
    cells = per_file.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("mask"), F.lit(1).alias("file")) for c in READING_COLUMNS])))
    names = files.sparkSession.createDataFrame([(c, None, 0) for c in READING_COLUMNS], "column_name string, mask int, file int")
    typed = cells.unionByName(names).withColumn("type", type_of(F.col("mask")))
    return typed.groupBy("column_name").agg(
        F.coalesce(type_of(F.bit_and("mask")), F.lit("string")).alias("column_type"),
        *[F.count_if(F.col("type") == t).alias(f"n_{t}") for t in [*TYPE_BITS, "string"]],
        F.count_if(F.col("type").isNull() & (F.col("file") == 1)).alias("n_empty"),
    )


def landing_typed_load(files: DataFrame, table: str) -> DataFrame:
    """Appends every landed record to ``table`` with the detected types; returns the types per column."""
    report = column_types(files).collect()  # one row per column of the fixed schema
    types = {r.column_name: r.column_type for r in report}
    filled = {r.column_name for r in report if r.n_bigint + r.n_double + r.n_timestamp + r.n_string}
    letters = "".join(LETTERS[types[c]] if c in filled else EMPTY for c in READING_COLUMNS)

    def typed(c: str) -> Column:
        if types[c] == "timestamp":
            return F.coalesce(measure_time(c), stamp_time(c)).alias(c)
        return F.col(c).cast(types[c]).alias(c)

    landed_records(files).select(*[typed(c) for c in READING_COLUMNS]).write.mode("append").parquet(f"{table}/{FOLDER}{letters}")
    return files.sparkSession.createDataFrame(report, TYPE_REPORT)


def widened(letters: set[str]) -> str:
    """The narrowest type for a column that was loaded with all these types."""
    kinds = letters - {EMPTY}
    if kinds == {"b", "d"}:
        return "double"
    return next((name for name, letter in LETTERS.items() if kinds == {letter}), "string")


def typed_records(spark: SparkSession, table: str) -> DataFrame:
    """All records loaded into ``table``; a column whose loads differ in type has the one that holds them all.

    Values that were stored as numbers or times become text in Spark's standard form.
    """
    loads = [d.rstrip("/").rsplit(FOLDER, 1)[1] for d in list_dirs(spark, table) if f"/{FOLDER}" in d]
    types = {c: widened(set(column)) for c, column in zip(READING_COLUMNS, zip(*loads))}
    names = {letter: name for name, letter in LETTERS.items()} | {EMPTY: "string"}

    def load(letters: str) -> DataFrame:
        schema = ", ".join(f"{c} {names[t]}" for c, t in zip(READING_COLUMNS, letters))
        return spark.read.schema(schema).parquet(f"{table}/{FOLDER}{letters}").select(*[F.col(c).cast(types[c]).alias(c) for c in READING_COLUMNS])

    return reduce(DataFrame.unionByName, map(load, sorted(loads)))
