"""History compaction: rewrite the measurement table as Parquet partitioned by local day.

Rows are range-partitioned on (day, stamp, row id) before writing, so each day lands in
a few large files sorted by stamp (tight min/max statistics for stamp filters) and a
day, a stamp or a group of identical copies holding a third of all rows is still
spread over many tasks. Rows without a stamp go to the unknown-day partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from ..functions.times import local_day
from ..schema import READING_COLUMNS

DAY = "day"


def compact_history(spark: SparkSession, readings: DataFrame, out: str, max_records_per_file: int = 5_000_000) -> DataFrame:
    """Write every row to ``out/day=<yyyy-MM-dd>``; returns rows per written partition.

    Rewriting replaces only the days present in ``readings`` (dynamic partition
    overwrite). Fails when the rows in those days differ in number from the rows read.
    """
    seen = Observation("compaction")
    keyed = readings.select(*READING_COLUMNS).withColumn(
        DAY, F.when(F.col("collected_at").isNotNull(), local_day())
    )
    spread = keyed.repartitionByRange(DAY, "collected_at", F.monotonically_increasing_id())
    (
        spread.observe(seen, F.count(F.lit(1)).alias("n_rows"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(DAY)
        .parquet(out)
    )
    n_read = int(seen.get["n_rows"])
    days = [r[0] for r in keyed.select(DAY).distinct().collect()]
    written = spark.read.parquet(out).where(F.col(DAY).isin([d for d in days if d]) | (F.col(DAY).isNull() if None in days else F.lit(False)))
    per_day = written.groupBy(F.col(DAY).cast("string").alias(DAY)).agg(F.count(F.lit(1)).alias("n_rows"))
    n_written = per_day.agg(F.sum("n_rows")).first()[0] or 0
    if n_written != n_read:
        raise RuntimeError(f"{out}: wrote {n_written} rows but read {n_read}")
    return per_day
