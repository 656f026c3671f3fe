"""The hourly ingest: stored feed responses become measurement rows, landed and appended.

Each payload is parsed once; the parsed responses are written to the run's folder in
the shared storage and every later step (status report, quarantine, landing, table
append) reads that copy, so a lost executor never forces a re-parse of the whole
batch and the steps cannot see different parses. Every row carries the collection
instant of its own response, so the landing hour and the table rows always agree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..plans.warehouse import value_counts
from ..schema import MANUAL_COLUMNS
from ..sources.feed import envelope_status, feed_readings, manual_items, rejected_responses, with_envelope
from ..sources.hourly_files import land_hourly_files
from ..sources.sinks import append_to_table, conform, write_csv_export


@dataclass(frozen=True)
class FeedIngestOutputs:
    """Where one ingest run writes: landing CSV root, measurement table and side tables.

    ``work`` is the run's own folder. It also names the run's batch in the landing folder, where
    runs add to each other's hours. With ``table_name`` the measurement table can be read by that name.
    """

    work: str
    landing: str
    table: str
    status: str
    quarantine: str
    table_name: str | None = None


def parse_once(spark: SparkSession, pages: DataFrame, work: str) -> DataFrame:
    """Parse every payload once and keep the parsed responses in ``work``."""
    path = f"{work}/parsed_responses"
    parsed = with_envelope(pages)
    # Accepted payloads live on in the parsed items; only rejected ones are kept as text.
    parsed.withColumn("payload", F.when(~F.col("accepted"), F.col("payload"))).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def hourly_feed_ingest(spark: SparkSession, pages: DataFrame, out: FeedIngestOutputs) -> DataFrame:
    """Ingest stored responses; returns the measurement rows appended by this run.

    Steps: report status, result code and item count per response; quarantine rejected
    responses (payload unchanged, with the reason); land accepted rows as hourly CSV with
    a BOM header; append them to the measurement table, creating it when absent.
    """
    parsed = parse_once(spark, pages, out.work)
    envelope_status(parsed).write.mode("append").parquet(out.status)
    rejected_responses(parsed).write.mode("append").parquet(out.quarantine)
    rows = feed_readings(parsed)
    land_hourly_files(rows, out.landing, out.work)
    append_to_table(rows, out.table, out.table_name)
    return rows


@dataclass(frozen=True)
class ManualIngestOutputs:
    work: str
    export: str
    region_counts: str
    table: str
    table_name: str | None = None


def manual_snapshot_ingest(spark: SparkSession, pages: DataFrame, out: ManualIngestOutputs) -> DataFrame:
    """Five fields per accepted item: export a spreadsheet-safe CSV, count rows per region, append.

    The export has a header, no index and a BOM. The table append conforms the five
    columns to the measurement schema by name, other columns NULL and no stamp.
    """
    path = f"{out.work}/manual_rows"
    manual_items(pages).write.mode("overwrite").parquet(path)
    five = spark.read.parquet(path).select(*MANUAL_COLUMNS)
    write_csv_export(five, out.export)
    value_counts(conform(five)).write.mode("overwrite").parquet(out.region_counts)
    append_to_table(five, out.table, out.table_name)
    return five

