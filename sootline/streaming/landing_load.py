"""Incremental load of landed hourly CSV files into their own table, each file exactly once.

The file source remembers which files it has taken in the checkpoint, and the Parquet
sink commits each micro-batch in its own log, so rerunning or restarting after a stop
adds no rows and loses none. Records bind to the fixed schema by header name.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..plans.landing import landing_schema_drift
from ..schema import READING_COLUMNS
from ..sources.landing import landed_records, stream_landing_files


def start_landing_load(
    spark: SparkSession,
    landing_root: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    table_name: str | None = None,
    consumed: str | None = None,
) -> StreamingQuery:
    """Start the load; with ``available_now`` it takes every file present, then stops.

    ``table`` is a folder. With ``table_name`` the first load also creates a catalog table of that
    name over it. With ``consumed``, files that are loaded move to that folder (see
    :func:`~sootline.sources.landing.stream_landing_files`).
    """
    files = stream_landing_files(spark, landing_root, max_files_per_trigger, consumed)
    records = landed_records(files).select(*READING_COLUMNS)
    writer = (
        records.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.toTable(table_name) if table_name else writer.start()


def start_header_check(
    spark: SparkSession,
    landing_root: str,
    report: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Check each arriving file's header against the fixed schema; one report row per file."""
    files = stream_landing_files(spark, landing_root, max_files_per_trigger)
    writer = (
        landing_schema_drift(files).writeStream.format("parquet")
        .option("path", report)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def load_landed_files(
    spark: SparkSession,
    landing_root: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    header_report: str | None = None,
    table_name: str | None = None,
    consumed: str | None = None,
) -> None:
    """Take in every landed file not yet loaded, then return.

    With ``header_report``, each new file's header is also checked against the fixed
    schema and reported there (its own checkpoint sits beside the load's). The load would take
    files away from that check, so it can't be combined with ``consumed``.
    """
    if header_report and consumed:
        raise ValueError("files can't move away while their headers are checked: give header_report or consumed")
    queries = [start_landing_load(spark, landing_root, table, checkpoint, max_files_per_trigger, table_name=table_name, consumed=consumed)]
    if header_report:
        queries.append(
            start_header_check(spark, landing_root, header_report, f"{checkpoint.rstrip('/')}_headers", max_files_per_trigger)
        )
    for q in queries:
        q.awaitTermination()
