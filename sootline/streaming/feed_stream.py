"""Streaming form of the hourly ingest: stored feed responses arriving as a stream.

Each micro-batch parses its payloads once and writes both outputs (measurement rows
and quarantined responses) into folders named by the batch id. A batch replayed after
a failure overwrites its own folders, so each response is ingested exactly once.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..sources.feed import feed_readings, rejected_responses, with_envelope
from ..schema import READING_COLUMNS
from ..sources.sinks import conform

FEED_PAGE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("sido_param", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("num_of_rows", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])


# Files per micro-batch: a backlog is taken in bounded batches, each parsed and cached once.
FILES_PER_BATCH = 100


def stream_feed_pages(
    spark: SparkSession, incoming: str, max_files_per_trigger: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Stored responses arriving as Parquet files under ``incoming`` (a path or glob)."""
    reader = spark.readStream.schema(FEED_PAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(incoming)


def _ingest_batch(table: str, quarantine: str, stream: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        parsed = with_envelope(batch).persist()
        part = f"stream_id={stream}/batch_id={batch_id:012d}"
        conform(feed_readings(parsed)).write.mode("overwrite").parquet(f"{table.rstrip('/')}/{part}")
        rejected_responses(parsed).write.mode("overwrite").parquet(f"{quarantine.rstrip('/')}/{part}")
        parsed.unpersist()

    return run


def start_feed_ingest(
    spark: SparkSession, pages: DataFrame, table: str, quarantine: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start ingesting a stream of responses into the measurement table and the quarantine."""
    stream = f"{zlib.crc32(checkpoint.encode()):08x}"  # each checkpoint numbers its batches from 0, so it gets its own folders
    writer = pages.writeStream.foreachBatch(_ingest_batch(table, quarantine, stream)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The measurement rows written by the streaming ingest (batch folders are one table)."""
    return spark.read.parquet(table).select(*READING_COLUMNS)
