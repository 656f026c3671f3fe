"""Jobs and reports that must neither lose nor change data, on inputs made up for each case."""

import os

import pytest
from pyspark.sql import functions as F

from sootline.functions.stats import pair_moment_aggs, pearson
from sootline.functions.values import as_decimal, is_decimal
from sootline.jobs.compaction import compact_history
from sootline.operators.snapshots import latest_snapshot
from sootline.schema import READING_COLUMNS
from sootline.sources.fetch import FeedReader
from sootline.sources.landing import landed_records, read_csv_strict, read_landing_files
from sootline.sources.sinks import conform, write_csv_export
from sootline.sources.tables import table_glob
from sootline.streaming.feed_stream import read_ingested, start_feed_ingest, stream_feed_pages
from sootline.streaming.readings_streams import stream_readings


def readings(spark, rows):
    return conform(spark.createDataFrame(rows, "stationName string, sidoName string, collected_at string"))


@pytest.mark.parametrize("value", [0.003, 0.1, 7.7])
def test_a_constant_column_has_no_correlation(spark, value):
    rows = spark.range(1000).repartition(7).select(F.lit(value).alias("x"), F.col("id").cast("double").alias("y"))
    for y, x in (("y", "x"), ("x", "y"), ("x", "x")):
        assert rows.agg(*pair_moment_aggs("m", F.col(y), F.col(x))).select(pearson("m")).first()[0] is None


def test_compacting_one_day_again_leaves_the_others(spark, tmp_path):
    both = readings(spark, [("a", "r", "2026-01-02 03:00:00"), ("b", "r", "2026-01-03 03:00:00"), ("c", "r", None)])
    out = str(tmp_path / "days")
    assert compact_history(spark, both, out).count() == 3
    again = compact_history(spark, both.where("stationName = 'b'").union(both.where("stationName = 'b'")), out)
    assert [tuple(r) for r in again.collect()] == [("2026-01-03", 2)]
    assert spark.read.parquet(out).count() == 4


def test_latest_snapshot_of_a_region_that_is_absent_on_the_last_day(spark, tmp_path):
    out = str(tmp_path / "days")
    compact_history(spark, readings(spark, [("a", "north", "2026-01-02 03:00:00"), ("b", "south", "2026-01-03 03:00:00")]), out)
    table = spark.read.parquet(out).withColumn("day", F.col("day").cast("string"))
    assert [r.stationName for r in latest_snapshot(table.where("sidoName = 'north'")).collect()] == ["a"]


def test_values_that_exact_means_cannot_hold_are_errors(spark):
    row = lambda text: spark.createDataFrame([(text,)], "v string")
    assert row("12\n").select(is_decimal("v")).first()[0] is False
    assert str(row("-1.500000000").select(as_decimal("v")).first()[0]) == "-1.500000"
    for text in ("0.0000004", "9" * 24):
        with pytest.raises(Exception, match="no exact value"):
            row(text).select(as_decimal("v")).collect()


def test_exported_text_reads_back_unchanged(spark, tmp_path):
    names = ['q"x, y', " edge ", "plain"]
    rows = readings(spark, [(n, "r", "2026-01-02 03:00:00") for n in names])
    write_csv_export(rows, str(tmp_path / "export"))
    assert sorted(r.stationName for r in landed_records(read_landing_files(spark, str(tmp_path / "export"))).collect()) == sorted(names)
    rows.write.option("header", True).option("escape", '"').csv(str(tmp_path / "strict"))
    assert 'q"x, y' in {r.stationName for r in read_csv_strict(spark, str(tmp_path / "strict")).collect()}


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_tables_stored_as_folders(spark, tmp_path, parts):
    rows = readings(spark, [(str(i), "r", "2026-01-02 03:00:00") for i in range(9)])
    rows.repartition(parts).write.parquet(str(tmp_path / "readings.parquet"))
    out = str(tmp_path / "out")
    stream = stream_readings(spark, table_glob(str(tmp_path), "readings"))
    stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start(out).awaitTermination()
    assert spark.read.parquet(out).select(*READING_COLUMNS).count() == 9


def test_a_failed_first_page_is_fetched_again_or_an_error(monkeypatch):
    answers = iter([(503, ""), (200, "<response><body><totalCount>250</totalCount></body></response>")])
    monkeypatch.setattr("sootline.sources.fetch._transport", lambda _: lambda *a: next(answers, (503, "")))
    options = {"url": "http://feed.invalid", "numOfRows": "100", "retrySeconds": "1"}
    assert len(FeedReader(options).partitions()) == 3
    with pytest.raises(RuntimeError, match="first page"):
        FeedReader(options).partitions()


def test_a_second_feed_stream_keeps_the_first_ones_rows(spark, sf001, tmp_path):
    counts = []
    for name in "ab":
        pages = stream_feed_pages(spark, table_glob(sf001, "feed_pages"))
        start_feed_ingest(spark, pages, str(tmp_path / "t"), str(tmp_path / "q"), str(tmp_path / name)).awaitTermination()
        counts.append(read_ingested(spark, str(tmp_path / "t")).count())
    assert counts[1] == 2 * counts[0] > 0
