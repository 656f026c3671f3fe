"""Reports and jobs that keep whole rows short on their way, or leave them where they are. All rows here are made up for the tests."""

import datetime as dt
import itertools

from pyspark.sql import functions as F

from sootline.functions.rows import row_text, split_row
from sootline.jobs.history import station_hourly_history
from sootline.jobs.upsert import _merged, merge_by_key
from sootline.plans.quality import reading_dedup
from sootline.plans.stations import station_coverage, station_latest_reading, station_rolling_24h
from sootline.schema import READING_COLUMNS, READING_SCHEMA


def readings(spark, *rows):
    return spark.createDataFrame([tuple(r.get(c) for c in READING_COLUMNS) for r in rows], READING_SCHEMA)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_readings_come_without_a_shuffle_of_all_rows(spark):
    a, b = {"sidoName": "r", "stationName": "a"}, {"sidoName": None, "stationName": "b"}
    rows = readings(
        spark, a | {"collected_at": "2026-01-01 00:00:00"}, a | {"collected_at": "2026-01-02 00:00:00", "khaiValue": "1"},
        a | {"collected_at": "2026-01-02 00:00:00", "khaiValue": "2"}, b | {"collected_at": "2025-01-01 00:00:00"}, b | {"collected_at": "2025"}, b,
    )
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        latest = station_latest_reading(rows)
        assert "SortMergeJoin" not in plan(latest)
        got = {(r.stationName, r.collected_at, r.khaiValue) for r in latest.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == {("a", "2026-01-02 00:00:00", "2"), ("b", "2025-01-01 00:00:00", None)}


def test_row_texts_sort_like_rows_and_give_them_back(spark):
    texts = [None, "", "\x00", "\x01", "\x02", "\x02\x02", "\x03", "a", "a\x00", "a\x01b", "가"]
    rows = list(itertools.product(texts, repeat=2))
    df = spark.createDataFrame(rows, "a string, b string").withColumn("row", row_text(["a", "b"]))
    assert {tuple(r) for r in split_row(df.select("row"), "row", ["a", "b"]).collect()} == set(rows)
    by_text = [(r.a, r.b) for r in df.orderBy("row").collect()]
    assert by_text == [(r.a, r.b) for r in df.orderBy(F.asc_nulls_first("a"), F.asc_nulls_first("b")).collect()]


def test_merge_moves_rows_as_one_text(spark):
    row = {"stationName": "a", "collected_at": "2026-01-01 00:00:00"}
    table = readings(spark, row | {"khaiValue": "9"}, row | {"khaiValue": "10"}, row | {"stationName": "b", "khaiValue": "1"}, row | {"stationName": "b"})
    landed = readings(spark, row | {"khaiValue": "1"}).select(
        "*", F.lit(dt.datetime(2026, 1, 1)).alias("modified_at"), F.lit("f.csv").alias("file_path"), F.lit(1).cast("bigint").alias("line_no")
    )
    assert _merged(table, landed).columns == ["stationName", "collected_at", "row"]
    assert {(r.stationName, r.khaiValue) for r in merge_by_key(table, landed).collect()} == {("a", "1"), ("b", "1")}


def test_history_reads_only_columns_that_can_matter(spark, tmp_path):
    row = {"sidoName": "r", "stationName": "a", "dataTime": "2026-01-01 00:00", "collected_at": "2026-01-01 00:10:00", "khaiGrade": "2"}
    readings(spark, row | {"pm10Value": "3", "pm25Flag": "z"}, row | {"pm10Value": "4", "so2Grade": "1"}).write.parquet(f"{tmp_path}/rows")
    history = station_hourly_history(spark.read.schema(READING_SCHEMA).parquet(f"{tmp_path}/rows"))
    assert "pm25Flag" not in plan(history)
    assert [(r.pm10, r.pm25, r.khai_grade, r.n_polls) for r in history.collect()] == [(4.0, None, 2, 1)]


def test_distinct_rows_travel_as_one_text(spark):
    row = {"stationName": "a", "khaiValue": ""}
    distinct = reading_dedup(readings(spark, row, row, row | {"khaiValue": None}, row | {"stationName": "a "}))
    assert "keys=[row" in plan(distinct)
    assert {(r.stationName, r.khaiValue) for r in distinct.collect()} == {("a", ""), ("a", None), ("a ", "")} and distinct.count() == 3


def test_coverage_sorts_no_polls(spark):
    stamps = ["2026-01-01 00:00:00", "2026-01-01 00:00:00", "2026-01-02 00:00:00", "0", "2026-01-02 00:00:00\n", None]
    coverage = station_coverage(readings(spark, *[{"stationName": "a", "collected_at": s} for s in stamps]))
    assert plan(coverage).count("HashAggregate") >= 4  # per poll and per station; before, the second one sorted
    r = coverage.first()
    assert (r.first_seen, r.last_seen, r.n_rows, r.n_polls, r.n_offline) == ("0", "2026-01-02 00:00:00\n", 5, 4, 5)


def test_rolling_means_group_by_stamps_as_numbers(spark):
    row = {"sidoName": "r", "stationName": "a"}
    values = {"2026-01-01 00:00:00": "1", "2026-01-01 23:59:59": "2", "2026-01-02 00:00:00": "6", "x": "9"}
    rolled = station_rolling_24h(readings(spark, *[row | {"collected_at": t, "pm10Value": v} for t, v in values.items()]))
    assert "stamp#" in plan(rolled)
    got = {r.collected_at: (r.mean_pm10, r.n_pm10) for r in rolled.collect()}
    assert got == {"2026-01-01 00:00:00": (1.0, 1), "2026-01-01 23:59:59": (1.5, 2), "2026-01-02 00:00:00": (4.0, 2)}
