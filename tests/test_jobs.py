"""Round trips and reruns of the batch jobs on small made-up inputs."""

import os

import pytest
from pyspark.sql import functions as F

from sootline.jobs.compaction import compact_history
from sootline.jobs.upsert import merge_by_key
from sootline.schema import READING_COLUMNS
from sootline.sources.tables import read_readings

HEADER = ",".join(READING_COLUMNS)


def reading(**values):
    return tuple(values.get(c) for c in READING_COLUMNS)


def frame(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in READING_COLUMNS))


def write(path, text, mtime=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    if mtime:
        os.utime(path, (mtime, mtime))


def test_compaction_keeps_every_row(spark, odd_dir, tmp_path):
    readings = read_readings(spark, odd_dir, spread=False)
    per_day = compact_history(spark, readings, str(tmp_path / "by_day"))
    assert per_day.agg(F.sum("n_rows")).first()[0] == readings.count()
    written = spark.read.parquet(str(tmp_path / "by_day")).select(*READING_COLUMNS)
    assert written.exceptAll(readings).count() == 0 and readings.exceptAll(written).count() == 0
    assert per_day.where("day IS NULL").first().n_rows == readings.where("collected_at IS NULL").count()


def test_upsert_precedence_and_rerun(spark):
    t = "2026-01-01 01:00:00"
    table = frame(spark, [
        reading(stationName="A", collected_at=t, pm10Value="1"),
        reading(stationName="A", collected_at=t, pm10Value="2"),
        reading(stationName="B", collected_at=t, pm10Value="5"),
        reading(stationName="C", collected_at=None, pm10Value="9"),
    ])
    cols = ", ".join(f"{c} string" for c in READING_COLUMNS)
    landed = spark.createDataFrame(
        [
            ("f1", "2026-01-01 00:00:00", 1, *reading(stationName="B", collected_at=t, pm10Value="6")),
            ("f2", "2026-01-01 00:00:09", 1, *reading(stationName="B", collected_at=t, pm10Value="7")),
            ("f2", "2026-01-01 00:00:09", 2, *reading(stationName="B", collected_at=t, pm10Value="8")),
        ],
        f"file_path string, modified_at string, line_no bigint, {cols}",
    ).withColumn("modified_at", F.to_timestamp("modified_at"))
    merged = merge_by_key(table, landed)
    got = {r.stationName: r.pm10Value for r in merged.collect()}
    assert got == {"A": "2", "B": "8"}
    again = merge_by_key(merged, landed)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_upsert_day_table_rewrites_only_touched_days(spark, tmp_path):
    from sootline.jobs.upsert import upsert_day_table

    table = frame(spark, [
        reading(stationName="A", collected_at="2026-01-01 01:00:00", pm10Value="1"),
        reading(stationName="A", collected_at="2026-01-02 01:00:00", pm10Value="2"),
        reading(stationName="Z", collected_at=None, pm10Value="0"),
    ])
    root = str(tmp_path / "by_day")
    compact_history(spark, table, root)
    # Made-up landed file: replaces one key of 2026-01-02, adds one key, and holds a row without a stamp.
    content = HEADER + "\n" + "\n".join([
        ",".join(["A"] + [""] * 5 + ["", "", "9"] + [""] * 19 + ["2026-01-02 01:00:00"]),
        ",".join(["B"] + [""] * 27 + ["2026-01-02 02:00:00"]),
        ",".join(["C"] + [""] * 28),
    ]) + "\n"
    files = spark.createDataFrame(
        [("landing/x/2026-01-02/data_2026-01-02_01.csv", content)], "file_path string, content string"
    ).selectExpr("file_path", "timestamp'2026-01-02 03:00:00' AS modified_at", "content")
    assert upsert_day_table(spark, root, files, str(tmp_path / "staging")) == 1
    after = spark.read.parquet(root)
    got = {(r.stationName, r.collected_at): r.pm10Value for r in after.collect()}
    assert got == {
        ("A", "2026-01-01 01:00:00"): "1",
        ("A", "2026-01-02 01:00:00"): "9",
        ("B", "2026-01-02 02:00:00"): None,
        ("Z", None): "0",
    }
    assert upsert_day_table(spark, root, files, str(tmp_path / "staging2")) == 1
    again = {(r.stationName, r.collected_at): r.pm10Value for r in spark.read.parquet(root).collect()}
    assert again == got
    assert spark.read.parquet(str(tmp_path / "staging" / "unstamped")).where("origin = 'landed'").count() == 1


def test_union_stamp_and_strict_csv(spark, tmp_path):
    import datetime as dt

    from py4j.protocol import Py4JJavaError
    from pyspark.errors import PySparkException

    from sootline.operators.frames import stamp_poll, union_by_name
    from sootline.sources.landing import read_csv_strict

    wide = frame(spark, [reading(stationName="A", pm10Value="1")])
    five = spark.createDataFrame([("B", "2026-01-01 01:00", "2", "3", "R")], "stationName string, dataTime string, pm10Value string, pm25Value string, sidoName string")
    both = union_by_name([wide, five])
    assert both.columns == READING_COLUMNS and both.count() == 2
    instant = dt.datetime(2026, 1, 1, 15, 59, 59, 900000, tzinfo=dt.timezone.utc)
    assert {r.collected_at for r in stamp_poll(both, instant).collect()} == {"2026-01-02 00:59:59"}
    good = tmp_path / "good"
    write(str(good / "a.csv"), "﻿" + HEADER + "\n" + ",".join(["A"] + [""] * 28) + "\n")
    assert read_csv_strict(spark, str(good)).first().stationName == "A"
    bad = tmp_path / "bad"
    write(str(bad / "b.csv"), "mangName,stationName\nX,Y\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv_strict(spark, str(bad)).collect()


def test_notebook_report_writes_sections(spark, sf001, tmp_path):
    import json

    from sootline.plans.report import analysis_notebook_report

    out = tmp_path / "report"
    summary = {r.section: r for r in analysis_notebook_report(spark, read_readings(spark, sf001), str(out)).collect()}
    assert set(summary) == {"table_check", "region_pm25_24h", "hourly_trend_7d", "pollutant_correlation_7d", "corr_cells"}
    assert summary["corr_cells"].n_rows == 36 and summary["pollutant_correlation_7d"].n_rows == 6
    spec = json.loads((out / "region_pm25_24h.vl.json").read_text(encoding="utf-8"))
    assert spec["mark"] == "bar" and spec["data"]["url"] == "region_pm25_24h.csv"
    assert (out / "region_pm25_24h.csv").read_text(encoding="utf-8").startswith("region,")
    trend = json.loads((out / "hourly_trend_7d.vl.json").read_text(encoding="utf-8"))
    assert trend["transform"][0]["fold"] == ["avg_pm10", "avg_pm25"]
    check = spark.read.parquet(str(out / "table_check" / "parquet")).first()
    assert check.n_rows == read_readings(spark, sf001).count() and check.n_columns == 29
