"""Streaming jobs: restarts add nothing, late rows count, results equal the batch forms."""

import os

from pyspark.sql import functions as F

from sootline.plans.stations import latest_per_station
from sootline.schema import READING_COLUMNS, READING_SCHEMA
from sootline.sources.landing import landed_records, read_landing_files
from sootline.streaming.epochs import read_latest
from sootline.streaming.landing_load import load_landed_files
from sootline.streaming.readings_streams import (
    bad_air_alerts, region_hourly_means, start_bad_air_alerts, start_region_hourly_means,
    start_station_latest, stream_readings,
)


def rows(spark, items):
    return spark.createDataFrame([tuple(i.get(c) for c in READING_COLUMNS) for i in items], READING_SCHEMA)


def same(a, b):
    return sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_landing_load_reruns_and_resumes(spark, tmp_path):
    root = tmp_path / "landing" / "c" / "2026-01-01"
    os.makedirs(root)
    header = ",".join(READING_COLUMNS)

    def land(hour, names):
        body = "\n".join(",".join([n] + [""] * 27 + [f"2026-01-01 {hour:02d}:00:00"]) for n in names)
        (root / f"data_2026-01-01_{hour:02d}.csv").write_text("﻿" + header + "\n" + body + "\n", encoding="utf-8")

    table, ckpt = str(tmp_path / "t"), str(tmp_path / "ck")
    land(1, ["A", "B"])
    (root / "data_2026-01-01_02.csv.part").write_text(header + "\nX", encoding="utf-8")
    report = str(tmp_path / "headers")
    load_landed_files(spark, str(tmp_path / "landing"), table, ckpt, header_report=report)
    load_landed_files(spark, str(tmp_path / "landing"), table, ckpt, header_report=report)
    assert spark.read.parquet(table).count() == 2
    checked = spark.read.parquet(report).collect()
    assert len(checked) == 1 and checked[0].matches is True
    land(2, ["C"])
    load_landed_files(spark, str(tmp_path / "landing"), table, ckpt, max_files_per_trigger=1)
    got = spark.read.parquet(table)
    assert sorted(r.stationName for r in got.collect()) == ["A", "B", "C"]
    batch = landed_records(read_landing_files(spark, str(tmp_path / "landing"))).select(*READING_COLUMNS)
    assert same(got.select(*READING_COLUMNS), batch)


def test_kept_tables_match_batch_with_late_rows(spark, tmp_path):
    incoming = str(tmp_path / "in")
    first = [
        {"stationName": "A", "sidoName": "R", "collected_at": "2026-01-02 10:00:00", "pm10Value": "10", "khaiGrade": "3"},
        {"stationName": "A", "sidoName": "R", "collected_at": "2026-01-02 10:00:00", "pm10Value": "10", "khaiGrade": "3"},
        {"stationName": "B", "sidoName": "R", "collected_at": "2026-01-02 11:00:00", "pm10Value": "-", "khaiGrade": "4"},
    ]
    # A day loaded late: older stamps arriving after newer ones.
    late = [
        {"stationName": "A", "sidoName": "R", "collected_at": "2026-01-01 10:00:00", "pm10Value": "30", "khaiGrade": "3"},
        {"stationName": "B", "sidoName": "R", "collected_at": None, "pm10Value": "1"},
    ]
    rows(spark, first).write.mode("append").parquet(incoming)
    ck = {k: str(tmp_path / f"ck_{k}") for k in ("means", "latest", "alerts")}
    out = {k: str(tmp_path / f"out_{k}") for k in ("means", "latest", "alerts")}

    def run_all():
        start_region_hourly_means(stream_readings(spark, incoming), out["means"], ck["means"]).awaitTermination()
        start_station_latest(stream_readings(spark, incoming), out["latest"], ck["latest"]).awaitTermination()
        start_bad_air_alerts(stream_readings(spark, incoming), out["alerts"], ck["alerts"]).awaitTermination()

    run_all()
    rows(spark, late).write.mode("append").parquet(incoming)
    run_all()
    run_all()
    everything = spark.read.schema(READING_SCHEMA).parquet(incoming)
    assert same(read_latest(spark, out["means"]), region_hourly_means(everything))
    assert same(read_latest(spark, out["latest"]).select(*READING_COLUMNS), latest_per_station(everything))
    alerts = spark.read.parquet(out["alerts"])
    assert alerts.count() == 3
    assert same(alerts, bad_air_alerts(everything))
    latest_a = read_latest(spark, out["latest"]).where(F.col("stationName") == "A").first()
    assert latest_a.collected_at == "2026-01-02 10:00:00"


def test_kept_table_prunes_its_own_old_versions(spark, tmp_path):
    incoming = str(tmp_path / "in")
    for hour in range(4):
        rows(spark, [{"stationName": "A", "sidoName": "R", "collected_at": f"2026-01-01 0{hour}:00:00", "pm10Value": "1"}]).write.mode("append").parquet(incoming)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    start_region_hourly_means(stream_readings(spark, incoming, max_files_per_trigger=1), out, ck).awaitTermination()
    versions = sorted(p.name for p in (tmp_path / "out").iterdir() if p.name.startswith("epoch="))
    assert len(versions) == 2
    assert read_latest(spark, out).count() == 4


def test_feed_stream_ingests_each_response_once(spark, odd_dir, tmp_path):
    from sootline.sources.feed import feed_readings, rejected_responses
    from sootline.sources.tables import read_table
    from sootline.streaming.feed_stream import read_ingested, start_feed_ingest, stream_feed_pages

    pages = read_table(spark, odd_dir, "feed_pages")
    incoming = str(tmp_path / "incoming")
    parts = [pages.where(F.col("request_id") % 3 == k) for k in range(3)]
    table, quarantine, ck = (str(tmp_path / n) for n in ("table", "quarantine", "ck"))

    def run():
        start_feed_ingest(spark, stream_feed_pages(spark, incoming), table, quarantine, ck).awaitTermination()

    parts[0].write.mode("append").parquet(incoming)
    parts[1].write.mode("append").parquet(incoming)
    run()
    run()
    parts[2].write.mode("append").parquet(incoming)
    run()
    assert same(read_ingested(spark, table), feed_readings(pages))
    got_rejects = sorted(r.request_id for r in spark.read.parquet(quarantine).collect())
    assert got_rejects == sorted(r.request_id for r in rejected_responses(pages).collect())
