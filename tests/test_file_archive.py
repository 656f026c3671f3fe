"""Hourly landing files and the archive that outlives them, on made-up readings."""

import os
import uuid

import pytest

from sootline.jobs import file_archive
from sootline.jobs.file_archive import archive_landed_files, removable_files


@pytest.fixture
def table(spark):
    name = f"archive_{uuid.uuid4().hex}"
    yield name
    spark.sql(f"drop table if exists {name}")


def readings(spark, rows):
    return spark.createDataFrame(rows, "stationName string, pm10Value string, collected_at string")


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def contents(df):
    return sorted((r.day, r.file_path, r.stationName, r.pm10Value) for r in df.collect())


def test_late_and_corrected_files_join_days_whose_files_are_gone(spark, tmp_path, table):
    land, run = tmp_path / "land +ä%20", lambda: archive_landed_files(spark, str(land), str(tmp_path / "archive"), table, str(tmp_path / "table"))

    def remove():
        for path in removable_files(spark, str(land), str(tmp_path / "archive")):
            os.remove(path.removeprefix("file:"))

    early, late, next_day = (f"c/2026-01-0{d}/data_2026-01-0{d}_{h}.csv" for d, h in ((2, "01"), (2, "13"), (3, "01")))
    write(land / early, "stationName,pm10Value\nA,19\nA,19\n")
    write(land / next_day, "pm10Value,stationName\r\n7,Z\r\n")
    write(land / f"{early}.part", "stationName\nno\n")
    write(land / "c/manual.csv", "stationName\nno\n")
    first = [("2026-01-02", early, "A", "19")] * 2 + [("2026-01-03", next_day, "Z", "7")]
    assert contents(run()) == first
    remove()
    assert sorted(p.name for p in land.rglob("*.csv*")) == ["data_2026-01-02_01.csv.part", "manual.csv"]
    write(land / late, 'stationName,pm10Value\n"B, b",\n')
    assert contents(run()) == sorted(first + [("2026-01-02", late, "B, b", None)], key=str)
    remove()
    write(land / early, "stationName,pm10Value\nA,18\nA,18\n")  # as long as before
    corrected = [(d, f, s, "18" if v == "19" else v) for d, f, s, v in first]
    assert contents(run()) == sorted(corrected + [("2026-01-02", late, "B, b", None)], key=str) == contents(run())
    write(land / next_day, "pm10Value,stationName\n")
    assert {r[0] for r in contents(run())} == {"2026-01-02"}


def test_a_run_that_stops_midway_is_made_good(spark, tmp_path, table, monkeypatch):
    places = [str(tmp_path / x) for x in ("land", "archive")]
    write(tmp_path / "land/2026-01-02/a.csv", "stationName\nA\n")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(file_archive, "load_days", stop)
        with pytest.raises(KeyboardInterrupt):
            archive_landed_files(spark, *places, table, str(tmp_path / "table"))
    os.remove(tmp_path / "land/2026-01-02/a.csv")
    assert [r.stationName for r in archive_landed_files(spark, *places, table, str(tmp_path / "table")).collect()] == ["A"]
