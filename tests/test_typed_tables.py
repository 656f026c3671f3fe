"""The typed history, the typed load of landed files and the archive in a named table, on made-up rows."""

import datetime as dt
import uuid

from sootline.jobs.file_archive import archive_landed_files
from sootline.jobs.history import write_history
from sootline.jobs.typed_load import landing_typed_load
from sootline.schema import READING_COLUMNS
from sootline.sources.hourly_files import land_hourly_files

from .test_station_sequences import rows


def test_history_keeps_the_latest_version(spark, tmp_path):
    base = dict(sidoName="R", stationName="A")
    items = [
        dict(base, collected_at="2026-01-02 00:10:00", dataTime="2026-01-01 24:00", pm10Value="9", khaiGrade="2.0"),
        dict(base, collected_at="2026-01-02 01:10:00", dataTime="2026-01-02 00:00", pm10Value="-", pm25Value="7.5", khaiGrade="3"),
        dict(base, collected_at="2026-01-02 01:10:00", dataTime="2026-01-02 00:00", pm10Value="12", khaiGrade="9"),
        dict(base, collected_at="2026-01-02 01:10:00", dataTime=None, pm10Value="1"),
        dict(base, collected_at="bad", dataTime="2026-01-02 00:00", pm10Value="99"),
        dict(sidoName=None, stationName="A", collected_at="2026-01-02 01:10:00", dataTime="2026-01-02 00:00", khaiGrade="2.0"),
    ]
    for order in (items, items[::-1]):
        got = {r.region: r for r in write_history(rows(spark, order), str(tmp_path / "history")).collect()}
        assert set(got) == {"R", None}
        row = got["R"]
        assert (row.pm10, row.pm25, row.khai_grade, row.collected_at, row.n_polls) == (12.0, None, None, "2026-01-02 01:10:00", 2)
        assert row.measured_at == dt.datetime(2026, 1, 1, 15) and got[None].khai_grade == 2


def test_types_come_from_all_values(spark, tmp_path):
    files = spark.createDataFrame(
        [
            ("/l/a.csv", "stationName,pm10Value,o3Value,dataTime,khaiValue\nA,1,0.5,2026-01-01 01:00,5\nB,+2,,2026-01-01 23:00:10,99999999999999999999\n"),
            ("/l/b.csv", "pm10Value,o3Value,dataTime\n3,7,2026-01-01 02:00\n4,-, 2026-01-01 02:00\n"),
            ("/l/c.csv", "pm10Value\n"), ("/l/d.csv.part", "pm10Value\nx\n"),
        ],
        "file_path string, content string",
    )
    got = {r.column_name: tuple(r)[1:] for r in landing_typed_load(files, str(tmp_path / "typed")).collect()}
    assert len(got) == 29 and all(sum(v[1:]) == 3 for v in got.values())
    assert got["pm10Value"] == ("bigint", 2, 0, 0, 0, 1)
    assert got["o3Value"] == ("string", 0, 1, 0, 1, 1)
    assert got["dataTime"] == ("string", 0, 0, 1, 1, 1)
    assert got["khaiValue"] == ("double", 0, 1, 0, 0, 2)
    assert got["so2Value"] == ("string", 0, 0, 0, 0, 3)
    loaded = spark.read.parquet(str(tmp_path / "typed"))
    assert dict(loaded.dtypes)["pm10Value"] == "bigint" and sorted(r.pm10Value for r in loaded.collect()) == [1, 2, 3, 4]
    assert {tuple(r)[1:] for r in landing_typed_load(files.limit(0), str(tmp_path / "none")).collect()} == {("string", 0, 0, 0, 0, 0)}


def test_texts_survive_the_archive(spark, tmp_path):
    # Made-up names with everything that CSV treats specially.
    names = ['a,b', 'say "so"', "back\\slash", "two\nlines", "win\r\ndows", " edge ", "-", "007", "", '\\"', "plain", "plain"]
    items = [dict(stationName=n, sidoName="R", collected_at=f"2026-01-0{1 + i % 2} 0{i % 3}:00:00") for i, n in enumerate(names)]
    land_hourly_files(rows(spark, items), str(tmp_path / "landing"), "one")
    table = f"archived_{uuid.uuid4().hex}"
    key = lambda row: tuple((v is not None, v or "") for v in row)
    want = sorted((tuple([i["collected_at"][:10], *(i.get(c) or None for c in READING_COLUMNS)]) for i in items), key=key)
    try:
        for _ in range(3):
            loaded = archive_landed_files(spark, str(tmp_path / "landing"), str(tmp_path / "archive"), table, str(tmp_path / "readings"), multiline=True)
            assert sorted(map(tuple, loaded.drop("file_path").collect()), key=key) == want
    finally:
        spark.sql(f"drop table if exists {table}")
