"""Per-station sequence reports against brute-force Python on made-up edge rows."""

import datetime as dt

from sootline.plans.quality import station_name_variants
from sootline.plans.stations import grade_transitions, station_offline_runs, station_rolling_24h
from sootline.schema import READING_COLUMNS, READING_SCHEMA


def rows(spark, items):
    return spark.createDataFrame([tuple(i.get(c) for c in READING_COLUMNS) for i in items], READING_SCHEMA)


def r(station, stamp, **kw):
    return dict(sidoName="R", stationName=station, collected_at=stamp, **kw)


def test_grade_transitions_with_nulls_and_disagreement(spark):
    items = [
        r("A", "2026-01-01 01:00:00", khaiGrade="1"),
        r("A", "2026-01-01 02:00:00", khaiGrade=None),
        r("A", "2026-01-01 03:00:00", khaiGrade=None),
        r("A", "2026-01-01 04:00:00", khaiGrade="2"),
        r("A", "2026-01-01 04:00:00", khaiGrade="3"),
        r("A", "2026-01-01 05:00:00", khaiGrade="3"),
        r("A", None, khaiGrade="4"),
        r("B", "2026-01-01 01:00:00", khaiGrade="2"),
    ]
    got = sorted((x.from_at[11:13], x.to_at[11:13], x.from_grade, x.to_grade) for x in grade_transitions(rows(spark, items)).collect())
    assert got == [("01", "02", "1", None), ("03", "04", None, "3")]


def test_offline_runs_skip_absent_polls(spark):
    items = [
        r("A", "2026-01-01 01:00:00"),
        r("A", "2026-01-01 02:00:00"),
        r("A", "2026-01-01 05:00:00"),
        r("A", "2026-01-01 06:00:00", dataTime="2026-01-01 05:00"),
        r("A", "2026-01-01 07:00:00"),
        r("A", "2026-01-01 07:00:00", dataTime="2026-01-01 06:00"),
        r("A", "2026-01-01 08:00:00"),
    ]
    got = sorted((x.first_at[11:13], x.last_at[11:13], x.n_polls) for x in station_offline_runs(rows(spark, items)).collect())
    assert got == [("01", "05", 3), ("08", "08", 1)]


def brute_rolling(items):
    out = {}
    stamped = [i for i in items if i.get("collected_at")]
    for i in stamped:
        t = dt.datetime.strptime(i["collected_at"], "%Y-%m-%d %H:%M:%S")
        key = (i["sidoName"], i["stationName"], i["collected_at"])
        window = [
            j for j in stamped
            if (j["sidoName"], j["stationName"]) == key[:2]
            and t - dt.timedelta(hours=24) < dt.datetime.strptime(j["collected_at"], "%Y-%m-%d %H:%M:%S") <= t
        ]
        vals = [float(j["pm10Value"]) for j in window if j.get("pm10Value") not in (None, "-")]
        out[key] = (sum(vals) / len(vals) if vals else None, len(vals))
    return out


def test_rolling_window_boundary(spark):
    items = [
        r("A", "2026-01-01 00:00:00", pm10Value="10"),
        r("A", "2026-01-01 00:00:01", pm10Value="20"),
        r("A", "2026-01-02 00:00:00", pm10Value="40"),
        r("A", "2026-01-02 00:00:00", pm10Value="-"),
        r("A", "2026-01-02 00:00:01", pm10Value="1"),
        r("B", "2026-01-02 00:00:00", pm10Value="-"),
    ]
    got = {(x.region, x.station, x.collected_at): (x.mean_pm10, x.n_pm10) for x in station_rolling_24h(rows(spark, items)).collect()}
    assert got == brute_rolling(items)
    assert got[("R", "A", "2026-01-02 00:00:00")] == (30.0, 2)


def test_name_variants_unicode_space(spark):
    # Made-up names with an ideographic space, a no-break space and an inner space.
    items = [
        dict(sidoName="R", stationName="가나"), dict(sidoName="R", stationName="가나　"),
        dict(sidoName="R", stationName=" 가나"), dict(sidoName="R", stationName="가 나"),
        dict(sidoName="S", stationName="가나"),
    ]
    got = [(x.region, x.clean_name, x.variants, x.n_rows) for x in station_name_variants(rows(spark, items)).collect()]
    assert got == [("R", "가나", sorted(["가나", "가나　", " 가나"]), 3)]


def test_quality_edges(spark):
    import datetime as dt

    from sootline.plans.quality import measurement_lag_histogram, missing_value_profile
    from sootline.plans.summaries import collection_gaps, snapshot_catalog

    items = [
        dict(sidoName="R", stationName="A", collected_at="2026-01-01 01:00:10", dataTime="2026-01-01 00:00", pm10Value="5"),
        dict(sidoName="R", stationName="B", collected_at="2026-01-01 01:00:10", dataTime="2026-01-01 02:30", pm10Value="-"),
        dict(sidoName="R", stationName="A", collected_at="2026-01-01 01:40:00", dataTime="2026-01-01 24:00", pm10Value=""),
        dict(sidoName="R", stationName="A", collected_at="2026-01-01 04:00:00", dataTime=None, pm10Value="x1"),
        dict(sidoName=None, stationName="C", collected_at="2026-01-01 99:00:00", dataTime="2026-01-01 04:00"),
    ]
    df = rows(spark, items)
    hist = {x.lag_hours: (x.n, x.share) for x in measurement_lag_histogram(df).collect()}
    assert hist == {1: (1, 0.5), -2: (1, 0.5), None: (3, None)}
    gaps = {x.hour: x.n_polls for x in collection_gaps(df).collect()}
    assert gaps == {"2026-01-01 01:00": 2, "2026-01-01 02:00": 0, "2026-01-01 03:00": 0}
    prof = {(x.region, x.measure): (x.n_rows, x.n_numeric, x.n_dash, x.n_null, x.n_other) for x in missing_value_profile(df).collect()}
    assert prof[("R", "pm10Value")] == (4, 1, 1, 1, 1) and prof[(None, "pm10Value")] == (1, 0, 0, 1, 0)
    cat = {x.collected_at: x for x in snapshot_catalog(df).collect()}
    assert set(cat) == {"2026-01-01 01:00:10", "2026-01-01 01:40:00", "2026-01-01 04:00:00"}
    first = cat["2026-01-01 01:00:10"]
    assert (first.n_rows, first.n_stations, first.local_hour, first.n_offline) == (2, 2, 1, 0)
    assert first.collected_utc == dt.datetime(2025, 12, 31, 16, 0, 10)
