"""Surges, lead and lag, station bias and forecasts against hand-made or brute-force results."""

import math
import random

import numpy as np

from sootline.plans.forecast import pm25_next_poll_forecast
from sootline.plans.regional_patterns import dust_surge_episodes, region_lead_lag
from sootline.plans.stations import station_region_bias

from .test_station_sequences import rows


def reading(region, station="A", **kw):
    return dict(sidoName=region, stationName=station, **kw)


def test_surge_spans_midnight_and_an_hour_without_values(spark):
    items = [
        reading("R", dataTime="2026-01-01 22:00", pm10Value="10", pm25Value="5"),
        reading("R", dataTime="2026-01-01 23:00", pm10Value="10"),
        reading("R", dataTime="2026-01-01 24:00", pm10Value="30", pm25Value="6"),
        reading("R", dataTime="2026-01-02 01:00", pm10Value="-"),
        reading("R", dataTime="2026-01-02 02:00", pm10Value="60", pm25Value="-"),
        reading("R", dataTime="2026-01-02 03:00", pm10Value="10"),
        reading("R", dataTime="24:00", pm10Value="999"),
        reading("S", dataTime="2026-01-01 22:00", pm10Value="0"),
        reading("S", dataTime="2026-01-01 23:00", pm10Value="50"),
    ]
    got = [tuple(r) for r in dust_surge_episodes(rows(spark, items)).collect()]
    assert len(got) == 1
    assert got[0][:5] == ("R", "2026-01-02 00:00", "2026-01-02 02:00", 2, 60.0) and got[0][7] is True
    assert math.isclose(got[0][5], 3.6) and math.isclose(got[0][6], 1.2)


def test_lead_lag_matches_brute_force(spark):
    draw = random.Random(3)
    levels = {(region, h): draw.randint(1, 90) for region in "PQ" for h in range(20) if draw.random() < 0.8}
    levels |= {("C", h): 7 for h in range(20)}
    items = [reading(region, dataTime=f"2026-01-01 {h:02}:30", pm10Value=str(v)) for (region, h), v in levels.items()]
    items.append(reading("none", dataTime="2026-01-01 05:00", pm10Value="-"))
    got = {(r.from_region, r.to_region, r.lag_hours): (r.r, r.n_hours) for r in region_lead_lag(rows(spark, items), 3).collect()}
    assert len(got) == 4 * 3 * 4
    for (a, b, lag), (r, n) in got.items():
        pairs = [(v, levels[b, h + lag]) for (region, h), v in levels.items() if region == a and (b, h + lag) in levels]
        assert n == len(pairs)
        if "C" in (a, b) or n < 2:
            assert r is None
        else:
            assert math.isclose(r, np.corrcoef(np.array(pairs).T)[0, 1], abs_tol=1e-9)


def test_bias_against_the_regional_median(spark):
    items = [
        reading("R", s, collected_at=f"2026-01-01 0{h}:00:00", pm25Value=v)
        for h, values in enumerate([("10", "20", "40"), ("10", "-", "30"), ("5", None, "-")])
        for s, v in zip("ABC", values)
    ]
    items += [dict(items[0])]  # the same poll loaded twice
    got = {r.station: tuple(r)[2:] for r in station_region_bias(rows(spark, items)).collect()}
    assert got == {"A": (2, -10.0, 0.0, 1.0), "B": (1, 0.0, 0.0, 0.0), "C": (2, 15.0, 1.0, 0.0)}


def test_forecast_rests_on_earlier_polls_only(spark):
    draw = random.Random(5)
    items = [
        reading("R", s, collected_at=f"2026-01-{d:02} {h:02}:00:00", pm25Value=str(draw.randint(5, 60)))
        for s in "AB" for d in (1, 2, 3, 4) for h in range(24)
    ]
    before = {(r.station, r.collected_at): r for r in pm25_next_poll_forecast(rows(spark, items)).collect()}
    assert len(before) == 48
    changed = [dict(i, pm25Value="900") if i["collected_at"] >= "2026-01-04 12" else i for i in items]
    after = {(r.station, r.collected_at): r for r in pm25_next_poll_forecast(rows(spark, changed)).collect()}
    for key, row in before.items():
        assert math.isfinite(row.forecast)
        if key[1] <= "2026-01-04 12:00:00":
            assert after[key].forecast == row.forecast
    error = lambda name: sum(abs(r[name] - r.actual) for r in before.values())
    assert error("forecast") <= error("last_value")
    assert pm25_next_poll_forecast(rows(spark, items[:0])).collect() == []
