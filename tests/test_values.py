"""Value, time and statistics helpers against plain Python on small made-up rows."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from sootline.functions.times import cutoff_stamp_text, lag_minutes, measure_time, stamp_time
from sootline.functions.values import as_double, grade_label, is_decimal
from sootline.operators.means import grouped_means
from sootline.operators.snapshots import collected_since
from sootline.plans.correlation import correlation_matrix
from sootline.schema import READING_COLUMNS, READING_SCHEMA


def readings(spark, items):
    return spark.createDataFrame([tuple(i.get(c) for c in READING_COLUMNS) for i in items], READING_SCHEMA)


def test_rounded_means_are_exact(spark):
    rng = random.Random(7)
    junk = ["-", None, "", "NaN", "inf", "1e3", " 5", "1.2.3", "1d"]
    rows, expected = [], {}
    for g in range(300):
        digits = rng.choice([1, 2, 3, 4])
        values = []
        for _ in range(rng.randint(0, 12)):
            if rng.random() < 0.2:
                rows.append((g, digits, rng.choice(junk)))
                continue
            v = Decimal(rng.randint(-2000, 200000)) / Decimal(1000)
            text = str(v) if rng.random() < 0.8 else format(v, "f")
            values.append(Decimal(text))
            rows.append((g, digits, text))
        if g % 25 == 0:
            for t in ["1.004", "1.006"]:  # mean exactly 1.005: a tie
                values.append(Decimal(t))
                rows.append((g, digits, t))
        if values:
            q = Decimal(1).scaleb(-digits)
            expected[g] = float((sum(values) / len(values)).quantize(q, rounding=ROUND_HALF_UP))
        else:
            expected[g] = None
    df = spark.createDataFrame(rows, "g int, d int, v string")
    got = {}
    for d in [1, 2, 3, 4]:
        out = grouped_means(df.where(F.col("d") == d), ["g"], [("m", "v", d)])
        got.update({r.g: r.m for r in out.collect()})
    assert got == {g: e for g, e in expected.items() if g in got}
    assert set(got) == {g for g, _, _ in rows}


def test_tie_rounds_away_from_zero(spark):
    df = spark.createDataFrame([("a", "1.004"), ("a", "1.006"), ("b", "-1.004"), ("b", "-1.006")], "k string, v string")
    got = {r.k: r.m for r in grouped_means(df, ["k"], [("m", "v", 2)]).collect()}
    assert got == {"a": 1.01, "b": -1.01}


def test_missing_values_and_labels(spark):
    df = spark.createDataFrame([(x,) for x in ["10", "-", None, "", "NaN", "inf", "1d", "+2.5", "-0.5"]], "v string")
    got = [tuple(r) for r in df.select(is_decimal("v"), as_double("v"), grade_label("v")).collect()]
    assert [g[1] for g in got] == [10.0, None, None, None, None, None, None, 2.5, -0.5]
    labels = spark.createDataFrame([(x,) for x in ["1", "2", "3", "4", None, "9", "2.0"]], "g string")
    assert [r[0] for r in labels.select(grade_label("g")).collect()] == ["좋음", "보통", "나쁨", "매우나쁨", "미측정", "미측정", "미측정"]


def test_times(spark):
    df = spark.createDataFrame(
        [("2026-01-01 24:00", "2026-01-02 00:00:05"), ("2026-01-01 23:00", "2026-01-02 01:30:59"),
         (None, "2026-13-01 00:00:00"), ("2026-1-1 1:00", "2026-01-01 00:00:00")],
        "dataTime string, collected_at string",
    )
    got = df.select(measure_time("dataTime").isNotNull(), stamp_time("collected_at").isNotNull(), lag_minutes()).collect()
    assert [tuple(r) for r in got] == [(False, True, None), (True, True, 150), (False, False, None), (False, True, None)]


def test_trailing_window_edges(spark):
    rows = readings(spark, [
        {"stationName": "at", "collected_at": "2026-01-01 00:00:00"},
        {"stationName": "before", "collected_at": "2025-12-31 23:59:59"},
        {"stationName": "latest", "collected_at": "2026-01-02 00:00:00"},
        {"stationName": "bad", "collected_at": "2026-99-99 00:00:00"},
    ])
    kept = collected_since(rows, dt.timedelta(hours=24))
    assert sorted(r.stationName for r in kept.collect()) == ["at", "latest"]
    # An instant given explicitly: stamps read as UTC keep a row 30 real hours old, read at +09:00 they do not.
    as_of = dt.datetime(2026, 1, 2, 15, 0, tzinfo=dt.timezone.utc)
    old = readings(spark, [{"stationName": "x", "collected_at": "2026-01-01 18:00:00"}])
    assert collected_since(old, dt.timedelta(hours=24), as_of, "+00:00").count() == 1
    assert collected_since(old, dt.timedelta(hours=24), as_of, "+09:00").count() == 0
    assert cutoff_stamp_text(dt.datetime(2026, 1, 2, 0, 0, 0, 500), dt.timedelta(hours=1), "+00:00") == "2026-01-01 23:00:01"


def test_correlation_pairs_and_undefined(spark):
    pairs = [("1", "2"), ("2", "1"), ("3", "5"), (None, "9"), ("7", None)]
    rows = readings(spark, [{"so2Value": a, "coValue": b, "o3Value": "0.5", "collected_at": "2026-01-01 00:00:00"} for a, b in pairs])
    m = {r.pollutant: r for r in correlation_matrix(rows).collect()}
    assert m["so2"].co == m["co"].so2 == 0.721
    assert m["so2"].so2 == 1.0
    assert m["o3"].o3 is None and m["so2"].o3 is None and m["pm10"].pm25 is None
    empty = correlation_matrix(rows.where(F.lit(False))).collect()
    assert len(empty) == 6 and all(v is None for r in empty for v in list(r)[1:])


def test_two_decimal_labels(spark):
    from sootline.functions.stats import half_even, two_decimal_label

    values = [0.125, 0.135, -0.001, 0.7206, None, -0.555]
    df = spark.createDataFrame([(v,) for v in values], "r double")
    got = [tuple(r) for r in df.select(two_decimal_label(F.col("r")), half_even(F.col("r"), 3)).collect()]
    assert [g[0] for g in got] == [f"{v:.2f}" if v is not None else None for v in values]
    assert [g[1] for g in got] == [0.125, 0.135, -0.001, 0.721, None, -0.555]


def test_matrix_matches_pandas_pairwise(spark, sf001):
    import datetime as dt

    import pandas as pd

    from sootline.operators.snapshots import collected_since
    from sootline.schema import POLLUTANTS
    from sootline.sources.tables import read_readings

    window = collected_since(read_readings(spark, sf001), dt.timedelta(days=7))
    values = window.select(*[as_double(src).alias(name) for name, src in POLLUTANTS]).toPandas()
    expected = values.astype(float).corr(method="pearson")
    got = {r.pollutant: r for r in correlation_matrix(window).collect()}
    for a, _ in POLLUTANTS:
        for b, _ in POLLUTANTS:
            e = expected.loc[a, b]
            g = got[a][b]
            if pd.isna(e):
                assert g is None
            else:
                assert abs(g - e) <= 0.0005 + 1e-9
            assert got[a][b] == got[b][a]
