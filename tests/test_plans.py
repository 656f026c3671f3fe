"""Plan shape and partitioning independence of the reports."""

import pytest

from sootline.plans import correlation, summaries, warehouse
from sootline.sources.tables import read_readings


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        warehouse.latest_preview, warehouse.region_latest_averages, warehouse.region_trend,
        warehouse.station_peaks, warehouse.grade_distribution, warehouse.region_recent_profile,
        warehouse.region_pm25_24h, warehouse.hourly_trend_7d, correlation.pollutant_correlation_7d,
    ],
)
def test_no_python_in_reports(spark, sf001, build):
    text = plan_text(build(read_readings(spark, sf001)))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_latest_snapshot_and_window_reach_the_scan(spark, sf001):
    latest = plan_text(warehouse.region_latest_averages(read_readings(spark, sf001, spread=False)))
    assert "PushedFilters: [IsNotNull(collected_at), EqualTo(collected_at," in latest
    window = plan_text(warehouse.region_pm25_24h(read_readings(spark, sf001, spread=False)))
    assert "GreaterThanOrEqual(collected_at," in window


@pytest.mark.parametrize("n", [0, 1, 4, 7, 8, 20])
def test_previews_equal_a_full_sort_with_nulls_and_ties(spark, n):
    from sootline.schema import READING_COLUMNS, READING_SCHEMA

    keys = [("2026-01-02", "B", "x"), ("2026-01-02", "A", "y"), ("2026-01-01", "A", "y"), ("2026-01-01", "A", "y"),
            (None, "A", None), (None, None, "z"), ("2026-01-03", None, None), ("2026-01-02", "C", "x")]
    rows = [{"collected_at": c, "sidoName": r, "stationName": s, "khaiValue": str(i)} for i, (c, r, s) in enumerate(keys)]
    readings = spark.createDataFrame([tuple(r.get(c) for c in READING_COLUMNS) for r in rows], READING_SCHEMA)
    low = lambda v: (v is not None, v or "")
    head = sorted(rows, key=lambda r: [low(r[c]) for c in ("sidoName", "stationName", "collected_at", "khaiValue")])
    newest = sorted(rows, key=lambda r: [low(r[c]) for c in ("sidoName", "stationName", "khaiValue")])
    newest = sorted(newest, key=lambda r: low(r["collected_at"]), reverse=True)
    assert [r.khaiValue for r in warehouse.head_rows(readings, n).collect()] == [r["khaiValue"] for r in head[:n]]
    assert [r.khaiValue for r in warehouse.latest_preview(readings, n).collect()] == [r["khaiValue"] for r in newest[:n]]


def test_previews_filter_at_the_scan(spark, sf001):
    readings = read_readings(spark, sf001)
    assert "GreaterThanOrEqual(collected_at," in plan_text(warehouse.latest_preview(readings))
    assert "LessThan(sidoName," in plan_text(warehouse.head_rows(readings))


def test_scans_are_spread_only_on_request(spark, sf001):
    assert "Exchange" not in plan_text(read_readings(spark, sf001))
    spark.conf.set("sootline.spread.tasks", "5")
    try:
        assert read_readings(spark, sf001).rdd.getNumPartitions() == 5
    finally:
        spark.conf.unset("sootline.spread.tasks")


def test_results_do_not_depend_on_partitioning(spark, sf001):
    base = read_readings(spark, sf001, spread=False)
    one = summaries.region_snapshot_averages(base.repartition(1)).collect()
    many = summaries.region_snapshot_averages(base.repartition(13)).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


def test_grade_counts_add_up_to_station_counts(spark, sf001):
    r = read_readings(spark, sf001)
    grades = warehouse.grade_distribution(r).groupBy("region").sum("n_stations").collect()
    averages = warehouse.region_latest_averages(r).collect()
    assert {g.region: g["sum(n_stations)"] for g in grades} == {a.region: a.n_stations for a in averages}


def test_day_partitioned_table_prunes_and_agrees(spark, sf001, tmp_path):
    from sootline.jobs.compaction import compact_history
    from sootline.sources.tables import read_readings_by_day

    flat = read_readings(spark, sf001, spread=False)
    compact_history(spark, flat, str(tmp_path / "by_day"))
    by_day = read_readings_by_day(spark, str(tmp_path / "by_day"))
    for build in (warehouse.region_latest_averages, warehouse.region_pm25_24h, warehouse.hourly_trend_7d,
                  correlation.pollutant_correlation_7d):
        a = sorted(map(tuple, build(flat).collect()), key=repr)
        b = sorted(map(tuple, build(by_day).collect()), key=repr)
        assert a == b
    text = plan_text(warehouse.region_latest_averages(by_day))
    assert "PartitionFilters: [isnotnull(day" in text and "= 2026-04-27" in text
    window = plan_text(warehouse.region_pm25_24h(by_day))
    assert "PartitionFilters: [isnotnull(day" in window and ">= 2026-04-26" in window


def test_results_do_not_depend_on_session_zone_or_ansi(spark, sf001):
    from sootline.plans import feed, quality
    from sootline.sources.tables import read_table

    def run():
        r = read_readings(spark, sf001, spread=False)
        pages = read_table(spark, sf001, "feed_pages")
        out = {}
        for name, df in {
            "catalog": summaries.snapshot_catalog(r),
            "gaps": summaries.collection_gaps(r),
            "lags": quality.measurement_lag_histogram(r),
            "window": warehouse.region_pm25_24h(r),
            "polls": feed.feed_page_completeness(pages),
        }.items():
            out[name] = sorted((tuple(v.timestamp() if hasattr(v, "timestamp") else v for v in row) for row in df.collect()), key=repr)
        return out

    before = run()
    zone, ansi = spark.conf.get("spark.sql.session.timeZone"), spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        after = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.ansi.enabled", ansi)
    assert before == after
