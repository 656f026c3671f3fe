"""One runnable job per report: each takes a session and the folder holding the tables.

These are the functions a scheduler (or a notebook) calls; each opens what it reads
with :mod:`sootline.sources.tables` and hands the DataFrames to the analysis code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .plans import approximate, correlation, feed, landing, quality, regional_patterns, stations, summaries, warehouse
from .session import run_dir
from .sources.tables import read_readings, read_table, table_glob, table_stats as _table_stats


def latest_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``n`` most recently collected rows, newest first, copied unchanged."""
    return warehouse.latest_preview(read_readings(spark, tables_dir, spread=False))


def region_latest_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region in the table-wide latest snapshot: seven means and the row count."""
    return warehouse.region_latest_averages(read_readings(spark, tables_dir, spread=False))


def region_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One region's mean PM2.5, PM10 and index per exact collection stamp, oldest first."""
    return warehouse.region_trend(read_readings(spark, tables_dir))


def station_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ``k`` (region, station) pairs by all-time maximum PM2.5, NULL last."""
    return warehouse.station_peaks(read_readings(spark, tables_dir))


def grade_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per region and raw index grade in the latest snapshot, with the grade's label."""
    return warehouse.grade_distribution(read_readings(spark, tables_dir, spread=False))


def region_recent_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One region's seven means for its ``n`` most recent collection stamps, newest first."""
    return warehouse.region_recent_profile(read_readings(spark, tables_dir))


def region_pm25_24h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean PM2.5 per region over the trailing ``hours`` of collections."""
    return warehouse.region_pm25_24h(read_readings(spark, tables_dir))


def hourly_trend_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National mean PM10 and PM2.5 per measurement hour, for rows collected in ``days``."""
    return warehouse.hourly_trend_7d(read_readings(spark, tables_dir))


def pollutant_correlation_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation matrix of six pollutants over raw rows collected in the trailing ``days``."""
    return correlation.pollutant_correlation_7d(read_readings(spark, tables_dir))


def corr_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long form of the seven-day matrix: 36 labelled cells with a strong-correlation flag."""
    return correlation.corr_cells(read_readings(spark, tables_dir))


def region_pollutant_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and pollutant pair (x before y): unrounded Pearson r and the pair count."""
    return correlation.region_pollutant_correlation(read_readings(spark, tables_dir))


def pm25_pm10_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region, the least-squares line predicting PM2.5 from PM10 over complete rows."""
    return correlation.pm25_pm10_fit(read_readings(spark, tables_dir))


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per non-NULL region, largest first (region breaks ties)."""
    return warehouse.value_counts(read_readings(spark, tables_dir, spread=False))


def head_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ``n`` rows by region, station, stamp and then every other column, NULL first."""
    return warehouse.head_rows(read_readings(spark, tables_dir, spread=False))


def table_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of each input table; fails when one is absent."""
    return _table_stats(spark, tables_dir)


def region_snapshot_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven means and the row count per region and poll snapshot, over all history."""
    return summaries.region_snapshot_averages(read_readings(spark, tables_dir))


def national_snapshot_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nationwide seven means, row count and region count per poll snapshot."""
    return summaries.national_snapshot_averages(read_readings(spark, tables_dir))


def region_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and local collection day: seven means, PM2.5 peak, rows and polls."""
    return summaries.region_daily_summary(read_readings(spark, tables_dir))


def station_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and local collection day: PM10 and PM2.5 means and maxima, and rows."""
    return summaries.station_daily_summary(read_readings(spark, tables_dir))


def region_hour_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diurnal profile per region and measurement hour of day (0-23); '24:00' is dropped."""
    return summaries.region_hour_of_day_profile(read_readings(spark, tables_dir))


def region_grade_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and local day, the share of graded rows in each index grade."""
    return summaries.region_grade_share_daily(read_readings(spark, tables_dir))


def grade_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per poll, region and raw index grade over all history, with the grade's label."""
    return summaries.grade_history(read_readings(spark, tables_dir, spread=False))


def snapshot_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per valid poll stamp: its instant, local day and hour, and its counts."""
    return summaries.snapshot_catalog(read_readings(spark, tables_dir))


def collection_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local hours, from the first to the last poll, with no poll or more than one."""
    return summaries.collection_gaps(read_readings(spark, tables_dir))


def station_rank_in_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations ranked within their region by all-time mean PM2.5 (ties share a rank)."""
    return stations.station_rank_in_region(read_readings(spark, tables_dir))


def station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: first and last stamp, rows, polls, numeric PM counts and offline rows."""
    return stations.station_coverage(read_readings(spark, tables_dir))


def station_latest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's own latest reading, all 29 columns unchanged."""
    return stations.station_latest_reading(read_readings(spark, tables_dir, spread=False))


def grade_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change of a station's index grade between its consecutive polls (NULL is a value)."""
    return stations.grade_transitions(read_readings(spark, tables_dir))


def station_offline_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, maximal runs of consecutive polls where every row had no measurement time."""
    return stations.station_offline_runs(read_readings(spark, tables_dir))


def station_bad_air_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: rows, graded rows, bad and very bad rows, and the bad share of graded rows."""
    return stations.station_bad_air_hours(read_readings(spark, tables_dir, spread=False))


def station_rolling_24h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and poll t, unrounded PM means over the station's rows in (t - 24h, t]."""
    return stations.station_rolling_24h(read_readings(spark, tables_dir))


def reading_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct row once; NULL equals NULL and text compares exactly."""
    return quality.reading_dedup(read_readings(spark, tables_dir, spread=False))


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(stationName, collected_at) keys held by two or more rows, with their distinct-row count."""
    return quality.duplicate_keys(read_readings(spark, tables_dir))


def missing_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region (NULL included) and value column: numeric, dash, empty/NULL and other counts."""
    return quality.missing_value_profile(read_readings(spark, tables_dir))


def stale_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose measurement time lags the collection time by more than ``max_lag_hours``."""
    return quality.stale_readings(read_readings(spark, tables_dir))


def measurement_lag_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per whole-hour lag, with their share of checked rows; unchecked rows have a NULL lag."""
    return quality.measurement_lag_histogram(read_readings(spark, tables_dir))


def station_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that differ only by leading or trailing white space, per region."""
    return quality.station_name_variants(read_readings(spark, tables_dir))


def pm25_exceeds_pm10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region, rows with both PM values, and how many have PM2.5 above PM10."""
    return quality.pm25_exceeds_pm10(read_readings(spark, tables_dir))


def approx_region_pm25_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region: the exact count of PM2.5 values and approximate p50, p90 and p99."""
    return approximate.approx_region_pm25_quantiles(read_readings(spark, tables_dir))


def approx_daily_distinct_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local collection day: exact rows and an estimate of distinct stations (HyperLogLog++)."""
    return approximate.approx_daily_distinct_stations(read_readings(spark, tables_dir))


def landing_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per '.csv' file: records, stations, stamps, and whether every stamp is the file's hour."""
    return landing.landing_file_profile(read_table(spark, tables_dir, "landing_files", spread=True))


def landing_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per '.csv' file: its header, whether it equals the fixed schema, missing and extra names."""
    return landing.landing_schema_drift(read_table(spark, tables_dir, "landing_files"))


def landing_day_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day folder: '.csv' and other file counts, hours present and hours missing."""
    return landing.landing_day_inventory(read_table(spark, tables_dir, "landing_files"))


def landing_row_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed record: file, line, whether it is valid, and why not; unfit records get a table of their own."""
    files = read_table(spark, tables_dir, "landing_files", spread=True)
    landing.quarantined_records(files).write.parquet(f"{run_dir(spark, 'landing_row_validation')}/quarantine")
    return landing.landing_row_validation(files)


def xml_envelope_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each response's HTTP status, well-formedness, result code, paging fields and item count."""
    return feed.xml_envelope_status(read_table(spark, tables_dir, "feed_pages", spread=True))


def feed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per station item of every accepted response, linked to its request."""
    return feed.feed_items(read_table(spark, tables_dir, "feed_pages", spread=True))


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses that cannot be ingested, written unchanged to a table of their own, with the reason."""
    quarantine = f"{run_dir(spark, 'feed_quarantine')}/quarantine"
    feed.rejected_responses(read_table(spark, tables_dir, "feed_pages", spread=True)).write.parquet(quarantine)
    return spark.read.parquet(quarantine).drop("payload")


def feed_page_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll, the pages its first page's totalCount requires and which of them are missing."""
    return feed.feed_page_completeness(read_table(spark, tables_dir, "feed_pages", spread=True))


# Jobs and streams. Each run writes under a fresh folder of the session's shared folder.

def hourly_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest stored feed responses: status, quarantine, hourly CSV landing and table append."""
    from .jobs.feed_ingest import FeedIngestOutputs, hourly_feed_ingest as run
    base = run_dir(spark, "hourly_feed_ingest")
    out = FeedIngestOutputs(f"{base}/work", f"{base}/landing", f"{base}/readings", f"{base}/status", f"{base}/quarantine")
    return run(spark, read_table(spark, tables_dir, "feed_pages", spread=True), out)


def manual_snapshot_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five fields per accepted item: spreadsheet-safe export, rows per region, table append."""
    from .jobs.feed_ingest import ManualIngestOutputs, manual_snapshot_ingest as run
    base = run_dir(spark, "manual_snapshot_ingest")
    out = ManualIngestOutputs(f"{base}/work", f"{base}/export", f"{base}/region_counts", f"{base}/readings")
    return run(spark, read_table(spark, tables_dir, "feed_pages", spread=True), out)


def history_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the measurement table partitioned by local day; rows written per day."""
    from .jobs.compaction import compact_history
    return compact_history(spark, read_readings(spark, tables_dir), f"{run_dir(spark, 'history_compaction')}/by_day")


def readings_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measurement table merged with landed records, written by day: one row per station and stamp."""
    from .jobs.upsert import write_merged
    base = run_dir(spark, "readings_upsert")
    files = read_table(spark, tables_dir, "landing_files", spread=True)
    return write_merged(read_readings(spark, tables_dir), files, f"{base}/readings", f"{base}/unstamped")


def stream_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored responses taken in as a stream, each once; the measurement rows written."""
    from .streaming.feed_stream import read_ingested, start_feed_ingest, stream_feed_pages
    base = run_dir(spark, "stream_feed_ingest")
    pages = stream_feed_pages(spark, table_glob(tables_dir, "feed_pages"))
    start_feed_ingest(spark, pages, f"{base}/readings", f"{base}/quarantine", f"{base}/checkpoint").awaitTermination()
    return read_ingested(spark, f"{base}/readings")


def stream_region_hourly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region-hour PM means kept up to date by a stream; the newest complete version."""
    from .streaming.epochs import read_latest
    from .streaming.readings_streams import start_region_hourly_means, stream_readings
    base = run_dir(spark, "stream_region_hourly_means")
    stream = stream_readings(spark, table_glob(tables_dir, "readings"))
    start_region_hourly_means(stream, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return read_latest(spark, f"{base}/out")


def stream_station_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's latest reading kept by a stream; the newest complete version."""
    from .streaming.epochs import read_latest
    from .streaming.readings_streams import start_station_latest, stream_readings
    base = run_dir(spark, "stream_station_latest")
    stream = stream_readings(spark, table_glob(tables_dir, "readings"))
    start_station_latest(stream, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return read_latest(spark, f"{base}/out")


def stream_bad_air_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for rows graded bad or very bad, appended by a stream, each distinct row once."""
    from .streaming.readings_streams import read_alerts, start_bad_air_alerts, stream_readings
    base = run_dir(spark, "stream_bad_air_alerts")
    stream = stream_readings(spark, table_glob(tables_dir, "readings"))
    start_bad_air_alerts(stream, f"{base}/alerts", f"{base}/checkpoint").awaitTermination()
    return read_alerts(spark, f"{base}/alerts")


def analysis_notebook_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The notebook's table check, analyses and chart specs; one row per written section."""
    from .plans.report import analysis_notebook_report as run
    return run(spark, read_readings(spark, tables_dir), f"{run_dir(spark, 'analysis_notebook_report')}/report")


def station_exceedance_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and local collection day: readings above the PM2.5 and PM10 limits."""
    return stations.station_exceedance_hours(read_readings(spark, tables_dir))


def pm25_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with a PM10 value but no PM2.5 value, with PM2.5 estimated from their region's line."""
    return correlation.pm25_gap_fill(read_readings(spark, tables_dir))


def region_grade_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region, the longest run of consecutive polls whose median index grade is bad or worse."""
    return summaries.region_grade_streaks(read_readings(spark, tables_dir))


def feed_day_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored responses landed as hourly CSV, archived by day and loaded into a named table, read back by name."""
    from .jobs.feed_archive import feed_day_archive as run
    base = run_dir(spark, "feed_day_archive")
    return run(spark, read_table(spark, tables_dir, "feed_pages", spread=True), base, f"readings_{base[-32:]}")


def feed_hourly_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored responses landed in two batches as one CSV file per collection hour; what each file holds."""
    from .jobs.feed_archive import feed_hourly_files as run
    pages = read_table(spark, tables_dir, "feed_pages", spread=True)
    return run(spark, [pages.where("request_id % 2 = 0"), pages.where("request_id % 2 != 0")], run_dir(spark, "feed_hourly_files"))


def station_hourly_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed measurement per station and time from loaded, landed and feed data, the latest version winning."""
    from .jobs.history import pooled_readings, write_history
    files, pages = (read_table(spark, tables_dir, name, spread=True) for name in ("landing_files", "feed_pages"))
    return write_history(pooled_readings(read_readings(spark, tables_dir), files, pages), f"{run_dir(spark, 'station_hourly_history')}/history")


def landing_typed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records loaded with detected types; per column its type and where files disagree."""
    from .jobs.typed_load import landing_typed_load as run
    return run(read_table(spark, tables_dir, "landing_files", spread=True), f"{run_dir(spark, 'landing_typed_load')}/records")


def pm25_next_poll_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's PM2.5 forecast for the polls of the last day, next to the actual and the last value."""
    from .plans.forecast import pm25_next_poll_forecast as run
    return run(read_readings(spark, tables_dir))


def dust_surge_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region, runs of hours with PM10 far above the day before, and whether PM2.5 followed."""
    return regional_patterns.dust_surge_episodes(read_readings(spark, tables_dir))


def region_lead_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every pair of regions and each lag in hours, how well their PM10 levels match."""
    return regional_patterns.region_lead_lag(read_readings(spark, tables_dir))


def station_region_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each station's PM2.5 lies from its region's median, over all polls."""
    return stations.station_region_bias(read_readings(spark, tables_dir))


def feed_landing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection hour, stations delivered by the feed path, the landing path, or only one."""
    return feed.feed_landing_reconciliation(
        read_table(spark, tables_dir, "feed_pages", spread=True),
        read_table(spark, tables_dir, "landing_files", spread=True),
    )
