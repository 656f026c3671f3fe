-- Per station: first and last stamp, rows, polls and numeric PM counts.
SELECT sidoName AS region, stationName AS station,
  min(collected_at) AS first_seen, max(collected_at) AS last_seen,
  count(*) AS n_rows, count(DISTINCT collected_at) AS n_polls,
  count(*) FILTER (WHERE regexp_full_match(pm10Value, '[+-]?[0-9]+(\.[0-9]+)?')) AS n_pm10,
  count(*) FILTER (WHERE regexp_full_match(pm25Value, '[+-]?[0-9]+(\.[0-9]+)?')) AS n_pm25,
  count(*) FILTER (WHERE dataTime IS NULL) AS n_offline
FROM readings
WHERE collected_at IS NOT NULL
GROUP BY 1, 2
