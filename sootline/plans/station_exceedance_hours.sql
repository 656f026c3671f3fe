-- Per station and local day: readings above 35 (PM2.5) and 80 (PM10), and readings with a value.
WITH v AS (
  SELECT sidoName AS region, stationName AS station, substr(collected_at, 1, 10) AS day,
    CASE WHEN regexp_full_match(pm25Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(pm25Value AS DOUBLE) END AS pm25,
    CASE WHEN regexp_full_match(pm10Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(pm10Value AS DOUBLE) END AS pm10
  FROM readings
  WHERE collected_at IS NOT NULL
)
SELECT region, station, day,
  count(pm25) AS n_pm25, count(*) FILTER (WHERE pm25 > 35) AS n_pm25_over,
  count(pm10) AS n_pm10, count(*) FILTER (WHERE pm10 > 80) AS n_pm10_over
FROM v
GROUP BY region, station, day
