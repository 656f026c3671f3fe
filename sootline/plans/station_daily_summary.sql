-- Per station and local day: PM means and maxima.
WITH v AS (
  SELECT sidoName AS region,
    stationName AS station,
    substr(collected_at, 1, 10) AS day,
    pm10Value,
    pm25Value,
    CASE WHEN regexp_full_match(pm10Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(pm10Value AS DECIMAL(28,6)) * 1000000 AS HUGEINT) END AS avg_pm10,
    CASE WHEN regexp_full_match(pm25Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(pm25Value AS DECIMAL(28,6)) * 1000000 AS HUGEINT) END AS avg_pm25
  FROM readings
  WHERE collected_at IS NOT NULL
), s AS (
  SELECT region, station, day,
    sum(avg_pm10) AS avg_pm10_s, count(avg_pm10) AS avg_pm10_n,
    sum(avg_pm25) AS avg_pm25_s, count(avg_pm25) AS avg_pm25_n,
    max(CASE WHEN regexp_full_match(pm10Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(pm10Value AS DOUBLE) END) AS max_pm10,
    max(CASE WHEN regexp_full_match(pm25Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(pm25Value AS DOUBLE) END) AS max_pm25,
    count(*) AS n_rows
  FROM v
  GROUP BY region, station, day
)
SELECT region, station, day,
  CASE WHEN avg_pm10_n > 0 THEN sign(avg_pm10_s) * ((abs(avg_pm10_s) * 200 + avg_pm10_n * 1000000) // (2 * avg_pm10_n * 1000000)) / 100 END AS avg_pm10,
  CASE WHEN avg_pm25_n > 0 THEN sign(avg_pm25_s) * ((abs(avg_pm25_s) * 200 + avg_pm25_n * 1000000) // (2 * avg_pm25_n * 1000000)) / 100 END AS avg_pm25, max_pm10, max_pm25, n_rows
FROM s
