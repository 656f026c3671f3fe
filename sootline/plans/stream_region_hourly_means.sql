-- Mean PM10 and PM2.5 and rows per region and collection hour, over the whole table.
WITH v AS (
  SELECT sidoName AS region,
    substr(collected_at, 1, 13) || ':00' AS hour,
    CASE WHEN regexp_full_match(pm10Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(pm10Value AS DECIMAL(28,6)) * 1000000 AS HUGEINT) END AS avg_pm10,
    CASE WHEN regexp_full_match(pm25Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(pm25Value AS DECIMAL(28,6)) * 1000000 AS HUGEINT) END AS avg_pm25
  FROM readings
  WHERE collected_at IS NOT NULL
), s AS (
  SELECT region, hour,
    sum(avg_pm10) AS avg_pm10_s, count(avg_pm10) AS avg_pm10_n,
    sum(avg_pm25) AS avg_pm25_s, count(avg_pm25) AS avg_pm25_n,
    count(*) AS n_rows
  FROM v
  GROUP BY region, hour
)
SELECT region, hour,
  CASE WHEN avg_pm10_n > 0 THEN sign(avg_pm10_s) * ((abs(avg_pm10_s) * 200 + avg_pm10_n * 1000000) // (2 * avg_pm10_n * 1000000)) / 100 END AS avg_pm10,
  CASE WHEN avg_pm25_n > 0 THEN sign(avg_pm25_s) * ((abs(avg_pm25_s) * 200 + avg_pm25_n * 1000000) // (2 * avg_pm25_n * 1000000)) / 100 END AS avg_pm25, n_rows
FROM s
