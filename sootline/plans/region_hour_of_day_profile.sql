-- Per region and measurement hour of day: PM and ozone means.
WITH v AS (
  SELECT sidoName AS region,
    CAST(substr(dataTime, 12, 2) AS INTEGER) AS hour_of_day,
    CASE WHEN regexp_full_match(pm10Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(pm10Value AS DECIMAL(28,6)) * 1000000 AS HUGEINT) END AS avg_pm10,
    CASE WHEN regexp_full_match(pm25Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(pm25Value AS DECIMAL(28,6)) * 1000000 AS HUGEINT) END AS avg_pm25,
    CASE WHEN regexp_full_match(o3Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(o3Value AS DECIMAL(28,6)) * 1000000 AS HUGEINT) END AS avg_o3
  FROM readings
  WHERE (regexp_full_match(dataTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-9]{2}') AND try_strptime(dataTime, '%Y-%m-%d %H:%M') IS NOT NULL)
), s AS (
  SELECT region, hour_of_day,
    sum(avg_pm10) AS avg_pm10_s, count(avg_pm10) AS avg_pm10_n,
    sum(avg_pm25) AS avg_pm25_s, count(avg_pm25) AS avg_pm25_n,
    sum(avg_o3) AS avg_o3_s, count(avg_o3) AS avg_o3_n,
    count(*) AS n_rows
  FROM v
  GROUP BY region, hour_of_day
)
SELECT region, hour_of_day,
  CASE WHEN avg_pm10_n > 0 THEN sign(avg_pm10_s) * ((abs(avg_pm10_s) * 200 + avg_pm10_n * 1000000) // (2 * avg_pm10_n * 1000000)) / 100 END AS avg_pm10,
  CASE WHEN avg_pm25_n > 0 THEN sign(avg_pm25_s) * ((abs(avg_pm25_s) * 200 + avg_pm25_n * 1000000) // (2 * avg_pm25_n * 1000000)) / 100 END AS avg_pm25,
  CASE WHEN avg_o3_n > 0 THEN sign(avg_o3_s) * ((abs(avg_o3_s) * 20000 + avg_o3_n * 1000000) // (2 * avg_o3_n * 1000000)) / 10000 END AS avg_o3, n_rows
FROM s
