-- National means per measurement hour over rows collected in the trailing 7 days.
WITH v AS (
  SELECT substr(dataTime, 1, 13) || ':00' AS hour,
    CASE WHEN regexp_full_match(pm10Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(pm10Value AS DECIMAL(28,6)) * 1000000 AS HUGEINT) END AS avg_pm10,
    CASE WHEN regexp_full_match(pm25Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(pm25Value AS DECIMAL(28,6)) * 1000000 AS HUGEINT) END AS avg_pm25
  FROM readings
  WHERE (regexp_full_match(dataTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-9]{2}') AND try_strptime(dataTime, '%Y-%m-%d %H:%M') IS NOT NULL) AND collected_at >= (
    SELECT strftime(max(strptime(collected_at, '%Y-%m-%d %H:%M:%S')) - INTERVAL 7 DAY, '%Y-%m-%d %H:%M:%S')
    FROM readings WHERE (regexp_full_match(collected_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(collected_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
  ) AND (regexp_full_match(collected_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(collected_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
), s AS (
  SELECT hour,
    sum(avg_pm10) AS avg_pm10_s, count(avg_pm10) AS avg_pm10_n,
    sum(avg_pm25) AS avg_pm25_s, count(avg_pm25) AS avg_pm25_n
  FROM v
  GROUP BY hour
)
SELECT hour,
  CASE WHEN avg_pm10_n > 0 THEN sign(avg_pm10_s) * ((abs(avg_pm10_s) * 200 + avg_pm10_n * 1000000) // (2 * avg_pm10_n * 1000000)) / 100 END AS avg_pm10,
  CASE WHEN avg_pm25_n > 0 THEN sign(avg_pm25_s) * ((abs(avg_pm25_s) * 200 + avg_pm25_n * 1000000) // (2 * avg_pm25_n * 1000000)) / 100 END AS avg_pm25
FROM s
ORDER BY hour
