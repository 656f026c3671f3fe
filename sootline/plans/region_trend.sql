-- One region's means per exact collection stamp.
WITH v AS (
  SELECT collected_at,
    CASE WHEN regexp_full_match(pm25Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(pm25Value AS DECIMAL(28,6)) * 1000000 AS HUGEINT) END AS avg_pm25,
    CASE WHEN regexp_full_match(pm10Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(pm10Value AS DECIMAL(28,6)) * 1000000 AS HUGEINT) END AS avg_pm10,
    CASE WHEN regexp_full_match(khaiValue, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(khaiValue AS DECIMAL(28,6)) * 1000000 AS HUGEINT) END AS avg_khai
  FROM readings
  WHERE sidoName = '서울'
), s AS (
  SELECT collected_at,
    sum(avg_pm25) AS avg_pm25_s, count(avg_pm25) AS avg_pm25_n,
    sum(avg_pm10) AS avg_pm10_s, count(avg_pm10) AS avg_pm10_n,
    sum(avg_khai) AS avg_khai_s, count(avg_khai) AS avg_khai_n
  FROM v
  GROUP BY collected_at
)
SELECT collected_at,
  CASE WHEN avg_pm25_n > 0 THEN sign(avg_pm25_s) * ((abs(avg_pm25_s) * 200 + avg_pm25_n * 1000000) // (2 * avg_pm25_n * 1000000)) / 100 END AS avg_pm25,
  CASE WHEN avg_pm10_n > 0 THEN sign(avg_pm10_s) * ((abs(avg_pm10_s) * 200 + avg_pm10_n * 1000000) // (2 * avg_pm10_n * 1000000)) / 100 END AS avg_pm10,
  CASE WHEN avg_khai_n > 0 THEN sign(avg_khai_s) * ((abs(avg_khai_s) * 20 + avg_khai_n * 1000000) // (2 * avg_khai_n * 1000000)) / 10 END AS avg_khai
FROM s
ORDER BY collected_at ASC NULLS FIRST
