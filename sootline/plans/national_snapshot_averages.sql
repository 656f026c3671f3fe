-- Nationwide seven means, rows and regions per snapshot.
WITH v AS (
  SELECT collected_at AS collected_at,
    sidoName,
    CASE WHEN regexp_full_match(pm10Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(pm10Value AS DECIMAL(28,6)) * 1000000 AS HUGEINT) END AS avg_pm10,
    CASE WHEN regexp_full_match(pm25Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(pm25Value AS DECIMAL(28,6)) * 1000000 AS HUGEINT) END AS avg_pm25,
    CASE WHEN regexp_full_match(so2Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(so2Value AS DECIMAL(28,6)) * 1000000 AS HUGEINT) END AS avg_so2,
    CASE WHEN regexp_full_match(no2Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(no2Value AS DECIMAL(28,6)) * 1000000 AS HUGEINT) END AS avg_no2,
    CASE WHEN regexp_full_match(o3Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(o3Value AS DECIMAL(28,6)) * 1000000 AS HUGEINT) END AS avg_o3,
    CASE WHEN regexp_full_match(coValue, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(coValue AS DECIMAL(28,6)) * 1000000 AS HUGEINT) END AS avg_co,
    CASE WHEN regexp_full_match(khaiValue, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(khaiValue AS DECIMAL(28,6)) * 1000000 AS HUGEINT) END AS avg_khai
  FROM readings
  WHERE collected_at IS NOT NULL
), s AS (
  SELECT collected_at,
    sum(avg_pm10) AS avg_pm10_s, count(avg_pm10) AS avg_pm10_n,
    sum(avg_pm25) AS avg_pm25_s, count(avg_pm25) AS avg_pm25_n,
    sum(avg_so2) AS avg_so2_s, count(avg_so2) AS avg_so2_n,
    sum(avg_no2) AS avg_no2_s, count(avg_no2) AS avg_no2_n,
    sum(avg_o3) AS avg_o3_s, count(avg_o3) AS avg_o3_n,
    sum(avg_co) AS avg_co_s, count(avg_co) AS avg_co_n,
    sum(avg_khai) AS avg_khai_s, count(avg_khai) AS avg_khai_n,
    count(*) AS n_rows,
    count(DISTINCT sidoName) AS n_regions
  FROM v
  GROUP BY collected_at
)
SELECT collected_at,
  CASE WHEN avg_pm10_n > 0 THEN sign(avg_pm10_s) * ((abs(avg_pm10_s) * 200 + avg_pm10_n * 1000000) // (2 * avg_pm10_n * 1000000)) / 100 END AS avg_pm10,
  CASE WHEN avg_pm25_n > 0 THEN sign(avg_pm25_s) * ((abs(avg_pm25_s) * 200 + avg_pm25_n * 1000000) // (2 * avg_pm25_n * 1000000)) / 100 END AS avg_pm25,
  CASE WHEN avg_so2_n > 0 THEN sign(avg_so2_s) * ((abs(avg_so2_s) * 20000 + avg_so2_n * 1000000) // (2 * avg_so2_n * 1000000)) / 10000 END AS avg_so2,
  CASE WHEN avg_no2_n > 0 THEN sign(avg_no2_s) * ((abs(avg_no2_s) * 20000 + avg_no2_n * 1000000) // (2 * avg_no2_n * 1000000)) / 10000 END AS avg_no2,
  CASE WHEN avg_o3_n > 0 THEN sign(avg_o3_s) * ((abs(avg_o3_s) * 20000 + avg_o3_n * 1000000) // (2 * avg_o3_n * 1000000)) / 10000 END AS avg_o3,
  CASE WHEN avg_co_n > 0 THEN sign(avg_co_s) * ((abs(avg_co_s) * 2000 + avg_co_n * 1000000) // (2 * avg_co_n * 1000000)) / 1000 END AS avg_co,
  CASE WHEN avg_khai_n > 0 THEN sign(avg_khai_s) * ((abs(avg_khai_s) * 20 + avg_khai_n * 1000000) // (2 * avg_khai_n * 1000000)) / 10 END AS avg_khai, n_rows, n_regions
FROM s
