-- One region's seven means for its 24 most recent stamps.
WITH v AS (
  SELECT collected_at,
    CASE WHEN regexp_full_match(pm25Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(pm25Value AS DECIMAL(28,6)) * 1000000 AS HUGEINT) END AS pm25,
    CASE WHEN regexp_full_match(pm10Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(pm10Value AS DECIMAL(28,6)) * 1000000 AS HUGEINT) END AS pm10,
    CASE WHEN regexp_full_match(no2Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(no2Value AS DECIMAL(28,6)) * 1000000 AS HUGEINT) END AS no2,
    CASE WHEN regexp_full_match(o3Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(o3Value AS DECIMAL(28,6)) * 1000000 AS HUGEINT) END AS o3,
    CASE WHEN regexp_full_match(so2Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(so2Value AS DECIMAL(28,6)) * 1000000 AS HUGEINT) END AS so2,
    CASE WHEN regexp_full_match(coValue, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(coValue AS DECIMAL(28,6)) * 1000000 AS HUGEINT) END AS co,
    CASE WHEN regexp_full_match(khaiValue, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(khaiValue AS DECIMAL(28,6)) * 1000000 AS HUGEINT) END AS khai
  FROM readings
  WHERE sidoName = '서울'
), s AS (
  SELECT collected_at,
    sum(pm25) AS pm25_s, count(pm25) AS pm25_n,
    sum(pm10) AS pm10_s, count(pm10) AS pm10_n,
    sum(no2) AS no2_s, count(no2) AS no2_n,
    sum(o3) AS o3_s, count(o3) AS o3_n,
    sum(so2) AS so2_s, count(so2) AS so2_n,
    sum(co) AS co_s, count(co) AS co_n,
    sum(khai) AS khai_s, count(khai) AS khai_n
  FROM v
  GROUP BY collected_at
)
SELECT collected_at,
  CASE WHEN pm25_n > 0 THEN sign(pm25_s) * ((abs(pm25_s) * 200 + pm25_n * 1000000) // (2 * pm25_n * 1000000)) / 100 END AS pm25,
  CASE WHEN pm10_n > 0 THEN sign(pm10_s) * ((abs(pm10_s) * 200 + pm10_n * 1000000) // (2 * pm10_n * 1000000)) / 100 END AS pm10,
  CASE WHEN no2_n > 0 THEN sign(no2_s) * ((abs(no2_s) * 20000 + no2_n * 1000000) // (2 * no2_n * 1000000)) / 10000 END AS no2,
  CASE WHEN o3_n > 0 THEN sign(o3_s) * ((abs(o3_s) * 20000 + o3_n * 1000000) // (2 * o3_n * 1000000)) / 10000 END AS o3,
  CASE WHEN so2_n > 0 THEN sign(so2_s) * ((abs(so2_s) * 20000 + so2_n * 1000000) // (2 * so2_n * 1000000)) / 10000 END AS so2,
  CASE WHEN co_n > 0 THEN sign(co_s) * ((abs(co_s) * 2000 + co_n * 1000000) // (2 * co_n * 1000000)) / 1000 END AS co,
  CASE WHEN khai_n > 0 THEN sign(khai_s) * ((abs(khai_s) * 20 + khai_n * 1000000) // (2 * khai_n * 1000000)) / 10 END AS khai
FROM s
ORDER BY collected_at DESC NULLS LAST
LIMIT 24
