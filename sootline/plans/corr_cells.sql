-- Long form of the seven-day matrix with labels and a strong flag.
WITH v AS (
  SELECT
    CASE WHEN regexp_full_match(so2Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(so2Value AS DOUBLE) END AS so2,
    CASE WHEN regexp_full_match(coValue, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(coValue AS DOUBLE) END AS co,
    CASE WHEN regexp_full_match(o3Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(o3Value AS DOUBLE) END AS o3,
    CASE WHEN regexp_full_match(no2Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(no2Value AS DOUBLE) END AS no2,
    CASE WHEN regexp_full_match(pm10Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(pm10Value AS DOUBLE) END AS pm10,
    CASE WHEN regexp_full_match(pm25Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(pm25Value AS DOUBLE) END AS pm25
  FROM readings
  WHERE collected_at >= (
    SELECT strftime(max(strptime(collected_at, '%Y-%m-%d %H:%M:%S')) - INTERVAL 7 DAY, '%Y-%m-%d %H:%M:%S')
    FROM readings WHERE (regexp_full_match(collected_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(collected_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
  ) AND (regexp_full_match(collected_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(collected_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
), c AS (
  SELECT
    CASE WHEN regr_count(so2, so2) >= 2 AND regr_sxx(so2, so2) > 0 AND regr_syy(so2, so2) > 0 THEN regr_sxy(so2, so2) / sqrt(regr_sxx(so2, so2) * regr_syy(so2, so2)) END AS so2_so2,
    CASE WHEN regr_count(co, so2) >= 2 AND regr_sxx(co, so2) > 0 AND regr_syy(co, so2) > 0 THEN regr_sxy(co, so2) / sqrt(regr_sxx(co, so2) * regr_syy(co, so2)) END AS so2_co,
    CASE WHEN regr_count(o3, so2) >= 2 AND regr_sxx(o3, so2) > 0 AND regr_syy(o3, so2) > 0 THEN regr_sxy(o3, so2) / sqrt(regr_sxx(o3, so2) * regr_syy(o3, so2)) END AS so2_o3,
    CASE WHEN regr_count(no2, so2) >= 2 AND regr_sxx(no2, so2) > 0 AND regr_syy(no2, so2) > 0 THEN regr_sxy(no2, so2) / sqrt(regr_sxx(no2, so2) * regr_syy(no2, so2)) END AS so2_no2,
    CASE WHEN regr_count(pm10, so2) >= 2 AND regr_sxx(pm10, so2) > 0 AND regr_syy(pm10, so2) > 0 THEN regr_sxy(pm10, so2) / sqrt(regr_sxx(pm10, so2) * regr_syy(pm10, so2)) END AS so2_pm10,
    CASE WHEN regr_count(pm25, so2) >= 2 AND regr_sxx(pm25, so2) > 0 AND regr_syy(pm25, so2) > 0 THEN regr_sxy(pm25, so2) / sqrt(regr_sxx(pm25, so2) * regr_syy(pm25, so2)) END AS so2_pm25,
    CASE WHEN regr_count(so2, co) >= 2 AND regr_sxx(so2, co) > 0 AND regr_syy(so2, co) > 0 THEN regr_sxy(so2, co) / sqrt(regr_sxx(so2, co) * regr_syy(so2, co)) END AS co_so2,
    CASE WHEN regr_count(co, co) >= 2 AND regr_sxx(co, co) > 0 AND regr_syy(co, co) > 0 THEN regr_sxy(co, co) / sqrt(regr_sxx(co, co) * regr_syy(co, co)) END AS co_co,
    CASE WHEN regr_count(o3, co) >= 2 AND regr_sxx(o3, co) > 0 AND regr_syy(o3, co) > 0 THEN regr_sxy(o3, co) / sqrt(regr_sxx(o3, co) * regr_syy(o3, co)) END AS co_o3,
    CASE WHEN regr_count(no2, co) >= 2 AND regr_sxx(no2, co) > 0 AND regr_syy(no2, co) > 0 THEN regr_sxy(no2, co) / sqrt(regr_sxx(no2, co) * regr_syy(no2, co)) END AS co_no2,
    CASE WHEN regr_count(pm10, co) >= 2 AND regr_sxx(pm10, co) > 0 AND regr_syy(pm10, co) > 0 THEN regr_sxy(pm10, co) / sqrt(regr_sxx(pm10, co) * regr_syy(pm10, co)) END AS co_pm10,
    CASE WHEN regr_count(pm25, co) >= 2 AND regr_sxx(pm25, co) > 0 AND regr_syy(pm25, co) > 0 THEN regr_sxy(pm25, co) / sqrt(regr_sxx(pm25, co) * regr_syy(pm25, co)) END AS co_pm25,
    CASE WHEN regr_count(so2, o3) >= 2 AND regr_sxx(so2, o3) > 0 AND regr_syy(so2, o3) > 0 THEN regr_sxy(so2, o3) / sqrt(regr_sxx(so2, o3) * regr_syy(so2, o3)) END AS o3_so2,
    CASE WHEN regr_count(co, o3) >= 2 AND regr_sxx(co, o3) > 0 AND regr_syy(co, o3) > 0 THEN regr_sxy(co, o3) / sqrt(regr_sxx(co, o3) * regr_syy(co, o3)) END AS o3_co,
    CASE WHEN regr_count(o3, o3) >= 2 AND regr_sxx(o3, o3) > 0 AND regr_syy(o3, o3) > 0 THEN regr_sxy(o3, o3) / sqrt(regr_sxx(o3, o3) * regr_syy(o3, o3)) END AS o3_o3,
    CASE WHEN regr_count(no2, o3) >= 2 AND regr_sxx(no2, o3) > 0 AND regr_syy(no2, o3) > 0 THEN regr_sxy(no2, o3) / sqrt(regr_sxx(no2, o3) * regr_syy(no2, o3)) END AS o3_no2,
    CASE WHEN regr_count(pm10, o3) >= 2 AND regr_sxx(pm10, o3) > 0 AND regr_syy(pm10, o3) > 0 THEN regr_sxy(pm10, o3) / sqrt(regr_sxx(pm10, o3) * regr_syy(pm10, o3)) END AS o3_pm10,
    CASE WHEN regr_count(pm25, o3) >= 2 AND regr_sxx(pm25, o3) > 0 AND regr_syy(pm25, o3) > 0 THEN regr_sxy(pm25, o3) / sqrt(regr_sxx(pm25, o3) * regr_syy(pm25, o3)) END AS o3_pm25,
    CASE WHEN regr_count(so2, no2) >= 2 AND regr_sxx(so2, no2) > 0 AND regr_syy(so2, no2) > 0 THEN regr_sxy(so2, no2) / sqrt(regr_sxx(so2, no2) * regr_syy(so2, no2)) END AS no2_so2,
    CASE WHEN regr_count(co, no2) >= 2 AND regr_sxx(co, no2) > 0 AND regr_syy(co, no2) > 0 THEN regr_sxy(co, no2) / sqrt(regr_sxx(co, no2) * regr_syy(co, no2)) END AS no2_co,
    CASE WHEN regr_count(o3, no2) >= 2 AND regr_sxx(o3, no2) > 0 AND regr_syy(o3, no2) > 0 THEN regr_sxy(o3, no2) / sqrt(regr_sxx(o3, no2) * regr_syy(o3, no2)) END AS no2_o3,
    CASE WHEN regr_count(no2, no2) >= 2 AND regr_sxx(no2, no2) > 0 AND regr_syy(no2, no2) > 0 THEN regr_sxy(no2, no2) / sqrt(regr_sxx(no2, no2) * regr_syy(no2, no2)) END AS no2_no2,
    CASE WHEN regr_count(pm10, no2) >= 2 AND regr_sxx(pm10, no2) > 0 AND regr_syy(pm10, no2) > 0 THEN regr_sxy(pm10, no2) / sqrt(regr_sxx(pm10, no2) * regr_syy(pm10, no2)) END AS no2_pm10,
    CASE WHEN regr_count(pm25, no2) >= 2 AND regr_sxx(pm25, no2) > 0 AND regr_syy(pm25, no2) > 0 THEN regr_sxy(pm25, no2) / sqrt(regr_sxx(pm25, no2) * regr_syy(pm25, no2)) END AS no2_pm25,
    CASE WHEN regr_count(so2, pm10) >= 2 AND regr_sxx(so2, pm10) > 0 AND regr_syy(so2, pm10) > 0 THEN regr_sxy(so2, pm10) / sqrt(regr_sxx(so2, pm10) * regr_syy(so2, pm10)) END AS pm10_so2,
    CASE WHEN regr_count(co, pm10) >= 2 AND regr_sxx(co, pm10) > 0 AND regr_syy(co, pm10) > 0 THEN regr_sxy(co, pm10) / sqrt(regr_sxx(co, pm10) * regr_syy(co, pm10)) END AS pm10_co,
    CASE WHEN regr_count(o3, pm10) >= 2 AND regr_sxx(o3, pm10) > 0 AND regr_syy(o3, pm10) > 0 THEN regr_sxy(o3, pm10) / sqrt(regr_sxx(o3, pm10) * regr_syy(o3, pm10)) END AS pm10_o3,
    CASE WHEN regr_count(no2, pm10) >= 2 AND regr_sxx(no2, pm10) > 0 AND regr_syy(no2, pm10) > 0 THEN regr_sxy(no2, pm10) / sqrt(regr_sxx(no2, pm10) * regr_syy(no2, pm10)) END AS pm10_no2,
    CASE WHEN regr_count(pm10, pm10) >= 2 AND regr_sxx(pm10, pm10) > 0 AND regr_syy(pm10, pm10) > 0 THEN regr_sxy(pm10, pm10) / sqrt(regr_sxx(pm10, pm10) * regr_syy(pm10, pm10)) END AS pm10_pm10,
    CASE WHEN regr_count(pm25, pm10) >= 2 AND regr_sxx(pm25, pm10) > 0 AND regr_syy(pm25, pm10) > 0 THEN regr_sxy(pm25, pm10) / sqrt(regr_sxx(pm25, pm10) * regr_syy(pm25, pm10)) END AS pm10_pm25,
    CASE WHEN regr_count(so2, pm25) >= 2 AND regr_sxx(so2, pm25) > 0 AND regr_syy(so2, pm25) > 0 THEN regr_sxy(so2, pm25) / sqrt(regr_sxx(so2, pm25) * regr_syy(so2, pm25)) END AS pm25_so2,
    CASE WHEN regr_count(co, pm25) >= 2 AND regr_sxx(co, pm25) > 0 AND regr_syy(co, pm25) > 0 THEN regr_sxy(co, pm25) / sqrt(regr_sxx(co, pm25) * regr_syy(co, pm25)) END AS pm25_co,
    CASE WHEN regr_count(o3, pm25) >= 2 AND regr_sxx(o3, pm25) > 0 AND regr_syy(o3, pm25) > 0 THEN regr_sxy(o3, pm25) / sqrt(regr_sxx(o3, pm25) * regr_syy(o3, pm25)) END AS pm25_o3,
    CASE WHEN regr_count(no2, pm25) >= 2 AND regr_sxx(no2, pm25) > 0 AND regr_syy(no2, pm25) > 0 THEN regr_sxy(no2, pm25) / sqrt(regr_sxx(no2, pm25) * regr_syy(no2, pm25)) END AS pm25_no2,
    CASE WHEN regr_count(pm10, pm25) >= 2 AND regr_sxx(pm10, pm25) > 0 AND regr_syy(pm10, pm25) > 0 THEN regr_sxy(pm10, pm25) / sqrt(regr_sxx(pm10, pm25) * regr_syy(pm10, pm25)) END AS pm25_pm10,
    CASE WHEN regr_count(pm25, pm25) >= 2 AND regr_sxx(pm25, pm25) > 0 AND regr_syy(pm25, pm25) > 0 THEN regr_sxy(pm25, pm25) / sqrt(regr_sxx(pm25, pm25) * regr_syy(pm25, pm25)) END AS pm25_pm25
  FROM v
), cells AS (
SELECT 'so2' AS x, 'so2' AS y, so2_so2 AS raw FROM c
UNION ALL
SELECT 'so2' AS x, 'co' AS y, so2_co AS raw FROM c
UNION ALL
SELECT 'so2' AS x, 'o3' AS y, so2_o3 AS raw FROM c
UNION ALL
SELECT 'so2' AS x, 'no2' AS y, so2_no2 AS raw FROM c
UNION ALL
SELECT 'so2' AS x, 'pm10' AS y, so2_pm10 AS raw FROM c
UNION ALL
SELECT 'so2' AS x, 'pm25' AS y, so2_pm25 AS raw FROM c
UNION ALL
SELECT 'co' AS x, 'so2' AS y, co_so2 AS raw FROM c
UNION ALL
SELECT 'co' AS x, 'co' AS y, co_co AS raw FROM c
UNION ALL
SELECT 'co' AS x, 'o3' AS y, co_o3 AS raw FROM c
UNION ALL
SELECT 'co' AS x, 'no2' AS y, co_no2 AS raw FROM c
UNION ALL
SELECT 'co' AS x, 'pm10' AS y, co_pm10 AS raw FROM c
UNION ALL
SELECT 'co' AS x, 'pm25' AS y, co_pm25 AS raw FROM c
UNION ALL
SELECT 'o3' AS x, 'so2' AS y, o3_so2 AS raw FROM c
UNION ALL
SELECT 'o3' AS x, 'co' AS y, o3_co AS raw FROM c
UNION ALL
SELECT 'o3' AS x, 'o3' AS y, o3_o3 AS raw FROM c
UNION ALL
SELECT 'o3' AS x, 'no2' AS y, o3_no2 AS raw FROM c
UNION ALL
SELECT 'o3' AS x, 'pm10' AS y, o3_pm10 AS raw FROM c
UNION ALL
SELECT 'o3' AS x, 'pm25' AS y, o3_pm25 AS raw FROM c
UNION ALL
SELECT 'no2' AS x, 'so2' AS y, no2_so2 AS raw FROM c
UNION ALL
SELECT 'no2' AS x, 'co' AS y, no2_co AS raw FROM c
UNION ALL
SELECT 'no2' AS x, 'o3' AS y, no2_o3 AS raw FROM c
UNION ALL
SELECT 'no2' AS x, 'no2' AS y, no2_no2 AS raw FROM c
UNION ALL
SELECT 'no2' AS x, 'pm10' AS y, no2_pm10 AS raw FROM c
UNION ALL
SELECT 'no2' AS x, 'pm25' AS y, no2_pm25 AS raw FROM c
UNION ALL
SELECT 'pm10' AS x, 'so2' AS y, pm10_so2 AS raw FROM c
UNION ALL
SELECT 'pm10' AS x, 'co' AS y, pm10_co AS raw FROM c
UNION ALL
SELECT 'pm10' AS x, 'o3' AS y, pm10_o3 AS raw FROM c
UNION ALL
SELECT 'pm10' AS x, 'no2' AS y, pm10_no2 AS raw FROM c
UNION ALL
SELECT 'pm10' AS x, 'pm10' AS y, pm10_pm10 AS raw FROM c
UNION ALL
SELECT 'pm10' AS x, 'pm25' AS y, pm10_pm25 AS raw FROM c
UNION ALL
SELECT 'pm25' AS x, 'so2' AS y, pm25_so2 AS raw FROM c
UNION ALL
SELECT 'pm25' AS x, 'co' AS y, pm25_co AS raw FROM c
UNION ALL
SELECT 'pm25' AS x, 'o3' AS y, pm25_o3 AS raw FROM c
UNION ALL
SELECT 'pm25' AS x, 'no2' AS y, pm25_no2 AS raw FROM c
UNION ALL
SELECT 'pm25' AS x, 'pm10' AS y, pm25_pm10 AS raw FROM c
UNION ALL
SELECT 'pm25' AS x, 'pm25' AS y, pm25_pm25 AS raw FROM c
)
SELECT x, y, round_even(raw, 3) AS r,
  CASE WHEN raw IS NOT NULL THEN (CASE WHEN raw < 0 THEN '-' ELSE '' END) || printf('%.2f', abs(round_even(raw, 2))) END AS label,
  abs(raw) > 0.5 AS strong
FROM cells
